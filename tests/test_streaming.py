"""Streaming jobs: exactly-once landing across restarts, folding with a lagging ledger."""

import datetime as dt
import os

from landfall.model import TableName, TableSpec
from landfall.plans import bronze
from landfall.plans.bronze import CurrentStateTable
from landfall.plans.ledger import Ledger
from landfall.streaming.current_state import fold_batches

SPEC = TableSpec("erp", "dbo", "Reading", "TankId,SensorId,ReadingTimestamp", "ReadingTimestamp", "incr", 8)


def test_replayed_batch_keeps_waiting_rows(spark, tmp_path):
    # Made-up increment rows; the ledger learns of their run only after a batch was replayed.
    rows = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1), "r1")], "k int, v string, _ingest_load_ts timestamp_ntz, _ingest_run_id string")
    committed = []
    schema = "source_catalog string, source_schema string, source_table string, load_status string, run_id string"
    table = CurrentStateTable(spark, str(tmp_path / "cur"), ["k"], ["_ingest_load_ts"], buckets=2)
    book = lambda: spark.createDataFrame([("erp", "dbo", "A", "SUCCESS", r) for r in committed], schema)
    fold = fold_batches(table, rows.columns, book, TableName("erp", "dbo", "A"), str(tmp_path / "pending"))
    fold(rows, 0)
    fold(rows.limit(0), 1)
    committed.append("r1")
    fold(rows.limit(0), 1)
    assert [r.v for r in table.read().collect()] == ["a"]


def test_merge_moves_rows_once_unless_a_bucket_is_too_full(spark, tmp_path, monkeypatch):
    rows = [(k % 50 if k % 3 else 0, f"v{k}", dt.datetime(2025, 1, 1 + k % 9)) for k in range(600)]  # key 0 is hot
    df = spark.createDataFrame(rows, "k int, v string, ts timestamp_ntz")
    found = []
    for limit, moves in ((1_000_000, 1), (100, 2)):
        monkeypatch.setattr(bronze, "BUCKET_ROWS", limit)
        table = CurrentStateTable(spark, str(tmp_path / f"by-{limit}"), ["k"], ["ts", "v"], buckets=3)
        plan = table._latest(df, 300)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == moves
        table.merge(df.where("k < 30"))
        table.merge(df)
        found.append(sorted(table.read().collect()))
    best = {k: max((ts, v) for key, v, ts in rows if key == k) for k, _, _ in rows}
    assert found[0] == found[1] == sorted((k, v, ts) for k, (ts, v) in best.items())


def test_merge_order_does_not_matter(spark, tmp_path):
    rows = [(k % 5, f"v{k}", dt.datetime(2025, 1, 1 + k % 9)) for k in range(40)]
    df = spark.createDataFrame(rows, "k int, v string, ts timestamp_ntz")
    one = CurrentStateTable(spark, str(tmp_path / "one"), ["k"], ["ts", "v"], buckets=3)
    one.merge(df)
    two = CurrentStateTable(spark, str(tmp_path / "two"), ["k"], ["ts", "v"], buckets=3)
    for part in df.randomSplit([1.0, 1.0, 1.0], seed=1)[::-1]:
        two.merge(part)
    two.merge(df.limit(7))
    assert sorted(one.read().collect()) == sorted(two.read().collect())


