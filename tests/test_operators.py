"""Operators against brute-force versions on small made-up rows (odd rows included)."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from landfall.functions import error_type, key_parts, mark_as_text
from landfall.operators.keyed import as_of_join, latest_per_key, reconcile, snapshot_diff, version_history
from landfall.operators.landing import batch_stats, since, with_audit
from landfall.model import Run, TableSpec


def test_key_parts_and_error_type(spark):
    df = spark.createDataFrame(
        [(" RouteId, ,StopSeq ", "ValueError: bad\nmore"), (None, "  NoColon  "), ("a,b", None)],
        "pk string, err string",
    )
    got = df.select(key_parts("pk").alias("k"), error_type("err").alias("e")).collect()
    assert [r.k for r in got] == [["RouteId", "StopSeq"], [], ["a", "b"]]
    assert [r.e for r in got] == ["ValueError", "NoColon", None]


def test_mark_as_text_matches_python(spark):
    values = [dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5, 120), None]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    assert [r.m for r in df.select(mark_as_text("t").alias("m")).collect()] == [
        None if v is None else str(v) for v in values
    ]


def test_since_is_strict_and_pushed_down(spark, tmp_path):
    mark = dt.datetime(2025, 2, 1, 2, 0, 0)
    rows = [(1, mark), (2, mark + dt.timedelta(microseconds=1)), (3, None), (4, mark - dt.timedelta(days=1))]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "id int, m timestamp_ntz").write.parquet(path)
    df = spark.read.parquet(path)
    assert [r.id for r in since(df, "m", mark).collect()] == [2]
    assert sorted(r.id for r in since(df, "m", None).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in since(df, "m", None, until=mark).collect()) == [1, 3, 4]  # a first run takes undated rows too
    plan = since(df, "m", mark)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(m), GreaterThan(m," in plan


def test_with_audit_replaces_and_orders(spark):
    df = spark.createDataFrame([(1, "stale")], "id int, _Ingest_Load_Type string")
    spec = TableSpec("c", "s", "t", "id", None, "full")
    run = Run("r-1", dt.datetime(2025, 1, 1, 0, 0, 0, 7))
    out = with_audit(df, spec, run)
    assert out.columns == ["id", "_ingest_run_id", "_ingest_load_ts", "_ingest_load_type", "_ingest_source_table"]
    r = out.first()
    assert (r._ingest_run_id, r._ingest_load_ts, r._ingest_load_type, r._ingest_source_table) == (
        "r-1", run.load_ts, "full", "c.s.t")


def test_batch_stats(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1))], "id int, m timestamp_ntz")
    prev = dt.datetime(2024, 1, 1)
    assert batch_stats(df, "m", prev) == (1, dt.datetime(2025, 1, 1))
    assert batch_stats(df.limit(0), "m", prev) == (0, prev)


def _brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        order = (r[2], (r[3] is not None, r[3] or dt.datetime.min))
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: (v[1][2], v[1][3]) for k, v in best.items()}


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = (rnd.randint(0, 40) if i % 3 else 0, rnd.randint(1, 3))  # key (0, *) is hot
        ts = base + dt.timedelta(days=rnd.randint(0, 30))
        md = None if rnd.random() < 0.2 else base + dt.timedelta(hours=rnd.randint(0, 500))
        rows.append((key[0], key[1], ts, md, f"v{i}"))
    df = spark.createDataFrame(rows, "k1 int, k2 int, ts timestamp_ntz, md timestamp_ntz, v string")
    got = {(r.k1, r.k2): (r.ts, r.md) for r in latest_per_key(df, ["k1", "k2"], ["ts", "md"]).collect()}
    assert got == _brute_latest(rows)
    plan = latest_per_key(df, ["k1", "k2"], ["ts", "md"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_version_history_matches_brute_force(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 9)]
    rows = [
        (1, t[0], None, "a"), (1, t[1], t[0], "a"), (1, t[2], t[1], "b"), (1, t[3], t[1], "a"),
        (1, t[3], t[1], "a"), (2, t[0], None, None), (2, t[1], None, None), (2, t[2], t[2], "c"),
    ]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, md timestamp_ntz, attr string")
    got = sorted(
        ((r.k, r.attr, r.valid_from, r.valid_to, r.is_current)
         for r in version_history(df, ["k"], ["attr"], ["ts", "md"], carried=["md"]).collect()),
        key=repr,
    )
    expected = [
        (1, "a", t[0], t[2], False), (1, "a", t[3], None, True), (1, "b", t[2], t[3], False),
        (2, None, t[0], t[2], False), (2, "c", t[2], None, True),
    ]
    assert got == sorted(expected, key=repr)


def test_snapshot_diff_and_reconcile(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 2.0)], "id int, s string, d double")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 1.0), (4, "d", 3.0)], "id int, s string, d double")
    got = sorted(tuple(r) for r in snapshot_diff(old, new, ["id"]).collect())
    assert got == [(2, "update"), (3, "delete"), (4, "insert")]
    landed = old.withColumn("ts", F.lit(1))
    got = sorted(tuple(r) for r in reconcile(new, landed, ["id"], ["id", "s", "d"], ["ts"]).collect())
    assert got == [(1, "same"), (2, "different"), (3, "only_landed"), (4, "only_source")]


def test_load_path_is_one_scan_without_shuffle(spark, tmp_path):
    path = str(tmp_path / "src")
    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)) for i in range(100)]
    spark.createDataFrame(rows, "id int, m timestamp_ntz").write.parquet(path)
    spec = TableSpec("c", "s", "t", "id", "m", "incr")
    df = with_audit(since(spark.read.parquet(path), "m", dt.datetime(2025, 1, 2), until=dt.datetime(2025, 1, 3)), spec, Run())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert "GreaterThan(m," in plan and "LessThanOrEqual(m," in plan
    assert plan.startswith("*(1)")


def test_snapshot_diff_with_repeated_keys_does_not_pair_rows(spark):
    old = spark.createDataFrame([(1, "a")] * 50 + [(2, "b"), (2, "c")], "id int, s string")
    new = spark.createDataFrame([(1, "a")] * 50 + [(2, "c"), (2, "b"), (3, "x")], "id int, s string")
    got = sorted(tuple(r) for r in snapshot_diff(old, new, ["id"]).collect())
    assert got == [(3, "insert")]
    new2 = spark.createDataFrame([(1, "a")] * 49 + [(2, "b"), (2, "c")], "id int, s string")
    assert sorted(tuple(r) for r in snapshot_diff(old, new2, ["id"]).collect()) == [(1, "update")]
    plan = snapshot_diff(old, new, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_since_on_zoned_and_date_columns(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1, "2025-01-01T00:00:00Z", "2025-01-01"), (2, "2025-01-01T00:00:01Z", "2025-01-02")],
            "id int, t string, d string",
        ).select("id", F.to_timestamp("t").alias("t"), F.to_date("d").alias("d"))
        mark = dt.datetime(2025, 1, 1, 0, 0, 0)
        assert [r.id for r in since(df, "t", mark).collect()] == [2]
        assert [r.id for r in since(df, "d", mark).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_as_of_join_keeps_every_row_once(spark):
    events = [(1, 0), (1, 5), (1, 5), (1, 9), (1, 10), (1, 99), (2, 50), (None, 50), (3, 50), (1, None)]
    versions = [(1, 5, "first"), (1, 10, "second"), (2, 60, "later"), (3, 1, None)]
    df = spark.createDataFrame(events, "key int, at int")
    known = spark.createDataFrame(versions, "key int, since int, name string")
    found = as_of_join(df, known, ["key"], at="at", since="since")
    assert found.columns == ["key", "at", "since", "name"]
    names = {(1, 5): (5, "first"), (1, 9): (5, "first"), (1, 10): (10, "second"), (1, 99): (10, "second"), (3, 50): (1, None)}
    expected = [(*event, *names.get(event, (None, None))) for event in events]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert as_of_join(df, known.limit(0), ["key"], at="at", since="since").count() == len(events)
