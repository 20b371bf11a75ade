"""Current tables, snapshot history and clean readings on made-up rows and against SQL."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall.model import Run, TableSpec
from landfall.operators.keyed import snapshot_history
from landfall.plans import conform, storage
from landfall.plans.current_layer import CurrentLayer, landed_tables
from landfall.plans.ledger import Ledger
from landfall.plans.load import load_table
from landfall.plans.propane import read
from landfall.sources.tables import FrameSource
from tests.oracle import assert_same

ITEMS = TableSpec("c", "dbo", "items", " id , part", "m", "incr")
PRICES = TableSpec("c", "dbo", "prices", "id", None, "full")


def day(n):
    return dt.datetime(2024, 1, n)


def test_refresh_merges_each_run_once(spark, tmp_path, monkeypatch):
    root, ledger = str(tmp_path / "landing"), Ledger(spark, str(tmp_path / "ledger"))
    layer = CurrentLayer(spark, str(tmp_path / "current"), root)

    def land(spec, rows, schema, n, **options):
        frame = spark.createDataFrame(rows, schema)
        return load_table(spark, spec, FrameSource({spec.source_table: frame}), root, ledger, Run(f"run{n}", day(n)), **options)

    def current(name):
        table = next(t for t in landed_tables(ledger.rows()) if t.name.table == name)
        return sorted(layer.read(table).drop("_ingest_run_id", "_ingest_load_ts", "_ingest_load_type", "_ingest_source_table").collect(), key=str)

    land(ITEMS, [(1, 1, day(1), 5), (1, 1, day(2), 6), (2, None, None, 7), (1, 2, day(2), 8)], "id int, part int, m timestamp_ntz, v int", 1)
    land(PRICES, [(1, 1.5), (1, 1.5), (2, None)], "id int, price double", 2)
    assert {k: len(v) for k, v in layer.refresh(ledger.rows()).items()} == {"c.dbo.items": 1, "c.dbo.prices": 1}
    assert current("items") == [(1, 1, day(2), 6), (1, 2, day(2), 8), (2, None, None, 7)] and current("prices") == [(1, 1.5), (2, None)]
    assert not any(layer.refresh(ledger.rows()).values())
    with pytest.raises(RuntimeError):  # published, but never committed
        land(ITEMS, [(1, 1, day(9), 0)], "id int, part int, m timestamp_ntz, v int", 3, pre_commit=lambda _: (_ for _ in ()).throw(RuntimeError("made up")))
    # The source has widened a column and added one since.
    land(ITEMS, [(1, 1, day(3), 2**40, "new"), (3, 3, day(4), 1, None)], "id int, part int, m timestamp_ntz, v long, extra string", 4)
    land(PRICES, [(2, 9.0)], "id int, price double", 5)
    with monkeypatch.context() as patch:  # stopped between merging and noting it
        patch.setattr(storage, "write_text", lambda *_: (_ for _ in ()).throw(RuntimeError("made up")))
        with pytest.raises(RuntimeError):
            layer.refresh(ledger.rows())
    assert layer.refresh(ledger.rows()) == {"c.dbo.items": ["run4"], "c.dbo.prices": ["run5"]}
    assert current("items") == [(1, 1, day(3), 2**40, "new"), (1, 2, day(2), 8, None), (2, None, None, 7, None), (3, 3, day(4), 1, None)]
    assert current("prices") == [(2, 9.0)]


def test_snapshot_history_against_bags_of_rows(spark):
    picks = random.Random(5)
    rows = [(t, picks.randrange(6), picks.choice([None, "a", "A ", "b"]), picks.choice([None, 1.0])) for t in (1, 2, 3, 5) for _ in range(12)]
    found = snapshot_history(spark.createDataFrame(rows, "t int, k int, a string, b double"), ["t"], ["k"], ["a", "b"]).collect()
    bags = defaultdict(Counter)
    for t, k, *rest in rows:
        bags[t, k][tuple(rest)] += 1
    expected = Counter()
    for before, t in ((1, 2), (2, 3), (3, 5)):
        for k in range(6):
            old, new = bags[before, k], bags[t, k]
            if old != new:
                expected[t, before, k, "insert" if not old else "delete" if not new else "update"] += 1
    assert Counter(map(tuple, found)) == expected


def test_every_reading_is_kept_quarantined_or_superseded(spark, sf001, duck001, tmp_path):
    readings, tanks = read(spark, sf001, "tank_reading"), read(spark, sf001, "propane_tank")
    # Made-up faults beside the given ones.
    odd = readings.limit(3).withColumn("LevelPct", F.lit(float("nan"))).union(readings.limit(2).withColumn("TankId", F.lit(-1).cast("long")))
    clean, quarantined = conform.conform_readings(spark, readings.union(odd), tanks, str(tmp_path / "out"))
    assert_same(clean.select(*conform.READING_KEYS, "InsertedAt"), duck001, conform.KEPT_READINGS_SQL)
    reasons = {r[conform.REASON]: r["count"] for r in quarantined.groupBy(conform.REASON).count().collect()}
    assert reasons["level is not a number"] == 3 and reasons["unknown tank"] >= 2 and reasons["level outside 0 to 100"] > 0
    valid = conform.judged_readings(readings.union(odd), tanks).where(F.col(conform.REASON).isNull())
    assert valid.join(clean, conform.READING_KEYS, "left_anti").isEmpty()
    assert valid.count() + quarantined.count() == readings.count() + 5
    assert clean.select(*readings.columns).subtract(readings).isEmpty()


def test_readings_meet_by_key_before_they_are_reduced(spark, sf001):
    # No task holds the rows that it reads: nothing is sorted or grouped before the rows have moved.
    plan = conform.clean_readings(read(spark, sf001, "tank_reading"))._jdf.queryExecution().executedPlan().toString()
    read_part = plan.split("Exchange")[1]
    assert plan.count("Exchange") == 1 and "Aggregate" not in read_part and "Sort" not in read_part
