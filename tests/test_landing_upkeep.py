"""Expiry of replaced rows, landing of deletions and masked copies.

All rows and secrets are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import landfall.plans.erasure as erasure
import landfall.plans.mirror as mirror
from landfall.functions.masking import masked_id, secret_column
from landfall.model import Run, TableSpec
from landfall.operators.keyed import latest_per_key
from landfall.plans import storage
from landfall.plans.current_layer import CurrentLayer
from landfall.plans.expiry import expire_rows
from landfall.plans.increments import read_committed
from landfall.plans.landing import TableLayout, find_manifests
from landfall.plans.ledger import Ledger
from landfall.plans.load import load_table
from landfall.plans.masked_copy import masked
from landfall.plans.mirror import current_rows, land_changes
from landfall.sources.tables import FrameSource

SPEC = TableSpec("c", "dbo", "t", "id,part", "m", "incr")
ROWS = "id int, part string, m timestamp_ntz, note string"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def place(spark, tmp_path):
    root = str(tmp_path / "landing")
    return root, Ledger(spark, str(tmp_path / "ledger")).ensure(), TableLayout.of(root, SPEC)


# --- rows replaced long ago --------------------------------------------------------------------

# Landed on day 0, 10, 20, 50 and 70; with 30 days to keep, the cutoff is day 40.
LANDED = {
    0: [(1, "a", day(0), "first"), (2, None, day(0), "null in key"), (3, "a", None, "only version")],
    10: [(1, "a", day(10), "twice"), (1, "a", day(10), "twice"), (2, None, day(10), "newer")],
    20: [(2, "b", day(20), "another key")],
    50: [(1, "a", day(50), "within the month")],
    70: [(1, "a", day(70), "newest")],
}


def land_history(spark, root, ledger):
    for n, rows in LANDED.items():
        frame = spark.createDataFrame(rows, ROWS)
        # A column that was added, and one whose type changed.
        frame = frame.withColumn("size", F.lit(n).cast("int" if n < 20 else "long"))
        load_table(spark, SPEC, FrameSource({"t": frame}), root, ledger, Run(f"r%{n}", day(n)), use_cursor=False)


@pytest.mark.parametrize("crash_at", [None, 0, 1, 2, 3])
def test_expiry_keeps_every_state_since_the_cutoff(spark, place, monkeypatch, crash_at):
    root, ledger, layout = place
    assert expire_rows(spark, layout, ledger.rows(), SPEC.name, SPEC.key_columns) == []
    land_history(spark, root, ledger)
    # A run that never committed stays as it is, however old.
    orphan = layout.increment_path(Run("orphan", day(0)))
    spark.createDataFrame(LANDED[0], ROWS).write.parquet(orphan)
    rows = lambda: read_committed(spark, layout, ledger.rows(), SPEC.name)
    as_of = lambda n: bag(latest_per_key(rows().where(F.col("_ingest_load_ts") <= F.lit(day(n)).cast("timestamp_ntz")), SPEC.key_columns, ["_ingest_load_ts"]).select("id", "part", "m", "note", "size"))
    before, history = {n: as_of(n) for n in (40, 50, 60, 70)}, ledger.rows().count()
    expire = lambda: expire_rows(spark, layout, ledger.rows(), SPEC.name, SPEC.key_columns)
    if crash_at is not None:
        real, calls = storage.rename, []

        def rename(spark_, src, dst):
            calls.append(src)
            if len(calls) == crash_at + 1:
                raise RuntimeError("made-up crash")
            real(spark_, src, dst)

        with monkeypatch.context() as patch:
            patch.setattr(erasure.storage, "rename", rename)
            if crash_at < 2:
                with pytest.raises(RuntimeError):
                    expire()
            else:
                expire()
    waiting = expire()
    assert len(waiting) == 1 == len(expire())
    assert {n: as_of(n) for n in before} == before and ledger.rows().count() == history
    left = Counter(r.note for r in rows().collect())
    assert left == {"twice": 2, "newer": 1, "only version": 1, "another key": 1, "within the month": 1, "newest": 1}
    assert spark.read.parquet(orphan).count() == 3 and find_manifests(spark, root).count() == 5


# --- rows that the source deletes and restores ----------------------------------------------------


def test_current_table_follows_deletions_and_restores(spark, place, tmp_path, monkeypatch):
    root, ledger, layout = place
    layer = CurrentLayer(spark, str(tmp_path / "current"), root)
    rounds = [
        [],
        [(1, "a", day(5), "x"), (2, None, day(3), "x"), (3, "a", None, "x")],
        [(1, "a", day(6), "changed"), (3, "a", None, "x")],                        # 2 is gone
        [(1, "a", day(6), "changed"), (2, None, day(3), "x"), (4, "a", day(1), "late")],  # 2 is back, 3 is gone
        [],
    ]
    changes = []
    for n, rows in enumerate(rounds):
        source = FrameSource({"t": spark.createDataFrame(rows, ROWS)})
        land = lambda hour: land_changes(spark, SPEC, source, root, ledger, layer, Run(f"r{n}-{hour}", day(10 + n) + dt.timedelta(hours=hour)))
        if n == 2:
            # Stopped between the ledger row and the merge: the next call merges first.
            with monkeypatch.context() as patch:
                patch.setattr(mirror.CurrentLayer, "refresh", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up crash")) if ledger.rows().where("run_id = 'r2-0'").count() else {})
                with pytest.raises(RuntimeError):
                    land(0)
        else:
            changes.append(land(0).rows_loaded)
        assert land(1).rows_loaded == 0
        current = current_rows(spark, SPEC, layer, ledger)
        assert (bag(current.select("id", "part", "m", "note")) if current is not None else Counter()) == Counter(rows)
    assert changes == [0, 3, 3, 3]
    landed = read_committed(spark, layout, ledger.rows(), SPEC.name)
    assert bag(landed.where("_ingest_run_id = 'r2-0'").select("id", "_ingest_change", "note")) == {(1, "update", "changed"): 1, (2, "delete", None): 1}


# --- copies without personal data --------------------------------------------------------------------


def test_masked_ids_are_one_to_one_and_never_the_same(spark):
    edges = [0, 1, -1, 2**31, 2**62 - 1, 2**62, 2**63 - 1, -(2**63)]
    ids = spark.range(-20_000, 20_000).union(spark.createDataFrame([(e,) for e in edges[3:]], "id long"))
    found = ids.withColumn("secret", secret_column(spark, "one")).withColumn("other", secret_column(spark, "two")).select(
        "id", masked_id(F.col("id"), F.col("secret")).alias("new"), masked_id(F.col("id"), F.col("other")).alias("newer"))
    rows = found.collect()
    assert len({r.new for r in rows}) == len(rows) == 40_005
    assert all(r.id not in (r.new, r.newer) and r.new != r.newer and (r.id < 0) == (r.new < 0) for r in rows)


def test_masked_rows_keep_types_nulls_and_the_secret(spark):
    rows = spark.createDataFrame([(7, "Doe, Ann", None, 1.5, "x"), (None, "Doe, Ann", "Unit 5", None, "y")],
                                 "customerid long, CustomerName string, Line2 string, Latitude double, City string")
    found = masked(rows, "made-up secret")
    assert found.schema.simpleString() == rows.schema.simpleString()
    a, b = found.collect()
    assert a.CustomerName == b.CustomerName != "Doe, Ann" and (a.Line2, b.customerid, a.Latitude) == (None, None, None)
    assert b.Line2 != "Unit 5" and (a.City, b.City) == ("x", "y")
    assert found.collect() == [a, b] and masked(rows, "another").first().customerid != a.customerid
    assert "made-up secret" not in found._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        masked(rows, "")
