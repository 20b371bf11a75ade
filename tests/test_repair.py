"""Repairing, erasing from and reading what has landed, each stopped halfway and started again.

All rows are made up for the tests.
"""

import datetime as dt
import json
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import landfall.plans.erasure as erasure
from landfall.model import FAILED, SUCCESS, Run, TableSpec
from landfall.operators.landing import with_audit
from landfall.plans import repair, storage
from landfall.plans.erasure import erase_rows
from landfall.plans.increments import compact_committed, read_committed
from landfall.plans.landing import TableLayout, find_manifests, landed_schema, read_snapshot
from landfall.plans.ledger import CatalogLedger, Ledger
from landfall.plans.load import load_table, load_tables
from landfall.plans.repair import missed_rows, reland_missed
from landfall.sources.tables import FrameSource, TableSource

SPEC = TableSpec("c", "dbo", "t", "id", "m", "incr")
ROWS = "id int, m timestamp_ntz, tags array<string>, detail struct<a:int,b:string>"


def day(n):
    return dt.datetime(2024, 1, n)


def land(spark, root, ledger, rows, run=None, schema=ROWS, **options):
    frame = rows if not isinstance(rows, list) else spark.createDataFrame(rows, schema)
    return load_table(spark, SPEC, FrameSource({"t": frame}), root, ledger, run, **options)


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.fixture
def place(spark, tmp_path):
    root = str(tmp_path / "landing")
    return root, Ledger(spark, str(tmp_path / "ledger")), TableLayout.of(root, SPEC)


# --- rows that no run landed -----------------------------------------------------------------


def test_missed_rows_are_counted_where_equal_rows_meet(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES", 3)
    rows = "id int, x double, tags array<string>, detail struct<a:int,b:string>"
    source = [(1, 0.0, ["a", None], (None, "a"))] * 8 + [(2, float("nan"), None, None)] * 2 + [(None, None, [], None)]
    landed = [(1, -0.0, ["a", None], (None, "a")), (2, float("nan"), None, None), (None, None, None, None), (3, 1.0, None, None)]
    source, landed = spark.createDataFrame(source, rows), spark.createDataFrame(landed, rows)
    missed = missed_rows(source, landed)
    assert bag(missed) == bag(source.exceptAll(landed)) and missed.count() == 7 + 1 + 1
    # No task holds the rows that it reads: nothing is grouped before the rows have moved.
    plan = missed_rows(source, landed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_repair_lands_each_missing_copy_once(spark, place, monkeypatch):
    root, ledger, layout = place
    first = [(1, day(5), ["a", None], (1, None)), (1, day(5), ["a", None], (1, None)), (2, None, None, None)]
    late = [(1, day(5), ["a", None], (1, None)), (1, day(5), [None, "a"], (1, None)), (3, day(2), [], (None, "x")), (4, None, None, None)]
    source = FrameSource({"t": spark.createDataFrame(first + late, ROWS)})
    assert reland_missed(spark, SPEC, source, root, ledger).rows_loaded == 0  # before the first run
    land(spark, root, ledger, first)
    # Stopped after publishing: nothing stays, and the next repair lands everything.
    with pytest.raises(RuntimeError):
        with monkeypatch.context() as patch:
            patch.setattr(Ledger, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("made up")))
            reland_missed(spark, SPEC, source, root, ledger)
    assert reland_missed(spark, SPEC, source, root, ledger).rows_loaded == 4
    landed = read_committed(spark, layout, ledger.rows(), SPEC.name)
    assert bag(landed.select("id", "m", "tags", "detail")) == bag(spark.createDataFrame(first + late, ROWS))
    assert ledger.cursor(SPEC.name) == day(5)
    assert reland_missed(spark, SPEC, source, root, ledger).rows_loaded == 0


# --- erasing rows ----------------------------------------------------------------------------


@pytest.mark.parametrize("crash_at", [None, 0, 1, 2, 4])
def test_erasure_survives_a_crash_at_any_rename(spark, place, monkeypatch, crash_at):
    root, ledger, layout = place
    for n in range(3):
        land(spark, root, ledger, [(i, day(5 + n), [], None) for i in range(n, n + 2)] + [(9, day(5 + n), None, None)] * (n != 1), Run(f"r{n}", day(n + 10)))
    land(spark, root, ledger, [(7, day(20), None, None)], Run("untouched", day(20)))
    land(spark, root, ledger, [(9, day(21), None, None)], Run("only", day(21)))
    before = {f: storage.list_files(spark, f) for f in storage.data_folders(spark, root)}
    rows = lambda: read_committed(spark, layout, ledger.rows(), SPEC.name).select("id", "m", "run_id")
    expected = bag(rows().where("id != 9"))
    gone = spark.createDataFrame([(9,), (None,)], "id int")
    if crash_at is not None:
        real, calls = storage.rename, []

        def rename(spark_, src, dst):
            calls.append(src)
            if len(calls) == crash_at + 1:
                raise RuntimeError("made-up crash")
            real(spark_, src, dst)

        with monkeypatch.context() as patch:
            patch.setattr(erasure.storage, "rename", rename)
            with pytest.raises(RuntimeError):
                erase_rows(spark, layout, gone)
    waiting = erase_rows(spark, layout, gone)
    assert bag(rows()) == expected
    assert len(waiting) == 3 == len(erase_rows(spark, layout, gone))
    kept = [f for f in storage.data_folders(spark, root) if "/_erased/" not in f]
    assert all(9 not in [r.id for r in spark.read.parquet(f).collect()] for f in kept)
    assert not any("run_id=only" in f for f in kept) and find_manifests(spark, root).count() == 4
    for run in ("run_id=untouched", "run_id=r1"):
        assert all(storage.list_files(spark, f) == files for f, files in before.items() if run in f)


# --- types that change between runs -------------------------------------------------------------


def test_runs_with_changed_types_read_as_one_table(spark, place):
    root, ledger, layout = place
    land(spark, root, ledger, spark.sql("select 1 id, timestamp_ntz'2024-01-05' m, array(1) tags, named_struct('a', 1) detail, date'2024-03-10' d, 2147483647 n"))
    land(spark, root, ledger, spark.sql("select 5000000000L id, timestamp_ntz'2024-01-06' m, array(2L) tags, named_struct('a', 2L, 'b', 'x') detail, timestamp_ntz'2024-03-10 02:30:00' d, 1.25BD n"))
    read = lambda: [tuple(r) for r in read_committed(spark, layout, ledger.rows(), SPEC.name).select("id", "tags", "detail.a", "detail.b", "d", F.col("n").cast("string")).orderBy("id").collect()]
    expected = [(1, [1], 1, None, dt.datetime(2024, 3, 10), "2147483647.00"), (5000000000, [2], 2, "x", dt.datetime(2024, 3, 10, 2, 30), "1.25")]
    assert read() == expected
    compact_committed(spark, layout, ledger.rows(), SPEC.name)
    assert read() == expected


def test_tables_of_empty_loads_have_columns(spark, place):
    root, ledger, layout = place
    none = spark.createDataFrame([], ROWS)
    land(spark, root, ledger, none)
    schema = landed_schema(none)
    assert read_committed(spark, layout, ledger.rows(), SPEC.name, schema).columns == schema.names
    assert read_snapshot(spark, layout, landed_schema(none, folder_keys=False)).columns == with_audit(none, SPEC, Run()).columns


# --- a lost ledger ------------------------------------------------------------------------------


@pytest.mark.parametrize("by_name", [False, True])
def test_a_lost_ledger_comes_back_from_manifests(spark, place, tmp_path, by_name):
    root, old, _ = place
    for n in (1, 2, 2):  # the third run finds nothing new
        land(spark, root, old, [(i, day(i), [], None) for i in range(1, n + 1)])
    new = CatalogLedger(spark, f"default.lost_{uuid.uuid4().hex}") if by_name else Ledger(spark, str(tmp_path / "new"))
    new.ensure()
    # Half of the history is there already: only the other half is added.
    new.append([r.asDict() for r in old.rows().where("rows_loaded > 0").limit(1).collect()])
    for _ in range(2):
        new.restore(find_manifests(spark, root))
        assert bag(new.rows()) == bag(old.rows().where("rows_loaded > 0"))
    assert new.cursor(SPEC.name) == old.cursor(SPEC.name) == day(2)


# --- a job from a list of tables ------------------------------------------------------------------


class Slow(TableSource):
    """A source whose first table delivers only after a long wait, in its task or before any task runs."""

    def __init__(self, in_task):
        self.in_task = in_task

    def read(self, spark, name, keys, slices):
        if name.table == "slow" and not self.in_task:
            time.sleep(9)
        wait = F.udf(lambda i: time.sleep(30) or i, "long")
        return spark.range(5).select((wait("id") if name.table == "slow" and self.in_task else F.col("id")).alias("id"))


@pytest.mark.parametrize("in_task", [False, True])
def test_a_table_over_its_time_limit_is_given_up(spark, tmp_path, in_task):
    specs = [TableSpec("c", "dbo", name, "id", None, "full") for name in ("slow", "quick")]
    ledger, root = Ledger(spark, str(tmp_path / "ledger")), str(tmp_path / "landing")
    limit = lambda spec: 2 if spec.source_table == "slow" else 100
    began = time.time()
    slow, quick = load_tables(spark, specs, Slow(in_task), root, ledger, retries=1, pause=0, time_limit=limit)
    assert time.time() - began < 25 and quick.rows_loaded == 5 and not slow.loaded and len(slow.records) == 1
    time.sleep(0 if in_task else 5)  # the source has answered by then
    rows = {r.source_table: (r.load_status, r.rows_loaded) for r in ledger.rows().collect()}
    assert rows == {"slow": (FAILED, 0), "quick": (SUCCESS, 5)} and ledger.rows().count() == 2
    assert not storage.exists(spark, TableLayout.of(root, specs[0]).snapshot_path)
