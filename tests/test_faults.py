"""A failure at each step of a run: the error surfaces, nothing half-done is visible, a retry lands once.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import landfall.plans.load as load_module
from landfall.model import FAILED, SUCCESS, Run, TableSpec
from landfall.plans.increments import read_committed
from landfall.plans.landing import TableLayout, read_snapshot
from landfall.plans.ledger import Ledger
from landfall.sources.tables import FrameSource


class Injected(RuntimeError):
    pass


def _raiser(*args, **kwargs):
    raise Injected("made-up failure")


STEPS = ["observed_write", "write_manifest", "publish", "pre_commit", "ledger_append"]


def _inject(monkeypatch, step):
    if step in ("observed_write", "write_manifest"):
        monkeypatch.setattr(load_module, step, _raiser)
    elif step == "publish":
        real = load_module.storage.rename

        def rename(spark, src, dst):
            # Only the publish of the landed data, not the ledger's own appends.
            if "/_staging/" in src and "/ledger/" not in src:
                raise Injected("made-up failure while publishing")
            return real(spark, src, dst)

        monkeypatch.setattr(load_module.storage, "rename", rename)
    elif step == "ledger_append":
        real_append = Ledger.append

        def append(self, records):
            if records and records[0]["load_status"] == SUCCESS:
                raise Injected("made-up failure before the row is stored")
            return real_append(self, records)

        monkeypatch.setattr(Ledger, "append", append)


@pytest.mark.parametrize("step", STEPS)
def test_incremental_run_fails_cleanly_and_retries_once(spark, tmp_path, monkeypatch, step):
    spec = TableSpec("c", "dbo", "f", "id", "m", "incr")
    rows = [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2))]
    frame = spark.createDataFrame(rows, "id int, m timestamp_ntz")
    source = FrameSource({"f": frame})
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    layout = TableLayout.of(root, spec)
    with monkeypatch.context() as m:
        _inject(m, step)
        with pytest.raises(Injected):
            load_table = load_module.load_table
            load_table(spark, spec, source, root, ledger, Run.named(f"f/{step}/1", dt.datetime(2024, 2, 1)),
                       pre_commit=_raiser if step == "pre_commit" else None)
    assert ledger.cursor(spec.name) is None
    assert [r.load_status for r in ledger.rows().collect()] == [FAILED]
    assert read_committed(spark, layout, ledger.rows(), spec.name) is None
    load_module.load_table(spark, spec, source, root, ledger, Run.named(f"f/{step}/2", dt.datetime(2024, 2, 2)))
    back = read_committed(spark, layout, ledger.rows(), spec.name)
    assert sorted(r.id for r in back.collect()) == [1, 2]
    assert ledger.cursor(spec.name) == dt.datetime(2024, 1, 2)


@pytest.mark.parametrize("step", STEPS)
def test_full_load_failure_keeps_the_previous_snapshot(spark, tmp_path, monkeypatch, step):
    spec = TableSpec("c", "dbo", "s", "id", None, "full")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    layout = TableLayout.of(root, spec)
    first = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    load_module.load_table(spark, spec, FrameSource({"s": first}), root, ledger, Run.named("s/1", dt.datetime(2024, 2, 1)))
    second = spark.createDataFrame([(9,)], "id int")
    with monkeypatch.context() as m:
        _inject(m, step)
        with pytest.raises(Injected):
            load_module.load_table(spark, spec, FrameSource({"s": second}), root, ledger,
                                   Run.named("s/2", dt.datetime(2024, 2, 2)),
                                   pre_commit=_raiser if step == "pre_commit" else None)
    assert sorted(r.id for r in read_snapshot(spark, layout).collect()) == [1, 2, 3]
    statuses = sorted(r.load_status for r in ledger.rows().collect())
    assert statuses == [FAILED, SUCCESS]
    assert ledger.rows().where(F.col("load_status") == FAILED).first().last_watermark_value is None


def test_purge_moves_only_old_uncommitted_folders(spark, tmp_path):
    from landfall.plans import storage
    from landfall.plans.increments import purge_uncommitted
    from landfall.plans.landing import read_increments

    spec = TableSpec("c", "dbo", "p", "id", "m", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    layout = TableLayout.of(root, spec)
    frame = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, m timestamp_ntz")
    load_module.load_table(spark, spec, FrameSource({"p": frame}), root, ledger, Run.named("p/ok", dt.datetime(2024, 2, 1)))
    # Made-up leftovers of crashed runs: one old, one recent.
    for day, run in (("2024-01-15", "crashed-old"), ("2024-03-15", "crashed-new")):
        frame.withColumn("_ingest_run_id", F.lit(run)).write.parquet(
            f"{layout.increments_root}/ingestion_date={day}/run_id={run}")
    moved = purge_uncommitted(spark, layout, ledger.rows, spec.name, dt.date(2024, 3, 1))
    assert moved == ["crashed-old"]
    assert storage.exists(spark, layout.quarantine("ingestion_date=2024-01-15/run_id=crashed-old"))
    runs = sorted(r.run_id for r in read_increments(spark, layout).select("run_id").distinct().collect())
    assert runs == sorted([Run.named("p/ok", dt.datetime(2024, 2, 1)).run_id, "crashed-new"])
