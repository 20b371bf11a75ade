"""The run ledger: open, append, cursor lookup, concurrent appends, compaction."""

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from landfall.model import LEDGER_SCHEMA, TableName
from landfall.plans.ledger import Ledger, cursors
from landfall.plans import storage


def rec(cat, table, load_type, status, mark, run, day=1):
    return {
        "source_catalog": cat, "source_schema": "dbo", "source_table": table, "pk_columns": "id",
        "watermark_column": "m", "last_watermark_value": mark, "rows_loaded": 1,
        "load_timestamp": dt.datetime(2024, 1, day), "load_type": load_type, "load_status": status,
        "run_id": run, "landing_path": "/x", "error_message": None,
    }


def d(day):
    return dt.datetime(2024, 1, day)


def test_open_is_empty_and_typed_then_keeps_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger")).ensure()
    rows = ledger.rows()
    assert rows.schema == LEDGER_SCHEMA and rows.count() == 0
    ledger.append([rec("c", "t", "full", "SUCCESS", None, "r1")])
    again = Ledger(spark, str(tmp_path / "ledger")).ensure()
    assert [r.run_id for r in again.rows().collect()] == ["r1"]


def test_cursor_is_max_of_successes_by_exact_name(spark, tmp_path):
    # Oldest first: an artificial FAILED mark proves the status filter.
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.append([rec("c1", "t", "incr", "SUCCESS", d(5), "a", 1)])
    ledger.append([rec("c1", "t", "full", "SUCCESS", d(3), "b", 2)])
    ledger.append([rec("c1", "t", "incr", "FAILED", d(9), "c", 3)])
    ledger.append([rec("c1", "t", "full", "SUCCESS", None, "d", 4)])
    ledger.append([rec("c2", "t", "full", "SUCCESS", d(20), "e", 5)])
    ledger.append([rec("c1", "u", "incr", "FAILED", None, "f", 6)])
    assert ledger.cursor(TableName("c1", "dbo", "t")) == d(5)
    assert ledger.cursor(TableName("c2", "dbo", "t")) == d(20)
    assert ledger.cursor(TableName("c1", "dbo", "u")) is None
    assert ledger.cursor(TableName("c1", "dbo", "T")) is None
    table = {(r.source_catalog, r.source_table): r.last_watermark for r in cursors(ledger.rows()).collect()}
    assert table == {("c1", "t"): d(5), ("c2", "t"): d(20), ("c1", "u"): None}


def test_concurrent_appends_lose_nothing(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: ledger.append([rec("c", f"t{i % 3}", "incr", "SUCCESS", d(1), f"r{i}")]), range(24)))
    assert sorted(r.run_id for r in ledger.rows().collect()) == sorted(f"r{i}" for i in range(24))


def test_compaction_keeps_rows_and_cursors(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for i in range(12):
        ledger.append([rec("c", "t", "incr", "SUCCESS", d(1 + i), f"r{i}")])
    ledger.append([rec("c", "t", "incr", "SUCCESS", d(1), "r0")])  # an exact repeat
    before = sorted(tuple(r) for r in ledger.rows().collect())
    late = []

    def append_meanwhile():
        late.append(rec("c", "t", "incr", "FAILED", None, "late"))
        ledger.append(late)

    t = threading.Thread(target=append_meanwhile)
    t.start()
    ledger.compact()
    t.join()
    after = ledger.rows()
    got = sorted(tuple(r) for r in after.where(F.col("run_id") != "late").collect())
    assert got == before
    assert after.where(F.col("run_id") == "late").count() == 1
    assert ledger.cursor(TableName("c", "dbo", "t")) == d(12)
    assert len(ledger.entries()) <= 2
    ledger.append([rec("c", "t", "incr", "SUCCESS", d(13), "r13")])
    ledger.compact()  # moves the folders that the first one replaced
    visible = [p for p in storage.list_dirs(spark, ledger.path) if not storage.name_of(p).startswith("_")]
    assert len(visible) <= 4 and len(ledger.entries()) == 1 and ledger.rows().count() == 15


def test_reads_planned_before_a_compaction_succeed(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for i in range(4):
        ledger.append([rec("c", "t", "incr", "SUCCESS", d(1 + i), f"r{i}")])
    planned = ledger.rows()
    ledger.compact()
    assert planned.count() == ledger.rows().count() == 4
    planned = ledger.rows()
    ledger.append([rec("c", "t", "incr", "SUCCESS", d(9), "r9")])
    ledger.compact()
    assert planned.count() == 4 and ledger.rows().count() == 5


def test_concurrent_compactions_do_not_duplicate_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for i in range(10):
        ledger.append([rec("c", "t", "incr", "SUCCESS", d(1 + i), f"r{i}")])
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(lambda _: ledger.compact(), range(2)))
    assert sum(r is not None for r in results) == 1
    assert sorted(r.run_id for r in ledger.rows().collect()) == sorted(f"r{i}" for i in range(10))


def test_history_is_read_not_copied(spark, tmp_path):
    old = spark.createDataFrame(
        [("c", "dbo", "t", "id", "m", d(5), 1, d(1), "incr", "SUCCESS", "h1", "/x", None)],
        LEDGER_SCHEMA,
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"), history=old).ensure()
    assert ledger.cursor(TableName("c", "dbo", "t")) == d(5)
    ledger.append([rec("c", "t", "incr", "SUCCESS", d(7), "n1", 2)])
    assert ledger.cursor(TableName("c", "dbo", "t")) == d(7)
    assert Ledger(spark, str(tmp_path / "ledger")).rows().count() == 1


def test_interrupted_compaction_is_finished_next_time(spark, tmp_path, monkeypatch):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for i in range(6):
        ledger.append([rec("c", "t", "incr", "SUCCESS", d(1 + i), f"r{i}")])
    ledger.compact()
    ledger.append([rec("c", "t", "incr", "SUCCESS", d(20), "late")])

    # The process stops after moving only some of the replaced folders.
    def move_two(spark, moves, threads=16):
        for move in moves[:2]:
            storage.rename(spark, *move)
        raise OSError("stopped")

    monkeypatch.setattr(storage, "rename_many", move_two)
    with pytest.raises(OSError):
        ledger.compact()
    monkeypatch.undo()
    expected = sorted([f"r{i}" for i in range(6)] + ["late"])
    assert sorted(r.run_id for r in ledger.rows().collect()) == expected
    ledger.compact()
    assert sorted(r.run_id for r in ledger.rows().collect()) == expected
