"""Landing runs over small tables built here, covering the run semantics.

All rows below are made up for the tests.
"""

import datetime as dt
import decimal
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.model import FAILED, SUCCESS, InvalidSpec, Run, TableName, TableSpec
from landfall.plans import storage
from landfall.plans.increments import compact_committed, read_committed
from landfall.plans.landing import TableLayout, read_manifests, read_snapshot
from landfall.plans.ledger import Ledger
from landfall.plans.landing_jobs import backfill
from landfall.plans.load import load_table, load_tables
from landfall.sources.tables import FrameSource

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)
SPEC = TableSpec("c1", "dbo", "changing", "id", "modified", "incr", 1)


def ts(day, hour=10, micro=0):
    return dt.datetime(2024, 1, day, hour, 0, 0, micro)


class Boom(RuntimeError):
    pass


def _fail(outcome):
    raise Boom("injected after publishing")


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_changing_table_five_runs(spark, tmp_path, session_zone):
    rows = {1: ("a", ts(1)), 2: ("b", ts(2)), 3: ("c", None)}

    def current():
        data = [(k, v[0], v[1]) for k, v in sorted(rows.items())]
        return spark.createDataFrame(data, SCHEMA)

    source = FrameSource({"changing": current})
    root = str(tmp_path / "landing")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    layout = TableLayout.of(root, SPEC)

    def landed_ids(run):
        df = read_committed(spark, layout, ledger.rows(), SPEC.name)
        if df is None:
            return []
        return sorted(r.id for r in df.where(F.col("_ingest_run_id") == run.run_id).collect())

    # Run 1: first run lands everything, NULL mark included.
    r1 = Run.named("t/1", ts(5, 1))
    out = load_table(spark, SPEC, source, root, ledger, r1)
    assert landed_ids(r1) == [1, 2, 3]
    assert out.record["load_status"] == SUCCESS and out.record["last_watermark_value"] == ts(2)

    # Run 2: update 1, delete 2, inserts at, below and just above the cursor, and a NULL.
    rows[1] = ("a2", ts(3))
    del rows[2]
    rows.update({4: ("d", ts(2)), 5: ("e", ts(1, 12)), 6: ("f", None), 7: ("g", ts(2, micro=1))})
    r2 = Run.named("t/2", ts(6, 1))
    out = load_table(spark, SPEC, source, root, ledger, r2)
    assert landed_ids(r2) == [1, 7]
    assert out.record["last_watermark_value"] == ts(3)

    # Run 3: nothing new; no folder, old mark kept.
    r3 = Run.named("t/3", ts(7, 1))
    out = load_table(spark, SPEC, source, root, ledger, r3)
    assert out.record["rows_loaded"] == 0 and out.record["last_watermark_value"] == ts(3)
    assert not storage.exists(spark, out.record["landing_path"])

    # Run 4: fails after publishing; the original error surfaces.
    rows[8] = ("h", ts(4))
    r4 = Run.named("t/4", ts(8, 1))
    with pytest.raises(Boom):
        load_table(spark, SPEC, source, root, ledger, r4, pre_commit=_fail)
    assert landed_ids(r4) == []
    failed = ledger.rows().where(F.col("run_id") == r4.run_id).collect()
    assert [(r.load_status, r.last_watermark_value) for r in failed] == [(FAILED, None)]
    assert failed[0].error_message.startswith("Boom: injected")
    assert ledger.cursor(SPEC.name) == ts(3)

    # Run 5: the retry lands row 8 once.
    r5 = Run.named("t/5", ts(9, 1))
    out = load_table(spark, SPEC, source, root, ledger, r5)
    assert landed_ids(r5) == [8]
    assert out.record["last_watermark_value"] == ts(4)
    all_rows = read_committed(spark, layout, ledger.rows(), SPEC.name)
    assert all_rows.where(F.col("id") == 8).count() == 1


def test_snapshot_kept_on_empty_and_failed_runs(spark, tmp_path):
    spec = TableSpec("c1", "dbo", "snap", "id", None, "full", 1)
    root = str(tmp_path / "landing")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    layout = TableLayout.of(root, spec)
    sizes = []
    for k, n in enumerate([3, 2, 0, 2]):
        frame = spark.createDataFrame([(i, "x", ts(1)) for i in range(n)], SCHEMA)
        run = Run.named(f"snap/{k}", ts(k + 1))
        if k == 3:
            with pytest.raises(Boom):
                load_table(spark, spec, FrameSource({"snap": frame}), root, ledger, run, pre_commit=_fail)
        else:
            load_table(spark, spec, FrameSource({"snap": frame}), root, ledger, run)
        sizes.append(read_snapshot(spark, layout).count())
    assert sizes == [3, 2, 2, 2]
    runs = {r._ingest_run_id for r in read_snapshot(spark, layout).select("_ingest_run_id").distinct().collect()}
    assert runs == {Run.named("snap/1", ts(2)).run_id}


def test_invalid_specs_log_nothing(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    bad = [
        TableSpec("c", "s", "t", "id", None, "incr"),
        TableSpec("c", "s", "t", "id", "", "incr"),
        TableSpec("c", "s", "t", "id", "m", "Full"),
    ]
    for spec in bad:
        with pytest.raises(InvalidSpec):
            load_table(spark, spec, FrameSource({}), str(tmp_path), ledger)
    assert ledger.rows().count() == 0


def test_missing_source_and_bad_slice_count_fail_the_run(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    missing = TableSpec("c", "s", "nowhere", "id", "m", "incr")
    with pytest.raises(LookupError):
        load_table(spark, missing, FrameSource({}), str(tmp_path), ledger)
    frame = spark.createDataFrame([(1, "a", ts(1))], SCHEMA)
    bad_slices = TableSpec("c", "s", "t", "id", "modified", "incr", "four")
    with pytest.raises(ValueError):
        load_table(spark, bad_slices, FrameSource({"t": frame}), str(tmp_path), ledger)
    statuses = sorted((r.source_table, r.load_status, r.rows_loaded) for r in ledger.rows().collect())
    assert statuses == [("nowhere", FAILED, 0), ("t", FAILED, 0)]


def test_key_string_recorded_verbatim(spark, tmp_path):
    spec = TableSpec("c", "s", "t", " a, ,b ", "modified", "incr", 2)
    assert spec.key_columns == ["a", "b"]
    frame = spark.createDataFrame([(1, "a", ts(1))], SCHEMA)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    load_table(spark, spec, FrameSource({"t": frame}), str(tmp_path / "l"), ledger)
    assert ledger.rows().first().pk_columns == " a, ,b "


def test_name_collisions(spark, tmp_path):
    schema = "id int, _INGEST_RUN_ID string, run_id string, modified timestamp_ntz"
    frame = spark.createDataFrame([(1, "old", "source-run", ts(1))], schema)
    spec = TableSpec("c", "s", "clash", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    run = Run.named("clash", ts(2))
    load_table(spark, spec, FrameSource({"clash": frame}), str(tmp_path / "l"), ledger, run)
    back = read_committed(spark, TableLayout.of(str(tmp_path / "l"), spec), ledger.rows(), spec.name)
    row = back.first()
    assert [c.lower() for c in back.columns].count("_ingest_run_id") == 1
    assert row["_ingest_run_id"] == run.run_id
    assert row["run_id"] == "source-run"


def test_quoted_table_name_loads_and_resumes(spark, tmp_path):
    spec = TableSpec("c", "dbo", "o'brien", "id", "modified", "incr")
    assert spec.name.quoted == "`c`.`dbo`.`o'brien`"
    data = [(1, "a", ts(1))]
    source = FrameSource({"o'brien": lambda: spark.createDataFrame(data, SCHEMA)})
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    assert load_table(spark, spec, source, root, ledger, Run.named("q1", ts(2))).rows_loaded == 1
    data.append((2, "b", ts(3)))
    assert load_table(spark, spec, source, root, ledger, Run.named("q2", ts(4))).rows_loaded == 1


def test_schema_drift_reads_null_for_older_runs(spark, tmp_path):
    spec = TableSpec("c", "dbo", "drift", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    first = spark.createDataFrame([(1, "a", ts(1))], SCHEMA)
    load_table(spark, spec, FrameSource({"drift": first}), root, ledger, Run.named("d1", ts(2)))
    second = spark.createDataFrame([(2, "b", ts(3), 7.5)], "id int, name string, modified timestamp_ntz, extra double")
    load_table(spark, spec, FrameSource({"drift": second}), root, ledger, Run.named("d2", ts(4)))
    back = read_committed(spark, TableLayout.of(root, spec), ledger.rows(), spec.name)
    got = sorted((r.id, r.extra) for r in back.collect())
    assert got == [(1, None), (2, 7.5)]


def test_types_pass_through(spark, tmp_path):
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("amount", T.DecimalType(12, 4)),
            T.StructField("day", T.DateType()),
            T.StructField("blob", T.BinaryType()),
            T.StructField("parts", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])),
            T.StructField("tags", T.ArrayType(T.StringType())),
            T.StructField("props", T.MapType(T.StringType(), T.DoubleType())),
            T.StructField("text", T.StringType()),
        ]
    )
    data = [
        (1, decimal.Decimal("12.3456"), dt.date(2024, 2, 29), b"\x00\xff", Row(a="x", b=None), ["p", None], {"k": 1.5}, " Zoë  "),
        (2, None, None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(data, schema)
    spec = TableSpec("c", "dbo", "types", "id", None, "full")
    root = str(tmp_path / "l")
    load_table(spark, spec, FrameSource({"types": frame}), root, Ledger(spark, str(tmp_path / "ledger")))
    back = read_snapshot(spark, TableLayout.of(root, spec))
    assert back.schema.fields[: len(schema.fields)] == schema.fields
    assert sorted(back.select(*schema.names).collect()) == sorted(frame.collect())


def test_manifest_fields(spark, tmp_path):
    spec = TableSpec("c", "dbo", "m", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    frame = spark.createDataFrame([(1, "a", ts(1, micro=5)), (2, "b", ts(2))], SCHEMA)
    run = Run.named("m1", dt.datetime(2024, 3, 1, 2, 0, 0))
    out = load_table(spark, spec, FrameSource({"m": frame}), root, ledger, run)
    m = read_manifests(spark, [out.published]).first().asDict()
    assert m["rows_loaded"] == 2 and m["last_watermark"] is None
    assert m["new_watermark"] == "2024-01-02 10:00:00"
    assert m["load_timestamp"] == "2024-03-01T02:00:00"
    assert m["landing_path"].endswith(f"/dbo/m/load_type=incr/ingestion_date=2024-03-01/run_id={run.run_id}")
    text = "".join(
        open(p).read()
        for p in __import__("glob").glob(out.published.replace("file:", "") + "/_manifest.json/*.json")
    )
    assert text.count("\n") == 1 and '"last_watermark": null' in text


def test_table_list_isolates_failures_and_refuses_collisions(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a", ts(1))], SCHEMA)
    specs = [
        TableSpec("c1", "dbo", "ok", "id", "modified", "incr", "2"),
        TableSpec("c1", "dbo", "twin", "id", "modified", "incr"),
        TableSpec("c2", "dbo", "twin", "id", "modified", "incr"),
        TableSpec("c1", "dbo", "gone", "id", "modified", "incr", None),
        TableSpec("c1", "dbo", "bad", "id", "", "incr"),
    ]
    source = FrameSource({"ok": frame, "twin": frame})
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    outcomes = load_tables(spark, specs, source, str(tmp_path / "l"), ledger, max_parallel=2)
    got = [(o.spec.source_table, o.accepted, o.loaded, o.rows_loaded) for o in outcomes]
    assert got == [
        ("ok", True, True, 1),
        ("twin", False, False, None),
        ("twin", False, False, None),
        ("gone", True, False, 0),
        ("bad", False, False, None),
    ]
    assert sorted(r.source_table for r in ledger.rows().collect()) == ["gone", "ok"]


def test_table_name_helpers():
    name = TableName("cat", "sch", "t`x")
    assert name.dotted == "cat.sch.t`x"
    assert name.quoted == "`cat`.`sch`.`t``x`"


def test_parallel_runs_count_their_own_rows(spark, tmp_path):
    frames = {f"t{n}": spark.range(n * 100).selectExpr("cast(id as int) id", "'x' name",
                                                        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0,0,0,0,0,0,id) modified")
              for n in range(1, 7)}
    specs = [TableSpec("c", "dbo", name, "id", "modified", "incr") for name in frames]
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    outcomes = load_tables(spark, specs, FrameSource(frames), str(tmp_path / "l"), ledger, max_parallel=6)
    assert [(o.spec.source_table, o.rows_loaded) for o in outcomes] == [(f"t{n}", n * 100) for n in range(1, 7)]
    marks = {r.source_table: r.last_watermark_value for r in ledger.rows().collect()}
    assert marks == {f"t{n}": dt.datetime(2024, 1, 1) + dt.timedelta(seconds=n * 100 - 1) for n in range(1, 7)}


def test_repeated_specs_of_one_table_run_in_turn(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a", ts(1)), (2, "b", ts(2))], SCHEMA)
    spec = TableSpec("c", "dbo", "t", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    outcomes = load_tables(spark, [spec, spec, spec], FrameSource({"t": frame}), str(tmp_path / "l"), ledger,
                           max_parallel=3)
    assert [o.rows_loaded for o in outcomes] == [2, 2, 2]


@pytest.fixture(params=["Europe/Berlin", "America/New_York"])
def driver_zone(spark, request, monkeypatch):
    """Session and driver in one time zone other than UTC."""
    before = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)
    monkeypatch.undo()
    time.tzset()


def test_zoned_marks_do_not_depend_on_the_driver(spark, tmp_path, driver_zone):
    instants = lambda n: spark.range(n).selectExpr("cast(id as int) id", "'x' name", "timestamp_seconds(1735689600 + id * 3600) modified")
    spec = TableSpec("c", "dbo", "t", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    loaded = [load_table(spark, spec, FrameSource({"t": instants(n)}), str(tmp_path / "l"), ledger) for n in (10, 10, 12)]
    assert [o.rows_loaded for o in loaded] == [10, 0, 2]
    assert loaded[0].record["last_watermark_value"] == dt.datetime(2025, 1, 1, 9)


def test_windowed_backfill_lands_undated_rows_once(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a", None), (2, "b", ts(9)), (3, "c", None), (4, "d", ts(20))], SCHEMA)
    spec = TableSpec("c", "dbo", "t", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    runs = backfill(spark, spec, FrameSource({"t": frame}), str(tmp_path / "l"), ledger, ts(1), dt.timedelta(days=5))
    assert [r[2] for r in runs] == [2, 1, 0, 1]
    landed = read_committed(spark, TableLayout.of(str(tmp_path / "l"), spec), ledger.rows(), spec.name)
    assert sorted(r.id for r in landed.collect()) == [1, 2, 3, 4]


def test_success_row_written_despite_an_error_keeps_the_run(spark, tmp_path, monkeypatch):
    spec = TableSpec("c", "dbo", "flaky", "id", "modified", "incr")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    real_append = Ledger.append

    def append_then_fail(self, records):
        real_append(self, records)
        if records and records[0]["load_status"] == SUCCESS:
            raise OSError("made-up timeout after the row was stored")

    monkeypatch.setattr(Ledger, "append", append_then_fail)
    frame = spark.createDataFrame([(1, "a", ts(1))], SCHEMA)
    run = Run.named("flaky", ts(2))
    with pytest.raises(OSError):
        load_table(spark, spec, FrameSource({"flaky": frame}), str(tmp_path / "l"), ledger, run)
    monkeypatch.setattr(Ledger, "append", real_append)
    assert [r.load_status for r in ledger.rows().collect()] == [SUCCESS]
    back = read_committed(spark, TableLayout.of(str(tmp_path / "l"), spec), ledger.rows(), spec.name)
    assert back.count() == 1


def test_full_load_with_a_watermark_seeds_later_incremental_runs(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "l")
    data = [(1, "a", ts(1)), (2, "b", ts(3))]
    source = FrameSource({"seed": lambda: spark.createDataFrame(data, SCHEMA)})
    full = TableSpec("c", "dbo", "seed", "id", "modified", "full")
    out = load_table(spark, full, source, root, ledger, Run.named("seed/1", ts(4)))
    assert out.record["last_watermark_value"] == ts(3)
    manifest = read_manifests(spark, [out.published]).first()
    assert manifest.last_watermark is None and manifest.new_watermark == "2024-01-03 10:00:00"
    # A later full load still ignores the cursor: every row lands again.
    assert load_table(spark, full, source, root, ledger, Run.named("seed/2", ts(5))).rows_loaded == 2
    data.append((3, "c", ts(4)))
    incr = TableSpec("c", "dbo", "seed", "id", "modified", "incr")
    assert load_table(spark, incr, source, root, ledger, Run.named("seed/3", ts(6))).rows_loaded == 1


def test_compaction_splits_a_large_run_and_merges_small_files(spark, tmp_path):
    spec = TableSpec("c", "dbo", "t", "id", "modified", "incr")
    ledger, root = Ledger(spark, str(tmp_path / "ledger")), str(tmp_path / "l")
    rows = spark.range(60_000).selectExpr("cast(id as int) id", "uuid() name", "timestamp_ntz'2024-01-01 00:00:00' modified")
    load_table(spark, spec, FrameSource({"t": rows.repartition(12)}), root, ledger)
    layout = TableLayout.of(root, spec)
    files = lambda: len(read_committed(spark, layout, ledger.rows(), spec.name).inputFiles())
    total = read_committed(spark, layout, ledger.rows(), spec.name).count()
    assert files() == 12
    compact_committed(spark, layout, ledger.rows(), spec.name, bytes_per_file=1_000_000)
    assert 2 <= files() <= 5
    assert read_committed(spark, layout, ledger.rows(), spec.name).count() == total == 60_000
