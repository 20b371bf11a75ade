"""The propane job's landing runs, each in a fresh landing root and ledger.

Every function lands from the ERP tables in ``source_dir`` into a new folder
under the cluster's checkpoint folder (``spark.checkpoint.dir``) and returns
what the run produced, read back from storage.  Runs that resume from the
job's existing history read it (the ``ingest_ledger`` table) as the new
ledger's earlier rows, without copying it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.model import FULL, Run, TableSpec
from landfall.operators.landing import mark_metric, mark_value, with_audit
from landfall.plans import storage
from landfall.plans.cli import run_job
from landfall.plans.landing import TableLayout, landed_schema, read_manifests, read_snapshot
from landfall.plans.ledger import Ledger
from landfall.plans.load import load_table, load_tables, records_frame
from landfall.plans.propane import (
    CUSTOMER,
    CUSTOMER_ADDRESS,
    DELIVERY_LINE,
    JOB_SPECS,
    PRICE_TIER,
    PRODUCT_CATALOG,
    ROUTE,
    SOURCE_TABLES,
    TANK,
    TANK_READING,
    erp_source,
    read,
)
from landfall.sources.tables import TableSource

# Start of the scheduled run that resumes from the job's history.
SCHEDULED_START = _dt.datetime(2025, 4, 1, 2, 0, 0)


@dataclass
class Workspace:
    """A landing root and a ledger in a new folder."""

    spark: SparkSession
    path: str

    @staticmethod
    def new(spark: SparkSession, label: str) -> "Workspace":
        return Workspace(spark, storage.work_dir(spark, label))

    @property
    def root(self) -> str:
        return f"{self.path}/landing"

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.path}/ledger").ensure()

    def ledger_after(self, history: DataFrame) -> Ledger:
        """A new ledger that resumes from earlier runs kept in ``history``."""
        return Ledger(self.spark, f"{self.path}/ledger", history=history).ensure()

    def layout(self, spec: TableSpec) -> TableLayout:
        return TableLayout.of(self.root, spec)


def landed_rows(spark: SparkSession, spec: TableSpec, source: TableSource, run: Run, path: str | None) -> DataFrame:
    """Rows a run published at ``path``; an empty frame of the right shape if none."""
    if path is not None and storage.exists(spark, path):
        return spark.read.parquet(path)
    return with_audit(source.read(spark, spec.name, spec.key_columns, 1), spec, run).limit(0)


def land_scheduled(spark: SparkSession, source_dir: str, spec: TableSpec, label: str) -> DataFrame:
    """One scheduled run of ``spec`` resuming from the job's history; its landed rows."""
    ws = Workspace.new(spark, label)
    ledger = ws.ledger_after(read(spark, source_dir, "ingest_ledger"))
    source = erp_source(source_dir)
    run = Run.named(f"{label}/scheduled", SCHEDULED_START)
    outcome = load_table(spark, spec, source, ws.root, ledger, run)
    return landed_rows(spark, spec, source, run, outcome.published)


def land_customer_incr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled incremental run of Customer."""
    return land_scheduled(spark, source_dir, CUSTOMER, "customer-incr")


def land_tank_incr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled incremental run of Tank."""
    return land_scheduled(spark, source_dir, TANK, "tank-incr")


def land_customer_address_incr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled incremental run of CustomerAddress (two-column key)."""
    return land_scheduled(spark, source_dir, CUSTOMER_ADDRESS, "customer-address-incr")


def land_tank_reading_incr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled incremental run of TankReading (three-column key, 8 slices)."""
    return land_scheduled(spark, source_dir, TANK_READING, "tank-reading-incr")


def land_delivery_line_incr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled incremental run of DeliveryLineItem (non-unique key)."""
    return land_scheduled(spark, source_dir, DELIVERY_LINE, "delivery-line-incr")


def land_full(spark: SparkSession, source_dir: str, spec: TableSpec, label: str) -> DataFrame:
    """A full load into a new root; the snapshot read back."""
    ws = Workspace.new(spark, label)
    run = Run.named(f"{label}/full", SCHEDULED_START)
    source = erp_source(source_dir)
    load_table(spark, spec, source, ws.root, ws.ledger, run)
    columns = landed_schema(source.read(spark, spec.name, [], 1), folder_keys=False)
    return read_snapshot(spark, ws.layout(spec), columns)


def land_product_catalog_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full snapshot of ProductCatalog."""
    return land_full(spark, source_dir, PRODUCT_CATALOG, "product-catalog-full")


def land_route_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full snapshot of Route."""
    return land_full(spark, source_dir, ROUTE, "route-full")


def land_price_tier_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full snapshot of PriceTier (three-column key with a date)."""
    return land_full(spark, source_dir, PRICE_TIER, "price-tier-full")


def land_initial_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental run of Customer: every row, NULL marks included."""
    ws = Workspace.new(spark, "initial-incr")
    source = erp_source(source_dir)
    run = Run.named("initial-incr/first", SCHEDULED_START)
    outcome = load_table(spark, CUSTOMER, source, ws.root, ws.ledger, run)
    return landed_rows(spark, CUSTOMER, source, run, outcome.published)


# --- many tables ---------------------------------------------------------------------------


def land_job_six_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled job: six tables, two at a time, resuming from the job's history.

    Returns the ledger rows the job appended (a retried table shows both
    attempts).
    """
    ws = Workspace.new(spark, "job-six-tables")
    ledger = ws.ledger_after(read(spark, source_dir, "ingest_ledger"))
    outcomes = load_tables(
        spark, JOB_SPECS, erp_source(source_dir), ws.root, ledger, max_parallel=2, retries=1
    )
    ids = [rec["run_id"] for o in outcomes for rec in o.records]
    return ledger.rows().where(F.col("run_id").isin(ids))


def specs_from_table(specs: DataFrame) -> list[TableSpec]:
    """Table specs from a table-list table (all text columns, as in a job file).

    The list is configuration, one row per table, so it is read on the driver.
    """
    return [
        TableSpec(
            r["source_catalog"],
            r["source_schema"],
            r["source_table"],
            r["pk_columns"],
            r["watermark_column"] or None,
            r["load_type"],
            r["num_partitions"],
        )
        for r in specs.collect()
    ]


TABLE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("source_catalog", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def land_table_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spec of the table list into one root and an empty shared ledger; one outcome row each."""
    specs = specs_from_table(read(spark, source_dir, "table_spec"))
    ws = Workspace.new(spark, "table-list")
    outcomes = load_tables(spark, specs, erp_source(source_dir), ws.root, ws.ledger, max_parallel=2)
    rows = [
        (o.spec.source_catalog, o.spec.source_schema, o.spec.source_table, o.accepted, o.loaded,
         o.rows_loaded)
        for o in outcomes
    ]
    return spark.createDataFrame(rows, TABLE_LIST_SCHEMA)


def land_from_job_arguments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tank landed from the scheduler's text arguments; the run's ledger row."""
    ws = Workspace.new(spark, "job-arguments")
    argv = [
        "--source_catalog=erp_sql_catalog",
        "--source_schema=dbo",
        "--source_table=Tank",
        "--pk_columns=TankId",
        "--watermark_column=ModifiedDate",
        "--load_type=incr",
        "--num_partitions=4",
        f"--landing_path={ws.root}",
        f"--watermark_state_table={ws.path}/ledger",
    ]
    status, outcome = run_job(spark, argv, erp_source(source_dir))
    if status != 0 or outcome is None:
        raise RuntimeError(f"the run ended with status {status}")
    return records_frame(spark, [outcome.record])


# --- the ledger through single runs -----------------------------------------------------------


def ledger_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open a new ledger, record one full load of Route, open it again."""
    ws = Workspace.new(spark, "ledger-open")
    first = Ledger(spark, f"{ws.path}/ledger").ensure()
    if first.rows().count() != 0:
        raise RuntimeError("a new ledger must start empty")
    run = Run.named("ledger-open/route", SCHEDULED_START)
    load_table(spark, ROUTE, erp_source(source_dir), ws.root, first, run)
    return Ledger(spark, f"{ws.path}/ledger").ensure().rows()


def ledger_record_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger after a full ProductCatalog load and a first incremental Tank load."""
    ws = Workspace.new(spark, "ledger-success")
    ledger = ws.ledger
    source = erp_source(source_dir)
    load_table(spark, PRODUCT_CATALOG, source, ws.root, ledger, Run.named("ledger-success/1", SCHEDULED_START))
    later = SCHEDULED_START + _dt.timedelta(hours=1)
    load_table(spark, TANK, source, ws.root, ledger, Run.named("ledger-success/2", later))
    return ledger.rows()


# A table the job lists but the source does not hold.
MISSING_SPEC = TableSpec("erp_sql_catalog", "dbo", "RouteStop", "RouteId,StopSeq", "ModifiedDate", "incr", 1)


def ledger_record_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run of a table the source lacks: the FAILED row it logs."""
    ws = Workspace.new(spark, "ledger-failure")
    ledger = ws.ledger_after(read(spark, source_dir, "ingest_ledger"))
    run = Run.named("ledger-failure/route-stop", SCHEDULED_START)
    try:
        load_table(spark, MISSING_SPEC, erp_source(source_dir), ws.root, ledger, run)
    except Exception:
        pass
    else:
        raise RuntimeError("a run of a missing source must fail")
    return ledger.rows().where(F.col("run_id") == run.run_id)


BATCH_COUNT_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("rows_loaded", "manifest_rows", "rows_read_back")]
)


def batch_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full load of CustomerAddress: the count in its ledger row, manifest and snapshot."""
    ws = Workspace.new(spark, "batch-count")
    spec = TableSpec(CUSTOMER_ADDRESS.source_catalog, CUSTOMER_ADDRESS.source_schema,
                     CUSTOMER_ADDRESS.source_table, CUSTOMER_ADDRESS.pk_columns, None, FULL, 1)
    run = Run.named("batch-count/full", SCHEDULED_START)
    source = erp_source(source_dir)
    done = load_table(spark, spec, source, ws.root, ws.ledger, run)
    layout = ws.layout(spec)
    columns = landed_schema(source.read(spark, spec.name, [], 1), folder_keys=False)
    logged = ws.ledger.rows().where(F.col("run_id") == run.run_id).select("rows_loaded")
    # An empty load leaves neither manifest nor snapshot.
    manifest = read_manifests(spark, [done.published] if done.published else []).where(F.col("run_id") == run.run_id)
    landed = read_snapshot(spark, layout, columns).where(F.col("_ingest_run_id") == run.run_id)
    return (
        logged.agg(F.max("rows_loaded").alias("rows_loaded"))
        .crossJoin(manifest.agg(F.coalesce(F.max("rows_loaded"), F.lit(0)).alias("manifest_rows")))
        .crossJoin(landed.agg(F.count(F.lit(1)).alias("rows_read_back")))
        .select(*[F.col(f.name).cast("long") for f in BATCH_COUNT_SCHEMA.fields])
    )


EMPTY_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("last_watermark_value", T.TimestampNTZType()),
        T.StructField("load_status", T.StringType()),
        T.StructField("folder_exists", T.BooleanType()),
        T.StructField("manifest_exists", T.BooleanType()),
    ]
)


def empty_batch_skip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two incremental Customer runs on an unchanged source: the second lands nothing."""
    ws = Workspace.new(spark, "empty-batch")
    ledger = ws.ledger
    source = erp_source(source_dir)
    out = []
    for i, hour in enumerate((2, 3), start=1):
        run = Run.named(f"empty-batch/{i}", SCHEDULED_START.replace(hour=hour))
        done = load_table(spark, CUSTOMER, source, ws.root, ledger, run)
        path = done.record["landing_path"]
        out.append(
            (
                run.run_id,
                done.record["rows_loaded"],
                done.record["last_watermark_value"],
                done.record["load_status"],
                storage.exists(spark, path),
                storage.exists(spark, f"{path}/_manifest.json"),
            )
        )
    return spark.createDataFrame(out, EMPTY_BATCH_SCHEMA)


# --- bounded and windowed runs ------------------------------------------------------------------

RUN_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("run_index", T.IntegerType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("last_watermark_value", T.TimestampNTZType()),
    ]
)

UNTIL_BOUND = _dt.datetime(2025, 2, 1)


def land_incremental_until(spark: SparkSession, source_dir: str) -> DataFrame:
    """TankReading landed up to 2025-02-01, then the rest in an unbounded run."""
    ws = Workspace.new(spark, "incremental-until")
    source = erp_source(source_dir)
    out = []
    for i, bound in enumerate((UNTIL_BOUND, None), start=1):
        run = Run.named(f"incremental-until/{i}", SCHEDULED_START + _dt.timedelta(hours=i))
        rec = load_table(spark, TANK_READING, source, ws.root, ws.ledger, run, until=bound).record
        out.append((i, rec["rows_loaded"], rec["last_watermark_value"]))
    return spark.createDataFrame(out, RUN_INDEX_SCHEMA)


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("run_index", T.IntegerType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("last_watermark_value", T.TimestampNTZType()),
    ]
)


def backfill(
    spark: SparkSession,
    spec: TableSpec,
    source: TableSource,
    root: str,
    ledger: Ledger,
    start: _dt.datetime,
    step: _dt.timedelta,
    clock=None,
) -> list[tuple]:
    """Land a table in successive bounded runs, window k ending at ``start + k * step``.

    Each run is an ordinary incremental run with an upper bound, so it lands
    the rows strictly above the cursor and at most the window end.  The runs
    stop after the first window that reaches the largest watermark present
    when the backfill starts.  Restarting resumes at the first window ending
    after the cursor, so a stopped backfill continues where it left off.
    Returns (run_index, window_end, rows_loaded, mark) per run.
    """
    rows = source.read(spark, spec.name, spec.key_columns, spec.slices())
    top = mark_value(rows.agg(mark_metric(rows, spec.watermark)).first()[0])
    if top is None:
        top = start  # rows without a watermark land in the first window
    cursor = ledger.cursor(spec.name)
    k = 1
    if cursor is not None:
        while start + k * step <= cursor:
            k += 1
    out = []
    while True:
        window_end = start + k * step
        run = clock(k) if clock else Run()
        rec = load_table(spark, spec, source, root, ledger, run, until=window_end).record
        out.append((k, window_end, rec["rows_loaded"], rec["last_watermark_value"]))
        if window_end >= top:
            return out
        k += 1


def backfill_in_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """TankReading landed in one-week windows from 2025-01-01 until caught up."""
    ws = Workspace.new(spark, "backfill")
    start = _dt.datetime(2025, 1, 1)
    runs = backfill(
        spark,
        TANK_READING,
        erp_source(source_dir),
        ws.root,
        ws.ledger,
        start,
        _dt.timedelta(days=7),
        clock=lambda k: Run.named(f"backfill/{k}", SCHEDULED_START + _dt.timedelta(minutes=k)),
    )
    return spark.createDataFrame(runs, BACKFILL_SCHEMA)


# --- rows daily runs never land -------------------------------------------------------------------


def missed_by_schedule(
    df: DataFrame,
    watermark: str,
    arrived: str,
    first_run: _dt.datetime,
    last_run: _dt.datetime,
    keep: list[str],
) -> DataFrame:
    """Rows that daily incremental runs (at ``first_run``'s time of day) never land.

    A row is first seen by the first run at or after its arrival time.  The
    cursor at a run is the largest watermark landed before it, which equals
    the largest watermark among all rows seen by earlier runs (a row that was
    skipped lies at or below the cursor, so it never raises it).  So: one
    aggregate per run day, a running maximum over the run days (one row per
    day, so the table is bounded by the schedule's length and broadcast), and
    a join back.  The first run lands everything; rows arriving after the
    last run are not seen at all.
    """
    offset = F.expr(f"INTERVAL {first_run.hour * 3600 + first_run.minute * 60 + first_run.second} SECONDS")
    arrival = F.col(arrived)
    # The run day: the day whose run time is the first at or after arrival.
    day = F.date_add(F.to_date(arrival - offset - F.expr("INTERVAL 1 MICROSECOND")), 1)
    first_day = F.lit(first_run.date())
    run_day = F.greatest(day, first_day)
    seen = df.withColumn("__day", run_day).where(F.col("__day") <= F.lit(last_run.date()))
    per_day = seen.groupBy("__day").agg(F.max(watermark).alias("__m"))
    # One row per run day: a single-partition window over the schedule is bounded.
    w = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    cursor = per_day.select("__day", F.max("__m").over(w).alias("cursor"))
    return (
        seen.join(F.broadcast(cursor), ["__day"])
        .where(F.col("cursor").isNotNull() & (F.col(watermark) <= F.col("cursor")))
        .select(*keep, "cursor")
    )


def late_rows_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor readings that daily 02:00 runs from 2025-01-01 to 2025-04-20 never land."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{SOURCE_TABLES['TankReading']}")
    return missed_by_schedule(
        df,
        "ReadingTimestamp",
        "InsertedAt",
        _dt.datetime(2025, 1, 1, 2, 0, 0),
        _dt.datetime(2025, 4, 20, 2, 0, 0),
        ["TankId", "SensorId", "ReadingTimestamp", "InsertedAt"],
    )


# --- the same results stated in SQL over the source tables -------------------------------------


def _scheduled_sql(table_file: str, spec: TableSpec, label: str) -> str:
    run = Run.named(f"{label}/scheduled", SCHEDULED_START)
    cursor = f"""(SELECT MAX(last_watermark_value) FROM ingest_ledger
      WHERE source_catalog = '{spec.source_catalog}' AND source_schema = '{spec.source_schema}'
        AND source_table = '{spec.source_table}' AND load_status = 'SUCCESS')"""
    return f"""
SELECT s.*, '{run.run_id}' AS _ingest_run_id, TIMESTAMP '{SCHEDULED_START}' AS _ingest_load_ts,
       '{spec.load_type}' AS _ingest_load_type, '{spec.name.dotted}' AS _ingest_source_table
FROM {table_file} s
WHERE {cursor} IS NULL OR s.{spec.watermark} > {cursor}
"""


def _full_sql(table_file: str, spec: TableSpec, label: str, suffix: str = "full") -> str:
    run = Run.named(f"{label}/{suffix}", SCHEDULED_START)
    return f"""
SELECT s.*, '{run.run_id}' AS _ingest_run_id, TIMESTAMP '{SCHEDULED_START}' AS _ingest_load_ts,
       '{spec.load_type}' AS _ingest_load_type, '{spec.name.dotted}' AS _ingest_source_table
FROM {table_file} s
"""


CUSTOMER_INCR_SQL = _scheduled_sql("customer_master", CUSTOMER, "customer-incr")
TANK_INCR_SQL = _scheduled_sql("propane_tank", TANK, "tank-incr")
ADDRESS_INCR_SQL = _scheduled_sql("customer_address", CUSTOMER_ADDRESS, "customer-address-incr")
TANK_READING_INCR_SQL = _scheduled_sql("tank_reading", TANK_READING, "tank-reading-incr")
DELIVERY_LINE_INCR_SQL = _scheduled_sql("delivery_line", DELIVERY_LINE, "delivery-line-incr")
PRODUCT_CATALOG_FULL_SQL = _full_sql("product_catalog", PRODUCT_CATALOG, "product-catalog-full")
ROUTE_FULL_SQL = _full_sql("route_master", ROUTE, "route-full")
PRICE_TIER_FULL_SQL = _full_sql("price_tier", PRICE_TIER, "price-tier-full")
INITIAL_INCR_SQL = _full_sql("customer_master", CUSTOMER, "initial-incr", "first")

LATE_ROWS_SQL = """
WITH r AS (
  SELECT *, GREATEST(CAST(InsertedAt - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) + 1,
                     DATE '2025-01-01') AS run_day
  FROM tank_reading),
s AS (SELECT * FROM r WHERE run_day <= DATE '2025-04-20'),
d AS (SELECT run_day, MAX(ReadingTimestamp) AS m FROM s GROUP BY run_day),
c AS (SELECT run_day, MAX(m) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
      FROM d)
SELECT s.TankId, s.SensorId, s.ReadingTimestamp, s.InsertedAt, c.cursor
FROM s JOIN c ON s.run_day = c.run_day
WHERE s.ReadingTimestamp <= c.cursor
"""


# --- what the landing root holds ------------------------------------------------------------------


def storage_report(spark: SparkSession, layout: TableLayout, table: str) -> DataFrame:
    """Files, bytes and rows per landed folder of one table (snapshot or increment).

    Read from Spark's per-file metadata columns, so the report is one pass
    over the landed files, however many folders there are; many small files
    in a folder mark it for compaction.
    """
    frames = []
    for load_type, path in (("full", layout.snapshot_path), ("incr", layout.increments_root)):
        if not storage.exists(spark, path):
            continue
        df = spark.read.option("mergeSchema", "true").parquet(path)
        if load_type == "incr":
            folder = df.select(F.col("ingestion_date"), F.col("run_id"), F.col("_metadata.file_path").alias("f"),
                               F.col("_metadata.file_size").alias("s"))
        else:
            folder = df.select(F.lit(None).cast("date").alias("ingestion_date"), F.lit(None).cast("string").alias("run_id"),
                               F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = folder.groupBy("ingestion_date", "run_id", "f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        frames.append(
            per_file.groupBy("ingestion_date", "run_id").agg(
                F.count(F.lit(1)).alias("files"), F.sum("s").alias("bytes"), F.sum("n").alias("rows")
            ).select(F.lit(table).alias("source_table"), F.lit(load_type).alias("load_type"),
                     "ingestion_date", "run_id", "files", "bytes", "rows")
        )
    if not frames:
        return spark.createDataFrame([], "source_table string, load_type string, ingestion_date date, "
                                         "run_id string, files long, bytes long, rows long")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the scheduled job's six tables, then report files, bytes and rows per landed folder."""
    ws = Workspace.new(spark, "file-report")
    ledger = ws.ledger_after(read(spark, source_dir, "ingest_ledger"))
    load_tables(spark, JOB_SPECS, erp_source(source_dir), ws.root, ledger, max_parallel=2, retries=1)
    reports = [storage_report(spark, ws.layout(spec), spec.source_table) for spec in JOB_SPECS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
