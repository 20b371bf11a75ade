"""Profiles of the sources and of the table list, used to plan and check landing.

They answer the questions a landing job raises before it runs: how many rows
wait above each cursor, how many rows have no watermark at all, how evenly a
key spreads over read slices, which keys are hot, where to cut a table into
equal watermark ranges, which specs are invalid or collide, and which source
columns clash with the names landing adds.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.expressions import key_parts, ntz
from landfall.functions.slicing import key_slice
from landfall.model import AUDIT_COLUMNS, FOLDER_KEYS, INCR, LOAD_TYPES, Run
from landfall.operators.landing import since, with_audit
from landfall.operators.sketches import distinct_key_estimate, heavy_keys, watermark_cuts
from landfall.plans.ledger import as_ledger, cursors
from landfall.plans.propane import (
    CUSTOMER,
    INCREMENTAL_SPECS,
    JOB_SPECS,
    SOURCE_TABLES,
    TANK,
    TANK_READING,
    erp_source,
    read,
)
from landfall.plans.storage import ensure_checkpoint_dir


def _source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{SOURCE_TABLES[table]}")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- row and key counts per incremental source ---------------------------------------


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and estimated distinct key tuples of each incremental source."""
    frames = []
    for spec in INCREMENTAL_SPECS:
        df = _source(spark, source_dir, spec.source_table)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                distinct_key_estimate(df, spec.key_columns).alias("distinct_keys"),
            ).select(F.lit(spec.source_table).alias("source_table"), "total_rows", "distinct_keys")
        )
    return _union(frames)


NULL_WATERMARK_SQL = """
SELECT 'Customer' AS source_table, COUNT(*) AS total_rows, COUNT(*) - COUNT(ModifiedDate) AS null_watermark_rows FROM customer_master
UNION ALL SELECT 'Tank', COUNT(*), COUNT(*) - COUNT(ModifiedDate) FROM propane_tank
UNION ALL SELECT 'CustomerAddress', COUNT(*), COUNT(*) - COUNT(ModifiedDate) FROM customer_address
UNION ALL SELECT 'TankReading', COUNT(*), COUNT(*) - COUNT(ReadingTimestamp) FROM tank_reading
UNION ALL SELECT 'DeliveryLineItem', COUNT(*), COUNT(*) - COUNT(ModifiedDate) FROM delivery_line
"""


def null_watermark_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per incremental source whose watermark is NULL: they land in a first run only."""
    frames = []
    for spec in INCREMENTAL_SPECS:
        df = _source(spark, source_dir, spec.source_table)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col(spec.watermark).isNull()).alias("null_watermark_rows"),
            ).select(F.lit(spec.source_table).alias("source_table"), "total_rows", "null_watermark_rows")
        )
    return _union(frames)


FRESHNESS_SQL = """
WITH c AS (
  SELECT source_table, MAX(last_watermark_value) AS cursor FROM ingest_ledger
  WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo' AND load_status = 'SUCCESS'
  GROUP BY source_table),
s AS (
  SELECT 'Customer' AS source_table, ModifiedDate AS wm FROM customer_master
  UNION ALL SELECT 'Tank', ModifiedDate FROM propane_tank
  UNION ALL SELECT 'CustomerAddress', ModifiedDate FROM customer_address
  UNION ALL SELECT 'TankReading', ReadingTimestamp FROM tank_reading
  UNION ALL SELECT 'DeliveryLineItem', ModifiedDate FROM delivery_line)
SELECT s.source_table, MAX(s.wm) AS source_max, MAX(c.cursor) AS cursor,
       COUNT(CASE WHEN (c.cursor IS NULL AND s.wm IS NOT NULL) OR s.wm > c.cursor THEN 1 END) AS pending_rows
FROM s LEFT JOIN c ON s.source_table = c.source_table
GROUP BY s.source_table
"""


def watermark_freshness_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest watermark, stored cursor and rows waiting to land, per incremental source.

    The cursors are one value per table, looked up first; each source is then
    scanned once for its maximum and its pending count.
    """
    ledger = as_ledger(read(spark, source_dir, "ingest_ledger"))
    marks = {
        r["source_table"]: r["last_watermark"]
        for r in cursors(ledger)
        .where((F.col("source_catalog") == CUSTOMER.source_catalog) & (F.col("source_schema") == CUSTOMER.source_schema))
        .collect()
    }
    frames = []
    for spec in INCREMENTAL_SPECS:
        df = _source(spark, source_dir, spec.source_table)
        cursor = marks.get(spec.source_table)
        wm = F.col(spec.watermark)
        pending = wm.isNotNull() if cursor is None else wm > ntz(cursor)
        frames.append(
            df.agg(F.max(wm).alias("source_max"), F.count_if(pending).alias("pending_rows")).select(
                F.lit(spec.source_table).alias("source_table"),
                "source_max",
                ntz(cursor).alias("cursor"),
                "pending_rows",
            )
        )
    return _union(frames)


# --- read slices ---------------------------------------------------------------------------


def slice_single_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read slice (of 4) of every Tank row by its key."""
    df = _source(spark, source_dir, "Tank")
    return df.select("TankId", key_slice(["TankId"], 4).alias("slice"))


def slice_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read slice (of 8) of every TankReading row by its three-column key."""
    keys = TANK_READING.key_columns
    df = _source(spark, source_dir, "TankReading")
    return df.select(*keys, key_slice(keys, 8).alias("slice"))


def slice_balance(df: DataFrame, keys: list[str], n: int, label: str) -> DataFrame:
    """Rows per slice 0..n-1 (empty slices included) of one table."""
    spark = df.sparkSession
    counts = df.groupBy(key_slice(keys, n).alias("slice")).agg(F.count(F.lit(1)).alias("rows"))
    slices = spark.range(n).select(F.col("id").cast("int").alias("slice"))
    return slices.join(F.broadcast(counts), ["slice"], "left").select(
        F.lit(label).alias("source_table"), "slice", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def slice_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per read slice for each incremental table of the scheduled job."""
    frames = []
    for spec in JOB_SPECS:
        if spec.load_type != INCR:
            continue
        df = _source(spark, source_dir, spec.source_table)
        frames.append(slice_balance(df, spec.key_columns, spec.slices(), spec.source_table))
    return _union(frames)


# --- hot keys, duplicates, cut points ---------------------------------------------------------


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tanks holding at least 1% of all sensor readings, with their share."""
    df = _source(spark, source_dir, "TankReading")
    return heavy_keys(df, ["TankId"], min_share=0.01)


def approx_watermark_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven ReadingTimestamp cut points splitting the readings into eight equal ranges."""
    df = _source(spark, source_dir, "TankReading")
    return watermark_cuts(df, "ReadingTimestamp", 8)


SOURCE_DUPLICATES_SQL = """
SELECT TankId, SensorId, ReadingTimestamp, COUNT(*) AS copies,
       COUNT(DISTINCT (TankId, SensorId, ReadingTimestamp, LevelPct, TemperatureF, PressurePsi,
                       BatteryVolts, SignalQuality, ReadingSource, AlarmCodes, Diagnostics,
                       InsertedAt)) AS distinct_rows
FROM tank_reading
GROUP BY TankId, SensorId, ReadingTimestamp
HAVING COUNT(*) > 1
"""


def key_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row: copies, and distinct whole rows among them.

    Repeated keys are found on the key columns alone, so only narrow rows are
    shuffled; the wide rows are then fetched for those keys only, through a
    semi-join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Checkpointed: the repeated keys feed the semi-join and the result.
    dup = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    ).checkpoint()
    rows = df.join(dup.select(*keys), list(keys), "left_semi")
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    distinct = rows.groupBy(*keys).agg(F.count_distinct(whole).alias("distinct_rows"))
    return dup.join(distinct, keys).select(*keys, "copies", "distinct_rows")


def source_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor-reading keys held by several rows: repeats, corrections or both."""
    df = _source(spark, source_dir, "TankReading")
    return key_duplicates(df, TANK_READING.key_columns)


# --- table list checks -------------------------------------------------------------------------

SPEC_VALID_SQL = """
SELECT source_catalog, source_schema, source_table,
       (load_type = 'full') OR (load_type = 'incr' AND watermark_column IS NOT NULL AND watermark_column <> '')
         AS valid
FROM table_spec
"""


def spec_validity(specs: DataFrame) -> DataFrame:
    ok_type = F.col("load_type").isin(*LOAD_TYPES)
    has_mark = F.col("watermark_column").isNotNull() & (F.col("watermark_column") != "")
    valid = ok_type & ((F.col("load_type") != INCR) | has_mark)
    return specs.select(
        "source_catalog", "source_schema", "source_table", F.coalesce(valid, F.lit(False)).alias("valid")
    )


def reject_invalid_spec(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each spec of the table list may run at all."""
    return spec_validity(read(spark, source_dir, "table_spec"))


def spec_key_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spec's key columns, parsed from its verbatim key list."""
    specs = read(spark, source_dir, "table_spec")
    return specs.select(
        "source_catalog", "source_schema", "source_table", "pk_columns", key_parts("pk_columns").alias("key_parts")
    )


SPEC_COLLISION_SQL = """
SELECT source_schema, source_table, LIST(DISTINCT source_catalog ORDER BY source_catalog) AS catalogs
FROM table_spec
GROUP BY source_schema, source_table
HAVING COUNT(DISTINCT source_catalog) > 1
"""


def spec_collisions(specs: DataFrame) -> DataFrame:
    grouped = specs.groupBy("source_schema", "source_table").agg(
        F.array_sort(F.collect_set("source_catalog")).alias("catalogs")
    )
    return grouped.where(F.size("catalogs") > 1)


def spec_collision_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Specs that would share a landing folder because the path omits the catalog."""
    return spec_collisions(read(spark, source_dir, "table_spec"))


# Tables whose column names are checked against the names landing adds.
CHECKED_TABLES = (
    "customer_master",
    "customer_address",
    "propane_tank",
    "tank_reading",
    "delivery_line",
    "product_catalog",
    "route_master",
    "price_tier",
    "ingest_ledger",
    "table_spec",
    "address_increment",
)


def reserved_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns named like an audit column (replaced on landing) or a folder key (shadowed on read)."""
    audit = {c.lower() for c in AUDIT_COLUMNS}
    folder = {c.lower() for c in FOLDER_KEYS}
    rows = []
    for name, df in tables.items():
        for col in df.columns:
            kind = "audit" if col.lower() in audit else "folder" if col.lower() in folder else None
            if kind:
                rows.append((name, col, kind))
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("table_name", "column_name", "kind")]
    )
    return spark.createDataFrame(rows, schema)


def reserved_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns whose names clash with audit columns or folder keys."""
    return reserved_columns(spark, {t: read(spark, source_dir, t) for t in CHECKED_TABLES})


# --- single operators on a source ----------------------------------------------------------------

SCAN_SQL = "SELECT * FROM customer_master"


def scan_source_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """erp_sql_catalog.dbo.Customer read by name, every row and column as stored."""
    return erp_source(source_dir).read(spark, CUSTOMER.name, CUSTOMER.key_columns, 1)


INCREMENTAL_FILTER_SQL = "SELECT * FROM customer_master WHERE ModifiedDate > TIMESTAMP '2025-02-01 02:00:00'"


def incremental_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers modified strictly after the mark 2025-02-01 02:00:00."""
    df = scan_source_table(spark, source_dir)
    return since(df, "ModifiedDate", _dt.datetime(2025, 2, 1, 2, 0, 0))


# Run identity used to demonstrate the audit columns.
AUDIT_RUN = Run.named("audit-columns", _dt.datetime(2025, 4, 1, 2, 0, 0, 123456))

AUDIT_SQL = f"""
SELECT *, '{AUDIT_RUN.run_id}' AS _ingest_run_id,
       TIMESTAMP '2025-04-01 02:00:00.123456' AS _ingest_load_ts,
       'incr' AS _ingest_load_type, 'erp_sql_catalog.dbo.Tank' AS _ingest_source_table
FROM propane_tank
"""


def add_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Tank row stamped with one run's id, start, load type and source name."""
    df = erp_source(source_dir).read(spark, TANK.name, TANK.key_columns, 1)
    return with_audit(df, TANK, AUDIT_RUN)


HIGH_WATERMARK_SQL = """
SELECT p AS previous_watermark, COUNT(r.ReadingTimestamp) AS batch_rows,
       COALESCE(MAX(r.ReadingTimestamp), p) AS new_watermark
FROM (VALUES (NULL::TIMESTAMP), (TIMESTAMP '2025-03-15 00:00:00'), (TIMESTAMP '2025-04-01 00:00:00')) v(p)
LEFT JOIN tank_reading r ON p IS NULL OR r.ReadingTimestamp > p
GROUP BY p
"""

# Previous marks whose batches are measured: a first run, mid-March, after the data.
HIGH_WATERMARK_PREVIOUS = (None, _dt.datetime(2025, 3, 15), _dt.datetime(2025, 4, 1))


def batch_marks(df: DataFrame, column: str, previous: tuple) -> DataFrame:
    """For each previous mark P: rows above P and the new mark (largest value, else P).

    All batches are measured in one scan: one conditional count and maximum
    per mark in a single global aggregate.
    """
    aggs = []
    for i, p in enumerate(previous):
        inside = F.lit(True) if p is None else F.col(column) > ntz(p)
        aggs += [
            F.count_if(inside).alias(f"n{i}"),
            F.max(F.when(inside, F.col(column))).alias(f"m{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            ntz(p).alias("previous_watermark"),
            F.col(f"n{i}").cast("long").alias("batch_rows"),
            F.coalesce(F.col(f"m{i}"), ntz(p)).alias("new_watermark"),
        )
        for i, p in enumerate(previous)
    ]
    return one.select(F.inline(F.array(*rows)))


def high_watermark_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """New high-water marks of sensor-reading batches after three previous marks."""
    df = _source(spark, source_dir, "TankReading")
    return batch_marks(df, "ReadingTimestamp", HIGH_WATERMARK_PREVIOUS)
