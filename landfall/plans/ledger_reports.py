"""Reports over the run ledger.

Every report takes the ledger as a DataFrame, so it works on a ledger folder
(``Ledger.rows()``) or any table with the ledger's columns.  Names compare
exactly: 'customer' and 'Customer' are different tables, as are equal names
in different catalogs.  A *run* is a distinct ``run_id``, so exact repeated
rows count once.  Counting runs is done in two aggregation steps (per run,
then per group), which keeps each step a plain partially-aggregated
``groupBy`` instead of an expanded multi-distinct aggregate.

Each ``*_SQL`` constant states the same result in plain SQL over a table
named ``ingest_ledger``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import error_type
from landfall.model import FAILED, SUCCESS
from landfall.plans.ledger import as_ledger, cursors
from landfall.plans.propane import read

TRIPLE = ["source_catalog", "source_schema", "source_table"]



def _ok():
    return F.col("load_status") == SUCCESS


def _failed():
    return F.col("load_status") == FAILED


def ledger_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return as_ledger(read(spark, source_dir, "ingest_ledger"))


# --- cursor per table -------------------------------------------------------

LAST_WATERMARK_SQL = """
SELECT source_catalog, source_schema, source_table,
       MAX(CASE WHEN load_status = 'SUCCESS' THEN last_watermark_value END) AS last_watermark
FROM ingest_ledger
GROUP BY source_catalog, source_schema, source_table
"""


def last_watermark_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's cursor: the largest SUCCESS mark, NULL when it has none."""
    return cursors(ledger_table(spark, source_dir))


# --- runs per table and load type -------------------------------------------

RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT source_catalog, source_schema, source_table, load_type, run_id,
         MAX(CASE WHEN load_status = 'SUCCESS' THEN 1 ELSE 0 END) AS ok,
         MAX(CASE WHEN load_status = 'FAILED' THEN 1 ELSE 0 END) AS bad,
         MAX(CASE WHEN load_status = 'SUCCESS' THEN rows_loaded END) AS n,
         MIN(load_timestamp) AS t0, MAX(load_timestamp) AS t1
  FROM ingest_ledger
  GROUP BY source_catalog, source_schema, source_table, load_type, run_id)
SELECT source_catalog, source_schema, source_table, load_type,
       COUNT(*) AS runs, SUM(ok) AS succeeded, SUM(bad) AS failed,
       COALESCE(SUM(n), 0) AS rows_loaded, MIN(t0) AS first_run, MAX(t1) AS last_run
FROM runs
GROUP BY source_catalog, source_schema, source_table, load_type
"""


def run_history(ledger: DataFrame) -> DataFrame:
    group = [*TRIPLE, "load_type"]
    per_run = ledger.groupBy(*group, "run_id").agg(
        F.max(_ok().cast("int")).alias("ok"),
        F.max(_failed().cast("int")).alias("bad"),
        F.max(F.when(_ok(), F.col("rows_loaded"))).alias("n"),
        F.min("load_timestamp").alias("t0"),
        F.max("load_timestamp").alias("t1"),
    )
    return per_run.groupBy(*group).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("ok").cast("long").alias("succeeded"),
        F.sum("bad").cast("long").alias("failed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.min("t0").alias("first_run"),
        F.max("t1").alias("last_run"),
    )


def ledger_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, successes, failures, rows and first/last run per table and load type."""
    return run_history(ledger_table(spark, source_dir))


# --- most recent run -----------------------------------------------------------

LATEST_RUN_SQL = """
SELECT source_catalog, source_schema, source_table, run_id, load_status, load_timestamp, rows_loaded
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY source_catalog, source_schema, source_table
      ORDER BY load_timestamp DESC, run_id DESC, load_status DESC, rows_loaded DESC) AS rn
  FROM ingest_ledger)
WHERE rn = 1
"""


def latest_run(ledger: DataFrame) -> DataFrame:
    last = F.max(F.struct("load_timestamp", "run_id", "load_status", "rows_loaded")).alias("r")
    return ledger.groupBy(*TRIPLE).agg(last).select(
        *TRIPLE, "r.run_id", "r.load_status", "r.load_timestamp", "r.rows_loaded"
    )


def ledger_latest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's most recent run and its status (ties: the larger run id)."""
    return latest_run(ledger_table(spark, source_dir))


# --- failures by error type --------------------------------------------------------

FAILURE_SUMMARY_SQL = """
SELECT source_catalog, source_schema, source_table,
       TRIM(CASE WHEN POSITION(':' IN error_message) > 0
                 THEN SUBSTRING(error_message, 1, POSITION(':' IN error_message) - 1)
                 ELSE error_message END) AS error_type,
       COUNT(DISTINCT run_id) AS failures,
       MIN(load_timestamp) AS first_failure, MAX(load_timestamp) AS last_failure
FROM ingest_ledger
WHERE load_status = 'FAILED'
GROUP BY 1, 2, 3, 4
"""


def failure_summary(ledger: DataFrame) -> DataFrame:
    failed = ledger.where(_failed()).withColumn("error_type", error_type("error_message"))
    group = [*TRIPLE, "error_type"]
    per_run = failed.groupBy(*group, "run_id").agg(
        F.min("load_timestamp").alias("t0"), F.max("load_timestamp").alias("t1")
    )
    return per_run.groupBy(*group).agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("t0").alias("first_failure"),
        F.max("t1").alias("last_failure"),
    )


def ledger_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed runs per table and error type, with first and last occurrence."""
    return failure_summary(ledger_table(spark, source_dir))


# --- cursor replay -------------------------------------------------------------


def _cursor_by_time(ledger: DataFrame, inclusive: bool) -> DataFrame:
    """Per table and load_timestamp, the cursor from SUCCESS rows at (or before) that time.

    Marks are first reduced to one maximum per (table, load_timestamp), so the
    running maximum handles runs that share a start time exactly; the window
    then runs over one row per distinct start time of a table, which the
    ledger bounds by the number of runs.
    """
    per_time = ledger.where(_ok()).groupBy(*TRIPLE, "load_timestamp").agg(
        F.max("last_watermark_value").alias("m")
    )
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*TRIPLE).orderBy("load_timestamp").rowsBetween(Window.unboundedPreceding, end)
    return per_time.select(*TRIPLE, "load_timestamp", F.max("m").over(w).alias("cursor"))


CURSOR_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingest_ledger WHERE load_status = 'SUCCESS')
SELECT a.source_catalog, a.source_schema, a.source_table, a.run_id, a.load_timestamp,
       a.last_watermark_value,
       (SELECT MAX(b.last_watermark_value) FROM s b
        WHERE b.source_catalog = a.source_catalog AND b.source_schema = a.source_schema
          AND b.source_table = a.source_table AND b.load_timestamp <= a.load_timestamp) AS cursor_after
FROM s a
WHERE a.last_watermark_value IS NOT NULL
"""


def cursor_history(ledger: DataFrame) -> DataFrame:
    runs = (
        ledger.where(_ok() & F.col("last_watermark_value").isNotNull())
        .select(*TRIPLE, "run_id", "load_timestamp", "last_watermark_value")
        .distinct()
    )
    cur = _cursor_by_time(ledger, inclusive=True).withColumnRenamed("cursor", "cursor_after")
    return runs.join(cur, [*TRIPLE, "load_timestamp"], "left").select(
        *TRIPLE, "run_id", "load_timestamp", "last_watermark_value", "cursor_after"
    )


def ledger_cursor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """After every successful run, the cursor its table would resume from."""
    return cursor_history(ledger_table(spark, source_dir))


CURSOR_REGRESSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM ingest_ledger WHERE load_status = 'SUCCESS'),
p AS (
  SELECT a.source_catalog, a.source_schema, a.source_table, a.run_id, a.load_timestamp,
         a.last_watermark_value,
         (SELECT MAX(b.last_watermark_value) FROM s b
          WHERE b.source_catalog = a.source_catalog AND b.source_schema = a.source_schema
            AND b.source_table = a.source_table AND b.load_timestamp < a.load_timestamp) AS prior_cursor
  FROM s a WHERE a.last_watermark_value IS NOT NULL)
SELECT DISTINCT * FROM p WHERE last_watermark_value < prior_cursor
"""


def cursor_regressions(ledger: DataFrame) -> DataFrame:
    runs = (
        ledger.where(_ok() & F.col("last_watermark_value").isNotNull())
        .select(*TRIPLE, "run_id", "load_timestamp", "last_watermark_value")
        .distinct()
    )
    prior = _cursor_by_time(ledger, inclusive=False).withColumnRenamed("cursor", "prior_cursor")
    return (
        runs.join(prior, [*TRIPLE, "load_timestamp"], "left")
        .where(F.col("last_watermark_value") < F.col("prior_cursor"))
        .select(*TRIPLE, "run_id", "load_timestamp", "last_watermark_value", "prior_cursor")
    )


def cursor_regression_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful runs that logged a mark below the cursor already reached."""
    return cursor_regressions(ledger_table(spark, source_dir))


# --- daily volume -------------------------------------------------------------------

VOLUME_BY_DAY_SQL = """
WITH runs AS (
  SELECT source_catalog, source_schema, source_table, CAST(load_timestamp AS DATE) AS load_date,
         run_id,
         MAX(CASE WHEN load_status = 'SUCCESS' THEN 1 ELSE 0 END) AS ok,
         MAX(CASE WHEN load_status = 'SUCCESS' THEN rows_loaded END) AS n
  FROM ingest_ledger
  GROUP BY 1, 2, 3, 4, 5)
SELECT source_catalog, source_schema, source_table, load_date,
       COUNT(*) AS runs, SUM(ok) AS successes, COALESCE(SUM(n), 0) AS rows_loaded
FROM runs
GROUP BY 1, 2, 3, 4
"""


def volume_by_day(ledger: DataFrame) -> DataFrame:
    group = [*TRIPLE, "load_date"]
    per_run = (
        ledger.withColumn("load_date", F.to_date("load_timestamp"))
        .groupBy(*group, "run_id")
        .agg(F.max(_ok().cast("int")).alias("ok"), F.max(F.when(_ok(), F.col("rows_loaded"))).alias("n"))
    )
    return per_run.groupBy(*group).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("ok").cast("long").alias("successes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def run_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows and run counts per table and calendar day of the run."""
    return volume_by_day(ledger_table(spark, source_dir))


# --- unusual run volumes ---------------------------------------------------------------


def volume_anomalies(ledger: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score every successful run's row count against its table's usual volume.

    The usual volume of a (table, load type) is the median of its successful
    runs' row counts and the spread is the median absolute deviation (MAD),
    both robust to the outliers being looked for.  ``robust_z`` is
    0.6745 * (rows - median) / MAD; a run is flagged when ``|robust_z|``
    exceeds ``threshold``.  When MAD is 0 (most runs equal) any other count
    is flagged.  Medians come from ``percentile_approx``, a bounded sketch per
    group.
    """
    group = [*TRIPLE, "load_type"]
    runs = (
        ledger.where(_ok())
        .groupBy(*group, "run_id")
        .agg(F.max("rows_loaded").alias("rows_loaded"), F.max("load_timestamp").alias("load_timestamp"))
    )
    med = runs.groupBy(*group).agg(
        F.percentile_approx("rows_loaded", 0.5, 10_000).alias("median_rows"),
        F.count(F.lit(1)).alias("history_runs"),
    )
    dev = runs.join(med, group).withColumn(
        "absdev", F.abs(F.col("rows_loaded") - F.col("median_rows"))
    )
    mad = dev.groupBy(*group).agg(F.percentile_approx("absdev", 0.5, 10_000).alias("mad_rows"))
    scored = dev.join(mad, group).withColumn(
        "robust_z",
        F.when(F.col("mad_rows") > 0, F.lit(0.6745) * (F.col("rows_loaded") - F.col("median_rows")) / F.col("mad_rows")),
    )
    flag = F.when(
        F.col("mad_rows") > 0, F.abs(F.col("robust_z")) > F.lit(threshold)
    ).otherwise(F.col("rows_loaded") != F.col("median_rows"))
    return scored.select(
        *group,
        "run_id",
        "load_timestamp",
        F.col("rows_loaded").cast("long").alias("rows_loaded"),
        F.col("median_rows").cast("double").alias("median_rows"),
        F.col("mad_rows").cast("double").alias("mad_rows"),
        "history_runs",
        F.col("robust_z").cast("double").alias("robust_z"),
        flag.alias("is_anomaly"),
    )


def run_volume_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful runs scored against their table's usual landed volume."""
    return volume_anomalies(ledger_table(spark, source_dir))
