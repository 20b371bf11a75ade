"""Reading, checking and maintaining a table's landed increments.

*Committed* rows are increment rows whose ``_ingest_run_id`` has a SUCCESS
ledger row for the table.  Folders of failed or crashed runs (orphans) stay
on disk until purged, so every consumer reads through ``committed``: a
left-semi join with the table's committed run ids.  That side is one row per
run of one table, so it is broadcast after a size check and the join adds no
shuffle of the increments.

The DataFrame functions take the increments and the ledger as DataFrames;
the ``(spark, source_dir)`` functions apply them to the landed CustomerAddress
increments and the run ledger kept as Parquet tables in ``source_dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.expressions import mark_as_text, ntz
from landfall.model import AUDIT_COLUMNS, FAILED, LOAD_TS_COL, RUN_ID_COL, INCR, TableName
from landfall.operators.keyed import (
    distinct_versions,
    having,
    latest_per_key,
    reconcile,
    snapshot_history,
    version_history,
)
from landfall.plans import storage
from landfall.plans.bronze import CurrentStateTable
from landfall.plans.landing import TableLayout, read_manifests, read_together
from landfall.plans.ledger import as_ledger, committed_run_ids, success_rows
from landfall.plans.propane import ADDRESS, ADDRESS_COLUMNS, ADDRESS_KEYS, read

# Latest version first: the later landing, then the later modification (NULL lowest).
LATEST_ORDER = [LOAD_TS_COL, "ModifiedDate"]


def committed(increments: DataFrame, ledger: DataFrame, name: TableName) -> DataFrame:
    """Increment rows of runs the ledger records as SUCCESS for ``name``."""
    ids = committed_run_ids(ledger, name).withColumnRenamed("run_id", RUN_ID_COL)
    return having(increments, ids, RUN_ID_COL)


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read(spark, source_dir, "address_increment"), as_ledger(read(spark, source_dir, "ingest_ledger"))


def committed_address_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    inc, ledger = _inputs(spark, source_dir)
    return committed(inc, ledger, ADDRESS)


COMMITTED_SQL = """
SELECT * FROM address_increment
WHERE _ingest_run_id IN (
  SELECT run_id FROM ingest_ledger
  WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
    AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS')
"""


def read_committed_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed CustomerAddress rows of committed runs only, all 18 columns as landed."""
    return committed_address_rows(spark, source_dir)


# --- point-in-time reads -----------------------------------------------------------


def run_start(
    ledger: DataFrame,
    name: TableName,
    after: _dt.datetime | None = None,
    before: _dt.datetime | None = None,
    earliest: bool = True,
):
    """Start time of the earliest (or latest) committed run in a time range, or None."""
    runs = success_rows(ledger, name)
    if after is not None:
        runs = runs.where(F.col("load_timestamp") >= ntz(after))
    if before is not None:
        runs = runs.where(F.col("load_timestamp") < ntz(before))
    agg = F.min("load_timestamp") if earliest else F.max("load_timestamp")
    return runs.agg(agg.alias("t")).first()["t"]


COMMITTED_SINCE_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
x AS (SELECT MIN(load_timestamp) AS t FROM ingest_ledger
      WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
        AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS'
        AND load_timestamp >= TIMESTAMP '2025-03-01 00:00:00')
SELECT c.* FROM c, x WHERE c._ingest_load_ts > x.t
"""


def committed_since(increments: DataFrame, ledger: DataFrame, name: TableName, start) -> DataFrame:
    """Committed rows landed strictly after ``start`` (a run's start time)."""
    rows = committed(increments, ledger, name)
    if start is None:
        return rows.limit(0)
    return rows.where(F.col(LOAD_TS_COL) > ntz(start))


def committed_increments_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a consumer that last read the first March run still has to read."""
    inc, ledger = _inputs(spark, source_dir)
    start = run_start(ledger, ADDRESS, after=_dt.datetime(2025, 3, 1))
    return committed_since(inc, ledger, ADDRESS, start)


AS_OF_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
x AS (SELECT MAX(load_timestamp) AS t FROM ingest_ledger
      WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
        AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS'
        AND load_timestamp < TIMESTAMP '2025-02-16 00:00:00'),
r AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY CustomerId, AddressId
        ORDER BY _ingest_load_ts DESC, ModifiedDate DESC NULLS LAST) AS rn
      FROM c, x WHERE c._ingest_load_ts <= x.t)
SELECT CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode, PostalCode,
       Latitude, Longitude, IsPrimary, ModifiedDate, _ingest_run_id, _ingest_load_ts
FROM r WHERE rn = 1
"""


def state_as_of(increments: DataFrame, ledger: DataFrame, name: TableName, keys, columns, until):
    """Latest committed version per key among rows landed at or before ``until``."""
    rows = committed(increments, ledger, name)
    rows = rows.where(F.col(LOAD_TS_COL) <= ntz(until)) if until is not None else rows.limit(0)
    return latest_per_key(rows.select(*columns, RUN_ID_COL, LOAD_TS_COL), keys, LATEST_ORDER)


def increments_as_of_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerAddress as it stood after the last committed run before 2025-02-16."""
    inc, ledger = _inputs(spark, source_dir)
    start = run_start(ledger, ADDRESS, before=_dt.datetime(2025, 2, 16), earliest=False)
    return state_as_of(inc, ledger, ADDRESS, ADDRESS_KEYS, ADDRESS_COLUMNS, start)


# --- current state, history, dedup ---------------------------------------------------

LATEST_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
r AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY CustomerId, AddressId
        ORDER BY _ingest_load_ts DESC, ModifiedDate DESC NULLS LAST) AS rn FROM c)
SELECT CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode, PostalCode,
       Latitude, Longitude, IsPrimary, ModifiedDate, _ingest_run_id, _ingest_load_ts
FROM r WHERE rn = 1
"""


def latest_committed(increments: DataFrame, ledger: DataFrame, name: TableName, keys, columns):
    rows = committed(increments, ledger, name).select(*columns, RUN_ID_COL, LOAD_TS_COL)
    return latest_per_key(rows, keys, LATEST_ORDER)


def bronze_latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current image of CustomerAddress: the latest committed version of each key."""
    inc, ledger = _inputs(spark, source_dir)
    return latest_committed(inc, ledger, ADDRESS, ADDRESS_KEYS, ADDRESS_COLUMNS)


DEDUP_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
r AS (SELECT c.*, ROW_NUMBER() OVER (
        PARTITION BY CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode,
                     PostalCode, Latitude, Longitude, IsPrimary, ModifiedDate
        ORDER BY _ingest_load_ts, _ingest_run_id) AS rn FROM c)
SELECT CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode, PostalCode,
       Latitude, Longitude, IsPrimary, ModifiedDate, _ingest_run_id, _ingest_load_ts
FROM r WHERE rn = 1
"""


def dedup_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct landed version, the first landing of it kept."""
    rows = committed_address_rows(spark, source_dir).select(*ADDRESS_COLUMNS, RUN_ID_COL, LOAD_TS_COL)
    return distinct_versions(rows, ADDRESS_COLUMNS, [LOAD_TS_COL, RUN_ID_COL])


ADDRESS_ATTRIBUTES = [
    "AddressType",
    "Line1",
    "Line2",
    "City",
    "StateCode",
    "PostalCode",
    "Latitude",
    "Longitude",
    "IsPrimary",
]


SCD2_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
d AS (SELECT DISTINCT CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode, PostalCode, Latitude, Longitude, IsPrimary, ModifiedDate, _ingest_load_ts FROM c),
l AS (
  SELECT *, ROW_NUMBER() OVER w AS rn,
         LAG(AddressType) OVER w AS p_AddressType,
         LAG(Line1) OVER w AS p_Line1,
         LAG(Line2) OVER w AS p_Line2,
         LAG(City) OVER w AS p_City,
         LAG(StateCode) OVER w AS p_StateCode,
         LAG(PostalCode) OVER w AS p_PostalCode,
         LAG(Latitude) OVER w AS p_Latitude,
         LAG(Longitude) OVER w AS p_Longitude,
         LAG(IsPrimary) OVER w AS p_IsPrimary
  FROM d
  WINDOW w AS (PARTITION BY CustomerId, AddressId
               ORDER BY _ingest_load_ts NULLS FIRST, ModifiedDate NULLS FIRST, AddressType NULLS FIRST, Line1 NULLS FIRST, Line2 NULLS FIRST, City NULLS FIRST, StateCode NULLS FIRST, PostalCode NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, IsPrimary NULLS FIRST)),
s AS (SELECT * FROM l WHERE rn = 1 OR AddressType IS DISTINCT FROM p_AddressType OR Line1 IS DISTINCT FROM p_Line1 OR Line2 IS DISTINCT FROM p_Line2 OR City IS DISTINCT FROM p_City OR StateCode IS DISTINCT FROM p_StateCode OR PostalCode IS DISTINCT FROM p_PostalCode OR Latitude IS DISTINCT FROM p_Latitude OR Longitude IS DISTINCT FROM p_Longitude OR IsPrimary IS DISTINCT FROM p_IsPrimary)
SELECT CustomerId, AddressId, AddressType, Line1, Line2, City, StateCode, PostalCode, Latitude, Longitude, IsPrimary, ModifiedDate,
       _ingest_load_ts AS valid_from,
       LEAD(_ingest_load_ts) OVER (PARTITION BY CustomerId, AddressId
           ORDER BY _ingest_load_ts NULLS FIRST, ModifiedDate NULLS FIRST, AddressType NULLS FIRST, Line1 NULLS FIRST, Line2 NULLS FIRST, City NULLS FIRST, StateCode NULLS FIRST, PostalCode NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, IsPrimary NULLS FIRST) AS valid_to,
       LEAD(_ingest_load_ts) OVER (PARTITION BY CustomerId, AddressId
           ORDER BY _ingest_load_ts NULLS FIRST, ModifiedDate NULLS FIRST, AddressType NULLS FIRST, Line1 NULLS FIRST, Line2 NULLS FIRST, City NULLS FIRST, StateCode NULLS FIRST, PostalCode NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, IsPrimary NULLS FIRST) IS NULL AS is_current
FROM s
"""


def scd2_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each address key: one row per version with its validity."""
    rows = committed_address_rows(spark, source_dir)
    return version_history(
        rows,
        ADDRESS_KEYS,
        ADDRESS_ATTRIBUTES,
        order=[LOAD_TS_COL, "ModifiedDate"],
        carried=["ModifiedDate"],
    )


DUPLICATE_KEYS_SQL = f"""
WITH c AS ({COMMITTED_SQL})
SELECT CustomerId, AddressId, COUNT(*) AS copies, COUNT(DISTINCT _ingest_run_id) AS runs,
       COUNT(DISTINCT ModifiedDate) + MAX(CASE WHEN ModifiedDate IS NULL THEN 1 ELSE 0 END) AS versions
FROM c GROUP BY CustomerId, AddressId HAVING COUNT(*) > 1
"""


def duplicate_keys(rows: DataFrame, keys: Sequence[str], run_col: str, version_col: str) -> DataFrame:
    """Keys landed more than once: copies, distinct runs, distinct versions (NULL one value)."""
    per = rows.groupBy(*keys, run_col, version_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy(*keys)
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count_distinct(run_col).alias("runs"),
            (F.count_distinct(version_col) + F.max(F.col(version_col).isNull().cast("long"))).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def landed_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address keys landed more than once, with how many runs and versions."""
    return duplicate_keys(committed_address_rows(spark, source_dir), ADDRESS_KEYS, RUN_ID_COL, "ModifiedDate")


# --- folders, orphans and reconciliation ---------------------------------------------

FOLDER_COUNTS_SQL = """
SELECT i.ingestion_date, i.run_id, COUNT(*) AS rows,
       BOOL_OR(s.run_id IS NOT NULL) AS committed
FROM address_increment i
LEFT JOIN (SELECT DISTINCT run_id FROM ingest_ledger
           WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
             AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS') s
  ON i.run_id = s.run_id
GROUP BY i.ingestion_date, i.run_id
"""


def folder_counts(increments: DataFrame, ledger: DataFrame, name: TableName) -> DataFrame:
    counts = increments.groupBy("ingestion_date", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = committed_run_ids(ledger, name).withColumn("committed", F.lit(True))
    return counts.join(ids, "run_id", "left").select(
        "ingestion_date", "run_id", "rows", F.coalesce("committed", F.lit(False)).alias("committed")
    )


def increment_folder_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per increment folder, and whether its run committed."""
    inc, ledger = _inputs(spark, source_dir)
    return folder_counts(inc, ledger, ADDRESS)


ORPHAN_SQL = """
SELECT i._ingest_run_id AS run_id, MIN(i.ingestion_date) AS ingestion_date, COUNT(*) AS rows,
       MAX(f.load_status) AS ledger_status
FROM address_increment i
LEFT JOIN (SELECT DISTINCT run_id, load_status FROM ingest_ledger WHERE load_status = 'FAILED') f
  ON i._ingest_run_id = f.run_id
WHERE i._ingest_run_id NOT IN (
  SELECT run_id FROM ingest_ledger
  WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
    AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS' AND run_id IS NOT NULL)
GROUP BY i._ingest_run_id
"""


def orphan_runs(increments: DataFrame, ledger: DataFrame, name: TableName) -> DataFrame:
    ids = committed_run_ids(ledger, name).withColumnRenamed("run_id", RUN_ID_COL)
    orphans = increments.join(ids, RUN_ID_COL, "left_anti")
    per_run = orphans.groupBy(RUN_ID_COL).agg(
        F.min("ingestion_date").alias("ingestion_date"), F.count(F.lit(1)).alias("rows")
    )
    failed = (
        ledger.where(F.col("load_status") == FAILED)
        .select(F.col("run_id").alias(RUN_ID_COL), F.lit(FAILED).alias("ledger_status"))
        .distinct()
    )
    return per_run.join(failed, RUN_ID_COL, "left").select(
        F.col(RUN_ID_COL).alias("run_id"), "ingestion_date", "rows", "ledger_status"
    )


def orphan_increment_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed runs that no SUCCESS ledger row covers, with their ledger status."""
    inc, ledger = _inputs(spark, source_dir)
    return orphan_runs(inc, ledger, ADDRESS)


RECONCILE_COUNTS_SQL = """
WITH runs AS (SELECT run_id, MAX(rows_loaded) AS ledger_rows FROM ingest_ledger
              WHERE source_catalog = 'erp_sql_catalog' AND source_schema = 'dbo'
                AND source_table = 'CustomerAddress' AND load_status = 'SUCCESS'
                AND load_type = 'incr'
              GROUP BY run_id),
landed AS (SELECT _ingest_run_id AS run_id, COUNT(*) AS n FROM address_increment GROUP BY 1)
SELECT r.run_id, r.ledger_rows, COALESCE(l.n, 0) AS landed_rows,
       r.ledger_rows = COALESCE(l.n, 0) AS matches
FROM runs r LEFT JOIN landed l ON r.run_id = l.run_id
"""


def count_reconcile(increments: DataFrame, ledger: DataFrame, name: TableName) -> DataFrame:
    runs = (
        success_rows(ledger, name)
        .where(F.col("load_type") == INCR)
        .groupBy("run_id")
        .agg(F.max("rows_loaded").alias("ledger_rows"))
    )
    landed = increments.groupBy(F.col(RUN_ID_COL).alias("run_id")).agg(F.count(F.lit(1)).alias("n"))
    return runs.join(landed, ["run_id"], "left").select(
        "run_id",
        "ledger_rows",
        F.coalesce("n", F.lit(0)).cast("long").alias("landed_rows"),
        (F.col("ledger_rows") == F.coalesce("n", F.lit(0))).alias("matches"),
    )


def ledger_increment_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each committed run's logged row count against the rows found in its folder."""
    inc, ledger = _inputs(spark, source_dir)
    return count_reconcile(inc, ledger, ADDRESS)


DELETES_SQL = f"""
WITH c AS ({COMMITTED_SQL})
SELECT CustomerId, AddressId, MAX(_ingest_load_ts) AS last_landed
FROM c
WHERE NOT EXISTS (SELECT 1 FROM customer_address s
                  WHERE s.CustomerId = c.CustomerId AND s.AddressId = c.AddressId)
GROUP BY CustomerId, AddressId
"""


def deleted_keys(landed: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of landed rows that the source no longer holds, with their last landing."""
    last = landed.groupBy(*keys).agg(F.max(LOAD_TS_COL).alias("last_landed"))
    present = source.select(*keys).distinct()
    return last.join(present, list(keys), "left_anti")


def snapshot_delete_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address keys landed earlier that the source no longer has."""
    rows = committed_address_rows(spark, source_dir)
    return deleted_keys(rows, read(spark, source_dir, "customer_address"), ADDRESS_KEYS)


SNAPSHOT_HISTORY_SQL = """
WITH s AS (SELECT t, r, LAG(r) OVER (ORDER BY t, r) AS pr, LAG(t) OVER (ORDER BY t, r) AS pt
           FROM (SELECT DISTINCT _ingest_load_ts AS t, _ingest_run_id AS r FROM route_assignment_snapshot)),
b AS (SELECT t, r, CustomerId, AddressId, list_sort(list(row_text)) AS bag FROM (
        SELECT _ingest_load_ts AS t, _ingest_run_id AS r, CustomerId, AddressId,
               CAST((RouteId, StopSequence, ServiceDay, DriveMinutes, AccessHint, AccessHint IS NULL) AS VARCHAR) AS row_text
        FROM route_assignment_snapshot) GROUP BY ALL),
k AS (SELECT s.t, s.r, s.pr, b.CustomerId, b.AddressId, b.bag AS later, NULL AS earlier FROM s JOIN b ON s.t = b.t AND s.r = b.r WHERE pr IS NOT NULL
      UNION ALL SELECT s.t, s.r, s.pr, b.CustomerId, b.AddressId, NULL, b.bag FROM s JOIN b ON s.pt = b.t AND s.pr = b.r)
SELECT t AS load_ts, r AS run_id, pr AS previous_run_id, CustomerId, AddressId,
       CASE WHEN MAX(earlier) IS NULL THEN 'insert' WHEN MAX(later) IS NULL THEN 'delete' ELSE 'update' END AS change
FROM k GROUP BY ALL HAVING MAX(earlier) IS DISTINCT FROM MAX(later)
"""


def snapshot_history_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route assignments that came, went or changed from each weekly snapshot to the next."""
    snapshots = read(spark, source_dir, "route_assignment_snapshot")
    columns = [c for c in snapshots.columns if c not in AUDIT_COLUMNS]
    found = snapshot_history(snapshots, [LOAD_TS_COL, RUN_ID_COL], ADDRESS_KEYS, columns)
    return found.select(
        F.col(LOAD_TS_COL).alias("load_ts"), F.col(RUN_ID_COL).alias("run_id"),
        F.col(f"previous_{RUN_ID_COL}").alias("previous_run_id"), *ADDRESS_KEYS, "change",
    )


SOURCE_RECONCILE_SQL = f"""
WITH c AS ({COMMITTED_SQL}),
l AS (SELECT * FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY CustomerId, AddressId
        ORDER BY _ingest_load_ts DESC, ModifiedDate DESC NULLS LAST) AS rn FROM c) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM customer_address)
SELECT COALESCE(s.CustomerId, l.CustomerId) AS CustomerId, COALESCE(s.AddressId, l.AddressId) AS AddressId,
       CASE WHEN l.CustomerId IS NULL THEN 'only_source'
            WHEN s.CustomerId IS NULL THEN 'only_landed'
            WHEN s.CustomerId IS NOT DISTINCT FROM l.CustomerId AND s.AddressId IS NOT DISTINCT FROM l.AddressId AND s.AddressType IS NOT DISTINCT FROM l.AddressType AND s.Line1 IS NOT DISTINCT FROM l.Line1 AND s.Line2 IS NOT DISTINCT FROM l.Line2 AND s.City IS NOT DISTINCT FROM l.City AND s.StateCode IS NOT DISTINCT FROM l.StateCode AND s.PostalCode IS NOT DISTINCT FROM l.PostalCode AND s.Latitude IS NOT DISTINCT FROM l.Latitude AND s.Longitude IS NOT DISTINCT FROM l.Longitude AND s.IsPrimary IS NOT DISTINCT FROM l.IsPrimary AND s.ModifiedDate IS NOT DISTINCT FROM l.ModifiedDate THEN 'same'
            ELSE 'different' END AS status
FROM s FULL OUTER JOIN l ON s.CustomerId = l.CustomerId AND s.AddressId = l.AddressId
"""


def source_landing_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each address key: only in the source, only landed, the same, or different."""
    rows = committed_address_rows(spark, source_dir)
    source = read(spark, source_dir, "customer_address")
    return reconcile(source, rows, ADDRESS_KEYS, ADDRESS_COLUMNS, LATEST_ORDER)


# --- maintenance of a landed layout -----------------------------------------------------


def _run_folders(spark: SparkSession, layout: TableLayout) -> list[tuple[str, str, str]]:
    """(ingestion_date, run_id, path) of every published increment folder."""
    out = []
    for path in storage.glob_dirs(spark, f"{layout.increments_root}/ingestion_date=*/run_id=*"):
        run = storage.name_of(path)
        date = storage.name_of(path[: -len(run) - 1])
        out.append((date.split("=", 1)[1], run.split("=", 1)[1], path))
    return out


def _committed_ids(ledger: DataFrame, name: TableName) -> set[str]:
    """Committed run ids of one table; one per run, so bounded by the run count."""
    return {r["run_id"] for r in committed_run_ids(ledger, name).collect()}


def purge_uncommitted(
    spark: SparkSession,
    layout: TableLayout,
    ledger: DataFrame | Callable[[], DataFrame],
    name: TableName,
    before: _dt.date,
) -> list[str]:
    """Move increment folders of runs that never committed out of the layout.

    Only folders with an ``ingestion_date`` before ``before`` are touched;
    newer ones may belong to runs still in progress.  Committed folders are
    never touched.  The folders move under ``_quarantine`` (which readers skip)
    rather than being deleted.  Pass ``ledger`` as a function (such as
    ``Ledger(...).rows``) to have it read afresh for the second look just
    before the move.  Returns the moved run ids.
    """
    book = ledger if callable(ledger) else (lambda: ledger)
    committed_ids = _committed_ids(book(), name)
    candidates = [
        (date, run_id, path)
        for date, run_id, path in _run_folders(spark, layout)
        if run_id not in committed_ids and _dt.date.fromisoformat(date) < before
    ]
    # Look again just before moving: a run may have committed since the first look.
    if candidates:
        committed_ids = _committed_ids(book(), name)
    moves = [
        (path, layout.quarantine(f"ingestion_date={date}/run_id={run_id}"))
        for date, run_id, path in candidates
        if run_id not in committed_ids
    ]
    storage.rename_many(spark, moves)
    moved = [storage.name_of(src).split("=", 1)[1] for src, _ in moves]
    return moved


def compact_committed(
    spark: SparkSession,
    layout: TableLayout,
    ledger: DataFrame,
    name: TableName,
    bytes_per_file: int = 256 * 1024 * 1024,
) -> list[str]:
    """Rewrite committed increment folders into few large files, rows unchanged.

    Committed folders are read together and range-partitioned on
    (ingestion_date, run_id) and a number that spreads the rows of a run, so each
    task covers neighbouring folders and a large run is split over several tasks
    instead of one.  The rewritten
    folders are written under a hidden staging folder; once the write is
    complete each folder is swapped in by two renames, the old files moving
    under ``_replaced``.  Folders of uncommitted runs, including runs still
    in progress, are not read and not moved.  Returns the rewritten folders.
    """
    committed_ids = _committed_ids(ledger, name)
    folders = [(d, r, p) for d, r, p in _run_folders(spark, layout) if r in committed_ids]
    if not folders:
        return []
    rows = read_folders(spark, layout, [p for _, _, p in folders])
    size = sum(storage.content_bytes(spark, p) for _, _, p in folders)
    files = max(1, -(-size // bytes_per_file))
    label, spread = f"compaction-{uuid.uuid4().hex[:12]}", "__spread"
    staging = f"{layout.table_root}/_staging/{label}"
    (
        rows.withColumn(spread, F.monotonically_increasing_id() % 4096)
        .repartitionByRange(files, "ingestion_date", "run_id", spread)
        .drop(spread)
        .write.partitionBy("ingestion_date", "run_id")
        .parquet(staging)
    )
    manifests, swaps = [], []
    for d, r, p in folders:
        new = f"{staging}/ingestion_date={d}/run_id={r}"
        if storage.exists(spark, f"{p}/_manifest.json"):
            manifests.append((f"{p}/_manifest.json", f"{new}/_manifest.json"))
        swaps.append((p, f"{layout.table_root}/_replaced/{label}/ingestion_date={d}/run_id={r}", new))
    storage.rename_many(spark, manifests)
    storage.swap_many(spark, swaps)
    done = [p for _, _, p in folders]
    storage.remove_own(spark, staging)
    return done


# --- current-state table maintained by merges ----------------------------------------------

MERGE_CUTOFF = _dt.datetime(2025, 3, 1)


def bronze_merge_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the CustomerAddress current-state table from committed rows landed before
    March, then merge the committed rows landed from March on into it.

    The table lives in a new folder under the checkpoint folder; the merge
    rewrites only the key buckets the new rows touch.
    """
    rows = committed_address_rows(spark, source_dir).select(*ADDRESS_COLUMNS, RUN_ID_COL, LOAD_TS_COL)
    table = CurrentStateTable(
        spark, f"{storage.work_dir(spark, 'address-current')}/table", ADDRESS_KEYS, LATEST_ORDER, buckets=16
    )
    table.merge(rows.where(F.col(LOAD_TS_COL) < ntz(MERGE_CUTOFF)))
    table.merge(rows.where(F.col(LOAD_TS_COL) >= ntz(MERGE_CUTOFF)))
    merged = table.read()
    return rows.limit(0) if merged is None else merged.select(*rows.columns)


def committed_folders(spark: SparkSession, layout: TableLayout, ledger: DataFrame, name: TableName) -> list[str]:
    """Published increment folders of one table whose runs committed."""
    ok = _committed_ids(ledger, name)
    return [p for _, r, p in _run_folders(spark, layout) if r in ok]


def read_folders(spark: SparkSession, layout: TableLayout, folders: Sequence[str]) -> DataFrame:
    """The rows of some increment folders of one table, as one table (see ``read_together``)."""
    newest = {c.lower() for c in spark.read.parquet(folders[-1]).columns}
    # Folder keys become columns only when no landed column has their name,
    # so a source column called run_id keeps its own values.
    keys = not newest & {"ingestion_date", "run_id"}
    return read_together(spark, folders, layout.increments_root if keys else None)


def read_committed(
    spark: SparkSession, layout: TableLayout, ledger: DataFrame, name: TableName, schema: StructType | None = None
) -> DataFrame | None:
    """A landed table's committed increments, read folder by folder.

    Only folders of committed runs are read (by path), so orphans of failed
    or crashed runs never reach a reader.  If there are none, the result is an
    empty frame of ``schema`` (see ``landed_schema``), or None without one.
    """
    folders = committed_folders(spark, layout, ledger, name)
    if not folders:
        return None if schema is None else spark.createDataFrame([], schema)
    return read_folders(spark, layout, folders)


def manifest_ledger_check(
    spark: SparkSession, layout: TableLayout, ledger: DataFrame, name: TableName
) -> DataFrame:
    """For every committed, non-empty run of a landed table: manifest, ledger and folder agree?

    Returns run_id, manifest_rows, ledger_rows, folder_rows, new_mark_agrees
    (the manifest's new mark is the ledger mark as text) and old_mark_agrees
    (the manifest's old mark is the cursor before the run, as text).
    """
    folders = committed_folders(spark, layout, ledger, name)
    manifests = read_manifests(spark, folders).select(
        "run_id",
        F.col("rows_loaded").alias("manifest_rows"),
        F.col("last_watermark").alias("m_old"),
        F.col("new_watermark").alias("m_new"),
    )
    landed = read_committed(spark, layout, ledger, name, StructType().add("run_id", "string"))
    counts = landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("folder_rows"))
    # One table's successful runs: a single window partition bounded by the run count.
    before = Window.orderBy("load_timestamp", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        success_rows(ledger, name)
        .withColumn("cursor_before", F.max("last_watermark_value").over(before))
        .select(
            "run_id",
            F.col("rows_loaded").alias("ledger_rows"),
            mark_as_text("last_watermark_value").alias("l_new"),
            mark_as_text("cursor_before").alias("l_old"),
        )
    )
    return (
        manifests.join(runs, ["run_id"], "left")
        .join(counts, ["run_id"], "left")
        .select(
            "run_id",
            "manifest_rows",
            "ledger_rows",
            F.coalesce("folder_rows", F.lit(0)).cast("long").alias("folder_rows"),
            F.col("m_new").eqNullSafe(F.col("l_new")).alias("new_mark_agrees"),
            F.col("m_old").eqNullSafe(F.col("l_old")).alias("old_mark_agrees"),
        )
    )
