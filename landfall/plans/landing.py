"""The landing layout, its writers and its readers.

::

    {root}/{schema}/{table}/load_type=full/                      current snapshot
    {root}/{schema}/{table}/load_type=incr/ingestion_date=D/run_id=R/   one increment
    {root}/{schema}/{table}/_staging/R-*/      a run's output before it is published
    {root}/{schema}/{table}/_previous/T-R/     the snapshot R set aside while publishing
    {root}/{schema}/{table}/_replaced/R/       snapshots replaced by later runs
    {root}/{schema}/{table}/_quarantine/R/     increments of runs that never committed

Every run writes once, to its staging folder, with the row count and the
largest watermark observed on that same write; the folder is then published
by rename.  Names starting with ``_`` are skipped by Spark's file readers, so
staging, set-aside and quarantined data never shows up in a read of the
layout.  Each non-empty published folder holds ``_manifest.json``, a one-line
JSON description of the run.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.widening import union_widened
from landfall.model import FULL, MANIFEST_SCHEMA, Run, TableSpec, mark_text
from landfall.operators.landing import mark_metric, mark_value, with_audit
from landfall.plans import storage

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class TableLayout:
    """Where one source table's snapshot, increments and hidden working folders live."""

    root: str
    schema: str
    table: str

    @staticmethod
    def of(root: str, spec: TableSpec) -> "TableLayout":
        return TableLayout(root.rstrip("/"), spec.source_schema, spec.source_table)

    @property
    def table_root(self) -> str:
        return f"{self.root}/{self.schema}/{self.table}"

    @property
    def snapshot_path(self) -> str:
        return f"{self.table_root}/load_type=full"

    @property
    def increments_root(self) -> str:
        return f"{self.table_root}/load_type=incr"

    def increment_path(self, run: Run) -> str:
        return f"{self.increments_root}/ingestion_date={run.ingestion_date}/run_id={run.run_id}"

    def target(self, spec: TableSpec, run: Run) -> str:
        return self.snapshot_path if spec.load_type == FULL else self.increment_path(run)

    def staging(self, run: Run) -> str:
        return f"{self.table_root}/_staging/{run.run_id}"

    @property
    def previous_root(self) -> str:
        return f"{self.table_root}/_previous"

    def aside(self, run: Run) -> str:
        return f"{self.previous_root}/{int(time.time() * 1000):013d}-{run.run_id}"

    def replaced(self, run: Run) -> str:
        return f"{self.table_root}/_replaced/{run.run_id}"

    def quarantine(self, run_id: str) -> str:
        return f"{self.table_root}/_quarantine/{run_id}"


@dataclass
class WriteStats:
    rows: int
    max_mark: _dt.datetime | None


# Rows per landed file at most: a JDBC slice is one task, and without a cap a
# large table would land as a few huge files.
MAX_ROWS_PER_FILE = 5_000_000


def observed_write(
    df: DataFrame, path: str, watermark: str | None, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> WriteStats:
    """Write ``df`` as Parquet to ``path`` and observe its count and largest mark.

    The count and maximum are collected by the write itself, so the source is
    read exactly once and the landed rows are exactly the counted rows.
    """
    # A name of its own: runs of several tables may write at the same time.
    obs = Observation(f"landed_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if watermark is not None:
        metrics.append(mark_metric(df, watermark).alias("mark"))
    (
        df.observe(obs, *metrics)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )
    got = obs.get
    return WriteStats(int(got.get("rows") or 0), mark_value(got.get("mark")))


def manifest_record(
    spec: TableSpec,
    run: Run,
    rows: int,
    last_mark: _dt.datetime | None,
    new_mark: _dt.datetime | None,
    landing_path: str,
) -> dict:
    return {
        "source_catalog": spec.source_catalog,
        "source_schema": spec.source_schema,
        "source_table": spec.source_table,
        "pk_columns": spec.pk_columns,
        "watermark_column": spec.watermark,
        "load_type": spec.load_type,
        "rows_loaded": int(rows),
        "last_watermark": mark_text(last_mark),
        "new_watermark": mark_text(new_mark),
        "run_id": run.run_id,
        "load_timestamp": run.load_ts.isoformat(),
        "landing_path": landing_path,
    }


def write_manifest(spark: SparkSession, folder: str, record: dict) -> None:
    """Write the one-line JSON manifest into ``folder``, NULL fields written out.

    It is laid out as Spark's JSON writer lays out a one-partition result (a
    ``_manifest.json`` folder holding one part file), so ``spark.read.json``
    reads any number of manifests back, while readers of the data folder skip
    the hidden name.  One line needs no Spark job.
    """
    line = json.dumps({f.name: record.get(f.name) for f in MANIFEST_SCHEMA.fields}, ensure_ascii=False)
    storage.write_text(spark, f"{folder}/{MANIFEST}/part-00000.json", line + "\n")


def read_manifests(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The manifests of the given landed folders."""
    if not folders:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json([f"{f.rstrip('/')}/{MANIFEST}" for f in folders])


def find_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The manifests of every table's current snapshot and increments under a landing root."""
    table = f"{root.rstrip('/')}/*/*"
    kinds = ("load_type=full", "load_type=incr/ingestion_date=*/run_id=*")
    found = [path for kind in kinds for path in storage.glob_dirs(spark, f"{table}/{kind}/{MANIFEST}")]
    return read_manifests(spark, [path.removesuffix(f"/{MANIFEST}") for path in found])


def recover_snapshot(spark: SparkSession, layout: TableLayout) -> bool:
    """Put back a snapshot that a crashed run set aside and never replaced."""
    if storage.exists(spark, layout.snapshot_path):
        return False
    asides = sorted(storage.list_dirs(spark, layout.previous_root), key=storage.name_of)
    if not asides:
        return False
    storage.rename(spark, asides[-1], layout.snapshot_path)
    return True


def landed_schema(source: DataFrame, folder_keys: bool = True) -> StructType:
    """The columns under which ``source``'s rows are read back once landed.

    Increments add the keys of their folders; a snapshot has none (``folder_keys=False``).
    """
    spec, run = TableSpec("", "", "", ""), Run()
    schema = with_audit(source, spec, run).schema
    if folder_keys:
        schema = StructType([*schema.fields]).add("ingestion_date", "date").add("run_id", "string")
    return schema


def read_snapshot(spark: SparkSession, layout: TableLayout, schema: StructType | None = None) -> DataFrame:
    """The current snapshot; while a publish is under way, the copy set aside.

    A table of which only empty loads have run has no snapshot: then the result
    is an empty frame of ``schema``, or an error without one.
    """
    if storage.exists(spark, layout.snapshot_path):
        return spark.read.parquet(layout.snapshot_path)
    asides = sorted(storage.list_dirs(spark, layout.previous_root), key=storage.name_of)
    if asides:
        return spark.read.parquet(asides[-1])
    if schema is not None:
        return spark.createDataFrame([], schema)
    raise FileNotFoundError(f"no snapshot under {layout.table_root}")


def read_together(
    spark: SparkSession, folders: Sequence[str], base_path: str | None = None, file_column: str | None = None
) -> DataFrame:
    """The rows of several folders as one table, whatever has changed in their columns.

    A column that only some folders have reads as NULL for the others.  One whose
    type differs gets a type that holds every value (see ``functions.widening``);
    the files stay as they are.  With ``base_path``, folder keys below it become columns;
    ``file_column`` adds each row's file under that name.
    """

    def read(some: Sequence[str]) -> DataFrame:
        reader = spark.read.option("mergeSchema", "true")
        rows = (reader.option("basePath", base_path) if base_path else reader).parquet(*some)
        return rows.withColumn(file_column, F.col("_metadata.file_path")) if file_column else rows

    try:
        return read(folders)
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
    # One scan for all folders of the same schema; a source rarely has more than a few.
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = pool.map(lambda folder: spark.read.parquet(folder).schema.json(), folders)
        for folder, schema in zip(folders, schemas):
            groups.setdefault(schema, []).append(folder)
    return union_widened([read(same) for same in groups.values()])


def read_increments(
    spark: SparkSession, layout: TableLayout, merge_schema: bool = True, schema: StructType | None = None
) -> DataFrame:
    """Every published increment folder, with ``ingestion_date`` and ``run_id`` from the folders.

    ``mergeSchema`` makes columns added by later runs appear, NULL for older
    runs.  Use ``read_committed`` to keep only runs the ledger committed.  With
    no folder there, the result is an empty frame of ``schema``, if given.
    """
    if schema is not None and not storage.glob_dirs(spark, f"{layout.increments_root}/ingestion_date=*/run_id=*"):
        return spark.createDataFrame([], schema)
    return (
        spark.read.option("mergeSchema", str(merge_schema).lower())
        .option("basePath", layout.increments_root)
        .parquet(layout.increments_root)
    )
