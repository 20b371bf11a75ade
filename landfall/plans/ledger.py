"""The run ledger: one row per attempted run, shared by every landed table.

Stored as Parquet, one folder per append.  Appends never rewrite existing
files, so runs of several tables can append at the same time without losing a
row, and a crashed append leaves only a hidden temporary file.
The ledger is always read with its fixed 13-column schema.

A table's *cursor* is the largest mark among its ``SUCCESS`` rows, matched
exactly on catalog, schema and table.  It is a maximum, not the latest row,
so a backfill logged with a lower mark never moves it back, and a failed run
(logged with a NULL mark) never moves it at all.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import threading
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import LEDGER_COLUMNS, LEDGER_SCHEMA, SUCCESS, TableName
from landfall.plans import storage

BYTES_PER_FILE = 128 * 1024 * 1024
_SOURCES = "_replaced_folders.txt"

# The ledger layout as Arrow types: text, zone-less microsecond timestamps, 64-bit counts.
_ARROW_LEDGER = pa.schema(
    [
        (
            f.name,
            pa.timestamp("us")
            if f.dataType.typeName() == "timestamp_ntz"
            else pa.int64()
            if f.dataType.typeName() == "long"
            else pa.string(),
        )
        for f in LEDGER_SCHEMA.fields
    ]
)


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _process_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


def _parquet_file(records: list[Mapping]) -> bytes:
    """A small Parquet file of ledger rows; missing columns are NULL."""
    rows = [{c: r.get(c) for c in LEDGER_COLUMNS} for r in records]
    buf = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows, schema=_ARROW_LEDGER), buf)
    return buf.getvalue()


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def as_ledger(df: DataFrame) -> DataFrame:
    """Any frame with the ledger's columns, cast to the fixed layout and order."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    )


def success_rows(ledger: DataFrame, name: TableName) -> DataFrame:
    """SUCCESS rows of exactly one catalog, schema and table."""
    return ledger.where(
        (F.col("source_catalog") == name.catalog)
        & (F.col("source_schema") == name.schema)
        & (F.col("source_table") == name.table)
        & (F.col("load_status") == SUCCESS)
    )


def committed_run_ids(ledger: DataFrame, name: TableName) -> DataFrame:
    """Distinct run ids with a SUCCESS row for one table (column ``run_id``)."""
    return success_rows(ledger, name).select("run_id").distinct()


def cursor_of(ledger: DataFrame, name: TableName) -> _dt.datetime | None:
    """The table's cursor: its largest non-NULL SUCCESS mark, or None."""
    row = success_rows(ledger, name).agg(F.max("last_watermark_value").alias("c")).first()
    return row["c"] if row else None


def ledger_from_manifests(manifests: DataFrame) -> DataFrame:
    """The ledger rows that the runs behind ``manifests`` logged, one per run id.

    A manifest says all that a SUCCESS row does.  Its texts hold times to the
    microsecond and are read without any time zone.
    """
    rows = manifests.dropDuplicates(["run_id"]).withColumns(
        {
            "last_watermark_value": F.col("new_watermark").cast("timestamp_ntz"),
            "load_timestamp": F.col("load_timestamp").cast("timestamp_ntz"),
            "load_status": F.lit(SUCCESS),
            "error_message": F.lit(None).cast("string"),
        }
    )
    return as_ledger(rows)


def cursors(ledger: DataFrame) -> DataFrame:
    """Cursor of every (catalog, schema, table) in the ledger; NULL when it has none."""
    mark = F.when(F.col("load_status") == SUCCESS, F.col("last_watermark_value"))
    return ledger.groupBy("source_catalog", "source_schema", "source_table").agg(
        F.max(mark).alias("last_watermark")
    )


class Ledger:
    """A ledger folder: open, read, append, look up cursors, compact.

    ``history`` optionally names earlier runs kept in another table (for
    instance the state table a previous landing job wrote): they are read
    together with the folder's own rows, so cursors resume from them, but are
    never copied or rewritten; new rows go to the folder.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = as_ledger(history) if history is not None else None

    def ensure(self) -> "Ledger":
        """Create the ledger folder if it is absent; existing rows are kept."""
        storage.mkdirs(self.spark, self.path)
        return self

    def rows(self) -> DataFrame:
        """Every ledger row with the fixed schema; empty before the first append."""
        entries = self.entries()
        own = self._read(entries) if entries else empty_ledger(self.spark)
        return own if self.history is None else self.history.unionByName(own)

    def _read(self, entries: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(*entries)
        )

    def _new_entry(self, label: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.path}/entry-{stamp}-{label}-{uuid.uuid4().hex[:8]}"

    def append(self, records: Iterable[Mapping]) -> None:
        """Append rows, each a mapping of ledger columns (missing ones are NULL).

        A run appends one row, so the row is written as one small Parquet file
        straight from the driver rather than through a distributed write job;
        its folder is built under a hidden name and renamed into place whole.
        """
        records = list(records)
        if not records:
            return
        entry = self._new_entry(str(records[0].get("run_id")))
        # Built complete under the hidden staging folder, then renamed in whole, so a
        # reader or a compaction never sees an entry folder without its file.
        staged = f"{self.path}/_staging/{storage.name_of(entry)}"
        storage.write_bytes(self.spark, f"{staged}/part-00000.parquet", _parquet_file(records))
        storage.rename(self.spark, staged, entry)

    def add_rows(self, df: DataFrame) -> None:
        """Append the rows of another table of run history; they appear all at once."""
        entry = self._new_entry("import")
        staged = f"{self.path}/_staging/{storage.name_of(entry)}"
        as_ledger(df).write.parquet(staged)
        storage.rename(self.spark, staged, entry)

    def restore(self, manifests: DataFrame) -> None:
        """Add the rows of runs that have a manifest but no row here, all at once.

        Runs that are known already stay as they are, so restoring again, or
        after a crash, doubles nothing.
        """
        known = self.rows().select("run_id").distinct()
        lost = ledger_from_manifests(manifests).join(known, "run_id", "left_anti")
        if not lost.isEmpty():
            self.add_rows(lost)

    def cursor(self, name: TableName) -> _dt.datetime | None:
        return cursor_of(self.rows(), name)

    def entries(self) -> list[str]:
        """The folders that hold the ledger's rows: appended ones and the compacted one."""
        return self._entries_and_replaced()[0]

    def _entries_and_replaced(self) -> tuple[list[str], list[str]]:
        """The folders in use, and those whose rows a compacted folder has taken over.

        One listing decides both, so a reader sees each row once, whether a compaction
        publishes its folder before or after.
        """
        visible = {
            storage.name_of(p): p
            for p in storage.list_dirs(self.spark, self.path)
            if not storage.name_of(p).startswith(("_", "."))
        }
        replaced: set[str] = set()
        # The latest first: what an earlier, replaced one lists is gone already.
        for name in sorted((n for n in visible if n.startswith("compacted-")), reverse=True):
            listing = f"{visible[name]}/{_SOURCES}"
            if name not in replaced and storage.exists(self.spark, listing):
                replaced.update(storage.read_text(self.spark, listing).split())
        return (
            [p for n, p in visible.items() if n not in replaced],
            [p for n, p in visible.items() if n in replaced],
        )

    def compact_if_over(self, max_entries: int = 256) -> str | None:
        """Compact once more than ``max_entries`` folders have piled up.

        Every run appends a folder, and every cursor lookup lists them all, so
        a ledger compacted now and then keeps lookups cheap.
        """
        return self.compact() if len(self.entries()) > max_entries else None

    def compact(self) -> str | None:
        """Rewrite the current append folders into few files; returns the new folder.

        Exactly the folders present when compaction starts are rewritten, so
        rows appended meanwhile stay in their own folders.  The new folder is
        written under a hidden staging name and renamed in once complete; it
        lists the folders it replaces, which new reads then leave out.  Reads
        planned before still find those folders: only the next compaction
        moves them under the hidden ``_compacted`` folder.
        """
        # Threads of one process are excluded here; other processes by the marker
        # file (created only if absent, which HDFS does atomically).
        guard = _process_lock(self.path)
        if not guard.acquire(blocking=False):
            return None
        lock = f"{self.path}/_compaction.lock"
        if not storage.create_marker(self.spark, lock):
            guard.release()
            return None
        try:
            entries, replaced = self._entries_and_replaced()
            if len(entries) < 2:
                return None
            label = uuid.uuid4().hex[:12]
            storage.rename_many(
                self.spark,
                [(e, f"{self.path}/_compacted/{label}/{storage.name_of(e)}") for e in replaced],
            )
            current = self._read(entries)
            # Size the output from bytes on disk rather than a counting pass: a
            # one-row append is a few kilobytes, earlier compactions are measured.
            size = sum(
                storage.content_bytes(self.spark, e) if storage.name_of(e).startswith("compacted-") else 4096
                for e in entries
            )
            files = max(1, -(-size // BYTES_PER_FILE))
            staging = f"{self.path}/_staging/{label}"
            current.coalesce(files).write.parquet(staging)
            # Names of the folders this copy replaces: readers leave them out.
            storage.write_text(
                self.spark, f"{staging}/{_SOURCES}", "\n".join(storage.name_of(e) for e in entries) + "\n"
            )
            target = f"{self.path}/compacted-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{label}"
            storage.rename(self.spark, staging, target)
        finally:
            storage.remove_own(self.spark, lock)
            guard.release()
        return target


class CatalogLedger(Ledger):
    """A ledger kept as a table of the session's catalog, so that SQL reads it by name.

    The table is created if absent.  An append puts one complete file into the
    table's folder under a new name, which concurrent runs can do without
    touching each other's rows (inserts through Spark share one temporary
    folder, and the first to finish removes it).  The catalog's own tools compact such a table.
    """

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, "")
        self.name = name

    def ensure(self) -> "CatalogLedger":
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet")
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        self.path = about["data_type"].rstrip("/")
        return self

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return as_ledger(self.spark.table(self.name))

    def append(self, records: Iterable[Mapping]) -> None:
        records = list(records)
        if records:
            storage.write_bytes(self.spark, f"{self.path}/part-{uuid.uuid4()}.parquet", _parquet_file(records))

    def add_rows(self, df: DataFrame) -> None:
        # One row per run: a single file holds them, so they appear together.
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        as_ledger(df).coalesce(1).write.parquet(staged)
        for file in storage.list_files(self.spark, staged):
            if file.endswith(".parquet"):
                storage.rename(self.spark, file, f"{self.path}/part-{uuid.uuid4()}.parquet")

    def compact_if_over(self, max_entries: int = 256) -> None:
        """Nothing to do: readers by name see every file, so none may be replaced beside another."""

    def compact(self) -> None:
        raise NotImplementedError("compact the table with its catalog's own tools")


def open_ledger(spark: SparkSession, name: str) -> Ledger:
    """The ledger of that name: a catalog table if it reads as schema.table, with or without a catalog, else a folder."""
    return (CatalogLedger if re.fullmatch(r"\w+(\.\w+){1,2}", name) else Ledger)(spark, name).ensure()
