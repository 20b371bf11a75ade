"""The current state of every landed table, refreshed by one call.

Keys, load type and watermark column come from the run ledger, so a table that
has landed once needs no further configuration.  For an incremental table each
refresh merges the committed runs that no earlier refresh has merged; for a
fully loaded one it takes over the snapshot if a newer run has replaced it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import FULL, LOAD_TS_COL, RUN_ID_COL, SUCCESS, TableName, parse_key_list
from landfall.operators.keyed import latest_per_key
from landfall.plans import storage
from landfall.plans.bronze import CurrentStateTable
from landfall.plans.landing import TableLayout, read_snapshot, read_together


@dataclass(frozen=True)
class LandedTable:
    """How the latest committed run landed a table."""

    name: TableName
    keys: list[str]
    watermark: str | None
    load_type: str


def landed_tables(ledger: DataFrame) -> list[LandedTable]:
    """Every table with a committed run, as its latest one describes it."""
    about = F.struct("load_timestamp", "run_id", "pk_columns", "watermark_column", "load_type")
    found = (
        ledger.where(F.col("load_status") == SUCCESS)
        .groupBy("source_catalog", "source_schema", "source_table").agg(F.max(about).alias("latest"))
    )
    # One row per landed table.
    return [
        LandedTable(TableName(r[0], r[1], r[2]), parse_key_list(r["latest"]["pk_columns"]), r["latest"]["watermark_column"], r["latest"]["load_type"])
        for r in found.collect()
    ]


class CurrentLayer:
    """The current tables of one landing root, each in a folder of its own under ``path``.

    Beside a table stand the names of the runs that it holds.  A run is noted
    after its rows are in, so a refresh that dies is repeated in part, which
    changes nothing: merging keeps the latest version of each key.
    """

    def __init__(self, spark: SparkSession, path: str, root: str):
        self.spark, self.path, self.root = spark, path.rstrip("/"), root

    def _folder(self, name: TableName) -> str:
        return f"{self.path}/{name.schema}/{name.table}"

    def merged_runs(self, name: TableName) -> set[str]:
        """The runs whose rows the table of that name holds."""
        notes = storage.list_files(self.spark, f"{self._folder(name)}/_merged")
        return {run for note in notes for run in storage.read_text(self.spark, note).split("\n") if run}

    def read(self, table: LandedTable) -> DataFrame | None:
        """One row per key: the latest version; None before the first refresh."""
        if table.load_type != FULL:
            return self._state(table).read()
        folders = sorted(storage.glob_dirs(self.spark, f"{self._folder(table.name)}/snapshot=*"))
        return self.spark.read.parquet(folders[-1]) if folders else None

    def _state(self, table: LandedTable) -> CurrentStateTable:
        order = [LOAD_TS_COL, RUN_ID_COL, *([table.watermark] if table.watermark else [])]
        return CurrentStateTable(self.spark, f"{self._folder(table.name)}/state", table.keys, order)

    def refresh(self, ledger: DataFrame, threads: int = 4) -> dict[str, list[str]]:
        """Bring every landed table up to date; returns the runs merged into each, by dotted name."""
        tables = landed_tables(ledger)
        # Run ids of all tables: one per committed run that landed rows.
        runs: dict[TableName, list[str]] = {}
        landed = ledger.where((F.col("load_status") == SUCCESS) & (F.col("rows_loaded") > 0))
        for r in landed.select("source_catalog", "source_schema", "source_table", "run_id").distinct().toLocalIterator():
            runs.setdefault(TableName(*r[:3]), []).append(r["run_id"])
        with ThreadPoolExecutor(max_workers=threads) as pool:
            merged = pool.map(lambda table: self._refresh(table, runs.get(table.name, [])), tables)
            return {table.name.dotted: ids for table, ids in zip(tables, merged)}

    def _refresh(self, table: LandedTable, runs: list[str]) -> list[str]:
        new = sorted(set(runs) - self.merged_runs(table.name))
        if not new:
            return []
        layout = TableLayout(self.root.rstrip("/"), table.name.schema, table.name.table)
        if table.load_type == FULL:
            current = read_snapshot(self.spark, layout)
            current = latest_per_key(current, table.keys, []) if table.keys else current
            taken = len(storage.glob_dirs(self.spark, f"{self._folder(table.name)}/snapshot=*"))
            staging = f"{self._folder(table.name)}/_staging/{uuid.uuid4().hex}"
            current.write.parquet(staging)
            storage.rename(self.spark, staging, f"{self._folder(table.name)}/snapshot={taken:08d}")
        else:
            folders = storage.glob_dirs(self.spark, f"{layout.increments_root}/ingestion_date=*/run_id=*")
            wanted = [f for f in folders if storage.name_of(f).removeprefix("run_id=") in set(new)]
            if wanted:
                self._state(table).merge(read_together(self.spark, wanted))
        storage.write_text(self.spark, f"{self._folder(table.name)}/_merged/{uuid.uuid4().hex}", "\n".join(new))
        return new
