"""Erasing rows from a table's landed increments, for instance on a privacy request.

Each folder that holds rows to erase gets a clean copy, built under the hidden
staging folder while readers still see the old files.  Once every copy is
complete, a journal lists the exchanges to make; each is two renames.  A job
that stops before the journal leaves the landing as it was, and one that stops
after it is completed by the next call, so no other row is ever lost and
calling again finishes the work.

The library deletes nothing that an earlier run wrote.  The exchanged folders
stand together under ``_erased/`` in the table's folder, which no reader and no
later erasure looks into, and the call names them: **the rows are gone for good
only when the caller, who answers for the data, has deleted those folders.**
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import storage
from landfall.plans.landing import MANIFEST, TableLayout

ERASED = "_erased"


def plain_path(path: str) -> str:
    """A path without scheme and percent signs, as it compares between Spark and Hadoop."""
    return re.sub(r"^file:/+", "/", unquote(path))


def _journals(layout: TableLayout) -> str:
    return f"{layout.table_root}/_erasures"


def complete_exchanges(spark: SparkSession, layout: TableLayout) -> None:
    """Make the exchanges of every journal that an interrupted erasure has left open."""
    for journal in storage.list_dirs(spark, _journals(layout)):
        if storage.exists(spark, f"{journal}/done"):
            continue
        for step in json.loads(storage.read_text(spark, f"{journal}/exchanges")):
            place, aside, copy = step["place"], step["aside"], step["copy"]
            # Set aside already, or not: what is left to do shows in the folders.
            if not storage.exists(spark, aside):
                storage.rename(spark, place, aside)
            if copy and storage.exists(spark, copy):
                storage.rename(spark, copy, place)
        storage.write_text(spark, f"{journal}/done", "")


def exchange_folders(spark: SparkSession, layout: TableLayout, label: str, exchanges: Sequence[dict]) -> None:
    """Put complete copies in the place of landed folders, which are set aside.

    Each exchange names the ``place``, where it goes (``aside``) and its ``copy``, or None if no row
    is left.  A copy takes over the manifest.  The journal is written last, so
    an interrupted call changes nothing or is completed by ``complete_exchanges``.
    """
    for step in exchanges:
        if step["copy"] and storage.exists(spark, f"{step['place']}/{MANIFEST}"):
            storage.write_text(spark, f"{step['copy']}/{MANIFEST}/part-00000.json", _manifest_text(spark, step["place"]))
    storage.write_text(spark, f"{_journals(layout)}/{label}/exchanges", json.dumps(exchanges))
    complete_exchanges(spark, layout)


def _folders_with(spark: SparkSession, folders: Sequence[str], rows: DataFrame) -> list[str]:
    """Those of ``folders`` that hold a row whose columns equal one of ``rows``."""
    known = {plain_path(folder): folder for folder in folders}
    files = (
        spark.read.schema(rows.schema).parquet(*folders).withColumn("file", F.col("_metadata.file_path"))
        .join(rows, rows.columns, "left_semi").select("file").distinct()
    )
    # One row per file that needs a copy, and each gets one below.
    found = {plain_path(r["file"]).rsplit("/", 1)[0] for r in files.toLocalIterator()}
    return [folder for plain, folder in known.items() if plain in found]


def erase_rows(spark: SparkSession, layout: TableLayout, rows: DataFrame, threads: int = 8) -> list[str]:
    """Take every landed row whose columns equal one of ``rows`` out of the table's increments.

    ``rows`` holds the keys to erase under the names of landed columns; NULL
    matches nothing.  All increment folders count, whether their runs committed
    or not, and so do the hidden copies that staging, compaction and quarantine
    have left.  Folders without such rows stay untouched; the others keep their
    place, manifest and all other rows, and vanish if no row is left.  Ledger and cursors don't
    change.  Returns the folders under ``_erased`` that now wait for deletion,
    those of earlier calls included; calling again erases nothing new.
    """
    complete_exchanges(spark, layout)
    rows = rows.dropna().distinct()
    folders = [f for f in storage.data_folders(spark, layout.table_root) if f"/{ERASED}/" not in f]
    affected = _folders_with(spark, folders, rows) if folders else []
    if affected:
        label = uuid.uuid4().hex[:12]

        def clean(numbered: tuple[int, str]) -> dict:
            number, folder = numbered
            copy = f"{layout.table_root}/_staging/erasure-{label}/{number}"
            kept = spark.read.parquet(folder).join(rows, rows.columns, "left_anti")
            kept.select(*[F.col(f"`{c}`") for c in spark.read.parquet(folder).columns]).write.parquet(copy)
            if spark.read.parquet(copy).isEmpty():
                storage.remove_own(spark, copy)
                copy = None
            return {"place": folder, "aside": f"{layout.table_root}/{ERASED}/{label}/{number}", "copy": copy}

        with ThreadPoolExecutor(max_workers=threads) as pool:
            exchanges = list(pool.map(clean, enumerate(affected)))
        exchange_folders(spark, layout, label, exchanges)
    return [f for part in storage.list_dirs(spark, f"{layout.table_root}/{ERASED}") for f in storage.list_dirs(spark, part)]


def _manifest_text(spark: SparkSession, folder: str) -> str:
    return "".join(storage.read_text(spark, file) for file in storage.list_files(spark, f"{folder}/{MANIFEST}"))
