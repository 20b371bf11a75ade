"""Removing landed rows that newer ones replaced long ago.

Increments keep every version of every key, so landing grows with each update.
``expire_rows`` lets go of versions that were out of date before a cutoff: the
latest version of each key, as of now or of any moment since the cutoff, stays
what it was.

Only folders that hold such rows are written anew, all by one job, and exchanged
as an erasure does it: a job that stops anywhere leaves each row where it was or
is completed by the next call.  The library deletes nothing that an earlier run
wrote: old folders stand under ``_expired/`` in the table's folder, and **storage
shrinks when the caller has deleted those that the call names.**
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.expressions import ntz
from landfall.model import LOAD_TS_COL, TableName
from landfall.plans import storage
from landfall.plans.erasure import complete_exchanges, exchange_folders, plain_path
from landfall.plans.increments import committed_folders
from landfall.plans.landing import TableLayout, read_together

EXPIRED = "_expired"
_FILE, _FOLDER, _NUMBER = "__file", "__folder", "__number"


def _outdated(rows: DataFrame, keys: Sequence[str], cutoff: _dt.datetime) -> tuple[DataFrame, Column]:
    """The latest landing of each key up to the cutoff, and when a row of ``rows`` is older than it.

    NULL in a key equals NULL.  Each task reduces its rows to one for each key before any move.
    """
    old = rows.where(F.col(LOAD_TS_COL) <= ntz(cutoff))
    latest = old.groupBy(*[F.col(f"`{k}`").alias(f"__of_{i}") for i, k in enumerate(keys)]).agg(F.max(LOAD_TS_COL).alias("__latest"))
    same_key = [F.col(f"`{k}`").eqNullSafe(F.col(f"__of_{i}")) for i, k in enumerate(keys)]
    return latest, reduce(Column.__and__, same_key) & (F.col(LOAD_TS_COL) < F.col("__latest"))


def expire_rows(
    spark: SparkSession,
    layout: TableLayout,
    ledger: DataFrame,
    name: TableName,
    keys: Sequence[str],
    keep: _dt.timedelta = _dt.timedelta(days=30),
    cutoff: _dt.datetime | None = None,
) -> list[str]:
    """Remove committed rows of one table that newer ones had replaced by the cutoff.

    The cutoff is ``keep`` before the latest committed landing, unless given.
    Rows landed after it stay, and so do those with each key's latest
    landing up to it, all of them if several share that moment.  Folders of
    runs that never committed are neither read nor changed, nor are ledger and
    cursor.  Returns the folders that now wait for deletion, those of earlier
    calls included; calling again with the same cutoff removes nothing more.
    """
    complete_exchanges(spark, layout)
    folders = committed_folders(spark, layout, ledger, name)
    if folders:
        if cutoff is None:
            newest = read_together(spark, folders).agg(F.max(LOAD_TS_COL)).first()[0]
            cutoff = None if newest is None else newest - keep
        if cutoff is not None:
            _expire(spark, layout, folders, keys, cutoff)
    return [f for part in storage.list_dirs(spark, f"{layout.table_root}/{EXPIRED}") for f in storage.list_dirs(spark, part)]


def _expire(spark: SparkSession, layout: TableLayout, folders: list[str], keys: Sequence[str], cutoff: _dt.datetime) -> None:
    def read(some: Sequence[str]) -> DataFrame:
        return read_together(spark, some, file_column=_FILE).withColumn(_FOLDER, F.regexp_replace(_FILE, "/[^/]*$", ""))

    rows = read(folders)
    latest, outdated = _outdated(rows, keys, cutoff)
    # One row for each folder to write anew, by the name that Spark gives it.
    affected = [r[0] for r in rows.join(latest, outdated, "left_semi").select(_FOLDER).distinct().collect()]
    if not affected:
        return
    known = {plain_path(folder): folder for folder in folders}
    places = [known[plain_path(folder)] for folder in affected]
    label = uuid.uuid4().hex[:12]
    copies = f"{layout.table_root}/_staging/expiry-{label}"
    numbers = spark.createDataFrame(list(zip(affected, range(len(affected)))), f"{_FOLDER} string, {_NUMBER} int")
    kept = read(places).join(latest, outdated, "left_anti").join(numbers, _FOLDER).drop(_FILE, _FOLDER)
    # The rows of a folder meet, and those of a large one are split again, so none gets many small files.
    kept.hint("rebalance", _NUMBER).write.partitionBy(_NUMBER).parquet(copies)
    written = {storage.name_of(f) for f in storage.list_dirs(spark, copies)}
    exchange_folders(spark, layout, label, [
        {
            "place": place,
            "aside": f"{layout.table_root}/{EXPIRED}/{label}/{number}",
            "copy": f"{copies}/{_NUMBER}={number}" if f"{_NUMBER}={number}" in written else None,
        }
        for number, place in enumerate(places)
    ])
