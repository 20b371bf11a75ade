"""Incremental landing that also notices deleted and restored rows.

A watermark shows neither: a deleted row is gone, and a restored one comes back
with its old mark.  A run of ``land_changes`` therefore compares the source's
keys with those of the table's current state and lands the difference: new and
restored rows, rows changed since the last mark, and a deletion mark for each
key that the source has lost.  All of them carry ``_ingest_change``.

Every run reads the whole source table once, so this suits tables whose
deletions matter; others are cheaper to land by watermark alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import Run, TableSpec
from landfall.operators.landing import above
from landfall.plans.current_layer import CurrentLayer, landed_tables
from landfall.plans.ledger import Ledger, success_rows
from landfall.plans.load import RunOutcome, load_table
from landfall.sources.tables import FrameSource, TableSource

CHANGE_COL = "_ingest_change"
INSERT, UPDATE, DELETE = "insert", "update", "delete"


def changes(source: DataFrame, current: DataFrame, keys: list[str], newer: Column) -> DataFrame:
    """What leads from the keys of ``current`` to the rows of ``source``, with ``_ingest_change``.

    Rows whose key ``current`` lacks are inserts, whatever their mark; others are
    updates where ``newer`` holds for them.  A key that only ``current`` has gives one
    deletion mark: a row of NULLs but for its key.  NULL in a key equals NULL.
    """
    there = current.select(*[F.col(f"`{k}`").alias(f"__of_{i}") for i, k in enumerate(keys)], F.lit(True).alias("__there")).distinct()
    same_key = reduce(Column.__and__, [F.col(f"`{k}`").eqNullSafe(F.col(f"__of_{i}")) for i, k in enumerate(keys)])
    met = source.withColumns({"__given": F.lit(True), "__newer": newer}).join(there, same_key, "full_outer")
    change = F.when(F.col("__there").isNull(), INSERT).when(F.col("__given").isNull(), DELETE).when(F.col("__newer"), UPDATE)
    place = {k.lower(): i for i, k in enumerate(keys)}
    values = [
        F.coalesce(F.col(f"`{c}`"), F.col(f"__of_{place[c.lower()]}")).alias(c) if c.lower() in place else F.col(f"`{c}`")
        for c in source.columns
    ]
    return met.withColumn(CHANGE_COL, change).where(F.col(CHANGE_COL).isNotNull()).select(*values, CHANGE_COL)


def current_rows(spark: SparkSession, spec: TableSpec, layer: CurrentLayer, ledger: Ledger) -> DataFrame | None:
    """The table's current state after all committed runs, without deleted keys; None before the first rows."""
    own = success_rows(ledger.rows(), spec.name)
    layer.refresh(own)
    state = next((layer.read(table) for table in landed_tables(own)), None)
    if state is None or CHANGE_COL not in state.columns:
        return state
    # Rows that runs by watermark alone have landed carry no change.
    return state.where(~F.col(CHANGE_COL).eqNullSafe(DELETE)).drop(CHANGE_COL)


def land_changes(
    spark: SparkSession, spec: TableSpec, source: TableSource, root: str, ledger: Ledger, layer: CurrentLayer, run: Run | None = None
) -> RunOutcome:
    """Land what has changed in the source, deletions included, and bring the current table up to date.

    The run is an increment with a ledger row like any other.  ``layer`` is the
    current layer over the same ``root``: runs that it has not merged yet, such
    as one that stopped before its merge, are merged first.  Repeating a run
    lands nothing.
    """
    spec.validate()
    ledger.ensure()
    mark = ledger.cursor(spec.name)
    table = source.read(spark, spec.name, spec.key_columns, spec.slices())
    state = current_rows(spark, spec, layer, ledger)
    known = table.limit(0) if state is None else state
    newer = F.col(f"`{spec.watermark}`").isNotNull() if mark is None else above(table, spec.watermark, mark)
    found = changes(table, known, spec.key_columns, newer)
    done = load_table(spark, spec, FrameSource({spec.source_table: found}), root, ledger, run, use_cursor=False)
    layer.refresh(success_rows(ledger.rows(), spec.name))
    return done
