"""Row operators on the landing path: incremental filter and audit columns.

Both are plain projections and filters, so they fuse with the scan into one
whole-stage-codegen stage and add no shuffle.  The watermark bound is a typed
literal, so it is pushed into the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.expressions import ntz
from landfall.model import (
    LOAD_TS_COL,
    LOAD_TYPE_COL,
    RUN_ID_COL,
    SOURCE_TABLE_COL,
    Run,
    TableSpec,
)


def since(
    df: DataFrame,
    column: str | None,
    watermark: _dt.datetime | None,
    until: _dt.datetime | None = None,
) -> DataFrame:
    """Rows whose ``column`` is strictly above ``watermark`` and at most ``until``.

    With no watermark (a first run) no lower bound applies, so rows whose
    value is NULL pass too, also below an ``until``; with one, NULL never
    passes.  ``until`` lets a run stay behind rows that are still being written.
    """
    if column is None:
        if watermark is not None or until is not None:
            raise ValueError("a watermark bound needs a watermark column")
        return df
    c = F.col(_quoted(column))
    if watermark is not None:
        df = df.where(above(df, column, watermark))
    if until is not None:
        within = c <= _literal_for(df, column, until)
        df = df.where(within if watermark is not None else within | c.isNull())
    return df


def above(df: DataFrame, column: str, watermark: _dt.datetime) -> Column:
    """Whether ``column`` is strictly above ``watermark``; NULL for NULL."""
    return F.col(_quoted(column)) > _literal_for(df, column, watermark)


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _literal_for(df: DataFrame, column: str, value: _dt.datetime):
    """A literal typed like the column, built from text, never from a zoned value."""
    dtype = df.schema[column].dataType
    lit = ntz(value)
    if isinstance(dtype, T.TimestampNTZType):
        return lit
    if isinstance(dtype, T.TimestampType):
        # A zoned column: the zone-less mark is read as a UTC instant.
        return F.lit(value.isoformat(" ", "microseconds") + "Z").cast("timestamp")
    if isinstance(dtype, T.DateType):
        return lit.cast("date")
    return lit.cast(dtype)


def with_audit(df: DataFrame, spec: TableSpec, run: Run) -> DataFrame:
    """Append the four lineage columns; a source column of the same name is replaced.

    ``withColumns`` keeps a replaced column in its original position, so the
    audit columns are dropped first and appended in their fixed order.
    """
    existing = {c.lower() for c in df.columns}
    audit = [RUN_ID_COL, LOAD_TS_COL, LOAD_TYPE_COL, SOURCE_TABLE_COL]
    if existing & {a.lower() for a in audit}:
        df = df.drop(*[c for c in df.columns if c.lower() in {a.lower() for a in audit}])
    return df.withColumns(
        {
            RUN_ID_COL: F.lit(run.run_id),
            LOAD_TS_COL: ntz(run.load_ts),
            LOAD_TYPE_COL: F.lit(spec.load_type),
            SOURCE_TABLE_COL: F.lit(spec.name.dotted),
        }
    )


def mark_metric(df: DataFrame, column: str):
    """The aggregate that ``mark_value`` turns into the column's largest mark.

    A zoned column is read as microseconds since 1970, so that no session or
    driver time zone can shift it.
    """
    largest = F.max(_quoted(column))
    return F.unix_micros(largest) if isinstance(df.schema[column].dataType, T.TimestampType) else largest


def mark_value(found):
    """A mark as UTC without zone."""
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=found) if isinstance(found, int) else found


def batch_stats(df: DataFrame, column: str | None, previous: _dt.datetime | None):
    """Row count and new high-water mark of a batch, as one global aggregate.

    The mark is the largest value in the batch, or ``previous`` when the batch
    has none.  Spark runs it as a partial aggregate per task and a one-row
    final merge, so it never moves the rows themselves.
    """
    if column is None:
        row = df.agg(F.count(F.lit(1)).alias("rows")).first()
        return row["rows"], previous
    row = df.agg(F.count(F.lit(1)).alias("rows"), mark_metric(df, column).alias("mark")).first()
    mark = mark_value(row["mark"]) if row["mark"] is not None else previous
    return row["rows"], mark
