"""Small column expressions shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz(value: _dt.datetime | _dt.date | str | None) -> Column:
    """A zone-less timestamp literal.

    Built from text and cast to ``timestamp_ntz``, so a comparison with a
    stored ``timestamp_ntz`` column means the same in every session time zone
    and still folds to a literal that Parquet and JDBC filters accept.
    """
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    if isinstance(value, _dt.datetime):
        text = value.isoformat(" ", "microseconds")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast(T.TimestampNTZType())


def key_parts(pk_columns: str | Column) -> Column:
    """The comma-separated parts of a key list, trimmed, empty parts dropped.

    NULL gives an empty array; order and case are kept.
    """
    c = F.col(pk_columns) if isinstance(pk_columns, str) else pk_columns
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def error_type(message: str | Column) -> Column:
    """The text before the first ':' of an error message, trimmed.

    The whole trimmed message when it has no ':'; NULL for a NULL message.
    """
    c = F.col(message) if isinstance(message, str) else message
    return F.trim(F.substring_index(c, ":", 1))


def null_safe_equal_all(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when two aliased rows agree on every column, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def mark_as_text(c: str | Column) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS', with '.ffffff' only when non-zero."""
    col = F.col(c) if isinstance(c, str) else c
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).when(frac == "000000", whole).otherwise(
        F.concat(whole, F.lit("."), frac)
    )
