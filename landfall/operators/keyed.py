"""Per-key reductions over landed rows: latest version, first copy, history, diffs.

The "pick one row per key" operators are written as a grouped ``max`` (or
``min``) of a struct whose leading fields are the ordering.  Spark runs that
as a partial aggregate in every map task followed by a final merge, so a hot
key (say a third of all rows) is reduced to one row per task before the
shuffle instead of being sorted whole in a single task, as a
``row_number()`` window would do.  Struct ordering puts NULL below any value,
which is the "NULL lowest" rule the landing jobs use; the remaining fields
break ties deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PICK = "__pick"


def _order_fields(order: Sequence[str | Column]) -> list[Column]:
    return [
        (F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)
    ]


def pick_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    largest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order``.

    Columns keep their names and order.  NULL sorts lowest in ``order``.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*_order_fields(order), *[F.col(f"`{c}`") for c in payload])
    agg = F.max(packed) if largest else F.min(packed)
    reduced = df.groupBy(*keys).agg(agg.alias(_PICK))
    return reduced.select(
        *[F.col(f"`{c}`") if c in keys else F.col(_PICK)[c].alias(c) for c in df.columns]
    )


def having(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """df's rows whose value of the named column is in keys, with df's order of columns."""
    return df.join(keys, name, "left_semi").select(*[F.col(f"`{c}`") for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The latest version of every key: largest ``order``, NULL lowest."""
    return pick_per_group(df, keys, order, largest=True)


def merge_latest(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Upsert ``incoming`` into ``current``: a key's row is replaced only by a later one.

    Keys new to ``current`` are inserted and nothing is deleted.  Because the
    rule is "keep the largest", merging in any number of batches gives the
    same table as taking the latest version over all rows at once.
    """
    return latest_per_key(current.unionByName(incoming), keys, order)


def distinct_versions(
    df: DataFrame, columns: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """One row per distinct value of ``columns`` (NULL equal to NULL), the first by ``order``."""
    return pick_per_group(df, columns, order, largest=False)


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str] = (),
    valid_from: str = "valid_from",
) -> DataFrame:
    """Type-2 history: one row per maximal run of consecutive equal ``attributes``.

    Rows of a key are ordered by the ``order`` columns ascending, NULL first; a
    new version starts whenever the attributes differ (NULL equal to NULL)
    from the previous row.  Each version keeps the attributes and ``carried``
    columns of its first row, ``valid_from`` from the first ``order`` column,
    ``valid_to`` as the next version's ``valid_from`` (NULL for the last) and
    ``is_current``.

    The window is partitioned by key.  After exact repeats are collapsed, a
    key's rows are the distinct versions landed for it, at most one per run
    that saw it change, so a partition is bounded by the number of runs
    rather than by the table size.
    """
    attrs = F.struct(*[F.col(f"`{a}`") for a in attributes])
    tiebreak = [F.col(f"`{a}`") for a in attributes]
    w = Window.partitionBy(*keys).orderBy(*[F.col(f"`{o}`") for o in order], *tiebreak)
    # Exact repeats never start a version, so they are collapsed first; the
    # distinct runs as a partial aggregate, shrinking a hot key map-side.
    needed = list(dict.fromkeys([*keys, *attributes, *carried, *order]))
    starts = (
        df.select(*[F.col(f"`{c}`") for c in needed])
        .distinct()
        .withColumn("__attrs", attrs)
        .withColumn("__prev", F.lag("__attrs").over(w))
        .where(F.col("__prev").isNull() | ~F.col("__attrs").eqNullSafe(F.col("__prev")))
    )
    return (
        starts.withColumn("valid_to", F.lead(F.col(f"`{order[0]}`")).over(w))
        .select(
            *keys,
            *attributes,
            *carried,
            F.col(f"`{order[0]}`").alias(valid_from),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def as_of_join(df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str) -> DataFrame:
    """df's rows, each with the version of its key that applied at its moment ``at``.

    That is the one of the largest ``since`` not after it; where there is none, the version's columns
    are NULL. ``versions`` holds one row per key and ``since``, none of them NULL, and shares no
    column but the keys with df. Each version applies until the next, so a row meets one at most
    and none is lost or multiplied.
    """
    until = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    spans = versions.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys], *[c for c in versions.columns if c not in keys], until.alias("__until")
    )
    applies = (F.col(at) >= F.col(since)) & (F.col("__until").isNull() | (F.col(at) < F.col("__until")))
    for key in keys:
        applies &= F.col(key) == F.col(f"__of_{key}")
    return df.join(spans, applies, "left").drop("__until", *[f"__of_{k}" for k in keys])


def _key_fingerprint(df: DataFrame, keys: Sequence[str], columns: Sequence[str], tag: str) -> DataFrame:
    """One row per key: its row count, smallest and largest row, and a hash sum of its rows.

    A grouped aggregate (partial in every map task), so a key held by many
    rows is reduced before the shuffle and never paired row by row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in columns]).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
            F.sum(hashed).alias("h"),
        ).alias(tag)
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two snapshots: 'insert', 'delete' or 'update'.

    Rows compare on every column, NULL equal to NULL; unchanged keys are left
    out.  Each snapshot is first reduced to one fingerprint per key (for a
    unique key, the row itself), then the two are joined one-to-one on the
    key, so a key repeated in both snapshots never multiplies into pairs.
    """
    columns = [c for c in new.columns if c not in keys]
    o = _key_fingerprint(old, keys, columns, "__old")
    n = _key_fingerprint(new, keys, columns, "__new")
    joined = o.join(n, list(keys), "full_outer")
    change = (
        F.when(F.col("__old").isNull(), F.lit("insert"))
        .when(F.col("__new").isNull(), F.lit("delete"))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.lit("update"))
    )
    return joined.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def snapshot_history(
    snapshots: DataFrame, order: Sequence[str], keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Changes per key between each snapshot and the one before, over any number of snapshots.

    A snapshot is all rows equal in ``order``, which also sorts the snapshots.
    Returns the ``order`` columns of the later snapshot, those of the earlier
    one with ``previous_`` before their names, the keys, and ``change``:
    'insert', 'delete' or 'update'.  All rows of a key are compared together on
    ``columns``, in any order and with their repeats; NULL equals NULL.

    Every row counts once for its own snapshot and once against the next, so all
    pairs are compared by one pass of grouped sums, and neither a key nor a row
    that is repeated often is gathered anywhere.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in order])
    # One row per snapshot: their order fits one task, however many rows they hold.
    listed = snapshots.select(own.alias("later")).distinct()
    line = Window.orderBy("later")
    steps = listed.withColumn("earlier", F.lag("later").over(line)).withColumn("next", F.lead("later").over(line))
    sides = F.array(
        F.struct(F.col("later").alias("at"), F.lit(1).alias("side")), F.struct(F.col("next").alias("at"), F.lit(-1).alias("side"))
    )
    values = [*keys, *[c for c in columns if c not in keys]]
    counted = snapshots.groupBy(own.alias("later"), *values).agg(F.count("*").alias("n"))
    compared = (
        counted.join(steps.select("later", "next"), "later")
        .select(*values, "n", F.explode(sides).alias("s")).where("s.at is not null")
        .groupBy(F.col("s.at").alias("later"), *values)
        .agg(F.sum(F.col("n") * F.col("s.side")).alias("more"), F.max("s.side").alias("in_later"), F.min("s.side").alias("in_earlier"))
        .groupBy("later", *keys)
        .agg(F.max("in_later").alias("in_later"), F.min("in_earlier").alias("in_earlier"), F.max(F.col("more") != 0).alias("differs"))
        .where("differs")
    )
    change = F.when(F.col("in_earlier") == 1, "insert").when(F.col("in_later") == -1, "delete").otherwise("update")
    return compared.join(steps.where("earlier is not null").select("later", "earlier"), "later").select(
        *[F.col("later")[c].alias(c) for c in order], *[F.col("earlier")[c].alias(f"previous_{c}") for c in order], *keys, change.alias("change")
    )


def reconcile(
    source: DataFrame,
    landed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    landed_order: Sequence[str | Column],
) -> DataFrame:
    """Status of every key in a source or its landed copy.

    'only_source', 'only_landed', 'same' (all ``columns`` equal, NULL equal to
    NULL) or 'different'.  The landed side is first reduced to its latest
    version per key; the source side to one row per key (copies of a key are
    whole-row copies).
    """
    src = pick_per_group(source.select(*columns), keys, [], largest=True)
    lat = latest_per_key(landed, keys, landed_order).select(*columns)
    s = src.select(*keys, F.struct(*[F.col(f"`{c}`") for c in columns]).alias("__s"))
    t = lat.select(*keys, F.struct(*[F.col(f"`{c}`") for c in columns]).alias("__t"))
    status = (
        F.when(F.col("__t").isNull(), F.lit("only_source"))
        .when(F.col("__s").isNull(), F.lit("only_landed"))
        .when(F.col("__s").eqNullSafe(F.col("__t")), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return s.join(t, list(keys), "full_outer").select(*keys, status.alias("status"))
