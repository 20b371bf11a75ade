"""Landing the rows that incremental runs have missed.

A row that reaches the source with a watermark at or below the cursor is never
landed by an incremental run.  A repair compares the source with everything
that committed runs have landed, whole rows with their repeats, and lands the
difference as an increment of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import Run, TableSpec
from landfall.operators.landing import since
from landfall.plans.increments import read_committed
from landfall.plans.landing import TableLayout
from landfall.plans.ledger import Ledger
from landfall.plans.load import RunOutcome, load_table
from landfall.sources.tables import FrameSource, TableSource


# Copies of one row that are written out at a time.
COPIES = 100_000


def missed_rows(source: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Rows that ``source`` holds more often than ``landed``, as often as they are missing there.

    Rows are equal if all of the source's columns are: NULL equals NULL, arrays
    compare in order and structs field by field.  Columns that no run has
    landed yet count as NULL there.  Equal rows meet by their hash before they
    are counted: most rows differ, so counting them where they are read would
    only hold a whole file in memory.  A much repeated row takes one counter.
    """
    if landed is None:
        return source
    known = {c.lower() for c in landed.columns}
    columns = [
        F.col(f"`{f.name}`") if f.name.lower() in known else F.lit(None).cast(f.dataType).alias(f.name)
        for f in source.schema.fields
    ]
    both = source.withColumn("__side", F.lit(1)).union(landed.select(*columns, F.lit(-1).alias("__side")))
    values = [F.col(f"`{c}`") for c in source.columns]
    counted = (
        both.withColumn("__hash", F.xxhash64(*values)).repartition("__hash")
        .groupBy("__hash", *values).agg(F.sum("__side").alias("__missing")).where("__missing > 0")
    )
    return (
        counted.withColumn("__done", F.explode(F.expr(f"sequence(0L, __missing - 1, {COPIES}L)")))
        .withColumn("__copy", F.explode(F.expr(f"sequence(1L, least({COPIES}L, __missing - __done))")))
        .select(*values)
    )


def reland_missed(
    spark: SparkSession, spec: TableSpec, source: TableSource, root: str, ledger: Ledger, run: Run | None = None
) -> RunOutcome:
    """Land what committed runs of an incremental table should hold, but don't.

    Only rows at or below the cursor, and rows without a watermark, count as
    missed: the next incremental run lands those above it anyway.  The repair
    logs a SUCCESS row like any run, whose mark can't exceed the cursor, so the
    table goes on from where it was.  Before the first run nothing is missed.
    A repair that fails lands nothing, and one that follows a finished one
    finds nothing more.
    """
    spec.validate()
    cursor = ledger.cursor(spec.name)
    table = source.read(spark, spec.name, spec.key_columns, spec.slices())
    landed = read_committed(spark, TableLayout.of(root, spec), ledger.rows(), spec.name)
    if cursor is None:
        missing = table.limit(0)
    else:
        # Without a lower bound, rows that have no watermark pass as well.
        within = lambda rows: since(rows, spec.watermark, None, until=cursor)
        missing = missed_rows(within(table), None if landed is None else within(landed))
    return load_table(spark, spec, FrameSource({spec.source_table: missing}), root, ledger, run, use_cursor=False)
