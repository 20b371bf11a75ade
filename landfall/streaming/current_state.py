"""Fold landed increments into a current-state table as they arrive.

Each micro-batch of increment rows is split by the ledger, read afresh for
every batch: rows of committed runs are merged into the table (latest version
per key wins, so the result does not depend on arrival order or batch
sizes); rows of runs the ledger marks FAILED are dropped; rows of runs the
ledger does not know yet (data lands before its SUCCESS row) wait in a
pending folder and are offered again with every later batch.  Merges are
idempotent and each batch's pending rows outlive the next one, so a micro-batch
replayed after a restart changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.model import FAILED, RUN_ID_COL, TableName
from landfall.operators.keyed import having
from landfall.plans import storage
from landfall.plans.bronze import CurrentStateTable
from landfall.plans.ledger import committed_run_ids

_GEN = re.compile(r"gen=(\d+)$")


def _earlier_pending(spark, pending: str, before: int) -> list[str]:
    """Generations of waiting rows from batches before the given one, the latest last."""
    found = [(int(m.group(1)), p) for p in storage.list_dirs(spark, pending) if (m := _GEN.search(storage.name_of(p)))]
    return [p for number, p in sorted(found) if number < before]


def fold_batches(
    table: CurrentStateTable,
    columns: Sequence[str],
    ledger: Callable[[], DataFrame],
    name: TableName,
    pending: str,
):
    """The ``foreachBatch`` function folding committed rows into ``table``."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns)
        earlier = _earlier_pending(spark, pending, batch_id)
        previous = earlier[-1] if earlier else None
        if previous is not None:
            rows = rows.unionByName(spark.read.parquet(previous).select(*columns))
        book = ledger()
        ok = committed_run_ids(book, name).withColumnRenamed("run_id", RUN_ID_COL)
        failed = (
            book.where(F.col("load_status") == FAILED)
            .select(F.col("run_id").alias(RUN_ID_COL))
            .distinct()
        )
        table.merge(having(rows, ok, RUN_ID_COL))
        waiting = rows.join(ok.union(failed), RUN_ID_COL, "left_anti")
        staging = f"{pending}/_staging/{uuid.uuid4().hex[:12]}"
        waiting.write.parquet(staging)
        target = f"{pending}/gen={batch_id:012d}"
        if storage.exists(spark, target):
            storage.rename(spark, target, f"{pending}/_replaced/gen={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        storage.rename(spark, staging, target)
        # The previous generation stays until the next batch: this one may be replayed.
        for old in earlier[:-1]:
            storage.rename(spark, old, f"{pending}/_replaced/{storage.name_of(old)}-{uuid.uuid4().hex[:8]}")

    return fold


def fold_stream(
    stream: DataFrame,
    table: CurrentStateTable,
    columns: Sequence[str],
    ledger: Callable[[], DataFrame],
    name: TableName,
    pending: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fold_batches(table, columns, ledger, name, pending)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
