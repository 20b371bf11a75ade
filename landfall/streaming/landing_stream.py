"""Land a stream of source rows continuously, one increment per micro-batch.

Each non-empty micro-batch becomes an ordinary incremental run: its rows are
stamped with audit columns, written once to a staging folder, published as
``load_type=incr/ingestion_date=D/run_id=R`` with a manifest, and committed by
a SUCCESS ledger row.  No watermark filter applies: a micro-batch holds only
rows the stream has not delivered before, late rows included.

Restarts are exactly-once.  The stream's checkpoint replays an unfinished
micro-batch with the same rows, and the batch's run ids are derived from the
checkpoint location, the batch id and the number of attempts that failed, so a
replay either finds a SUCCESS row and does nothing, or lands again.  An attempt
after a FAILED row has a new run id, since readers give up the rows of a failed
run; one that left no ledger row is taken up under its own (its uncommitted
folder is moved to quarantine first).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.model import SUCCESS, Run, TableSpec, utc_now
from landfall.plans.ledger import Ledger
from landfall.plans.load import load_table
from landfall.sources.tables import FrameSource


def batch_run_id(checkpoint: str, batch_id: int, failures: int = 0) -> str:
    """The run id of one micro-batch after so many failed attempts: the same on every replay."""
    again = f":{failures}" if failures else ""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"landfall:stream:{checkpoint}:{batch_id}{again}"))


def land_batches(spec: TableSpec, root: str, ledger_path: str, checkpoint: str, compact_over: int = 256):
    """The ``foreachBatch`` function landing each micro-batch as one run."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = Ledger(spark, ledger_path).ensure()
        if batch.isEmpty():
            return
        failures = 0
        while True:
            run_id = batch_run_id(checkpoint, batch_id, failures)
            logged = {r[0] for r in ledger.rows().where(F.col("run_id") == run_id).select("load_status").distinct().collect()}
            if SUCCESS in logged:
                return
            if not logged:
                break
            failures += 1
        source = FrameSource({spec.source_table: batch})
        load_table(spark, spec, source, root, ledger, Run(run_id, utc_now()), use_cursor=False)
        # A long-running stream appends a ledger folder per batch; keep lookups cheap.
        ledger.compact_if_over(compact_over)

    return land


def land_stream(
    stream: DataFrame,
    spec: TableSpec,
    root: str,
    ledger_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start landing ``stream``; ``available_now`` processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(land_batches(spec, root, ledger_path, checkpoint)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
