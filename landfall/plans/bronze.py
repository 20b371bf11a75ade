"""A current-state table kept up to date from landed increments.

The table holds the latest version of every key.  It is stored bucketed by a
hash of the key, and each bucket in generations::

    {path}/bucket=00007/gen=00000003/part-*.parquet

A merge touches only the buckets its incoming keys hash to: it reads those
buckets' current generation, keeps the latest version per key, writes the new generation of each touched bucket under a hidden staging
folder, and then renames each bucket's new generation into place.  A key
lives in exactly one bucket, so a reader that lists the buckets while a merge
is publishing sees every key once, either before or after the merge.
Replaced generations move under the hidden ``_replaced`` folder.

The number of buckets is fixed by the table's first rows (or by the caller) and
kept beside the table.  "Latest" is decided by ``order`` (largest wins, NULL lowest), so applying the
same batch twice, or batches in any grouping, gives the same table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.slicing import key_slice
from landfall.functions.widening import union_widened
from landfall.operators.keyed import latest_per_key
from landfall.plans import storage
from landfall.plans.landing import read_together

_BUCKET = "bucket"
_GEN = re.compile(r"gen=(\d+)$")
BUCKET_ROWS = 1_000_000


class CurrentStateTable:
    """The latest version of every key, stored by key bucket and generation (see above)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str | Column],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.buckets = buckets

    def _settle_buckets(self, incoming: DataFrame) -> None:
        """Take the table's number of buckets; a new table gets one for each BUCKET_ROWS of its first rows."""
        note = f"{self.path}/_buckets"
        if storage.exists(self.spark, note):
            self.buckets = int(storage.read_text(self.spark, note))
            return
        if self.buckets is None:
            self.buckets = max(1, -(-incoming.count() // BUCKET_ROWS))
        storage.write_text(self.spark, note, str(self.buckets))

    def _bucket_of(self) -> Column:
        return key_slice(self.keys, self.buckets)

    def generations(self) -> dict[int, tuple[int, str]]:
        """bucket -> (generation, folder) of its current generation (one glob listing)."""
        out: dict[int, tuple[int, str]] = {}
        for g in storage.glob_dirs(self.spark, f"{self.path}/{_BUCKET}=*/gen=*"):
            m = _GEN.search(storage.name_of(g))
            bucket_name = storage.name_of(g[: -len(storage.name_of(g)) - 1])
            if not m or not bucket_name.startswith(f"{_BUCKET}="):
                continue
            bucket = int(bucket_name.split("=", 1)[1])
            if bucket not in out or int(m.group(1)) > out[bucket][0]:
                out[bucket] = (int(m.group(1)), g)
        return out

    def read(self) -> DataFrame | None:
        """The current table, or None before the first merge."""
        folders = [f for _, f in self.generations().values()]
        if not folders:
            return None
        return read_together(self.spark, folders)

    def _latest(self, rows: DataFrame, largest: int) -> DataFrame:
        """The latest version of every key and its bucket, the rows of a bucket together.

        ``largest`` is how many rows the fullest bucket has.  While one task can
        take that many, rows move once, to the task of their bucket.  Otherwise a
        hot key may be behind it: then keys are first reduced in every task that
        reads them, and large buckets are split, so that each still gets few files.
        """
        if largest <= 2 * BUCKET_ROWS:
            dealt = rows.withColumn(_BUCKET, self._bucket_of()).repartitionById(self.buckets, F.col(_BUCKET))
            return latest_per_key(dealt, [_BUCKET, *self.keys], self.order)
        return latest_per_key(rows, self.keys, self.order).withColumn(_BUCKET, self._bucket_of()).hint("rebalance", _BUCKET)

    def merge(self, incoming: DataFrame) -> list[int]:
        """Upsert ``incoming``; returns the touched buckets.

        Columns match by name: one that is new, or has another type than before,
        is added or widened.
        """
        self._settle_buckets(incoming)
        # One row per bucket: bounded by the bucket count.
        arrived = dict(incoming.groupBy(self._bucket_of().alias(_BUCKET)).count().toLocalIterator())
        touched = sorted(arrived)
        if not touched:
            return []
        current = self.generations()
        old = [current[b][1] for b in touched if b in current]
        largest = max(arrived.values())
        if old:
            held = read_together(self.spark, old)
            largest += held.count() // len(old)
            incoming = union_widened([held, incoming])
        gen = 1 + max((g for g, _ in current.values()), default=0)
        label = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_staging/{label}"
        self._latest(incoming, largest).write.partitionBy(_BUCKET).parquet(staging)
        written = [b for b in touched if storage.exists(self.spark, f"{staging}/{_BUCKET}={b}")]
        # New generations first (readers take the highest), then the old ones out.
        storage.rename_many(
            self.spark,
            [(f"{staging}/{_BUCKET}={b}", f"{self.path}/{_BUCKET}={b:05d}/gen={gen:08d}") for b in written],
        )
        storage.rename_many(
            self.spark,
            [
                (current[b][1], f"{self.path}/_replaced/{_BUCKET}={b:05d}/gen={current[b][0]:08d}")
                for b in written
                if b in current
            ],
        )
        storage.remove_own(self.spark, staging)
        return touched
