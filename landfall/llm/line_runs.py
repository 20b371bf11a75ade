"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

A run is a table of line hashes, sorted, with the number of documents that hold each line and the
one that keeps it. Every batch of documents adds a run of its own; runs of one level are merged into
one of the next level once there are enough of them, so that few are open at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import storage

BLANKS = " \t\n\x0b\x0c\r"
#: Hashes that a task gathers before it hands them on.
HASHES_AT_ONCE = 100_000


def line_hashes(text: str | None, least: int) -> list[bytes | None]:
    """A 128-bit hash of each line without outer blanks and with A-Z lower-cased.

    None stands for a line of fewer than least code points.
    """
    # Lower-casing bytes changes A-Z alone.
    lines = (text or "").encode().lower().decode().split("\n")
    keys = (line.strip(BLANKS) for line in lines)
    return [xxhash.xxh3_128_digest(key.encode()) if len(key) >= least else None for key in keys]


class LineRuns:
    """The runs of one corpus in a folder of their own, listed level by level.

    Batches come with falling document ids, so the first document seen with a line keeps it. The
    folder's newest list of runs counts: a job that dies while it writes a run leaves the list before.
    """

    def __init__(self, spark: SparkSession, folder: str, *, documents: int = 3, fanout: int = 3):
        self.spark, self.folder, self.documents, self.fanout = spark, folder, documents, fanout
        self.written: set[str] = set()
        lists = sorted(p for p in storage.list_dirs(spark, folder) if storage.name_of(p).startswith("list-"))
        self.version = int(lists[-1].rsplit("-", 1)[1]) if lists else 0
        text = storage.read_text(spark, f"{lists[-1]}/runs") if lists else ""
        self.levels: list[list[str]] = [line.split() for line in text.split("\n")] if text else []

    def rows(self, runs: list[str] | None = None) -> DataFrame:
        """line, documents and keeper as the runs hold them; a line may stand in several runs."""
        names = [name for level in self.levels for name in level] if runs is None else runs
        return self.spark.read.schema("line binary, documents long, keeper long").parquet(*[f"{self.folder}/{name}" for name in names])

    def add(self, lines: DataFrame) -> None:
        """Count a batch's lines (doc_id, line) in a run of its own.

        Lines that stand in enough documents of one run already need no more counting: their hashes
        are merged against that run and left out.
        """
        own = lines.groupBy("line").agg(F.count_distinct(F.struct("doc_id")).alias("documents"), F.max("doc_id").alias("keeper"))
        if any(self.levels):
            common = self.rows().where(F.col("documents") >= self.documents).select("line")
            own = own.join(common.hint("merge"), "line", "left_anti")
        self._replace(own, 0, [])
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._merge(level + 1, self.levels[level])
            level += 1

    def merged(self) -> DataFrame:
        """One row per line, from a single run that takes the place of all others."""
        if sum(map(len, self.levels)) > 1:
            self._merge(len(self.levels), [name for level in self.levels for name in level])
        return self.rows()

    def _merge(self, level: int, runs: list[str]) -> None:
        rows = self.rows(runs).groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
        self._replace(rows, level, list(runs))

    def _replace(self, rows: DataFrame, level: int, runs: list[str]) -> None:
        self.version += 1
        name = f"run-{level}-{self.version:06d}"
        rows.sortWithinPartitions("line").write.parquet(f"{self.folder}/{name}")
        self.levels = [[n for n in own if n not in runs] for own in self.levels]
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)
        storage.write_text(self.spark, f"{self.folder}/list-{self.version:06d}/runs", "\n".join(map(" ".join, self.levels)))
        self.written.add(name)
        for old in self.written.intersection(runs):
            storage.remove_own(self.spark, f"{self.folder}/{old}")


def drop_common_lines(
    df: DataFrame, *, least: int = 20, documents: int = 3, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Drop lines that many documents share from all of them but the one with the largest doc_id.

    df has doc_id and text; one row per row of df, with doc_id, text (the lines that stay), n_lines
    (before dropping) and n_dropped. Lines are compared without blanks at both ends and with A-Z
    lower-cased, those of fewer than least code points never. A line goes if documents or more
    distinct doc_ids hold it. A null or empty text is one empty line; a null text stays null. Rows
    that share a doc_id are one document, so all of them keep a line or none; a null doc_id is below
    all others. Texts are hashed once, whatever the number of batches.
    """
    spark, folder = df.sparkSession, storage.work_dir(df.sparkSession, "line-runs")
    texts = df.select(F.col("doc_id").cast("long"), "text")

    def own_lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at, found = [], []
            for i, text in enumerate(part.column("text")):
                own = {line for line in line_hashes(text.as_py(), least) if line}
                at += [i] * len(own)
                found += own
                if len(found) >= HASHES_AT_ONCE or i == part.num_rows - 1:
                    ids = part.column("doc_id").take(pa.array(at, pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["doc_id", "line"])
                    at, found = [], []

    shares = [i / batches for i in range(1, batches)]
    cuts = texts.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)))).first()[0] if shares else []
    batch = sum((F.col("doc_id") > cut).cast("int") for cut in cuts or []) if cuts else F.lit(0)
    lines = f"{folder}/lines"
    texts.mapInArrow(own_lines, "doc_id long, line binary").withColumn(
        "batch", F.coalesce(batch, F.lit(0))
    ).write.partitionBy("batch").parquet(lines)
    found = spark.read.schema("doc_id long, line binary, batch int").parquet(lines)

    runs = LineRuns(spark, f"{folder}/runs", documents=documents, fanout=fanout)
    for number in reversed(range(batches)):
        runs.add(found.where(F.col("batch") == number).select("doc_id", "line"))
    common = runs.merged().where(F.col("documents") >= documents).select("line", "keeper")
    lost = (
        found.join(common, "line").where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lost"))
    )

    def shorten(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, n_lines, n_dropped = [], [], []
            for text, gone in zip(part.column("text"), part.column("lost")):
                text, gone = text.as_py(), set(gone.as_py() or ())
                own = (text or "").split("\n")
                left = own
                if gone:
                    left = [line for line, key in zip(own, line_hashes(text, least)) if key not in gone]
                kept.append(text if text is None else "\n".join(left))
                n_lines.append(len(own))
                n_dropped.append(len(own) - len(left))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    return (
        texts.join(lost, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
        .mapInArrow(shorten, "doc_id long, text string, n_lines long, n_dropped long")
    )


def line_digests(df: DataFrame, **parameters) -> DataFrame:
    """Per document: its lines, how many of them were dropped, and a digest of the text that stays."""
    return drop_common_lines(df, **parameters).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
