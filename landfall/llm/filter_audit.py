"""How text filters interact: what each removes in every order in which they can be applied.

Copies are found with compressed tries of whole texts. Texts are range-partitioned by prefixes that
are as long as it takes to spread them evenly; each partition's trie holds the smallest id at the
end of each text. A text's filters then fit a few bits, and only the counts of equal bits matter.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.storage import ensure_checkpoint_dir

CAPITALS, SIGNS = bytes(range(65, 91)), b"#$%&*|"
#: Bytes of text in one partition's trie, and in the small tries that find copies before texts move.
PART_BYTES, CHUNK_BYTES = 32 << 20, 8 << 20
#: Texts looked at for each partition to find prefixes that spread them evenly.
SAMPLE = 40
COPY = 16
NO_ID = float("inf")


def failures(text: str, data: bytes) -> int:
    """The filters that a text fails on its own, as bits.

    1: under 200 words; 2: fewer than half of its words are distinct; 4: over 3 % capitals; 8: holds
    one of SIGNS. Words are parted by ASCII blanks.
    """
    words = data.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text)) << 2
        | (len(data.translate(None, SIGNS)) < len(data)) << 3
    )


class TextTrie:
    """A compressed trie of byte strings; the end of each text holds the smallest id inserted with it."""

    END = -1

    def __init__(self):
        self.root: dict = {}

    def insert(self, text: bytes, own: float) -> list[float]:
        """Add a text; returns the list that holds its smallest id, now and after later inserts."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.get(text[at])
            if edge is None:
                edge = node[text[at]] = [text[at:], {}]
            elif not text.startswith(edge[0], at):
                label, below = edge
                shared = self._shared(label, text, at)
                edge[:] = [label[:shared], {label[shared]: [label[shared:], below]}]
            at += len(edge[0])
            node = edge[1]
        end = node.setdefault(self.END, [own])
        end[0] = min(end[0], own)
        return end

    @staticmethod
    def _shared(label: bytes, text: bytes, at: int) -> int:
        """How many bytes label shares with text from at on; they differ somewhere in label."""
        low, high = 1, len(label)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if text.startswith(label[low:middle], at + low) else (low, middle)
        return low


def prefix_cuts(df: DataFrame) -> list[bytes]:
    """Prefixes that cut df's texts (column text) into parts of about PART_BYTES each, in order.

    Prefixes grow until no part of the sample holds much more than its share of different texts.
    """
    count, size = df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = -(-(size or 0) // PART_BYTES)
    if parts < 2:
        return []
    sample = df.sample(min(1.0, SAMPLE * parts / count), seed=1).select("text").distinct().checkpoint()
    width = 16
    while True:
        heads = sorted(
            (head.encode(), size)
            for head, size in sample.select(F.substring("text", 1, width), F.octet_length("text")).toLocalIterator()
        )
        crowded = max(Counter(head for head, _ in heads).values(), default=0) > max(2, len(heads) / parts)
        if not crowded or sample.where(F.length("text") > width).isEmpty():
            break
        width *= 4
    share, filled, cuts = sum(size for _, size in heads) / parts, 0, []
    for head, size in heads:
        if filled >= share * (len(cuts) + 1) and (not cuts or head > cuts[-1]):
            cuts.append(head)
        filled += size
    return cuts


def text_failures(df: DataFrame) -> DataFrame:
    """doc_id, lang and fails (bits as in failures, COPY for copies) of every row of df.

    df has doc_id, text and lang; a null text is empty. A copy is equal to the text of a smaller
    doc_id anywhere in df, so rows that share the smallest one are none; nor is a row without doc_id.
    Each task first finds copies among the texts it has read and sends on only one text of each
    kind, so a text that a third of all rows hold stays small.
    """
    texts = df.select(F.col("doc_id").cast("long"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    cuts = prefix_cuts(texts)
    parts = len(cuts) + 1
    types = [pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.binary()]

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sorted_out() -> pa.RecordBatch:
            out = []
            for i, (own, lang, fails, data, end) in enumerate(rows):
                copy = own is not None and end[0] < own
                out.append((i % parts, own, lang, fails | COPY, None) if copy else (bisect(cuts, data), own, lang, fails, data))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["part", "doc_id", "lang", "fails", "text"])

        trie, rows, size = TextTrie(), [], 0
        for batch in batches:
            for own, lang, text in zip(*map(batch.column, ("doc_id", "lang", "text"))):
                own, text = own.as_py(), text.as_py()
                data = text.encode()
                rows.append((own, lang.as_py(), failures(text, data), data, trie.insert(data, NO_ID if own is None else own)))
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield sorted_out()
                    trie, rows, size = TextTrie(), [], 0
        if rows:
            yield sorted_out()

    def last_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids, langs, fails, ends = TextTrie(), [], [], [], []
        for batch in batches:
            for own, data in zip(batch.column("doc_id"), batch.column("text")):
                own, data = own.as_py(), data.as_py()
                ends.append(None if own is None or data is None else trie.insert(data, own))
                ids.append(own)
            langs += batch.column("lang").to_pylist()
            fails += batch.column("fails").to_pylist()
        found = [f | COPY if end and end[0] < own else f for own, f, end in zip(ids, fails, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(found, pa.int32())], ["doc_id", "lang", "fails"])

    return (
        texts.mapInArrow(first_look, "part int, doc_id long, lang string, fails int, text binary")
        .repartitionById(parts, "part").drop("part")
        .mapInArrow(last_look, "doc_id long, lang string, fails int")
    )


def filter_audit(df: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does to df, for every language, order of filters and step.

    Filters A to D are those of failures, E removes copies (text_failures). labels has doc_id,
    quality and toxic (0 or 1); repeated doc_ids count once, with their larger values. Returns part
    (lang; null: empty), filter_order, step (from 1) and document counts: kept after the step,
    removed by it, redundant (fails the step's filter, but was removed before), unique_fails (fails
    that filter alone), good_lost and toxic_lost (removed, of quality 1 and toxic) and shapley (what
    the filter removes, summed over all orders). An empty table gives no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good, toxic = (F.coalesce(F.col(name) == 1, F.lit(False)).alias(name) for name in ("quality", "toxic"))
    rows = text_failures(df)
    kinds = (
        rows.join(known, rows["doc_id"] == known["id"], "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "fails", good, toxic).agg(F.count("*").alias("n"))
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations("ABCDE")])
    steps = kinds.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    bits = {letter: 1 << i for i, letter in enumerate("ABCDE")}
    place = lambda letter: F.instr("filter_order", letter)
    own = sum(F.when(place(letter) == F.col("step"), bit).otherwise(0) for letter, bit in bits.items())
    before = sum(F.when(place(letter) < F.col("step"), bit).otherwise(0) for letter, bit in bits.items())
    fails, gone = F.col("fails").bitwiseAND(own) != 0, F.col("fails").bitwiseAND(before) != 0
    total = lambda chosen, weight=F.col("n"): F.sum(F.when(chosen, weight).otherwise(0)).cast("long")
    removed = fails & ~gone
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"), total(removed & F.col("quality")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        # Each of the filters that a document fails comes first in an equal part of the orders.
        total(fails, F.col("n") * (120 / F.bit_count("fails"))).alias("shapley"),
    )
