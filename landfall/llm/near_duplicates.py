"""Near-duplicate documents by min-max hashing, confirmed on their whole shingle sets.

Each permutation of a document's shingle hashes yields two values, its minimum and its maximum, so
a signature costs half the hash evaluations of one with minima alone; bands of the values bring
similar documents together. Documents that share bands, directly or through others, form a family;
within a family sets are compared exactly. Documents with equal sets are one class from the start
and are compared once. A large family is first compared block by block, each with one common
member, which as a rule connects all its near copies; after that only those still unconnected
are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.graph import connected_components
from landfall.plans.storage import ensure_checkpoint_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: 24 bands of two minima and two maxima each, from 48 permutations: a pair of similarity 0.8
#: misses all of them once in 300,000 times.
PERMUTATIONS, BAND = 48, 4
_random = np.random.default_rng(20)
FACTORS, MASKS, MIX = (_random.integers(1, 2**63, n, dtype="u8") | np.uint64(1) for n in (PERMUTATIONS, PERMUTATIONS, 16))
#: Families are compared in blocks of so many documents or bytes of text at most.
BLOCK_ROWS, BLOCK_BYTES = 512, 4 << 20


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its shingles of so many words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words gives its
    whole sequence as one shingle; a text without words gives none.
    """
    split = [(text or "").encode().translate(LOWER).split() for text in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for found in split for word in found]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, "u8")
    found, at = [], 0
    for own in split:
        h, n = hashes[at : at + len(own)], min(words, len(own))
        at += len(own)
        sums = np.full(max(0, len(own) - n + 1) if n else 0, n, "u8")
        for k in range(n):
            sums += h[k : len(h) - n + k + 1] * MIX[k]
            sums ^= sums >> np.uint64(29)
        found.append(np.unique(sums * MIX[-1]))
    return found


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The signature's bands, each as one 64-bit key."""
    low = np.full(PERMUTATIONS, 2**64 - 1, "u8")
    high = np.zeros(PERMUTATIONS, "u8")
    for start in range(0, len(shingles), 2048):
        permuted = (shingles[None, start : start + 2048] ^ MASKS[:, None]) * FACTORS[:, None]
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    # A band takes the minima of two permutations and the maxima of the next two.
    pairs = np.hstack([low.reshape(-1, 2), np.roll(high.reshape(-1, 2), -1, axis=0)])
    keys = np.arange(len(pairs), dtype="u8")
    for k in range(BAND):
        keys = (keys ^ (keys >> np.uint64(31))) * MIX[k] + pairs[:, k]
    return (keys ^ (keys >> np.uint64(31))).view("i8")


def signatures(df: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, class, n_bytes, bands) per row; class names the shingle set."""

    @F.pandas_udf("n_shingles long, class binary, n_bytes long, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.iloc[start : start + 128].tolist()
                sets = shingle_sets(part, words)
                yield pd.DataFrame({
                    "n_shingles": [len(x) for x in sets],
                    "class": [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets],
                    "n_bytes": [len(text or "") for text in part],
                    "bands": [band_keys(x) if len(x) else None for x in sets],
                })

    # Ids stay out of pandas, which would round large ones where others are null.
    signed = df.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("signed"))
    return signed.select("doc_id", "text_hash", "signed.*")


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the lowest row that each row reaches."""
    lowest = np.arange(len(linked))
    while True:
        near = np.where(linked, lowest[None, :], len(linked)).min(1)
        near = np.minimum(lowest, near)
        near = near[near]
        if (near == lowest).all():
            return lowest
        lowest = near


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union, as a symmetric matrix."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(n), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((n, n), "f4")
    step = max(256, (1 << 22) // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        present = np.zeros((n, step), "f4")
        present[rows[a:b], column[a:b] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100.0 * common >= percent * union.astype("f8")


def class_links(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links (src, dst) that connect the similar ones of rows (class, text), whatever the rows' order."""
    rows = rows.drop_duplicates("class").sort_values("class")
    lowest = spanning_links(linked_sets(shingle_sets(rows["text"].tolist(), words), percent))
    at = np.flatnonzero(lowest != np.arange(len(lowest)))
    names = rows["class"].to_numpy()
    return pd.DataFrame({"src": names[at], "dst": names[lowest[at]]})


def near_duplicates(df: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a similarity of percent or more.

    df has doc_id and text. Returns per row doc_id, text_hash, n_shingles, component_id (the smallest
    doc_id reachable by links, null ones last) and kept (doc_id = component_id). A document without
    words is linked with nothing and is its own component. Rows with equal text are one class, so a
    group of copies of any size costs no more than one of them; other columns are ignored.
    """
    ensure_checkpoint_dir(df.sparkSession)
    signed = signatures(df, words).checkpoint()
    classes = (
        signed.where("class is not null").groupBy("class")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_hash", "n_bytes")).alias("sample"),
            F.any_value("bands").alias("bands"),
        )
        .checkpoint()
    )
    banded = classes.select("class", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    meetings = banded.join(hubs, "band").select(F.col("class").alias("src"), F.col("hub").alias("dst"))
    families = connected_components(meetings.where("src != dst").distinct())
    groups = _similar_classes(df, classes, families, words, percent)
    known = classes.select("class", "first_id").join(groups, "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "class")
        .join(known.join(lowest, "component").select("class", "component_id"), "class", "left")
        .withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _blocks_for(n_bytes: str):
    """How many blocks the rows of a group take."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(n_bytes) / BLOCK_BYTES)).cast("int")


def _similar_classes(df: DataFrame, classes: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """(class, component) of all classes that links of enough similarity connect with others."""
    members = families.join(classes.select("class", "sample"), F.col("id") == F.col("class")).select("component", "class", "sample")
    sizes = members.groupBy("component").agg(_blocks_for("sample.n_bytes").alias("n"))
    wanted = members.join(sizes, "component").select(
        "component", "class", "n", _block("n").alias("own"), F.col("sample.n_bytes").alias("n_bytes"),
        F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_hash").alias("text_hash"),
    )
    texts = df.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = wanted["doc_id"].eqNullSafe(texts["doc_id"]) & (wanted["text_hash"] == texts["text_hash"])
    # All texts move once; whatever follows reads only those of families. Repeated rows are one.
    dealt = texts.join(wanted, same).select("component", "class", "n", "own", "n_bytes", "text").dropDuplicates(["class"]).checkpoint()
    # The member that names the family goes to every block.
    common = F.col("class") == F.col("component")
    first = dealt.withColumn("a", F.explode(F.when(common, F.expr("sequence(0, n - 1)")).otherwise(F.array("own"))))
    links = _links(first.withColumn("b", F.lit(0)), words, percent)
    groups = connected_components(links).select(F.col("id").alias("class"), F.col("component").alias("group"))
    large = dealt.where("n > 1")
    known = large.select("component", "class", "n_bytes").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    counted = known.groupBy("component", "group").agg(F.count("*").alias("rows"))
    largest = (
        counted.groupBy("component").agg(F.max_by("group", F.struct("rows", "group")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    apart = known.join(largest, "component").select(
        "component", "class", "n_bytes", (F.col("group") == F.col("largest")).alias("inside")
    ).checkpoint()
    if apart.isEmpty():
        return groups.withColumnRenamed("group", "component")
    # Blocks 0 to m - 1 hold the largest group, which needs no comparison within itself; the next r hold the others.
    parts = apart.groupBy("component", "inside").agg(_blocks_for("n_bytes").alias("n"))
    spans = parts.groupBy("component").agg(F.max(F.when(F.col("inside"), F.col("n"))).alias("m"), F.max(F.when(~F.col("inside"), F.col("n"))).alias("r"))
    placed = (
        apart.join(spans, "component")
        .withColumn("own", F.when(F.col("inside"), _block("m")).otherwise(F.col("m") + _block("r")))
        .withColumn("other", F.explode(F.expr("sequence(if(inside, m, 0), m + r - 1)")))
        .select("class", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    found = connected_components(links.union(_links(large.join(placed, "class"), words, percent)))
    return found.select(F.col("id").alias("class"), "component")


def _block(n: str):
    return F.expr(f"cast(pmod(xxhash64(class, 1), {n}) as int)")


def _links(placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect the similar classes of each block (component, a, b)."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return class_links(rows, words, percent)

    rows = placed.select("component", "a", "b", "class", "text")
    return rows.groupBy("component", "a", "b").applyInPandas(compare, "src binary, dst binary").checkpoint()


def drop_near_duplicates(df: DataFrame, **parameters) -> DataFrame:
    """df with one document of each group of near duplicates, that of the smallest doc_id.

    Parameters are those of near_duplicates; columns stay as they are. Rows equal in doc_id and text
    are one document. Documents without words all stay.
    """
    found = near_duplicates(df, **parameters)
    first = found.where("kept and n_shingles > 0").groupBy("component_id").agg(F.min("text_hash").alias("_hash"))
    wordless = found.where("n_shingles = 0").select("doc_id", "text_hash").distinct()
    chosen = first.withColumnRenamed("component_id", "_id").union(wordless)
    own = F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("own")
    rows = df.select(own, F.col("doc_id").alias("id"), F.xxhash64("text").alias("h"))
    same = rows["id"].eqNullSafe(chosen["_id"]) & (rows["h"] == chosen["_hash"])
    return rows.join(chosen, same, "left_semi").dropDuplicates(["id", "h"]).select("own.*")
