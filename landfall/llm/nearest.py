"""Nearest neighbours by inner product through multi-index hashing.

Vectors get binary codes from learned rotations, cut into substrings of 64 bits with a table for
each. Two codes within a Hamming radius differ in at least one substring by no more than an equal
share of it, so probing every table for near values finds all codes in the radius; only their
vectors are multiplied. The radius is each query's own: a row can enter its k best only if the
angle between them is small enough for the row's length, and codes differ in proportion to angles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.binary_codes import learn_rotation, sample, usable
from landfall.plans.storage import ensure_checkpoint_dir

#: Rows of one shard, and queries of one block, on average.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Bits of a code, at least; each rotation gives one for every component of a vector.
CODE_BITS = 256
#: Rows and queries that are compared at a time, and components multiplied at a time.
ROWS_AT_ONCE, QUERIES_AT_ONCE, PRODUCTS_AT_ONCE = 1_024, 128, 1 << 21


def directions(length: int, vectors: np.ndarray | None) -> np.ndarray:
    """One direction per bit for vectors of this length: as many learned rotations as the code needs.

    Without a sample the directions are random ones.
    """
    if vectors is None:
        vectors = np.random.default_rng(length).normal(size=(4 * length, length))
    return np.hstack([learn_rotation(vectors, bits=length, seed=seed) for seed in range(-(-CODE_BITS // length))])


def long_codes(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """One code per row, as 64-bit substrings."""
    bits = vectors @ directions > 0
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view("u8")


def in_radius(queries: np.ndarray, rows: np.ndarray, tables: list, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of codes that differ in no more bits than the query's radius.

    tables holds for each substring its distinct values and each row's place among them.
    """
    share = (radius // len(tables))[:, None]
    probed = np.zeros((len(queries), len(rows)), bool)
    for own, (values, place) in zip(queries.T, tables, strict=True):
        probed |= (np.bitwise_count(own[:, None] ^ values) <= share)[:, place]
    query, row = np.nonzero(probed)
    near = np.bitwise_count(queries[query] ^ rows[row]).sum(1) <= radius[query]
    return query[near], row[near]


def best_of_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  directions: np.ndarray, k: int) -> tuple[pd.DataFrame, int]:
    """Each query's k nearest rows of a shard, and how many products that took.

    Rows come in order of length, longest first, so that later ones need ever smaller angles.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    codes, query_codes = long_codes(vectors, directions), long_codes(queries, directions)
    query_lengths, bits = np.linalg.norm(queries, axis=1), directions.shape[1]
    slices = [slice(start, start + ROWS_AT_ONCE) for start in range(0, len(ids), ROWS_AT_ONCE)]
    tables = [[np.unique(own, return_inverse=True) for own in codes[part].T] for part in slices]
    found, products = [], 0
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        asked = slice(start, start + QUERIES_AT_ONCE)
        least = np.full(len(queries[asked]), -np.inf)
        query, row, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        for part, table in zip(slices, tables, strict=True):
            cosine = np.clip(least / (query_lengths[asked] * lengths[part.start]), -1, 1)
            # Half a root of the bits is the spread of the bits in which two codes differ.
            radius = bits * np.arccos(cosine) / np.pi + bits**0.5 / 2
            near, at = in_radius(query_codes[asked], codes[part], table, radius)
            at += part.start
            other = query_ids[start + near] != ids[at]
            near, at = near[other], at[other]
            products += len(near)
            step = max(1, PRODUCTS_AT_ONCE // vectors.shape[1])
            new = [(queries[start + near[i : i + step]] * vectors[at[i : i + step]]).sum(1) for i in range(0, len(near), step)]
            query, row, score = np.append(query, near), np.append(row, at), np.concatenate([score, *new])
            best = np.lexsort((ids[row], -score, query))
            query, row, score = query[best], row[best], score[best]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            least[query[place == k - 1]] = score[place == k - 1]
            query, row, score = query[place < k], row[place < k], score[place < k]
        found.append(pd.DataFrame({"query_id": query_ids[start + query], "vec_id": ids[row], "score": score}))
    return pd.concat(found), products


def nearest(queries: DataFrame, rows: DataFrame, *, k: int = 20) -> DataFrame:
    """The k rows of largest inner product with each query, nearest first, ties to smaller vec_id.

    Both have vec_id (unique, not null) and embedding. Returns query_id, rank (from 1), vec_id and score
    (the inner product of the original vectors in double precision). A query never finds its own
    vec_id. Vectors that are null, zero or hold null or non-finite components take no part, nor do
    pairs of different lengths. Codes of queries meet those of all rows, shard by shard; vectors are
    multiplied only where the codes are near.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable_rows = rows.where(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", "embedding")
    asked = queries.where(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", "embedding")
    known = {length: directions(length, own) for length, own in sample(usable_rows, "vec_id").items()}
    shards = max(1, round(usable_rows.count() / SHARD_ROWS))
    blocks = max(1, round(asked.count() / BLOCK_QUERIES))
    deal = lambda df, own, n, other, m: df.withColumn(own, F.expr(f"pmod(xxhash64(vec_id), {n})")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    ).withColumn("length", F.size("embedding")).select("length", F.col("shard").cast("int"), F.col("block").cast("int"), "vec_id", "embedding")

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, asked = (np.stack(x["embedding"]).astype("f8") for x in (own, wanted))
        length = vectors.shape[1]
        turned = known[length] if length in known else directions(length, None)
        return best_of_shard(own["vec_id"].to_numpy(), vectors, wanted["vec_id"].to_numpy(), asked, turned, k)[0]

    keys = ["length", "shard", "block"]
    found = (
        deal(usable_rows, "shard", shards, "block", blocks).groupBy(*keys)
        .cogroup(deal(asked, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
