"""Near-duplicate vectors: binary codes find candidates, the original vectors decide.

Equal vectors of one label count as one, with their number. Vectors of one label and code form a cell. Cells whose codes differ in few bits are found through
tables of the codes' substrings; then the vectors of such cells are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.binary_codes import codes, rotations, usable
from landfall.llm.graph import connected_components
from landfall.llm.near_duplicates import spanning_links
from landfall.plans.storage import ensure_checkpoint_dir

#: Codes within 14 bits of each other have a substring (of 5) within 2, so both are one bit flip
#: or none from a common value there. At a cosine of 0.93 or more, 99 % of pairs are that near.
RADIUS = 14
SUBSTRINGS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
BLOCK_ROWS = 512


def _near_cells(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of cells with one label whose codes differ in at most RADIUS bits, each cell with itself."""
    tables = F.array(*[
        F.expr(
            f"transform(concat(array(0), transform(sequence(0, {width - 1}), k -> shiftleft(1, k))), flip -> "
            f"named_struct('part', {part}, 'value', cast(shiftrightunsigned(code, {start}) & {2**width - 1} as int) ^ flip))"
        )
        for part, (start, width) in enumerate(SUBSTRINGS)
    ])
    entries = cells.select("cell", "label", "code", F.explode(F.flatten(tables)).alias("at")).select(
        "cell", "label", "code", "at.part", "at.value"
    )
    other = entries.select(F.col("cell").alias("b"), "label", F.col("code").alias("other"), "part", "value")
    near = entries.join(other, ["label", "part", "value"]).where(
        (F.col("cell") < F.col("b")) & (F.bit_count(F.col("code").bitwiseXOR(F.col("other"))) <= RADIUS)
    )
    return near.select(F.col("cell").alias("a"), "b").distinct().union(cells.select("cell", "cell"))


def embedding_duplicates(df: DataFrame, *, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least the given one, in double precision.

    df has vec_id, embedding and label. Returns one row per row of df: vec_id, n_links (other rows
    linked directly), component_id (the smallest vec_id reachable) and kept (vec_id = component_id).
    Rows without a label or a usable vector, and vectors of different lengths, link with nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    twin = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b"))
    rows = df.select("vec_id", F.when(F.col("label").isNotNull() & usable("embedding"), twin).alias("twin"), "embedding", "label")
    valid = (
        rows.where("twin is not null").groupBy("twin")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label"))
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    known = rotations(valid, "first_id")

    @F.pandas_udf("long")
    def code(vectors: pd.Series) -> pd.Series:
        lengths = vectors.map(len)
        found = pd.Series(0, vectors.index, dtype="i8")
        for n in lengths.unique():
            own = lengths.index[lengths == n]
            found[own] = codes(np.stack(vectors[own]).astype("f8"), known)
        return found

    coded = (
        valid.withColumn("code", code("embedding"))
        .withColumn("cell", F.xxhash64("label", F.size("embedding"), "code")).checkpoint()
    )
    cells = coded.groupBy("cell").agg(
        F.any_value(F.struct("label", F.size("embedding"))).alias("label"), F.any_value("code").alias("code"), F.count("*").alias("n")
    ).checkpoint()
    near = _near_cells(cells).where("a != b").checkpoint()
    near = near.union(cells.where("n > 1").select("cell", "cell"))
    wanted = near.select("a").union(near.select("b")).distinct().withColumnRenamed("a", "cell")
    blocks = (
        coded.join(cells.join(wanted, "cell", "left_semi").select("cell", F.ceil(F.col("n") / BLOCK_ROWS).alias("n")), "cell")
        .groupBy("cell", F.expr("pmod(xxhash64(row), n)").alias("block"))
        .agg(F.collect_list(F.struct("row", "copies", "embedding")).alias("rows"))
    )
    side = lambda name: blocks.select(
        F.col("cell").alias(name), F.col("block").alias(f"block_{name}"),
        F.col("rows.row").alias(f"ids_{name}"), F.col("rows.copies").alias(f"copies_{name}"), F.flatten("rows.embedding").alias(f"vectors_{name}"),
    )
    pairs = near.join(side("a"), "a").join(side("b"), "b").where("a != b or block_a <= block_b").select(
        ((F.col("a") == F.col("b")) & (F.col("block_a") == F.col("block_b"))).alias("own"),
        "ids_a", "copies_a", "vectors_a", "ids_b", "copies_b", "vectors_b",
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit = lambda ids, flat: (m := np.asarray(flat, "f8").reshape(len(ids), -1)) / np.linalg.norm(m, axis=1, keepdims=True)
        for batch in batches:
            found = []
            for own, ids_a, copies_a, vectors_a, ids_b, copies_b, vectors_b in batch.itertuples(index=False):
                linked = unit(ids_a, vectors_a) @ unit(ids_b, vectors_b).T >= cosine
                if own:
                    ids, copies = np.asarray(ids_a), np.asarray(copies_a)
                    np.fill_diagonal(linked, False)
                else:
                    ids, copies, n = np.concatenate([ids_a, ids_b]), np.concatenate([copies_a, copies_b]), len(ids_a)
                    whole = np.zeros((len(ids), len(ids)), bool)
                    whole[:n, n:], whole[n:, :n] = linked, linked.T
                    linked = whole
                n_links = linked @ copies
                if n_links.any():
                    at = np.flatnonzero(n_links)
                    found.append(pd.DataFrame({"row": ids[at], "n": n_links[at], "to": ids[spanning_links(linked)[at]]}))
            if found:
                yield pd.concat(found)

    links = pairs.mapInPandas(compare, "row long, n long, to long").checkpoint()
    counts = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("row").alias("src"), F.col("to").alias("dst")).distinct())
    linked = (
        valid.select("twin", "row", "first_id", "copies").join(counts, "row", "left")
        .join(groups.withColumnRenamed("id", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    )
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(named, "component").select(
        F.col("twin").alias("of"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("vec_id", "twin").join(found, F.col("twin") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
