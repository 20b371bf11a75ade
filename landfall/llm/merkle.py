"""A Merkle manifest of a data set, with a proof for every row.

Rows hash to leaves; sixteen neighbours at a time hash to a node, up to one root for each source and
one for all. A rank's digits to base 16 say where a leaf hangs. Within a block of three digits the
nodes are nested structs, grouped by one digit less at each step; the blocks' hashes are the leaves
of the next storey. Going down again, each block hands the path above it to all that it nests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.storage import ensure_checkpoint_dir

DIGITS = 3
BLOCK = 16**DIGITS
PATH = "array<struct<left:string,right:string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values: - for null, else the length in bytes of the value's text, a colon and the text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda done, beside: F.sha2(F.concat(beside["left"], done, beside["right"]), 256))


def ranked(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """df with rank (from 0) and size: each row's place in its tree by order, and the tree's rows.

    Rows are range-sorted over all tasks, so no tree has to fit one of them.
    """
    placed = (
        df.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33))
        .checkpoint()
    )
    tree = Window.partitionBy("of")
    # One row per task and tree.
    heads = placed.groupBy("part", F.col("tree").alias("of")).agg(F.min("place").alias("head"), F.count("*").alias("n")).select(
        F.col("part").alias("p"), "of", "head", F.sum("n").over(tree).alias("size"),
        F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    joined = placed.join(heads, (F.col("part") == F.col("p")) & F.col("tree").eqNullSafe(F.col("of")))
    return joined.select(*df.columns, (F.col("place") - F.col("head") + F.col("before")).alias("rank"), "size")


def nest(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes: tree, block, size (nodes in the tree), hash and the nested nodes below it."""
    digits = [F.shiftright("rank", 4 * i).bitwiseAND(15).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), *digits, "hash", F.col("item").alias("below"))
    rows = rows.repartition("tree", "block")
    for i in range(DIGITS):
        keys = ["tree", "size", "block", *[f"digit{k}" for k in range(i + 1, DIGITS)]]
        node = F.struct(F.col(f"digit{i}").alias("digit"), "hash", "below")
        rows = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(node)).alias("below"))
        joined = F.sha2(F.array_join(F.col("below")["hash"], ""), 256)
        # A tree that has one node left has reached its root.
        rows = rows.withColumn("hash", F.when(F.col("size") > 16**i, joined).otherwise(F.col("below")[0]["hash"]))
    return rows


def unnest(blocks: DataFrame) -> DataFrame:
    """One row per node of the blocks, with the path from it to the root."""
    rows = blocks
    for i in reversed(range(DIGITS)):
        hashes = F.col("below")["hash"]
        beside = lambda i: F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"), F.array_join(F.slice(hashes, i + 2, F.lit(16)), "").alias("right")
        )
        nodes = F.transform("below", lambda node, i: F.struct(node["hash"].alias("hash"), node["below"].alias("below"), beside(i).alias("beside")))
        path = F.when(F.col("size") > 16**i, F.concat(F.array("node.beside"), "path")).otherwise(F.col("path"))
        others = [name for name in rows.columns if name not in ("hash", "below", "path")]
        rows = rows.withColumn("node", F.explode(nodes)).select(*others, F.col("node.hash").alias("hash"), F.col("node.below").alias("below"), path.alias("path"))
    return rows.withColumnRenamed("below", "item")


def proofs(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each node (tree, rank, size, hash, item) with its path to the root and what crown adds.

    crown gets one row per tree (tree, hash) and returns tree, path and further columns. Of the
    rows, only one for each block of BLOCK nodes is joined with the storey above.
    """
    blocks = nest(nodes).checkpoint()
    storey = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash", F.col("block").alias("item"))
    if storey.where("size > 1").isEmpty():
        above = crown(storey.select("tree", "hash")).withColumn("item", F.lit(0))
    else:
        above = proofs(storey, crown).drop("size", "block", "hash")
    above = above.withColumnsRenamed({"tree": "of", "item": "at"})
    joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")
    return unnest(joined)


def merkle_manifest(
    df: DataFrame, *, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), tree: str = "source",
    order: str = "doc_id", carried: dict[str, Column] | None = None,
) -> DataFrame:
    """Hash every row and all rows together; one row per row of df.

    Leaves hash the named columns in their order. Those of each value of tree stand by order (ties
    by hash, nulls first) and lead to subroot; subroots stand by value, null first, and lead to root.
    Returns the order and tree columns, leaf, subroot, root and proof: what stands left and right of
    the path at each level, so that fold(leaf, proof) equals root. carried names further columns and
    their values, computed on df's rows. Two equal rows are two equal leaves. An empty table has no
    rows and no root.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = {order: F.col(order), **(carried or {})}
    leaves = df.select(
        F.col(tree).alias("tree"), F.col(order).alias("sort"), row_hash(*[F.col(f"`{name}`") for name in columns]).alias("hash"),
        F.struct(*[value.alias(name) for name, value in kept.items()]).alias("item"),
    ).checkpoint()

    def crown(subroots: DataFrame) -> DataFrame:
        listed = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("sort"), "hash", F.struct("tree").alias("item"))
        top = lambda roots: roots.select("tree", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
        return proofs(ranked(listed, ["sort"]), top).select("item.tree", "path", F.col("hash").alias("subroot"), "root")

    found = proofs(ranked(leaves, ["sort", "hash"]), crown)
    return found.select("item.*", F.col("tree").alias(tree), F.col("hash").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))


def tamper_report(df: DataFrame) -> DataFrame:
    """A manifest of documents, checked against a copy in which a fifth of them has lost its capitals.

    folded_root is the root to which the copy's row and the original proof lead; verified says
    whether it is the manifest's.
    """
    text = F.col("text")
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copy = F.when(changed, row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), lower))
    found = merkle_manifest(df, carried={"copy": copy}).withColumn("folded_root", fold(F.coalesce("copy", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
