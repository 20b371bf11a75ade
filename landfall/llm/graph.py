"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (src, dst); component is one id of each component.

    Each round every id points to its neighbour of the lowest hash (or stays), and links are drawn
    anew between the ids pointed to, so the graph shrinks by a constant factor however long its
    paths are; a clique or star is gone after one or two rounds. Links and labels stay in Spark,
    and each round ends in a checkpoint. An id with a very large number of links is reduced before
    the shuffle, and adaptive execution splits it in the joins. Links from an id to itself only
    make the id appear in the result; rows with a null end are left out. Links are read only once, so
    they may come from a step whose result differs from one evaluation to the next.
    """
    ensure_checkpoint_dir(links.sparkSession)
    node = lambda name: F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))
    ends = links.where("src is not null and dst is not null").select(
        node("src").alias("src"), node("dst").alias("dst")
    )
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    # Both directions come from one row: a union would evaluate the links twice.
    ends = ends.select(F.inline(F.array(F.struct("src", "dst"), back))).distinct().checkpoint()
    labels = ends.select(F.col("src").alias("id"), F.col("src").alias("label")).distinct()
    rest = ends.where("src != dst")
    while not rest.isEmpty():
        parents = (
            rest.groupBy("src").agg(F.min("dst").alias("low"))
            .select(F.col("src").alias("node"), F.least("src", "low").alias("parent"))
            .checkpoint()
        )
        labels = (
            labels.join(parents, F.col("label") == F.col("node"), "left")
            .select("id", F.coalesce("parent", "label").alias("label"))
            .checkpoint()
        )
        left = parents.select(F.col("node").alias("src"), F.col("parent").alias("a"))
        right = parents.select(F.col("node").alias("dst"), F.col("parent").alias("b"))
        rest = (
            rest.join(left, "src").join(right, "dst").where("a != b")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct().checkpoint()
        )
    return labels.select(F.col("id.id").alias("id"), F.col("label.id").alias("component"))
