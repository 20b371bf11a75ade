"""Mixing sources to target weights along a time-varying curriculum.

Each source has a target number of words and a weight schedule over the training run. A source's
documents queue in random order, pass after pass, until the target is reached. Integrating the
schedule gives the share of the target that the run has asked for by any moment; inverting that at
a document's place in the queue gives the moment at which it is trained on.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.storage import ensure_checkpoint_dir

#: A word is a run without ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Weight schedules (moment from 0 to 1, relative weight; straight lines between): sources of high
#: weight come ever more often towards the end of the run, those of low weight early on.
RISING, LEVEL, FALLING = ((0.0, 0.5), (1.0, 1.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.5), (1.0, 0.5))
#: Documents of a source are queued in buckets of about so many.
BUCKET_ROWS = 500


def fill_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Targets in proportion to weights that sum to share * all sizes, none above most * its size.

    What a full source can't take goes to the others by weight, again and again; if all are full,
    the rest goes to nobody.
    """
    exact = [Fraction(w) for w in weights]
    limits = [Fraction(most) * size for size in sizes]
    left, targets, open_ = Fraction(share) * sum(sizes), [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while open_:
        total = sum(exact[i] for i in open_)
        full = {i for i in open_ if total and left * exact[i] / total >= limits[i]}
        if not full:
            for i in open_:
                targets[i] = left * exact[i] / total if total else Fraction(0)
            break
        for i in full:
            targets[i] = limits[i]
        left -= sum(limits[i] for i in full)
        open_ -= full
    return [float(x) for x in targets]


def moment(demand: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """The moment (0 to 1) by which a schedule has asked for the given part (0 to 1) of its whole."""
    areas = [(b - a) * (v + w) / 2 for (a, v), (b, w) in zip(schedule, schedule[1:])]
    found, before = F.lit(1.0), sum(areas)
    for ((a, v), (b, w)), area in reversed(list(zip(zip(schedule, schedule[1:]), areas))):
        before -= area
        rest = demand * sum(areas) - before
        slope = (w - v) / (b - a)
        # Solves v*t + slope*t*t/2 = rest in the form that holds for a slope of 0 too.
        root = F.sqrt(F.greatest(F.lit(0.0), v * v + 2 * slope * rest))
        inside = a + 2 * rest / F.greatest(F.lit(1e-300), v + root)
        found = F.when(rest <= area, inside).otherwise(found) if area else found
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), found))


def mix(
    df: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    schedules: Sequence[Sequence[tuple[float, float]]] = (RISING, LEVEL, FALLING),
) -> DataFrame:
    """Plan a training mix; one row per row of df, range-sorted by its first position.

    df has doc_id, text and source. Sources in order of code points, null last, take weights and
    schedules in turn; share and most are as in fill_targets. Returns doc_id, text_hash, size
    (words; null text: 0), source, source_size, target (both of its source), taken (words the mix
    takes of it, repeats counted), positions (where its repeats stand in the run: the moment, from 0 to 1,
    times the words of all targets; empty if it is not taken). Documents are taken whole: in each full pass, and in the last
    one while the middle of the document lies before the target, so a source misses its target by
    half a document at most. Documents of no words are taken once. The order is a hash of doc_id and
    text, so reruns agree. Only one row per source and per bucket of documents is gathered.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sized = df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(3)).alias("h"),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    listed = sorted(sources.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = fill_targets([r["source_size"] for r in listed], [weights[i % len(weights)] for i in range(len(listed))], share, most)
    planned = df.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], t, i % len(schedules), 1 + r["n"] // BUCKET_ROWS) for i, (r, t) in enumerate(zip(listed, targets))],
        "source string, source_size long, target double, schedule int, buckets long",
    )
    # A source's queue: buckets by hash, then hashes within a bucket; two running sums give each place.
    placed = sized.join(planned, sized["source"].eqNullSafe(planned["source"])).drop(planned["source"])
    placed = placed.withColumn("bucket", F.expr("pmod(shiftrightunsigned(h, 20), buckets)"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    heads = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("head")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    queued = (
        placed.withColumn("place", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(heads, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("place", F.col("place") + F.col("head"))
    )
    total = float(sum(targets))
    passes = F.when(F.col("size") == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(0), F.ceil((F.col("target") - F.col("place") - F.col("size") / 2) / F.greatest("source_size", F.lit(1))))
    ).cast("int")
    starts = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda i: F.least(F.lit(1.0), (F.col("place") + i * F.col("source_size")) / F.greatest("target", F.lit(1.0))),
    )
    position = lambda part: F.coalesce(*[
        F.when(F.col("schedule") == i, moment(part, schedule)) for i, schedule in enumerate(schedules)
    ]) * total
    return (
        queued.withColumn("copies", passes)
        .withColumn("positions", F.when(F.col("copies") > 0, F.transform(starts, position)).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "text_hash", "size", "source", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions")
        .repartitionByRange(F.try_element_at("positions", F.lit(1)), "doc_id")
        .sortWithinPartitions(F.try_element_at("positions", F.lit(1)), "doc_id")
    )


def training_order(df: DataFrame, **parameters) -> DataFrame:
    """df's rows as the mix trains on them: each as often as it is taken, sorted by position.

    Parameters are those of mix; the columns are df's. Rows equal in doc_id and text stand for
    each other.
    """
    plan = mix(df, **parameters).where(F.size("positions") > 0).groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_list("positions")).alias("positions")
    )
    own = F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("own")
    texts = df.select(own, F.col("doc_id").alias("id"), F.xxhash64("text").alias("h")).dropDuplicates(["id", "h"])
    return (
        texts.join(plan, plan["doc_id"].eqNullSafe(texts["id"]) & (plan["text_hash"] == texts["h"]))
        .select("own", F.explode("positions").alias("position"))
        .repartitionByRange("position").sortWithinPartitions("position")
        .select("own.*")
    )
