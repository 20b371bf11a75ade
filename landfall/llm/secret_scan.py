"""Secrets in texts, weighed by how many owners hold the same value.

Patterns find candidates and their places. Each candidate's hash is counted over the whole corpus
by distinct repositories and owners: a value that many owners hold was copied from an example; one
that fewer hold looks live. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.storage import ensure_checkpoint_dir

#: By kind, in the order in which spans at one place are listed: pattern, group of the secret value
#: (0: all of it) and the value's least length. An assignment takes whatever value stands first, so
#: its length is tested afterwards. Loose words are only secrets if they are no examples.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "loose": (r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])[A-Za-z0-9]{20,}(?![A-Za-z0-9])", 0, 20),
}
BASE = ("assign", "access", "hex")
MATCH = "struct<kind_no:int,number:int,gap:int,size:int,value:string>"
MASK = "[secret]"


def find(text: Column, kind: str) -> Column:
    """All matches of a kind, leftmost first: how far each lies behind the one before, its size and value."""
    pattern, group, _ = KINDS[kind]
    # Each match starts where the last one ended and takes the text before the secret along, whose
    # length gives the place.
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    part = lambda n: F.regexp_extract_all(text, whole, F.lit(n))
    zipped = F.arrays_zip(F.transform(part(1), F.length).alias("gap"), F.transform(part(2), F.length).alias("size"), part(2 + group).alias("value"))
    found = F.transform(zipped, lambda match, i: F.struct(F.lit(list(KINDS).index(kind)), i, match["gap"], match["size"], match["value"]))
    return F.when(text.rlike(pattern), found.cast(f"array<{MATCH}>")).otherwise(F.array().cast(f"array<{MATCH}>"))


def placed_spans(matches: DataFrame) -> DataFrame:
    """Matches (row, match and other columns) with their places in code points (span: start, kind_no, kind, end, value).

    Values that are too short go, and so do loose words that another span overlaps. A row's matches
    are ordered and summed up once, however many they are.
    """
    so_far = Window.partitionBy("row", "match.kind_no").orderBy("match.number").rowsBetween(Window.unboundedPreceding, 0)
    # Frames that grow take one step a row; one that shrinks would be summed up anew each time.
    up_to = lambda order: Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    kinds = F.array(*map(F.lit, KINDS))
    least = F.array(*[F.lit(length) for *_, length in KINDS.values()])
    spans = (
        matches.withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(so_far).cast("int"))
        .withColumn("start", F.col("end") - F.col("match.size")).withColumn("kind", kinds[F.col("match.kind_no")])
        .where(F.length("match.value") >= least[F.col("match.kind_no")])
    )
    base = F.col("kind") != "loose"
    before = F.max(F.when(base, F.col("end"))).over(up_to(F.asc("start")))
    after = F.min(F.when(base, F.col("start"))).over(up_to(F.desc("start")))
    covered = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    span = F.struct("start", F.col("match.kind_no").alias("kind_no"), "kind", "end", F.col("match.value").alias("value"))
    return spans.withColumn("covered", covered).where(base | ~F.col("covered")).withColumn("span", span).drop("match", "start", "end", "kind", "covered")


def scan(df: DataFrame, *, repository: str = "doc_id", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Find secrets in every text; one row per row of df.

    df has doc_id, text and the columns that name a row's repository and owner (null is an owner
    too). Returns doc_id, text_hash and spans: an array, sorted by start, of start, kind_no, kind,
    end, value, repositories and owners (how many distinct ones hold that value), and example (at
    least example_owners do). Loose words are listed unless they are examples or another span
    covers them; all other matches always are. A null text is empty.
    """
    ensure_checkpoint_dir(df.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = (
        df.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), text.alias("t"))
        .select("doc_id", "text_hash", "repository", "owner", F.concat(*[find(F.col("t"), kind) for kind in KINDS]).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    holding = found.where(F.size("matches") > 0)
    spans = placed_spans(holding.select("row", "repository", "owner", F.explode("matches").alias("match"))).withColumn(
        "hash", F.sha2(F.col("span.value"), 256)
    )
    # Repositories first, then owners: each step sums up before its shuffle, so a value that a
    # third of all documents hold is no larger than any other.
    known = (
        spans.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("n"))
        .groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    )
    judged = spans.join(known, "hash").select(
        "row", F.struct("span.*", "repositories", "owners", (F.col("owners") >= example_owners).alias("example")).alias("span")
    )
    kept = judged.where("span.kind != 'loose' or not span.example").groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    none = F.array().cast(kept.schema["spans"].dataType)
    with_spans = holding.select("row", "doc_id", "text_hash").join(kept, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans")
    )
    return with_spans.union(found.where(F.size("matches") == 0).select("doc_id", "text_hash", none))


def mask(df: DataFrame, **parameters) -> DataFrame:
    """df with MASK in place of each secret that scan finds; n_chars, if df has it, follows the text.

    Rows and columns stay otherwise as they are. Parameters are those of scan.
    """
    found = scan(df, **parameters).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    # All of df's columns stand in one, so that none can clash with the spans.
    rows = df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("own"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("h"))
    joined = rows.join(found, rows["id"].eqNullSafe(found["doc_id"]) & (rows["h"] == found["text_hash"]), "left")
    text = F.col("own")["text"]

    def cut(done: Column, span: Column) -> Column:
        before = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], before).otherwise(done["out"]).alias("out"),
        )

    masked = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    joined = joined.select("own", F.when(F.col("spans").isNull(), text).otherwise(masked).alias("masked"), F.col("spans").isNotNull().alias("changed"))
    new = {"text": F.col("masked")}
    if "n_chars" in df.columns:
        length = F.length("masked").cast(df.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("changed"), length).otherwise(F.col("own")["n_chars"])
    return joined.select(*[new.get(name, F.col("own")[name]).alias(name) for name in df.columns])


def secret_digests(df: DataFrame, **parameters) -> DataFrame:
    """Per document: base matches by kind, a digest of their places, and the places of all spans.

    n_example counts the spans whose value is an example, n_owner_specific those that one owner holds.
    """
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return scan(df, **parameters).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda x: x["kind"].isin(*BASE))), 256).alias("base_sha256"),
        places("spans").alias("spans"),
        F.size(F.filter("spans", lambda x: x["example"])).cast("long").alias("n_example"),
        F.size(F.filter("spans", lambda x: x["owners"] == 1)).cast("long").alias("n_owner_specific"),
    )
