"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.embedding_duplicates import embedding_duplicates
from landfall.llm.filter_audit import filter_audit
from landfall.llm.language import language
from landfall.llm.line_runs import line_digests
from landfall.llm.merkle import tamper_report
from landfall.llm.mixing import mix
from landfall.llm.near_duplicates import near_duplicates
from landfall.llm.nearest import nearest
from landfall.llm.quality import quality
from landfall.llm.secret_scan import secret_digests
from landfall.llm.sentencepieces import round_trip_digests
from landfall.llm.token_files import token_file_digests
from landfall.llm.toxicity import toxicity
from landfall.plans.storage import work_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a curriculum over all sources takes of each document, and where they stand."""
    planned = mix(table(spark, sf_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "positions")


def secrets_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, with loose credentials that are no examples, and how many look copied or live."""
    return secret_digests(table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=4).drop("text_hash")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    scored = toxicity(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return scored.drop("text")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text that they decode to, as digests."""
    return round_trip_digests(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = table(spark, sf_dir, "embeddings")
    return nearest(rows.where("vec_id % 20 = 0"), rows, k=20)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document."""
    return quality(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels")).drop("text")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.93."""
    return embedding_duplicates(table(spark, sf_dir, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document."""
    return language(table(spark, sf_dir, "documents").select("doc_id", "text", "lang")).drop("text")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids to files in a new shared folder and reports them from there."""
    return token_file_digests(table(spark, sf_dir, "documents"), work_dir(spark, "token-ids"))


def lines_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once lines that three documents share stand in one of them only."""
    return line_digests(table(spark, sf_dir, "documents"))


def manifest_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and which rows of a changed copy it finds out."""
    return tamper_report(table(spark, sf_dir, "documents"))


def filters_by_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove, for every language and every order of the filters."""
    return filter_audit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
