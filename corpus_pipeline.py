"""From raw documents to encoded training text.

Each stage takes (spark, docs, data_dir), works on all documents its predecessor kept, and returns a DataFrame
that is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.decontamination import benchmark_indexes, benchmark_passages
from mallpulse.llm.language import UNKNOWN, identify_language, learn_languages
from mallpulse.llm.near_duplicates import near_duplicates
from mallpulse.llm.piece_codec import encode_documents
from mallpulse.llm.quality import learn_quality, quality_score
from mallpulse.sources.tables import materialize, work_dir

MIN_QUALITY = 0.5
MIN_LANGUAGE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer, learned from the documents themselves, accepts."""
    scored = docs.select(F.struct("*").alias("doc"), quality_score(learn_quality(docs)).alias("score"))
    return scored.where(F.col("score") >= MIN_QUALITY).select("doc.*")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told with some certainty."""
    found = docs.select(F.struct("*").alias("doc"), identify_language(learn_languages(docs)).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE)).select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat a doc_id are one document, of which one row stays; rows without a doc_id all stay.
    """
    groups = near_duplicates(docs)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped = materialize(groups.where("not kept").select("doc_id"), f"{work_dir(spark, 'dropped')}/ids")
    rest = docs.join(dropped, "doc_id", "left_anti")
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    indexes = benchmark_indexes(spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
    found = docs.select(F.struct("*").alias("doc"), F.size(benchmark_passages(indexes)).alias("found"))
    return found.where("found = 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of every document that is left."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
