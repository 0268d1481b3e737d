"""Prepares a text corpus for training: good, distinct, uncontaminated, private, tokenised.

Each stage takes (spark, docs, source folder) and returns a DataFrame; its result is written as
Parquet and read back as the next stage's ``docs``. All but the last keep the columns of
``documents``. Rows with equal or null ids are documents of their own in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm import byte_bpe, disclosure, line_quality, ngram_join, phrase_index
from dealerlake.llm.shipping import ship_package
from dealerlake.llm.tasks import BYTE_BPE_RANKS, GOOD_SCORE, documents, quality_field, scratch, tokenizer_file
from dealerlake.sources.raw import read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the line quality classifier doesn't reject."""
    ship_package(spark)
    return docs.where(line_quality.quality(F.col("text"), quality_field(spark, source_dir, docs)) >= GOOD_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest doc_id, then the smallest digest."""
    ship_package(spark)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(ngram_join.NO_ID)).alias("_key")
    classes = ngram_join.near_duplicates(docs.select("doc_id", "text"), scratch(spark, "pipeline-join"))
    first = classes.groupBy("class_key").agg(F.min(F.struct(key, F.col("digest").alias("_digest"))).alias("first")).select("first.*")
    keyed = docs.select("*", key, ngram_join.digests(F.col("text")).alias("_digest"))
    # Texts with equal digests are of one class, so rows that still agree in both are its repeats.
    return keyed.join(first, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"]).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    ship_package(spark)
    found = phrase_index.with_hits(docs, read_table(spark, source_dir, "benchmark"))
    return found.where(~phrase_index.contaminated(F.col("hits"))).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and terms that give it away replaced by their kind."""
    found = disclosure.with_spans(docs, scratch(spark, "pipeline-disclosure"))
    found = found.withColumn("text", disclosure.redact(F.col("text"), F.concat("base", "terms")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document."""
    ship_package(spark)
    return docs.select("doc_id", byte_bpe.encode(F.col("text"), tokenizer_file(BYTE_BPE_RANKS)).alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns doc_id, ids and n_tokens of what is kept."""
    docs = documents(spark, source_dir)
    folder = scratch(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
