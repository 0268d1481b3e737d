"""One function per text job, taking (spark, source folder) and returning a DataFrame with one row per document."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import read_table
from ..storage import shared_root
from . import byte_bpe, collocations, disclosure, embedding_whitening, kd_shards, line_quality, ngram_join, phrase_index, quartile_digest, repeated_spans, token_shards, toxicity as toxic_texts
from .labelled import held_out, labelled_texts
from .shipping import ship_package

BYTE_BPE_RANKS, WORD_BPE = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
END_ID = 1
GOOD_SCORE, TOXIC_SCORE = 0.3, 0.5
SHARDS = 8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name in the session's shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, source_dir, "documents")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes that they decode to, as digests."""
    texts = byte_bpe.round_trip(F.col("text"), tokenizer_file(BYTE_BPE_RANKS))
    docs = documents(spark, source_dir).select("doc_id", texts.alias("bpe"))
    return docs.select(
        "doc_id", F.size("bpe.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def edited_text_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document, of a copy whose last third is taken from the next document, and their likeness."""
    docs = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", quartile_digest.fingerprint(F.col("text")))
    docs = quartile_digest.with_following(docs, "doc_id", ["text", "fingerprint"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.expr("concat(left(text, int(n_chars - n_chars div 3)), left(next_text, int(n_chars div 3)))"))
    docs = docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        quartile_digest.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        quartile_digest.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        quartile_digest.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def token_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's word-level BPE ids as shard files and read each back by its key."""
    docs = documents(spark, source_dir)
    path = scratch(spark, "token-shards")
    token_shards.write_shards(docs, path, tokenizer_file(WORD_BPE), END_ID)
    return token_shards.read_documents(spark, path)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is made of benchmark phrases of 13 words, and of which items."""
    docs = phrase_index.with_hits(documents(spark, source_dir).select("doc_id", "text"), read_table(spark, source_dir, "benchmark"))
    hits = F.col("hits")
    return docs.select(
        "doc_id", hits["n_words"].cast("long").alias("n_words"), hits["n_hit"].cast("long").alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        phrase_index.contaminated(hits).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document under a similarity of 0.8 on five-word n-grams."""
    found = ngram_join.near_duplicates(documents(spark, source_dir).select("doc_id", "text"), scratch(spark, "ngram-join"))
    return found.select("doc_id", "class_id", "n_links")


def _scored(docs: DataFrame, score, least: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def quality_field(spark: SparkSession, source_dir: str, docs: DataFrame) -> line_quality.LineField:
    """The line field fitted to the labelled rows of ``docs`` that aren't held out."""
    return line_quality.fit(*labelled_texts(docs, read_table(spark, source_dir, "labels"), "quality"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; from GOOD_SCORE on it is predicted to be good."""
    docs = documents(spark, source_dir)
    return _scored(docs, line_quality.quality(F.col("text"), quality_field(spark, source_dir, docs)), GOOD_SCORE)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; from TOXIC_SCORE on it is predicted to be toxic."""
    docs = documents(spark, source_dir)
    network = toxic_texts.train(*labelled_texts(docs, read_table(spark, source_dir, "labels"), "toxic"))
    return _scored(docs, toxic_texts.toxicity(spark, F.col("text"), network), TOXIC_SCORE)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document by kind and place, and the terms that give it away."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    docs = disclosure.with_spans(docs, scratch(spark, "disclosure"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id", *map(count, disclosure.PATTERNS), F.sha2(disclosure.listed(F.col("base")), 256).alias("base_sha256"),
        disclosure.listed(F.concat("base", "terms")).alias("spans"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier document has, as digests."""
    found = repeated_spans.without_repeats(documents(spark, source_dir), scratch(spark, "repeated-spans"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's place on the first eight whitened components, one row for each."""
    ship_package(spark)
    found = embedding_whitening.whiten(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and a place in it for every document, so that all shards have nearly the same number of bytes."""
    dealt = kd_shards.deal(read_table(spark, source_dir, "documents"), scratch(spark, "kd-shards"), shards=SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's phrases of two to five words whose parts meet most often compared with chance."""
    return collocations.collocations(documents(spark, source_dir), scratch(spark, "collocations"))
