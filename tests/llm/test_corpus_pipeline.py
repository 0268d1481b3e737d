"""The stages of the corpus pipeline on a small copy of the tables, and on one with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_stage_keeps_the_columns_and_works_on_what_is_left(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("kept"))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= left, name
        docs, left = after, after.count()
    assert docs.select("doc_id").distinct().count() == left
    assert docs.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.[a-z]")).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == left and tokens.where("n_tokens > 0").count() > 0


def test_one_document_is_kept_of_each_class_whatever_its_ids(spark):
    """The texts are made up for the test."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    near = text("a").replace("a39", "other")
    docs = [(None, text("a")), (3, near), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d")), (7, text("d")), (9, None), (None, "")]
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()
    want = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (None, "")]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)
