"""Labelled texts for fitting classifiers, and the part of the rows that is held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a classifier is fitted on; they are gathered on the driver.
LABELLED_ROWS = 3000


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, for measuring a classifier on texts it hasn't seen. Null ids aren't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = LABELLED_ROWS) -> tuple[list[str], list[int]]:
    """Distinct texts with their label, from rows that aren't held out; which rows depends on their ids alone."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("y")).dropna().distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(most)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(known), "doc_id").select("text", "y").distinct().collect()
    rows.sort()
    return [r.text for r in rows], [r.y for r in rows]
