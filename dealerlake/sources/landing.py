"""Landing raw files into their stores: text files, a document collection, a record list.

A manifest lists ``(name, target)`` pairs; each entry is one Spark read and one
write that replaces the earlier landing of that name. Unknown targets are
rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators import keys as K
from dealerlake.plans.cleaning import prospect_list_values
from dealerlake.sources.raw import read_table

TARGETS = ("text", "documents", "records")

# Default manifest of the data lake: every raw input and the store it lands in.
DEFAULT_MANIFEST: list[tuple[str, str]] = [
    ("client_file_rows", "text"),
    ("registration_file_rows", "text"),
    ("co2_sheet_rows", "text"),
    ("catalog_documents", "documents"),
    ("prospect_file_rows", "records"),
]


def land_prospect_list(rows: DataFrame) -> DataFrame:
    """Prospect CSV rows as an ordered record list: (seq from 0 in row_seq order, JSON value)."""
    values = prospect_list_values(rows)
    ranked = K.assign_ids(values, "row_seq", "_id")
    return ranked.select((F.col("_id") - 1).alias("seq"), "value")


def land_text(df: DataFrame, path: str) -> None:
    """A text (CSV) file in UTF-8 with a header, replacing the old one."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def land_documents(df: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """One JSON document per row, the row's id kept as ``_id``."""
    df.withColumnRenamed(id_column, "_id").write.mode("overwrite").json(path)


def land_records(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def land_raw_files(spark: SparkSession, source_dir: str, landing_dir: str, manifest: Sequence[tuple[str, str]] = DEFAULT_MANIFEST) -> DataFrame:
    """Land every manifest entry; returns (name, target, path, rows) read back from each store."""
    unknown = [(n, t) for n, t in manifest if t not in TARGETS]
    if unknown:
        raise ValueError(f"unknown landing targets: {unknown}; known: {TARGETS}")
    summary = None
    for name, target in manifest:
        df = read_table(spark, source_dir, name)
        path = f"{landing_dir.rstrip('/')}/{target}/{name}"
        if target == "text":
            land_text(df, path)
            back = spark.read.option("header", True).csv(path)
        elif target == "documents":
            land_documents(df, path)
            back = spark.read.json(path)
        else:
            land_records(land_prospect_list(df), path)
            back = spark.read.parquet(path)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(target).alias("target"), F.lit(path).alias("path"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
