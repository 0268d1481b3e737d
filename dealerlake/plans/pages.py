"""A whole view as JSON pages, in the form that the page endpoint serves, and pages read back as one flat table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.operators import keys as K
from dealerlake.sources.raw import paged_json_scan

PAGE_ROWS = 100


def write_pages(view: DataFrame, key: Sequence[str], path: str, size: int = PAGE_ROWS) -> None:
    """Write all rows of ``view`` under ``path`` as documents of ``size`` rows each, in order of ``key`` (NULLs last).

    A row's page follows from its number in the whole view, which is found range by range: no task sorts or holds
    more than its range. ``size`` below 1 means 100. An empty view has one page without rows. ``path`` must be new.
    """
    size = size if size >= 1 else PAGE_ROWS
    # NULLs sort last; rows with equal keys are told apart by their content.
    place = F.struct(*(F.struct(F.col(k).isNull().alias("null"), F.col(k).alias("value")).alias(k) for k in key), F.to_json(F.struct(*view.columns)).alias("row"))
    rows = K.assign_ids(view.select(F.struct(*view.columns).alias("row"), place.alias("place")), "place", "n")
    rows = rows.select("row", (F.col("n") - 1).alias("n"))
    last = rows.agg(F.max("n")).first()[0] or 0
    pages = rows.groupBy(F.floor(F.col("n") / size).alias("page")).agg(F.array_sort(F.collect_list(F.struct("n", "row"))).alias("rows"))
    pages = pages.select(F.transform("rows", lambda r: r["row"]).alias("result"), "page")
    if pages.isEmpty():
        pages = view.sparkSession.range(1).select(F.array().cast(pages.schema["result"].dataType).alias("result"), F.col("id").alias("page"))
    pages.select(
        "result", (F.col("page") < last // size).alias("hasMore"), (F.col("page") + 1).cast("int").alias("page"), F.lit(size).alias("pageSize"),
    ).write.option("ignoreNullFields", False).json(path)


def flatten_struct(df: DataFrame) -> DataFrame:
    """Every field of every struct column, at any depth, as a column named after its path, joined by underscores."""

    def leaves(schema: StructType, column: Column | None, name: str) -> list[Column]:
        out = []
        for field in schema.fields:
            value = F.col(f"`{field.name}`") if column is None else column.getField(field.name)
            own = f"{name}{field.name}"
            out += leaves(field.dataType, value, f"{own}_") if isinstance(field.dataType, StructType) else [value.alias(own)]
        return out

    return df.select(*leaves(df.schema, None, ""))


def read_pages(spark: SparkSession, path: str, row: StructType) -> DataFrame:
    """The rows of all pages under ``path``, whatever their number and size, as a flat table."""
    return flatten_struct(paged_json_scan(spark, [path], row))
