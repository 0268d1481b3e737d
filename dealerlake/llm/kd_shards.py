"""Deals documents into shards of near-equal bytes by a k-d tree over their metadata.

The tree starts with all documents. Each node that stands for more than one shard is cut in two along
its widest dimension, at the median weighted by bytes (for an odd number of shards, at the matching
share), until every leaf is one shard. Documents with similar metadata therefore stay together.

A level of the tree is one ordering: rows are range partitioned by node and place along the node's
dimension, and the bytes before each row tell on which side of the cut it falls. The median is exact,
and no node, dimension or value has to fit into one task. Only the text's size and digest travel.

* A document's size is the UTF-8 bytes of its text plus one, so null and empty texts weigh one.
* Dimensions are numbers or strings; strings are placed by their first bytes. Null comes first.
* Equal places are ordered by the text's digest, so copies stay together unless a cut falls on them.
* Shards differ by at most one document's size for each level. With fewer documents than shards,
  some shards stay empty. Repeated rows and null ids are rows like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..storage import TableStore

DIMENSIONS = ("lang", "source", "n_chars")
#: Bytes of a string that give its place.
PREFIX = 6


def size_of(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _place(docs: DataFrame, name: str) -> Column:
    """A number that orders the values of a dimension; null comes before all others."""
    value = F.col(f"`{name}`")
    if isinstance(docs.schema[name].dataType, StringType):
        digits = F.rpad(F.substring(F.hex(value), 1, 2 * PREFIX), 2 * PREFIX, "0")
        value = F.conv(digits, 16, 10)
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def with_before(rows: DataFrame, group: str, order: Sequence[str], weight: str, store: TableStore, name: str) -> DataFrame:
    """``rows`` with ``before`` and ``all``: the weight of the rows of its group before each row, and of the whole group.

    Rows are range partitioned by group and ``order`` and stored with the number of their range. Sums of
    the ranges before are added to running sums within each range, so a group can be of any size.
    """
    ranged = store.write(name, rows.repartitionByRange(F.col(group), *order).withColumn("range", F.spark_partition_id()))
    sums = ranged.groupBy(group, "range").agg(F.sum(weight).alias("own"))
    ahead = Window.partitionBy(group).orderBy("range")
    sums = sums.select(group, "range", (F.sum("own").over(ahead) - F.col("own")).alias("ahead"), F.sum("own").over(Window.partitionBy(group)).alias("all"))
    running = F.sum(weight).over(Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("before", running - F.col(weight)).join(sums, [group, "range"]).withColumn(
        "before", F.col("before") + F.col("ahead")).drop("range", "ahead")


def _widest(rows: DataFrame, dimensions: int) -> DataFrame:
    """For each node, the dimension with the widest spread as a share of its spread over all rows."""
    finite = lambda k: F.when(F.col(f"d{k}") > float("-inf"), F.col(f"d{k}"))
    spread = lambda k: F.coalesce(F.max(finite(k)) - F.min(finite(k)), F.lit(0.0)).alias(f"s{k}")
    nodes = rows.groupBy("node").agg(*map(spread, range(dimensions)))
    total = rows.agg(*(spread(k).alias(f"t{k}") for k in range(dimensions)))
    share = [F.struct(F.coalesce(F.col(f"s{k}") / F.nullif(F.col(f"t{k}"), F.lit(0.0)), F.lit(0.0)).alias("share"), F.lit(-k).alias("k")) for k in range(dimensions)]
    best = F.greatest(*share) if dimensions > 1 else share[0]
    # One row in ``total``.
    return nodes.join(total).select("node", (-best["k"]).alias("widest"))


def deal(
    docs: DataFrame, path: str, shards: int | None = None, target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS, row: str | None = None,
) -> DataFrame:
    """A row for every document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Give the number of ``shards``, or the ``target_bytes`` that a shard should have at most, about.
    ``path`` is a new folder for the stored steps. A column ``row`` of unique numbers is passed on, if named.
    """
    store = TableStore(docs.sparkSession, path)
    text = F.coalesce("text", F.lit(""))
    rows = store.write("documents", docs.select(
        "doc_id", size_of(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"),
        *(_place(docs, name).alias(f"d{k}") for k, name in enumerate(dimensions)), (F.col(row) if row else F.monotonically_increasing_id()).alias("row")))
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    # A node is named by its first shard; ``leaves`` is the number of shards that it stands for.
    rows = rows.select("*", F.lit(0).alias("node"), F.lit(shards).alias("leaves"))
    level = 0
    while 2**level < shards:
        widest = _widest(rows, len(dimensions))
        places = F.element_at(F.array(*(f"d{k}" for k in range(len(dimensions)))), F.col("widest") + 1)
        placed = rows.join(widest, "node").withColumn("place", places).drop("widest")
        cut = with_before(placed, "node", ["place", "digest", "doc_id", "row"], "size", store, f"level{level}")
        low = F.floor(F.col("leaves") / 2).cast("int")
        # A row goes to the side on which its middle byte lies.
        left = (2 * F.col("before") + F.col("size")) * F.col("leaves") <= 2 * low * F.col("all")
        left = left | (F.col("leaves") == 1)
        rows = cut.withColumn("_left", left).select(
            *(c for c in rows.columns if c not in ("node", "leaves")), F.when(F.col("_left"), F.col("node")).otherwise(F.col("node") + low).alias("node"),
            F.when(F.col("leaves") == 1, 1).when(F.col("_left"), low).otherwise(F.col("leaves") - low).alias("leaves"))
        level += 1
    dealt = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "row", F.lit(1).cast("long").alias("one"))
    dealt = with_before(dealt, "shard", ["doc_id", "row"], "one", store, "shards")
    return dealt.select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"), *([F.col("row").alias(row)] if row else []))


def write_shards(docs: DataFrame, path: str, **how) -> DataFrame:
    """Write all columns of ``docs`` as files by shard under ``path``/files; a ``shard`` column of the documents is replaced.

    ``how`` is passed to :func:`deal`. Returns the files read back, with ``shard`` and ``slot``.
    """
    store = TableStore(docs.sparkSession, path)
    number = "_row"
    docs = store.write("numbered", docs.drop("shard", "slot").withColumn(number, F.monotonically_increasing_id()))
    dealt = deal(docs, f"{path}/tree", row=number, **how).select(number, "shard", "slot")
    return store.write("files", docs.join(dealt, number).drop(number), partition_by=["shard"])
