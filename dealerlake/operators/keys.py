"""Keyed table maintenance: last-writer-wins per key, surrogate ids, merges.

All per-key work is a ``groupBy`` aggregation (``max_by``/``min``), which Spark
pre-aggregates map-side, so a key that holds a third of the rows never lands in
one task as raw rows. NULL key parts group together and join with ``<=>``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _values_at(pick: Callable[[Column, Column], Column], df: DataFrame, key: Sequence[str], pos: str, value_cols: Sequence[str],
               more: Sequence[Column]) -> DataFrame:
    """One row per key with the values of the row that ``pick`` takes by ``pos``, and the aggregates ``more``.

    Only several values need a struct: Spark groups single numbers by hash, but sorts all rows to aggregate structs.
    """
    if len(value_cols) == 1:
        return df.groupBy(*key).agg(pick(F.col(value_cols[0]), F.col(pos)).alias(value_cols[0]), *more)
    out = df.groupBy(*key).agg(pick(F.struct(*[F.col(c) for c in value_cols]), F.col(pos)).alias("_v"), *more)
    return out.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols], *out.columns[len(key) + 1:])


def latest_by_key(df: DataFrame, key: Sequence[str], pos: str, value_cols: Sequence[str], first: str | None = "_first",
                  last: str | None = None) -> DataFrame:
    """One row per key with the values of its highest ``pos`` row.

    ``first`` keeps the lowest ``pos`` of the key (its first appearance), which
    orders new keys when they get surrogate ids; ``last`` keeps the highest.
    """
    more = [F.min(pos).alias(first)] if first else []
    more += [F.max(pos).alias(last)] if last else []
    return _values_at(F.max_by, df, key, pos, value_cols, more)


def first_by_key(df: DataFrame, key: Sequence[str], pos: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per key with the values of its lowest ``pos`` row."""
    return _values_at(F.min_by, df, key, pos, value_cols, [F.min(pos).alias("_first")])


def assign_ids(df: DataFrame, order: str, id_col: str, start: int = 0, buckets: int | None = None) -> DataFrame:
    """Dense ids ``start+1, start+2, ...`` in ``order`` (a unique, sortable column).

    No global window: rows are range-partitioned on ``order`` into buckets, the
    bucket number is stored, rows are numbered inside their bucket, and each
    bucket is shifted by the row count of the buckets before it. Only the
    per-bucket counts (one row per bucket) are broadcast.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.repartitionByRange(n, F.col(order)).withColumn("_b", F.spark_partition_id()).checkpoint(eager=True)
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    numbered = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(order)))
    out = numbered.join(F.broadcast(offsets), "_b").withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_r")).cast("long"))
    return out.drop("_b", "_off", "_r")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest surrogate id in a table (0 when empty): one scalar to the driver."""
    row = df.agg(F.max(id_col)).first()
    return int(row[0]) if row and row[0] is not None else 0


def merge_latest(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    id_col: str | None = None,
    first: str = "_first",
) -> DataFrame:
    """Upsert ``incoming`` (one row per key, with ``first``) into ``existing``.

    Keys present in both take the incoming ``update_cols`` and keep every other
    existing column, including the id; new keys get ids after the current
    maximum in order of first appearance. Output has ``existing``'s columns.
    """
    out_cols = existing.columns
    o = existing.withColumn("_old", F.lit(True)).alias("o")
    n = incoming.withColumn("_new", F.lit(True)).alias("n")
    cond = None
    for k in key:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full")
    is_new = F.col("n._new").isNotNull()
    sel = []
    for c in out_cols:
        if c in key:
            sel.append(F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        elif c in update_cols:
            sel.append(F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            sel.append(F.col(f"o.{c}").alias(c))
    sel.append(F.when(F.col("o._old").isNull(), F.col(f"n.{first}")).alias(first))
    merged = joined.select(*sel)
    if id_col is None:
        return merged.drop(first)
    start = max_id(existing, id_col)
    kept = merged.where(F.col(id_col).isNotNull()).drop(first)
    fresh = assign_ids(merged.where(F.col(id_col).isNull()).drop(id_col), first, id_col, start).drop(first)
    return kept.unionByName(fresh.select(*out_cols))


def update_by_key(target: DataFrame, patch: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Patch ``cols`` of existing rows from ``patch`` (one row per key); never inserts."""
    p = patch.select(*key, *[F.col(c).alias(f"_patch_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(p, list(key), "left")
    out = joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_patch_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in target.columns
        ]
    )
    return out


def delete_by_key(target: DataFrame, deletes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``deletes`` (NULL parts match NULL)."""
    return target.join(deletes.select(*key), null_safe_on(target, deletes.select(*key), key), "left_anti")


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Add the first row (by ``order``) of each key not yet in ``target``; existing rows stay."""
    firsts = first_by_key(rows, key, order, [c for c in target.columns if c not in key]).drop("_first")
    fresh = firsts.join(target.select(*key), null_safe_on(firsts, target.select(*key), key), "left_anti")
    return target.unionByName(fresh.select(*target.columns))
