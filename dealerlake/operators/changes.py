"""Keyed change events: route, fold in sequence order, detect changes.

A change event is ``(seq, mode, key, column values, which columns were
supplied)``. Modes: ``upsert`` inserts or overwrites the supplied columns (an
explicit NULL overwrites), ``insert`` adds a missing key only, ``update``
patches an existing key only, ``delete`` removes it.

The fold never gathers a key's events into one list. Per key it needs the last
delete, then the first insert/upsert after it (the creation), then for each
column the latest supplied value at or after the creation. Each of those is a
``groupBy`` aggregate joined back on the key, so a hot key (a few percent of
the whole feed) is pre-aggregated map-side and split by adaptive skew joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.functions import columns as fn
from dealerlake.operators import constraints as C
from dealerlake.operators.timeline import with_previous

MODES = ["insert", "upsert", "update", "delete"]
CREATES = ["insert", "upsert"]
PATCHES = ["upsert", "update"]


def route_changes(messages: DataFrame) -> DataFrame:
    """Decode the feed: one row per distinct ``seq`` with its ``reasons`` (empty = valid).

    Columns: seq, target_table, mode, key_columns, body, reasons. Redeliveries
    (rows with equal seq are copies) collapse to one row.
    """
    distinct = messages.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in ("subject", "target_table", "table_pk", "body")]
    )
    mode = F.substring_index(F.col("subject"), ".", -1)
    routed = distinct.select(
        "seq", "target_table", mode.alias("mode"),
        F.split(F.col("table_pk"), ",").alias("key_columns"), "body",
    )
    checks = [
        C.Rule("missing_target_table", F.col("target_table").isNotNull()),
        C.Rule("missing_table_pk", F.col("key_columns").isNotNull()),
        C.Rule("unknown_mode", F.coalesce(F.col("mode").isin(MODES), F.lit(False))),
        C.Rule("body_not_a_json_object", fn.is_json_object(F.col("body"))),
    ]
    return C.with_reasons(routed, checks)


def key_text(cols: Sequence[str]) -> Column:
    """A canonical text of a composite key (NULL parts written as null), for grouping and joins."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def parse_events(messages: DataFrame, schema: StructType, key: Sequence[str]) -> DataFrame:
    """Typed events from routed messages of one table: seq, mode, _k, columns, _p_<column>."""
    keys = F.json_object_keys(F.col("body"))
    parsed = messages.select(
        "seq", "mode", F.from_json(F.col("body"), schema).alias("_b"), keys.alias("_keys"),
    )
    cols = schema.fieldNames()
    out = parsed.select(
        "seq", "mode",
        *[F.col("_b").getField(c).alias(c) for c in cols],
        *[F.coalesce(F.array_contains("_keys", c), F.lit(False)).alias(f"_p_{c}") for c in cols],
    )
    return out.withColumn("_k", key_text(key))


def fold_events(events: DataFrame, key: Sequence[str], columns: Sequence[str], base: DataFrame | None = None) -> DataFrame:
    """Final row per key after applying ``events`` in ``seq`` order to ``base``.

    ``base`` holds the rows before the events (key plus ``columns``); keys not
    in it start absent. Returns key, the other columns and ``_first``: the seq
    of the event that created the row, NULL when the row is the base row.
    """
    value_cols = [c for c in columns if c not in key]
    last = events.groupBy("_k").agg(
        F.max(F.when(F.col("mode") == "delete", F.col("seq"))).alias("_del"),
        *[F.first(F.col(c)).alias(f"_e_{c}") for c in key],
    )
    after_delete = F.col("_del").isNull() | (F.col("seq") > F.col("_del"))
    creation = events.select("_k", "seq", "mode").join(last.select("_k", "_del"), "_k").where(after_delete).groupBy("_k").agg(
        F.min(F.when(F.col("mode").isin(CREATES), F.col("seq"))).alias("_create"))
    summary = last.join(creation, "_k", "left")
    if base is not None:
        b = base.select(key_text(key).alias("_k"), F.lit(True).alias("_in_base"), *[F.col(c).alias(f"_b_{c}") for c in columns])
        summary = summary.join(b.select("_k", "_in_base"), "_k", "left")
    else:
        summary = summary.withColumn("_in_base", F.lit(None).cast("boolean"))
    # Read several times below; without this, each time from all events on.
    summary = summary.checkpoint()
    # A base row that no delete removed is patched by every upsert/update; otherwise the
    # creating insert/upsert applies, then the upserts/updates after it.
    kept_base = F.coalesce(F.col("_in_base"), F.lit(False)) & F.col("_del").isNull()
    applies = F.when(
        F.coalesce(F.col("_in_base"), F.lit(False)) & F.col("_del").isNull(), F.col("mode").isin(PATCHES)
    ).otherwise(
        F.col("_create").isNotNull()
        & ((F.col("seq") == F.col("_create")) | (F.col("mode").isin(PATCHES) & (F.col("seq") > F.col("_create"))))
    )
    live = events.join(summary.select("_k", "_del", "_create", "_in_base"), "_k").where(after_delete & applies)
    values = live.groupBy("_k").agg(F.count(F.lit(1)).alias("_applied"), *[
        F.max_by(F.when(F.col(f"_p_{c}"), F.struct(F.col(c).alias("v"))), F.when(F.col(f"_p_{c}"), F.col("seq"))).alias(f"_v_{c}")
        for c in value_cols
    ])
    touched = summary.join(values, "_k", "left")
    exists = F.col("_create").isNotNull() | kept_base
    if base is None:
        out = touched.where(exists).select(
            *[F.col(f"_e_{c}").alias(c) for c in key],
            *[F.col(f"_v_{c}.v").alias(c) for c in value_cols],
            F.col("_create").alias("_first"),
        )
        return out
    touched = touched.join(b.drop("_in_base"), "_k", "left")
    out = touched.where(exists).select(
        *[F.col(f"_e_{c}").alias(c) for c in key],
        *[
            F.when(F.col(f"_v_{c}").isNotNull(), F.col(f"_v_{c}.v")).when(kept_base, F.col(f"_b_{c}")).alias(c)
            for c in value_cols
        ],
        F.when(kept_base, F.lit(None).cast("long")).otherwise(F.col("_create")).alias("_first"),
    )
    untouched = b.join(summary.select("_k"), "_k", "left_anti").select(
        *[F.col(f"_b_{c}").alias(c) for c in key],
        *[F.col(f"_b_{c}").alias(c) for c in value_cols],
        F.lit(None).cast("long").alias("_first"),
    )
    return out.unionByName(untouched)


def fingerprint(content: Sequence[str]) -> Column:
    """SHA-256 of the JSON of the content columns (NULLs written as null)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in content]), {"ignoreNullFields": "false"}), 256)


def detect_changes(rows: DataFrame, key: Sequence[str], content: Sequence[str], order: str, ledger: DataFrame | None = None) -> DataFrame:
    """Rows whose content differs from the previous row with the same key.

    ``ledger`` holds ``(_k, _fp, _seq)``: per key, the fingerprint and position
    of the last row already seen. Rows at or before that position were seen
    and are skipped, so rerunning the same rows emits nothing. Returns the
    emitted rows with ``_k`` and ``_fp``. A key with very many rows is spread
    over several tasks (:func:`dealerlake.operators.timeline.with_previous`).
    """
    df = rows.withColumn("_k", key_text(key)).withColumn("_fp", fingerprint(content))
    if ledger is not None:
        seen = ledger.select("_k", F.col("_fp").alias("_ledger_fp"), F.col("_seq").alias("_ledger_seq"))
        df = df.join(seen, "_k", "left").where(F.col("_ledger_seq").isNull() | (F.col(order) > F.col("_ledger_seq")))
    df = with_previous(df, "_k", [order], {"_prev": F.col("_fp")})
    if ledger is not None:
        df = df.withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_ledger_fp"))).drop("_ledger_fp", "_ledger_seq")
    return df.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_fp"))).drop("_prev")


def advance_ledger(ledger: DataFrame | None, rows: DataFrame, order: str) -> DataFrame:
    """Ledger after seeing ``rows`` (with ``_k`` and ``_fp``): last fingerprint and position per key."""
    latest = rows.groupBy("_k").agg(F.max_by("_fp", order).alias("_fp"), F.max(order).alias("_seq"))
    if ledger is None:
        return latest
    return ledger.join(latest, "_k", "left_anti").unionByName(latest)
