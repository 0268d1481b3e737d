"""Fingerprints of whole texts that stay alike when a text is edited.

Byte triplets with gaps are hashed into buckets and counted. Each bucket is written as the
quartile of the text's own counts in which it lies, followed by the text's length on a
logarithmic scale. Two fingerprints differ by the sum of their bucket steps and length steps,
bounded by the largest possible sum; likeness is 1 less that share.

Equal texts have equal fingerprints. Null is treated as an empty text, whose buckets are all 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, text_bytes, whole

BUCKETS = 1024
#: Offsets of a triplet's second and third byte. Gaps keep the usual syllables of a language from ruling the counts.
GAPS = (3, 7)
#: Steps that the length can add to a difference, and steps for each doubling of the length.
LENGTH_STEPS, STEPS_PER_DOUBLING = 64, 8


def digests(texts: pa.Array) -> np.ndarray:
    """One row of bytes per non-null text: BUCKETS / 4 bytes of quartiles and one byte of length."""
    data, begins = text_bytes(texts)
    rows, size = len(texts), np.diff(begins)
    owner = np.repeat(np.arange(rows), np.maximum(size - GAPS[1], 0))
    at = np.arange(len(owner)) + np.repeat(begins[:-1] - np.concatenate([[0], np.cumsum(np.maximum(size - GAPS[1], 0))[:-1]]), np.maximum(size - GAPS[1], 0))
    triplet = data[at].astype(np.uint32) << 16 | data[at + GAPS[0]].astype(np.uint32) << 8 | data[at + GAPS[1]]
    triplet *= np.uint32(0x9E3779B1)
    triplet ^= triplet >> np.uint32(15)
    triplet *= np.uint32(0x85EBCA77)
    bucket = (triplet >> np.uint32(16)) % BUCKETS
    counts = np.bincount(owner * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    marks = np.sort(counts, 1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    level = sum((counts > marks[:, [k]]).astype(np.uint8) for k in range(3)).reshape(rows, BUCKETS // 4, 4)
    packed = level[..., 0] << 6 | level[..., 1] << 4 | level[..., 2] << 2 | level[..., 3]
    length = np.minimum(np.log2(size + 1) * STEPS_PER_DOUBLING, 255).astype(np.uint8)
    return np.column_stack([packed, length])


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text in lowercase hexadecimal digits."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        texts = whole(texts)
        out = []
        for a, b in chunks(byte_sizes(texts) + BUCKETS):
            made = digests(texts[a:b])
            text = made.tobytes().hex()
            wide = made.shape[1] * 2
            out += [text[k : k + wide] for k in range(0, len(text), wide)]
        return pa.array(out, pa.string())

    return of(text)


#: Sum of the steps between the four 2-bit buckets of two bytes.
_STEPS = np.array([[sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4, 6)) for b in range(256)] for a in range(256)], np.uint8)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 for the largest difference; null if either is null."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        known = pc.and_(pc.is_valid(left), pc.is_valid(right)).to_numpy(zero_copy_only=False)
        a, b = (
            np.frombuffer(bytes.fromhex("".join(x.filter(pa.array(known)).to_pylist())), np.uint8).reshape(known.sum(), -1)
            for x in (left, right)
        )
        steps = _STEPS[a[:, :-1], b[:, :-1]].sum(1, dtype=np.int64)
        steps += np.minimum(np.abs(a[:, -1].astype(int) - b[:, -1]), LENGTH_STEPS)
        out = np.full(len(known), np.nan)
        out[known] = 1 - steps / (BUCKETS * 3 + LENGTH_STEPS)
        return pa.array(out, mask=~known)

    return of(one, other)


def with_following(docs: DataFrame, key: str, columns: list[str], rows_per_part: int = 1000, most_parts: int = 10_000) -> DataFrame:
    """Each row with ``next_<column>`` of the row that follows in descending order of ``key`` (after the last: the first).

    Rows are dealt into ranges of the key, and each range also gets the first row of the range
    after it, so no task sees more than its range. Null keys come last; rows with equal keys
    follow each other in the order of ``columns``.
    """
    held = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    parts = max(1, min(most_parts, docs.count() // rows_per_part))
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.select(held.cast("double").alias("k")).approxQuantile("k", shares, 0.2 / parts) if shares else []
    bounds = np.unique(np.array(cuts, np.float64))

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False).astype(np.float64)), pa.int32())

    rows = docs.withColumn("_key", held).withColumn("_part", part_of("_key"))
    heads = sorted((r for r in rows.groupBy("_part").agg(F.max("_key")).collect()), key=lambda r: -r[0])
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    lead = docs.sparkSession.createDataFrame([*before.items()] or [(0, 0)], "_key long, _before int")
    places = F.expr("""explode(if(_before is null, array(named_struct('part', _part, 'copy', false)),
        array(named_struct('part', _part, 'copy', false), named_struct('part', _before, 'copy', true))))""")
    dealt = rows.join(F.broadcast(lead), "_key", "left").withColumn("_place", places)
    order = f"over (partition by _place.part order by _place.copy, _key desc, {', '.join(f'`{c}`' for c in columns)})"
    following = {f"next_{c}": F.expr(f"lead(`{c}`) {order}") for c in columns}
    return dealt.withColumns(following).where("not _place.copy").drop("_key", "_part", "_before", "_place")
