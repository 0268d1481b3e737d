"""Joins documents whose sets of word n-grams are alike (Jaccard similarity).

1. Each text gets a digest of all its n-grams and MinHash bands. The number of bands and of rows
   in a band follow from the threshold and the target recall. Texts with equal digests are copies
   and go on as one.
2. Texts are shuffled on their band hashes; those that share one are linked to the band's first,
   and linked texts form a candidate cluster. No pairs are written.
3. Within a cluster, similarities are computed on the full n-gram sets, also between texts that
   share no band. A large cluster is dealt into blocks, and each pair of blocks is a task of its own.
4. Links of at least the threshold form the classes.

Every document gets ``class_id``, the smallest doc_id of its class, and ``n_links``, the number of
other documents that are alike, copies included. Texts without words (null and empty ones too)
are copies of each other. Rows with equal ids are documents of their own; a null id counts as the
smallest possible one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, mix, shingle_hashes, text_bytes, whole, word_hashes
from .components import connected_components

N_GRAM, THRESHOLD, RECALL = 5, 0.8, 0.999
#: N-grams in a block of a cluster, about, and the most texts in one.
BLOCK_GRAMS, BLOCK_TEXTS = 1_000_000, 2000
NO_ID = -(2**63)


def choose_bands(threshold: float, recall: float, rows: int = 4) -> tuple[int, int]:
    """Bands and rows in a band with which a pair at the threshold shares a band with probability ``recall`` at least."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows


def signatures(text: Column, n: int, bands: int, rows: int) -> Column:
    """Digest of the n-grams, their number, and the hash of each band (none for a text without words)."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    @F.arrow_udf("struct<digest:string, n_grams:int, bands:array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        texts, out = whole(texts), []
        for a, b in chunks(byte_sizes(texts)):
            grams, begins = shingle_hashes(*word_hashes(*text_bytes(texts[a:b])), n)
            size, some = np.diff(begins), np.diff(begins) > 0
            starts = begins[:-1][some]
            digest = np.zeros((b - a, 2), np.uint64)
            band = np.zeros((b - a, bands), np.uint64)
            if len(starts):
                digest[some, 0] = np.add.reduceat(grams, starts)
                digest[some, 1] = np.add.reduceat(mix(grams + np.uint64(1)), starts)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    low = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
                    band[some, k // rows] = mix(band[some, k // rows] + low + np.uint64(k // rows + 1))
            names = digest.astype(">u8").tobytes().hex()
            out += [
                {"digest": names[32 * i : 32 * i + 32], "n_grams": s, "bands": x if s else []}
                for i, (s, x) in enumerate(zip(size.tolist(), band.view(np.int64).tolist()))
            ]
        return pa.array(out, pa.struct([("digest", pa.string()), ("n_grams", pa.int32()), ("bands", pa.list_(pa.int64()))]))

    return of(text)


def digests(text: Column, n: int = N_GRAM) -> Column:
    """Digest as in ``signatures``."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        texts, out = whole(texts), []
        for a, b in chunks(byte_sizes(texts)):
            grams, begins = shingle_hashes(*word_hashes(*text_bytes(texts[a:b])), n)
            some = np.diff(begins) > 0
            digest = np.zeros((b - a, 2), np.uint64)
            if some.any():
                digest[some, 0] = np.add.reduceat(grams, begins[:-1][some])
                digest[some, 1] = np.add.reduceat(mix(grams + np.uint64(1)), begins[:-1][some])
            names = digest.astype(">u8").tobytes().hex()
            out += [names[32 * i : 32 * i + 32] for i in range(b - a)]
        return pa.array(out, pa.string())

    return of(text)


def gram_sets(text: Column, n: int) -> Column:
    """Digest as in ``signatures``, and the distinct n-grams in ascending order."""

    @F.arrow_udf("struct<digest:string, grams:array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        texts, out = whole(texts), []
        for a, b in chunks(byte_sizes(texts)):
            grams, begins = shingle_hashes(*word_hashes(*text_bytes(texts[a:b])), n)
            for p, q in zip(begins.tolist(), begins[1:].tolist()):
                own = grams[p:q]
                name = np.array([own.sum(), mix(own + np.uint64(1)).sum()], np.uint64).astype(">u8").tobytes().hex()
                out.append({"digest": name, "grams": np.unique(own.view(np.int64))})
        return pa.array(out, pa.struct([("digest", pa.string()), ("grams", pa.list_(pa.int64()))]))

    return of(text)


def alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets of distinct values have at least the threshold's Jaccard similarity (a square of booleans)."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[column] > 1
    rows, column, width = rows[keep], shared[column[keep]], int((seen > 1).sum())
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, width, 4096):
        p, q = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), min(4096, width - start)), np.float32)
        part[rows[p:q], column[p:q] - start] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], np.float32)
    return common >= threshold * (size[:, None] + size - common) - 1e-3


def _verify(threshold: float):
    """For one pair of blocks: links of each text to the other block, or within the block, and its part's first text."""

    def verify(table: pa.Table) -> pa.Table:
        node, at = np.unique(np.array(table["node"].to_pylist()), return_index=True)  # repeated rows give a text twice
        table = table.combine_chunks().take(at)
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        links = alike([g.values.to_numpy() for g in table["grams"]], threshold)
        np.fill_diagonal(links, False)
        if table["one"][0] != table["other"][0]:
            links &= block[:, None] != block
        root = np.arange(len(node))
        while True:  # each text takes the smallest number among its links, until none changes
            low = np.minimum(root, np.where(links, root, len(node)).min(1))
            if (low == root).all():
                break
            root = low
        return pa.table({"node": node.tolist(), "links": pa.array((links * copies).sum(1), pa.int64()), "root": node[root].tolist()})

    return verify


def near_duplicates(docs: DataFrame, path: str, n: int = N_GRAM, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``digest``, ``class_id``, ``class_key`` and ``n_links`` of every row of ``docs`` (doc_id, text). ``path``: a new shared folder.

    Classes can share a ``class_id`` where ids repeat or are null; ``class_key`` is a class's own.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    docs.select("key", signatures(F.col("text"), n, *choose_bands(threshold, recall)).alias("s")).select("key", "s.*").write.parquet(f"{path}/signed")
    signed = docs.sparkSession.read.parquet(f"{path}/signed")
    texts = signed.groupBy(F.col("digest").alias("node")).agg(
        F.min("key").alias("first"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands"))
    texts.write.parquet(f"{path}/texts")
    texts = docs.sparkSession.read.parquet(f"{path}/texts")

    banded = texts.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other")
    stars = banded.join(shared, "band").select(F.col("node").alias("a"), "b")
    clusters = connected_components(stars)
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = texts.drop("bands").join(clusters, "node")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.sum("n_grams") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = members.join(sizes, "root").select("node", "first", "copies", "root", "blocks")

    rows = docs.join(members, docs["key"] == members["first"]).withColumn("s", gram_sets(F.col("text"), n))
    rows = rows.where("s.digest = node").select("node", "copies", "root", "blocks", F.col("s.grams").alias("grams"))
    rows = rows.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    rows = rows.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    found = rows.groupBy("root", "one", "other").applyInArrow(_verify(threshold), "node string, links long, root string")
    found.write.parquet(f"{path}/found")
    found = docs.sparkSession.read.parquet(f"{path}/found")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    texts = texts.join(links, "node", "left").join(roots, "node", "left").select(
        "node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    classes = texts.groupBy("root").agg(F.min("first").alias("class_id"))
    texts = texts.join(classes, "root").select(F.col("node").alias("digest"), "n_links", "class_id", F.col("root").alias("class_key"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return signed.join(texts, "digest").select(known("key").alias("doc_id"), "digest", known("class_id").alias("class_id"), "class_key", "n_links")
