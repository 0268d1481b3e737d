"""Removes long byte strings that also start in an earlier document, through suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a smaller
id. Strings never cross documents; all are judged on the input. Texts travel once, into a table
bucketed by part; the rest are compact arrays:

1. Anchors. In every string of LENGTH bytes the GRAM-byte piece with the smallest hash is an
   anchor, so equal strings have equal anchors at equal places. Anchors that stand alone in the
   corpus are dropped by comparing hashes in shards.
2. Shards. The bytes around each remaining anchor go to the anchor's shard, once for each
   part that has them. The shard sorts their suffixes by induced sorting, and neighbours with a
   common prefix of LENGTH bytes form groups; each group's smallest document is known then.
3. Removal. Each part looks its strings up by what lies around their anchors.

Null texts are empty. A null id counts as the smallest; rows with equal ids don't remove from each
other. Extra columns are dropped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import INVERSE, STEP, chunks, mix, powers, text_bytes, whole
from .suffix_sort import suffix_array

LENGTH, GRAM = 50, 16
#: Places in a string where its anchor can begin, less one.
REACH = LENGTH - GRAM
#: Bytes around an anchor that the strings with this anchor can cover.
WIDTH = REACH + LENGTH
#: Bytes of text in a part and behind a shard, about.
PART_BYTES = 4_000_000
#: Bytes of text that are searched for anchors at a time.
CACHED_BYTES = 250_000
NO_ID = -(2**63)
NONE = np.uint64(2**64 - 1)
#: In place of a document where there is no string.
FAR = np.iinfo(np.int64).max

_binary = lambda *names: ", ".join(f"{n} binary" for n in names)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbouring values, from the first on."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = pick(values[: len(values) - more], values[more:])
        done += more
    return values


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.empty(len(data), np.uint64)
    for k in range(8):
        own = padded[k : k + (len(data) - k + 7) // 8 * 8]
        own = own[: len(own) // 8 * 8].view("<u8")
        out[k::8] = own[: len(out[k::8])]
    return out


def _find(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in a few joined texts."""
    n = len(data)
    words = _words(np.concatenate([data, np.zeros(GRAM, np.uint8)]))
    grams = words[:n] * np.uint64(STEP) ^ words[8 : n + 8] * np.uint64(INVERSE)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(STEP)
    grams ^= grams >> np.uint64(29)
    for end in begins[1:].tolist():  # no piece or string crosses the end of its text
        grams[max(end - GRAM + 1, 0) : end] = NONE
    least = _slide(np.concatenate([grams, np.full(REACH, NONE)]), REACH + 1, np.minimum)
    for start, end in zip(begins.tolist(), begins[1:].tolist()):
        least[max(end - LENGTH + 1, start) : end] = 0
    at = np.flatnonzero(grams == _slide(np.concatenate([np.zeros(REACH, np.uint64), least]), REACH + 1, np.maximum))
    return at, grams[at]


class Anchors:
    """Anchors of a part's texts: position, hash, text, and the range of bytes around them that strings can cover."""

    def __init__(self, data: np.ndarray, begins: np.ndarray):
        self.data, found = data, [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for a, b in chunks(np.diff(begins), CACHED_BYTES):
            at, hashes = _find(data[begins[a] : begins[b]], begins[a : b + 1] - begins[a])
            found.append((at + begins[a], hashes))
        self.at, self.hash = (np.concatenate(x) for x in zip(*found))
        self.text = np.searchsorted(begins, self.at, "right") - 1
        self.low = np.maximum(self.at - REACH, begins[self.text])
        self.high = np.minimum(self.at + LENGTH, begins[self.text + 1])

    def names(self) -> np.ndarray:
        """What tells the bytes around each anchor, and the anchor's place in them, from all others."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(STEP, n)[:n], out=total[1:])
        around = (total[self.high] - total[self.low]) * powers(INVERSE, n + 1)[self.low]
        return mix(around + np.uint64(STEP) * (self.at - self.low).astype(np.uint64)) ^ self.hash


def _open(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a part's documents, their bytes, and where each begins."""
    return table["key"].to_numpy(), *text_bytes(whole(table["text"]))


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _by(key: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row of packed columns for each value of ``key``."""
    order = np.argsort(key, kind="stable")
    key, columns = key[order], {n: v[order] for n, v in columns.items()}
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]]) if len(key) else [0]
    ranges = [*zip(cuts, cuts[1:])]
    packed = {n: pa.array([v[a:b].tobytes() for a, b in ranges], pa.binary()) for n, v in columns.items()}
    return pa.table({"key": pa.array([int(key[a]) for a, _ in ranges], pa.int64()), **packed})


def _find_anchors(shards: int):
    """Of a part: each shard's anchor hashes (low 32 bits), and whether several documents here have them."""

    def of(table: pa.Table) -> pa.Table:
        part, (_, data, begins) = table["part"][0].as_py(), _open(table)
        anchors = Anchors(data, begins)
        order = np.lexsort((anchors.text, anchors.hash))
        hashes, text = anchors.hash[order], anchors.text[order]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        several = np.zeros(first.sum(), bool)
        np.logical_or.at(several, (np.cumsum(first) - 1)[1:], (text[1:] != text[:-1]) & ~first[1:])
        hashes = hashes[first]
        out = _by((hashes >> np.uint64(32)).astype(np.int64) % shards, tails=hashes.astype("<u4"), several=np.asarray(several))
        return out.append_column("part", pa.array([part] * len(out), pa.int64()))

    return of


def _keep_repeated(table: pa.Table) -> pa.Table:
    """Of a shard: each part's anchor hashes that another document has too."""
    tails, several = _joined(table, "tails", "<u4"), _joined(table, "several", bool)
    part = np.repeat(table["part"].to_numpy(), [len(t) // 4 for t in table["tails"].to_pylist()])
    order = np.argsort(tails, kind="stable")
    tails, several, part = tails[order], several[order], part[order]
    same = tails[1:] == tails[:-1]
    keep = several | np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return _by(part[keep], tails=tails[keep])


def _cut_fragments(shards: int):
    """Of a part: the distinct bytes around its repeated anchors, with the smallest and largest document that has them."""

    def of(docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(found):
            none = np.zeros(0, np.int64)
            return _by(none, name=none, anchor=none, first=none, last=none, size=none, bytes=none)
        key, data, begins = _open(docs)
        anchors = Anchors(data, begins)
        known = np.flatnonzero(np.isin(anchors.hash.astype("<u4"), _joined(found, "tails", "<u4")))
        name, doc = anchors.names()[known], key[anchors.text[known]]
        order = np.lexsort((doc, name))
        start = np.flatnonzero(np.concatenate([[True], np.diff(name[order]) > 0]))
        stop = np.concatenate([start[1:], [len(order)]]) - 1
        own = known[order[start]]
        size = (anchors.high - anchors.low)[own].astype(np.uint8)
        around = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(WIDTH, np.uint8)]), WIDTH)[anchors.low[own]]
        around[np.arange(WIDTH) >= size[:, None]] = 0
        hashes = anchors.hash[own]
        return _by(
            (hashes >> np.uint64(32)).astype(np.int64) % shards, name=name[order[start]], anchor=hashes.astype("<u4"),
            first=doc[order[start]], last=doc[order[stop]], size=size, bytes=around)

    return of


def _smallest(around: np.ndarray, size: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each start in each row of bytes, the smallest document that has the string there in any row."""
    rows = len(size)
    text = np.ones((rows, WIDTH + 1), np.int16)
    text[:, :-1] = np.where(np.arange(WIDTH) < size[:, None], around.astype(np.int16) + 2, 1)
    order = suffix_array(np.concatenate([text.ravel(), [0]]), 258)[1:]
    order = order[order % (WIDTH + 1) + LENGTH <= size[order // (WIDTH + 1)]]
    row, start = order // (WIDTH + 1), order % (WIDTH + 1)
    words = _words(np.concatenate([text.ravel().astype(np.uint8), np.zeros(LENGTH, np.uint8)]))
    shared = np.ones(len(order) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):  # common prefixes are compared eight bytes at a time
        shared &= words[order[1:] + k] == words[order[:-1] + k]
    doc = np.full((rows, REACH + 1), FAR)
    smallest = np.minimum.reduceat(least[row], np.flatnonzero(np.concatenate([[True], ~shared])))
    doc[row, start] = smallest[np.concatenate([[0], np.cumsum(~shared)])]
    return doc


def _group_strings(table: pa.Table) -> pa.Table:
    """Of a shard: for strings around anchors that an earlier document has, that document, as runs of starts."""
    name, first, last, size = (_joined(table, c, k) for c, k in (("name", "<u8"), ("first", "<i8"), ("last", "<i8"), ("size", "u1")))
    part = np.repeat(table["part"].to_numpy(), [len(t) // 8 for t in table["name"].to_pylist()])
    # The same bytes come from several parts and count once.
    own, at, which = np.unique(name, return_index=True, return_inverse=True)
    size, least = size[at], np.full(len(own), FAR)
    np.minimum.at(least, which, first)
    doc = np.where(np.arange(REACH + 1) + LENGTH <= size[:, None], least[:, None], FAR)
    # Equal strings have equal anchors, so only anchors with different bytes around them need sorting.
    _, anchor, seen = np.unique(_joined(table, "anchor", "<u4")[at], return_inverse=True, return_counts=True)
    if len(several := np.flatnonzero(seen[anchor] > 1)):
        doc[several] = _smallest(_joined(table, "bytes", "u1").reshape(-1, WIDTH)[at[several]], size[several], least[several])
    row, start = np.nonzero(np.concatenate([np.ones((len(own), 1), bool), doc[:, 1:] != doc[:, :-1]], 1))
    stop = np.where(np.concatenate([row[1:] == row[:-1], [False]]), np.concatenate([start[1:], [0]]), REACH + 1)
    value = doc[row, start]
    runs = np.searchsorted(row, np.arange(len(own) + 1))
    count = np.diff(runs)[which]
    sent = np.repeat(np.arange(len(name)), count)
    run = runs[which[sent]] + np.arange(len(sent)) - np.repeat(np.cumsum(count) - count, count)
    useful = value[run] < last[sent]
    sent, run = sent[useful], run[useful]
    return _by(part[sent], name=name[sent], start=start[run].astype(np.uint8), stop=stop[run].astype(np.uint8), doc=value[run])


def _remove(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Of a part: what is left of each document, and the removed spans."""
    key, data, begins = _open(docs)
    gone = np.zeros(len(data) + 1, np.int64)
    if len(found) and len(data):
        name, start, stop, doc = (_joined(found, c, k) for c, k in (("name", "<u8"), ("start", "u1"), ("stop", "u1"), ("doc", "<i8")))
        order = np.argsort(name)
        anchors = Anchors(data, begins)
        names = anchors.names()
        low, high = (np.searchsorted(name[order], names, side) for side in ("left", "right"))
        anchor = np.repeat(np.arange(len(low)), high - low)
        run = order[low[anchor] + np.arange(len(anchor)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
        earlier = doc[run] < key[anchors.text[anchor]]
        anchor, run = anchor[earlier], run[earlier]
        np.add.at(gone, anchors.low[anchor] + start[run], 1)
        np.add.at(gone, anchors.low[anchor] + stop[run] - 1 + LENGTH, -1)
    gone = np.cumsum(gone[:-1]) > 0
    edge = np.concatenate([[False], gone, [False]])
    firsts, lasts = edge[1:-1].copy(), edge[1:-1].copy()
    cut = np.zeros(len(data) + 1, bool)
    cut[begins] = True
    firsts &= ~edge[:-2] | cut[:-1]
    lasts &= ~edge[2:] | cut[1:]
    firsts, lasts = np.flatnonzero(firsts), np.flatnonzero(lasts) + 1
    own = np.searchsorted(firsts, begins)
    kept, left = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[begins].tolist()
    home = np.repeat(begins[:-1], np.diff(own))
    spans = pa.StructArray.from_arrays([pa.array(firsts - home, pa.int64()), pa.array(lasts - home, pa.int64())], ["start", "stop"])
    return pa.table({
        "key": key, "n_bytes": np.diff(begins), "kept": pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary()),
        "removed": pa.ListArray.from_arrays(pa.array(own, pa.int32()), spans),
    })


def without_repeats(docs: DataFrame, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (bytes) and ``removed`` (spans of bytes) of every row of ``docs`` (doc_id, text). ``path``: a new shared folder."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    parts = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "parts_" + path.rpartition("-")[2].replace("/", "_")
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(parts))).repartition(buckets, "part")
    dealt.write.bucketBy(buckets, "part").sortBy("part").option("path", f"{path}/parts").saveAsTable(name)
    dealt = spark.table(name)

    anchors = dealt.groupBy("part").applyInArrow(_find_anchors(parts), f"key long, {_binary('tails', 'several')}, part long")
    repeated = anchors.groupBy("key").applyInArrow(_keep_repeated, f"key long, {_binary('tails')}")
    repeated.write.parquet(f"{path}/repeated")
    repeated = spark.read.parquet(f"{path}/repeated")

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = _cut_fragments(parts)(left, right)
        return out.append_column("part", pa.array([key[0].as_py()] * len(out), pa.int64()))

    fragments = dealt.groupBy("part").cogroup(repeated.groupBy("key")).applyInArrow(cut, f"key long, {_binary('name', 'anchor', 'first', 'last', 'size', 'bytes')}, part long")
    earlier = fragments.groupBy("key").applyInArrow(_group_strings, f"key long, {_binary('name', 'start', 'stop', 'doc')}")
    earlier.write.parquet(f"{path}/earlier")
    earlier = spark.read.parquet(f"{path}/earlier")

    left = dealt.groupBy("part").cogroup(earlier.groupBy("key")).applyInArrow(
        _remove, "key long, n_bytes long, kept binary, removed array<struct<start:long, stop:long>>")
    return left.select(F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"), "n_bytes", "kept", "removed")
