"""Token ids of a corpus in shard files with keyed access.

The corpus is written as Parquet rows, one per shard. Shards hold documents in ascending
``doc_id`` order (null ids first; rows with the same id stay together in one shard). A shard has

* ``payload``: the ids of its documents one after the other, little-endian, ``id_bytes`` each;
* ``doc_ids``: the document keys in payload order, little-endian signed 64-bit;
* an index from key to slot: a minimal perfect hash in levels. A key's hash picks a bit on
  level 0; keys that meet on one bit go on to the next level. The number of set bits before a
  key's bit is its slot, so a lookup takes a constant number of steps;
* per slot a 16-bit ``fingerprint`` (which turns away keys that the shard lacks), the position of
  the key's first document in ``doc_ids`` and its number of documents.

Null and empty texts are documents with the end id alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, gather_runs, mix, whole

#: Ids in a shard, about; a longer document is a shard of its own.
SHARD_IDS = 4_000_000
#: Bits of a level for each key that reaches it.
SPARSE = 2
#: Text, in bytes, whose distinct words are encoded together, and words in one call's text.
TEXT_BYTES, WORDS_AT_ONCE = 16_000_000, 500
#: A character that is a token of its own between blanks.
MARK = "\0"
NULL_KEY = np.iinfo(np.int64).min

SHARD = (
    "first_id long, n_docs long, n_ids long, id_bytes int, payload binary, doc_ids binary, ends binary, "
    "level_bits array<int>, bits binary, fingerprints binary, slot_first binary, slot_docs binary"
)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _joined_ids(tokenizer, texts: list[str]) -> np.ndarray:
    batches = (tokenizer.encode_batch_fast(texts[k : k + 32], add_special_tokens=False) for k in range(0, len(texts), 32))
    return np.fromiter(chain.from_iterable(e.ids for batch in batches for e in batch), np.int32)


def text_ids(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, joined, and where each text's begin (one more at the end).

    Every distinct word between blanks and line ends is encoded once. The words go to the tokenizer
    many at a time, with a mark after each; where a text holds the mark itself, whole texts go there.
    """
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    places = words.flatten().dictionary_encode()
    own = places.dictionary
    cuts = pa.array(np.append(np.arange(0, len(own), WORDS_AT_ONCE), len(own)), pa.int32())
    runs = pc.binary_join(pa.ListArray.from_arrays(cuts, own), f" {MARK} ")
    ids = _joined_ids(tokenizer, [f"{run} {MARK}" for run in runs.to_pylist()])
    end = np.flatnonzero(ids == tokenizer.encode(MARK, add_special_tokens=False).ids[-1])
    if len(end) != len(own):
        each = [_joined_ids(tokenizer, [t]) for t in texts.to_pylist()]
        return np.concatenate(each), np.cumsum([0, *map(len, each)])
    begin = np.concatenate([[0], end + 1])[:-1]
    index = places.indices.to_numpy()
    ids, ends = gather_runs(ids, begin[index], (end - begin)[index])
    first = words.offsets.to_numpy().astype(np.int64)
    return ids, np.concatenate([[0], ends])[first - first[0]]


def encoded(texts: pa.Array, tokenizer_path: str, end_id: int) -> list[bytes]:
    """Ids of each whole text and ``end_id``, as little-endian 32-bit integers. Null texts are empty.

    For tokenizers that drop white space before anything else.
    """
    texts, out = whole(texts), []
    for a, b in chunks(byte_sizes(texts), TEXT_BYTES):
        ids, cuts = text_ids(texts[a:b], _tokenizer(tokenizer_path))
        closed = np.insert(ids, cuts[1:], end_id).astype("<u4").tobytes()
        cuts = (cuts + np.arange(len(cuts))) * 4
        out += [closed[p:q] for p, q in zip(cuts.tolist(), cuts[1:].tolist())]
    return out


def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)).astype(np.int64)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(48)).astype("<u2")


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bits of each level of a minimal perfect hash of distinct keys, and the levels' bits joined."""
    sizes, levels = [], []
    while len(keys):
        size = SPARSE * len(keys) + 8
        place = _place(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[place]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1. A key that isn't in the index may get a slot: compare fingerprints."""
    before = np.cumsum(bits) - bits
    slot, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = base + _place(keys[open_], level, size)
        hit = bits[at]
        slot[open_[hit]] = before[at[hit]]
        open_, base = open_[~hit], base + size
    return slot


def _shard(keys: np.ndarray, values: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(values), "<u4")
    width = 2 if ids.max() < 2**16 else 4
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    own = keys[first]
    sizes, bits = build_index(own)
    order = np.argsort(find_slots(own, sizes, bits))
    return {
        "first_id": int(keys[0]), "n_docs": len(keys), "n_ids": len(ids), "id_bytes": width,
        "payload": ids.astype(f"<u{width}").tobytes(), "doc_ids": keys.astype("<i8").tobytes(),
        "ends": (np.cumsum([len(v) for v in values]) // 4).astype("<i8").tobytes(),
        "level_bits": sizes, "bits": np.packbits(bits).tobytes(), "fingerprints": fingerprint(own[order]).tobytes(),
        "slot_first": first[order].astype("<i4").tobytes(),
        "slot_docs": np.diff(np.concatenate([first, [len(keys)]]))[order].astype("<i4").tobytes(),
    }


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode rows of ``doc_id`` and ``text`` and write their ids as shards in ascending ``doc_id`` order.

    Rows are put in order before they are encoded: Spark reads its input twice to choose the ranges.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
            *((c, pa.binary()) for c in ("payload", "doc_ids", "ends")), ("level_bits", pa.list_(pa.int32())),
            *((c, pa.binary()) for c in ("bits", "fingerprints", "slot_first", "slot_docs")),
        ])
        keys: list[int] = []
        values: list[bytes] = []
        held = 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), encoded(batch.column(1), tokenizer_path, end_id)):
                if held >= SHARD_IDS * 4 and key != keys[-1]:
                    yield pa.RecordBatch.from_pylist([_shard(np.array(keys, np.int64), values)], schema)
                    keys, values, held = [], [], 0
                keys.append(key)
                values.append(value)
                held += len(value)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(np.array(keys, np.int64), values)], schema)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_KEY))).alias("key"), "text")
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInArrow(cut, SHARD).write.mode("error").parquet(path)


class Shard:
    """One shard row opened for keyed access."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.ends = np.concatenate([[0], np.frombuffer(row["ends"], "<i8")])
        self.levels = row["level_bits"]
        self.bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(self.levels)).astype(bool)
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u2")
        self.slot_first = np.frombuffer(row["slot_first"], "<i4")
        self.slot_docs = np.frombuffer(row["slot_docs"], "<i4")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key's first document and its number of documents (0: not here)."""
        slot = find_slots(keys, self.levels, self.bits)
        known = slot >= 0
        known[known] = self.fingerprints[slot[known]] == fingerprint(keys[known])
        slot = np.where(known, slot, 0)
        return self.slot_first[slot], np.where(known, self.slot_docs[slot], 0)

    def document(self, position: int) -> np.ndarray:
        return self.ids[self.ends[position] : self.ends[position + 1]]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path`` by its key: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shards = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                record = batch.slice(row, 1).to_pylist()[0]
                shard = Shard(record)
                keys = np.unique(shard.doc_ids)
                first, count = shard.find(keys)
                at = np.concatenate([np.arange(p, p + n) for p, n in zip(first.tolist(), count.tolist())])
                key = np.repeat(keys, count)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, mask=key == NULL_KEY), pa.array(record["start"] + shard.ends[at]),
                    pa.array(shard.ends[at + 1] - shard.ends[at]),
                    pa.array([zlib.crc32(shard.document(p).astype("<u4").tobytes()) for p in at.tolist()], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row per shard of about SHARD_IDS ids: the only part of the corpus that meets in one task.
    starts = shards.select("first_id", F.expr("sum(n_ids) over (order by first_id) - n_ids").alias("start"))
    return shards.join(F.broadcast(starts), "first_id").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def lookup(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Token ids of the documents whose ``doc_id`` is in ``keys``: doc_id, ids (one row per stored document)."""
    shards = spark.read.parquet(path)
    firsts = np.array(sorted(r[0] for r in shards.select("first_id").collect()), np.int64)

    @F.arrow_udf("long")
    def home(ids: pa.Array) -> pa.Array:
        values = np.asarray(ids.to_numpy(zero_copy_only=False), np.int64)
        return pa.array(firsts[np.maximum(np.searchsorted(firsts, values, "right") - 1, 0)])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                shard, wanted = Shard(record), np.array(record["wanted"], np.int64)
                first, count = shard.find(wanted)
                found = [(k, shard.document(p + i)) for k, p, n in zip(wanted.tolist(), first.tolist(), count.tolist()) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int64()), pa.array([d.tolist() for _, d in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    wanted = wanted.groupBy(home("doc_id").alias("first_id")).agg(F.collect_list("doc_id").alias("wanted"))
    return shards.join(wanted, "first_id").mapInArrow(fetch, "doc_id long, ids array<long>")
