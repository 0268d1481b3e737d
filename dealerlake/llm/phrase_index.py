"""Finds long phrases of a benchmark in training texts through an FM-index of each training shard.

A phrase is ``window`` consecutive words of a benchmark item; an item with fewer words, but not
none, is one phrase. Words ignore case and punctuation. Each batch of training texts is a shard:

1. Words that no phrase has end a run, and runs shorter than the shortest phrase are left out:
   they can't hold an occurrence. The shard's index covers all other runs.
2. The runs' suffixes are sorted by prefix doubling; the words before them, in that order, are
   kept as a wavelet matrix, which counts any word up to any place in one step per bit.
3. All phrases are searched backwards, word by word, at the same time. Phrases without a match
   drop out early.
4. Occurrences are located by walking back to the nearest suffix whose position is kept, and the
   words that they cover are merged into spans.

A text's ``hits`` hold ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted
ids, as text, of items with an occurrence; items without an id count as hits but aren't listed)
and ``spans`` (word numbers, end exclusive). Null and empty texts have no words and no hits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, text_bytes, whole, word_hashes

#: Bytes of benchmark text that are searched at a time; a larger benchmark takes several turns.
BLOCK_BYTES = 16_000_000
#: Bytes of training text in a shard, about.
SHARD_BYTES = 8_000_000
#: Every so many suffix positions are kept.
KEPT_EVERY = 8

HITS = "struct<n_words:int, n_hit:int, items:array<string>, spans:array<struct<start:int, stop:int>>>"


class Phrases:
    """Distinct phrases by length, as numbers of words in ``vocabulary``, and the items that have them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = whole(pa.array([t for _, t in items], pa.string()))
        hashes, begins = word_hashes(*text_bytes(texts))
        self.vocabulary, word = np.unique(hashes, return_inverse=True)
        self.items = [i for i, _ in items]
        self.by_length: dict[int, tuple[np.ndarray, list[list[int]]]] = {}
        length = np.diff(begins)
        for size in np.unique(np.minimum(length[length > 0], window)).tolist():
            has = np.flatnonzero(length >= window if size == window else length == size)
            counts = length[has] - size + 1
            at = np.repeat(begins[has] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            found, inverse = np.unique(word[at[:, None] + np.arange(size)], axis=0, return_inverse=True)
            owners: list[list[int]] = [[] for _ in found]
            for phrase, item in zip(inverse.reshape(-1).tolist(), np.repeat(has, counts).tolist()):
                owners[phrase].append(item)
            self.by_length[size] = found + 1, owners


class FMIndex:
    """Index of a sequence of word numbers; 0 separates runs, stands at both ends, and is never part of a match."""

    def __init__(self, words: np.ndarray, symbols: int):
        n = len(words)
        gap = words == 0
        # Each separator is a value of its own, so comparisons end there.
        rank = np.where(gap, np.cumsum(gap) - 1, words + gap.sum())
        step = 1
        while True:
            key = rank.astype(np.int64) * (rank.max() + 1)
            key[:-step] += rank[step:]
            order = np.argsort(key, kind="stable")
            steps = np.diff(key[order]) > 0
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(steps)])
            step *= 2
            if steps.all() or step > n:
                break
        before = words[order - 1]
        counts = np.bincount(words, minlength=symbols)
        self.first = np.cumsum(counts) - counts
        kept = (order % KEPT_EVERY == 0) | (before == 0)
        self.kept, self.kept_before, self.kept_at = kept, np.cumsum(kept) - kept, order[kept]
        self.last_word = before
        self.levels = []
        for shift in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = before >> shift & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, n - ones[-1]))
            before = np.concatenate([before[bit == 0], before[bit == 1]])

    def step_back(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """First row of suffixes with ``word`` in front, moved by the times it stands before rows above ``place``."""
        low, high = np.zeros_like(place), place
        for shift, ones, zeros in self.levels:
            one = (word >> shift & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return self.first[word] + high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence; all phrases have the same length."""
        open_ = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last_word))
        for k in reversed(range(phrases.shape[1])):
            word = phrases[open_, k]
            low, high = self.step_back(word, low), self.step_back(word, high)
            some = high > low
            open_, low, high = open_[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        position, left, walked = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(left):
            done = self.kept[row]
            position[left[done]] = self.kept_at[self.kept_before[row[done]]] + walked
            left, row = left[~done], row[~done]
            row = self.step_back(self.last_word[row], row)
            walked += 1
        return np.repeat(open_, count), position


def find(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[int]]]:
    """Of one shard: where each text's words begin, numbers of its hit words, their texts, and items found in each text."""
    hashes, begins = word_hashes(*text_bytes(texts))
    rows = len(begins) - 1
    items: list[set[int]] = [set() for _ in range(rows)]
    nothing = begins, np.zeros(0, np.int64), np.zeros(0, np.int64), items
    if not phrases.by_length or not len(hashes):
        return nothing
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == hashes
    owner = np.repeat(np.arange(rows), np.diff(begins))
    opens = known & np.concatenate([[True], ~known[:-1] | (owner[1:] != owner[:-1])])
    run = np.cumsum(opens) - 1
    size = np.bincount(run[known], minlength=opens.sum())
    keep = np.flatnonzero(known)
    keep = keep[size[run[keep]] >= min(phrases.by_length)]
    if not len(keep):
        return nothing
    # One separator before every run, and one at the end.
    place = np.arange(len(keep)) + np.cumsum(opens[keep])
    words = np.zeros(place[-1] + 2, np.int64)
    words[place] = at[keep] + 1
    source = np.zeros(len(words), np.int64)
    source[place] = keep
    index = FMIndex(words, len(phrases.vocabulary) + 1)
    covered = np.zeros(len(hashes) + 1, np.int64)
    for length, (own, owners) in phrases.by_length.items():
        phrase, position = index.search(own)
        start = source[position]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + length, -1)
        for row, p in {*zip(owner[start].tolist(), phrase.tolist())}:
            items[row].update(owners[p])
    hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    return begins, hit - begins[owner[hit]], owner[hit], items


def _search(text: Column, earlier: Column, phrases: Phrases) -> Column:
    """Hits of ``phrases`` in each text, merged with the hits that earlier turns have found."""

    @F.arrow_udf(HITS)
    def of(texts: pa.Array, known: pa.Array) -> pa.Array:
        texts, out = whole(texts), []
        for a, b in chunks(byte_sizes(texts), SHARD_BYTES):
            begins, words, owner, items = find(texts[a:b], phrases)
            cuts = np.searchsorted(owner, np.arange(b - a + 1))
            for k, old in enumerate(known[a:b].to_pylist()):
                hit = words[cuts[k] : cuts[k + 1]]
                names = {phrases.items[i] for i in items[k]} - {None}
                if old:
                    hit = np.unique(np.concatenate([hit, *(np.arange(s["start"], s["stop"]) for s in old["spans"])])).astype(np.int64)
                    names |= {*old["items"]}
                ends = np.flatnonzero(np.diff(hit) > 1)
                spans = zip(hit[[0, *(ends + 1)]].tolist(), (hit[[*ends, -1]] + 1).tolist()) if len(hit) else ()
                out.append({"n_words": int(begins[k + 1] - begins[k]), "n_hit": len(hit), "items": sorted(names), "spans": [{"start": s, "stop": e} for s, e in spans]})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int32()), ("n_hit", pa.int32()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    return of(text, earlier)


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``hits`` for the phrases of ``benchmark`` (item_id, text) in their ``text``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = max(1, math.ceil(size / block_bytes))
    docs = docs.withColumn("hits", F.lit(None).cast(HITS))
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        phrases = Phrases([(r.item_id, r.text) for r in own.collect()], window)
        docs = docs.withColumn("hits", _search(F.col("text"), F.col("hits"), phrases))
    return docs


def contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of a text's words is hit."""
    return (hits["n_hit"] > 0) & (hits["n_hit"].cast("long") * 20 >= hits["n_words"])
