"""Array helpers that several text operators share: batching, gathering runs, remembered pieces, word hashes."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters or values handled at a time, which bounds the memory of one batch.
CHUNK = 2_000_000
#: Bytes whose words are hashed at a time. The tables of powers, which stay in memory, have as many entries.
HASH_BYTES = 1_000_000
#: Pieces remembered by one worker before it starts anew.
MAX_PIECES = 300_000


def whole(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array in which null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return pc.fill_null(texts, "")


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


def chunks(sizes: np.ndarray, most: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most``; one large row may be a range of its own."""
    at = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def joined_firsts(parts: list[np.ndarray]) -> np.ndarray:
    """Where each text's rows begin in all batches together, from where they begin in each batch."""
    base = np.cumsum([0, *(p[-1] for p in parts)])
    return np.concatenate([np.zeros(1, np.int64), *(p[1:] + b for p, b in zip(parts, base))])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, joined, and where each begins (one more at the end)."""
    sizes = byte_sizes(texts)
    data = b"".join(pc.cast(texts, pa.binary()).to_pylist())
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def gather_runs(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start[i] : start[i] + length[i]]`` for every i, joined, and where each run ends."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - (ends - length), length)], ends


class RememberedPieces:
    """Ids of text pieces, each made once by ``encode_many`` (list of pieces to lists of ids)."""

    def __init__(self, encode_many: Callable[[list[str]], list[list[int]]], most: int = MAX_PIECES):
        self.encode_many, self.most = encode_many, most
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.pool, self.begins = array("i"), array("q", [0])

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, joined, and where each piece's ids end."""
        if len(self.seen) > self.most:
            self.forget()
        if new := list({*pieces} - self.seen.keys()):
            self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
            for ids in self.encode_many(new):
                self.pool.extend(ids)
                self.begins.append(len(self.pool))
        index = np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces))
        at = np.frombuffer(self.begins, np.int64)
        return gather_runs(np.frombuffer(self.pool, np.int32), at[index], at[index + 1] - at[index])


#: An odd multiplier, and its inverse modulo 2**64, for hashes that can be cut out of running sums.
STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """At least base**0 to base**(n - 1), modulo 2**64."""
    return _powers(base, 1 << max(n - 1, 1).bit_length())


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a one-to-one function)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def find_words(data: np.ndarray, text_begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of the joined texts, and where each text's words begin (one more at the end).

    A word is a run of ASCII digits, ASCII letters (case ignored) and non-ASCII bytes; none crosses a text's end.
    """
    n = len(data)
    table = np.zeros(256, np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = range(low, high)
    table[65:91] = range(97, 123)
    value = np.concatenate([[0], table[data], [0]]).astype(np.uint8)
    inside = value > 0
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cut = text_begins[(text_begins > 0) & (text_begins < n)]
    cut = cut[inside[cut] & inside[cut + 1]]
    opens[cut] = closes[cut] = True
    start, end = np.flatnonzero(opens[:n]), np.flatnonzero(closes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value[1 : n + 1] * powers(STEP, n)[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * powers(INVERSE, n + 1)[start])
    return start, end, hashes, np.searchsorted(start, text_begins)


def word_hashes(data: np.ndarray, text_begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text starts as ``find_words`` gives them, made for HASH_BYTES at a time."""
    hashes, firsts = [np.zeros(0, np.uint64)], []
    for a, b in chunks(np.diff(text_begins), HASH_BYTES):
        found = find_words(data[text_begins[a] : text_begins[b]], text_begins[a : b + 1] - text_begins[a])
        hashes.append(found[2])
        firsts.append(found[3])
    return np.concatenate(hashes), joined_firsts(firsts)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of each text, and where each text's begin (one more at the end).

    A text with fewer words, but not none, has one shingle: all its words.
    """
    length = np.diff(begins)
    counts = np.where(length > 0, np.maximum(length - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) + np.repeat(begins[:-1] - starts[:-1], counts)
    end = np.repeat(begins[1:], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(STEP) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), starts
