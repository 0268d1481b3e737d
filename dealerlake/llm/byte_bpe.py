"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression. Every character gets a class
(letter, number, white space, other); a small automaton over these classes opens a piece at
some characters. A character's effect on the automaton is a function from state to state, and
functions compose associatively, so a long text is scanned in many blocks at once: first each
block's total function, then the state in which each block starts, then all states. Each piece
is merged to token ids once and remembered.

Null and empty texts have no ids and decode to empty bytes. Rows are independent: repeated
rows and extra columns change nothing.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import RememberedPieces, byte_sizes, chunks, gather_runs, whole

#: Longest pieces, in bytes, that are merged many at a time.
SHORT_PIECE = 24
#: Pieces that a worker remembers before it starts anew.
MOST_PIECES = 250_000
BLOCK = 512
#: In place of the id of a pair that can't be joined.
NEVER = np.int32(2**31 - 1)

LETTER, NUMBER, OTHER, SHORT, LONG, SPACES, LAST_BLANK, LAST_SPACE = range(8)
#: After an apostrophe these letters form a piece of their own.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")

START, IN_SPACES, AFTER_BLANK, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece opens at this character."""
    if symbol == LETTER:
        if state == TWO_LEFT:
            return ONE_LEFT, False
        if state == ONE_LEFT:
            return START, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_BLANK)
    if symbol == NUMBER:
        return IN_NUMBER, state not in (IN_NUMBER, AFTER_BLANK)
    if symbol in (OTHER, SHORT, LONG):
        if symbol == OTHER or state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, state not in (IN_OTHER, AFTER_BLANK)
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == SPACES:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if symbol == LAST_BLANK else START), True


@lru_cache(maxsize=1)
def _automaton():
    """next state, opens, function number by symbol, composition table, and each function's value at each state.

    Symbols from 8 on are those of a text's first character: the automaton restarts there.
    """
    moves = [[_step(s, c) for s in range(8)] for c in range(8)]
    moves += [[_step(START, c)] * 8 for c in range(8)]
    functions = [tuple(s for s, _ in m) for m in moves]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    queue = list(known)
    for f in queue:  # the list grows while it is read
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint16)
    return (
        np.array([[s for s, _ in m] for m in moves], np.uint8),
        np.array([[o for _, o in m] for m in moves], bool),
        np.array([known[f] for f in functions], np.uint16),
        compose,
        np.array(queue, np.uint8),
    )


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: 0 letter, 1 number, 2 other, 3 white space."""
    table = np.full(0x110000, 2, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            table[c] = "LN".index(kind)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 3
    return table


def piece_starts(text: str, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``text`` where pieces begin; no piece crosses a position in ``text_starts``."""
    if not text:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes)
    kind = _classes()[codes]
    first = np.zeros(n + 3, bool)
    first[text_starts[text_starts < n]] = True
    first[n:] = True
    symbol = kind.copy()
    space = kind == 3
    before_other = np.zeros(n, bool)
    before_other[:-1] = ~space[1:] & ~first[1:n]
    symbol[space] = np.where(before_other[space], np.where(codes[space] == 32, LAST_BLANK, LAST_SPACE), SPACES)
    for i in np.flatnonzero(codes == 39):
        if not first[i + 1]:
            if text[i + 1] in ONE_LETTER:
                symbol[i] = SHORT
            elif not first[i + 2] and text[i + 1 : i + 3] in TWO_LETTERS:
                symbol[i] = LONG
    symbol[first[:n]] += 8

    step, opens, number, compose, value = _automaton()
    rows = -(-n // BLOCK)
    padded = np.full(rows * BLOCK, SPACES, np.uint8)
    padded[:n] = symbol
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    total = number[columns[0]]
    for column in columns[1:]:
        total = compose[total, number[column]]
    state = np.empty(rows, np.uint8)
    now = START
    for r, f in enumerate(total.tolist()):
        state[r] = now
        now = value[f, now]
    opened = np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        opened[k] = opens[column, state]
        state = step[column, state]
    return np.flatnonzero(opened.T.reshape(-1)[:n])


class Codec:
    """Encoder and decoder of one rank file (lines of base64 bytes and their rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        words = [b""] * size
        for token, rank in self.ranks.items():
            words[rank] = token
        self.token_length = np.array([len(w) for w in words], np.int64)
        self.token_start = np.concatenate([[0], np.cumsum(self.token_length)])[:-1]
        self.token_bytes = np.frombuffer(b"".join(words), np.uint8)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            self.ranks[w[:k]] << 32 | self.ranks[w[k:]]: r
            for w, r in self.ranks.items() for k in range(1, len(w)) if w[:k] in self.ranks and w[k:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.remembered = RememberedPieces(self.merge_many, MOST_PIECES)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        end = list(range(1, n + 1))  # of the part that begins here; 0 when it was joined to the one before
        before = list(range(-1, n))
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if end[a] < n:
                stop = end[end[a]]
                rank = self.ranks.get(piece[a:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, a, stop))

        for a in range(n - 1):
            offer(a)
        while heap:
            _, a, stop = heapq.heappop(heap)
            middle = end[a]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[a], end[middle] = stop, 0
            if stop < n:
                before[stop] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        out, a = [], 0
        while a < n:
            out.append(self.ranks[piece[a : end[a]]])
            a = end[a]
        return out

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each pair joined, or ``NEVER``; negative ids stand for no token."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], NEVER)

    def merge_short(self, pieces: list[bytes]) -> list[list[int]]:
        """As ``merge`` for many pieces at once: each turn joins one pair in every piece that has one."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(length.max()) + 1
        place = np.arange(width)
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[place < length[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        done, rows = ids.copy(), np.arange(len(pieces))
        joined = self._join(ids[:, :-1], ids[:, 1:])
        while True:
            at = joined.argmin(1)
            best = joined[np.arange(len(rows)), at]
            going = best < NEVER
            if not going.all():
                done[rows[~going]] = ids[~going]
                ids, joined, rows, at, best = ids[going], joined[going], rows[going], at[going], best[going]
            if not len(rows):
                return [x[:n] for x, n in zip(done.tolist(), (done >= 0).sum(1).tolist())]
            k = np.arange(len(rows))
            moved = place[:-1] > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            joined[:, :-1] = np.where(moved[:, :-1], joined[:, 1:], joined[:, :-1])
            joined[:, -1] = NEVER
            ids[k, at] = best
            joined[k, at] = self._join(best, ids[k, at + 1])
            some = at > 0
            joined[k[some], at[some] - 1] = self._join(ids[k[some], at[some] - 1], best[some])

    def merge_many(self, pieces: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(pieces)
        short = defaultdict(list)
        for k, piece in enumerate(pieces):
            data = piece.encode("utf-8", "surrogatepass")
            if data in self.ranks or len(data) > SHORT_PIECE:
                out[k] = self.merge(data)
            else:
                short[len(data) // 8].append((k, data))
        for group in short.values():
            for (k, _), ids in zip(group, self.merge_short([data for _, data in group])):
                out[k] = ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of non-null texts, and where each text's ids begin (one more at the end)."""
        length = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(length)])
        text = "".join(texts.to_pylist())
        starts = piece_starts(text, begins[:-1])
        bounds = [*starts.tolist(), len(text)]
        ids, ends = self.remembered.ids([text[a:b] for a, b in zip(bounds, bounds[1:])])
        first_piece = np.searchsorted(starts, begins)
        return ids, np.concatenate([[0], ends])[first_piece]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids, and where each id's bytes end."""
        return gather_runs(self.token_bytes, self.token_start[ids], self.token_length[ids])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _ids(texts: pa.Array, ranks_path: str) -> pa.Array:
    texts = whole(texts)
    ids, offsets = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in chunks(byte_sizes(texts)):
        part, begins = codec(ranks_path).encode(texts[a:b])
        ids.append(part)
        offsets.append(begins[1:] + offsets[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), pa.array(np.concatenate(ids)))


def _bytes(lists: pa.Array, ranks_path: str) -> pa.Array:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    out = []
    for a, b in chunks(counts):
        values, ends = codec(ranks_path).decode(lists[a:b].flatten().to_numpy(zero_copy_only=False))
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts[a:b])])]
        data = values.tobytes()
        out.extend(data[p:q] for p, q in zip(cuts.tolist(), cuts[1:].tolist()))
    return pa.array(out, pa.binary())


def _then_forget(results: Iterator[pa.Array], ranks_path: str) -> Iterator[pa.Array]:
    """``results``, and after the last one free what the worker remembers: its next task may be another job's."""
    yield from results
    codec(ranks_path).remembered.forget()
    pa.default_memory_pool().release_unused()


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids (array of int) of each whole text, as ranks in the file at ``ranks_path``."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _then_forget((_ids(texts, ranks_path) for texts in batches), ranks_path)

    return ids_of(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """Bytes that the token ids stand for."""
    return F.arrow_udf(lambda lists: _bytes(lists, ranks_path), "binary")(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """The token ``ids`` of each whole text and the ``decoded`` bytes that they stand for, in one step."""

    def round_trip_of(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, ranks_path)
        return pa.StructArray.from_arrays([ids, _bytes(ids, ranks_path)], ["ids", "decoded"])

    @F.arrow_udf("struct<ids:array<int>, decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _then_forget(map(round_trip_of, batches), ranks_path)

    return both(text)
