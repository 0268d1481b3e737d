"""Suffix arrays by induced sorting, vectorised bucket by bucket."""

from __future__ import annotations

import numpy as np


def sort_by_doubling(rank: np.ndarray) -> np.ndarray:
    """Suffix array of a sequence over any alphabet; a shorter suffix comes before a longer one that it begins."""
    rank, step = rank.astype(np.int64) + 1, 1
    while True:
        key = rank * (rank.max() + 1)
        key[:-step] += rank[step:]
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[1], 1 + np.cumsum(np.diff(key[order]) > 0)])
        rank[order] = new
        if new[-1] == len(rank):
            return order
        step *= 2


class _Buckets:
    """Positions that wait to be placed, by first symbol, in order of arrival."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.text, self.waiting = text, [[np.zeros(0, np.int64)] for _ in range(symbols)]

    def put(self, positions: np.ndarray) -> None:
        first = self.text[positions]
        order = np.argsort(first, kind="stable")
        positions, first = positions[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(positions, cuts) if len(positions) else ():
            self.waiting[self.text[part[0]]].append(part)

    def take(self, symbol: int) -> np.ndarray:
        return np.concatenate(self.waiting[symbol])


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, from the order of those that are smaller than the next but follow a larger one."""
    own = _Buckets(text, symbols)
    own.put(seeds)
    large, ends = _Buckets(text, symbols), []

    def spread(start: np.ndarray, symbol: int, of_small: bool) -> np.ndarray:
        """A bucket's suffixes of one type: those that wait there, and those just before them with the same symbol."""
        parts = [start]
        while len(start):
            start = start[start > 0] - 1
            start = start[(text[start] == symbol) & (small[start] == of_small)]
            parts.append(start)
        return np.concatenate(parts)

    for symbol in range(symbols):
        ends.append(spread(large.take(symbol), symbol, False))
        before = np.concatenate([ends[-1], own.take(symbol)])
        before = before[before > 0] - 1
        large.put(before[~small[before] & (text[before] > symbol)])
    rest, out = _Buckets(text, symbols), []
    for symbol in reversed(range(symbols)):
        down = spread(rest.take(symbol), symbol, True) if symbol else np.array([len(text) - 1])
        before = np.concatenate([down, ends[symbol][::-1]])
        out.append(before)
        before = before[before > 0] - 1
        rest.put(before[small[before] & (text[before] < symbol)])
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Suffix array of symbols below ``symbols``; the last symbol must be 0 and the only 0.

    Suffixes are classed as smaller or larger than the next. The substrings between the leftmost
    smaller ones are sorted by inducing from their text order, named, and the sequence of names is
    sorted in turn (by doubling, as its alphabet is large); one more pass induces all suffixes.
    """
    n = len(text)
    text = text.astype(np.int64)
    change = np.concatenate([np.sign(np.diff(text)), [1]])
    at = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    small = change[at] > 0
    leftmost = np.flatnonzero(small & np.concatenate([[False], ~small[:-1]]))
    if len(leftmost) > 1:
        order = _induce(text, small, leftmost, symbols)
        number = np.full(n, -1)
        number[leftmost] = np.arange(len(leftmost))
        order = number[order]
        order = order[order >= 0]
        stop = np.concatenate([leftmost[1:] + 1, [n]])
        length = stop - leftmost
        # Two neighbours in the order have the same name if they are equal symbol by symbol.
        same = length[order[1:]] == length[order[:-1]]
        left, step = np.flatnonzero(same), 0
        while len(left):
            a, b = leftmost[order[left + 1]] + step, leftmost[order[left]] + step
            differ = text[a] != text[b]
            same[left[differ]] = False
            step += 1
            left = left[~differ & (length[order[left]] > step)]
        name = np.empty(len(order), np.int64)
        name[order] = np.concatenate([[0], np.cumsum(~same)])
        leftmost = leftmost[sort_by_doubling(name)]
    return _induce(text, small, leftmost, symbols)
