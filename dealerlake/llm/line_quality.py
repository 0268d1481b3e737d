"""Text quality from a conditional random field over a document's lines.

Each line with any text is good or bad. A linear-chain field weighs features of the line and of
both its neighbours, and how labels follow each other. It is fitted by gradient ascent on
labelled documents, whose lines take the document's label. A document's score is the mean of its
lines' probabilities of being good (by the forward-backward algorithm), weighted by line length
and mapped to the probability that a labelled document with this mean is good.

Only the text is an input. Null texts and texts without any line get the share of good documents
among the labelled ones; without labels of both kinds every document gets that share (1 if there
are none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, find_words, joined_firsts, text_bytes, whole

STEPS, RATE, SHRINK = 150, 0.1, 1e-3
#: Longer texts are fitted in pieces of so many lines.
PIECE = 64
UPPER, DIGIT, STOP, BANG, BAR, SIGN, REST = range(7)
KIND = np.full(256, REST, np.uint8)
KIND[65:91], KIND[48:58] = UPPER, DIGIT
KIND[[*b"#$%&*@^~=+<>\\/_{}[]"]] = SIGN
KIND[[*b".,;:?"]], KIND[ord("!")], KIND[ord("|")] = STOP, BANG, BAR
FEATURES = 3 * 9 + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that isn't empty, and where each text's lines begin (one more at the end)."""
    data, begins = text_bytes(texts)
    edges = np.unique(np.concatenate([begins, np.flatnonzero(data == 10) + 1]))
    start, end = edges[:-1], edges[1:]
    size = end - start - (data[end - 1] == 10)
    start, size = start[size > 0], size[size > 0]
    firsts = np.searchsorted(start, begins)
    if not len(start):
        return np.zeros((0, FEATURES)), size, firsts
    line = np.searchsorted(start, np.arange(len(data)), "right") - 1
    inside = (line >= 0) & (data != 10)
    counts = np.bincount(line[inside] * 7 + KIND[data[inside]], minlength=len(start) * 7).reshape(-1, 7)
    word_start, _, hashes, _ = find_words(data, begins)
    home = line[word_start]
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (home[1:] == home[:-1])])
    words = np.bincount(home, minlength=len(start))
    repeats = np.bincount(home, again, len(start)) / np.maximum(words, 1)
    own = np.column_stack([np.minimum(counts[:, :REST] / size[:, None] * 5, 2), 2 * repeats, np.log(size) / 5, words * 5 / size])
    text = np.searchsorted(firsts, np.arange(len(start)), "right")
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.column_stack([own, before, after, np.ones(len(own))]), size, firsts


@dataclass
class LineField:
    """Weights of the features for a good line, and of each label followed by each (0 bad, 1 good)."""

    weights: np.ndarray
    follow: np.ndarray
    share: float
    #: Slope and base of the log odds of a good document over the mean of its lines.
    scale: tuple[float, float] = (0.0, 0.0)

    def marginals(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each pair of neighbouring labels.

        All texts go forward and backward at the same time, line by line, the longest first.
        """
        score = np.exp(np.clip(features @ self.weights, -30, 30))
        local = np.column_stack([1 / (1 + score), score / (1 + score)])
        count = np.diff(firsts)
        order = np.argsort(-count, kind="stable")
        start, left = firsts[:-1][order], count[order]
        follow = np.exp(self.follow)
        forward, backward = local.copy(), np.ones_like(local)
        live = np.searchsorted(-left, -np.arange(1, left[0] + 1 if len(left) else 1), "right")
        for k in range(1, len(live)):
            at = start[: live[k]] + k
            now = (forward[at - 1] @ follow) * local[at]
            forward[at] = now / now.sum(1, keepdims=True)
        for k in range(len(live) - 1, 0, -1):
            at = start[: live[k]] + k
            now = (backward[at] * local[at]) @ follow.T
            backward[at - 1] = now / now.sum(1, keepdims=True)
        both = forward * backward
        good = both[:, 1] / both.sum(1)
        inner = np.setdiff1d(np.arange(1, len(features)), firsts)
        pairs = forward[inner - 1][:, :, None] * follow * (backward[inner] * local[inner])[:, None, :]
        return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def line_means(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of a good line, weighted by length; NaN for texts without lines."""
        features, size, firsts = line_features(texts)
        good, _ = self.marginals(features, firsts)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        weight = np.bincount(text, size, len(texts))
        total = np.bincount(text, size * good, len(texts))
        return np.where(weight > 0, total / np.maximum(weight, 1), np.nan)

    def scores(self, texts: pa.Array) -> np.ndarray:
        mean = self.line_means(texts)
        score = 1 / (1 + np.exp(-self.scale[0] * mean - self.scale[1]))
        return np.where(np.isnan(mean), self.share, score)


def fit(texts: list[str], labels: list[int]) -> LineField:
    """Fit a field to whole texts labelled 1 (good) or 0 (bad)."""
    y = np.array(labels, float)
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)), float(y.mean()) if len(y) else 1.0)
    if len(set(labels)) < 2:
        return LineField(field.weights, field.follow, field.share, (0.0, 30.0 if field.share else -30.0))
    arrow = pa.array(texts, pa.string())
    batches = [*chunks(byte_sizes(arrow))]
    parts = [line_features(arrow[a:b]) for a, b in batches]
    features, firsts = np.concatenate([p[0] for p in parts]), joined_firsts([p[2] for p in parts])
    pieces = [np.arange(p, q, PIECE) for p, q in zip(firsts.tolist(), firsts[1:].tolist())]
    y = np.repeat(y, [len(p) for p in pieces])
    firsts = np.concatenate([*pieces, firsts[-1:]])
    count = np.diff(firsts)
    label = np.repeat(y, count)
    inner = np.repeat(y, np.maximum(count - 1, 0))
    seen = np.diag([(inner == 0).sum(), (inner == 1).sum()]).astype(float)
    each = np.repeat(1 / count, count)  # pieces weigh the same, whatever their number of lines
    moments = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for step in range(1, STEPS + 1):
        good, pairs = field.marginals(features, firsts)
        slope = np.concatenate([features.T @ ((label - good) * each) / len(y), ((seen - pairs) / max(len(inner), 1)).ravel()])
        slope -= SHRINK * np.concatenate([field.weights, field.follow.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:FEATURES]
        field.follow = field.follow + move[FEATURES:].reshape(2, 2)
    mean = np.concatenate([field.line_means(arrow[a:b]) for a, b in batches])
    known = ~np.isnan(mean)
    x, y, scale = np.column_stack([mean, np.ones(len(mean))])[known], np.array(labels, float)[known], np.zeros(2)
    for _ in range(25):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-x @ scale))
        scale += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (y - p) - 0.05 * scale)
    field.scale = float(scale[0]), float(scale[1])
    return field


def quality(text: Column, field: LineField) -> Column:
    """Score of each whole text, from 0 (bad) to 1 (good)."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        texts = whole(texts)
        return pa.array(np.concatenate([np.zeros(0), *(field.scores(texts[a:b]) for a, b in chunks(byte_sizes(texts)))]))

    return of(text)
