"""Toxicity of whole texts: a bidirectional gated recurrent network over all overlapping windows.

A word's inputs come from the word itself and from its character pieces: how much more often the
labelled toxic texts have them than the others, by a cautious estimate that rare words can't
raise. The network reads each window of words in both directions, pools its states by
attention, and gives the window a score; a text scores as its worst window. Most words have no evidence
and so the same inputs: windows with equal inputs are scored once. The network is trained in numpy on
labelled texts: each teaches through the window that scores highest.

Only the text is an input. Null texts and texts without words score as a window without words.
Without labels of both kinds every text gets the share of toxic ones (0 if there are none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .arrays import byte_sizes, chunks, find_words, gather_runs, joined_firsts, mix, text_bytes, whole

#: Words in a window (a power of two). A window starts at every word that has as many after it.
WINDOW = 16
HIDDEN, INPUTS = 6, 4
BUCKETS = 2**18
#: Bytes in a character piece; words are framed so that their first and last letters are known.
PIECE = 5
CAUTION = 2.5
ROUNDS, STEPS, BATCH, RATE = 8, 80, 256, 0.02


def word_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of the distinct words, of their character pieces and where each word's pieces begin; then the number of each word in the texts, and where each text's words begin."""
    data, begins = text_bytes(texts)
    start, end, hashes, firsts = find_words(data, begins)
    _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    size = end[at] - start[at]
    letters, stop = gather_runs(lower, start[at], size)
    framed = np.full(len(letters) + (PIECE - 1) * len(at) + PIECE, 1, np.uint64)
    begin = stop - size + np.arange(len(at)) * (PIECE - 1) + 1
    framed[np.arange(len(letters)) + np.repeat(begin - (stop - size), size)] = letters
    code = np.zeros(len(framed) - PIECE + 1, np.uint64)
    for k in range(PIECE):
        code = code << np.uint64(8) | framed[k : k + len(code)]
    count = np.maximum(size + 3 - PIECE, 1)
    pieces, ends = gather_runs((mix(code) % np.uint64(BUCKETS)).astype(np.int64), begin - 1, count)
    return (hashes[at] % np.uint64(BUCKETS)).astype(np.int64), pieces, ends - count, word, firsts


def evidence(pair: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per bucket, the log odds of toxic texts less CAUTION standard errors, at least 0. ``pair`` is bucket * texts + text, once for each bucket in a text."""
    bucket, text = pair // len(toxic), pair % len(toxic)
    with_, without = (np.bincount(bucket[toxic[text] == k], minlength=BUCKETS) + 0.5 for k in (1, 0))
    odds = np.log(with_ / (toxic.sum() + 1)) - np.log(without / (len(toxic) - toxic.sum() + 1))
    return np.maximum(odds - CAUTION * np.sqrt(1 / with_ + 1 / without), 0).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Evidence tables and weights; the first axis of ``into``, ``back`` and ``bias`` is the direction."""

    words: np.ndarray
    pieces: np.ndarray
    weights: dict[str, np.ndarray]
    share: float

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct inputs of words, the number of each word's inputs, and where each text's words begin (one more at the end)."""
        words, pieces, begins, word, firsts = word_table(texts)
        if not len(words):
            return np.zeros((0, INPUTS), np.float32), word, firsts
        found = self.pieces[pieces]
        count = np.diff(np.concatenate([begins, [len(pieces)]]))
        own = np.column_stack([
            self.words[words], np.maximum.reduceat(found, begins), np.add.reduceat(found, begins) / count, np.ones(len(words))])
        return *distinct_rows(own.astype(np.float32), word), firsts

    def run(self, x: np.ndarray, keep: bool = False):
        """Scores (before the sigmoid) of windows (window, word, input); with ``keep`` also what training needs."""
        w, steps = self.weights, x.shape[1]
        filled = x[:, :, -1] > 0
        both = np.stack([x, x[:, ::-1]])
        h = np.zeros((2, len(x), HIDDEN), np.float32)
        kept, states = [], np.empty((2, len(x), steps, HIDDEN), np.float32)
        for t in range(steps):
            p = both[:, :, t] @ w["into"] + w["bias"]
            gates = sigmoid(p[..., : 2 * HIDDEN] + h @ w["back"][..., : 2 * HIDDEN])
            r, z = gates[..., :HIDDEN], gates[..., HIDDEN:]
            u = h @ w["back"][..., 2 * HIDDEN :]
            n = np.tanh(p[..., 2 * HIDDEN :] + r * u)
            if keep:
                kept.append((h, r, z, u, n))
            h = (1 - z) * n + z * h
            states[:, :, t] = h
        joined = np.concatenate([states[0], states[1][:, ::-1]], 2)
        heed = np.where(filled, joined @ w["heed"], -30)
        heed = np.exp(heed - heed.max(1, keepdims=True))
        heed /= heed.sum(1, keepdims=True)
        pooled = (heed[:, :, None] * joined).sum(1)
        score = pooled @ w["out"] + w["base"][0]
        return (score, both, kept, joined, heed, pooled) if keep else score

    def slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by backpropagation through time."""
        w, h_ = self.weights, HIDDEN
        score, both, kept, joined, heed, pooled = self.run(x, keep=True)
        d = ((sigmoid(score) - y) / len(y)).astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["out"], out["base"] = pooled.T @ d, d.sum(keepdims=True)
        d_pool = d[:, None] * w["out"]
        d_heed = (joined * d_pool[:, None]).sum(2)
        d_heed = heed * (d_heed - (heed * d_heed).sum(1, keepdims=True))
        out["heed"] = np.einsum("bt,bth->h", d_heed, joined)
        d_joined = heed[:, :, None] * d_pool[:, None] + d_heed[:, :, None] * w["heed"]
        d_states = np.stack([d_joined[..., :h_], d_joined[:, ::-1, h_:]])
        d_h = np.zeros_like(d_states[:, :, 0])
        for t in reversed(range(x.shape[1])):
            h, r, z, u, n = kept[t]
            d_h = d_h + d_states[:, :, t]
            d_n = d_h * (1 - z) * (1 - n**2)
            d_z = d_h * (h - n) * z * (1 - z)
            d_r = d_n * u * r * (1 - r)
            into = np.concatenate([d_r, d_z, d_n], 2)
            back = np.concatenate([d_r, d_z, d_n * r], 2)
            out["into"] += both[:, :, t].transpose(0, 2, 1) @ into
            out["bias"] += into.sum(1, keepdims=True)
            out["back"] += h.transpose(0, 2, 1) @ back
            d_h = d_h * z + back @ w["back"].transpose(0, 2, 1)
        return out

    def window_scores(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Scores of windows whose words are given as rows of ``table``."""
        return np.concatenate([np.zeros(0), *(self.run(table[windows[k : k + 8192]]) for k in range(0, len(windows), 8192))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.weights or not len(texts):
            return np.full(len(texts), self.share)
        inputs, number, firsts = self.inputs(texts)
        windows, which, begins = cut_windows(number, firsts)
        return sigmoid(np.maximum.reduceat(self.window_scores(with_filler(inputs), windows)[which], begins[:-1]))


def distinct_rows(rows: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` without repeats, and ``number``, which points at rows, for them."""
    rows, at = np.unique(rows, axis=0, return_inverse=True)
    return rows, at.reshape(-1)[number]


def with_filler(inputs: np.ndarray) -> np.ndarray:
    """Inputs by their number in windows: 0 is the place of a missing word."""
    return np.concatenate([np.zeros((1, INPUTS), np.float32), inputs])


def cut_windows(number: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows at all starts: the distinct ones, which of them stands at each start, and where each text's starts begin (one more at the end).

    ``number`` tells words with different inputs apart; in windows it is one higher, and 0 fills up texts shorter than a window.
    """
    size = np.diff(firsts)
    room = np.maximum(size, WINDOW)
    line = np.zeros(room.sum(), np.int64)
    line[np.arange(len(number)) + np.repeat(np.cumsum(room) - room - firsts[:-1], size)] = number + 1
    code, width = line, 1
    while width < WINDOW:  # equal codes are equal runs of ``width`` words
        code = np.unique(code[:-width] * (code.max(initial=0) + 1) + code[width:], return_inverse=True)[1]
        width *= 2
    count = room - WINDOW + 1
    begins = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(begins[-1]) + np.repeat(np.cumsum(room) - room - begins[:-1], count)
    _, at, which = np.unique(code[start], return_index=True, return_inverse=True)
    return line[start[at][:, None] + np.arange(WINDOW)], which, begins


def train(texts: list[str], labels: list[int]) -> Network:
    """Train a network on whole texts labelled 1 (toxic) or 0."""
    y = np.array(labels, np.int64)
    network = Network(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), {}, float(y.mean()) if len(y) else 0.0)
    if len(set(labels)) < 2:
        return network
    arrow = pa.array(texts, pa.string())
    batches = [*chunks(byte_sizes(arrow))]
    in_words, in_pieces = [], []
    for a, b in batches:
        words, pieces, begins, word, firsts = word_table(arrow[a:b])
        pair = np.unique(word * np.int64(len(y)) + np.repeat(np.arange(a, b), np.diff(firsts)))
        word, text = pair // len(y), pair % len(y)
        count = np.diff(np.concatenate([begins, [len(pieces)]]))[word]
        in_words.append(np.unique(words[word] * len(y) + text))
        in_pieces.append(np.unique(gather_runs(pieces, begins[word], count)[0] * len(y) + np.repeat(text, count)))
    network.words, network.pieces = evidence(np.concatenate(in_words), y), evidence(np.concatenate(in_pieces), y)
    parts = [network.inputs(arrow[a:b]) for a, b in batches]
    before = np.cumsum([0, *(len(p[0]) for p in parts)])
    inputs, number = distinct_rows(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] + b for p, b in zip(parts, before)]))
    windows, which, begins = cut_windows(number, joined_firsts([p[2] for p in parts]))
    text, which = np.divmod(np.unique(np.repeat(np.arange(len(y)), np.diff(begins)) * len(windows) + which), len(windows))
    table = with_filler(inputs)

    rng = np.random.default_rng(3)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = network.weights = {
        "into": draw(2, INPUTS, 3 * HIDDEN), "back": draw(2, HIDDEN, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "heed": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "base": np.zeros(1, np.float32),
    }
    score = table[:, :3].sum(1)[windows].sum(1)  # the first windows to learn from are those with the most evidence
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for turn in range(ROUNDS):
        if turn:
            score = network.window_scores(table, windows)
        worst = which[np.lexsort((score[which], text))[np.searchsorted(text, np.arange(len(y)), "right") - 1]]
        for _ in range(STEPS):
            step += 1
            rate = RATE * (1 - step / (ROUNDS * STEPS + 1))
            some = rng.integers(0, len(y), BATCH)
            for k, slope in network.slopes(table[windows[worst[some]]], y[some]).items():
                first, second = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope**2
                w[k] = (w[k] - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def toxicity(spark: SparkSession, text: Column, network: Network) -> Column:
    """Score of each whole text, from 0 to 1 (toxic)."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        texts = whole(texts)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(texts[a:b]) for a, b in chunks(byte_sizes(texts)))]))

    return of(text)
