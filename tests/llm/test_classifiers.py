"""Quality and toxicity classifiers: probabilities by brute force, slopes by differences, and held-out accuracy."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dealerlake.llm import labelled, line_quality, toxicity

WORDS = "the of river stone walk under bright morning sing table house green letter".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def made_up(n, seed):
    """Invented texts: junk ones have shouted, signed or repeated words; rude ones have a made-up insult."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lines = [sentence(rng, rng.randint(4, 25)) for _ in range(rng.randint(1, 12))]
        if junk := i % 4 == 0:
            lines = [rng.choice([line.upper().replace(" ", "!! "), line.replace(" ", "$$$ ")]) for line in lines]
        if rude := i % 5 == 0:
            k = rng.randrange(len(lines))
            lines[k] = f"you {rng.choice(['zorgle', 'flumpet'])}{rng.choice(['', 's', 'ing'])} {lines[k]}"
        rows.append((i, "\n".join(lines), int(not junk), int(rude)))
    return rows


def test_marginals_equal_all_label_sequences():
    field = line_quality.LineField(np.random.default_rng(1).normal(0, 0.5, line_quality.FEATURES), np.array([[0.4, -0.3], [-0.6, 0.2]]), 0.5)
    features, _, firsts = line_quality.line_features(pa.array(["A b\nC!!\n\nd $$ e\nf", "one", "", "x\ny"]))
    good, pairs = field.marginals(features, firsts)
    want, want_pairs = [], np.zeros((2, 2))
    for a, b in zip(firsts, firsts[1:]):
        scores = features[a:b] @ field.weights
        paths = list(itertools.product([0, 1], repeat=b - a))
        p = np.exp([sum(s * y for s, y in zip(scores, path)) + sum(field.follow[i, j] for i, j in zip(path, path[1:])) for path in paths])
        p /= p.sum()
        want += [sum(q for q, path in zip(p, paths) if path[k]) for k in range(b - a)]
        for q, path in zip(p, paths):
            for i, j in zip(path, path[1:]):
                want_pairs[i, j] += q
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs)


def test_network_slopes_equal_differences():
    rng, h = np.random.default_rng(0), toxicity.HIDDEN
    shapes = {"into": (2, toxicity.INPUTS, 3 * h), "back": (2, h, 3 * h), "bias": (2, 1, 3 * h), "heed": (2 * h,), "out": (2 * h,), "base": (1,)}
    net = toxicity.Network(None, None, {k: rng.normal(0, 0.5, s) for k, s in shapes.items()}, 0.0)
    x, y = np.abs(rng.normal(0, 1, (5, 7, toxicity.INPUTS))).astype(np.float32), np.array([1, 0, 1, 0, 1])
    loss = lambda: -np.log(np.abs(1 - y - toxicity.sigmoid(net.run(x)))).mean()
    for name, slope in net.slopes(x, y).items():
        at, w = tuple(rng.integers(0, n) for n in shapes[name]), net.weights[name]
        value = w[at]
        w[at] = value + 0.01
        up = loss()
        w[at] = value - 0.01
        down = loss()
        w[at] = value
        assert abs((up - down) / 0.02 - slope[at]) < 1e-3


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(500, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows] + [(900, None, "x"), (901, "", "x"), (902, "\n\n", "x"), (None, "word " * 50_000, "x"), (1, rows[1][1], "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    field = line_quality.fit(*labelled.labelled_texts(docs, labels, "quality"))
    network = toxicity.train(*labelled.labelled_texts(docs, labels, "toxic"))
    out = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held"), line_quality.quality(F.col("text"), field).alias("q"), toxicity.toxicity(spark, F.col("text"), network).alias("t")).collect()
    assert len(out) == docs.count() and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in out)
    truth = {i: (q, t) for i, _, q, t in rows}
    held = [r for r in out if r.held and r.doc_id in truth]
    assert len(held) > 60
    assert np.mean([(r.q >= 0.3) == truth[r.doc_id][0] for r in held]) > 0.97
    assert np.mean([(r.t >= 0.5) == truth[r.doc_id][1] for r in held]) > 0.95


def test_labels_of_one_kind_or_none():
    texts = pa.array(["a b", ""])
    assert line_quality.fit([], []).scores(texts).min() > 0.99
    assert line_quality.fit(["a"], [0]).scores(texts).max() < 0.01
    assert toxicity.train([], []).scores(texts).tolist() == [0, 0]


def test_every_window_is_scored():
    """Each text's score is that of its worst window, cut and scored one by one."""
    rng, h = np.random.default_rng(5), toxicity.HIDDEN
    shapes = {"into": (2, toxicity.INPUTS, 3 * h), "back": (2, h, 3 * h), "bias": (2, 1, 3 * h), "heed": (2 * h,), "out": (2 * h,), "base": (1,)}
    tables = [np.where(rng.random(toxicity.BUCKETS) < 0.3, rng.random(toxicity.BUCKETS), 0).astype(np.float32) for _ in range(2)]
    net = toxicity.Network(*tables, {k: rng.normal(0, 0.7, s).astype(np.float32) for k, s in shapes.items()}, 0.0)
    made = random.Random(6)
    texts = ["", "one", "!?", sentence(made, toxicity.WINDOW), sentence(made, toxicity.WINDOW + 1), "same " * 60] + [sentence(made, made.randint(1, 90)) for _ in range(40)]
    inputs, number, firsts = net.inputs(pa.array(texts))
    want = []
    for a, b in zip(firsts, firsts[1:]):
        x = np.zeros((max(b - a, toxicity.WINDOW), toxicity.INPUTS), np.float32)
        x[: b - a] = inputs[number[a:b]]
        want.append(max(net.run(x[None, k : k + toxicity.WINDOW])[0] for k in range(len(x) - toxicity.WINDOW + 1)))
    assert np.allclose(net.scores(pa.array(texts)), toxicity.sigmoid(np.array(want)), atol=1e-5)
