"""Kernel support vector machines on explicit feature maps, with many settings fitted together.

A problem is one class against the rest, under one feature map, cost and left-out fold, with squared
hinge loss. Every Newton step is one pass over the training rows: each partition adds up the normal
equations of all open problems, the sums of each problem meet in one task that solves them, and only
weights come back to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random features that stand in for the radial kernel.
RADIAL_FEATURES = 100
#: Problems of one pass. Each takes a square matrix as wide as its feature map in every task.
PROBLEMS_AT_ONCE = 400
MAX_STEPS = 30
#: A problem is solved when a step lowers its loss by less than this share.
TOLERANCE = 1e-3

FeatureMap = Callable[[np.ndarray], np.ndarray]


class Problem(NamedTuple):
    map: int
    cost: float
    left_out: int  # fold that is not trained on; -1 for none
    label: int


def feature_map(kernel: str, gamma: float, dims: int, seed: int = 42) -> FeatureMap:
    """Rows of ``dims`` standardised features to rows whose dot products give the kernel, and a constant 1.

    ``rbf``: random Fourier features (Rahimi and Recht 2007), close to the kernel. ``poly``: weighted
    monomials, equal to (gamma x·y)³.
    """
    if kernel == "rbf":
        rng = np.random.default_rng(seed)
        directions = rng.normal(0.0, math.sqrt(2.0 * gamma), (dims, RADIAL_FEATURES))
        shifts = rng.uniform(0.0, 2.0 * math.pi, RADIAL_FEATURES)

        def radial(x: np.ndarray) -> np.ndarray:
            return np.column_stack([np.cos(x @ directions + shifts) * np.sqrt(2.0 / len(shifts)), np.ones(len(x))])

        return radial
    factors = np.array(list(itertools.combinations_with_replacement(range(dims), 3)))
    orders = np.array([len(set(itertools.permutations(f))) for f in factors.tolist()])
    scale = np.sqrt(gamma**3 * orders)

    def cubic(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x[:, factors].prod(axis=2) * scale, np.ones(len(x))])

    return cubic


def _step(rows: DataFrame, features: Sequence[str], maps: Sequence[FeatureMap], at: dict[Problem, np.ndarray]) -> dict[Problem, tuple[float, np.ndarray]]:
    """Loss of each problem's weights, and the weights that solve it for the rows now inside the margin."""
    problems, weights, features = [tuple(p) for p in at], list(at.values()), list(features)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list] = {}
        for batch in batches:
            x = batch[features].to_numpy(float)
            label, fold, weight = (batch[c].to_numpy() for c in ("label_idx", "fold", "weight"))
            mapped = {m: maps[m](x) for m in {p[0] for p in problems}}
            for k, (m, cost, left_out, own) in enumerate(problems):
                z, side = mapped[m], np.where(label == own, 1.0, -1.0)
                slack = 1.0 - side * (z @ weights[k])
                inside = (slack > 0) & (fold != left_out)
                z, pull = z[inside], 2.0 * cost * weight[inside]
                parts = [(z * pull[:, None]).T @ z, (pull * side[inside]) @ z, 0.5 * float(pull @ slack[inside] ** 2)]
                total[k] = [a + b for a, b in zip(total[k], parts)] if k in total else parts
        yield pd.DataFrame([(k, a.tobytes(), b.tobytes(), c) for k, (a, b, c) in total.items()], columns=["problem", "square", "side", "loss"])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        side = sum(np.frombuffer(b) for b in parts["side"])
        square = sum(np.frombuffer(b) for b in parts["square"]).reshape(len(side), -1)
        ridge = np.ones(len(side))
        ridge[-1] = 1e-6  # the constant is free
        solved = np.linalg.solve(square + np.diag(ridge), side)
        return pd.DataFrame({"problem": parts["problem"][:1], "loss": parts["loss"].sum(), "weights": [solved.tobytes()]})

    found = rows.mapInPandas(sums, "problem int, square binary, side binary, loss double")
    found = found.groupBy("problem").applyInPandas(solve, "problem int, loss double, weights binary").collect()
    return {
        Problem(*problems[r.problem]): (r.loss + 0.5 * float(weights[r.problem][:-1] @ weights[r.problem][:-1]), np.frombuffer(r.weights))
        for r in found
    }


def fit(rows: DataFrame, features: Sequence[str], maps: Sequence[FeatureMap], problems: Sequence[Problem]) -> dict[Problem, np.ndarray]:
    """Weights of every problem. ``rows`` (read once a step: cache them) have the features, label_idx, fold and weight."""
    widths = [m(np.zeros((1, len(features)))).shape[1] for m in maps]
    best: dict[Problem, np.ndarray] = {}
    for start in range(0, len(problems), PROBLEMS_AT_ONCE):
        at = {p: np.zeros(widths[p.map]) for p in problems[start : start + PROBLEMS_AT_ONCE]}
        best |= at
        lowest = dict.fromkeys(at, math.inf)
        for _ in range(MAX_STEPS):
            for p, (loss, solved) in _step(rows, features, maps, at).items():
                if loss > lowest[p]:  # too far: try halfway
                    at[p] = (at[p] + best[p]) / 2
                    continue
                done = lowest[p] - loss <= TOLERANCE * loss
                best[p], lowest[p] = at[p], loss
                if done:
                    del at[p]
                else:
                    at[p] = solved
            if not at:
                break
    return best


def held_out_accuracy(rows: DataFrame, features: Sequence[str], maps: Sequence[FeatureMap], weights: dict[Problem, np.ndarray]) -> dict[tuple[int, float], float]:
    """Mean accuracy over the folds of each (map, cost), each fold judged by the model that left it out."""
    settings = sorted({(p.map, p.cost, p.left_out) for p in weights})
    labels = sorted({p.label for p in weights})
    models = [np.stack([weights[Problem(*s, k)] for k in labels]) for s in settings]
    features = list(features)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, label, fold = batch[features].to_numpy(float), batch["label_idx"].to_numpy(), batch["fold"].to_numpy()
            mapped = {m: maps[m](x) for m in {s[0] for s in settings}}
            right = [(mapped[m] @ model.T).argmax(axis=1)[fold == out] == label[fold == out] for (m, _, out), model in zip(settings, models)]
            yield pd.DataFrame({"setting": range(len(settings)), "hits": [int(r.sum()) for r in right], "n": [len(r) for r in right]})

    counts = rows.mapInPandas(hits, "setting int, hits long, n long").groupBy("setting").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
    shares: dict[tuple[int, float], list[float]] = {}
    for r in counts.collect():
        shares.setdefault(settings[r.setting][:2], []).append(r.hits / max(r.n, 1))
    return {s: sum(v) / len(v) for s, v in shares.items()}


def predicted_label(features: Sequence[Column], mapped: FeatureMap, model: np.ndarray, labels: Sequence[str]) -> Column:
    """The label whose machine gives a row the highest score."""
    labels = list(labels)

    @F.pandas_udf("string")
    def best(*columns: pd.Series) -> pd.Series:
        scores = mapped(np.column_stack([c.to_numpy(float) for c in columns])) @ model.T
        return pd.Series([labels[k] for k in scores.argmax(axis=1)])

    return best(*features)
