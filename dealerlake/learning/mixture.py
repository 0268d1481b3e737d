"""Variational Gaussian mixture: a Dirichlet posterior over shares, a Gaussian-Wishart one over each component.

Components that the rows don't need lose their rows and fade to their prior, so ``k`` is only an
upper bound. Each step is one pass over the rows on the executors: a task adds up the counts, sums and
products of its rows under the current posterior, and only these sums are gathered, whose size depends
on components and columns alone. Unknown values count as 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.learning.clustering import kmeans, known


@dataclass
class Statistics:
    """Per component: (fractional) rows, mean, and mean product of deviations from that mean."""

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


@dataclass
class Posterior:
    """Dirichlet weights; then per component the weight and place of the mean, and the inverse scale and degrees of freedom of the precision."""

    shares: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    inverse: np.ndarray
    freedom: np.ndarray


def digamma(x: float) -> float:
    """Slope of the logarithm of the gamma function, for x > 0."""
    shift = 0.0
    while x < 6:
        shift, x = shift - 1 / x, x + 1
    y = 1 / (x * x)
    return shift + math.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132))))


def updated(found: Statistics, prior_inverse: np.ndarray) -> Posterior:
    """Posterior given the rows of each component; the prior has mean 0 and one row's weight, spread over all shares."""
    k, d = found.mean.shape
    weight = 1 + found.n
    pull = (found.n / weight)[:, None, None] * np.einsum("ki,kj->kij", found.mean, found.mean)
    return Posterior(
        1 / k + found.n, weight, (found.n / weight)[:, None] * found.mean,
        prior_inverse + found.n[:, None, None] * found.spread + pull, d + found.n)


def scoring(posterior: Posterior) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Constant, centre and factor of each component: a row's expected log density is constant - |(row - centre) @ factor|**2 / 2."""
    k, d = posterior.mean.shape
    factor = np.linalg.cholesky(posterior.freedom[:, None, None] * np.linalg.inv(posterior.inverse))
    log_size = np.array([sum(digamma((v - i) / 2) for i in range(d)) for v in posterior.freedom])
    log_size += d * math.log(2) - np.linalg.slogdet(posterior.inverse)[1]
    log_share = np.array([digamma(a) for a in posterior.shares]) - digamma(posterior.shares.sum())
    return log_share + (log_size - d / posterior.weight) / 2, posterior.mean, factor


def _statistics(rows: DataFrame, constant: np.ndarray, centre: np.ndarray, factor: np.ndarray) -> Statistics:
    """Sums over all rows, each shared out among the components by its densities."""
    k, d = centre.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, 1 + d + d * d))
        for batch in batches:
            x = batch.to_numpy(float)
            score = np.stack([c - (((x - m) @ f) ** 2).sum(1) / 2 for c, m, f in zip(constant, centre, factor)], 1)
            part = np.exp(score - score.max(1, keepdims=True))
            part /= part.sum(1, keepdims=True)
            products = (x[:, :, None] * x[:, None, :]).reshape(len(x), d * d)
            total += part.T @ np.concatenate([np.ones((len(x), 1)), x, products], 1)
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = np.zeros(k * (1 + d + d * d))
    for r in rows.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[r["place"]] = r["value"]
    sums = sums.reshape(k, -1)
    n = sums[:, 0]
    means = sums[:, 1:] / np.maximum(n, 1e-12)[:, None]
    mean = means[:, :d]
    return Statistics(n, mean, means[:, d:].reshape(k, d, d) - np.einsum("ki,kj->kij", mean, mean))


@dataclass
class VariationalMixture:
    """A fitted mixture over ``cols``, each taken less its ``shift`` and divided by its ``scale``."""

    cols: list[str]
    shift: np.ndarray
    scale: np.ndarray
    posterior: Posterior

    def scaled(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[((known(c) - float(m)) / float(s)).alias(f"x{i}") for i, (c, m, s) in enumerate(zip(self.cols, self.shift, self.scale))])

    def shares(self) -> np.ndarray:
        """Expected share of the rows for each component."""
        return self.posterior.shares / self.posterior.shares.sum()

    def assign(self, rows: DataFrame, out: str = "component") -> DataFrame:
        """``rows`` with the number of each row's most probable component; the smallest of equal ones."""
        x = [(known(c) - float(m)) / float(s) for c, m, s in zip(self.cols, self.shift, self.scale)]
        scores = []
        for constant, centre, factor in zip(*scoring(self.posterior)):
            gaps = [value - float(c) for value, c in zip(x, centre)]
            along = [sum(gap * float(f) for gap, f in zip(gaps, column) if f) for column in factor.T]
            scores.append(F.lit(float(constant)) - sum(a * a for a in along) / 2)
        scored = rows.withColumn("_scores", F.array(*scores))
        return scored.withColumn(out, (F.array_position("_scores", F.array_max("_scores")) - 1).cast("int")).drop("_scores")


def fit(rows: DataFrame, cols: Sequence[str], k: int = 10, seed: int = 42, max_iter: int = 100, tol: float = 1e-3) -> VariationalMixture:
    """Fit a mixture of at most ``k`` components, starting from k-means clusters.

    Ends when a step moves less than ``tol`` of all rows between components, or after ``max_iter`` steps.
    """
    cols = list(cols)
    seen = rows.agg(*[F.avg(known(c)).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(known(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    if seen["m0"] is None:
        raise ValueError("no rows to fit a mixture to")
    shift = np.array([seen[f"m{i}"] for i in range(len(cols))])
    scale = np.array([seen[f"s{i}"] or 1.0 for i in range(len(cols))])
    model = VariationalMixture(cols, shift, scale, None)
    x = model.scaled(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        d = len(cols)
        k = min(k, x.distinct().limit(k).count())
        centres = np.array(kmeans(x, x.columns, k, seed).clusterCenters()) if k > 1 else np.zeros((1, d))
        whole = _statistics(x, np.zeros(1), np.zeros((1, d)), np.zeros((1, d, d)))
        prior_inverse = whole.spread[0] + 1e-6 * np.eye(d)
        # So steep a density gives each row to its nearest centre alone.
        found = _statistics(x, np.zeros(len(centres)), centres, np.tile(1e4 * np.eye(d), (len(centres), 1, 1)))
        for _ in range(max_iter):
            model.posterior = updated(found, prior_inverse)
            before, found = found, _statistics(x, *scoring(model.posterior))
            if np.abs(found.n - before.n).sum() / 2 < tol * found.n.sum():
                break
        model.posterior = updated(found, prior_inverse)
    finally:
        x.unpersist()
    return model
