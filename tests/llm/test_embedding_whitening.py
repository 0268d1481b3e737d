"""Whitening against plain NumPy over small tables with odd rows."""

import numpy as np
import pytest

from dealerlake.llm import embedding_whitening as W

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def whole_numbers(vectors):
    return np.floor(1024 * np.asarray(vectors, np.float32).astype(float)) + 100_000


def test_equals_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 4 + 3).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    found = W.whiten(table(spark, vectors + odd + vectors[:40]).repartition(7), most=8).toPandas()
    x = whole_numbers(vectors + vectors[:40])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 340 * 8 and set(found.n) == {340}
    ids = list(range(300)) + list(range(306, 346))
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-6)
    assert np.allclose(np.abs((wide * expected).mean(axis=0)), 1)  # one sign for each component
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:8] / values.sum())
    assert found.identity_error.max() < 1e-9
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    exact = {i: sum((340 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in zip(ids, whole)}
    assert {i: int(d) for i, d in zip(found.vec_id, found.deviation)} == exact


def test_huge_entries_stay_exact(spark):
    vectors = [[1e9, 0.0], [-1e9, 1.0], [5e8, 3.0], [2.0, 2.0]]
    found = W.whiten(table(spark, vectors)).toPandas()
    x = [[int(v) for v in row] for row in whole_numbers(vectors)]
    sums = [sum(c) for c in zip(*x)]
    assert {int(d) for d in found.deviation} == {sum((4 * v - s) ** 2 for v, s in zip(row, sums)) for row in x}


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, vectors):
    found = W.whiten(table(spark, vectors))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def test_constant_dimensions_are_no_components(spark):
    found = W.whiten(table(spark, [[1.0, 0.5, 7.0], [2.0, 0.25, 7.0], [4.0, 2.0, 7.0], [4.0, -1.0, 7.0]])).toPandas()
    assert set(found.component) == {1, 2} and found.identity_error.max() < 1e-9
