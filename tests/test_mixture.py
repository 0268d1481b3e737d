"""The variational mixture against the same updates in plain NumPy, and its fading components."""

import numpy as np
import pytest

from dealerlake.learning import mixture


def made_up(seed=3):
    """Three clouds of very different shape, some rows repeated."""
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal((0, 0), (1, 1), (300, 2)), rng.normal((40, 5), (6, 0.2), (200, 2)), rng.normal((10, -30), (0.5, 3), (100, 2))])
    return np.concatenate([x, x[:50]])


def plain_step(x, post, prior):
    """One expectation and one update, row by row and component by component."""
    d, k = x.shape[1], len(post.freedom)
    gamma_slope = lambda v: -0.5772156649015329 + sum(1 / (n + 1) - 1 / (n + v) for n in range(200_000)) + (v - 1) / 200_000
    logs = np.empty((len(x), k))
    for j in range(k):
        scale = np.linalg.inv(post.inverse[j])
        log_size = sum(gamma_slope((post.freedom[j] - i) / 2) for i in range(d)) + d * np.log(2) + np.log(np.linalg.det(scale))
        gap = x - post.mean[j]
        logs[:, j] = gamma_slope(post.shares[j]) - gamma_slope(post.shares.sum()) + log_size / 2 - (d / post.weight[j] + post.freedom[j] * np.array([g @ scale @ g for g in gap])) / 2
    part = np.exp(logs - logs.max(1, keepdims=True))
    part /= part.sum(1, keepdims=True)
    inverse, mean = [], []
    for j in range(k):
        n = part[:, j].sum()
        centre = part[:, j] @ x / max(n, 1e-12)
        gap = x - centre
        inverse.append(prior + (part[:, j, None] * gap).T @ gap + n / (1 + n) * np.outer(centre, centre))
        mean.append(n * centre / (1 + n))
    return logs, part.sum(0), np.array(mean), np.array(inverse)


def test_a_settled_fit_is_a_fixed_point_of_the_plain_updates(spark):
    x = made_up()
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id int, a double, b double")
    model = mixture.fit(rows, ["a", "b"], k=6, max_iter=200, tol=1e-7)
    scaled = (x - x.mean(0)) / x.std(0)
    prior = np.cov(scaled.T, bias=True) + 1e-6 * np.eye(2)
    logs, n, mean, inverse = plain_step(scaled, model.posterior, prior)
    assert np.allclose(model.posterior.shares, 1 / 6 + n, atol=0.01)
    assert np.allclose(model.posterior.mean, mean, atol=0.01) and np.allclose(model.posterior.inverse, inverse, atol=0.05)
    found = [r.component for r in model.assign(rows).orderBy("id").collect()]
    assert found == logs.argmax(1).tolist()
    # Only the three clouds keep rows; each lies in one component.
    assert (model.shares() > 0.02).sum() == 3
    assert [len(set(found[a:b])) for a, b in ((0, 300), (300, 500), (500, 600))] == [1, 1, 1]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, 1.0), (2.0, 1.0), (2.0, 1.0), (None, None)], "a double, b double")
    assert model_components(rows) <= 10
    assert model_components(spark.createDataFrame([(5.0, 5.0)], "a double, b double")) == 1
    with pytest.raises(ValueError):
        mixture.fit(rows.limit(0), ["a", "b"])


def model_components(rows):
    assigned = mixture.fit(rows, ["a", "b"]).assign(rows)
    assert assigned.where("component is null").count() == 0
    return assigned.select("component").distinct().count()
