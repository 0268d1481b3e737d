"""Clustering on MLlib: car categories, customer segments, silhouettes,
mean shift and a landmark spectral embedding.

Functions run by ``mapInPandas`` define their numeric helpers inside
themselves so executors need only NumPy and pandas, not this package.

Every pass over the rows runs on executors: MLlib estimators, Column
expressions, or ``mapInPandas`` over Arrow batches with a small broadcast
matrix (centres, a bounded sample, landmarks). Only model parameters and
per-cluster summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.plans.reports import mean


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """All rows with their features as one vector, in which an unknown value is 0."""
    return df.withColumn(out, array_to_vector(F.array(*map(known, cols))))


def known(col: str) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(0.0))


def kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, max_iter: int = 300):
    """Fit k-means run to convergence (each centre the mean of its rows)."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster").fit(assemble(df, cols))
    return model


def inertia(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]]) -> float:
    """Sum over rows of the squared distance to the nearest centre, computed on executors."""
    c = [[float(v) for v in row] for row in centers]
    dists = [
        sum((known(col) - F.lit(center[i])) ** 2 for i, col in enumerate(cols)) for center in c
    ]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return float(df.agg(F.sum(nearest)).first()[0] or 0.0)


def kmeans_elbow(cars: DataFrame, cols: Sequence[str], ks: Sequence[int] = (3, 4, 5, 6), seed: int = 42) -> DataFrame:
    """(k, inertia) for each k, to choose the number of categories."""
    rows = []
    for k in ks:
        model = kmeans(cars, cols, k, seed)
        rows.append((int(k), inertia(cars, cols, model.clusterCenters())))
    return cars.sparkSession.createDataFrame(rows, "k int, inertia double")


def cluster_cars(cars: DataFrame, cols: Sequence[str], k: int = 6, seed: int = 42, price: str = "f_price") -> DataFrame:
    """k-means categories of cars, renumbered by the clusters' mean price (0 cheapest)."""
    model = kmeans(cars, cols, k, seed)
    assigned = model.transform(assemble(cars, cols)).drop("features")
    order = assigned.groupBy("cluster").agg(F.avg(price).alias("_p"))
    ranked = {int(r["cluster"]): i for i, r in enumerate(sorted(order.collect(), key=lambda r: (r["_p"], r["cluster"])))}
    mapping = F.create_map(*[x for kv in ranked.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return assigned.withColumn("category_id", mapping[F.col("cluster")].cast("int")).drop("cluster")


def category_profile(cars: DataFrame) -> DataFrame:
    """Per category: mean power and price, and car counts per length."""
    lengths = [("short", "n_short"), ("medium", "n_medium"), ("long", "n_long"), ("very_long", "n_very_long")]
    return cars.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        mean("power").alias("avg_power"), mean("price").alias("avg_price"),
        *[F.count_if(F.coalesce(F.col("length") == v, F.lit(False))).alias(n) for v, n in lengths],
    )


# Naming rules, applied in order: (name, profile column, descending, rank).
NAMING_RULES = [
    ("economic", "avg_power", False, 2),
    ("sport", "avg_power", True, 2),
    ("luxury", "avg_price", True, 1),
    ("standard", "avg_price", False, 1),
    ("family", "n_very_long", True, 1),
    ("city", "n_short", True, 1),
]


def name_categories(profile: DataFrame) -> DataFrame:
    """Name categories from their profiles (one row per category: a bounded summary).

    Each rule ranks the categories (ties to the lower id) and names the first
    still-unnamed category at or after its rank, wrapping round.
    """
    rows = [r.asDict() for r in profile.collect()]
    names: dict[int, str] = {}
    for name, col, desc, rank in NAMING_RULES:
        if len(names) == len(rows):
            break
        ordered = sorted(rows, key=lambda r: ((-(r[col] or 0.0)) if desc else (r[col] or 0.0), r["category_id"]))
        n = len(ordered)
        for step in range(n):
            cand = ordered[(rank - 1 + step) % n]["category_id"]
            if cand not in names:
                names[cand] = name
                break
    data = [(int(cid), names.get(cid)) for cid in sorted(r["category_id"] for r in rows)]
    return profile.sparkSession.createDataFrame(data, "category_id int, name string")


def cluster_customers(df: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 42) -> DataFrame:
    model = kmeans(df, cols, k, seed)
    return model.transform(assemble(df, cols)).drop("features").withColumnRenamed("cluster", "segment")


def _distances(x: np.ndarray, pts: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``x`` and ``pts`` (len(x) x len(pts))."""
    sq = (x * x).sum(axis=1)[:, None] + (pts * pts).sum(axis=1)[None, :] - 2.0 * x @ pts.T
    return np.sqrt(np.maximum(sq, 0.0))


def _chunks(x: np.ndarray, size: int = 512) -> Iterator[tuple[int, np.ndarray]]:
    for i in range(0, len(x), size):
        yield i, x[i:i + size]


def silhouette(df: DataFrame, cols: Sequence[str], label: str, sample_per_cluster: int = 5000, seed: int = 42) -> DataFrame:
    """Mean Euclidean silhouette.

    A row's mean distance to a cluster is taken over all of that cluster's
    rows, or over a seeded sample of ``sample_per_cluster`` of them when the
    cluster is larger (the error of the mean shrinks as 1/sqrt of the sample).
    The sample is broadcast and rows are scored in Arrow batches, a few rows at
    a time so that their distances stay in the processor's cache; no pairs are
    materialised as rows.
    """
    spark = df.sparkSession
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    fractions = {k: min(1.0, sample_per_cluster / n) for k, n in counts.items()}
    sample = df.sampleBy(label, fractions, seed).select(label, *cols).toPandas()
    keys = sorted(counts)
    ref = [sample[sample[label] == k][list(cols)].to_numpy(dtype=float) for k in keys]
    exact = np.array([fractions[k] >= 1.0 for k in keys])
    sizes = np.array([counts[k] for k in keys], dtype=float)
    bc = spark.sparkContext.broadcast((keys, ref, exact, sizes))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def summed_distances(x, pts, size=32):
            """For each row of ``x``, the sum of its distances to ``pts``."""
            middle = pts.mean(axis=0)  # distances from numbers near 0 are more exact
            x, pts = x - middle, pts - middle
            left = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
            right = np.vstack([-2.0 * pts.T, np.ones(len(pts)), (pts * pts).sum(axis=1)])
            block, sums = np.empty((size, len(pts))), np.empty(len(x))
            for i in range(0, len(x), size):
                d = np.matmul(left[i:i + size], right, out=block[:len(x) - i])
                sums[i:i + size] = np.sqrt(np.maximum(d, 0.0, out=d), out=d).sum(axis=1)
            return sums

        keys_, ref_, exact_, sizes_ = bc.value
        pos = {k: i for i, k in enumerate(keys_)}
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            own = np.array([pos[int(v)] for v in pdf[label].to_numpy()], dtype=int)
            means = np.full((len(x), len(keys_)), np.inf)
            for j, pts in enumerate(ref_):
                if len(pts) == 0:
                    continue
                means[:, j] = summed_distances(x, pts) / (sizes_[j] if exact_[j] else len(pts))
            rows = np.arange(len(x))
            n_own = sizes_[own]
            a = means[rows, own] * n_own / np.maximum(n_own - 1, 1)
            other = means.copy()
            other[rows, own] = np.inf
            b = other.min(axis=1) if len(keys_) > 1 else np.zeros(len(x))
            denom = np.maximum(a, b)
            s = np.where((n_own > 1) & (denom > 0) & np.isfinite(b), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
            yield pd.DataFrame({"s": s})

    scored = df.select(label, *cols).mapInPandas(score, "s double")
    return scored.agg(F.avg("s").alias("silhouette"))


def estimate_bandwidth(df: DataFrame, cols: Sequence[str], quantile: float = 0.3, sample: int = 1000, seed: int = 42) -> float:
    """Mean distance from sampled rows to their ``quantile`` nearest neighbour among the sample."""
    n = df.count()
    frac = min(1.0, sample / max(n, 1))
    x = df.sample(False, frac, seed).select(*cols).toPandas().to_numpy(dtype=float)
    if len(x) < 2:
        return 1.0
    d = _distances(x, x)
    kth = max(1, int(len(x) * quantile))
    return float(np.sort(d, axis=1)[:, kth].mean()) or 1.0


def mean_shift(df: DataFrame, cols: Sequence[str], bandwidth: float | None = None, max_iter: int = 300, tol: float = 1e-7) -> tuple[DataFrame, np.ndarray, float]:
    """Flat-kernel mean shift with binned seeds; returns (rows with mode id, modes, bandwidth).

    Seeds are one row of each occupied cell of a grid of side ``bandwidth`` (a groupBy).
    Every iteration moves each seed to the mean of the rows within one
    bandwidth: rows are matched to the broadcast seeds in Arrow batches and
    the sums are added up by a groupBy. Modes closer than a bandwidth merge.
    """
    spark = df.sparkSession
    h = bandwidth or estimate_bandwidth(df, cols)
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    cells = df.groupBy(*[F.floor(F.col(c) / h).alias(f"_cell_{c}") for c in cols]).agg(F.min_by(row, row).alias("_seed"))
    seeds = np.array([[r["_seed"][c] for c in cols] for r in cells.collect()], dtype=float)
    data = df.select(*cols)
    for _ in range(max_iter):
        bc = spark.sparkContext.broadcast(seeds)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def _distances(x, pts):
                sq = (x * x).sum(axis=1)[:, None] + (pts * pts).sum(axis=1)[None, :] - 2.0 * x @ pts.T
                return np.sqrt(np.maximum(sq, 0.0))

            def _chunks(x, size=512):
                for i in range(0, len(x), size):
                    yield i, x[i:i + size]

            s = bc.value
            for pdf in batches:
                x = pdf.to_numpy(dtype=float)
                n = np.zeros(len(s))
                tot = np.zeros_like(s)
                for _, block in _chunks(x):
                    inside = (_distances(block, s) <= h).astype(float)
                    n += inside.sum(axis=0)
                    tot += inside.T @ block
                hit = np.nonzero(n)[0]
                out = pd.DataFrame(tot[hit], columns=list(cols))
                out.insert(0, "n", n[hit].astype("int64"))
                out.insert(0, "seed", hit.astype("int32"))
                yield out

        schema = "seed int, n long, " + ", ".join(f"`{c}` double" for c in cols)
        agg = data.mapInPandas(sums, schema).groupBy("seed").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in cols])
        moved = np.full_like(seeds, np.nan)
        for r in agg.collect():
            moved[r["seed"]] = np.array([r[c] for c in cols]) / r["n"]
        bc.unpersist()
        alive = ~np.isnan(moved).any(axis=1)  # a seed with no row within the bandwidth is dropped
        shift = float(np.abs(moved[alive] - seeds[alive]).max()) if alive.any() else 0.0
        seeds = moved[alive]
        if shift <= tol:
            break
    modes: list[np.ndarray] = []
    for s in seeds:
        if all(np.sqrt(((s - m) ** 2).sum()) >= h for m in modes):
            modes.append(s)
    modes_arr = np.array(modes)
    bcm = spark.sparkContext.broadcast(modes_arr)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def _distances(x, pts):
            sq = (x * x).sum(axis=1)[:, None] + (pts * pts).sum(axis=1)[None, :] - 2.0 * x @ pts.T
            return np.sqrt(np.maximum(sq, 0.0))

        def _chunks(x, size=512):
            for i in range(0, len(x), size):
                yield i, x[i:i + size]

        m = bcm.value
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            out = pdf.copy()
            parts = [_distances(block, m).argmin(axis=1) for _, block in _chunks(x)]
            out["mode"] = (np.concatenate(parts) if parts else np.zeros(0)).astype("int32")
            yield out

    schema = df.schema.simpleString()[len("struct<"):-1] + ", mode int"
    return df.mapInPandas(nearest, schema), modes_arr, h


def spectral_embedding(df: DataFrame, cols: Sequence[str], landmarks: int = 300, dims: int = 13, gamma: float | None = None, seed: int = 42) -> DataFrame:
    """Nyström approximation of an RBF spectral embedding (Fowlkes et al. 2004).

    A seeded sample of ``landmarks`` rows defines the affinity basis; each row's
    affinities to the landmarks are degree-normalised and projected on the top
    eigenvectors of the landmark affinity matrix. The n x n matrix is never formed.
    """
    spark = df.sparkSession
    n = df.count()
    frac = min(1.0, 2.0 * landmarks / max(n, 1))
    lm = df.sample(False, frac, seed).select(*cols).limit(landmarks).toPandas().to_numpy(dtype=float)
    if gamma is None:
        gamma = 1.0 / len(cols)
    w = np.exp(-gamma * _distances(lm, lm) ** 2)
    deg = w.sum(axis=1)
    wn = w / np.sqrt(np.outer(deg, deg))
    vals, vecs = np.linalg.eigh(wn)
    top = np.argsort(vals)[::-1][:dims]
    proj = vecs[:, top] / np.where(np.abs(vals[top]) > 1e-12, vals[top], 1.0)
    bc = spark.sparkContext.broadcast((lm, deg, proj, gamma))

    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def _distances(x, pts):
            sq = (x * x).sum(axis=1)[:, None] + (pts * pts).sum(axis=1)[None, :] - 2.0 * x @ pts.T
            return np.sqrt(np.maximum(sq, 0.0))

        lm_, deg_, proj_, g = bc.value
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            c = np.exp(-g * _distances(x, lm_) ** 2)
            dx = c.sum(axis=1, keepdims=True) + 1e-12
            e = (c / np.sqrt(dx * deg_[None, :])) @ proj_
            e = e / (np.linalg.norm(e, axis=1, keepdims=True) + 1e-12)
            out = pdf.copy()
            for i in range(e.shape[1]):
                out[f"e{i}"] = e[:, i]
            yield out

    schema = df.schema.simpleString()[len("struct<"):-1] + ", " + ", ".join(f"e{i} double" for i in range(min(dims, len(top))))
    return df.mapInPandas(embed, schema)


def centers_as_array(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def vector_column_to_doubles(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    arr = vector_to_array(F.col(col))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])
