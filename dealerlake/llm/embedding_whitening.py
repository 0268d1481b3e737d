"""Whitens embeddings with a covariance that is put together from variances alone.

For any two dimensions a and b, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. So each task only
adds up squares: of every dimension and of the sum of every pair of dimensions. Entries are whole
numbers, ``x = floor(SCALE * c) + OFFSET``, and are centred on their dimension's mean, rounded to a
whole number, before they are squared. All sums are therefore exact, whatever the partitioning;
what the rounding leaves over is taken off at the end, exactly too.

A matrix of one number for every pair of dimensions goes to the driver, however many rows there are.

* A vector is used if it isn't null, has no null, NaN, infinite or huge (``LARGEST``) entry, and is as
  long as most of the vectors that qualify (of equally frequent lengths, the longest). Other rows are
  left out.
* Repeated rows count as often as they stand there. Null and repeated ids are kept.
* Directions without variance can't be scaled to variance one and are no components. A table with no
  usable row, with one, or with equal vectors only has none, and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
#: Entries from this size on can't be made whole numbers exactly.
LARGEST = 2.0**53 / SCALE
#: Rows handled at a time.
ROWS = 4096
#: Eigenvalues below this share of the largest one count as zero.
LEAST_SHARE = 1e-12
SUMS = "length int, a int, b int, total decimal(38,0)"


def _usable(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors of a batch, for each length and block of rows."""
    ends = np.cumsum(np.nan_to_num(pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.float64))).astype(np.int64)
    lengths = np.diff(ends, prepend=0)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < LARGEST))])
    good = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    for length in np.unique(lengths[good]).tolist():
        rows = np.flatnonzero(good & (lengths == length))
        for part in np.split(rows, range(ROWS, len(rows), ROWS)):
            yield part, np.floor(SCALE * entries[(ends[part] - length)[:, None] + np.arange(length)]).astype(np.int64) + OFFSET


def _centred(x: np.ndarray, middle: np.ndarray, factor: int = 1) -> np.ndarray:
    """``factor * x - middle``, in 64 bits if a row's or a block's sum of squared pairs fits there, else in Python integers."""
    most = max(abs(int(x.max())), abs(int(x.min()))) * factor + max(abs(int(v)) for v in middle)
    if most < 2**62:
        y = x * factor - middle.astype(np.int64)
        if int(np.abs(y).max()) ** 2 * 4 * max(y.shape) < 2**63:
            return y
    return x.astype(object) * factor - middle


def _added(vectors: DataFrame, sums: Callable[[np.ndarray], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """``sums`` of every block of vectors (numbers a and b, and a total), added up over all rows by length."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            for _, x in _usable(batch.column(0)):
                for a, b, total in sums(x):
                    key = x.shape[1], a, b
                    totals[key] = totals.get(key, 0) + total
        rows = [{"length": n, "a": a, "b": b, "total": t} for (n, a, b), t in totals.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("length", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("total", pa.decimal128(38, 0))]))

    return vectors.mapInArrow(of, SUMS).groupBy("length", "a", "b").agg(F.sum("total").alias("total"))


def _column_sums(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The number of rows (as dimension -1) and every dimension's sum."""
    x = _centred(x, np.zeros(x.shape[1], object))
    yield -1, -1, len(x)
    for a, total in enumerate(x.sum(axis=0).tolist()):
        yield a, a, int(total)


def _square_sums(middle: np.ndarray) -> Callable[[np.ndarray], Iterator[tuple[int, int, int]]]:
    """Sums of the squares of every centred dimension (a = b) and of every pair's sum (a < b)."""

    def of(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
        if x.shape[1] != len(middle):
            return
        y = np.asfortranarray(_centred(x, middle))
        for a in range(y.shape[1]):
            yield a, a, int((y[:, a] ** 2).sum())
            both = y[:, a + 1 :] + y[:, a, None]
            for b, total in enumerate((both * both).sum(axis=0).tolist(), a + 1):
                yield a, b, int(total)

    return of


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``n`` fitted rows, their ``sums``, the components' ``axes`` and variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows. The mean's whole part is taken off first, so no digits are lost to it."""
        middle = self.sums // self.n
        rest = np.array([float(Fraction(int(s) - int(m) * self.n, self.n)) for s, m in zip(self.sums, middle)])
        return ((_centred(x, middle).astype(np.float64) - rest) @ self.axes.T) / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sums over all dimensions of (n * x - S) squared; None beyond 38 digits."""
        y = _centred(x, self.sums, self.n)
        return [int(v) if v < 10**38 else None for v in (y * y).sum(axis=1).tolist()]


def covariance(n: int, sums: np.ndarray, middle: np.ndarray, squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix (divisor n), each entry rounded once, from exact sums of squares around ``middle``."""
    left = [int(s) - n * int(m) for s, m in zip(sums, middle)]

    def spread(a: int, b: int) -> int:
        """n * n times the variance of dimension a, or of the sum of a and b."""
        return n * squares[a, b] - (left[a] if a == b else left[a] + left[b]) ** 2

    d = len(left)
    own = [spread(a, a) for a in range(d)]
    out = np.empty((d, d))
    for a in range(d):
        out[a, a] = own[a] / n**2
        for b in range(a + 1, d):
            out[a, b] = out[b, a] = (spread(a, b) - own[a] - own[b]) / (2 * n**2)
    return out


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """The first ``most`` components of the one column of ``vectors``; None if no usable row varies."""
    found: dict[int, dict[int, int]] = {}
    for r in _added(vectors, _column_sums).collect():
        found.setdefault(r.length, {})[r.a] = int(r.total)
    if not found:
        return None
    length = max(found, key=lambda size: (found[size][-1], size))
    n, sums = found[length][-1], np.array([found[length][a] for a in range(length)], object)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums.tolist()], object)
    squares = {(r.a, r.b): int(r.total) for r in _added(vectors, _square_sums(middle)).collect()}
    matrix = covariance(n, sums, middle, squares)
    variances, axes = np.linalg.eigh(matrix)
    first = [k for k in range(length - 1, -1, -1) if variances[k] > LEAST_SHARE * variances[-1]][:most]
    if not first or variances[-1] <= 0:
        return None
    axes = axes[:, first].T
    axes *= np.sign(axes[np.arange(len(first)), np.abs(axes).argmax(axis=1)])[:, None]
    return Whitening(n, sums, axes, variances[first], variances[first] / np.trace(matrix))


def identity_error(vectors: DataFrame, white: Whitening) -> float:
    """Largest entry, by size, of the whitened rows' covariance minus the identity, measured over all rows."""
    k, length = len(white.axes), len(white.sums)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            for _, x in _usable(batch.column(0)):
                if x.shape[1] == length:
                    z = np.column_stack([np.ones(len(x)), white.project(x)])
                    total += z.T @ z
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(total.size), pa.int32()), "total": total.reshape(-1)})

    rows = vectors.mapInArrow(of, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1) ** 2)
    total[[r["at"] for r in rows]] = [r["total"] for r in rows]
    total = total.reshape(k + 1, k + 1) / white.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 8) -> DataFrame:
    """Every usable row's place on each of the first ``most`` components, which have no correlation and variance one.

    Returns ``key``, ``component`` (from 1), ``n`` (rows fitted), ``deviation`` (exact squared distance
    from the mean, times n squared), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the result's covariance is from the identity, the same in every row).
    """
    rows = rows.select(F.col(key), F.col(vector))
    vectors = rows.select(vector)
    white = fit(vectors, most)
    kept = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kept}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if white is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, length, k = identity_error(vectors, white), len(white.sums), len(white.axes)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _usable(batch.column(1)):
                if x.shape[1] != length:
                    continue
                size = len(at) * k
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(at, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(size, white.n)), pa.array(white.deviation(x), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(at)), k))),
                    pa.array(white.project(x).reshape(-1)), pa.array(np.tile(white.explained, len(at))), pa.array(np.full(size, error)),
                ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(of, schema)
