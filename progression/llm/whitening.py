"""Whitening of vectors: their leading principal components, each scaled to unit variance.

The covariance is never built.  A pass over the vectors multiplies it with a few
directions (centred XᵀXQ, summed in Spark), and a Chebyshev polynomial of such passes
damps the unwanted end of the spectrum.  QR and a Rayleigh-Ritz step then turn the
directions into components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow, sum_matrices
from progression.llm.scratch import Scratch

#: Most covariance products per filter.
DEGREE = 8
#: Components with less than this share of the largest variance are rounding noise.
FLAT = 1e-10
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Mean and components of ``size`` distinct vectors.

    ``sums`` are exact for whole-number entries whose totals stay below 2**53.
    ``directions`` has one unit column per component and ``variances`` falls;
    ``total`` is the variance of all dimensions together.
    """

    size: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the mean's whole part goes first, so that large offsets cost no digits."""
        whole = np.floor(self.sums / self.size)
        return (x - whole) - (self.sums - self.size * whole) / self.size

    def scale(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """True for vectors without a null or non-finite entry; false for null ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices ``part(x)``, ``width`` columns each, over all blocks ``x`` of vectors."""

    def parts(batch: pa.RecordBatch) -> np.ndarray:
        return sum(part(_matrix(batch.column(0).slice(lo, 4096))) for lo in range(0, batch.num_rows, 4096))

    return sum_matrices(rows, width, parts)


def leading_components(
    product: Callable[[np.ndarray], np.ndarray], dims: int, components: int, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of the positive matrix behind ``product``.

    Eigenvalues that are zero but for rounding are left out.  Raises if the residuals
    stop shrinking before they are small.
    """
    width = min(dims, 3 * components)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    best, idle = np.inf, 0
    while True:
        p = product(q)
        value, turn = np.linalg.eigh((q.T @ p + p.T @ q) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        q, p = q @ turn, p @ turn
        top = value[0]
        if top <= 0:
            return np.zeros(0), np.zeros((dims, 0))
        off = np.linalg.norm(p - q * value, axis=0)[:components].max() / top
        best, idle = min(best, off), 0 if off < best else idle + 1
        if off <= dims * _EPS or (idle and off <= 1000 * dims * _EPS):
            good = np.flatnonzero(value[:components] > FLAT * top)
            return value[good], q[:, good]
        if idle == 50:
            raise ArithmeticError(f"components are certified to {best:.1e} only")
        # Zero to the smallest value found is unwanted; the largest keeps its size.
        half = max(value[-1], _EPS * top) / 2
        first = ratio = half / (top - half)
        before, now = q, (p - half * q) * (ratio / half)
        for _ in range(_degree(value[min(components, width) - 1] / half - 1, top / half - 1) - 1):
            following = 1 / (2 / first - ratio)
            before, now = now, (product(now) - half * now) * (2 * following / half) - ratio * following * before
            ratio = following
        q = np.linalg.qr(now)[0]


def _degree(least: float, top: float) -> int:
    """Covariance products in one filter: fewer where the largest variance would drown the least wanted one."""
    apart = np.arccosh(max(top, 1)) - np.arccosh(max(least, 1))
    return int(np.clip(18 / max(apart, _EPS), 1, DEGREE))


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn the whitening from every distinct usable vector, once each; None without any.

    All vectors have one length.  There are fewer components than asked for if the
    vectors vary in fewer directions, and none if they are all equal.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(vector_col).cast("array<double>").alias("x")).where(usable(F.col("x")) & (F.size("x") > 0))
    rows = scratch.keep(rows.distinct())
    size = rows.count()
    if not size:
        return None
    dims = rows.select(F.size("x")).first()[0]
    sums = _summed(rows, dims, lambda x: x.sum(0)[None])[0]
    model = Whitening(size, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
    centred = model.centred
    total = float(_summed(rows, 1, lambda x: np.array([[np.square(centred(x)).sum()]]))[0, 0]) / size

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ q)

        return _summed(rows, q.shape[1], part) / size

    values, directions = leading_components(product, dims, components)
    model = Whitening(size, sums, directions, values, total, 0.0)
    if not len(values):
        return model
    scale = model.scale()

    def spread(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scale
        return white.T @ white

    error = np.abs(_summed(rows, len(values), spread) / size - np.eye(len(values))).max()
    return Whitening(size, sums, directions, values, total, float(error))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", result: str = "whitened") -> DataFrame:
    """``vectors`` with an array ``result``: the whitened value on each component.

    It is null for vectors that are null, empty or hold a null or non-finite entry.
    An input column named ``result`` is replaced.
    """
    vectors = vectors.drop(result)
    at, scale = vectors.columns.index(vector_col), model.scale()

    def run(batches):
        for batch in batches:
            column = batch.column(at).cast(pa.list_(pa.float64()))
            x = [np.array(v, float) if v else None for v in column.to_pylist()]
            good = [v is not None and np.isfinite(v).all() for v in x]
            white = iter((model.centred(np.stack([v for v, g in zip(x, good) if g])) @ scale).tolist() if any(good) else [])
            out = pa.array([next(white) if g else None for g in good], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, result])

    return map_arrow(vectors, run, vectors.withColumn(result, F.lit(None).cast("array<double>")).schema)
