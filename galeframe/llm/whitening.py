"""Whitening of embeddings on their leading principal components, found by spectrum slicing.

Spark sums the distinct vectors and their centred products, which gives a covariance
matrix as wide as a vector; only that matrix reaches the driver.  Its eigenvalues are then
taken one by one: the pivots of an LDLᵀ factorisation of the covariance minus a shift
have as many positive signs as there are eigenvalues above the shift, so bisection
isolates the k-th largest without the others.  Rayleigh quotient iteration converges
inside the isolated interval, and the counts at its ends prove which number it has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import stored

COMPONENTS = 16
LEAST_SHARE = 1e-12
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """Statistics of the distinct vectors and their leading components, largest eigenvalue first."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; whole numbers lose its whole part before anything is rounded."""
        if self.sums.dtype.kind != "i":
            return vectors - self.sums / self.count
        return (vectors - self.sums // self.count).astype(float) - (self.sums % self.count) / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is neither null nor empty and has only finite entries.

    Vectors must agree in length: rows of another length than the commonest one are left out.
    """
    entry = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = vectors.select("vec_id", "vector").where(F.expr("size(vector) > 0")).where(F.forall("vector", entry))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def mean_products(vectors: DataFrame, count: int, width: int, change) -> np.ndarray:
    """Mean over the rows of the products of every two entries of ``change(vector)``."""
    def run(batches):
        total = 0.0
        for batch in batches:
            rows = change(_matrix(batch["vector"], width))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r.value for r in cells.orderBy("cell").collect()])
    size = round(len(values) ** 0.5)
    return values.reshape(size, size) / count


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder)."""
    a = matrix.astype(float, copy=True)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of LDLᵀ of the shifted matrix."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny) * EPS
    above, pivot = np.zeros(len(shifts), np.int64), np.ones(len(shifts))
    for d, b in zip(diagonal, np.concatenate(([0.0], off))):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def _solved(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve (matrix - shift) x = vector; a shift that makes it exactly singular is moved by a rounding error."""
    step = 0.0
    while True:
        try:
            return np.linalg.solve(matrix - (shift + step) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            step = 4 * step or EPS * max(abs(shift), np.finfo(float).tiny)


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenpair near the middle of an interval by Rayleigh quotient iteration, orthogonal to ``found``."""
    value = (low + high) / 2
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(12):
        new = _solved(matrix, value, vector)
        for _ in range(2):
            new -= found.T @ (found @ new)
        new /= np.linalg.norm(new)
        settled = abs(abs(new @ vector) - 1) < 4 * EPS
        vector = new
        if step:
            value = vector @ matrix @ vector
        if settled:
            break
    return vector @ matrix @ vector, vector


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance and their unit vectors, as rows.

    Directions with less than ``LEAST_SHARE`` of the variance have no component.
    """
    diagonal, off = tridiagonal(matrix)
    above = lambda shifts: eigenvalues_above(diagonal, off, np.asarray(shifts, float))
    total = float(np.trace(matrix))
    most = min(most, int(above([LEAST_SHARE * total])[0])) if total > 0 else 0
    values, vectors = np.zeros(most), np.zeros((most, len(matrix)))
    least_width = 4 * EPS * total
    for k in range(most):
        low, high = 0.0, total * (1 + 1e-9)
        while True:
            counts = above([low, high])
            for _ in range(8):
                middle = (low + high) / 2
                count = above([middle])[0]
                if count > k:
                    low, counts[0] = middle, count
                else:
                    high, counts[1] = middle, count
            alone, narrow = counts[0] - counts[1] == 1, high - low <= least_width
            if alone or narrow:
                value, vector = _refined(matrix, low, high, vectors[:k])
                if narrow or low - least_width <= value <= high + least_width:
                    values[k], vectors[k] = value, vector
                    break
    return values, vectors


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit on the distinct vectors of ``usable`` rows; also returns how far whitening misses its aim.

    That is the largest absolute entry of the whitened vectors' covariance minus the identity,
    measured on all distinct vectors.  Whole numbers (array<bigint>) are summed exactly.
    Without any vector, or if all are equal, there is no component and the miss is 0.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    count = distinct.count()
    entries = distinct.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    whole = dict(distinct.dtypes)["vector"] in ("array<bigint>", "array<int>")
    sums = np.array([r.sum for r in entries.orderBy("place").collect()], np.int64 if whole else float)
    model = Whitening(count, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    if not count:
        return model, 0.0
    covariance = mean_products(distinct, count, len(sums), model.centred)
    values, components = leading_components(covariance, most)
    model = model._replace(eigenvalues=values, components=components, variance=float(np.trace(covariance)))
    if not len(values):
        return model, 0.0
    return model, float(np.abs(mean_products(distinct, count, len(sums), model.whitened) - np.eye(len(values))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, vector and ``whitened``, its projections with unit variance, for every usable row."""
    kind = dict(vectors.dtypes)["vector"]

    def run(batches):
        for batch in batches:
            rows = model.whitened(_matrix(batch["vector"], len(model.sums)))
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))],
                ["vec_id", "vector", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id long, vector {kind}, whitened array<double>")
