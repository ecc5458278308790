"""Whitening of vectors with principal components that are exact to double precision.

The covariance of all vectors is summed where the vectors lie, and only a square
matrix reaches the driver.  Its eigenvectors are first found in single precision,
which is fast, and then corrected by the matrix-multiplication steps of Ogita and
Aishima in extended precision.  Each step squares the error.  Eigenvalues that
lie too close to each other for such a step are separated by solving the small
problem within their common subspace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Vectors that are multiplied together; bounds a task's working memory.
BLOCK_VECTORS = 4096
# Each step squares the error of 1e-7, so three are enough; clusters take a few more.
MOST_STEPS = 12


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` vectors, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def project(self, rows: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened coordinates; NaN along components without variance."""
        scale = np.where(self.varies[:k], np.sqrt(np.abs(self.variances[:k])), np.nan)
        return (rows - self.mean) @ self.components[:k].T / scale

    @property
    def varies(self) -> np.ndarray:
        """False for components whose variance is zero up to rounding."""
        return self.variances > len(self.variances) * np.finfo(float).eps * self.total_variance


def dense_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    bounds = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)[bounds[0] : bounds[-1]]
    sizes = np.diff(bounds)
    if len(flat) == len(column) * width:
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), sizes), np.arange(len(flat)) - np.repeat(bounds[:-1] - bounds[0], sizes)] = flat
    return rows


def _summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``of(rows)`` over blocks of all vectors, added up in a tree of tasks."""

    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                total += of(dense_rows(batch.column(0).slice(at, BLOCK_VECTORS), width))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = vectors.mapInArrow(partial, "total binary").rdd.map(lambda row: np.frombuffer(row.total).reshape(shape))
    return parts.treeAggregate(np.zeros(shape), np.add, np.add)


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Indices of eigenvalues that are linked by steps of at most ``gap``, where there are several."""
    order = np.argsort(-values, kind="stable")
    groups = np.split(order, np.flatnonzero(-np.diff(values[order]) > gap) + 1)
    return [g for g in groups if len(g) > 1]


def refined_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as rows."""
    width = len(matrix)
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(width), np.eye(width)
    exact = (matrix / size).astype(np.longdouble)
    # Close eigenvalues would magnify a trace of asymmetry left by rounding, here and below.
    exact = (exact + exact.T) / 2
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    norm = float(np.linalg.norm(matrix / size))
    one = np.eye(width, dtype=np.longdouble)
    for _ in range(MOST_STEPS):
        lack = one - x.T @ x
        image = x.T @ exact @ x
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(lack))
        off = float(np.linalg.norm((image - np.diag(values)).astype(float)) + norm * np.linalg.norm(lack.astype(float)))
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= 2 * off
        step = np.where(close, lack / 2, (image + values[None, :] * lack) / np.where(close, 1, apart))
        x = x + x @ step
        for group in _clusters(values.astype(float), 2 * off):
            # Subtracting the group's mean leaves the small differences with all their digits.
            part = x[:, group]
            inner = part.T @ (exact @ part - values[group].mean() * part)
            inner = ((inner + inner.T) / 2).astype(float)
            x[:, group] = part @ np.linalg.eigh(inner)[1]
        # The error left is the square of the step.
        if off <= 1e-15 * norm and np.abs(step).max() <= 1e-10:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((exact @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].T.astype(float)


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Principal components of the only column of ``vectors``, an array of numbers.

    Every row counts, repeated rows too.  Entries must be finite; a shorter vector
    counts as if zeros followed it.  Without rows there are no components.
    """
    column = F.col(vectors.columns[0])
    n, width = vectors.agg(F.count(column), F.coalesce(F.max(F.size(column)), F.lit(0))).first()
    vectors = vectors.where(column.isNotNull())
    width = max(width, 0)
    sums = _summed(vectors, width, lambda rows: rows.sum(axis=0), (width,))
    mean = sums / max(n, 1)

    def products(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        return rows.T @ rows

    covariance = _summed(vectors, width, products, (width, width)) / max(n, 1)
    values, components = refined_eigen(covariance)
    return Whitening(n, sums, components, values, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, k: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity.

    Components without variance are left out.
    """
    k = min(k, int(model.varies.sum()))

    def products(rows: np.ndarray) -> np.ndarray:
        white = model.project(rows, k)
        return white.T @ white

    covariance = _summed(vectors, len(model.sums), products, (k, k)) / max(model.n, 1)
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", k: int | None = None) -> DataFrame:
    """``vectors`` with a column ``whitened``: the first ``k`` whitened coordinates.

    A column ``whitened`` that is already there is replaced.  Null vectors stay
    null.  A coordinate along a component without variance is null.
    """
    k = len(model.variances) if k is None else min(k, len(model.variances))
    others = [c for c in vectors.columns if c != "whitened"]
    schema = vectors.select(*others).schema.add("whitened", ArrayType(DoubleType()))

    def apply(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                white = model.project(dense_rows(part[column], len(model.sums)), k)
                flat = pa.array(white.ravel(), from_pandas=True)
                bounds = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * k)
                lists = pa.ListArray.from_arrays(bounds, flat, mask=part[column].is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*others, "whitened"])

    return vectors.select(*others).mapInArrow(apply, schema)
