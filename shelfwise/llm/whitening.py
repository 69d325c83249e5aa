"""Whiten embeddings: independent components of variance one.

The covariance is taken over distinct vectors, so frequent copies don't bend it. Tasks
sum the centred products of their vectors; a table of dimension by dimension is all
that leaves them. It is factored by Cholesky with pivots, and one-sided Jacobi
rotations then make the columns of that triangular factor orthogonal. Their squared
lengths are the eigenvalues, their directions the components. Working on the factor
instead of the covariance keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import ensure_checkpoint_dir


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T == scatter``, one column for each independent dimension.

    Taken in the order of the pivots, its rows form a lower triangle.
    """
    rest = scatter.astype(np.float64)
    least = len(rest) * np.finfo(np.float64).eps * rest.diagonal().max(initial=0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.empty((len(rest), 0))


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first; ``f @ f.T`` stays the same."""
    width = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((width, len(factor)))
    columns[: factor.shape[1]] = factor.T
    seats = np.arange(width)
    for _ in range(max_sweeps):
        widest = 0.0
        # As in a tournament, each round pairs all columns, and all pairs have met after one sweep.
        for _ in range(width - 1):
            one, other = seats[: width // 2], seats[width // 2 :][::-1]
            left, right = columns[one], columns[other]
            a, b, c = ((x * y).sum(axis=1) for x, y in ((left, left), (right, right), (left, right)))
            skew = np.abs(c) > np.finfo(np.float64).eps * np.sqrt(a * b)
            widest = max(widest, float((np.abs(c[skew]) / np.sqrt(a * b)[skew]).max(initial=0)))
            ratio = (b - a) / np.where(skew, 2 * c, 1)
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            tangent = np.where(skew, tangent, 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[one], columns[other] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if widest < 1e-15 * len(factor):
            break
    lengths = np.linalg.norm(columns, axis=1)
    return columns[np.argsort(-lengths, kind="stable")][: factor.shape[1]].T


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), size), np.int64)
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: distinct vectors, their sums, and unit components (one a column) with variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Project centred vectors on the components, each by its standard deviation."""
        # Whole numbers are centred first, which loses no digits.
        near = np.array([round(total / self.n) for total in self.sums], np.int64)
        rest = np.array([total - self.n * int(at) for total, at in zip(self.sums, near)]) / self.n
        return ((vectors - near) - rest) @ (self.components / np.sqrt(self.variances))


def _products(vectors: DataFrame, size: int, change) -> np.ndarray:
    """Sum over all rows of the products of ``[1, *change(row)]`` with itself."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = change(_matrix(batch.column(0), size)).astype(np.float64)
            rows = np.concatenate([np.ones((len(rows), 1)), rows], axis=1)
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.mapInArrow(multiply, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    found = cells.orderBy("cell").toPandas()["total"].to_numpy()
    side = int(np.sqrt(len(found)))
    return found.reshape(side, side)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector (``vector``, an array of whole numbers) once, stored for several readings."""
    ensure_checkpoint_dir(vectors.sparkSession)
    return vectors.where("vector is not null").select("vector").distinct().checkpoint()


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Learn up to ``components`` components from distinct vectors of whole numbers.

    Dimensions without variance of their own give no component. Vectors shorter than the
    longest end in zeros. No vectors, or only one, give no components.
    """
    n = distinct.count()
    totals = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"))
    sums = [row.total for row in totals.orderBy("pos").collect()]
    size = len(sums)
    if n < 2 or not size:
        return Whitening(n, sums, np.empty((size, 0)), np.empty(0), 0.0)
    near = np.array([round(total / n) for total in sums], np.int64)
    # Sums of whole numbers, so they are exact in any order. The rest of the mean, under one half, goes afterwards.
    products = _products(distinct, size, lambda rows: rows - near)
    rest = products[0, 1:]
    scatter = products[1:, 1:] - np.outer(rest, rest) / n
    columns = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    lengths = np.linalg.norm(columns, axis=0)
    return Whitening(n, sums, columns / lengths, lengths**2 / n, float(np.trace(scatter)) / n)


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured on them."""
    width = len(fit.variances)
    if not width:
        return 0.0
    products = _products(distinct, len(fit.sums), fit.apply)
    mean = products[0, 1:] / fit.n
    return float(np.abs(products[1:, 1:] / fit.n - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Whiten each vector.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    ignored. Returns ``vec_id``, ``vector`` and ``whitened``, an array with a value for each
    component, for every row; a NULL vector stays NULL. Repeated rows each give a row.
    """
    size = len(fit.sums)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(1)
            rows = fit.apply(_matrix(given, size)) if fit.n else np.empty((len(given), 0))
            values = rows.ravel()
            offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32(), mask=np.append(given.is_null(), False))
            found = pa.ListArray.from_arrays(offsets, pa.array(values, pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), given, found], ["vec_id", "vector", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        scan, f"vec_id {id_type}, vector array<bigint>, whitened array<double>"
    )
