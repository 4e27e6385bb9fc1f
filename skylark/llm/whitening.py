"""Whitening of fixed-point vectors: uncorrelated components of variance one.

Vectors are arrays of integers, so their sums and products add up exactly and do not depend
on the order of tasks. The axes are eigenvectors of the covariance. A single-precision
solver finds them roughly; the iteration of Ogita and Aishima, matrix products in extended
precision, then corrects them. It cannot turn axes whose eigenvalues lie closer together
than its own error, so each such cluster is solved again as a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Whitening:
    """Centre and axes of a table of vectors.

    ``sums`` holds the sum of each dimension over all ``count`` vectors, ``axes`` one unit
    vector per column in order of falling ``variances``, ``total`` the variance of all
    dimensions together.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * entry) + offset`` of every entry; null for a vector with a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double")) + offset))


def _matrix(values: pa.Array | pd.Series) -> np.ndarray:
    """A batch of equally long vectors as rows of a matrix."""
    if isinstance(values, pd.Series):
        return np.stack(values.to_numpy())
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _products(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs among the dimensions, counted from ``centre``, and 1.

    Entry (0, 0) is the number of vectors, the rest of row 0 their sums. The number of
    partial sums follows that of the cluster's cores, not the size of the table.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1,) * 2)
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(0)) - centre
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                total += rows.T @ rows
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    parts = vectors.select(column).coalesce(tasks).mapInArrow(add, "total binary")
    summed = parts.rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(np.add)
    return summed.reshape(len(centre) + 1, -1)


def _clusters(values: np.ndarray, width: float) -> Iterator[slice]:
    """Runs of several falling ``values`` whose neighbours are at most ``width`` apart."""
    edges = np.flatnonzero(-np.diff(values) > width) + 1
    for start, end in zip([0, *edges], [*edges, len(values)]):
        if end - start > 1:
            yield slice(start, end)


def principal_axes(matrix: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision.

    Within an eigenvalue that occurs several times, any orthogonal axes may be returned.
    """
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = a / scale
    axes = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one, size = np.eye(len(a), dtype=np.longdouble), np.linalg.norm(a.astype(float))
    for _ in range(steps):
        skew, turned = one - axes.T @ axes, axes.T @ a @ axes
        turned = (turned + turned.T) / 2  # else rounding turns close axes out of square
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        axes, values, skew, turned = axes[:, order], values[order], skew[np.ix_(order, order)], turned[np.ix_(order, order)]

        error = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + size * np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        axes = axes + axes @ change

        for cluster in _clusters(values, error):
            part = axes[:, cluster]
            inner = part.T @ (a @ part - values[cluster].mean() * part)
            axes[:, cluster] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
        if error < 64 * len(a) * np.finfo(np.longdouble).eps:
            break
    return (values * scale).astype(float), axes.astype(float)


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Centre and leading axes of all vectors of an integer array column.

    Null vectors do not count. All others must have the same length. Directions in which
    the vectors do not vary have no axis, so an empty table or copies of one vector give
    none. Each axis points so that its largest entry is positive.
    """
    vectors = vectors.where(F.col(column).isNotNull())
    entries = vectors.select(F.posexplode(column).alias("place", "x")).groupBy("place")
    found = entries.agg(F.count("*").alias("n"), F.sum("x").alias("x")).orderBy("place").collect()
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    if len({row.n for row in found}) > 1:
        raise ValueError(f"the vectors of column {column} differ in length")
    count, sums = found[0].n, np.array([row.x for row in found])

    # Whole numbers near the mean keep the products small, and so exact.
    centre = np.array([row.x // count for row in found])
    products = _products(vectors, column, centre).astype(np.longdouble)
    rest = products[0, 1:] / count
    covariance = products[1:, 1:] / count - np.outer(rest, rest)
    variances, axes = principal_axes(covariance)

    real = variances > len(sums) * np.finfo(float).eps * max(variances.max(), 0)
    kept = np.flatnonzero(real)[:components]
    axes = axes[:, kept]
    tops = axes[np.abs(axes).argmax(axis=0), np.arange(len(kept))]
    return Whitening(count, sums, axes * np.where(tops < 0, -1.0, 1.0), variances[kept], float(np.trace(covariance)))


def whiten(vector: Column, model: Whitening) -> Column:
    """``whitened``, the components of a vector, and ``deviation``, its distance from the centre.

    ``deviation`` is the exact squared distance times ``count`` squared, null where that
    exceeds 64 bits. A null vector gives null for both.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(rows: pd.Series) -> pd.DataFrame:
        out = np.full((len(rows), 2), None, object)
        some = np.flatnonzero(rows.notna())
        if len(some):
            apart = _matrix(rows.iloc[some]) * model.count - model.sums
            # Whole numbers wrap around, so the sum is right if the result fits.
            squares = (apart * apart).sum(axis=1)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 0.999 * 2.0**63
            values = (apart / model.count) @ model.axes / np.sqrt(model.variances)
            for at, square, fit, value in zip(some, squares, fits, values):
                out[at] = int(square) if fit else None, value
        return pd.DataFrame({"deviation": pd.array(out[:, 0], "Int64"), "whitened": out[:, 1]})

    return project(vector)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of all whitened vectors is from the identity: its largest deviation."""
    first = whitened.where(F.col(column).isNotNull()).select(F.size(column)).first()
    if first is None or not first[0]:
        return 0.0
    products = _products(whitened.where(F.col(column).isNotNull()), column, np.zeros(first[0]))
    products = products / products[0, 0]
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return float(np.abs(covariance - np.eye(first[0])).max())
