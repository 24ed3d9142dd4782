"""Whitening of vectors: uncorrelated components of unit variance.

The centred scatter of all vectors is summed exactly in whole numbers. Its pivoted
Cholesky factor is then rotated until its columns are at right angles (one-sided
Jacobi). Their squared lengths are the eigenvalues and their directions the
components, so the scatter is never squared and small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierflow.llm.tables import kept
from courierflow.llm.vectors import exact_sums, whole_numbers

#: Numbers are counted in steps of 1/1024, and larger ones than a billion are refused.
SCALE = 1024
MOST = 2**40
COMPONENTS = 8


class Whitener(NamedTuple):
    """``count`` vectors had the sums ``sums``; row k of ``components`` is the k-th
    component, with its eigenvalue and share of the whole variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def project(self, values: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of a matrix."""
        middle = [s // self.count for s in self.sums]
        rest = np.array([(s % self.count) / self.count for s in self.sums])
        centred = (values - np.array(middle, dtype=np.int64)) - rest
        return centred @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """Squared distance from the mean, times the squared number of vectors;
        none where it doesn't fit into 64 bits."""
        sums = np.array(self.sums, dtype=object)
        about = ((values * float(self.count) - sums.astype(float)) ** 2).sum(axis=1)
        # Whole numbers wrap around in between, so a sum that fits comes out right.
        count, wrapped = np.uint64(self.count % 2**64), np.array([s % 2**64 for s in self.sums], dtype=np.uint64)
        gaps = values.astype(np.uint64) * count - wrapped
        found: list[int | None] = (gaps * gaps).sum(axis=1, dtype=np.uint64).astype(np.int64).tolist()
        for i in np.flatnonzero(about > 2.0**62):
            exact = int(((values[i].astype(object) * self.count - sums) ** 2).sum())
            found[i] = exact if exact < 2**63 else None
        return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L with L @ L.T equal to a positive semidefinite matrix. The largest
    remaining variance is taken first; columns end where only rounding is left."""
    rest, columns = np.array(matrix, dtype=float), []
    least = np.finfo(float).eps * len(rest) * rest.diagonal().max(initial=0)
    for _ in range(len(rest)):
        top = int(rest.diagonal().argmax())
        if rest[top, top] <= least:
            break
        column = rest[:, top] / np.sqrt(rest[top, top])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[top, :] = rest[:, top] = 0
    return np.array(columns).T if columns else np.zeros((len(rest), 0))


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles to each other. Each
    step turns pairs that have no column in common, so it is a few operations."""
    n = factor.shape[1]
    turned = np.hstack([factor, np.zeros((len(factor), n % 2))])
    order = np.arange(n + n % 2)
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            size = np.sqrt(aa * bb)
            tilted = np.abs(ab) > 1e-16 * size
            worst = max(worst, float((np.abs(ab[tilted]) / size[tilted]).max(initial=0)))
            ratio = (bb - aa) / np.where(tilted, 2 * ab, 1)
            tangent = np.where(tilted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cos = 1 / np.hypot(1, tangent)
            sin = cos * tangent
            turned[:, left], turned[:, right] = a * cos - b * sin, a * sin + b * cos
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if worst < 1e-15:
            break
    return turned[:, :n]


def principal_components(scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors, as rows."""
    columns = rotate_columns(pivoted_cholesky(scatter))
    sizes = (columns * columns).sum(axis=0)
    order = np.argsort(-sizes, kind="stable")[:most]
    order = order[sizes[order] > 0]
    return sizes[order], (columns[:, order] / np.sqrt(sizes[order])).T


def fit_whitener(vectors: DataFrame, column: str, width: int, most: int = COMPONENTS) -> Whitener | None:
    """Learn from all vectors of ``width`` usable numbers; none if there are none."""

    def sums(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        _, x = whole_numbers(batch.column(column), width, SCALE, MOST)
        return {0: np.append(x.astype(object).sum(axis=0) if np.abs(x).max(initial=0) > 2**31 else x.sum(axis=0), len(x))}

    *totals, count = exact_sums(vectors.select(column), sums).get(0, [0])
    if not count:
        return None
    middle = np.array([t // count for t in totals], dtype=np.int64)

    def products(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        _, x = whole_numbers(batch.column(column), width, SCALE, MOST)
        x = x - middle
        if len(x) * float(np.abs(x).max(initial=0)) ** 2 < 2**53:  # exact in floating point too
            x = x.astype(float)
            return {0: (x.T @ x).astype(np.int64)}
        x = x.astype(object)
        return {0: x.T @ x}

    # The mean isn't a whole number, so what is left of it is taken out at the end.
    rest = np.array([t - count * int(m) for t, m in zip(totals, middle, strict=True)], dtype=object)
    scatter = np.array(exact_sums(vectors.select(column), products)[0], dtype=object).reshape(width, width)
    exact = scatter * count - np.outer(rest, rest)
    covariance = np.array([[v / count**2 for v in row] for row in exact], dtype=float)
    eigenvalues, components = principal_components(covariance, most)
    return Whitener(count, totals, components, eigenvalues, eigenvalues / covariance.trace() if len(eigenvalues) else eigenvalues)


def vector_width(vectors: DataFrame, column: str) -> int:
    """Length that most vectors have; the longer one if there are several."""
    sizes = vectors.where(f"size({column}) > 0").groupBy(F.size(column).alias("width")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return most.width if most else 0


def whiten(vectors: DataFrame, column: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Add to each usable vector its whitened components.

    New columns: ``n`` (vectors that the fit used), ``deviation`` (see
    :meth:`Whitener.deviations`), ``whitened``, ``explained`` (one number for each
    component) and ``identity_error``, the largest difference between the measured
    covariance of all whitened vectors and the identity; columns of these names are
    replaced.

    Rows are left out if their vector is null, holds null or anything but finite
    numbers, or has another length than most. Directions without variance have no
    component, so equal vectors come back with empty lists. Repeated rows all count.
    """
    names = ["n", "deviation", "whitened", "explained", "identity_error"]
    old = [f for f in vectors.schema.fields if f.name not in names]
    new = StructType.fromDDL("n long, deviation long, whitened array<double>, explained array<double>, identity_error double").fields
    spark = vectors.sparkSession
    width = vector_width(vectors, column)
    model = fit_whitener(vectors, column, width, most) if width else None
    if model is None:
        return spark.createDataFrame([], StructType(old + new))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(column), width, SCALE, MOST)
            found = model.project(x)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            added = [pa.array([model.count] * len(rows), pa.int64()), pa.array(model.deviations(x), pa.int64()), lists]
            yield pa.RecordBatch.from_arrays([batch.column(f.name).take(pa.array(rows)) for f in old] + added, names=[f.name for f in old] + names[:3])

    whitened = kept(vectors.select(*(f.name for f in old)).mapInArrow(project, StructType(old + new[:3])), "whitened")
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    return whitened.withColumn("explained", explained).withColumn("identity_error", F.lit(identity_error(whitened, len(model.explained))))


def identity_error(whitened: DataFrame, k: int) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity."""
    if not k:
        return 0.0
    w = F.col("whitened")
    means = whitened.agg(*(F.avg(w[i]).alias(f"m{i}") for i in range(k)), F.count("*").alias("n")).first()
    centred = [w[i] - F.lit(means[i]) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whitened.agg(*(F.avg(centred[i] * centred[j]) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))
