"""Whitening of embedding vectors: uncorrelated components of variance 1 along the directions that vary most.

Spark computes the exact sums and the centred covariance of all vectors: each task adds up its share, and a matrix of the
vectors' size comes back, whatever their number. It is reduced to tridiagonal form by Householder reflections. Counting
sign changes of Sturm sequences brackets each of the largest eigenvalues by bisection, and inverse iteration finds
their vectors, kept orthogonal where eigenvalues lie close together. The projection is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.runtime import ship_by_value
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Directions that hold less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-11
LONG_END = 2**63


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and unit reflection vectors of a symmetric matrix."""
    a, mirrors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        mirrors.append(mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, below = np.ones(len(points)), np.zeros(len(points), dtype=np.int64)
    for entry, square in zip(diagonal, np.concatenate([[0.0], side**2])):
        pivot = entry - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    reach = np.abs(diagonal) + np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, -reach.max()), np.full(count, reach.max() * (1 + 1e-12) + 1e-300)
    allowed = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) <= allowed
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors, one a row."""
    diagonal, side, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, count)
    whole = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = max(np.abs(whole).max(), np.finfo(float).tiny)
    drawn, vectors = np.random.default_rng(0), np.zeros((count, len(diagonal)))
    for i, value in enumerate(values):
        near = vectors[:i][values[:i] - value < 1e-3 * scale]
        shifted = whole - (value + (len(near) + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        vector = drawn.normal(size=len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
        vectors[i] = vector
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ mirrors[k], mirrors[k])
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(batches: Iterable[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's sum of products of centred entries, a row for each dimension."""
    total = np.zeros((len(mean), len(mean)))
    for batch in batches:
        if len(batch):
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean), dtype=np.int32)), *(pa.array(c) for c in total.T)], names=["dimension", *(f"c{i}" for i in range(len(mean)))])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of a table's one column of equally long arrays, which have the given mean."""
    names = [f"c{i}" for i in range(len(mean))]
    sums = vectors.mapInArrow(lambda batches: _squares(batches, mean), "dimension int, " + ", ".join(f"{c} double" for c in names))
    rows = sums.groupBy("dimension").agg(*(F.sum(c).alias(c) for c in names)).orderBy("dimension").collect()
    return np.array([r[1:] for r in rows]) / n


@dataclass
class Whitening:
    """What every task needs to project a vector: as many rows as components, whatever the table's size."""

    n: int
    sums: np.ndarray
    projection: np.ndarray

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sums of squares of ``n * x - sums``, exactly; null beyond the range of a long."""
        away = self.n * x - self.sums
        exact = (away * away).sum(axis=1)
        large = np.flatnonzero((away.astype(np.float64)**2).sum(axis=1) > LONG_END * 0.999)
        found = pa.array(exact)
        if len(large):
            whole = {int(i): sum(int(v)**2 for v in away[i]) for i in large}
            found = pa.array([whole.get(i, v) if whole.get(i, 0) < LONG_END else None for i, v in enumerate(exact.tolist())], type=pa.int64())
        return found

    def apply(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                white = (x - self.sums / self.n) @ self.projection.T
                bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], type=pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), self.deviations(x), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))], names=["vec_id", "deviation", "whitened"])


RESULT = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def whiten(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Project vectors on the directions that vary most and give each the variance 1.

    ``table`` needs ``vec_id`` and ``embedding``, an array of numbers; other columns are not read. Entries become the
    whole numbers ``floor(scale * entry) + offset``, so that sums are exact. Returns a row for each usable row: ``vec_id``, ``n``
    (usable rows), ``deviation`` (sum over the dimensions of ``(n * x - sum of x)`` squared, null beyond the range of a long),
    ``whitened`` (the components by falling variance), ``explained`` (each one's share of the whole variance) and
    ``identity_error`` (the largest absolute entry of the measured covariance of ``whitened`` minus the identity, the same in all rows).

    Rows whose vector is null or holds null, NaN or infinity take no part. Shorter vectors count as filled up with 0. Rows that repeat an
    id all count. Directions without variance have no component, so equal vectors give empty arrays. An empty table gives an
    empty result.
    """
    ship_by_value()
    valid = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    rows = table.where(valid).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return table.sparkSession.createDataFrame([], RESULT)
    rows = stored(rows.select("vec_id", F.concat("x", F.array_repeat(F.lit(offset).cast("long"), F.lit(size) - F.size("x"))).alias("x")), "whole_vectors")
    total = rows.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    n, sums = total[0], np.array(total[1:], dtype=np.int64)

    spread = covariance(rows.select("x"), sums / n, n)
    values, vectors = leading_eigenvectors(spread, min(components, size))
    kept = values > LEAST_SHARE * max(np.trace(spread), 1e-300)
    values, vectors = values[kept], vectors[kept]
    way = Whitening(n, sums, vectors / np.sqrt(values)[:, None])
    white = stored(rows.mapInArrow(way.apply, "vec_id long, deviation long, whitened array<double>"), "whitened")
    error = float(np.abs(covariance(white.select("whitened"), np.zeros(len(values)), n) - np.eye(len(values))).max()) if len(values) else 0.0
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(spread))).cast("array<double>")
    return white.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of every row of ``embeddings``, one a row."""
    white = whiten(read_table(spark, tables_dir, "embeddings"))
    parts = white.select("*", F.posexplode("whitened").alias("place", "value"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                        F.expr("explained[place]").alias("explained"), "identity_error")
