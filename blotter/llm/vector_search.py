"""Exact search for the largest inner products, through a pivot-distance index.

Vectors get one more component that makes them all equally long, which turns the largest inner product into the
smallest distance. Each vector is filed under its nearest pivot, sorted by its distance to it, and
consecutive vectors form a block: an annulus around the pivot. A query first searches the block it lies in.
The score found there bounds how far away a better vector can be, and the triangle inequality rules
out every annulus that lies wholly beyond. Queries meet the remaining blocks in a join on the pivot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.runtime import ship_by_value
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table

TOP = 5
SCALE = 256
PIVOTS = 64
PIVOT_SAMPLE = 2048
BLOCK = 2048
SLACK = 1e-3


class Pivots:
    """Pivots in the space where all vectors have the squared length ``top``."""

    def __init__(self, sample: np.ndarray, top: float, count: int) -> None:
        self.top = top
        points = np.column_stack([sample, self.extra(sample)])
        chosen, nearest = [0], np.full(len(points), np.inf)
        while len(chosen) < min(count, len(points)):
            nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
            if nearest.max() <= 0:
                break
            chosen.append(int(nearest.argmax()))
        self.points = points[chosen]

    def extra(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.top - (vectors**2).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """From each vector to each pivot; a query's additional component is 0."""
        more = np.zeros(len(vectors)) if queries else self.extra(vectors)
        square = (vectors**2).sum(axis=1) + more**2
        return np.sqrt(np.maximum(square[:, None] + self.top - 2 * np.column_stack([vectors, more]) @ self.points.T, 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _filed(batches: Iterable[pa.RecordBatch], pivots: Pivots, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column("vector"), size)
        away = pivots.distances(vectors, queries=False)
        cell = away.argmin(axis=1) if len(away) else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("vec_id"), pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell]), pa.array([v.tobytes() for v in vectors], type=pa.binary())],
            names=["row_id", "vec_id", "cell", "radius", "vector"])


def _runs(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[pa.Table]:
    """Consecutive rows of one cell, at most ``longest`` together."""
    held: list[pa.Table] = []
    cell, n = None, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cells = table.column("cell").to_numpy()
        at = 0
        while at < len(cells):
            if n and (cells[at] != cell or n == longest):
                yield pa.concat_tables(held)
                held, n = [], 0
            cell = cells[at]
            end = min(int(np.searchsorted(cells, cell, side="right")), at + longest - n)
            held.append(table.slice(at, end - at))
            n, at = n + end - at, end
    if n:
        yield pa.concat_tables(held)


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches, BLOCK):
        radius = run.column("radius").to_numpy()
        row = [int(run.column("cell")[0].as_py()), float(radius.min()), float(radius.max()), run.column("row_id").to_numpy().tobytes(), run.column("vec_id").to_numpy().tobytes(), _joined(run.column("vector"))]
        kinds = [pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, kinds)], names=["cell", "low", "high", "row_ids", "vec_ids", "vectors"])


def _unpacked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, ids = (np.frombuffer(row[prefix + k], dtype=np.int64) for k in ("row_ids", "vec_ids"))
    return rows, ids, np.frombuffer(row[prefix + "vectors"], dtype=np.float64).reshape(len(rows), -1)


def _queries(batches: Iterable[pa.RecordBatch], pivots: Pivots, cells: np.ndarray, every: int, top: int) -> Iterator[pa.RecordBatch]:
    """A row for each query and cell that may hold one of its best; ``least`` is the score to reach."""
    for batch in batches:
        for row in batch.to_pylist():
            rows, ids, vectors = _unpacked(row)
            own = np.flatnonzero(ids % every == 0)
            if not len(own):
                continue
            queries = vectors[own]
            scores = queries @ vectors.T
            scores[np.arange(len(own)), own] = -np.inf
            least = np.partition(scores, -top, axis=1)[:, -top] if len(rows) > top else np.full(len(own), -np.inf)
            away = pivots.distances(queries, queries=True)
            reach = np.sqrt(np.maximum((queries**2).sum(axis=1) + pivots.top - 2 * least, 0)) + SLACK
            gap = np.maximum(np.maximum(away[:, cells[:, 0].astype(int)] - cells[:, 2], cells[:, 1] - away[:, cells[:, 0].astype(int)]), 0)
            query, cell = np.nonzero(gap <= reach[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[cell, 0].astype(np.int32)), pa.array(rows[own][query]), pa.array(ids[own][query]), pa.array(least[query]),
                 pa.array(away[query, cells[cell, 0].astype(int)]), pa.array(reach[query]), pa.array([queries[i].tobytes() for i in query], type=pa.binary())],
                names=["cell", "row_id", "vec_id", "least", "away", "reach", "vector"])


def _query_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches, BLOCK):
        numbers = [run.column(k).to_numpy().tobytes() for k in ("row_id", "vec_id", "least", "away", "reach")]
        yield pa.RecordBatch.from_arrays(
            [run.column("cell").slice(0, 1).combine_chunks(), *(pa.array([x], type=pa.binary()) for x in [*numbers, _joined(run.column("vector"))])],
            names=["cell", "q_row_ids", "q_vec_ids", "least", "away", "reach", "q_vectors"])


def _best(batches: Iterable[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            least, away, reach = (np.frombuffer(row[k], dtype=np.float64) for k in ("least", "away", "reach"))
            near = (away - row["high"] <= reach) & (row["low"] - away <= reach)
            if not near.any():
                continue
            q_rows, q_ids, queries = (x[near] for x in _unpacked(row, "q_"))
            rows, ids, vectors = _unpacked(row)
            order = np.argsort(ids, kind="stable")
            rows, ids, vectors = rows[order], ids[order], vectors[order]
            scores = queries @ vectors.T
            scores[q_rows[:, None] == rows] = -np.inf
            first = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            found = np.take_along_axis(scores, first, axis=1)
            query, rank = np.nonzero((found >= least[near][:, None]) & (found > -np.inf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(q_rows[query]), pa.array(q_ids[query]), pa.array(ids[first[query, rank]]), pa.array(found[query, rank].astype(np.int64))],
                names=["query_row", "query_id", "vec_id", "score"])


def nearest(table: DataFrame, top: int = TOP, every: int = 50, scale: int = SCALE) -> DataFrame:
    """For every row whose ``vec_id`` is divisible by ``every``, the ``top`` rows of the highest inner product.

    ``table`` needs ``vec_id`` and ``embedding``, an array of numbers; other columns are not read. Components
    become the whole numbers ``floor(scale * x)``, so scores are exact while they stay below 2**53. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go to the smaller ``vec_id``. A row is
    never its own result, though another row that repeats its id may be. Rows with a null id, or a vector that is
    null or holds null, NaN or infinity, take no part. Missing components at the end count as 0. With fewer
    than ``top`` other rows all are returned; an empty table gives an empty result.

    The pivots come from a sample of 2,048 vectors; every vector is filed under them, and the choice
    affects speed only.
    """
    ship_by_value()
    valid = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    rows = table.where(valid).select(F.monotonically_increasing_id().alias("row_id"), F.col("vec_id").cast("long").alias("vec_id"),
                                     F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    rows = stored(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    result = "query_row long, query_id long, vec_id long, score long"
    if not size:
        size, longest = 1, 0.0
    sample = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "row_id").limit(PIVOT_SAMPLE).select("vector").collect()]
    pivots = Pivots(np.array([v + [0.0] * (size - len(v)) for v in sample or [[0.0] * size]]), longest, PIVOTS)

    filed = rows.mapInArrow(lambda batches: _filed(batches, pivots, size), "row_id long, vec_id long, cell int, radius double, vector binary")
    order = ["cell", "radius", "row_id"]
    blocks = filed.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(blocks.mapInArrow(_blocks, "cell int, low double, high double, row_ids binary, vec_ids binary, vectors binary"), "vector_blocks")
    cells = np.array([tuple(r) for r in blocks.groupBy("cell").agg(F.min("low"), F.max("high")).collect()], dtype=np.float64).reshape(-1, 3)

    wanted = blocks.mapInArrow(lambda batches: _queries(batches, pivots, cells, every, top), "cell int, row_id long, vec_id long, least double, away double, reach double, vector binary")
    packs = wanted.repartitionByRange("cell", "row_id").sortWithinPartitions("cell", "row_id")
    packs = packs.mapInArrow(_query_packs, "cell int, q_row_ids binary, q_vec_ids binary, least binary, away binary, reach binary, q_vectors binary")
    found = packs.join(blocks, "cell").mapInArrow(lambda batches: _best(batches, top), result)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest rows of every fiftieth row of ``embeddings``."""
    return nearest(read_table(spark, tables_dir, "embeddings"))
