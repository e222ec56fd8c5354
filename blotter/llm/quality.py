"""Scores of text quality: random-indexing word vectors, pooled by document, and a small network.

Every word falls into one of 16,384 buckets. A bucket has a fixed sparse random index vector, and
its context vector is the sum of the index vectors of all its neighbours in the whole corpus. A document is the mean
of both over its words. A network with one hidden layer learns labels from these means, and one temperature, fitted on
rows that the network did not see, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text_arrays import SPACES, Powers, byte_values, numbered, text_slices, word_hashes
from blotter.runtime import ship_by_value
from blotter.sources.tables import read_table

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SIZE = 32
MARKS = 2
REACH = (1, 2)
TRAINING_ROWS = 20_000
HIDDEN = 24
CAPITALS, REPEATED = 0, 1

_KIND = np.full(256, 1, dtype=np.int8)
_KIND[:128] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[list(SPACES)] = 0
_CAPITAL = np.zeros(256, dtype=np.int64)
_CAPITAL[65:91] = 1


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each bucket's index vector that are not 0."""
    drawn = numbered(7, BUCKETS * MARKS).reshape(BUCKETS, MARKS)
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def word_buckets(data: np.ndarray, bounds: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, number or run of marks, and the bounds of the rows among them.

    Words with several capitals share a bucket, and so do words that repeat the one before.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
    kind = _KIND[data]
    first = kind != np.roll(kind, 1)
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & (kind > 0))
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
    hashes = word_hashes(np.where(_KIND[data] > 0, data, 32), starts, byte_values(), powers)
    buckets = 2 + (hashes % np.uint64(BUCKETS - 2)).astype(np.int64)
    word_bounds = np.searchsorted(starts, bounds)
    again = np.zeros(len(starts), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[word_bounds[:-1][word_bounds[:-1] < len(starts)]] = False
    buckets[again] = REPEATED
    buckets[np.add.reduceat(_CAPITAL[data], starts) > 1] = CAPITALS
    return buckets, word_bounds


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sums of neighbours' index vectors, a row for each bucket that has any."""
    powers, (places, signs) = Powers(), index_vectors()
    sums = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column(0)):
            buckets, word_bounds = word_buckets(data, bounds, powers)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
            for step in REACH:
                near = row[step:] == row[:-step]
                a, b = buckets[:-step][near], buckets[step:][near]
                for word, other in ((a, b), (b, a)):
                    for mark in range(MARKS):
                        sums += np.bincount(word * SIZE + places[other, mark], signs[other, mark], BUCKETS * SIZE)
    sums = sums.reshape(BUCKETS, SIZE)
    used = np.flatnonzero(sums.any(axis=1))
    columns = [pa.array(used.astype(np.int32)), *(pa.array(c) for c in sums[used].T)]
    yield pa.RecordBatch.from_arrays(columns, names=["bucket", *(f"c{i}" for i in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context and index vector of every bucket, side by side, from all texts of ``docs``.

    What comes back from the cluster is one row for each bucket, whatever the size of the corpus.
    """
    ship_by_value()
    names = [f"c{i}" for i in range(SIZE)]
    sums = docs.select("text").mapInArrow(_contexts, "bucket int, " + ", ".join(f"{c} double" for c in names))
    rows = sums.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in names)).collect()
    vectors = np.zeros((BUCKETS, 2 * SIZE), dtype=np.float32)
    for row in rows:
        vectors[row[0], :SIZE] = row[1:]
    vectors[:, :SIZE] /= np.maximum(np.linalg.norm(vectors[:, :SIZE], axis=1, keepdims=True), 1)
    places, signs = index_vectors()
    for mark in range(MARKS):
        np.add.at(vectors, (np.arange(BUCKETS), SIZE + places[:, mark]), signs[:, mark])
    return vectors


def pooled(column: pa.Array, vectors: np.ndarray, powers: Powers) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    out = [np.zeros((0, vectors.shape[1]), dtype=np.float32)]
    columns = np.ascontiguousarray(vectors.T)
    for a, b, data, bounds in text_slices(column):
        buckets, word_bounds = word_buckets(data, bounds, powers)
        counts = np.diff(word_bounds)
        means = np.zeros((b - a, vectors.shape[1]), dtype=np.float32)
        full = np.flatnonzero(counts)
        if len(full):
            for i, values in enumerate(columns):
                means[full, i] = np.add.reduceat(values[buckets], word_bounds[:-1][full], dtype=np.float64) / counts[full]
        out.append(means)
    return np.concatenate(out)


class Network:
    """One hidden layer; trained by Adam with fixed random numbers, then calibrated by one temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.01, batch: int = 256) -> None:
        random = np.random.default_rng(5)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        order = random.permutation(len(x))
        apart, own = order[:len(x) // 5], order[len(x) // 5:]
        x = (x - self.mean) / self.scale
        self.weights = [random.normal(0, (1 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(rounds):
            random.shuffle(own)
            for i in range(0, len(own), batch):
                part, step = own[i:i + batch], step + 1
                hidden = np.tanh(x[part] @ self.weights[0] + self.weights[1])
                error = (_logistic(hidden @ self.weights[2] + self.weights[3]) - y[part]) / len(part)
                back = error[:, None] * self.weights[2] * (1 - hidden**2)
                slopes = [x[part].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                for w, (m, v), g in zip(self.weights, moments, slopes):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(apart):
            raw = self._raw(x[apart])
            loss = lambda t: -np.mean(np.log(np.where(y[apart] > 0, _logistic(raw / t), 1 - _logistic(raw / t)) + 1e-12))
            self.temperature = float(min(np.geomspace(0.25, 16, 49), key=loss))

    def _raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self._raw((x - self.mean) / self.scale) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _scores(batches: Iterable[pa.RecordBatch], vectors: np.ndarray, network: Network | None) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        means = pooled(batch.column("text"), vectors, powers)
        score = network.probability(means) if network else np.full(len(means), 0.5)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score.astype(np.float64))], names=[*batch.schema.names, "score"])


def _features(batches: Iterable[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        means = pooled(batch.column("text"), vectors, powers)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([m.tobytes() for m in means], type=pa.binary())], names=["label", "means"])


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, to all rows of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; only the text enters the score. ``labels`` has ``doc_id`` and ``quality``
    (0 or 1; other values and null ids are ignored, and an id with both labels is too). Word vectors come from all
    texts. The network learns from at most ``training_rows`` labelled documents outside the held-out third,
    chosen by a hash of the id. Null and empty texts get the score of a text without words. Without labels of both
    kinds every score is 0.5. A column ``score`` in ``docs`` is replaced.
    """
    ship_by_value()
    docs = docs.drop("score")
    vectors = word_vectors(docs)
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_high")).where("label = _high")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id", "label")
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("label").cast("int"), "text")
    rows = sample.mapInArrow(lambda batches: _features(batches, vectors), "label int, means binary").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.means)))
    y = np.array([r.label for r in rows], dtype=np.float64)
    network = Network(np.array([np.frombuffer(r.means, dtype=np.float32) for r in rows], dtype=np.float64), y) if len(set(y)) == 2 else None
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _scores(batches, vectors, network), f"{kinds}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
