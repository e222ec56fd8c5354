"""A compact store of token ids: concatenated ids and Elias-Fano coded document boundaries.

The store is a table of shards. A shard holds the ids of consecutive documents as one array and the
documents' ends in it as an Elias-Fano sequence: the low bits of each end packed together, and the high
bits in unary, so ``n`` ends below ``m`` take about ``n * (2 + log2(m / n))`` bits instead of 64 each. Every
64th set bit of the unary part is sampled, so the place of any document is found without decoding the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tokens import END_ID, Encoder, read_vocabulary, tokenizer_file
from blotter.runtime import ship_by_value
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table

SHARD_TOKENS = 1_000_000
SAMPLE = 64

SHARD = ("shard long, n_docs long, n_tokens long, doc_ids binary, tokens binary, "
         "low_width int, low_bits binary, high_bits binary, samples binary")


def elias_fano(ends: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Encode a rising sequence: width of the low part, low parts, unary high parts, sampled places."""
    n, top = len(ends), int(ends[-1]) if len(ends) else 0
    width = max(0, int(top // max(n, 1)).bit_length() - 1)
    low = (ends[:, None] >> np.arange(width)) & 1
    places = (ends >> width) + np.arange(n)
    high = np.zeros((top >> width) + n + 1, dtype=np.uint8)
    high[places] = 1
    pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return width, pack(low), pack(high), places[::SAMPLE].astype("<u4").tobytes()


class Boundaries:
    """Random access to an Elias-Fano sequence."""

    def __init__(self, n: int, width: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.n, self.width = n, width
        self.low = np.frombuffer(low, dtype=np.uint8)
        self.high = np.frombuffer(high, dtype=np.uint8)
        self.samples = np.frombuffer(samples, dtype="<u4")

    def __getitem__(self, i: int) -> int:
        """The ``i``-th value, from the nearest sampled place on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        byte, left = start // 8, i % SAMPLE
        bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        bits[:start % 8] = 0
        while (found := int(bits.sum())) <= left:
            left, byte = left - found, byte + 1
            bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        place = 8 * byte + int(np.flatnonzero(bits)[left])
        at = np.arange(i * self.width, (i + 1) * self.width)
        low = int((((self.low[at // 8] >> (at % 8)) & 1).astype(np.int64) << np.arange(self.width)).sum())
        return ((place - i) << self.width) | low

    def all(self) -> np.ndarray:
        """Every value, decoded at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].reshape(self.n, self.width).astype(np.int64)
        return ((places - np.arange(self.n)) << self.width) | (low << np.arange(self.width)).sum(axis=1)


def _shard(number: int, doc_ids: list[int], ids: list[np.ndarray], wide: bool) -> pa.RecordBatch:
    tokens = np.concatenate(ids).astype("<u4" if wide else "<u2")
    width, low, high, samples = elias_fano(np.cumsum([len(x) for x in ids]))
    row = [number, len(ids), len(tokens), np.array(doc_ids, dtype="<i8").tobytes(), tokens.tobytes(), width, low, high, samples]
    names = [x.split()[0] for x in SHARD.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 2 + [pa.int32()] + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, kinds)], names=names)


def _shards(batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    wide, end = len(encoder.opens_word) > 1 << 16, np.array([end_id], dtype="<u4")
    doc_ids: list[int] = []
    ids: list[np.ndarray] = []
    held, number = 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            doc_ids.append(doc_id)
            ids.append(np.concatenate([own, end]))
            held += len(own) + 1
            if held >= SHARD_TOKENS:
                yield _shard(number, doc_ids, ids, wide)
                doc_ids, ids, held, number = [], [], 0, number + 1
    if ids:
        yield _shard(number, doc_ids, ids, wide)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = np.frombuffer(row["tokens"], dtype="<u4" if len(row["tokens"]) == 4 * row["n_tokens"] else "<u2").astype("<u4")
            ends = Boundaries(row["n_docs"], row["low_width"], row["low_bits"], row["high_bits"], row["samples"]).all()
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            packed = [tokens[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["doc_ids"], dtype="<i8")), pa.array(np.full(len(ends), row["shard"])), pa.array(starts), pa.array(ends - starts), pa.array(packed, type=pa.binary())],
                names=["doc_id", "shard", "start", "n_tokens", "ids"])


def token_shards(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and return the store's shards, documents in ascending ``doc_id`` order.

    ``vocabulary`` is the content of a ``tokenizer.json``. Every document ends with ``end_id``; a null or
    empty text is that id alone. Rows with a null id cannot be addressed and are left out; rows that repeat
    an id follow each other, ordered by text. Only ``doc_id`` and ``text`` are read.
    """
    ship_by_value()
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(lambda batches: _shards(batches, vocabulary, end_id), SHARD)


def read_documents(shards: DataFrame) -> DataFrame:
    """Read every document back from a written store: ``doc_id, shard, start, n_tokens, ids``.

    ``start`` counts the ids before it in its shard; ``ids`` holds its own as little-endian unsigned
    32-bit integers.
    """
    ship_by_value()
    return shards.mapInArrow(_documents, "doc_id long, shard long, start long, n_tokens long, ids binary")


def global_starts(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Count ``start`` from the first id of the whole store instead of the shard's.

    The shards' places are a running sum over one small row for each shard of a million ids.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("place"))
    return documents.join(places, "shard").withColumn("start", F.col("start") + F.col("place")).drop("shard", "place")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token store of ``documents`` and list every document as read from it, with a checksum of its ids."""
    shards = token_shards(read_table(spark, tables_dir, "documents"), read_vocabulary(tokenizer_file(tokenizer_dir)))
    shards = stored(shards, "tokens")
    listed = read_documents(shards).select("doc_id", "shard", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return global_starts(listed, shards)
