"""Packing of documents into fixed-length training sequences, first-fit decreasing.

Every document is cut into pieces of a whole sequence and one remainder. Pieces are dealt at random into
groups of bounded size, and each group is packed on its own: longest piece first, each into the first
sequence with room for it. A tournament tree over the sequences' room finds that one in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tokens import END_ID, Encoder, read_vocabulary, tokenizer_file
from blotter.runtime import ship_by_value
from blotter.sources.tables import read_table

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 20_000
GROUP_IDS = GROUP_PIECES * SEQUENCE_TOKENS

PIECE = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}


class Rooms:
    """A tournament tree: every node knows the largest room below it."""

    def __init__(self, n: int, room: int) -> None:
        self.leaves = 1 << max(n - 1, 0).bit_length()
        self.best = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Fill ``length`` of the first place with room for it, and return the place."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < length:
                node += 1
        place = node - self.leaves
        best[node] -= length
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return place


def first_fit_decreasing(lengths: np.ndarray, room: int) -> np.ndarray:
    """The place of each piece; no piece may be longer than ``room``."""
    rooms, places = Rooms(len(lengths), room), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        places[i] = rooms.take(int(lengths[i]))
    return places


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int, room: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    kind = "<u4" if max(len(encoder.opens_word) - 1, end_id) >> 16 else "<u2"
    for batch in batches:
        rows = []
        for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            ids = np.append(own, end_id).astype(kind)
            rows += [(doc_id, i, min(room, len(ids) - i), ids[i:i + room].tobytes(), len(ids)) for i in range(0, len(ids), room)]
        columns = list(zip(*rows)) or [()] * len(PIECE)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, PIECE.values())], names=list(PIECE))


def _wide(ids: pa.BinaryArray, lengths: np.ndarray) -> pa.Array:
    """Ids of 16 or 32 bits as ids of 32 bits. ``ids`` starts at its buffers' first byte."""
    total = int(lengths.sum())
    kind = "<u4" if len(ids[0].as_py()) == 4 * lengths[0] else "<u2"
    values = np.frombuffer(ids.buffers()[2], dtype=kind, count=total).astype("<u4")
    bounds = (4 * np.concatenate([[0], np.cumsum(lengths)])).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(values)])


def _packed(group: pa.Table, room: int) -> pa.Table:
    falling = [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")]
    order = pc.sort_indices(group, sort_keys=falling).to_numpy()
    places = first_fit_decreasing(group["length"].to_numpy()[order], room)
    together = np.argsort(places, kind="stable")
    group, places = group.take(pa.array(order[together])), places[together]
    lengths = group["length"].to_numpy()
    before = np.cumsum(lengths) - lengths
    columns = {name: group[name] for name in PIECE}
    columns["ids"] = _wide(pa.concat_arrays(group["ids"].chunks), lengths)
    columns["sequence_id"] = pa.array(group["pack_group"].to_numpy().astype(np.int64) * 2**32 + places)
    columns["offset"] = pa.array(before - before[np.searchsorted(places, places)])
    return pa.table(columns)


def pack_documents(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode texts and pack their ids into sequences of at most ``room`` ids.

    ``vocabulary`` is the content of a ``tokenizer.json``; every document ends with ``end_id``, and a null or
    empty text is that id alone. Only ``doc_id`` and ``text`` are read; null and repeated ids are packed like any.
    Returns one row per piece: ``doc_id, start`` (its document's ids before it), ``length, ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens, sequence_id`` and ``offset`` in the sequence. A sequence is the
    ``ids`` of its pieces in the order of ``offset``. An empty table gives no pieces. The number of
``ids`` of its pieces in the order of ``offset``. An empty table gives no pieces. The number of
    groups follows the number and length of the texts, so a group holds about 20,000 pieces or fewer at any size of the corpus.
    Texts are dealt evenly over the tasks before they are encoded, however few files or row groups hold them.
    """
    ship_by_value()
    kinds = "doc_id long, start long, length long, ids binary, doc_tokens long"
    texts = docs.select("doc_id", "text")
    n_docs, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_ids = n_docs + n_bytes  # an id stands for one byte or more
    groups = max(1, ceil((n_docs + n_ids / room) / GROUP_PIECES), ceil(n_ids / GROUP_IDS))
    pieces = texts.repartition("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, vocabulary, end_id, room), kinds)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(lambda group: _packed(group, room), f"{kinds}, sequence_id long, offset long")


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 1,024 tokens, and list the pieces with a checksum of their ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary(tokenizer_file(tokenizer_dir)))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
