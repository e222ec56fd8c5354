"""SentencePiece encoding and decoding of whole texts with a BPE piece table.

Pieces never reach across the start of a word, so every distinct word is encoded once a task. All new words of
a batch are worked on together: they start as a lattice of single characters, and in each round every word
joins the two neighbours that form the best piece of the table, until no two form any. What is in no piece falls
back to its UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from blotter.llm.tokens import PieceEncoder
from blotter.runtime import ship_by_value
from blotter.sources.tables import read_table

LONG_WORD = 200
SPACE = "▁"
NEVER = np.iinfo(np.int64).max


class PieceTable:
    """The pieces of a model file, and for each two neighbours the piece they form."""

    def __init__(self, model: bytes) -> None:
        source = SentencePieceProcessor(model_proto=model)
        n = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
        self.first_byte = self.ids.get("<0x00>", next(i for i in range(n) if source.is_byte(i)))
        scores = np.array([source.get_score(i) for i in range(n)])
        order = np.unique(-scores, return_inverse=True)[1]
        pairs = sorted((self.ids[p[:i]] * n + self.ids[p[i:]], int(order[k]), k)
                       for p, k in self.ids.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids)
        self.size = n
        self.keys, self.ranks, self.formed = (np.array(c, dtype=np.int64) for c in zip(*pairs))

    def joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that two neighbours form; the rank is ``NEVER`` where there is none."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NEVER), self.formed[at]


class SentencePieces(PieceEncoder):
    """Encode and decode like the library does, from the content of a BPE model file with byte fallback."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.table = PieceTable(model)
        self.spelled: list[bytes] | None = None

    @staticmethod
    def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        cut = (data == 32) & (np.roll(data, 1) != 32)
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text; a null or empty text has none. Texts start with a space that decoding drops."""
        column = pc.fill_null(column, "")
        return super().encode(pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, "")))

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        words = [p.replace(" ", SPACE) for p in pieces]
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        found = dict(zip(short, self._together([words[i] for i in short])))
        return [found[i] if i in found else self._alone(w) for i, w in enumerate(words)]

    def _characters(self, text: str) -> np.ndarray:
        """Ids of single characters; one without a piece is a negative number."""
        codes, which = np.unique(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), return_inverse=True)
        return np.array([self.table.ids.get(chr(c), -1 - int(c)) for c in codes], dtype=np.int64)[which]

    def _together(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        symbols = self._characters("".join(words))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        ranks, formed = self._pairs(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(word)))
            live = np.repeat(best < NEVER, sizes)
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                best, sizes = best[best < NEVER], sizes[best < NEVER]
                symbols, word, ranks, formed = (x[live] for x in (symbols, word, ranks, formed))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])]
            symbols[at] = formed[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, word, ranks, formed = (x[keep] for x in (symbols, word, ranks, formed))
            touched = np.concatenate([at, at[at > 0] - 1])
            ranks[touched], formed[touched] = self._pairs(symbols, word, touched)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks, formed = self.table.joined(symbols[at], symbols[after])
        return np.where((word[at] == word[after]) & (after > at), ranks, NEVER), formed

    def _alone(self, word: str) -> bytes:
        """The same for one long word, with a queue instead of rounds."""
        symbols = self._characters(word)
        n = len(symbols)
        ranks, formed = self.table.joined(symbols[:-1], symbols[1:])
        queue = [(r, i, a, b, f) for r, i, a, b, f in zip(ranks.tolist(), range(n), symbols.tolist(), symbols[1:].tolist(), formed.tolist()) if r < NEVER]
        heapq.heapify(queue)
        values, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            _, i, a, b, new = heapq.heappop(queue)
            j = after[i]
            if values[i] != a or j >= n or values[j] != b:
                continue
            values[i], values[j], after[i] = new, None, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n:
                    rank, made = self.table.joined(np.array([values[left]]), np.array([values[right]]))
                    if rank[0] < NEVER:
                        heapq.heappush(queue, (int(rank[0]), left, values[left], values[right], int(made[0])))
        left = np.array([v for v in values if v is not None], dtype=np.int64)
        return self._with_bytes(left, np.zeros(len(left), dtype=np.int64), 1)[0]

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int) -> list[bytes]:
        """Replace characters without a piece by the pieces of their bytes, and pack the words' ids."""
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            spelled = [chr(-1 - s).encode() for s in symbols[unknown].tolist()]
            counts = np.ones(len(symbols), dtype=np.int64)
            counts[unknown] = [len(b) for b in spelled]
            places = np.repeat(symbols < 0, counts)
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            symbols[places] = np.frombuffer(b"".join(spelled), dtype=np.uint8).astype(np.int64) + self.table.first_byte
        packed, cuts = symbols.astype("<u4").tobytes(), (4 * np.searchsorted(word, np.arange(n + 1))).tolist()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids."""
        if self.spelled is None:
            first = self.table.first_byte
            self.spelled = [bytes([i - first]) if first <= i < first + 256 else piece.encode() for i, piece in enumerate(self.table.pieces)]
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


def _encoded(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = SentencePieces(model)
    for batch in batches:
        ids = list(encoder.encode(batch.column("text")))
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, dtype="<u4"), *ids]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, values)], names=[*batch.schema.names, "pieces"])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``, to all rows of ``docs``.

    ``model`` is the content of a SentencePiece BPE model file without text normalisation. Null and empty texts have
    no pieces; a column ``pieces`` in ``docs`` is replaced. Every row is encoded on its own, without a shuffle.
    """
    ship_by_value()
    docs = docs.drop("pieces")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _encoded(batches, model), f"{kinds}, pieces array<int>")


def _decoded(batches: Iterable[pa.RecordBatch], model: bytes, column: str) -> Iterator[pa.RecordBatch]:
    decoder = SentencePieces(model)
    for batch in batches:
        lists = batch.column(column)
        texts = [None if not row.is_valid else decoder.decode(row.values.to_numpy().tolist()) for row in lists]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, type=pa.string())], names=[*batch.schema.names, "decoded"])


def decode_pieces(table: DataFrame, model: bytes, column: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that the piece ids in ``column`` stand for, to all rows of ``table``.

    It equals the text that was encoded, null counting as empty. A null list gives null, an empty one an empty text; a
    column ``decoded`` in ``table`` is replaced.
    """
    ship_by_value()
    table = table.drop("decoded")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(lambda batches: _decoded(batches, model, column), f"{kinds}, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all ``documents``, and a digest of the text that they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decode_pieces(pieces, model).select("doc_id", "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))
