"""Token ids of whole texts, fast: every distinct word is encoded once a task.

A byte-level BPE vocabulary splits texts before it merges, and some of these splits can be told from
two or three ASCII bytes: before a single space, between a letter and a punctuation mark, around a
single line break. Texts are cut there in numpy, the distinct pieces that are new are encoded by the
tokenizers library, and the ids are put together again. The rare texts with white space beyond ASCII are
encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm.text_arrays import SPACES, string_hashes, text_slices

KEPT_PIECES = 600_000
END_ID = 0

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True
#: Bytes that occur in white space beyond ASCII, or are such.
_RARE = np.zeros(256, dtype=bool)
_RARE[[0x1C, 0x1D, 0x1E, 0x1F, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start that can be encoded on their own."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    space, letter, line = _SPACE[data], _LETTER[data], data == 10
    before, after = np.roll(space, 1), np.roll(space, -1)
    cut = ~before & ~after & ((data == 32) | line)
    cut |= np.roll(letter, 1) & _MARK[data]
    cut |= np.roll(line, 1) & ~np.roll(space, 2) & letter
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    edges = np.concatenate([bounds[1:] - 1, bounds[:-1] + 1])  # what lies beyond a text's ends says nothing
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = edges[~np.isin(edges, bounds)]
    cut[edges] &= ~space[edges] & ~np.roll(line, 1)[edges]
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encode string columns piece by piece; a subclass says where to cut and how to encode new pieces.

    At most ``KEPT_PIECES`` pieces are remembered, which bounds memory and changes no result.
    """

    def __init__(self) -> None:
        self.pieces: dict[int, bytes] = {}

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte positions where pieces start that can be encoded on their own."""
        raise NotImplementedError

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        starts = self.cuts(data, bounds)
        ends = np.append(starts[1:], len(data))
        keys, at, which = np.unique(string_hashes(data, starts, ends), return_index=True, return_inverse=True)
        names = keys.tolist()
        new = [i for i, k in enumerate(names) if k not in self.pieces]
        if len(self.pieces) + len(new) > KEPT_PIECES:
            self.pieces.clear()
            new = list(range(len(names)))
        if new:
            text = data.tobytes()
            found = self.encode_new([text[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            self.pieces.update(zip((names[i] for i in new), found))
        packed = [self.pieces[k] for k in names]
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        flat, firsts = np.frombuffer(b"".join(packed), dtype="<u4"), np.cumsum(sizes) - sizes
        counts = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.arange(before[-1]) + np.repeat(firsts[which] - before[:-1], counts)]
        places = before[np.searchsorted(starts, bounds)]
        return [ids[a:b] for a, b in zip(places[:-1], places[1:])]

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        for _, _, data, bounds in text_slices(column):
            yield from self.encode_slice(data, bounds)


class Encoder(PieceEncoder):
    """Encode as the tokenizers library does, special tokens' strings being ordinary text.

    ``vocabulary`` is the content of a byte-level BPE ``tokenizer.json``.
    """

    cuts = staticmethod(safe_cuts)

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.opens_word = np.array([(name or "").startswith("Ġ") for name in names])

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        words = [i for i, p in enumerate(pieces) if p[0] == " " and len(p) > 1 and not p[1].isspace() and " " not in p[1:]]
        packed = self._whole(["".join(pieces[i] for i in words)])[0]
        starts = np.append(np.flatnonzero(self.opens_word[np.frombuffer(packed, dtype="<u4")]), len(packed) // 4).tolist()
        if len(starts) != len(words) + 1:
            raise ValueError("this vocabulary merges across words; a byte-level BPE vocabulary is needed")
        found = dict(zip(words, (packed[4 * a:4 * b] for a, b in zip(starts[:-1], starts[1:]))))
        others = [i for i in range(len(pieces)) if i not in found]
        found.update(zip(others, self._whole([pieces[i] for i in others])))
        return [found[i] for i in range(len(pieces))]

    def encode_slice(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        found = super().encode_slice(data, bounds)
        rare = np.flatnonzero(_RARE[data] | (data == 0xC2) & np.isin(np.roll(data, -1), (0x85, 0xA0)))
        for row in np.unique(np.searchsorted(bounds, rare, side="right") - 1).tolist():
            text = data[bounds[row]:bounds[row + 1]].tobytes().decode()
            found[row] = np.frombuffer(self._whole([text])[0], dtype="<u4")
        return found
