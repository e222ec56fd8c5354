"""Whole-column text work in numpy: words, word hashes and word shingles of Arrow string columns.

Texts are read as UTF-8 bytes. A word is a run of bytes other than the six ASCII
white-space bytes; A-Z counts as a-z. Batches are worked off in slices of a few
megabytes, so memory does not follow the batch; one very long text forms a slice alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
SPACES = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(BASE))


def byte_values(fold_case: bool = True, spaces_are_zero: bool = True) -> np.ndarray:
    """A 64-bit value for every byte; white space may count as nothing, capitals as small letters."""
    values = numbered(1, 256)
    if fold_case:
        values[65:91] = values[97:123]
    if spaces_are_zero:
        values[list(SPACES)] = 0
    return values


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, SLICE_BYTES)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, byte bounds of the rows); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffer = column.buffers()[1]
    bounds = np.frombuffer(buffer, dtype=wide)[column.offset:column.offset + len(column) + 1].astype(np.int64) if buffer is not None else np.zeros(1, dtype=np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[list(SPACES)] = False


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and the bounds of each row's words among them."""
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray, powers: Powers) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = powers.upto(len(data))
    return mix(np.add.reduceat(values[data] * up, starts) * down[starts])


_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] = _SMALL[97:123]


def word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte position after each word that ``word_starts`` finds."""
    inside = _WORD_BYTE[data]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(last) + 1


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, of one byte at least.

    Eight bytes at a time are scattered together with their place and added up, so no pattern of letters makes different
    strings alike. The working memory follows the number of strings, not of bytes.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([_SMALL[data] if fold_case else data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    parts = (ends - starts + 7) // 8
    first = np.cumsum(parts) - parts
    place = np.arange(first[-1] + parts[-1]) - np.repeat(first, parts)
    at = np.repeat(starts, parts) + 8 * place
    beyond = np.maximum(8 - (np.repeat(ends, parts) - at), 0).astype(np.uint64) * np.uint64(8)
    values = eight[at] << beyond
    return mix(np.add.reduceat(mix(values ^ mix((place + 1).astype(np.uint64) * np.uint64(BASE))), first) + (ends - starts).astype(np.uint64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum over each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``k`` words, and the rows' bounds among them.

    A row with fewer words has one run, its whole word sequence; a row without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    at = np.arange(len(words))
    keep = at - np.repeat(bounds[:-1], counts) < np.repeat(runs, counts)
    at, ends = at[keep], np.repeat(bounds[1:], counts)[keep]
    factors = numbered(2, k) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(k):
        total += np.where(at + j < ends, padded[at + j], np.uint64(0)) * factors[j]
    return mix(total), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(column: pa.Array | pa.ChunkedArray, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    for _, _, data, bounds in text_slices(column):
        starts, word_bounds = word_starts(data, bounds)
        hashes, run_bounds = shingle_hashes(string_hashes(data, starts, word_ends(data, bounds), fold_case=True), word_bounds, k)
        for a, b in zip(run_bounds[:-1], run_bounds[1:]):
            yield np.unique(hashes[a:b])
