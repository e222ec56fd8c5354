"""Removal of long byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash cuts every text into phrases wherever its value over 16 bytes is a trigger, so copies of a
passage are cut alike. A phrase carries the bytes that its last windows reach into, so each window of
``length`` bytes starts in exactly one phrase.

1. Phrases are grouped by hash. One that a smaller ``doc_id`` has too settles all its windows at once. What
   remains is the dictionary: each phrase at its first owner.
2. The dictionary's windows are sorted out by what they hold. Each is named by the smallest hash of 16 bytes
   within it, which equal windows share and many neighbours have in common; windows whose name only one
   document has are done. The rest are named by 32 bytes, and runs of neighbours with one name are
   grouped like phrases: equal runs are settled at once, and a name that always comes in equal runs is done.
3. Of the other runs the single windows are grouped. Equal ones are neighbours in the order of the
   dictionary's suffixes; where a smaller document owns one, the later ones go.

Only hashes travel between documents. Texts meet the hashes found for them in joins on ``doc_id`` that
share one shuffle, and find the places again by hashing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text_arrays import Powers, byte_values, lowest, mix, numbered, text_slices
from blotter.runtime import ship_by_value
from blotter.sources.tables import read_table

LENGTH = 50
TRIGGER_BYTES = 16
PHRASE_BYTES = 128
SHORT_SEED, LONG_SEED = 16, 32
#: Names of seeds need not be unique: a chance match only costs a look at the next longer one. Their low bits
#: are left out, as these lie next to other zeros in a shuffled row and take no room there.
NAME_BITS = np.uint64(2**64 - 2**24)
#: Of the hash of a run's content more bits are kept, since equal runs are settled by it and the name.
RUN_BITS = np.uint64(2**64 - 2**16)
#: With the 64 bits of the first hash, 88 tell strings apart.
CHECK_BITS = np.uint64(2**24 - 1)

HASHES = "key long, check long, doc_id long"


class Prefixes:
    """Hashes of any substring of a slice from running sums."""

    def __init__(self, data: np.ndarray, powers: Powers, values: np.ndarray) -> None:
        up, self.down = powers.upto(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on, as long as there are as many."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


class Slice:
    """Some whole texts, and what is asked of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, powers: Powers) -> None:
        self.data, self.bounds, self.powers = data, bounds, powers
        self.first = Prefixes(data, powers, byte_values(False, False))
        self.salts = numbered(5, len(bounds) - 1)

    def second(self) -> Prefixes:
        """An independent hash, so that two different strings are never taken for equal."""
        return Prefixes(self.data, self.powers, numbered(3, 256))

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first window of each phrase that has any, and the window after its last."""
        rolling = self.first.every(TRIGGER_BYTES)
        cuts = np.flatnonzero(rolling % np.uint64(PHRASE_BYTES) == 0)
        again = np.zeros(len(cuts), dtype=bool)  # a text that repeats itself would cut at every byte
        again[1:] = (rolling[cuts[1:]] == rolling[cuts[:-1]]) & (np.diff(cuts) < PHRASE_BYTES)
        cuts = np.unique(np.concatenate([cuts[~again], self.bounds[:-1][self.bounds[:-1] < len(self.data)]]))
        ends = np.minimum(np.append(cuts[1:], len(self.data)), self.bounds[self.rows_at(cuts) + 1] - length + 1)
        return cuts[ends > cuts], ends[ends > cuts]

    def names(self, seed: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that share the smallest seed hash: starts, ends and names; none crosses texts."""
        names = lowest(self.first.every(seed), length - seed + 1)
        new = np.ones(len(names), dtype=bool)
        new[1:] = names[1:] != names[:-1]
        last = self.bounds[1:] - length + 1
        new[_within(np.concatenate([self.bounds[:-1], last]), len(names))] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(names))
        inside = starts < last[self.rows_at(starts)]
        return starts[inside], ends[inside], names[starts[inside]]

    def among(self, places: np.ndarray, hashes: np.ndarray, wanted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Which hashes are wanted in the text they stand in."""
        keys, rows = wanted
        keys, hashes = keys ^ self.salts[rows], hashes ^ self.salts[self.rows_at(places)]
        high, maybe = np.uint64(44), np.zeros(2**20, dtype=bool)
        maybe[keys >> high] = True
        found = maybe[hashes >> high]
        found[found] = np.isin(hashes[found], keys)
        return found

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
        return np.cumsum(steps[:-1]) > 0


def _within(places: np.ndarray, n: int) -> np.ndarray:
    return places[(places >= 0) & (places < n)]


def _wanted(lists: pa.Array, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes listed for rows a to b and the row of each; a null list is empty."""
    part = lists.slice(a, b - a)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(b - a), counts)


def _hashed(step: Callable, wanted: str | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit what ``step`` finds in each slice of texts, given the hashes in the column ``wanted``: places, keys and checks."""

    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            batch = batch.select(["doc_id", "text", *([wanted] if wanted else [])])
            batch = batch.filter(batch.column(0).is_valid())
            doc_ids = batch.column(0).to_numpy()
            for a, b, data, bounds in text_slices(batch.column(1)):
                part = Slice(data, bounds, powers)
                places, keys, checks = step(part, *(_wanted(c, a, b) for c in batch.columns[2:]))
                rows = part.rows_at(places)
                once = np.unique(mix(keys ^ part.salts[rows]) ^ checks, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(keys[once].view(np.int64)), pa.array(checks[once].view(np.int64)), pa.array(doc_ids[a:b][rows[once]])], names=["key", "check", "doc_id"])

    return over


def _phrase_hashes(length: int) -> Callable:
    def step(part: Slice):
        starts, ends = part.phrases(length)
        return starts, part.first.of(starts, ends + length - 1), part.second().of(starts, ends + length - 1) & CHECK_BITS

    return _hashed(step)


def _open_seeds(length: int) -> Callable:
    """Names of the windows outside settled phrases."""

    def step(part: Slice, settled):
        starts, ends = part.phrases(length)
        done = part.among(starts, part.first.of(starts, ends + length - 1), settled)
        settled_before = np.concatenate([[0], np.cumsum(part.covered(starts[done], ends[done]))])
        starts, ends, names = part.names(SHORT_SEED, length)
        open_ = settled_before[ends] - settled_before[starts] < ends - starts
        return starts[open_], names[open_] & NAME_BITS, np.zeros(int(open_.sum()), dtype=np.uint64)

    return _hashed(step, "_phrases")


def _named_runs(length: int) -> Callable:
    """Runs of windows by their longer name and whole content, where the shorter name is shared."""

    def step(part: Slice, shared):
        starts, ends, names = part.names(SHORT_SEED, length)
        kept = part.among(starts, names & NAME_BITS, shared)
        left = np.concatenate([[0], np.cumsum(part.covered(starts[kept], ends[kept]))])
        starts, ends, names = part.names(LONG_SEED, length)
        open_ = left[ends] > left[starts]
        starts, ends, names = starts[open_], ends[open_], names[open_]
        return starts, names & NAME_BITS, part.first.of(starts, ends + length - 1) & RUN_BITS

    return _hashed(step, "_seeds")


def _single_windows(length: int) -> Callable:
    """The windows of the runs whose name also comes with other content."""

    def step(part: Slice, varied):
        starts, ends, names = part.names(LONG_SEED, length)
        kept = part.among(starts, names & NAME_BITS, varied)
        starts = np.flatnonzero(part.covered(starts[kept], ends[kept]))
        return starts, part.first.of(starts, starts + length), part.second().of(starts, starts + length) & CHECK_BITS

    return _hashed(step, "_seeds")


def _trimmed(length: int) -> Callable:
    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            others = batch.drop_columns(["text", "_phrases", "_runs", "_windows"])
            for a, b, data, bounds in text_slices(batch.column("text")):
                part = Slice(data, bounds, powers)
                phrases, runs, windows = (_wanted(batch.column(c), a, b) for c in ("_phrases", "_runs", "_windows"))
                starts, ends = part.phrases(length)
                done = part.among(starts, part.first.of(starts, ends + length - 1), phrases)
                more, last, _ = part.names(LONG_SEED, length)
                done = np.concatenate([done, part.among(more, part.first.of(more, last + length - 1) & RUN_BITS, runs)])
                starts, ends = np.concatenate([starts, more]), np.concatenate([ends, last])
                every = part.first.every(length)
                single = np.flatnonzero(part.among(np.arange(len(every)), every, windows)) if len(windows[0]) else np.zeros(0, dtype=np.int64)
                single = single[single + length <= bounds[part.rows_at(single) + 1]]
                gone = part.covered(np.concatenate([starts[done], single]), np.concatenate([ends[done], single + 1]) + length - 1)
                before = np.concatenate([[0], np.cumsum(gone)])
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                edges = _within(bounds[:-1], len(data))
                first[edges] = gone[edges]
                spans = np.concatenate([[0], np.cumsum(first)])
                n_bytes, n_removed = np.diff(bounds), np.diff(before[bounds])
                left = np.concatenate([[0], np.cumsum(n_bytes - n_removed)])
                kept = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())])
                new = {"kept": kept.cast(pa.binary()), "n_bytes": pa.array(n_bytes), "n_removed": pa.array(n_removed), "n_spans": pa.array(np.diff(spans[bounds]))}
                yield pa.RecordBatch.from_arrays([c.slice(a, b - a) for c in others.columns] + list(new.values()), names=[*others.schema.names, *new])

    return over


def _gathered(rows: DataFrame, name: str, column: str = "key") -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(column).alias(name))


def _later(hashes: DataFrame, name: str) -> DataFrame:
    """Hashes that a smaller document has as well, gathered by document."""
    same = Window.partitionBy("key", "check")
    return _gathered(hashes.withColumn("first", F.min("doc_id").over(same)).where("first < doc_id"), name)


def _shared(hashes: DataFrame, name: str) -> DataFrame:
    """Names that several documents have, gathered by document."""
    same = Window.partitionBy("key")
    return _gathered(hashes.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).where("first < last"), name)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes which a smaller ``doc_id`` has too.

    Strings are judged on the input, may overlap and never cross documents. Needs ``doc_id`` and ``text``.
    Returns the rows of ``docs`` with all their other columns, and instead of ``text``: ``kept``
    (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches); columns
    of ``docs`` with these names are replaced. A null text counts as empty. A row with a null id
    keeps its text and counts as nobody's copy. Rows that repeat an id are never judged against
    each other. An empty table gives an empty result. ``length`` must exceed 32 bytes.
    """
    ship_by_value()
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    # Every join takes all columns of the documents, as only then do they share one shuffle.
    phrases = _later(docs.select("doc_id", "text").mapInArrow(_phrase_hashes(length), HASHES), "_phrases")
    seeds = _shared(docs.join(phrases, "doc_id", "left").mapInArrow(_open_seeds(length), HASHES), "_seeds")
    named = docs.join(seeds, "doc_id", "left").mapInArrow(_named_runs(length), HASHES).repartition("key")
    name, content = Window.partitionBy("key"), Window.partitionBy("key", "check")
    named = named.withColumns({"low": F.min("check").over(name), "high": F.max("check").over(name)}).withColumn("first", F.min("doc_id").over(content))
    runs = _gathered(named.where("first < doc_id"), "_runs", "check")
    varied = _gathered(named.where("first = doc_id AND low < high"), "_seeds")
    windows = _later(docs.join(varied, "doc_id", "left").mapInArrow(_single_windows(length), HASHES), "_windows")
    joined = docs.join(phrases, "doc_id", "left").join(runs, "doc_id", "left").join(windows, "doc_id", "left")
    others = [c for c in docs.columns if c != "text"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return joined.select(*others, "text", "_phrases", "_runs", "_windows").mapInArrow(_trimmed(length), f"{kinds}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document, as sizes and a digest of the remaining bytes."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
