"""Removal of long runs of words that an earlier document has, by suffix automata of reference shards.

A window is ``length`` consecutive words. Its seed is the smallest hash of the 25-word runs within it, so equal windows
have equal seeds, and neighbouring windows mostly share one. The passage that such neighbours cover belongs to the shard of its seed.

1. Passages travel as hashes. Seeds that only one document has are done. Of equal passages the first owner's counts:
   all later copies are covered by it.
2. Where a seed comes with different passages, the first owners' texts meet in the seed's shard, in the order of their ids. Each is
   streamed through the suffix automaton of the smaller documents' passages. The matching statistics, the length of the
   longest match that ends at each word, show the maximal spans above the threshold. What is new joins the automaton then.

The reference grows with the corpus, so shards are never shipped to all tasks: documents go to the shards that share a seed with
them. A shard of over 10,000 different passages, as a very common phrase makes it, has its windows compared by their hashes instead, which
spreads over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text_arrays import Powers, lowest, mix, string_hashes, text_slices, word_ends, word_starts
from blotter.runtime import ship_by_value
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table

LENGTH = 50
SEED_WORDS = 25
MOST_PASSAGES = 10_000

PASSAGES = "seed long, passage long, doc_id long, text_id long, place int, windows int"


class WordWindows:
    """The words of some whole texts, and hashes of any run of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, powers: Powers) -> None:
        self.data = data
        self.starts, self.bounds = word_starts(data, bounds)
        self.ends = word_ends(data, bounds)
        words = string_hashes(data, self.starts, self.ends)
        up, self.down = powers.upto(len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def passages(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, window after the last, and seed of the neighbouring windows that share one."""
        n = len(self.starts)
        if n < length:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.arange(n - SEED_WORDS + 1)
        seeds = lowest(self.hashes(at, at + SEED_WORDS), length - SEED_WORDS + 1)
        new = np.ones(len(seeds), dtype=bool)
        new[1:] = seeds[1:] != seeds[:-1]
        last = self.bounds[1:] - length + 1
        edges = np.concatenate([self.bounds[:-1], last])
        new[edges[(edges >= 0) & (edges < len(seeds))]] = True
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(seeds))
        inside = first < last[self.rows_at(first)]
        return first[inside], end[inside], seeds[first[inside]]


class SuffixAutomaton:
    """All runs of words of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state behind ``word`` for runs no longer than those of ``before`` and the word."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        shorter = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, at = self._state(self.length[last] + 1, 0, {}), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at >= 0:
                self.link[state] = self._split(at, word)
            last = state

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, how many words up to it the longest known run has."""
        state = n = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                n = self.length[state]
            if word in self.next[state]:
                state, n = self.next[state][word], n + 1
            yield n


def known_spans(matches: list[int], length: int) -> list[tuple[int, int]]:
    """Maximal stretches of words covered by matches of at least ``length``, as start and end."""
    spans: list[tuple[int, int]] = []
    for i, n in enumerate(matches):
        if n >= length:
            start = i + 1 - n
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, i + 1))
    return spans


def _passages(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        doc_ids, text_ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for a, _, data, bounds in text_slices(batch.column(2)):
            windows = WordWindows(data, bounds, powers)
            first, end, seeds = windows.passages(length)
            row = windows.rows_at(first)
            columns = [seeds.view(np.int64), windows.hashes(first, end + length - 1).view(np.int64), doc_ids[a + row], text_ids[a + row],
                       (first - windows.bounds[row]).astype(np.int32), (end - first).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["seed", "passage", "doc_id", "text_id", "place", "windows"])


def _cut_out(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The words of the wanted passages; those of busy seeds as single windows, by hash alone."""
    powers = Powers()
    names = ["key", "doc_id", "text_id", "place", "words"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        wanted = batch.column("wanted").to_pylist()
        for a, b, data, bounds in text_slices(batch.column("text")):
            windows, out = WordWindows(data, bounds, powers), []
            for row in range(a, b):
                ids, first = (batch.column("doc_id")[row].as_py(), batch.column("text_id")[row].as_py()), int(windows.bounds[row - a])
                for part in wanted[row]:
                    start, end = first + part["place"], first + part["place"] + part["windows"]
                    if part["busy"]:
                        at = np.arange(start, end)
                        keys = windows.hashes(at, at + length).view(np.int64).tolist()
                        out += [(key, *ids, part["place"] + i, None) for i, key in enumerate(keys)]
                    else:
                        out.append((part["seed"], *ids, part["place"], data[windows.starts[start]:windows.ends[end + length - 2]].tobytes()))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _matched(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans that smaller documents of the shard have. Rows come by key, then by document."""
    for _, shard in groupby(_rows(batches), key=lambda r: r[0]):
        automaton, out = SuffixAutomaton(), []
        for _, document in groupby(shard, key=lambda r: r[1]):
            fresh = []
            for _, doc_id, text_id, place, text in document:
                words = text.split()
                matches = list(automaton.matches(words))
                out += [(doc_id, text_id, place + start, place + end) for start, end in known_spans(matches, length)]
                if matches[-1] < len(words):
                    fresh.append(words)
            for words in fresh:
                automaton.add(words)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "text_id", "start", "end"])


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = batch.drop_columns(["text", "_spans"])
        text = batch.column("text")
        for a, b, data, bounds in text_slices(text):
            starts, word_bounds = word_starts(data, bounds)
            part = batch.column("_spans").slice(a, b - a)
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            first, end = (np.repeat(word_bounds[:-1], counts) + side.to_numpy(zero_copy_only=False).astype(np.int64) for side in part.flatten().flatten())
            steps = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(steps, first, 1)
            np.add.at(steps, end, -1)
            gone = np.cumsum(steps[:-1]) > 0
            after = np.append(starts[1:], len(data))  # a word goes with the space behind it
            row = np.searchsorted(word_bounds, np.arange(len(starts)), side="right") - 1
            after = np.minimum(after, bounds[row + 1])
            cut = np.zeros(len(data) + 1, dtype=np.int8)
            np.add.at(cut, starts[gone], 1)
            np.add.at(cut, after[gone], -1)
            kept = np.cumsum(cut[:-1], dtype=np.int8) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[bounds]
            remaining = pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(data[kept].tobytes())])
            remaining = pa.array(remaining.to_pylist(), type=pa.string(), mask=text.slice(a, b - a).is_null().to_numpy(zero_copy_only=False))
            removed = np.concatenate([[0], np.cumsum(gone)])[word_bounds]
            new = {"text": remaining, "n_words": pa.array(np.diff(word_bounds)), "n_removed": pa.array(np.diff(removed))}
            yield pa.RecordBatch.from_arrays([c.slice(a, b - a) for c in others.columns] + list(new.values()), names=[*others.schema.names, *new])


def _spans(found: DataFrame, end: str) -> DataFrame:
    return found.select("doc_id", "text_id", F.col("place").alias("start"), F.expr(end).cast("int").alias("end"))


def remove_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out every word that lies in a run of ``length`` words which a smaller ``doc_id`` has too.

    Words are what stands between ASCII white space, compared byte by byte. Runs are judged on the input, may overlap and never
    cross documents. Needs ``doc_id`` and ``text``. Returns the rows of ``docs`` with all columns, ``text`` without the
    removed words and the space behind each, and two more: ``n_words`` and ``n_removed``; columns of ``docs`` with these names are
    replaced. A null text stays null and has no words. A row with a null id stays whole and counts as nobody's copy.
    Rows that repeat an id are never judged against each other. An empty table gives an empty result. ``length`` must be at
    least 25.
    """
    ship_by_value()
    docs = docs.drop("n_words", "n_removed")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    passages = stored(texts.mapInArrow(lambda batches: _passages(batches, length), PASSAGES), "passages")

    seeds = passages.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("seed")
    shared = stored(passages.join(seeds, "seed"), "shared_passages")
    owners = shared.groupBy("seed", "passage").agg(F.min("doc_id").alias("owner"))
    kinds = owners.groupBy("seed").agg(F.count("*").alias("kinds"))
    owned = stored(shared.join(owners, ["seed", "passage"]).join(kinds, "seed"), "owned_passages")
    copies = _spans(owned.where("owner < doc_id"), f"place + windows + {length - 1}")

    wanted = owned.where("owner = doc_id AND kinds > 1").withColumn("busy", F.col("kinds") > MOST_PASSAGES)
    wanted = wanted.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("seed", "place", "windows", "busy")).alias("wanted"))
    cut_out = texts.join(wanted, ["doc_id", "text_id"]).mapInArrow(lambda batches: _cut_out(batches, length), "key long, doc_id long, text_id long, place int, words binary")
    cut_out = stored(cut_out, "shard_passages")
    shards = cut_out.where("words IS NOT NULL").repartition("key").sortWithinPartitions("key", "doc_id")
    matched = shards.mapInArrow(lambda batches: _matched(batches, length), "doc_id long, text_id long, start int, end int")
    single = cut_out.where("words IS NULL").drop("words")
    first = single.groupBy("key").agg(F.min("doc_id").alias("owner"))
    windows = _spans(single.join(first, "key").where("owner < doc_id"), f"place + {length}")

    spans = copies.unionByName(matched).unionByName(windows).groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "_spans")
    joined = docs.join(spans, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id")), "left").drop("_doc_id", "_text_id")
    others = [c for c in docs.columns if c != "text"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return joined.mapInArrow(_without_spans, f"{types}, text string, n_words long, n_removed long").select(*others[:docs.columns.index("text")], "text", *others[docs.columns.index("text"):], "n_words", "n_removed")


def document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of the words of every document, as counts and a digest of the words joined by single spaces."""
    left = remove_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
