"""Allow or block web addresses by rules, and by a learned judgement where no rule applies.

A rule names a host, its subdomains included, and the start of a path. Addresses that no rule covers are judged by
logistic regression on hashed character n-grams of host and path, learned from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text_arrays import Powers, byte_values, mix, text_slices
from blotter.runtime import ship_by_value
from blotter.sources.tables import read_table

GRAMS = (3, 4, 5)
WEIGHTS = 1 << 13
TRAINING_ROWS = 4_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for the addresses of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host, A-Z in small letters, and path of an address; both empty where it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(after, "^([^/?#]*)", 1), CAPITALS, SMALL)
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def rule_for(rules: Iterable[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def gram_places(column: pa.Array, salt: int, powers: Powers) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice: its rows, and the row and weight of every n-gram in it."""
    values = byte_values(fold_case=False, spaces_are_zero=False)
    for a, b, data, bounds in text_slices(column):
        up, down = powers.upto(len(data) + 1)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)])
        row = np.repeat(np.arange(b - a), np.diff(bounds))
        rows, places = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for n in GRAMS:
            starts = np.arange(max(0, len(data) - n + 1))
            starts = starts[row[starts] == row[starts + n - 1]]
            hashes = mix((sums[starts + n] - sums[starts]) * down[starts] + np.uint64(salt * 16 + n))
            rows.append(row[starts])
            places.append((hashes % np.uint64(WEIGHTS)).astype(np.int64))
        yield b - a, np.concatenate(rows), np.concatenate(places)


def _sums(host: pa.Array, path: pa.Array, weights: np.ndarray, powers: Powers) -> np.ndarray:
    """The mean weight of the n-grams of each address."""
    totals, counts = [], []
    for salt, column in enumerate((host, path)):
        parts = [(np.bincount(row, weights[place], n), np.bincount(row, minlength=n)) for n, row, place in gram_places(column, salt, powers)]
        totals.append(np.concatenate([np.zeros(0), *(t for t, _ in parts)]))
        counts.append(np.concatenate([np.zeros(0), *(c for _, c in parts)]))
    return sum(totals) / np.maximum(sum(counts), 1)


class Judge:
    """Logistic regression by gradient descent on the shares of n-grams."""

    def __init__(self, host: list[str], path: list[str], block: np.ndarray, rounds: int = 400) -> None:
        powers = Powers()
        x = np.zeros((len(host), WEIGHTS), dtype=np.float32)
        for salt, texts in enumerate((host, path)):
            first = 0
            for n, row, place in gram_places(pa.array(texts, type=pa.string()), salt, powers):
                np.add.at(x, (row + first, place), 1)
                first += n
        x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
        self.weights, self.bias = np.zeros(WEIGHTS), 0.0
        seen = np.zeros(WEIGHTS)  # running squares scale the steps, so rare n-grams learn as well
        for _ in range(rounds):
            error = 0.5 * (1 + np.tanh((x @ self.weights.astype(np.float32) + self.bias) / 2)) - block
            slope = x.T @ error.astype(np.float32) / max(len(x), 1) + 1e-6 * self.weights
            seen += slope**2
            self.weights -= 2.0 * slope / (np.sqrt(seen) + 1e-8)
            self.bias -= error.mean() if len(x) else 0.0

    def blocks(self, host: pa.Array, path: pa.Array, powers: Powers) -> np.ndarray:
        return _sums(host, path, self.weights, powers) + self.bias > 0


def _judged(batches: Iterable[pa.RecordBatch], judge: Judge) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        verdict = np.where(judge.blocks(batch.column("host"), batch.column("path"), powers), "block", "allow")
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdict.tolist(), type=pa.string())], names=[*batch.schema.names, "learned"])


def judge_urls(pages: DataFrame, rules: Iterable[Rule], labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``host, path, rule`` and ``verdict`` (``allow`` or ``block``) to all rows of ``pages``.

    ``pages`` needs ``url``; its columns with the names above are replaced. ``labelled`` has ``host``, ``path`` and ``verdict``; at
    most ``training_rows`` distinct ones are learned from, chosen by a hash. The longest fitting rule decides, and
    ``rule`` names it; without one ``rule`` is null and the learned judgement stands. Null addresses and
    those without ``://`` have an empty host and path and are judged like any. Without labelled
    addresses everything that no rule blocks is allowed. ``rules`` is meant for lists of up to some hundreds.
    """
    ship_by_value()
    known = labelled.where("verdict IN ('allow', 'block')").select("host", "path", "verdict").distinct()
    known = known.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(training_rows).collect()
    judge = Judge([r.host or "" for r in known], [r.path or "" for r in known], np.array([r.verdict == "block" for r in known], dtype=np.float64))
    host, path = host_and_path()
    pages = pages.drop("host", "path", "rule", "verdict", "learned")
    pages = pages.withColumns({"host": host, "path": path})
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    pages = pages.mapInArrow(lambda batches: _judged(batches, judge), f"{kinds}, learned string").withColumn("_rule", rule_for(rules))
    return pages.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "learned")}).drop("_rule", "learned")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every address of ``pages``. What the rules decide is the labelled table for the other addresses."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    host, path = host_and_path()
    labelled = pages.select(host.alias("host"), path.alias("path")).select("host", "path", rule_for(SITE_RULES).alias("_rule")).where("_rule IS NOT NULL")
    return judge_urls(pages, SITE_RULES, labelled.select("host", "path", "_rule.verdict")).select("page_id", "host", "path", "rule", "verdict")
