"""Spelling variants among the words of a corpus, found by walking a trie of all words with one edit to spend.

The trie is a table: one row for each prefix, with the letters that follow it and whether it is a word itself. A
state ``(word, position, node, edits)`` says how much of a word is read and where in the trie that leads. Level by level the states
of one depth join the prefixes of that depth, follow the next letter, and may spend their edit on another letter or on
leaving one out. A state that has read its whole word with the edit spent, and stands on a word, has found a neighbour.

An edit lies in the first half of a word or in the second. The trie holds each word forwards and backwards, and states start behind the
half that is the same, where few letters can follow. Insertions are deletions seen from the other word, and of two words that differ by
a letter the one with the smaller letter looks for the other.

Words of over 40 letters, which texts hold only by accident, would need a level for each letter. They are compared by the hashes
of what is left without one letter, in the same number of steps for any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.runtime import ship_by_value
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_AS_FREQUENT = 10
LONGEST_WALK = 40
PRIME = 2**61 - 1
BASE = 1_000_003
HALF = "CAST(length(word) DIV 2 AS INT)"

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every run of at least ``least_letters`` letters of each text as ``doc_id, word``; only A-Z become small."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_letters},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def with_slips(words: DataFrame, one_in: int = 31) -> DataFrame:
    """Leave one letter out of about every ``one_in``-th word, as a hasty typist would; the choice follows id and word."""
    drawn = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
    at = (F.col("drawn") % F.length("word")).cast("int")
    left = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return words.withColumn("drawn", drawn).select("doc_id", F.when(F.col("drawn") % one_in == 0, left).otherwise(F.col("word")).alias("word"))


def _trie(ways: DataFrame) -> DataFrame:
    """A row for each prefix that a state can reach: the letters after it, with the lengths of the words they lead to.

    A word itself has the empty letter.
    """
    depths = ways.select("way", "word", F.explode(F.expr(f"sequence({HALF}, length(word))")).alias("depth"))
    node = F.expr("left(word, depth)").alias("node")
    step = F.struct(F.expr("substr(word, depth + 1, 1)").alias("letter"), F.length("word").alias("length"))
    return depths.select("way", "depth", node, step.alias("step")).groupBy("way", "depth", "node").agg(F.collect_set("step").alias("steps"))


def _walk(states: DataFrame, level: DataFrame) -> DataFrame:
    """States after the nodes of one depth; ``found`` is set where a neighbour is.

    ``aim`` is the length of the words looked for: the word's own, or one less once a letter is left out. States only follow letters
    that lead to such words.
    """
    here = states.join(level, ["way", "node"])
    # A state with its edit left may leave out this letter, which then counts as read. Of equal letters the last one is left out.
    skipped = F.when(F.col("edits") == 1, F.struct("position", "aim")).when(
        F.expr("substr(word, position + 1, 1) <> substr(word, position + 2, 1)"), F.struct((F.col("position") + 1).alias("position"), (F.col("aim") - 1).alias("aim")))
    here = here.withColumn("skipped", skipped).withColumn("letter", F.expr("substr(word, skipped.position + 1, 1)"))
    follow = ("IF(exists(steps, s -> s.letter = letter AND s.length = skipped.aim), "
              "array(struct(IF(letter = '', NULL, letter) AS letter, skipped.position + 1 AS position, skipped.aim AS aim)), array())")
    replace = ("IF(edits = 0, transform(filter(steps, s -> s.length = aim AND s.letter > substr(word, position + 1, 1)), "
               "s -> struct(s.letter AS letter, position + 1 AS position, aim AS aim)), array())")
    here = here.select("way", "word", "node", F.expr(f"inline(concat({follow}, {replace}))"))
    return here.select("way", "word", "position", "aim", F.concat("node", F.coalesce("letter", F.lit(""))).alias("node"), F.col("letter").isNull().alias("found"))


def _without_one_letter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word and of what is left of it without any one letter."""
    for batch in batches:
        for word in batch.column(0).to_pylist():
            ends = [0] * (len(word) + 1)
            power = 1
            for i in range(len(word) - 1, -1, -1):
                ends[i] = (ends[i + 1] + ord(word[i]) * power) % PRIME
                power = power * BASE % PRIME
            keys, start = {(len(word), ends[0])}, 0
            back = pow(BASE, -1, PRIME)
            power = power * back % PRIME
            for i, letter in enumerate(word):
                keys.add((len(word) - 1, (start * back + ends[i + 1]) % PRIME))
                start = (start + ord(letter) * power) % PRIME
                power = power * back % PRIME
            lengths, hashes = zip(*keys)
            yield pa.RecordBatch.from_arrays([pa.array([word] * len(keys)), pa.array(lengths, type=pa.int32()), pa.array(hashes, type=pa.int64())], names=["word", "size", "key"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    keys = words.select("word").mapInArrow(_without_one_letter, "word string, size int, key long")
    pairs = keys.join(keys.withColumnRenamed("word", "other"), ["size", "key"]).where("word < other").select("word", "other").distinct()
    return pairs.where("levenshtein(word, other, 1) = 1")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word, other`` that differ by exactly one inserted, deleted or replaced letter, in both orders.

    ``words`` has a column ``word`` of different texts that are not empty.
    """
    ship_by_value()
    short = words.where(F.length("word") <= LONGEST_WALK)
    ways = short.select(F.lit(0).alias("way"), "word").unionByName(short.select(F.lit(1).alias("way"), F.reverse("word").alias("word")))
    ways = stored(ways, "word_ways")
    trie = stored(_trie(ways), "word_trie")
    span = ways.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    pairs = _long_neighbours(words.where(F.length("word") >= LONGEST_WALK))
    moved = None
    for depth in range((span[0] or 0) // 2, (span[1] or -1) + 1):
        fresh = ways.where(f"{HALF} <= {depth} AND length(word) > {depth}")
        states = fresh.select("way", "word", F.lit(depth).alias("position"), F.length("word").alias("aim"), F.expr(f"left(word, {depth})").alias("node"), F.lit(0).alias("edits"))
        if moved is not None:
            states = states.unionByName(moved.where("NOT found").select("way", "word", "position", "aim", "node", F.lit(1).alias("edits")))
        moved = stored(_walk(states, trie.where(F.col("depth") == depth).drop("depth")), "word_states")
        turned = lambda c: F.when(F.col("way") == 1, F.reverse(c)).otherwise(F.col(c))
        pairs = pairs.unionByName(moved.where("found").select(turned("word").alias("word"), turned("node").alias("other")))
    pairs = pairs.distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one, by doubling the distance each pass looks ahead."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        on = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def group_variants(words: DataFrame, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Trace each word to the more frequent spelling it is probably meant to be.

    ``words`` has a row with ``word`` for each occurrence. Words that occur ``least_count`` times are kept. A word's form is its near word
    (one letter inserted, deleted or replaced) that occurs most often, the smallest in code-point order of equals, if that
    is at least ``times`` as often as the word; its root is the last form reached so. Returns a row for each kept word: ``word, form`` (null if none),
    ``root`` (the word itself if none), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``. Null and empty words are ignored;
    an empty table gives an empty result.
    """
    counts = stored(words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word_counts")
    pairs = near_words(counts.select("word"))
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = pairs.join(others, "other").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    table = counts.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")))
    table = stored(table.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "word_forms")
    roots = _roots(table.where("form IS NOT NULL"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the long words of ``documents``, some of which lose a letter first to stand for typing slips."""
    words = with_slips(letter_runs(read_table(spark, tables_dir, "documents")))
    return group_variants(words.where(F.length("word") >= LEAST_LETTERS))
