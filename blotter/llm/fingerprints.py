"""Document fingerprints by one-permutation MinHash, as DataFrame expressions.

Every run of five words is hashed once. The leading bits of the hash choose one of 128 bins, and each bin keeps
its smallest hash. A bin without any borrows from a bin that has one, chosen by a hash of both
bins' numbers, so similar texts borrow alike. Eight low bits of each bin are stored. Unrelated bins agree in
these by chance once in 256, which the estimate takes into account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

WORDS = 5
BIN_BITS = 7
STORED_BITS = 8
IDS_TOGETHER = 256


def with_bins(df: DataFrame, text: str, out: str, words: int = WORDS) -> DataFrame:
    """Add ``out``: the stored bits of each bin of a text, an empty array for a text without words."""
    shift, low = 64 - BIN_BITS, 2**STORED_BITS - 1
    run = ", ".join(f"_words[i + {j}]" for j in range(words))
    steps = {
        "_words": rf"transform(filter(split({text}, '[\\x20\\x09-\\x0D]+'), w -> w <> ''), w -> xxhash64(w))",
        "_runs": f"CASE WHEN size(_words) >= {words} THEN transform(sequence(0, size(_words) - {words}), i -> xxhash64({run})) "
                 "WHEN size(_words) > 0 THEN array(aggregate(_words, 0L, (a, w) -> xxhash64(a, w))) ELSE CAST(array() AS array<bigint>) END",
        "_runs_sorted": "sort_array(_runs)",
        "_least": f"filter(_runs_sorted, (x, i) -> i = 0 OR shiftrightunsigned(x, {shift}) <> shiftrightunsigned(_runs_sorted[i - 1], {shift}))",
        "_bins": f"transform(_least, x -> CAST(shiftrightunsigned(x, {shift}) AS INT))",
        out: f"IF(size(_least) = 0, CAST(array() AS array<int>), transform(sequence(0, {2**BIN_BITS - 1}), b -> CAST({low} & "
             "CASE WHEN array_contains(_bins, b) THEN _least[CAST(array_position(_bins, b) AS INT) - 1] "
             "ELSE _least[array_min(transform(_bins, (c, i) -> struct(xxhash64(b, c) AS turn, i AS place))).place] END AS INT)))",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, F.expr(expression))
    return df.drop(*[name for name in steps if name != out])


def packed(bins: str) -> Column:
    """The fingerprint as a hexadecimal string, two digits a bin."""
    return F.expr(f"concat_ws('', transform({bins}, x -> lpad(hex(x), 2, '0')))")


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; 1 for two texts without words, 0 for one."""
    equal = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), same -> same))") / 2**BIN_BITS
    chance = 2.0**-STORED_BITS
    estimate = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(estimate)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare both and the next document's.

    Documents follow each other by descending ``doc_id``, the first after the last; rows that repeat an id
    are ordered by text, and null ids come last. In the edited text the last third of the characters is
    replaced by the first as many of the next document, or all it has. Null texts count as empty. Only ``doc_id``
    and ``text`` are read. An empty table gives an empty result.

    Texts are shuffled once, by ranges of 256 ids, within which a window finds the next one. Only the first
    document of each range is passed on to the range before it.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("doc_id") / IDS_TOGETHER), F.lit(-(2**60))))
    order = [F.desc_nulls_last("doc_id"), F.col("text")]
    parts = rows.groupBy("part").agg(F.max_by("text", F.struct("doc_id", -F.xxhash64("text"))).alias("_"), F.max("doc_id").alias("top"))
    tops = rows.select("part", "doc_id").groupBy("part").agg(F.max("doc_id").alias("top"))
    downward = Window.orderBy(F.desc("part"))
    after = tops.select("part", F.lead("part").over(downward).alias("after"), F.first("part").over(downward).alias("highest"))
    firsts = parts.select(F.col("part").alias("after"), F.col("_").alias("first_text"))
    after = after.select("part", F.coalesce("after", "highest").alias("after")).join(firsts, "after").select("part", "first_text")

    within = Window.partitionBy("part").orderBy(*order)
    rows = rows.withColumn("next_text", F.lead("text").over(within))
    rows = rows.join(with_bins(after, "first_text", "first_bins"), "part")
    rows = rows.withColumn("next_text", F.coalesce("next_text", "first_text")).withColumn("n_chars", F.length("text").cast("long"))
    third = "CAST(n_chars DIV 3 AS INT)"
    rows = rows.withColumn("edited", F.expr(f"concat(substring(text, 1, CAST(n_chars AS INT) - {third}), substring(next_text, 1, {third}))"))
    rows = with_bins(with_bins(rows, "text", "bins"), "edited", "edited_bins")
    rows = rows.select("doc_id", "part", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "bins", "edited_bins", "first_bins")
    rows = rows.withColumn("next_bins", F.coalesce(F.lead("bins").over(within), "first_bins"))
    return rows.select("doc_id", "n_chars", "edited_sha256", packed("bins").alias("fingerprint"), packed("edited_bins").alias("edited_fingerprint"),
                       likeness("bins", "edited_bins").alias("near_edited"), likeness("bins", "next_bins").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
