"""Removal of repeated runs of lines, by prefix doubling over line identities.

Every line gets a name, the hash of its bytes. Two neighbouring names make the name of a run of two lines,
two of those that of four, and so on until runs of the wanted length are named: each doubling sorts the
suffixes of all line sequences by twice as many lines. Suffixes of one name form one interval of
common prefixes, so the first of them stays and every later run goes. Longer repeats are
the union of their runs, hence maximal stretches go as a whole. A long line is a passage of its own and counts as a
run alone; short ones, which many texts share by chance, do not. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

LEAST_LINES = 2
LONG_LINE_WORDS = 50


def _run_names(lines: str, length: int) -> str:
    """SQL for the names of all runs of ``length`` lines of an array column of line names."""
    names, reach = lines, 1
    while reach < length:
        step = min(reach, length - reach)
        names = (f"transform(array({names}), n -> IF(size(n) <= {step}, array(), "
                 f"transform(slice(n, 1, size(n) - {step}), (x, i) -> xxhash64(x, n[i + {step}]))))[0]")
        reach += step
    return names


def remove_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """Delete runs of at least ``least_lines`` lines that occurred before, in an earlier or the same document.

    So go single lines of at least ``long_line_words`` words, whatever stands around them.

    Lines end at line feeds and are compared byte by byte; earlier means a smaller ``doc_id``, then
    a smaller position. Runs are judged on the input, and runs of blank lines alone never count. Returns the
    rows of ``docs`` with all columns, ``text`` being the remaining lines, and three more: ``n_lines``,
    ``n_removed`` and ``n_runs`` (maximal deleted stretches); columns of ``docs`` with these names are replaced.
    A null text stays null and has no lines; a row with a null id stays whole. Rows that repeat an id are told
    apart by their text, and identical rows stay alike. An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_removed", "n_runs")
    mine = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_id"), F.split("text", "\n").alias("lines"))
    # A line with so many words has at least as many characters and the spaces between; few lines need their words counted.
    is_long = rf"length(l) >= {2 * long_line_words - 1} AND size(filter(split(l, '\\s+'), w -> w <> '')) >= {long_line_words}"
    named = mine.select(
        "doc_id", "text_id", F.expr("transform(lines, l -> IF(trim(l) = '', 0L, xxhash64(l)))").alias("names"),
        F.expr(f"filter(transform(lines, (l, i) -> IF({is_long}, struct(i AS place, xxhash64(l, 1L) AS run, 1 AS n), NULL)), x -> x IS NOT NULL)").alias("alone"))
    together = f"transform({_run_names('names', least_lines)}, (r, i) -> struct(i AS place, r AS run, {least_lines} AS n))"
    runs = named.select("*", F.expr(f"inline(concat({together}, alone))")).where("exists(slice(names, place + 1, n), x -> x <> 0)")
    runs = runs.select("run", F.struct("doc_id", "text_id", "place", "n").alias("at"))
    first = runs.groupBy("run").agg(F.min("at").alias("first"))
    later = runs.join(first, "run").where("at > first").groupBy("at.doc_id", "at.text_id").agg(F.collect_list(F.struct("at.place", "at.n")).alias("places"))
    later = later.select(F.col("doc_id").alias("later_id"), F.col("text_id").alias("later_text"), "places")

    joined = docs.join(later, (F.col("doc_id") == F.col("later_id")) & (F.xxhash64("text") == F.col("later_text")), "left")
    split = joined.withColumn("lines", F.split("text", "\n"))
    gone = F.expr("array_sort(array_distinct(flatten(transform(places, p -> sequence(p.place, p.place + p.n - 1)))))")
    split = split.withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
    kept = F.expr("concat_ws('\n', transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]))")
    stretches = F.expr("size(filter(gone, (p, i) -> i = 0 OR gone[i - 1] < p - 1))")
    return split.select(
        *[F.when(F.size("gone") > 0, kept).otherwise(F.col("text")).alias("text") if c == "text" else c for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.size("gone").alias("n_removed"), stretches.alias("n_runs"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without its repeated runs of lines."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
