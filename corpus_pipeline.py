"""From raw documents to packed training sequences, one stored table a stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage's result to the cluster's shared
folder and reads it back as the next stage's input, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import line_dedup, ngram_join, packing, quality, substring_dedup
from blotter.llm.tokens import read_vocabulary, tokenizer_file
from blotter.sources.sinks import stored
from blotter.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents, ``n_chars`` counted anew where there is one."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    scored = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where("score >= 0.5").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that came before; those of which nothing is left go."""
    left = line_dedup.remove_repeated_lines(docs)
    return _with_text(left.where("n_removed = 0 OR n_removed < n_lines"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = stored(ngram_join.near_duplicates(docs), "groups")
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; characters cut in half and emptied texts go."""
    left = substring_dedup.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    whole = F.expr("CAST(kept AS STRING)")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.expr("replace(make_valid_utf8(CAST(kept AS STRING)), '\\uFFFD', '')"))
    return _with_text(left.withColumn("text", text), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, each with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, read_vocabulary(tokenizer_file()))


STAGES = [
    ("quality", good_quality),
    ("line dedup", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("passage dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
