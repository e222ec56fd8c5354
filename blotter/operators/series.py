"""Chart-ready bar series computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bar_series(counts: DataFrame, label: str, descending: bool, log_scale: bool) -> DataFrame:
    """Number the bars of an aggregated ``(label, n)`` result 1, 2, 3, ... in plotting order.

    Tallest first: ``n`` descending, ties by label ascending with nulls last.
    Shortest first: ``n`` ascending, ties by label ascending with nulls first.
    With ``log_scale`` a ``log10_n`` column carries the bar height on a log axis.
    The window is global, so the input must be an aggregate (one row per bar).
    """
    if descending:
        order = [F.desc("n"), F.asc_nulls_last(label)]
    else:
        order = [F.asc("n"), F.asc_nulls_first(label)]
    out = counts.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col(label), F.col("n"),
    )
    if log_scale:
        out = out.withColumn("log10_n", F.log10(F.col("n").cast("double")))
    return out.orderBy("position")
