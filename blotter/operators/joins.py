"""Joins against small tables with a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, limit: int, items: Column | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its rows, plus what ``items`` counts in each, are at most ``limit``.

    ``items`` is the number of elements of a row's arrays, so that a few rows with very long arrays are not
    shipped to every task. A larger table is returned unmarked, and the planner takes a shuffle join.
    """
    size = F.lit(1) if items is None else items + 1
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
