"""Row counts per group, the shared ordering rules and top-k selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per value of the keys, as ``n`` (long). Null keys form their own group.

    Partial aggregation runs before the shuffle, so a hot key costs one row per
    task, not one row per record.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def largest_first(*keys: str) -> list[Column]:
    """Order: ``n`` descending, ties by the keys ascending with nulls last."""
    return [F.desc("n")] + [F.asc_nulls_last(k) for k in keys]


def smallest_first(*keys: str) -> list[Column]:
    """Order: ``n`` ascending, ties by the keys ascending with nulls first."""
    return [F.asc("n")] + [F.asc_nulls_first(k) for k in keys]


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest groups of ``key`` by row count, ties by key ascending, nulls last.

    ``orderBy`` directly followed by ``limit`` plans as a top-k
    (TakeOrderedAndProject) instead of a full sort.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return count_by(df, key).orderBy(*largest_first(key)).limit(k)


def restrict_to_top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` is one of the k largest groups.

    The k keys are joined back with a broadcast left-semi join; the broadcast
    side holds at most k rows. A null key can rank but matches no row.
    """
    keys = top_k(df, key, k).select(key).where(F.col(key).isNotNull())
    return df.join(F.broadcast(keys), on=key, how="left_semi").select(*df.columns)


def restrict_to_values(df: DataFrame, key: str, values: list) -> DataFrame:
    """Keep rows whose ``key`` is in an explicit list of values."""
    return df.where(F.col(key).isin(list(values)))


def preview(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first n rows in a stable order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
