"""Approximate answers with stated error bounds, computed by mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counting import count_by


def approx_distinct(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01,
                    out_col: str = "n_est") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out_col))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: values whose rank is within ``n / accuracy`` of each wanted quantile rank.

    Every returned value is one of the group's own values.
    """
    arr = F.percentile_approx(value, F.array(*[F.lit(q) for q in qs.values()]), accuracy)
    out = df.groupBy(*keys).agg(arr.alias("__q"), F.count(F.lit(1)).alias("n"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(qs)])


def heavy_hitters(df: DataFrame, key: str, share: float, out_col: str = "n_est", total=None) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are exact: partial aggregation collapses each key map-side, so a key
    holding a third of all rows still costs one row per task before the
    shuffle. The total (all rows of ``df`` unless given) is a scalar subquery
    evaluated by Spark.
    """
    counts = count_by(df, key)
    if total is None:
        total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(key, F.col("n").alias(out_col))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, so a retried or
    re-planned task keeps exactly the same rows.
    """
    scale = 1 << 52
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale)) / F.lit(float(scale))
    return df.where(u < F.lit(fraction))
