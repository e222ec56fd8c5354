"""Approximate answers and samples: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from blotter.plans.trends import district_daily_filled
from blotter.schema import TYPED_COLUMNS


def approx_distinct_incidents_by_district(raw: DataFrame) -> DataFrame:
    """Estimated distinct incident numbers per district (exact text), about 1% standard error."""
    return approx_distinct(raw.withColumnRenamed("PdDistrict", "district"), ["district"], "IncidntNum",
                           rsd=0.01, out_col="n_incidents_est")


def approx_top_addresses(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``share`` of all rows, with their row counts."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    kept = raw.select(F.col("Address").alias("address")).where(F.col("address").isNotNull())
    return heavy_hitters(kept, "address", share, total=total)


def approx_daily_count_quantiles(typed: DataFrame, districts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of each district's zero-filled daily counts."""
    daily = district_daily_filled(typed, districts)
    q = approx_quantiles(daily, ["district"], "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("district", "p50", "p90", "p99")


def approx_update_lag_percentiles(updates: DataFrame) -> DataFrame:
    """Percentiles of arrival lag (seconds) of updates per source, each copy counted once."""
    once = updates.dropDuplicates(["update_id"])
    lag = once.select("source", (F.expr("timestampdiff(MICROSECOND, event_time, received_at)") / 1e6)
                      .alias("lag_seconds"))
    return approx_quantiles(lag, ["source"], "lag_seconds", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def stratified_sample_by_district(typed_distinct: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct offense row kept independently with probability ``fraction``, within every district.

    The keep decision hashes ``pd_id`` with the seed, so it is the same in every
    stratum, reproducible under task retries, and different for another seed.
    """
    return bernoulli_sample(typed_distinct, "pd_id", fraction, seed).select(*TYPED_COLUMNS)

