"""Exact order statistics per group without gathering a group into one task.

``kth_smallest`` finds the ``ceil(q * n)``-th smallest value of every group
in distributed passes: a quantile sketch (partial-aggregated like any other
aggregate) brackets the wanted rank, exact counts below the bracket fix the
offset, and only rows inside the bracket, about ``6 / ACCURACY`` of a large
group, are ranked exactly. Groups too small for the sketch's guarantee are
ranked whole; they are small by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import shared_folder

# Sketch accuracy; its rank error is at most n / ACCURACY.
ACCURACY = 100_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null key is its own group)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def kth_smallest(df: DataFrame, keys: list[str], value: str, q: float, out_col: str,
                 accuracy: int | None = None, bracket: float | None = None, stored: bool = False) -> DataFrame:
    """Per group of ``keys``: the ``ceil(q * n)``-th smallest non-null ``value`` (1-based).

    Output: ``keys``, ``n`` (non-null values) and ``out_col``. ``accuracy`` is
    the sketch accuracy (default :data:`ACCURACY`) and ``bracket`` the rank
    fraction taken on each side of ``q`` (default three times the sketch's
    error). The answer is exact whatever they are; they only decide how many
    rows are ranked. Pass ``stored=True`` when ``df`` is already materialized
    (e.g. checkpointed by the caller), so it is not stored a second time.
    """
    if not 0.0 < q <= 1.0:
        raise ValueError("q must be in (0, 1]")
    accuracy = accuracy or ACCURACY
    delta = bracket if bracket is not None else 3.0 / accuracy
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    if not stored:
        # The values are read three times; a reliable checkpoint (in the shared
        # checkpoint folder) computes the upstream plan once and cuts its lineage.
        shared_folder(df.sparkSession)
        vals = vals.checkpoint(eager=True)
    pct = F.array(F.lit(max(0.0, q - delta)), F.lit(min(1.0, q + delta)))
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", pct, accuracy).alias("__b"),
    ).select(*keys, "n", F.ceil(F.col("n") * F.lit(q)).cast("bigint").alias("__k"),
             F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    tagged = join_null_safe(vals, bounds, keys)
    checks = tagged.groupBy(*keys).agg(
        F.count_if(F.col("__v") < F.col("__lo")).alias("__below"),
        F.count_if((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))).alias("__inside"),
    )
    plan = join_null_safe(bounds, checks, keys).select(
        *keys, "n", "__k", "__lo", "__hi",
        ((F.col("__below") < F.col("__k")) & (F.col("__k") <= F.col("__below") + F.col("__inside")))
        .alias("__ok"), "__below",
    )
    cand = join_null_safe(vals, plan, keys).where(
        ~F.col("__ok") | ((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))))
    offset = F.when(F.col("__ok"), F.col("__below")).otherwise(F.lit(0))
    # Equal values are one row with their count, so a value that many rows share costs no more than others.
    counted = cand.groupBy(*keys, "n", "__k", offset.alias("__offset"), "__v").agg(F.count("*").alias("__same"))
    upto = F.sum("__same").over(Window.partitionBy(*keys).orderBy("__v")) + F.col("__offset")
    ranked = counted.withColumn("__upto", upto)
    hit = ranked.where((F.col("__upto") >= F.col("__k")) & (F.col("__upto") - F.col("__same") < F.col("__k")))
    return hit.select(*keys, "n", F.col("__v").alias(out_col))
