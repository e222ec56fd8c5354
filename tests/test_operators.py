"""Operators' fallback paths: checked broadcast, exact ranks with a coarse sketch, seeded samples."""

import contextlib
import io
import math
import random

from pyspark.sql import functions as F

from blotter.operators import ranks
from blotter.operators.joins import small_side
from blotter.operators.sketches import bernoulli_sample


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_long_arrays_count_towards_the_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(10).select(F.col("id").alias("k"), F.sequence(F.lit(1), F.lit(50)).alias("corners"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(small_side(dim, 510, F.size("corners")), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(small_side(dim, 509, F.size("corners")), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_small_side_broadcasts_only_under_its_limit(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(small_side(dim, limit=10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(small_side(dim, limit=9), "k"))
        assert big.join(small_side(dim, limit=9), "k").count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_kth_smallest_exact_even_with_a_coarse_sketch(spark):
    # A coarse sketch with a narrow bracket makes many brackets miss, so the whole-group
    # path is used too; a wide bracket exercises the bracketed path.
    rng = random.Random(1)
    rows = [(f"g{g}", float(rng.randrange(0, 50))) for g in range(6) for _ in range(rng.randrange(1, 300))]
    df = spark.createDataFrame(rows, "g string, v double")
    for q, accuracy, bracket in ((0.1, 2, 0.0001), (0.5, 2, 0.0001), (0.99, 3, 0.0), (1.0, 100, 0.5),
                                 (0.5, 10000, None)):
        got = {r.g: r.m for r in ranks.kth_smallest(df, ["g"], "v", q, "m", accuracy, bracket).collect()}
        groups = {}
        for g, v in rows:
            groups.setdefault(g, []).append(v)
        for g, vs in groups.items():
            vs.sort()
            assert got[g] == vs[math.ceil(q * len(vs)) - 1], (g, q)


def test_bernoulli_sample_is_reproducible_and_seeded(spark):
    df = spark.range(200000).withColumnRenamed("id", "pd_id")
    a = bernoulli_sample(df, "pd_id", 0.01, seed=3)
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(2000)
    assert a.agg(F.sum("pd_id")).first()[0] == bernoulli_sample(df.repartition(7), "pd_id", 0.01, 3) \
        .agg(F.sum("pd_id")).first()[0]
    assert a.agg(F.sum("pd_id")).first()[0] != bernoulli_sample(df, "pd_id", 0.01, 4).agg(F.sum("pd_id")).first()[0]
