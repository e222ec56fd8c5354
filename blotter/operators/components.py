"""Connected components of a table of links, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.sinks import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that it reaches.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Returns ``(node, component_id)`` for every id that is linked with another; an empty table gives an empty result.
    Alternates two rewirings until nothing changes: every id's larger neighbours move to its smallest
    neighbour, then its smaller ones do. Links stay as many as before or fewer, each round at least
    shortens the longest chain, and each round is one written table.
    """
    edges = stored(_pairs(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        upward = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = _pairs(upward)
        lowest = down.groupBy("u").agg(F.min("v").alias("low"))
        moved = down.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(_pairs(moved.unionByName(lowest.withColumnRenamed("low", "v"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()
