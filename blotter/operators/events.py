"""Time-proximity operators over keyed events, safe against hot keys.

Both operators cut each key's timeline into fixed time buckets and shuffle
on ``(key, bucket)``, so a key holding a large share of all events (one
busy address) is spread over as many tasks as it has buckets. Neither ever
materialises pairs of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_close_pairs_between_groups(events: DataFrame, key: str, group: str, t: str, within: int) -> DataFrame:
    """Per ``key``: unordered pairs of events with ``|t1 - t2| <= within`` and different ``group`` values.

    One shuffle on ``(key, bucket)`` serves every window: for each event, the
    events of the previous bucket within reach (all, and those of its own
    group) and the size of its bucket (all, and its own group). Pairs inside
    a bucket are ``(m^2 - sum m_g^2) / 2``; pairs across buckets are summed
    per event. Nothing is paired explicitly.
    """
    width = within + 1
    bucket = F.floor(F.col(t) / width)
    # Each event appears in its own bucket and, as a "previous" copy, in the next one.
    copies = F.explode(F.array(
        F.struct(bucket.alias("b"), F.lit(0).alias("prev")),
        F.struct((bucket + 1).alias("b"), F.lit(1).alias("prev")),
    )).alias("__c")
    both = events.select(key, group, F.col(t).alias("__t"), copies) \
        .select(key, group, "__t", F.col("__c.b").alias("__b"), F.col("__c.prev").alias("__prev")) \
        .repartition(key, "__b")
    reach = (-within, 0)
    w_all = Window.partitionBy(key, "__b").orderBy("__t").rangeBetween(*reach)
    w_grp = Window.partitionBy(key, "__b", group).orderBy("__t").rangeBetween(*reach)
    own_rows = F.lit(1) - F.col("__prev")
    scored = both.select(
        key, "__prev",
        (F.sum("__prev").over(w_all) - F.sum("__prev").over(w_grp)).alias("__cross"),
        (F.sum(own_rows).over(Window.partitionBy(key, "__b"))
         - F.sum(own_rows).over(Window.partitionBy(key, "__b", group))).alias("__in"),
    ).where(F.col("__prev") == 0)
    per_key = scored.groupBy(key).agg(F.sum("__cross").alias("__cross"), F.sum("__in").alias("__in"))
    return per_key.select(key, (F.col("__cross") + F.col("__in") / 2).cast("bigint").alias("n_pairs"))


def sessionize(events: DataFrame, key: str, t: str, gap: int, bucket: int, extra: list[str]) -> DataFrame:
    """Assign each event the start time of its session within its key.

    A new session starts at an event more than ``gap`` after the previous event
    of the same key (equal times share a session). Sessions are found per
    ``(key, bucket)`` first, then chained across buckets using one summary row
    per bucket, so a long-running session of a hot key never needs one task.

    Returns the events with a ``session_start`` column (same unit as ``t``).
    """
    ev = events.select(key, F.col(t).alias("__t"), *extra).withColumn("__b", F.floor(F.col("__t") / bucket))
    # Extra columns break ties between equal times so every window sees one order.
    w = Window.partitionBy(key, "__b").orderBy("__t", *extra)
    prev = F.lag("__t").over(w)
    starts = ev.withColumn("__new", (prev.isNull() | (F.col("__t") - prev > gap)).cast("int"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = starts.withColumn("__ln", F.sum("__new").over(upto)) \
        .withColumn("__lstart", F.last(F.when(F.col("__new") == 1, F.col("__t")), ignorenulls=True).over(upto))
    # The per-bucket summary and the final join both read the local sessions and reuse their one shuffle.
    summary = local.groupBy(key, "__b").agg(
        F.min("__t").alias("__first"), F.max("__t").alias("__last"),
        F.max("__ln").alias("__nsess"), F.max("__lstart").alias("__last_start"),
    )
    ws = Window.partitionBy(key).orderBy("__b")
    chained = summary.withColumn("__gapnew", F.lag("__last").over(ws).isNull()
                                 | (F.col("__first") - F.lag("__last").over(ws) > gap))
    # A bucket's first session restarts at its first event when the gap from the previous
    # bucket is large; otherwise it continues the session that ended the previous bucket.
    r0 = F.when(F.col("__gapnew"), F.col("__first"))
    r1 = F.when(F.col("__nsess") > 1, F.col("__last_start"))
    carry = F.last(F.coalesce(r1, r0), ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    firsts = chained.select(key, "__b", F.coalesce(r0, carry).alias("__first_start"))
    joined = local.join(firsts, [key, "__b"])
    start = F.when(F.col("__ln") == 1, F.col("__first_start")).otherwise(F.col("__lstart"))
    return joined.select(key, F.col("__t").alias(t), *extra, start.alias("session_start"))
