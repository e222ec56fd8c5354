"""Applying the incident update feed: merged state, resolution history and what changed.

Changes of one row id are ordered by version, not by arrival. A re-delivered
change is an identical copy of the original, so the version-ordered
reductions below give the same answer whether or not copies are present;
where changes are counted, copies are first removed by ``update_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.calendar import materialize, month_index, span
from blotter.operators.ranks import kth_smallest
from blotter.plans.typing import distinct_by_row_id

_CLEAN = P.clean_label_sql("{c}")


def fold_updates(updates: DataFrame) -> DataFrame:
    """One row per pd_id summarising its changes.

    ``version`` is the highest version, ``deleted`` whether that version is a
    DELETE, and ``category``/``resolution`` the non-null value of the highest
    version that has one. The fold is associative and idempotent (max by
    version), so partial folds of micro-batches can be folded again.
    """
    def latest(col: str):
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("version")))

    return updates.groupBy("pd_id").agg(
        F.max("version").alias("version"),
        F.max_by(F.col("op") == "DELETE", F.col("version")).alias("deleted"),
        latest("category").alias("category"),
        F.max(F.when(F.col("category").isNotNull(), F.col("version"))).alias("category_version"),
        latest("resolution").alias("resolution"),
        F.max(F.when(F.col("resolution").isNotNull(), F.col("version"))).alias("resolution_version"),
    )


def refold(folds: DataFrame, *more: Column) -> DataFrame:
    """Combine several folds of the same pd_ids (e.g. one per micro-batch) into one, with ``more`` aggregates of other columns."""
    return folds.groupBy("pd_id").agg(
        F.max("version").alias("version"),
        F.max_by("deleted", "version").alias("deleted"),
        F.max_by("category", "category_version").alias("category"),
        F.max("category_version").alias("category_version"),
        F.max_by("resolution", "resolution_version").alias("resolution"),
        F.max("resolution_version").alias("resolution_version"),
        *more,
    )


def report_base(raw: DataFrame) -> DataFrame:
    """The stored category and resolution of each offense row id."""
    return distinct_by_row_id(raw, category=F.col("Category"), resolution=F.col("Resolution"))


def apply_folded(base: DataFrame, folded: DataFrame) -> DataFrame:
    """Merge folded changes into the base rows: deletions remove rows, newest values win."""
    b, u = base.alias("b"), folded.alias("u")
    merged = b.join(u, F.col("b.pd_id") == F.col("u.pd_id"), "full_outer").select(
        F.coalesce("b.pd_id", "u.pd_id").alias("pd_id"),
        F.coalesce("u.category", "b.category").alias("category"),
        F.coalesce("u.resolution", "b.resolution").alias("resolution"),
        F.coalesce("u.version", F.lit(0)).cast("int").alias("version"),
        F.coalesce("u.deleted", F.lit(False)).alias("deleted"),
    )
    return merged.where(~F.col("deleted")).drop("deleted")


def merge_incident_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The incident rows after the whole feed: one row per surviving pd_id with its version."""
    return apply_folded(report_base(raw), fold_updates(updates))


MERGE_INCIDENT_UPDATES_SQL = """
WITH base AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, Category AS category, Resolution AS resolution
              FROM incident_reports),
  u AS (SELECT DISTINCT * FROM incident_updates),
  f AS (SELECT pd_id, max(version) AS version, arg_max(op, version) AS last_op,
               arg_max(category, version) FILTER (WHERE category IS NOT NULL) AS category,
               arg_max(resolution, version) FILTER (WHERE resolution IS NOT NULL) AS resolution
        FROM u GROUP BY 1)
SELECT coalesce(b.pd_id, f.pd_id) AS pd_id, coalesce(f.category, b.category) AS category,
       coalesce(f.resolution, b.resolution) AS resolution, CAST(coalesce(f.version, 0) AS INTEGER) AS version
FROM base b FULL OUTER JOIN f ON b.pd_id = f.pd_id
WHERE coalesce(f.last_op, 'UPSERT') <> 'DELETE'
"""


# Versions of one row id handled together; a row id with more versions spreads over several tasks.
VERSION_BLOCK = 4096


def resolution_history(updates: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """Resolution of each row id per UPSERT version, with the interval during which it held.

    Copies are removed first. Versions are processed in blocks of ``block``
    per row id: windows run within a block, and one summary row per block
    carries the last resolution and the next block's first change time across
    block ends. So even a row id with millions of versions is never one task.
    """
    changes = updates.dropDuplicates(["update_id"]).withColumn(
        "__b", F.floor(F.col("version") / block))
    w = Window.partitionBy("pd_id", "__b").orderBy("version")
    local = changes.select(
        "pd_id", "__b", "version", "op", F.col("event_time").alias("valid_from"),
        F.last("resolution", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("__res"),
        F.lead("event_time").over(w).alias("__next"),
    )
    blocks = changes.groupBy("pd_id", "__b").agg(
        F.min_by("event_time", "version").alias("__first_time"),
        F.max_by("resolution", F.when(F.col("resolution").isNotNull(), F.col("version"))).alias("__last_res"),
    )
    wb = Window.partitionBy("pd_id").orderBy("__b")
    carried = blocks.select(
        "pd_id", "__b",
        F.lead("__first_time").over(wb).alias("__next_block_time"),
        F.last("__last_res", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry_res"),
    )
    hist = local.join(carried, ["pd_id", "__b"])
    valid_to = F.coalesce("__next", "__next_block_time")
    return hist.where(F.col("op") == "UPSERT").select(
        "pd_id", "version", F.coalesce("__res", "__carry_res").alias("resolution"), "valid_from",
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


RESOLUTION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM incident_updates),
  h AS (SELECT pd_id, version, op,
               last_value(resolution IGNORE NULLS) OVER (PARTITION BY pd_id ORDER BY version
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS resolution,
               event_time AS valid_from,
               lead(event_time) OVER (PARTITION BY pd_id ORDER BY version) AS valid_to
        FROM u)
SELECT pd_id, version, resolution, valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE op = 'UPSERT'
"""


def _report_districts(raw: DataFrame) -> DataFrame:
    return distinct_by_row_id(raw, district=P.clean_label("PdDistrict"))


def open_cases_by_district(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Surviving rows per cleaned district and how many still have no resolution (NONE or null)."""
    joined = merged.join(_report_districts(raw), "pd_id", "left")
    is_open = F.col("resolution").isNull() | (F.col("resolution") == "NONE")
    return joined.groupBy("district").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_open).alias("n_open"))


OPEN_CASES_BY_DISTRICT_SQL = f"""
WITH m AS ({MERGE_INCIDENT_UPDATES_SQL}),
  d AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, {_CLEAN.format(c='PdDistrict')} AS district
        FROM incident_reports)
SELECT d.district, count(*) AS n_rows,
       count(*) FILTER (WHERE m.resolution IS NULL OR m.resolution = 'NONE') AS n_open
FROM m LEFT JOIN d USING (pd_id) GROUP BY 1
"""


def reclassification_counts(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Row ids whose cleaned category changed from the report to the merged table, per (old, new)."""
    old = distinct_by_row_id(raw, old_category=P.clean_label("Category"))
    new = merged.select("pd_id", P.clean_label("category").alias("new_category"))
    pairs = old.join(new, "pd_id").where(
        F.col("old_category").isNotNull() & F.col("new_category").isNotNull()
        & (F.col("old_category") != F.col("new_category")))
    return pairs.groupBy("old_category", "new_category").agg(F.count(F.lit(1)).alias("n"))


RECLASSIFICATION_COUNTS_SQL = f"""
WITH m AS ({MERGE_INCIDENT_UPDATES_SQL}),
  o AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, {_CLEAN.format(c='Category')} AS old_category
        FROM incident_reports)
SELECT o.old_category, {_CLEAN.format(c='m.category')} AS new_category, count(*) AS n
FROM o JOIN m USING (pd_id)
WHERE o.old_category IS NOT NULL AND m.category IS NOT NULL AND o.old_category <> {_CLEAN.format(c='m.category')}
GROUP BY 1, 2
"""


def update_to_resolution_hours(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Hours from incident to its first recorded arrest, per cleaned category: count, exact median, mean.

    The median is the ``ceil(n/2)``-th smallest value, found without gathering
    a category's values into one task (see :func:`blotter.operators.ranks.kth_smallest`).
    """
    reports = distinct_by_row_id(raw, category=P.clean_label("Category"),
                                 ts=P.incident_timestamp("Date", "Time")).where(F.col("ts").isNotNull())
    arrests = updates.where((F.col("op") == "UPSERT") & F.col("resolution").startswith("ARREST")) \
        .groupBy("pd_id").agg(F.min("event_time").alias("arrest_time"))
    hours = materialize(reports.join(arrests, "pd_id").select(
        "category",
        (F.expr("timestampdiff(MICROSECOND, ts, arrest_time)") / F.lit(3_600_000_000.0)).alias("hours")))
    summary = hours.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.avg("hours").alias("mean_hours"))
    median = kth_smallest(hours, ["category"], "hours", 0.5, "median_hours", stored=True).drop("n")
    return summary.join(median, summary["category"].eqNullSafe(median["category"]), "left") \
        .select(summary["category"], "n", "median_hours", "mean_hours")


UPDATE_TO_RESOLUTION_HOURS_SQL = f"""
WITH r AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, {_CLEAN.format(c='Category')} AS category,
                  CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) + CAST(substr(Time, 1, 2) AS INTEGER) * INTERVAL 1 HOUR
                  + CAST(substr(Time, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE AS ts
           FROM incident_reports
           WHERE regexp_full_match(Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
             AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')),
  a AS (SELECT pd_id, min(event_time) AS t FROM incident_updates
        WHERE op = 'UPSERT' AND starts_with(resolution, 'ARREST') GROUP BY 1),
  h AS (SELECT r.category, epoch_us(a.t) - epoch_us(r.ts) AS us FROM r JOIN a USING (pd_id)),
  k AS (SELECT category, us, row_number() OVER (PARTITION BY category ORDER BY us) AS rk,
               count(*) OVER (PARTITION BY category) AS n FROM h)
SELECT category, max(n) AS n, max(us) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) / 3600000000.0 AS median_hours,
       avg(us / 3600000000.0) AS mean_hours
FROM k GROUP BY 1
"""


def late_update_rate_by_source(updates: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per source and month of the change: updates (copies once) and the share arriving late.

    An update is late when it arrives more than ``late_after_hours`` after the
    change was made.
    """
    once = updates.dropDuplicates(["update_id"])
    lag_us = F.expr("timestampdiff(MICROSECOND, event_time, received_at)")
    late = lag_us > F.lit(late_after_hours * 3_600_000_000)
    return once.groupBy("source", F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n"))


LATE_UPDATE_RATE_BY_SOURCE_SQL = """
SELECT source, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS n_late,
       (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000))::DOUBLE / count(*)
         AS late_share
FROM (SELECT DISTINCT * FROM incident_updates) GROUP BY 1, 2, 3
"""


def district_response_hours(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Hours from incident to its first recorded update of any kind, per cleaned district and year.

    Reports are one row per row id with a strict date and time; the median is
    the exact ``ceil(n/2)``-th smallest value (see
    :func:`blotter.operators.ranks.kth_smallest`).
    """
    reports = distinct_by_row_id(raw, district=P.clean_label("PdDistrict"),
                                 ts=P.incident_timestamp("Date", "Time")).where(F.col("ts").isNotNull())
    first = updates.groupBy("pd_id").agg(F.min("event_time").alias("first_update"))
    hours = materialize(reports.join(first, "pd_id").select(
        "district", F.year("ts").alias("incident_year"),
        (F.expr("timestampdiff(MICROSECOND, ts, first_update)") / F.lit(3_600_000_000.0)).alias("hours")))
    keys = ["district", "incident_year"]
    summary = hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("hours").alias("mean_hours"))
    median = kth_smallest(hours, keys, "hours", 0.5, "median_hours", stored=True).drop("n")
    cond = [summary[k].eqNullSafe(median[k]) for k in keys]
    return summary.join(median, cond, "left").select(
        summary["district"], summary["incident_year"], "n", "median_hours", "mean_hours")


DISTRICT_RESPONSE_HOURS_SQL = f"""
WITH r AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, {_CLEAN.format(c='PdDistrict')} AS district,
                  CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) + CAST(substr(Time, 1, 2) AS INTEGER) * INTERVAL 1 HOUR
                  + CAST(substr(Time, 4, 2) AS INTEGER) * INTERVAL 1 MINUTE AS ts
           FROM incident_reports
           WHERE regexp_full_match(Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
             AND regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')),
  a AS (SELECT pd_id, min(event_time) AS t FROM incident_updates GROUP BY 1),
  h AS (SELECT r.district, CAST(year(r.ts) AS INTEGER) AS incident_year, epoch_us(a.t) - epoch_us(r.ts) AS us
        FROM r JOIN a USING (pd_id)),
  k AS (SELECT *, row_number() OVER (PARTITION BY district, incident_year ORDER BY us) AS rk,
               count(*) OVER (PARTITION BY district, incident_year) AS n FROM h)
SELECT district, incident_year, max(n) AS n,
       max(us) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) / 3600000000.0 AS median_hours,
       avg(us / 3600000000.0) AS mean_hours
FROM k GROUP BY 1, 2
"""


def category_transition_matrix(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Where reclassified rows went: the share of each old category that moved to each new one."""
    counts = reclassification_counts(raw, merged)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("old_category")))


CATEGORY_TRANSITION_MATRIX_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY old_category) AS share FROM ({RECLASSIFICATION_COUNTS_SQL})
"""


def case_backlog_by_month(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Cases and open cases per district at the end of every month, from the first incident's month to the last one's.

    What was known at a month's end rests on the changes made by then: the highest version decides whether the case still
    exists, the highest that names a resolution whether it is open. A case is looked at only in months in which something
    happened to it. That gives one plus or minus for the month's totals, and running sums over the months give the backlog.
    """
    case = F.struct(F.col("month").alias("since"), "district", "resolution")
    dated = distinct_by_row_id(raw, day=P.strict_date("Date"), district=P.clean_label("PdDistrict"), resolution=F.col("Resolution")).where("day IS NOT NULL")
    cases = dated.withColumn("month", month_index(F.year("day"), F.month("day")))
    first, last = span(cases, "month")
    changed = updates.select(
        "pd_id", month_index(F.year("event_time"), F.month("event_time")).alias("month"), F.lit(None).alias("case"),
        F.struct("version", (F.col("op") == "DELETE").alias("deleted")).alias("newest"),
        F.when(F.col("resolution").isNotNull(), F.struct("version", "resolution")).alias("named"))
    started = cases.select("pd_id", "month", case.alias("case"), F.lit(None).alias("newest"), F.lit(None).alias("named"))
    points = started.unionByName(changed).groupBy("pd_id", "month").agg(*[F.max(c).alias(c) for c in ("case", "newest", "named")])

    of_case = Window.partitionBy("pd_id")
    by_month = of_case.orderBy("month")
    known = points.withColumns({"case": F.max("case").over(of_case), "newest": F.max("newest").over(by_month), "named": F.max("named").over(by_month)})
    known = known.where("month >= case.since").withColumn("exists", F.expr("IF(newest.deleted, 0, 1)"))
    known = known.withColumn("open", F.expr("IF(exists = 1 AND coalesce(named.resolution, case.resolution, 'NONE') = 'NONE', 1, 0)"))
    steps = known.select("month", "case.district", *[(F.col(c) - F.lag(c, 1, 0).over(by_month)).alias(c) for c in ("exists", "open")])

    steps = materialize(steps.groupBy("month", "district").agg(F.sum("exists").alias("exists"), F.sum("open").alias("open")))
    every_month = steps.select("district").distinct().select(F.explode(F.sequence(first, last)).alias("month"), "district", F.lit(0).alias("exists"), F.lit(0).alias("open"))
    monthly = steps.where(F.col("month") <= last).unionByName(every_month).groupBy("month", "district").agg(F.sum("exists").alias("exists"), F.sum("open").alias("open"))
    so_far = Window.partitionBy("district").orderBy("month")
    totals = monthly.select("month", "district", F.sum("exists").over(so_far).alias("n_cases"), F.sum("open").over(so_far).alias("n_open"))
    start = F.expr("make_date(CAST(month DIV 12 AS INT), CAST(month % 12 + 1 AS INT), 1)")
    return totals.where("n_cases > 0").select(start.alias("month_start"), "district", "n_cases", "n_open")


CASE_BACKLOG_BY_MONTH_SQL = f"""
WITH c AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, {_CLEAN.format(c='PdDistrict')} AS district, Resolution AS stored,
                  CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) AS d
           FROM incident_reports WHERE regexp_full_match(Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL),
  m AS (SELECT CAST(unnest(range(date_trunc('month', (SELECT min(d) FROM c)), (SELECT max(d) FROM c) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS m),
  s AS (SELECT m, c.pd_id, any_value(district) AS district, any_value(stored) AS stored, arg_max(op, version) AS last_op,
               arg_max(resolution, version) FILTER (WHERE resolution IS NOT NULL) AS named
        FROM m JOIN c ON d < m + INTERVAL 1 MONTH LEFT JOIN (SELECT DISTINCT * FROM incident_updates) u
          ON u.pd_id = c.pd_id AND event_time < m + INTERVAL 1 MONTH
        GROUP BY 1, 2)
SELECT m AS month_start, district, count(*) AS n_cases, count(*) FILTER (WHERE coalesce(named, stored, 'NONE') = 'NONE') AS n_open
FROM s WHERE last_op IS DISTINCT FROM 'DELETE' GROUP BY 1, 2
"""
