"""Comparing periods: the weekly command report, lasting changes of level, and season-free monthly counts.

Incidents are counted once, per day or month and label. Everything else runs over these counts, whose number follows the calendar
and the label vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.calendar import day_span, materialize, month_index
from blotter.operators.counting import count_by
from blotter.plans.typing import with_typed

_CLEAN = P.clean_label_sql("{c}")


def weekly_command_report(typed: DataFrame) -> DataFrame:
    """For every Sunday, district and category: recent incidents against the period before and the year before.

    Each district and category keeps one running total a day. A period's count is the difference of two totals,
    so no period is scanned by itself, however many reports it belongs to. Before the first day the total is 0.
    """
    kept = typed.select("incident_date", P.clean_label("district").alias("district"), P.clean_label("category").alias("category")).dropna()
    daily = materialize(count_by(kept, "incident_date", "district", "category"))
    first, last = day_span(daily, "incident_date")
    days = daily.select("district", "category").distinct().select("district", "category", F.explode(F.sequence(first, last)).alias("incident_date"))
    filled = days.join(daily, ["district", "category", "incident_date"], "left")
    so_far = Window.partitionBy("district", "category").orderBy("incident_date")
    totals = filled.withColumn("total", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    series = totals.groupBy("district", "category").agg(F.array_sort(F.collect_list(F.struct("incident_date", "total"))).alias("days"))
    sunday = F.explode(F.filter(F.transform("days", lambda d: d["incident_date"]), lambda d: F.dayofweek(d) == 1))
    reports = series.select("district", "category", "days", sunday.alias("report_date"))

    def upto(day: str) -> str:
        return f"coalesce(get(days, datediff({day}, days[0].incident_date)).total, 0L)"

    def between(before: str, end: str):
        return F.expr(f"{upto(end)} - {upto(before)}")

    a_year_ago = "add_months(report_date, -12)"
    counted = reports.select(
        "report_date", "district", "category",
        between("report_date - 7", "report_date").alias("n_7d"), between("report_date - 14", "report_date - 7").alias("prev_7d"),
        between("report_date - 28", "report_date").alias("n_28d"), between("report_date - 56", "report_date - 28").alias("prev_28d"),
        between("trunc(report_date, 'YEAR') - 1", "report_date").alias("n_ytd"), between(f"trunc({a_year_ago}, 'YEAR') - 1", a_year_ago).alias("prev_ytd"))
    any_count = F.greatest("n_28d", "prev_28d", "n_ytd", "prev_ytd") > 0
    return counted.where(any_count).withColumn("ytd_change", F.try_divide("n_ytd", "prev_ytd") - 1)


WEEKLY_COMMAND_REPORT_SQL = with_typed(f"""
, k AS (SELECT incident_date AS d, {_CLEAN.format(c='district')} AS district, {_CLEAN.format(c='category')} AS category, count(*) AS n
        FROM typed WHERE incident_date IS NOT NULL AND district IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3),
  days AS (SELECT CAST(unnest(range((SELECT min(d) FROM k), (SELECT max(d) FROM k) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS s),
  p AS (SELECT s, CAST(date_trunc('year', s) AS DATE) AS jan, CAST(s - INTERVAL 1 YEAR AS DATE) AS ago,
               CAST(date_trunc('year', s) - INTERVAL 1 YEAR AS DATE) AS jan_ago FROM days WHERE dayname(s) = 'Sunday'),
  r AS (SELECT s AS report_date, district, category,
               sum(n) FILTER (WHERE d > s - 7) AS n_7d, sum(n) FILTER (WHERE d > s - 14 AND d <= s - 7) AS prev_7d,
               sum(n) FILTER (WHERE d > s - 28) AS n_28d, sum(n) FILTER (WHERE d > s - 56 AND d <= s - 28) AS prev_28d,
               sum(n) FILTER (WHERE d >= jan) AS n_ytd, sum(n) FILTER (WHERE d >= jan_ago AND d <= ago) AS prev_ytd
        FROM p JOIN k ON d <= s AND d >= least(jan_ago, s - 55)
        WHERE d > s - 56 OR d >= jan OR d <= ago GROUP BY 1, 2, 3)
SELECT report_date, district, category, CAST(coalesce(n_7d, 0) AS BIGINT) AS n_7d, CAST(coalesce(prev_7d, 0) AS BIGINT) AS prev_7d,
       CAST(coalesce(n_28d, 0) AS BIGINT) AS n_28d, CAST(coalesce(prev_28d, 0) AS BIGINT) AS prev_28d,
       CAST(coalesce(n_ytd, 0) AS BIGINT) AS n_ytd, CAST(coalesce(prev_ytd, 0) AS BIGINT) AS prev_ytd,
       coalesce(n_ytd, 0) / prev_ytd - 1 AS ytd_change
FROM r
""")


def category_months(typed: DataFrame) -> DataFrame:
    """Rows per cleaned category and whole calendar month, 0 when none, as ``category, month_idx, n``.

    Whole months lie between the first and the last day with incidents, both included. Every category that occurs at all
    has all of them.
    """
    kept = typed.select("incident_date", P.clean_label("category").alias("category")).dropna()
    daily = materialize(count_by(kept, "category", "incident_date"))
    bounds = daily.agg(F.min("incident_date").alias("lo"), F.max("incident_date").alias("hi")).select(F.struct(
        (month_index(F.year("lo"), F.month("lo")) + F.when(F.dayofmonth("lo") > 1, 1).otherwise(0)).alias("first"),
        (month_index(F.year("hi"), F.month("hi")) - F.when(F.last_day("hi") > F.col("hi"), 1).otherwise(0)).alias("last"))).scalar()
    months = F.when(bounds["first"] <= bounds["last"], F.sequence(bounds["first"], bounds["last"]))
    grid = daily.select("category").distinct().select("category", F.explode(months).alias("month_idx"))
    monthly = daily.groupBy("category", month_index(F.year("incident_date"), F.month("incident_date")).alias("month_idx")).agg(F.sum("n").alias("n"))
    return grid.join(monthly, ["category", "month_idx"], "left").select("category", "month_idx", F.coalesce("n", F.lit(0)).alias("n"))


def _month_start(index: str) -> str:
    return f"make_date(CAST({index} DIV 12 AS INT), CAST({index} % 12 + 1 AS INT), 1)"


def category_level_shifts(typed: DataFrame, least_months: int = 12) -> DataFrame:
    """The month in which each category's monthly count changed its level most.

    A series is split in two parts of at least ``least_months`` months that lie closest to their own means. Running sums give each
    split's distance at once: the squares that a split explains are ``(T * s - i * S)^2 / (T * i * (T - i))``, with ``s`` the
    sum of the first ``i`` of ``T`` months and ``S`` that of all. Equal splits go to the earliest. Series that never vary and
    those shorter than two parts are absent.
    """
    series = category_months(typed)
    whole, before = Window.partitionBy("category"), Window.partitionBy("category").orderBy("month_idx").rowsBetween(Window.unboundedPreceding, -1)
    exact = F.col("n").cast("double")
    split = series.withColumns({"T": F.count("*").over(whole), "S": F.sum(exact).over(whole), "Q": F.sum(exact * exact).over(whole),
                                "i": F.count("*").over(before), "s1": F.sum(exact).over(before)})
    split = split.where(f"i >= {least_months} AND T - i >= {least_months} AND T * Q > S * S")
    split = split.withColumn("explained", F.expr("pow(T * s1 - i * S, 2) / (i * (T - i)) / (T * Q - S * S)"))
    # Splits that explain the same may differ in the last digit.
    best = split.withColumn("most", F.max("explained").over(whole)).where("explained >= most * (1 - 1e-12)")
    best = best.groupBy("category").agg(F.min_by(F.struct("month_idx", "T", "S", "i", "s1", "explained"), "month_idx").alias("b")).select("category", "b.*")
    return best.select("category", F.expr(_month_start("month_idx")).alias("shift_month"), F.expr("s1 / i").alias("mean_before"),
                       F.expr("(S - s1) / (T - i)").alias("mean_after"), "explained")


_CATEGORY_MONTHS_SQL = f"""
  k AS (SELECT {_CLEAN.format(c='category')} AS category, incident_date AS d FROM typed WHERE incident_date IS NOT NULL AND category IS NOT NULL),
  months AS (SELECT CAST(unnest(range(date_trunc('month', (SELECT min(d) FROM k)), (SELECT max(d) FROM k) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS m),
  whole AS (SELECT m FROM months WHERE m >= (SELECT min(d) FROM k) AND last_day(m) <= (SELECT max(d) FROM k)),
  c AS (SELECT category, m, (SELECT count(*) FROM k WHERE k.category = a.category AND date_trunc('month', k.d) = m) AS n
        FROM (SELECT DISTINCT category FROM k) a CROSS JOIN whole)
"""

CATEGORY_LEVEL_SHIFTS_SQL = with_typed(f"""
, {_CATEGORY_MONTHS_SQL},
  parts AS (SELECT a.category, a.m, b.n, b.m < a.m AS early FROM c a JOIN c b USING (category)),
  sums AS (SELECT category, m, count(*) FILTER (WHERE early) AS i, count(*) FILTER (WHERE NOT early) AS j,
                  avg(n) FILTER (WHERE early) AS mean_before, avg(n) FILTER (WHERE NOT early) AS mean_after,
                  var_pop(n) FILTER (WHERE early) * count(*) FILTER (WHERE early)
                  + var_pop(n) FILTER (WHERE NOT early) * count(*) FILTER (WHERE NOT early) AS rest, var_pop(n) * count(*) AS total
           FROM parts GROUP BY 1, 2),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(rest / total, 11), m) AS place
             FROM sums WHERE i >= 12 AND j >= 12 AND total > 0)
SELECT category, m AS shift_month, mean_before, mean_after, 1 - rest / total AS explained FROM ranked WHERE place = 1
""")


def seasonally_adjusted_counts(typed: DataFrame) -> DataFrame:
    """Monthly counts per category with their trend, and without what recurs each year.

    The trend is the mean of the year around a month, whose two outer months count half; it is null where that year
    leaves the range. A calendar month's season is its mean distance from the trend, less the mean of the twelve. With
    fewer than 24 whole months there are no rows.
    """
    by_month = Window.partitionBy("category").orderBy("month_idx")
    around = F.sum("n").over(by_month.rowsBetween(-6, 6)) + F.sum("n").over(by_month.rowsBetween(-5, 5))
    complete = F.count("*").over(by_month.rowsBetween(-6, 6)) == 13
    series = category_months(typed).withColumn("T", F.count("*").over(Window.partitionBy("category"))).where("T >= 24")
    series = series.withColumn("trend", F.when(complete, around / 24)).withColumn("calendar_month", F.col("month_idx") % 12)
    season = F.avg(F.col("n") - F.col("trend")).over(Window.partitionBy("category", "calendar_month"))
    means = series.groupBy("category", "calendar_month").agg(F.avg(F.col("n") - F.col("trend")).alias("mean"))
    level = means.groupBy("category").agg(F.avg("mean").alias("level"))
    adjusted = series.withColumn("season", season).join(level, "category")
    return adjusted.select("category", F.expr(_month_start("month_idx")).alias("month_start"), "n", "trend", F.expr("n - (season - level)").alias("adjusted"))


SEASONALLY_ADJUSTED_COUNTS_SQL = with_typed(f"""
, {_CATEGORY_MONTHS_SQL},
  t AS (SELECT a.category, a.m, a.n, (SELECT CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(datediff('month', a.m, b.m)) = 6 THEN b.n / 2 ELSE b.n END) / 12 END
                                     FROM c b WHERE b.category = a.category AND abs(datediff('month', a.m, b.m)) <= 6) AS trend FROM c a),
  means AS (SELECT category, month(m) AS month, avg(n - trend) AS mean FROM t GROUP BY 1, 2),
  season AS (SELECT category, month, mean - avg(mean) OVER (PARTITION BY category) AS season FROM means)
SELECT t.category, t.m AS month_start, t.n, t.trend, t.n - s.season AS adjusted
FROM t JOIN season s ON s.category = t.category AND s.month = month(t.m) WHERE (SELECT count(*) FROM whole) >= 24
""")
