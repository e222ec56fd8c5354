"""When incidents happen: trends, filled daily series, rolling means, ranks and cubes.

Windows here run over aggregated rows (one per day, month or group), whose
number is bounded by the calendar and the label vocabulary, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.calendar import day_calendar, day_span, materialize, month_calendar, month_index, span
from blotter.operators.counting import count_by
from blotter.plans.typing import with_typed

_CLEAN = P.clean_label_sql("{c}")


def yearly_category_trend(typed: DataFrame) -> DataFrame:
    """Per year and cleaned category: rows, share of the year, previous year's rows and growth."""
    kept = typed.select("incident_year", P.clean_label("category").alias("category")) \
        .where(F.col("incident_year").isNotNull() & F.col("category").isNotNull())
    counts = count_by(kept, "incident_year", "category")
    by_year = Window.partitionBy("incident_year")
    prev_year = Window.partitionBy("category").orderBy("incident_year").rangeBetween(-1, -1)
    return counts.select(
        "incident_year", "category", "n",
        (F.col("n") / F.sum("n").over(by_year)).alias("share"),
        F.sum("n").over(prev_year).alias("prev_n"),
    ).withColumn("growth", F.try_divide(F.col("n"), F.col("prev_n")) - 1)


YEARLY_CATEGORY_TREND_SQL = with_typed(f"""
, c AS (SELECT incident_year, {_CLEAN.format(c='category')} AS category, count(*) AS n FROM typed
        WHERE incident_year IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT a.incident_year, a.category, a.n, a.n / sum(a.n) OVER (PARTITION BY a.incident_year) AS share,
       b.n AS prev_n, a.n / b.n - 1 AS growth
FROM c a LEFT JOIN c b ON b.category = a.category AND b.incident_year = a.incident_year - 1
""")


def monthly_counts_filled(typed: DataFrame) -> DataFrame:
    """Rows per month from the first to the last month with rows, empty months as 0."""
    dated = typed.where(F.col("incident_date").isNotNull())
    counts = materialize(count_by(dated, month_index(F.col("incident_year"), F.col("incident_month"))
                                  .alias("month_idx")))
    first, last = span(counts, "month_idx")
    months = month_calendar(typed, first, last)
    return months.join(counts, "month_idx", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def monthly_yoy_change(typed: DataFrame) -> DataFrame:
    """Monthly rows with the same month a year earlier and the change (gaps filled with 0)."""
    filled = monthly_counts_filled(typed)
    year_ago = Window.orderBy("month_idx").rangeBetween(-12, -12)
    return filled.select(
        "incident_year", "incident_month", "n",
        F.sum("n").over(year_ago).alias("prev_n"),
    ).withColumn("change", F.col("n") - F.col("prev_n"))


MONTHLY_YOY_CHANGE_SQL = with_typed("""
, c AS (SELECT incident_year * 12 + incident_month - 1 AS m, count(*) AS n FROM typed
        WHERE incident_date IS NOT NULL GROUP BY 1),
  s AS (SELECT unnest(range((SELECT min(m) FROM c), (SELECT max(m) FROM c) + 1)) AS m),
  f AS (SELECT s.m, coalesce(c.n, 0) AS n FROM s LEFT JOIN c USING (m))
SELECT CAST(a.m // 12 AS INTEGER) AS incident_year, CAST(a.m % 12 + 1 AS INTEGER) AS incident_month,
       a.n, b.n AS prev_n, a.n - b.n AS change
FROM f a LEFT JOIN f b ON b.m = a.m - 12
""")


def cumulative_monthly_counts(typed: DataFrame) -> DataFrame:
    """Monthly rows with a running total within each year (months with rows only)."""
    counts = count_by(typed.where(F.col("incident_date").isNotNull()), "incident_year", "incident_month")
    running = Window.partitionBy("incident_year").orderBy("incident_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("running_n", F.sum("n").over(running))


CUMULATIVE_MONTHLY_COUNTS_SQL = with_typed("""
SELECT incident_year, incident_month, n,
       sum(n) OVER (PARTITION BY incident_year ORDER BY incident_month) AS running_n
FROM (SELECT incident_year, incident_month, count(*) AS n FROM typed
      WHERE incident_date IS NOT NULL GROUP BY 1, 2)
""")


def daily_counts_filled(typed: DataFrame) -> DataFrame:
    """Rows per day from the first to the last incident date, days without rows as 0."""
    dated = typed.where(F.col("incident_date").isNotNull())
    counts = materialize(count_by(dated, "incident_date"))
    first, last = day_span(counts, "incident_date")
    days = day_calendar(typed, first, last)
    return days.join(counts, "incident_date", "left").select(
        "incident_date", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))


DAILY_COUNTS_FILLED_SQL = with_typed("""
, c AS (SELECT incident_date, count(*) AS n FROM typed WHERE incident_date IS NOT NULL GROUP BY 1),
  s AS (SELECT CAST(unnest(range((SELECT min(incident_date) FROM c),
                                 (SELECT max(incident_date) FROM c) + INTERVAL 1 DAY,
                                 INTERVAL 1 DAY)) AS DATE) AS incident_date)
SELECT s.incident_date, coalesce(c.n, 0) AS n FROM s LEFT JOIN c USING (incident_date)
""")


def district_daily_filled(typed: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows per (district, day) for every district of the table and every day of the span, 0-filled.

    Only rows whose cleaned district names a district of the table count; the
    span is that of the kept rows, the same for every district.
    """
    names = districts.select("district").distinct()
    kept = typed.select(P.clean_label("district").alias("district"), "incident_date") \
        .where(F.col("incident_date").isNotNull()).join(names, "district", "left_semi")
    counts = materialize(count_by(kept, "district", "incident_date"))
    first, last = day_span(counts, "incident_date")
    grid = names.select("district", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
                        .alias("incident_date"))
    return grid.join(counts, ["district", "incident_date"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def rolling_district_daily(typed: DataFrame, districts: DataFrame) -> DataFrame:
    """Daily rows per district with trailing 7- and 28-day means (days before the span left out)."""
    daily = district_daily_filled(typed, districts)
    w = Window.partitionBy("district").orderBy("incident_date")
    return daily.select(
        "district", "incident_date", "n",
        F.avg("n").over(w.rowsBetween(-6, 0)).alias("avg_7d"),
        F.avg("n").over(w.rowsBetween(-27, 0)).alias("avg_28d"),
    )


_DISTRICT_DAILY_SQL = f"""
, k AS (SELECT {_CLEAN.format(c='district')} AS district, incident_date FROM typed
        WHERE incident_date IS NOT NULL
          AND {_CLEAN.format(c='district')} IN (SELECT district FROM districts)),
  c AS (SELECT district, incident_date, count(*) AS n FROM k GROUP BY 1, 2),
  s AS (SELECT CAST(unnest(range((SELECT min(incident_date) FROM k),
                                 (SELECT max(incident_date) FROM k) + INTERVAL 1 DAY,
                                 INTERVAL 1 DAY)) AS DATE) AS incident_date),
  g AS (SELECT d.district, s.incident_date, coalesce(c.n, 0) AS n
        FROM (SELECT DISTINCT district FROM districts) d CROSS JOIN s
        LEFT JOIN c ON c.district = d.district AND c.incident_date = s.incident_date)
"""

ROLLING_DISTRICT_DAILY_SQL = with_typed(_DISTRICT_DAILY_SQL + """
SELECT district, incident_date, n,
       avg(n) OVER (PARTITION BY district ORDER BY incident_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       avg(n) OVER (PARTITION BY district ORDER BY incident_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_28d
FROM g
""")


def anomaly_days(typed: DataFrame, districts: DataFrame, sigmas: float = 3.0, days: int = 28) -> DataFrame:
    """District days whose count exceeds the mean of the previous ``days`` days by ``sigmas`` deviations.

    Only days with a full baseline inside the span are tested; the deviation is
    the population standard deviation.
    """
    daily = district_daily_filled(typed, districts)
    w = Window.partitionBy("district").orderBy("incident_date")
    base = w.rowsBetween(-days, -1)
    scored = daily.select(
        "district", "incident_date", "n",
        F.row_number().over(w).alias("day_no"),
        F.avg("n").over(base).alias("baseline_mean"),
        F.stddev_pop("n").over(base).alias("baseline_sd"),
    )
    return scored.where(
        (F.col("day_no") > days) & (F.col("n") > 0)
        & (F.col("n") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
    ).drop("day_no")


ANOMALY_DAYS_SQL = with_typed(_DISTRICT_DAILY_SQL + """
, b AS (SELECT district, incident_date, n,
               row_number() OVER w AS day_no,
               avg(n) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
               stddev_pop(n) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_sd
        FROM g WINDOW w AS (PARTITION BY district ORDER BY incident_date))
SELECT district, incident_date, n, baseline_mean, baseline_sd FROM b
WHERE day_no > 28 AND n > 0 AND n > baseline_mean + 3 * baseline_sd
""")


def day_hour_matrix(typed: DataFrame) -> DataFrame:
    """Rows per computed weekday (1 = Monday) and hour, for a week-by-hour heat map."""
    kept = typed.where(F.col("incident_date").isNotNull() & F.col("incident_hour").isNotNull())
    return count_by(kept, P.weekday_number("incident_date").alias("weekday_num"),
                    P.weekday_name("incident_date").alias("weekday"), "incident_hour")


DAY_HOUR_MATRIX_SQL = with_typed("""
SELECT CAST(isodow(incident_date) AS INTEGER) AS weekday_num, dayname(incident_date) AS weekday,
       incident_hour, count(*) AS n
FROM typed WHERE incident_date IS NOT NULL AND incident_hour IS NOT NULL GROUP BY 1, 2, 3
""")

HOURS = list(range(24))


def category_hour_pivot(typed: DataFrame) -> DataFrame:
    """One row per category, one column per hour (h00 ... h23) holding row counts, 0 when none.

    The pivot values are fixed (0-23), so Spark needs no extra pass to find them.
    """
    kept = typed.where(F.col("incident_hour").isNotNull())
    wide = kept.groupBy("category").pivot("incident_hour", HOURS).agg(F.count(F.lit(1)))
    return wide.select("category", *[F.coalesce(F.col(str(h)), F.lit(0).cast("bigint")).alias(f"h{h:02d}")
                                     for h in HOURS])


CATEGORY_HOUR_PIVOT_SQL = with_typed(
    "SELECT category, "
    + ", ".join(f"count(*) FILTER (WHERE incident_hour = {h}) AS h{h:02d}" for h in HOURS)
    + " FROM typed WHERE incident_hour IS NOT NULL GROUP BY 1"
)


def top_categories_per_district(typed: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent cleaned categories of each cleaned district, ties kept (rank <= k)."""
    kept = typed.select(P.clean_label("district").alias("district"), P.clean_label("category").alias("category")) \
        .where(F.col("district").isNotNull() & F.col("category").isNotNull())
    counts = count_by(kept, "district", "category")
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("district").orderBy(F.desc("n"))).cast("int"))
    return ranked.where(F.col("rank") <= k)


TOP_CATEGORIES_PER_DISTRICT_SQL = with_typed(f"""
SELECT * FROM (
  SELECT district, category, n, CAST(rank() OVER (PARTITION BY district ORDER BY n DESC) AS INTEGER) AS rank
  FROM (SELECT {_CLEAN.format(c='district')} AS district, {_CLEAN.format(c='category')} AS category, count(*) AS n
        FROM typed WHERE district IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""")


def district_year_rank(typed: DataFrame) -> DataFrame:
    """Rank of each cleaned district by rows within each year, with its rank the year before."""
    kept = typed.select("incident_year", P.clean_label("district").alias("district")) \
        .where(F.col("district").isNotNull() & F.col("incident_year").isNotNull())
    counts = count_by(kept, "incident_year", "district")
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("incident_year").orderBy(F.desc("n")))
                               .cast("int"))
    prev = Window.partitionBy("district").orderBy("incident_year").rangeBetween(-1, -1)
    return ranked.withColumn("prev_rank", F.max("rank").over(prev))


DISTRICT_YEAR_RANK_SQL = with_typed(f"""
, r AS (SELECT incident_year, district, n,
               CAST(rank() OVER (PARTITION BY incident_year ORDER BY n DESC) AS INTEGER) AS rank
        FROM (SELECT incident_year, {_CLEAN.format(c='district')} AS district, count(*) AS n FROM typed
              WHERE district IS NOT NULL AND incident_year IS NOT NULL GROUP BY 1, 2))
SELECT a.*, b.rank AS prev_rank FROM r a
LEFT JOIN r b ON b.district = a.district AND b.incident_year = a.incident_year - 1
""")


def district_peak_hour(typed: DataFrame) -> DataFrame:
    """Busiest hour of each cleaned district (ties to the smallest hour) and its share."""
    kept = typed.select(P.clean_label("district").alias("district"), "incident_hour") \
        .where(F.col("district").isNotNull() & F.col("incident_hour").isNotNull())
    counts = count_by(kept, "district", "incident_hour")
    # One row per (district, hour): rank the hours of each district, busiest first, ties to the smaller hour.
    by_district = Window.partitionBy("district")
    ranked = counts.select(
        "district", "incident_hour", "n",
        F.row_number().over(by_district.orderBy(F.desc("n"), F.asc("incident_hour"))).alias("k"),
        F.sum("n").over(by_district).alias("total"),
    )
    return ranked.where(F.col("k") == 1).select(
        "district", F.col("incident_hour").alias("peak_hour"), F.col("n").alias("peak_n"),
        (F.col("n") / F.col("total")).alias("peak_share"),
    )


DISTRICT_PEAK_HOUR_SQL = with_typed(f"""
, c AS (SELECT {_CLEAN.format(c='district')} AS district, incident_hour, count(*) AS n FROM typed
        WHERE district IS NOT NULL AND incident_hour IS NOT NULL GROUP BY 1, 2)
SELECT district, incident_hour AS peak_hour, n AS peak_n, n / total AS peak_share FROM (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, incident_hour) AS k,
         sum(n) OVER (PARTITION BY district) AS total FROM c) WHERE k = 1
""")

# Calendar days treated as holidays (MM/dd): Christmas Day, New Year's Eve, New Year's Day.
HOLIDAY_MONTH_DAYS = ("12/25", "12/31", "01/01")


def _is_holiday(date_col: str):
    md = F.date_format(F.col(date_col), "MM/dd")
    return md.isin(list(HOLIDAY_MONTH_DAYS))


def holiday_vs_ordinary_hours(typed: DataFrame) -> DataFrame:
    """Mean rows per hour on holiday dates against ordinary dates, over every day of the span."""
    dated = typed.where(F.col("incident_date").isNotNull())
    by_day_hour = materialize(count_by(dated, "incident_date", "incident_hour"))
    first, last = day_span(by_day_hour, "incident_date")
    kept = by_day_hour.where(F.col("incident_hour").isNotNull())
    counts = kept.withColumn("holiday", _is_holiday("incident_date")).groupBy("incident_hour", "holiday") \
        .agg(F.sum("n").alias("n"))
    days = day_calendar(typed, first, last).withColumn("holiday", _is_holiday("incident_date"))
    day_counts = days.agg(F.struct(F.count_if("holiday").alias("h"), F.count_if(~F.col("holiday")).alias("o"))) \
        .scalar()
    n_holiday, n_ordinary = day_counts.getField("h"), day_counts.getField("o")
    hours = typed.sparkSession.range(24).select(F.col("id").cast("int").alias("incident_hour"))
    per_hour = counts.groupBy("incident_hour").agg(
        F.sum(F.when(F.col("holiday"), F.col("n")).otherwise(0)).alias("h"),
        F.sum(F.when(~F.col("holiday"), F.col("n")).otherwise(0)).alias("o"),
    )
    return hours.join(per_hour, "incident_hour", "left").select(
        "incident_hour",
        F.try_divide(F.coalesce("h", F.lit(0)).cast("double"), n_holiday).alias("holiday_avg"),
        F.try_divide(F.coalesce("o", F.lit(0)).cast("double"), n_ordinary).alias("ordinary_avg"),
    )


HOLIDAY_VS_ORDINARY_HOURS_SQL = with_typed("""
, s AS (SELECT unnest(range((SELECT min(incident_date) FROM typed),
                            (SELECT max(incident_date) FROM typed) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d),
  dd AS (SELECT count(*) FILTER (WHERE strftime(d, '%m/%d') IN ('12/25', '12/31', '01/01')) AS nh,
                count(*) FILTER (WHERE strftime(d, '%m/%d') NOT IN ('12/25', '12/31', '01/01')) AS no FROM s),
  c AS (SELECT incident_hour,
               count(*) FILTER (WHERE strftime(incident_date, '%m/%d') IN ('12/25', '12/31', '01/01')) AS h,
               count(*) FILTER (WHERE strftime(incident_date, '%m/%d') NOT IN ('12/25', '12/31', '01/01')) AS o
        FROM typed WHERE incident_date IS NOT NULL AND incident_hour IS NOT NULL GROUP BY 1),
  hrs AS (SELECT CAST(unnest(range(24)) AS INTEGER) AS incident_hour)
SELECT hrs.incident_hour, coalesce(c.h, 0) / dd.nh AS holiday_avg, coalesce(c.o, 0) / dd.no AS ordinary_avg
FROM hrs LEFT JOIN c USING (incident_hour) CROSS JOIN dd
""")


def rollup_district_category(raw: DataFrame) -> DataFrame:
    """Rows per (district, category), per district (category null) and in total; level 0, 1, 2."""
    counts = raw.groupBy(F.col("PdDistrict").alias("district"), F.col("Category").alias("category")).agg(F.count("*").alias("rows"))
    grouped = counts.rollup("district", "category").agg(F.sum("rows").alias("n"), F.grouping_id().alias("gid"))
    grouped = grouped.where("n IS NOT NULL")  # the total of an empty table
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return grouped.select("district", "category", level.alias("level"), "n")


ROLLUP_DISTRICT_CATEGORY_SQL = """
SELECT PdDistrict AS district, Category AS category,
       CAST(CASE grouping(PdDistrict, Category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n
FROM incident_reports GROUP BY ROLLUP (PdDistrict, Category)
"""


def cube_year_district_category(typed: DataFrame) -> DataFrame:
    """Rows over every subset of (year, district, category); grouping_id 4/2/1 marks left-out columns."""
    counts = typed.groupBy("incident_year", "district", "category").agg(F.count("*").alias("rows"))
    return counts.cube("incident_year", "district", "category").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("rows").alias("n"))


CUBE_YEAR_DISTRICT_CATEGORY_SQL = with_typed("""
SELECT incident_year, district, category,
       CAST(grouping(incident_year, district, category) AS INTEGER) AS grouping_id, count(*) AS n
FROM typed GROUP BY CUBE (incident_year, district, category)
""")


def repeat_addresses_by_year(typed: DataFrame, least_rises: int = 3) -> DataFrame:
    """Addresses whose yearly count rose at least ``least_rises`` times in a row, one row per unbroken run.

    Rows are counted per address and year first; an address then is one row with a count for each year of the table.
    """
    counts = count_by(typed.where("address IS NOT NULL AND incident_year IS NOT NULL"), "address", "incident_year")
    first, last = span(counts, "incident_year")
    yearly = counts.groupBy("address").agg(F.map_from_entries(F.collect_list(F.struct("incident_year", "n"))).alias("by_year"))
    yearly = yearly.select("address", first.alias("first"), last.alias("last"), "by_year")
    series = yearly.select("address", "first", F.expr("transform(sequence(first, last), y -> coalesce(try_element_at(by_year, y), 0L))").alias("c"))
    bases = "filter(sequence(0, size(c) - 1), i -> get(c, i + 1) > c[i] AND (i = 0 OR c[i] <= c[i - 1]))"
    end = "array_min(filter(sequence(base + 1, size(c) - 1), i -> i = size(c) - 1 OR c[i + 1] <= c[i]))"
    runs = series.select("address", "first", "c", F.explode(F.expr(bases)).alias("base")).withColumn("end", F.expr(end))
    return runs.where(F.col("end") - F.col("base") >= least_rises).select(
        "address", (F.col("first") + F.col("base")).cast("int").alias("base_year"), (F.col("first") + F.col("end")).cast("int").alias("last_year"),
        F.expr("slice(c, base + 1, end - base + 1)").alias("yearly_counts"))


REPEAT_ADDRESSES_BY_YEAR_SQL = with_typed("""
, k AS (SELECT address, incident_year AS y FROM typed WHERE address IS NOT NULL AND incident_year IS NOT NULL),
  ys AS (SELECT unnest(range((SELECT min(y) FROM k), (SELECT max(y) FROM k) + 1)) AS y),
  g AS (SELECT a.address, ys.y, (SELECT count(*) FROM k WHERE k.address = a.address AND k.y = ys.y) AS n
        FROM (SELECT DISTINCT address FROM k) a CROSS JOIN ys),
  r AS (SELECT *, n > lag(n) OVER w AS rise FROM g WINDOW w AS (PARTITION BY address ORDER BY y)),
  i AS (SELECT *, count(*) FILTER (WHERE NOT coalesce(rise, false)) OVER (PARTITION BY address ORDER BY y) AS run FROM r)
SELECT address, CAST(min(y) AS INTEGER) AS base_year, CAST(max(y) AS INTEGER) AS last_year, list(n ORDER BY y) AS yearly_counts
FROM i GROUP BY address, run HAVING count(*) >= 4
""")


def patrol_allocation(typed: DataFrame, districts: DataFrame, total: int = 1000) -> DataFrame:
    """Distribute ``total`` patrols over districts and hours in proportion to their incidents, by largest remainders.

    Only the counts, one row per district and hour, are ranked.
    """
    hours = districts.select("district").crossJoin(typed.sparkSession.range(24).select(F.col("id").cast("int").alias("incident_hour")))
    counts = count_by(typed.where("incident_hour IS NOT NULL").select(P.clean_label("district").alias("district"), "incident_hour"), "district", "incident_hour")
    grid = hours.join(counts, ["district", "incident_hour"], "left").select("district", "incident_hour", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
    every = Window.partitionBy()
    part = grid.withColumn("all", F.sum("n").over(every)).withColumns({
        "whole": F.expr(f"CASE WHEN all > 0 THEN ({total} * n) DIV all ELSE 0L END"), "cut": F.expr(f"CASE WHEN all > 0 THEN ({total} * n) % all ELSE 0L END")})
    ranked = part.withColumns({"left": F.lit(total) - F.sum("whole").over(every),
                               "turn": F.row_number().over(Window.orderBy(F.desc("cut"), "district", "incident_hour"))})
    extra = F.when((F.col("all") > 0) & (F.col("turn") <= F.col("left")), 1).otherwise(0)
    return ranked.select("district", "incident_hour", "n", (F.col("whole") + extra).alias("patrols"))
