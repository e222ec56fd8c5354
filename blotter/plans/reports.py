"""The incident report: rankings, rectangle counts, monthly and hourly profiles, drill-downs.

Each analysis takes the typed incident table (or the raw text table where it
works on the text) and returns a lazy, ordered DataFrame. Parameters default
to the report's standing questions. Each function is followed by reference
SQL (DuckDB dialect, over a view ``incident_reports``) that states the same
result, used by the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import text as TX
from blotter.operators.calendar import materialize
from blotter.operators.counting import (
    count_by, largest_first, restrict_to_top_k, restrict_to_values, smallest_first, top_k,
)
from blotter.operators.series import bar_series
from blotter.plans.typing import with_typed


@dataclass(frozen=True)
class Box:
    """A lon/lat rectangle; a point is inside only when strictly inside (edges excluded)."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self):
        if not (self.west < self.east and self.south < self.north):
            raise ValueError("a box needs west < east and south < north")

    def contains(self, lon: str = "lon", lat: str = "lat"):
        x, y = F.col(lon), F.col(lat)
        return (x > self.west) & (x < self.east) & (y > self.south) & (y < self.north)


# The downtown rectangle stated in the report's question.
BOX_STATED = Box(west=-122.4313, east=-122.4213, south=37.7540, north=37.7740)
# The rectangle written in the report's SQL form; its east bound is positive as
# written, so it has no real east edge for western longitudes.
BOX_SQL = Box(west=-122.423671, east=122.412497, south=37.773510, north=37.782137)
# The SQL rectangle with the east bound's sign restored.
BOX_SQL_CORRECTED = Box(west=-122.423671, east=-122.412497, south=37.773510, north=37.782137)

REPORT_YEARS = (2015, 2016, 2017, 2018)
REPORT_CATEGORY = "LARCENY/THEFT"
REPORT_DATES = (dt.date(2015, 12, 15), dt.date(2016, 12, 15), dt.date(2017, 12, 15))
REPORT_DATE = dt.date(2017, 12, 15)


def _month_day(date_col: str = "incident_date"):
    return F.date_format(F.col(date_col), "MM/dd")


# --- counts per category and district -------------------------------------------------

def category_counts(typed: DataFrame) -> DataFrame:
    """Rows per category, largest first; the counts sum to the input row count."""
    return count_by(typed, "category").orderBy(*largest_first("category"))


CATEGORY_COUNTS_SQL = with_typed(
    "SELECT category, count(*) AS n FROM typed GROUP BY 1 ORDER BY n DESC, category ASC NULLS LAST"
)


def district_counts(typed: DataFrame) -> DataFrame:
    """Rows per police district, largest first."""
    return count_by(typed, "district").orderBy(*largest_first("district"))


DISTRICT_COUNTS_SQL = with_typed(
    "SELECT district, count(*) AS n FROM typed GROUP BY 1 ORDER BY n DESC, district ASC NULLS LAST"
)


# --- rectangle counts ------------------------------------------------------------------

def weekday_box_by_year_day(typed: DataFrame, weekday: str = "Sunday", box: Box = BOX_SQL) -> DataFrame:
    """Rows on a stored weekday strictly inside a box, per year and calendar day (``MM/dd``).

    The default box is the one written in the report's SQL, east bound included
    as written; pass ``BOX_SQL_CORRECTED`` for the intended rectangle.
    """
    kept = typed.where((F.col("day_of_week") == weekday) & box.contains())
    return (count_by(kept, F.col("incident_year"), _month_day().alias("month_day"))
            .orderBy("incident_year", "month_day"))


WEEKDAY_BOX_BY_YEAR_DAY_SQL = with_typed("""
SELECT incident_year, strftime(incident_date, '%m/%d') AS month_day, count(*) AS n
FROM typed
WHERE day_of_week = 'Sunday' AND lon > -122.423671 AND lon < 122.412497
  AND lat > 37.773510 AND lat < 37.782137
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
""")


def weekday_box_by_date(typed: DataFrame, weekday: str = "Sunday", box: Box = BOX_STATED) -> DataFrame:
    """Rows on a stored weekday strictly inside the downtown box, per date.

    The weekday is the stored one, not recomputed from the date.
    """
    kept = typed.where((F.col("day_of_week") == weekday) & box.contains())
    return count_by(kept, "incident_date", "day_of_week").orderBy("incident_date")


WEEKDAY_BOX_BY_DATE_SQL = with_typed("""
SELECT incident_date, day_of_week, count(*) AS n
FROM typed
WHERE day_of_week = 'Sunday' AND lon > -122.4313 AND lon < -122.4213
  AND lat > 37.7540 AND lat < 37.7740
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
""")


# --- monthly profiles ------------------------------------------------------------------

def monthly_counts_text(raw: DataFrame, years=REPORT_YEARS) -> DataFrame:
    """Rows per month and year cut from the raw date text, keeping the listed years.

    No date validation: ``02/30/2016`` counts under 02 of 2016, while
    ``3/4/2016`` cuts to year text ``16`` and drops out.
    """
    wanted = [str(y) for y in years]
    counts = count_by(raw, TX.year_text("Date").alias("year_text"), TX.month_text("Date").alias("month_text"))
    return (counts.where(F.col("year_text").isin(wanted))
            .select("month_text", "year_text", "n").orderBy("year_text", "month_text"))


MONTHLY_COUNTS_TEXT_SQL = """
SELECT substr(Date, 1, 2) AS month_text, substr(Date, 7, 4) AS year_text, count(*) AS n
FROM incident_reports
GROUP BY 1, 2
HAVING substr(Date, 7, 4) IN ('2015', '2016', '2017', '2018')
ORDER BY 2, 1
"""


def monthly_category_counts(typed: DataFrame, category: str = REPORT_CATEGORY,
                            years=REPORT_YEARS) -> DataFrame:
    """Rows of one category (compared exactly) per month of the listed years."""
    kept = typed.where((F.col("category") == category) & F.col("incident_year").isin(list(years)))
    return count_by(kept, "incident_year", "incident_month").orderBy("incident_year", "incident_month")


MONTHLY_CATEGORY_COUNTS_SQL = with_typed("""
SELECT incident_year, incident_month, count(*) AS n FROM typed
WHERE category = 'LARCENY/THEFT' AND incident_year IN (2015, 2016, 2017, 2018)
GROUP BY 1, 2 ORDER BY 1, 2
""")


def monthly_counts(typed: DataFrame, years=REPORT_YEARS) -> DataFrame:
    """Rows per month of the parsed date, in the listed years; empty months are absent."""
    kept = typed.where(F.col("incident_year").isin(list(years)))
    return count_by(kept, "incident_year", "incident_month").orderBy("incident_year", "incident_month")


MONTHLY_COUNTS_SQL = with_typed("""
SELECT incident_year, incident_month, count(*) AS n FROM typed
WHERE incident_year IN (2015, 2016, 2017, 2018)
GROUP BY 1, 2 ORDER BY 1, 2
""")


def months_by_volume(raw: DataFrame, after_year: int = 2014) -> DataFrame:
    """Month-year labels of the raw date text after a year, quietest first (no upper bound)."""
    kept = raw.where(TX.year_value("Date") > after_year)
    return count_by(kept, TX.month_label("Date").alias("month_label")).orderBy(*smallest_first("month_label"))


_SPLIT_FIELDS_SQL = """
  SELECT *, split_part(Date, '/', 1) AS f1, split_part(Date, '/', 3) AS f3 FROM incident_reports
"""

MONTHS_BY_VOLUME_SQL = f"""
SELECT CASE WHEN f1 <> '' AND f3 <> '' THEN f1 || '/' || f3 END AS month_label, count(*) AS n
FROM ({_SPLIT_FIELDS_SQL})
WHERE TRY_CAST(NULLIF(f3, '') AS INTEGER) > 2014
GROUP BY 1 ORDER BY n ASC, month_label ASC NULLS FIRST
"""


# --- hourly profiles -------------------------------------------------------------------

def hourly_counts(typed: DataFrame) -> DataFrame:
    """Rows per hour of day; unparsable times form one null-hour group."""
    return count_by(typed, "incident_hour").orderBy(F.asc_nulls_first("incident_hour"))


HOURLY_COUNTS_SQL = with_typed(
    "SELECT incident_hour, count(*) AS n FROM typed GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def holiday_hourly_counts(typed: DataFrame, month_day: str = "12/25") -> DataFrame:
    """Rows per hour on one calendar day (``MM/dd``), all years pooled."""
    month, day = (int(p) for p in month_day.split("/"))
    date = F.col("incident_date")
    kept = typed.where((F.month(date) == month) & (F.dayofmonth(date) == day))
    return count_by(kept, "incident_hour").orderBy(F.asc_nulls_first("incident_hour"))


HOLIDAY_HOURLY_COUNTS_SQL = with_typed("""
SELECT incident_hour, count(*) AS n FROM typed
WHERE strftime(incident_date, '%m/%d') = '12/25'
GROUP BY 1 ORDER BY 1 NULLS FIRST
""")


def holidays_hourly_counts(typed: DataFrame, month_days=("12/31", "01/01")) -> DataFrame:
    """Rows per calendar day and hour on several days, all years pooled; day descending."""
    kept = typed.withColumn("month_day", _month_day()).where(F.col("month_day").isin(list(month_days)))
    return (count_by(kept, "incident_hour", "month_day")
            .orderBy(F.desc("month_day"), F.asc_nulls_first("incident_hour")))


HOLIDAYS_HOURLY_COUNTS_SQL = with_typed("""
SELECT incident_hour, strftime(incident_date, '%m/%d') AS month_day, count(*) AS n FROM typed
WHERE strftime(incident_date, '%m/%d') IN ('12/31', '01/01')
GROUP BY 1, 2 ORDER BY 2 DESC, 1 NULLS FIRST
""")


def dates_hourly_counts(typed: DataFrame, dates=REPORT_DATES) -> DataFrame:
    """Rows per date and hour on chosen dates; empty hours are absent."""
    kept = typed.where(F.col("incident_date").isin(list(dates)))
    return (count_by(kept, "incident_hour", "incident_date")
            .orderBy("incident_date", F.asc_nulls_first("incident_hour")))


DATES_HOURLY_COUNTS_SQL = with_typed("""
SELECT incident_hour, incident_date, count(*) AS n FROM typed
WHERE incident_date IN (DATE '2015-12-15', DATE '2016-12-15', DATE '2017-12-15')
GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
""")


def hours_by_volume(typed: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """The hours of one date ranked by row count, quietest first."""
    kept = typed.where(F.col("incident_date") == F.lit(date))
    return count_by(kept, "incident_hour").orderBy(*smallest_first("incident_hour"))


HOURS_BY_VOLUME_SQL = with_typed("""
SELECT incident_hour, count(*) AS n FROM typed WHERE incident_date = DATE '2017-12-15'
GROUP BY 1 ORDER BY n, incident_hour NULLS FIRST
""")


# --- busiest districts -----------------------------------------------------------------

def top_districts(typed: DataFrame, k: int = 3) -> DataFrame:
    """The k districts with the most rows, ties by district ascending, nulls last."""
    return top_k(typed, "district", k)


TOP_DISTRICTS_SQL = with_typed("""
SELECT district, count(*) AS n FROM typed GROUP BY 1
ORDER BY n DESC, district ASC NULLS LAST LIMIT 3
""")


def incidents_in_top_districts(typed: DataFrame, k: int = 3) -> DataFrame:
    """Every typed row of the k busiest districts, unchanged (a null district matches none)."""
    return restrict_to_top_k(typed, "district", k)


RESTRICT_TO_TOP_K_SQL = with_typed("""
SELECT * FROM typed WHERE district IN (
  SELECT district FROM typed GROUP BY 1 ORDER BY count(*) DESC, district ASC NULLS LAST LIMIT 3)
""")


def top_districts_category_hour(typed: DataFrame, k: int = 3, districts: list[str] | None = None) -> DataFrame:
    """Rows per category and hour, pooled over the k busiest districts (or a given list).

    One scan counts rows per (district, category, hour); that aggregate (its
    size is bounded by the label vocabularies, not the rows) is stored once,
    the district ranking is taken from it, and the k districts (at most k
    keys, broadcast) select the rows to pool.
    """
    order = [F.asc_nulls_first("category"), F.asc_nulls_first("incident_hour")]
    if districts is not None:
        kept = restrict_to_values(typed, "district", districts)
        return count_by(kept, "category", "incident_hour").orderBy(*order)
    cells = materialize(count_by(typed, "district", "category", "incident_hour"))
    totals = cells.groupBy("district").agg(F.sum("n").alias("n"))
    top = totals.orderBy(*largest_first("district")).limit(k).select("district").where(F.col("district").isNotNull())
    kept = cells.join(F.broadcast(top), "district", "left_semi")
    return kept.groupBy("category", "incident_hour").agg(F.sum("n").alias("n")).orderBy(*order)


TOP_DISTRICTS_CATEGORY_HOUR_SQL = with_typed("""
SELECT category, incident_hour, count(*) AS n FROM typed
WHERE district IN (SELECT district FROM typed GROUP BY 1
                   ORDER BY count(*) DESC, district ASC NULLS LAST LIMIT 3)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
""")


# --- chart series ----------------------------------------------------------------------

def series_category(typed: DataFrame) -> DataFrame:
    """Category bars, tallest first, with log-scale heights."""
    return bar_series(category_counts(typed), "category", descending=True, log_scale=True)


SERIES_CATEGORY_SQL = with_typed("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, category ASC NULLS LAST) AS INTEGER) AS position,
       category, n, log10(n) AS log10_n
FROM (SELECT category, count(*) AS n FROM typed GROUP BY 1) ORDER BY position
""")


def series_district(typed: DataFrame) -> DataFrame:
    """District bars, tallest first, with log-scale heights."""
    return bar_series(district_counts(typed), "district", descending=True, log_scale=True)


SERIES_DISTRICT_SQL = with_typed("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, district ASC NULLS LAST) AS INTEGER) AS position,
       district, n, log10(n) AS log10_n
FROM (SELECT district, count(*) AS n FROM typed GROUP BY 1) ORDER BY position
""")


def series_month(raw: DataFrame, after_year: int = 2014) -> DataFrame:
    """Month-year label bars after a year, shortest first."""
    return bar_series(months_by_volume(raw, after_year), "month_label", descending=False, log_scale=False)


SERIES_MONTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n ASC, month_label ASC NULLS FIRST) AS INTEGER) AS position,
       month_label, n
FROM ({MONTHS_BY_VOLUME_SQL}) ORDER BY position
"""


def series_hour(typed: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    """Hour bars of one date, shortest first."""
    return bar_series(hours_by_volume(typed, date), "incident_hour", descending=False, log_scale=False)


SERIES_HOUR_SQL = with_typed("""
SELECT CAST(row_number() OVER (ORDER BY n ASC, incident_hour ASC NULLS FIRST) AS INTEGER) AS position,
       incident_hour, n
FROM (SELECT incident_hour, count(*) AS n FROM typed WHERE incident_date = DATE '2017-12-15' GROUP BY 1)
ORDER BY position
""")
