"""The building blocks of the report, each shown on the whole incident table.

Projections, derived columns, filters, grouping and ordering forms, and the
scalar conversions the analyses are made of. Most are one Spark built-in;
they are kept as named, tested steps so each form (DataFrame and SQL) of
the report can be checked on its own. Reference SQL (DuckDB) follows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions import predicates as PR
from blotter.functions import text as TX
from blotter.operators.counting import count_by, largest_first, smallest_first, top_k
from blotter.plans.reports import BOX_STATED
from blotter.plans.typing import with_typed
from blotter.schema import RAW_COLUMNS

# The twelve export columns the report works with (the export's order, without PdId).
REPORT_COLUMNS = RAW_COLUMNS[:12]

_RAW = "incident_reports"


def register_view(spark: SparkSession, df: DataFrame, name: str = "incidents") -> DataFrame:
    """Name a table for SQL, replacing any earlier binding, and return the named table."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


REGISTER_VIEW_SQL = with_typed("SELECT * FROM typed")


def select_columns(raw: DataFrame, columns=tuple(REPORT_COLUMNS)) -> DataFrame:
    """Keep a list of columns, in order (the scan then reads only those)."""
    return raw.select(*columns)


SELECT_COLUMNS_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM {_RAW}"


def derive_column(raw: DataFrame) -> DataFrame:
    """Append computed columns: the parsed date and its month and year."""
    date = P.strict_date("Date")
    return raw.withColumns({"incident_date": date, "incident_month": F.month(date), "incident_year": F.year(date)})


_DATE_SQL = ("CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
             "THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END")

DERIVE_COLUMN_SQL = f"""
SELECT * EXCLUDE (d), d AS incident_date, CAST(month(d) AS INTEGER) AS incident_month,
       CAST(year(d) AS INTEGER) AS incident_year
FROM (SELECT *, {_DATE_SQL} AS d FROM {_RAW})
"""


def project_alias(raw: DataFrame) -> DataFrame:
    """Named expressions, one alias reusing its source column's name (``Date`` becomes ``MM/dd``)."""
    return raw.select(F.col("PdId"), TX.month_day_text("Date").alias("Date"), TX.year_tail_text("Date").alias("Year"))


PROJECT_ALIAS_SQL = f"SELECT PdId, substr(Date, 1, 5) AS Date, substr(Date, 7) AS Year FROM {_RAW}"


# A named subquery that is then aggregated: how many incidents have one, two, three ... offense rows.
CTE_QUERY = """
WITH offenses AS (SELECT IncidntNum, COUNT(*) AS offense_rows FROM {view} GROUP BY IncidntNum)
SELECT offense_rows, COUNT(*) AS incidents FROM offenses GROUP BY offense_rows
"""

CTE_SQL = CTE_QUERY.format(view=_RAW)


def cte(spark: SparkSession, raw: DataFrame, view: str = "incidents_raw") -> DataFrame:
    """Run a query with a common table expression over the raw view."""
    raw.createOrReplaceTempView(view)
    return spark.sql(CTE_QUERY.format(view=view))


def filter_equals(typed: DataFrame, column: str = "category", value: str = "LARCENY/THEFT") -> DataFrame:
    """Rows whose column equals a value exactly."""
    return typed.where(PR.equals(column, value))


FILTER_EQUALS_SQL = with_typed("SELECT * FROM typed WHERE category = 'LARCENY/THEFT'")


def filter_bbox(typed: DataFrame, box=BOX_STATED) -> DataFrame:
    """Rows strictly inside a rectangle (edges excluded)."""
    return typed.where(PR.strictly_inside("lon", "lat", box.west, box.east, box.south, box.north))


FILTER_BBOX_SQL = with_typed(
    "SELECT * FROM typed WHERE lon > -122.4313 AND lon < -122.4213 AND lat > 37.7540 AND lat < 37.7740"
)


def filter_threshold(raw: DataFrame, bound: int = 2014) -> DataFrame:
    """Raw rows whose year from the date text exceeds a bound."""
    return raw.where(PR.above(TX.year_value("Date"), bound))


FILTER_THRESHOLD_SQL = f"SELECT * FROM {_RAW} WHERE TRY_CAST(NULLIF(split_part(Date, '/', 3), '') AS INTEGER) > 2014"


def filter_in(typed: DataFrame, years=(2015, 2016, 2017, 2018)) -> DataFrame:
    """Typed rows whose year is in a list."""
    return typed.where(PR.one_of("incident_year", years))


FILTER_IN_SQL = with_typed("SELECT * FROM typed WHERE incident_year IN (2015, 2016, 2017, 2018)")


def filter_like(raw: DataFrame, prefix: str = "12/25/") -> DataFrame:
    """Raw rows whose date text starts with a month and day, in every year."""
    return raw.where(PR.starts_with("Date", prefix))


FILTER_LIKE_SQL = f"SELECT * FROM {_RAW} WHERE Date LIKE '12/25/%'"


def filter_boolean(raw: DataFrame) -> DataFrame:
    """Raw rows of New Year's Eve or Day: two prefix predicates joined by OR."""
    return raw.where(PR.any_of(PR.starts_with("Date", "12/31/"), PR.starts_with("Date", "01/01/")))


FILTER_BOOLEAN_SQL = f"SELECT * FROM {_RAW} WHERE Date LIKE '12/31/%' OR Date LIKE '01/01/%'"

# Addresses with at least five incidents that ended without an outcome.
HAVING_QUERY = """
SELECT Address AS address, COUNT(DISTINCT IncidntNum) AS unresolved
FROM {view} WHERE Resolution = 'NONE' GROUP BY Address HAVING unresolved >= 5
"""
HAVING_SQL = HAVING_QUERY.format(view=_RAW)


def having(spark: SparkSession, raw: DataFrame, view: str = "incidents_raw") -> DataFrame:
    """Filter groups by an aggregate's alias (SQL ``HAVING``)."""
    raw.createOrReplaceTempView(view)
    return spark.sql(HAVING_QUERY.format(view=view))


def count_by_key(typed: DataFrame, key: str = "resolution") -> DataFrame:
    """Rows per value of one key."""
    return count_by(typed, key)


COUNT_BY_SQL = with_typed("SELECT resolution, count(*) AS n FROM typed GROUP BY 1")


def count_by_keys(typed: DataFrame, keys=("district", "category")) -> DataFrame:
    """Rows per combination of several keys."""
    return count_by(typed, *keys)


COUNT_BY_KEYS_SQL = with_typed("SELECT district, category, count(*) AS n FROM typed GROUP BY 1, 2")

GROUP_BY_ORDINAL_QUERY = "SELECT PdDistrict, COUNT(*) AS n FROM {view} GROUP BY 1"
GROUP_BY_ORDINAL_SQL = GROUP_BY_ORDINAL_QUERY.format(view=_RAW)


def sql_on_view(spark: SparkSession, raw: DataFrame, query: str, view: str = "incidents_raw") -> DataFrame:
    """Register the raw table as a view and run one query template over it."""
    raw.createOrReplaceTempView(view)
    return spark.sql(query.format(view=view))


def group_by_alias(raw: DataFrame) -> DataFrame:
    """Group by an expression through its alias: rows per hour text of the time."""
    return count_by(raw, TX.hour_text("Time").alias("hour_text"))


GROUP_BY_ALIAS_SQL = f"SELECT substr(Time, 1, 2) AS hour_text, count(*) AS n FROM {_RAW} GROUP BY hour_text"


def sort_count_desc(typed: DataFrame, rows: int = 5) -> DataFrame:
    """Categories from largest to smallest (ties by name), the first ``rows``."""
    return count_by(typed, "category").orderBy(*largest_first("category")).limit(rows)


SORT_COUNT_DESC_SQL = with_typed(
    "SELECT category, count(*) AS n FROM typed GROUP BY 1 ORDER BY n DESC, category ASC NULLS LAST LIMIT 5")


def sort_count_asc(typed: DataFrame, rows: int = 5) -> DataFrame:
    """Categories from smallest to largest (ties by name, null first), the first ``rows``."""
    return count_by(typed, "category").orderBy(*smallest_first("category")).limit(rows)


SORT_COUNT_ASC_SQL = with_typed(
    "SELECT category, count(*) AS n FROM typed GROUP BY 1 ORDER BY n ASC, category ASC NULLS FIRST LIMIT 5")


def sort_keys(typed: DataFrame, rows: int = 12) -> DataFrame:
    """Monthly counts ordered by year and month, the first ``rows``."""
    counts = count_by(typed.where(F.col("incident_year").isNotNull()), "incident_year", "incident_month")
    return counts.orderBy("incident_year", "incident_month").limit(rows)


SORT_KEYS_SQL = with_typed("""
SELECT incident_year, incident_month, count(*) AS n FROM typed WHERE incident_year IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 12
""")


def sort_mixed(typed: DataFrame, rows: int = 10) -> DataFrame:
    """Counts per calendar day and hour, day descending then hour ascending, the first ``rows``."""
    counts = count_by(typed.where(F.col("incident_date").isNotNull() & F.col("incident_hour").isNotNull()),
                      F.date_format("incident_date", "MM/dd").alias("month_day"), "incident_hour")
    return counts.orderBy(F.desc("month_day"), F.asc("incident_hour")).limit(rows)


SORT_MIXED_SQL = with_typed("""
SELECT strftime(incident_date, '%m/%d') AS month_day, incident_hour, count(*) AS n FROM typed
WHERE incident_date IS NOT NULL AND incident_hour IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 DESC, 2 ASC LIMIT 10
""")

SORT_ORDINAL_QUERY = (
    "SELECT PdDistrict, COUNT(*) AS n FROM {view} GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5"
)
SORT_ORDINAL_SQL = SORT_ORDINAL_QUERY.format(view=_RAW)


def top_categories(typed: DataFrame, k: int = 5) -> DataFrame:
    """The k largest categories (a top-k, not a full sort)."""
    return top_k(typed, "category", k)


TOP_K_SQL = with_typed(
    "SELECT category, count(*) AS n FROM typed GROUP BY 1 ORDER BY n DESC, category ASC NULLS LAST LIMIT 5")


def substring_fixed(raw: DataFrame) -> DataFrame:
    """Fixed-length slices of the date and time text, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), TX.month_text("Date").alias("month_text"),
                      TX.month_day_text("Date").alias("month_day_text"), TX.year_text("Date").alias("year_text"),
                      TX.hour_text("Time").alias("hour_text"))


SUBSTRING_FIXED_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id, substr(Date, 1, 2) AS month_text, substr(Date, 1, 5) AS month_day_text,
       substr(Date, 7, 4) AS year_text, substr(Time, 1, 2) AS hour_text FROM {_RAW}
"""


def substring_tail(raw: DataFrame) -> DataFrame:
    """The date text from character 7 to the end, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), TX.year_tail_text("Date").alias("year_text"))


SUBSTRING_TAIL_SQL = f"SELECT CAST(PdId AS BIGINT) AS pd_id, substr(Date, 7) AS year_text FROM {_RAW}"


def parse_date(raw: DataFrame) -> DataFrame:
    """The date text and its strict parse, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), "Date", P.strict_date("Date").alias("incident_date"))


PARSE_DATE_SQL = f"SELECT CAST(PdId AS BIGINT) AS pd_id, Date, {_DATE_SQL} AS incident_date FROM {_RAW}"


def extract_month(raw: DataFrame) -> DataFrame:
    """Month 1-12 of the parsed date, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), F.month(P.strict_date("Date")).alias("incident_month"))


EXTRACT_MONTH_SQL = f"SELECT CAST(PdId AS BIGINT) AS pd_id, CAST(month({_DATE_SQL}) AS INTEGER) AS incident_month FROM {_RAW}"


def extract_year(raw: DataFrame) -> DataFrame:
    """Calendar year of the parsed date, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), F.year(P.strict_date("Date")).alias("incident_year"))


EXTRACT_YEAR_SQL = f"SELECT CAST(PdId AS BIGINT) AS pd_id, CAST(year({_DATE_SQL}) AS INTEGER) AS incident_year FROM {_RAW}"

_TIME_OK = "regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')"


def parse_time(raw: DataFrame) -> DataFrame:
    """The time text and its strict ``HH:mm`` parse, written back as ``HH:mm``, per raw row."""
    ts = F.when(F.col("Time").rlike(P.TIME_PATTERN), F.try_to_timestamp(F.col("Time"), F.lit("HH:mm")))
    return raw.select(P.row_id("PdId").alias("pd_id"), "Time", F.date_format(ts, "HH:mm").alias("incident_time"))


PARSE_TIME_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id, Time,
       CASE WHEN {_TIME_OK} THEN strftime(try_strptime(Time, '%H:%M'), '%H:%M') END AS incident_time FROM {_RAW}
"""


def extract_hour(raw: DataFrame) -> DataFrame:
    """Hour 0-23 of the strict time, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), P.strict_hour("Time").alias("incident_hour"))


EXTRACT_HOUR_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id, CASE WHEN {_TIME_OK} THEN CAST(substr(Time, 1, 2) AS INTEGER) END AS incident_hour
FROM {_RAW}
"""

_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Coordinates and the year text as numbers (null when not numbers), per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), P.decimal_number("X").alias("lon"),
                      P.decimal_number("Y").alias("lat"), TX.year_text("Date").try_cast("int").alias("year_number"))


COERCE_NUMERIC_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id,
       CASE WHEN regexp_full_match(X, {_DEC}) THEN CAST(X AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(Y, {_DEC}) THEN CAST(Y AS DOUBLE) END AS lat,
       TRY_CAST(substr(Date, 7, 4) AS INTEGER) AS year_number
FROM {_RAW}
"""


def month_label(raw: DataFrame) -> DataFrame:
    """Month-year label of the date text (``MM/yyyy``), per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), TX.month_label("Date").alias("month_label"))


MONTH_LABEL_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id,
       CASE WHEN split_part(Date, '/', 1) <> '' AND split_part(Date, '/', 3) <> ''
            THEN split_part(Date, '/', 1) || '/' || split_part(Date, '/', 3) END AS month_label
FROM {_RAW}
"""


def year_from_text(raw: DataFrame) -> DataFrame:
    """Third ``/`` field of the date text as an integer, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), TX.year_value("Date").alias("year_value"))


YEAR_FROM_TEXT_SQL = f"""
SELECT CAST(PdId AS BIGINT) AS pd_id, TRY_CAST(NULLIF(split_part(Date, '/', 3), '') AS INTEGER) AS year_value
FROM {_RAW}
"""


def hour_label(raw: DataFrame) -> DataFrame:
    """Time text up to the first colon, per raw row."""
    return raw.select(P.row_id("PdId").alias("pd_id"), TX.hour_label("Time").alias("hour_label"))


HOUR_LABEL_SQL = f"SELECT CAST(PdId AS BIGINT) AS pd_id, split_part(Time, ':', 1) AS hour_label FROM {_RAW}"
