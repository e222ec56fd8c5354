"""Data-quality and dictionary checks of the raw export.

Counting distinct incident numbers, folding category spellings, checking
offense codes against their dictionary, stored weekdays against dates, and
profiling every raw column. Reference SQL (DuckDB) follows each function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.counting import count_by
from blotter.plans.typing import TYPED_INCIDENTS_SQL, normalize_incidents, with_typed
from blotter.schema import RAW_COLUMNS

# DuckDB spelling of the label clean-up (outer white space removed, upper case).
def _clean_sql(col: str) -> str:
    return P.clean_label_sql(col)


def distinct_incidents_by_category(raw: DataFrame) -> DataFrame:
    """Rows and distinct incident numbers per category (compared exactly)."""
    return raw.groupBy(F.col("Category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("IncidntNum").alias("n_incidents"),
    )


DISTINCT_INCIDENTS_BY_CATEGORY_SQL = """
SELECT Category AS category, count(*) AS n_rows, count(DISTINCT IncidntNum) AS n_incidents
FROM incident_reports GROUP BY 1
"""


def _incident_categories(raw: DataFrame) -> DataFrame:
    """Distinct (incident, row id, cleaned category) triples; copies collapse map-side."""
    return raw.select(
        F.col("IncidntNum").alias("incident_id"), "PdId",
        P.clean_label("Category").alias("category"),
    ).distinct()


def multi_offense_incidents(raw: DataFrame) -> DataFrame:
    """Incidents with at least two offense rows, and the sorted set of their cleaned categories.

    The category set per incident is bounded by the category vocabulary, not
    by the incident's row count.
    """
    rows = _incident_categories(raw)
    return (rows.groupBy("incident_id")
            .agg(F.count(F.lit(1)).alias("n_offenses"),
                 F.array_sort(F.collect_set("category")).alias("categories"))
            .where(F.col("n_offenses") >= 2))


MULTI_OFFENSE_INCIDENTS_SQL = f"""
SELECT incident_id, count(DISTINCT PdId) AS n_offenses,
       coalesce(list_sort(list_distinct(list(cat) FILTER (WHERE cat IS NOT NULL))), []) AS categories
FROM (SELECT IncidntNum AS incident_id, PdId, {_clean_sql('Category')} AS cat FROM incident_reports)
GROUP BY 1 HAVING count(DISTINCT PdId) >= 2
"""


def category_pairs_in_incident(raw: DataFrame) -> DataFrame:
    """Incidents per unordered pair of different cleaned categories occurring together.

    Each incident contributes the pairs of its category set, which is bounded
    by the vocabulary (not by how many rows the incident has); pairs are formed
    with array functions, so no join and no per-row pairing happen.
    """
    sets = (raw.select(F.col("IncidntNum").alias("incident_id"), P.clean_label("Category").alias("category"))
            .where(F.col("category").isNotNull()).distinct()
            .groupBy("incident_id").agg(F.array_sort(F.collect_list("category")).alias("cats"))
            .where(F.size("cats") >= 2))
    pairs = sets.select(F.explode(F.expr(
        "flatten(transform(cats, (a, i) -> transform(slice(cats, i + 2, size(cats)), "
        "b -> named_struct('category_a', a, 'category_b', b))))"
    )).alias("p"))
    return count_by(pairs.select("p.category_a", "p.category_b"), "category_a", "category_b") \
        .withColumnRenamed("n", "n_incidents")


CATEGORY_PAIRS_IN_INCIDENT_SQL = f"""
WITH s AS (SELECT DISTINCT IncidntNum AS i, {_clean_sql('Category')} AS c FROM incident_reports
           WHERE Category IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS n_incidents
FROM s a JOIN s b ON a.i = b.i AND a.c < b.c
GROUP BY 1, 2
"""


def canonical_categories(raw: DataFrame) -> DataFrame:
    """Rows per cleaned category, and how many raw spellings fold into it."""
    return raw.groupBy(P.clean_label("Category").alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("Category").alias("raw_variants"),
    )


CANONICAL_CATEGORIES_SQL = f"""
SELECT {_clean_sql('Category')} AS category, count(*) AS n, count(DISTINCT Category) AS raw_variants
FROM incident_reports GROUP BY 1
"""


def _code_counts(raw: DataFrame, *extra: Column) -> DataFrame:
    return count_by(raw, P.offense_code("PdId").alias("offense_code"), *extra)


def offense_code_mismatch(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose cleaned category differs from their offense code's dictionary category.

    Counts are aggregated per (code, reported category) before the join with
    the dictionary, so the join sees one row per pair.
    """
    counts = _code_counts(raw, P.clean_label("Category").alias("reported_category")) \
        .where(F.col("reported_category").isNotNull())
    dictionary = codes.select("offense_code", F.col("category").alias("code_category"))
    return (counts.join(dictionary, "offense_code")
            .where(F.col("reported_category") != F.col("code_category"))
            .select("offense_code", "code_category", "reported_category", "n"))


OFFENSE_CODE_MISMATCH_SQL = f"""
SELECT c.offense_code, c.category AS code_category, r.cat AS reported_category, count(*) AS n
FROM (SELECT CAST(CAST(PdId AS BIGINT) % 100000 AS INTEGER) AS code, {_clean_sql('Category')} AS cat
      FROM incident_reports) r
JOIN offense_codes c ON c.offense_code = r.code
WHERE r.cat IS NOT NULL AND r.cat <> c.category
GROUP BY 1, 2, 3
"""


def offense_code_counts(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per offense code with the dictionary's category and description, when listed."""
    dictionary = codes.select("offense_code", "category", "description", F.lit(True).alias("listed"))
    return (_code_counts(raw).join(dictionary, "offense_code", "left")
            .select("offense_code", F.coalesce("listed", F.lit(False)).alias("listed"),
                    "category", "description", "n"))


OFFENSE_CODE_COUNTS_SQL = """
SELECT r.code AS offense_code, c.offense_code IS NOT NULL AS listed, c.category, c.description, count(*) AS n
FROM (SELECT CAST(CAST(PdId AS BIGINT) % 100000 AS INTEGER) AS code FROM incident_reports) r
LEFT JOIN offense_codes c ON c.offense_code = r.code
GROUP BY 1, 2, 3, 4
"""


def incidents_by_severity(typed_with_code: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per cleaned district, year and offense severity (UNKNOWN for unlisted codes).

    Input: typed rows with an ``offense_code`` column. Rows are first counted
    per (district, year, code), then the dictionary is joined and severities
    are summed.
    """
    kept = typed_with_code.select(
        P.clean_label("district").alias("district"), "incident_year", "offense_code",
    ).where(F.col("district").isNotNull() & F.col("incident_year").isNotNull())
    counts = count_by(kept, "district", "incident_year", "offense_code")
    dictionary = codes.select("offense_code", "severity")
    return (counts.join(dictionary, "offense_code", "left")
            .groupBy("district", "incident_year", F.coalesce("severity", F.lit("UNKNOWN")).alias("severity"))
            .agg(F.sum("n").alias("n")))


INCIDENTS_BY_SEVERITY_SQL = f"""
WITH typed AS ({TYPED_INCIDENTS_SQL})
SELECT {_clean_sql('t.district')} AS district, t.incident_year,
       coalesce(c.severity, 'UNKNOWN') AS severity, count(*) AS n
FROM typed t LEFT JOIN offense_codes c ON c.offense_code = CAST(t.pd_id % 100000 AS INTEGER)
WHERE t.district IS NOT NULL AND t.incident_year IS NOT NULL
GROUP BY 1, 2, 3
"""


def weekday_mismatch(typed: DataFrame) -> DataFrame:
    """Rows whose stored weekday is null or differs from the weekday of their date."""
    with_day = typed.where(F.col("incident_date").isNotNull()).select(
        F.col("day_of_week").alias("stored_day"),
        P.weekday_name("incident_date").alias("computed_day"),
    )
    kept = with_day.where(F.col("stored_day").isNull() | (F.col("stored_day") != F.col("computed_day")))
    return count_by(kept, "stored_day", "computed_day")


WEEKDAY_MISMATCH_SQL = with_typed("""
SELECT day_of_week AS stored_day, dayname(incident_date) AS computed_day, count(*) AS n
FROM typed WHERE incident_date IS NOT NULL
  AND (day_of_week IS NULL OR day_of_week <> dayname(incident_date))
GROUP BY 1, 2
""")


# Raw columns whose typing can fail, with the typed value that is null on failure.
_TYPED_CHECKS = {
    "Date": P.strict_date,
    "Time": P.strict_hour,
    "X": P.decimal_number,
    "Y": P.decimal_number,
    "PdId": P.row_id,
}


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, and non-null values that fail typing.

    One scan computes every column's counts in a single global aggregate;
    the 13 result rows are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in RAW_COLUMNS:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"null__{name}"))
        check = _TYPED_CHECKS.get(name)
        bad = F.count_if(c.isNotNull() & check(c).isNull()) if check else F.lit(0).cast("bigint")
        aggs.append(bad.alias(f"bad__{name}"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"null__{name}").alias("n_null"),
                 F.col(f"bad__{name}").alias("n_unparsable"))
        for name in RAW_COLUMNS
    ])).alias("r")
    return wide.select("n_rows", rows).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_unparsable")


def _data_quality_sql() -> str:
    bad = {
        "Date": "NOT regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(Date, '%m/%d/%Y') IS NULL",
        "Time": "NOT regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')",
        "X": "NOT regexp_full_match(X, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')",
        "Y": "NOT regexp_full_match(Y, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')",
        "PdId": "NOT regexp_full_match(PdId, '[0-9]+')",
    }
    parts = []
    for name in RAW_COLUMNS:
        unparsable = f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({bad[name]}))" if name in bad else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
            f"CAST({unparsable} AS BIGINT) AS n_unparsable FROM incident_reports"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SUMMARY_SQL = _data_quality_sql()


def resolution_rate_by_category(raw: DataFrame) -> DataFrame:
    """Share of rows resolved by arrest, per cleaned category (null its own group)."""
    arrest = P.starts_with_arrest("Resolution")
    return (raw.groupBy(P.clean_label("Category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(arrest).alias("n_arrest"))
            .withColumn("arrest_share", F.col("n_arrest") / F.col("n")))


RESOLUTION_RATE_BY_CATEGORY_SQL = f"""
SELECT {_clean_sql('Category')} AS category, count(*) AS n,
       count(*) FILTER (WHERE starts_with({_clean_sql('Resolution')}, 'ARREST')) AS n_arrest,
       (count(*) FILTER (WHERE starts_with({_clean_sql('Resolution')}, 'ARREST')))::DOUBLE / count(*) AS arrest_share
FROM incident_reports GROUP BY 1
"""


def arrest_rate_district_year(typed: DataFrame) -> DataFrame:
    """Share of rows resolved by arrest, per cleaned district and year."""
    kept = typed.select(P.clean_label("district").alias("district"), "incident_year",
                        P.starts_with_arrest("resolution").alias("arrest")) \
        .where(F.col("district").isNotNull() & F.col("incident_year").isNotNull())
    return (kept.groupBy("district", "incident_year")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("n_arrest"))
            .withColumn("arrest_share", F.col("n_arrest") / F.col("n")))


ARREST_RATE_DISTRICT_YEAR_SQL = with_typed(f"""
SELECT {_clean_sql('district')} AS district, incident_year, count(*) AS n,
       count(*) FILTER (WHERE starts_with({_clean_sql('resolution')}, 'ARREST')) AS n_arrest,
       (count(*) FILTER (WHERE starts_with({_clean_sql('resolution')}, 'ARREST')))::DOUBLE / count(*) AS arrest_share
FROM typed WHERE district IS NOT NULL AND incident_year IS NOT NULL GROUP BY 1, 2
""")


def top_address_hotspots(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most rows (exact text), ties by address; rank 1..k."""
    counts = count_by(raw.where(F.col("Address").isNotNull()), F.col("Address").alias("address"))
    top = counts.orderBy(F.desc("n"), F.asc("address")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("address"))).cast("int"))


TOP_ADDRESS_HOTSPOTS_SQL = """
SELECT address, n, CAST(row_number() OVER (ORDER BY n DESC, address) AS INTEGER) AS rank
FROM (SELECT Address AS address, count(*) AS n FROM incident_reports WHERE Address IS NOT NULL
      GROUP BY 1 ORDER BY n DESC, address LIMIT 20)
ORDER BY rank
"""


def grid_cell(text: str, cells_per_degree: int = 200) -> Column:
    """The grid cell that a coordinate's text lies in, along its axis."""
    return F.floor(P.exact_decimal(text) * F.lit(cells_per_degree).cast("decimal(9,0)")).cast("bigint")


def density_grid_counts(raw: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Rows per square grid cell of ``1 / cells_per_degree`` degrees (0.005 by default).

    ``floor(X * cells_per_degree)`` is evaluated in exact decimal arithmetic on
    the text of X and Y, so a value written exactly on a cell edge
    (``-122.4200``) lands in the cell it names. Unparsable points drop out;
    the placeholder point is kept.
    """
    cells = raw.select(grid_cell("X", cells_per_degree).alias("cell_x"), grid_cell("Y", cells_per_degree).alias("cell_y"))
    return count_by(cells.dropna(), "cell_x", "cell_y")


DENSITY_GRID_COUNTS_SQL = """
SELECT CAST(floor(CAST(X AS DECIMAL(30,12)) * 200) AS BIGINT) AS cell_x,
       CAST(floor(CAST(Y AS DECIMAL(30,12)) * 200) AS BIGINT) AS cell_y, count(*) AS n
FROM incident_reports
WHERE regexp_full_match(X, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(Y, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
GROUP BY 1, 2
"""


def typed_with_offense_code(raw: DataFrame) -> DataFrame:
    """Typed rows plus the offense code cut from ``PdId``."""
    return normalize_incidents(raw).withColumn("offense_code", (F.col("pd_id") % 100000).cast("int"))



def category_share_by_district(raw: DataFrame) -> DataFrame:
    """Per cleaned district and cleaned category: rows and their share of the district's rows.

    Null districts and categories are their own values. The district totals
    come from a window over the aggregated pairs (one row per pair).
    """
    counts = count_by(raw, P.clean_label("PdDistrict").alias("district"),
                      P.clean_label("Category").alias("category"))
    total = F.sum("n").over(Window.partitionBy("district"))
    return counts.withColumn("share", F.col("n") / total)


CATEGORY_SHARE_BY_DISTRICT_SQL = f"""
SELECT district, category, n, n / sum(n) OVER (PARTITION BY district) AS share
FROM (SELECT {_clean_sql('PdDistrict')} AS district, {_clean_sql('Category')} AS category, count(*) AS n
      FROM incident_reports GROUP BY 1, 2)
"""


def resolution_mix_by_category(raw: DataFrame) -> DataFrame:
    """Per cleaned category: rows per stored resolution and their share of the category's rows."""
    counts = count_by(raw, P.clean_label("Category").alias("category"), F.col("Resolution").alias("resolution"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("category")))


RESOLUTION_MIX_BY_CATEGORY_SQL = f"""
SELECT category, resolution, n, n / sum(n) OVER (PARTITION BY category) AS share
FROM (SELECT {_clean_sql('Category')} AS category, Resolution AS resolution, count(*) AS n
      FROM incident_reports GROUP BY 1, 2)
"""


def weekday_counts(typed: DataFrame) -> DataFrame:
    """Rows per stored weekday name (exact text, null its own group), largest first."""
    return count_by(typed, "day_of_week").orderBy(F.desc("n"), F.asc_nulls_last("day_of_week"))


WEEKDAY_COUNTS_SQL = with_typed(
    "SELECT day_of_week, count(*) AS n FROM typed GROUP BY 1 ORDER BY n DESC, day_of_week ASC NULLS LAST"
)
