"""Typing the raw export into the incident table.

``normalize_incidents`` is one projection, so Catalyst fuses it into whatever
follows and prunes the raw columns a query does not need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.schema import RAW_COLUMNS, TYPED_SCHEMA
from blotter.sources.sinks import read_back, write_table

# Folders of the typed table on disk: one per year and month, so year and
# month filters prune whole folders.
TYPED_PARTITIONS = ["incident_year", "incident_month"]


def typed_columns() -> list[Column]:
    """The columns of the typed table, from those of the raw export."""
    date = P.strict_date("Date")
    return [
        P.row_id("PdId").alias("pd_id"),
        F.col("IncidntNum").alias("incident_id"),
        F.col("Category").alias("category"),
        F.col("Descript").alias("description"),
        F.col("DayOfWeek").alias("day_of_week"),
        date.alias("incident_date"),
        F.year(date).alias("incident_year"),
        F.month(date).alias("incident_month"),
        P.strict_hour("Time").alias("incident_hour"),
        F.col("PdDistrict").alias("district"),
        F.col("Resolution").alias("resolution"),
        F.col("Address").alias("address"),
        P.decimal_number("X").alias("lon"),
        P.decimal_number("Y").alias("lat"),
        F.col("Location").alias("location"),
    ]


def normalize_incidents(raw: DataFrame) -> DataFrame:
    """Type raw rows: date, year, month, hour, coordinates and the numeric row id.

    Every row is kept; a value that fails its strict format becomes null.
    Text columns are copied unchanged (no trimming or case change).
    """
    return raw.select(*typed_columns())


def incidents_on(raw: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Typed rows of some dates.

    Only one text stands for a typed date, so the rows are chosen by their text, and a scan can skip what holds none of them.
    """
    return normalize_incidents(raw.where(F.col("Date").isin([f"{d:%m/%d}/{d.year:04}" for d in dates])))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One raw row per ``PdId``: rows sharing a ``PdId`` are identical re-exported copies.

    Because copies are identical, a distinct over the projected columns keeps
    exactly one row per ``PdId``. Rows are dealt by ``PdId`` first: a task that
    reads a large file then never holds all of its rows, hardly any of which repeat.
    """
    return raw.repartition("PdId").distinct()


def distinct_by_row_id(raw: DataFrame, **columns) -> DataFrame:
    """One row per numeric row id (``pd_id``) with the given columns (name -> expression).

    Grouping on the numeric id leaves the result hash-partitioned by
    ``pd_id``, so a following join on ``pd_id`` needs no second shuffle.
    """
    projected = raw.select(P.row_id("PdId").alias("pd_id"), *[c.alias(n) for n, c in columns.items()])
    return projected.groupBy("pd_id").agg(*[F.first(n).alias(n) for n in columns])


def dedupe_incident_rows(raw: DataFrame) -> DataFrame:
    """Typed rows, one per offense row id."""
    return normalize_incidents(distinct_rows(raw.select(*RAW_COLUMNS)))


def by_month(typed: DataFrame) -> DataFrame:
    """Bring the rows of a month together before a write, so each folder gets few files.

    Spark sizes the groups while it runs: small months share a task, and a large one is split.
    """
    return typed.hint("rebalance", *TYPED_PARTITIONS)


def write_typed_table(typed: DataFrame, path: str) -> None:
    """Write the typed table in year/month folders, replacing any earlier run."""
    write_table(by_month(typed), path, partition_by=TYPED_PARTITIONS, mode="overwrite")


def read_typed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed table written by :func:`write_typed_table`, columns in their usual order."""
    return read_back(spark, path, TYPED_SCHEMA)


# Reference SQL (DuckDB) for the typed table, as a subquery over incident_reports.
TYPED_INCIDENTS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(PdId, '[0-9]+') THEN TRY_CAST(PdId AS BIGINT) END AS pd_id,
  IncidntNum AS incident_id, Category AS category, Descript AS description,
  DayOfWeek AS day_of_week,
  d AS incident_date,
  CAST(year(d) AS INTEGER) AS incident_year,
  CAST(month(d) AS INTEGER) AS incident_month,
  CASE WHEN regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN CAST(substr(Time, 1, 2) AS INTEGER) END AS incident_hour,
  PdDistrict AS district, Resolution AS resolution, Address AS address,
  CASE WHEN regexp_full_match(X, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(X AS DOUBLE) END AS lon,
  CASE WHEN regexp_full_match(Y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(Y AS DOUBLE) END AS lat,
  Location AS location
FROM (
  SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS d
  FROM incident_reports
)
"""


def with_typed(sql: str) -> str:
    """Prefix a reference query with the typed table as the CTE ``typed``."""
    return f"WITH typed AS ({TYPED_INCIDENTS_SQL})\n{sql}"


NORMALIZE_INCIDENTS_SQL = with_typed("SELECT * FROM typed")

DEDUPE_INCIDENT_ROWS_SQL = with_typed(
    "SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY pd_id) AS k FROM typed) WHERE k = 1"
)
