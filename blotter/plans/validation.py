"""Row-level validation of the raw export, with quarantine of failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from blotter.functions import parsing as P
from blotter.plans.typing import TYPED_PARTITIONS, distinct_rows, typed_columns
from blotter.schema import RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA
from blotter.sources.sinks import read_back, write_table

# Rule names, reported in alphabetical order.
RULES = (
    "bad_coordinates", "bad_date", "bad_time", "missing_category", "placeholder_point",
    "unknown_district", "unknown_offense_code", "weekday_mismatch",
)

# The checked rows as stored.
CHECKED_SCHEMA = StructType([
    *TYPED_SCHEMA.fields, StructField("valid", BooleanType()), StructField("reasons", ArrayType(StringType())), StructField("raw", RAW_SCHEMA)])


def validate_incidents(raw: DataFrame, codes: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per offense row id: ``valid``, the sorted failed ``reasons``, and its typed or its raw columns.

    A valid row has the columns of the typed table. Of a failing one they are null except ``pd_id``, and ``raw`` holds its columns as they came.

    Dictionary lookups are broadcast left joins against the (checked) small
    district and offense-code tables.
    """
    rows = distinct_rows(raw.select(*RAW_COLUMNS))
    names = districts.select(F.col("district").alias("__district"), F.lit(True).alias("__known_d")).distinct()
    known_codes = codes.select(F.col("offense_code").alias("__code"), F.lit(True).alias("__known_c"))
    keyed = rows.withColumn("__district", P.clean_label("PdDistrict")).withColumn("__code", P.offense_code("PdId"))
    looked = keyed.join(names, "__district", "left").join(known_codes, "__code", "left")
    date, hour = P.strict_date("Date"), P.strict_hour("Time")
    lon, lat = P.decimal_number("X"), P.decimal_number("Y")
    checks = {
        "bad_coordinates": lon.isNull() | lat.isNull(),
        "bad_date": date.isNull(),
        "bad_time": hour.isNull(),
        "missing_category": F.col("Category").isNull() | (P.clean_label("Category") == ""),
        "placeholder_point": F.coalesce(P.is_placeholder_point(lon, lat), F.lit(False)),
        "unknown_district": F.col("__district").isNull() | F.col("__known_d").isNull(),
        "unknown_offense_code": F.col("__code").isNull() | F.col("__known_c").isNull(),
        "weekday_mismatch": date.isNotNull() & F.coalesce(
            F.col("DayOfWeek") != P.weekday_name(date), F.lit(True)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    out = looked.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    out = out.select(*typed_columns(), "valid", "reasons", F.when(~F.col("valid"), F.struct(*RAW_COLUMNS)).alias("raw"))
    return out.select(*[c if c == "pd_id" else F.when(F.col("valid"), F.col(c)).alias(c) for c in TYPED_COLUMNS], "valid", "reasons", "raw")


def write_checked(checked: DataFrame, path: str) -> None:
    """Write checked rows, replacing any earlier run: valid ones in year and month folders, failing ones in one folder."""
    folders = ["valid", *TYPED_PARTITIONS]
    write_table(checked.hint("rebalance", *folders), path, partition_by=folders)


def read_checked(spark: SparkSession, path: str) -> DataFrame:
    """All checked rows that :func:`write_checked` stored."""
    return read_back(spark, path, CHECKED_SCHEMA)


def clean_rows(spark: SparkSession, path: str) -> DataFrame:
    """The clean table: all valid rows, typed."""
    return read_checked(spark, path).where("valid").select(*TYPED_COLUMNS)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The failing rows with their raw columns and ``reasons``."""
    return read_checked(spark, path).where("NOT valid").select("pd_id", "raw.*", "reasons")


VALIDATE_INCIDENTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM incident_reports),
  t AS (SELECT r.*,
          CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS d,
          regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') AS time_ok,
          CASE WHEN regexp_full_match(X, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(X AS DOUBLE) END AS lon,
          CASE WHEN regexp_full_match(Y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Y AS DOUBLE) END AS lat,
          {clean_district} AS dist,
          CAST(CAST(PdId AS BIGINT) % 100000 AS INTEGER) AS code
        FROM r),
  c AS (SELECT CAST(PdId AS BIGINT) AS pd_id, list_filter([
          CASE WHEN lon IS NULL OR lat IS NULL THEN 'bad_coordinates' END,
          CASE WHEN d IS NULL THEN 'bad_date' END,
          CASE WHEN time_ok IS NOT TRUE THEN 'bad_time' END,
          CASE WHEN Category IS NULL OR {clean_category} = '' THEN 'missing_category' END,
          CASE WHEN lon = -120.5 AND lat = 90.0 THEN 'placeholder_point' END,
          CASE WHEN dist IS NULL OR dist NOT IN (SELECT district FROM districts) THEN 'unknown_district' END,
          CASE WHEN code NOT IN (SELECT offense_code FROM offense_codes) THEN 'unknown_offense_code' END,
          CASE WHEN d IS NOT NULL AND (DayOfWeek IS NULL OR DayOfWeek <> dayname(d)) THEN 'weekday_mismatch' END
        ], lambda x: x IS NOT NULL) AS reasons FROM t)
SELECT pd_id, len(reasons) = 0 AS valid, reasons FROM c
""".replace("{clean_district}", P.clean_label_sql("PdDistrict")).replace(
    "{clean_category}", P.clean_label_sql("Category"))
