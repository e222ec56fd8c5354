"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_REPORTS = "incident_reports"
INCIDENT_UPDATES = "incident_updates"
OFFENSE_CODES = "offense_codes"
DISTRICTS = "districts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export: thirteen nullable string columns, one row per offense row."""
    return read_table(spark, folder, INCIDENT_REPORTS)


def incident_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The update feed, in arrival order."""
    return read_table(spark, folder, INCIDENT_UPDATES)


def offense_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of offense codes (fixed size)."""
    return read_table(spark, folder, OFFENSE_CODES)


def districts(spark: SparkSession, folder: str) -> DataFrame:
    """Police districts with boundary polygons (fixed size)."""
    return read_table(spark, folder, DISTRICTS)
