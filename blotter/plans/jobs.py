"""Batch jobs that write tables: ingest, the full report run, and incremental loads."""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import reports
from blotter.plans.typing import TYPED_PARTITIONS, by_month, normalize_incidents, read_typed_table, write_typed_table
from blotter.schema import RAW_COLUMNS, TYPED_COLUMNS
from blotter.sources.export_csv import list_csv_files, read_export_files
from blotter.sources.sinks import write_table


def ingest_export(spark: SparkSession, export_folder: str, raw_table: str) -> DataFrame:
    """Read every CSV file of an export folder by header and write the raw rows to a table."""
    raw = read_export_files(spark, list_csv_files(spark, export_folder))
    write_table(raw, raw_table, mode="overwrite")
    return spark.read.parquet(raw_table).select(*RAW_COLUMNS)


# The report's result tables: name -> analysis of the typed table (or of the raw text).
TYPED_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "category_counts": reports.category_counts,
    "district_counts": reports.district_counts,
    "weekday_box_by_year_day": reports.weekday_box_by_year_day,
    "weekday_box_by_date": reports.weekday_box_by_date,
    "monthly_category_counts": reports.monthly_category_counts,
    "monthly_counts": reports.monthly_counts,
    "hourly_counts": reports.hourly_counts,
    "holiday_hourly_counts": reports.holiday_hourly_counts,
    "holidays_hourly_counts": reports.holidays_hourly_counts,
    "dates_hourly_counts": reports.dates_hourly_counts,
    "hours_by_volume": reports.hours_by_volume,
    "top_districts": reports.top_districts,
    "top_districts_category_hour": reports.top_districts_category_hour,
    "series_category": reports.series_category,
    "series_district": reports.series_district,
    "series_hour": reports.series_hour,
}
RAW_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_counts_text": reports.monthly_counts_text,
    "months_by_volume": reports.months_by_volume,
    "series_month": reports.series_month,
}


def incident_report_run(spark: SparkSession, raw: DataFrame, out_folder: str) -> DataFrame:
    """Type the export once, then write every analysis and chart series as its own table.

    The typed table is written first (year/month folders) and every typed
    analysis reads it back, so the raw text is parsed once and year filters
    prune folders. Returns one row per written table with its row count.
    """
    typed_path = f"{out_folder}/incidents"
    raw_path = f"{out_folder}/incidents_raw"
    write_table(raw.select(*RAW_COLUMNS), raw_path, mode="overwrite")
    stored_raw = spark.read.parquet(raw_path)
    write_typed_table(normalize_incidents(stored_raw), typed_path)
    typed = read_typed_table(spark, typed_path)
    written = []
    for name, analysis in TYPED_ANALYSES.items():
        write_table(analysis(typed).coalesce(1), f"{out_folder}/{name}", mode="overwrite")
        written.append(name)
    for name, analysis in RAW_ANALYSES.items():
        write_table(analysis(stored_raw).coalesce(1), f"{out_folder}/{name}", mode="overwrite")
        written.append(name)
    tables = {"incidents": typed} | {name: spark.read.parquet(f"{out_folder}/{name}") for name in written}
    parts = [table.select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("n_rows")) for name, table in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_from_export(spark: SparkSession, export_folder: str, out_folder: str) -> DataFrame:
    """The whole report from a folder of export CSV files (read by header), written under ``out_folder``."""
    return incident_report_run(spark, read_export_files(spark, list_csv_files(spark, export_folder)), out_folder)


def load_new_files(spark: SparkSession, files_folder: str, table_path: str, manifest_path: str) -> DataFrame:
    """Append rows of not-yet-loaded export files to the typed table, skipping known row ids.

    The table is stored in year/month folders like the typed table.

    ``manifest_path`` records loaded files; only names that it lacks come back from the comparison. Rows are appended first and the
    manifest second, so a run that fails in between is repaired by the next
    run: its files are read again, but their row ids are already present and
    add nothing. Returns the files loaded by this run.
    """
    listed = spark.createDataFrame([(f,) for f in list_csv_files(spark, files_folder)], "file string")
    if _exists(spark, manifest_path):
        listed = listed.join(spark.read.schema("file string").parquet(manifest_path), "file", "left_anti")
    new_files = sorted(r.file for r in listed.collect())
    result = spark.createDataFrame([(f,) for f in new_files], "file string")
    if not new_files:
        return result
    new_rows = normalize_incidents(read_export_files(spark, new_files)).dropDuplicates(["pd_id"]).cache()
    typed = new_rows
    if _exists(spark, table_path):
        # Only the year/month folders the new rows fall in can hold their row ids, so the
        # existing table is read with those folders only (a bounded list of months).
        months = new_rows.select(*TYPED_PARTITIONS).distinct().collect()
        touched = [F.col("incident_year").eqNullSafe(r.incident_year) & F.col("incident_month").eqNullSafe(r.incident_month)
                   for r in months]
        present = spark.read.parquet(table_path)
        if touched:
            present = present.where(reduce(lambda a, b: a | b, touched))
        typed = typed.join(present.select("pd_id"), "pd_id", "left_anti")
    write_table(by_month(typed.select(*TYPED_COLUMNS)), table_path, partition_by=TYPED_PARTITIONS, mode="append")
    new_rows.unpersist()
    write_table(result, manifest_path, mode="append")
    return result


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
