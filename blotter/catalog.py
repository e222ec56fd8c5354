"""Every analysis and job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the incident tables as
``<name>.parquet``. Each function reads the tables it needs, runs the
analysis on Spark and returns the result DataFrame; jobs that must write
tables write them under the session's shared folder (see
:mod:`blotter.session`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import basics, estimates, events, jobs, models, places, quality, reports, trends, updates
from blotter.plans import blocks, periods, repairs, scripts, series, snapshots, validation
from blotter.plans.typing import dedupe_incident_rows as _dedupe
from blotter.plans.typing import normalize_incidents as _normalize
from blotter.plans.typing import incidents_on, read_typed_table, write_typed_table
from blotter.session import job_folder, table_folder
from blotter.sources import tables
from blotter.sources.sinks import read_back, write_table
from blotter.streaming import feeds, reminders, upserts


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.incident_reports(spark, tables_dir)


def typed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize(raw_incidents(spark, tables_dir))


# --- typing ------------------------------------------------------------------------------

def normalize_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the export, write it in year/month folders (replacing any earlier run), read it back."""
    path = table_folder(spark, "typed_incidents", tables_dir)
    write_typed_table(typed_incidents(spark, tables_dir), path)
    return read_typed_table(spark, path)


def dedupe_incident_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedupe(raw_incidents(spark, tables_dir))


# --- the report's questions --------------------------------------------------------------

def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts(typed_incidents(spark, tables_dir))


def district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.district_counts(typed_incidents(spark, tables_dir))


def weekday_box_by_year_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_box_by_year_day(typed_incidents(spark, tables_dir))


def weekday_box_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_box_by_date(typed_incidents(spark, tables_dir))


def monthly_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_counts_text(raw_incidents(spark, tables_dir))


def monthly_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_counts(typed_incidents(spark, tables_dir))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_counts(typed_incidents(spark, tables_dir))


def months_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.months_by_volume(raw_incidents(spark, tables_dir))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_counts(typed_incidents(spark, tables_dir))


def holiday_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_hourly_counts(typed_incidents(spark, tables_dir))


def holidays_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holidays_hourly_counts(typed_incidents(spark, tables_dir))


def dates_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dates_hourly_counts(incidents_on(raw_incidents(spark, tables_dir), reports.REPORT_DATES))


def hours_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_by_volume(incidents_on(raw_incidents(spark, tables_dir), [reports.REPORT_DATE]))


def top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_districts(typed_incidents(spark, tables_dir))


def top_districts_category_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_districts_category_hour(typed_incidents(spark, tables_dir))


def restrict_to_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.incidents_in_top_districts(typed_incidents(spark, tables_dir))


def series_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_category(typed_incidents(spark, tables_dir))


def series_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_district(typed_incidents(spark, tables_dir))


def series_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_month(raw_incidents(spark, tables_dir))


def series_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.series_hour(incidents_on(raw_incidents(spark, tables_dir), [reports.REPORT_DATE]))


# --- building blocks ---------------------------------------------------------------------

def text_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.text_slices(raw_incidents(spark, tables_dir))


def month_year_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.month_year_labels(raw_incidents(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.preview_rows(typed_incidents(spark, tables_dir))


def capped_result_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.deliver_capped(spark, category_counts(spark, tables_dir), max_rows=1000)


def sql_over_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basics.sql_over_incidents(spark, typed_incidents(spark, tables_dir), basics.DISTRICTS_BY_SQL)


def python_function_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    raw = raw_incidents(spark, tables_dir).select("PdId", "Time")
    return basics.python_function_column(raw, "Time", basics.part_of_day, T.StringType(), name="part_of_day")


# --- quality and dictionaries ------------------------------------------------------------

def validate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every row id and return the verdicts.

    One write stores the typed valid rows, in year and month folders, and the failing rows as they came with their reasons.
    ``validation.clean_rows`` and ``validation.quarantined_rows`` read them.
    """
    checked = validation.validate_incidents(
        raw_incidents(spark, tables_dir), tables.offense_codes(spark, tables_dir), tables.districts(spark, tables_dir))
    folder = table_folder(spark, "validation", tables_dir)
    validation.write_checked(checked, folder)
    return validation.read_checked(spark, folder).select("pd_id", "valid", "reasons")


def distinct_incidents_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_incidents_by_category(raw_incidents(spark, tables_dir))


def multi_offense_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_offense_incidents(raw_incidents(spark, tables_dir))


def category_pairs_in_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_pairs_in_incident(raw_incidents(spark, tables_dir))


def canonical_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.canonical_categories(raw_incidents(spark, tables_dir))


def offense_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offense_code_mismatch(raw_incidents(spark, tables_dir), tables.offense_codes(spark, tables_dir))


def offense_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.offense_code_counts(raw_incidents(spark, tables_dir), tables.offense_codes(spark, tables_dir))


def incidents_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = quality.typed_with_offense_code(raw_incidents(spark, tables_dir))
    return quality.incidents_by_severity(typed, tables.offense_codes(spark, tables_dir))


def weekday_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekday_mismatch(typed_incidents(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_summary(raw_incidents(spark, tables_dir))


def resolution_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resolution_rate_by_category(raw_incidents(spark, tables_dir))


def arrest_rate_district_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrest_rate_district_year(typed_incidents(spark, tables_dir))


def top_address_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_address_hotspots(raw_incidents(spark, tables_dir))


def density_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.density_grid_counts(raw_incidents(spark, tables_dir))


def category_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_share_by_district(raw_incidents(spark, tables_dir))


def resolution_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resolution_mix_by_category(raw_incidents(spark, tables_dir))


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekday_counts(typed_incidents(spark, tables_dir))


# --- places ------------------------------------------------------------------------------

def assign_district_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.assign_district_by_location(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.coordinate_outliers(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def district_mismatch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.district_mismatch_counts(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def incidents_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.incidents_per_capita(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def kmeans_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = models.hotspot_points(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))
    return models.kmeans_hotspots(spark, points, k=8)


# --- trends ------------------------------------------------------------------------------

def yearly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_category_trend(typed_incidents(spark, tables_dir))


def monthly_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_yoy_change(typed_incidents(spark, tables_dir))


def cumulative_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_monthly_counts(typed_incidents(spark, tables_dir))


def daily_counts_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_counts_filled(typed_incidents(spark, tables_dir))


def rolling_district_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_district_daily(typed_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.anomaly_days(typed_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def day_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.day_hour_matrix(typed_incidents(spark, tables_dir))


def category_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_hour_pivot(typed_incidents(spark, tables_dir))


def top_categories_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_categories_per_district(typed_incidents(spark, tables_dir))


def district_year_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.district_year_rank(typed_incidents(spark, tables_dir))


def district_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.district_peak_hour(typed_incidents(spark, tables_dir))


def holiday_vs_ordinary_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.holiday_vs_ordinary_hours(typed_incidents(spark, tables_dir))


def rollup_district_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rollup_district_category(raw_incidents(spark, tables_dir))


def cube_year_district_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cube_year_district_category(typed_incidents(spark, tables_dir))


def monthly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_count_forecast(typed_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.category_classifier(spark, typed_incidents(spark, tables_dir))


# --- events in space and time ------------------------------------------------------------

def near_repeat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.near_repeat_pairs(raw_incidents(spark, tables_dir))


def address_incident_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.address_incident_sessions(raw_incidents(spark, tables_dir))


# --- estimates ---------------------------------------------------------------------------

def approx_distinct_incidents_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_incidents_by_district(raw_incidents(spark, tables_dir))


def approx_top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_addresses(raw_incidents(spark, tables_dir))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_daily_count_quantiles(typed_incidents(spark, tables_dir),
                                                  tables.districts(spark, tables_dir))


def approx_update_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_update_lag_percentiles(tables.incident_updates(spark, tables_dir))


def stratified_sample_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.stratified_sample_by_district(dedupe_incident_rows(spark, tables_dir))


# --- the update feed ---------------------------------------------------------------------

def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.merge_incident_updates(raw_incidents(spark, tables_dir), tables.incident_updates(spark, tables_dir))


def merge_incident_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the incident rows and write the merged table (a rerun rewrites it identically)."""
    path = table_folder(spark, "merged_incidents", tables_dir)
    write_table(_merged(spark, tables_dir), path)
    return spark.read.parquet(path)


def resolution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_folder(spark, "resolution_history", tables_dir)
    write_table(updates.resolution_history(tables.incident_updates(spark, tables_dir)), path)
    return spark.read.parquet(path)


def open_cases_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.open_cases_by_district(raw_incidents(spark, tables_dir), _merged(spark, tables_dir))


def reclassification_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.reclassification_counts(raw_incidents(spark, tables_dir), _merged(spark, tables_dir))


def update_to_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.update_to_resolution_hours(raw_incidents(spark, tables_dir),
                                              tables.incident_updates(spark, tables_dir))


def late_update_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.late_update_rate_by_source(tables.incident_updates(spark, tables_dir))


def district_response_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.district_response_hours(raw_incidents(spark, tables_dir), tables.incident_updates(spark, tables_dir))


# --- streaming over the stored tables ----------------------------------------------------

def _stream_source(tables_dir: str, name: str) -> str:
    # A glob names the one file as a stream source (a plain file path is not accepted).
    path = tables.table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _run(query) -> None:
    query.awaitTermination()


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "update_windows")
    _run(feeds.start_update_windows(spark, _stream_source(tables_dir, tables.INCIDENT_UPDATES),
                                    f"{folder}/counts", f"{folder}/late", f"{folder}/checkpoint"))
    return feeds.read_window_counts(spark, f"{folder}/counts")


def stream_late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "update_windows")
    _run(feeds.start_update_windows(spark, _stream_source(tables_dir, tables.INCIDENT_UPDATES),
                                    f"{folder}/counts", f"{folder}/late", f"{folder}/checkpoint"))
    return feeds.read_late_updates(spark, f"{folder}/late")


def stream_dedupe_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "update_dedupe")
    _run(feeds.start_update_dedupe(spark, _stream_source(tables_dir, tables.INCIDENT_UPDATES),
                                   f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out")


def stream_running_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "category_totals")
    _run(feeds.start_category_totals(spark, _stream_source(tables_dir, tables.INCIDENT_REPORTS),
                                     f"{folder}/out", f"{folder}/checkpoint"))
    return feeds.read_latest_totals(spark, f"{folder}/out")


def stream_incident_updates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "update_upserts")
    base = updates.report_base(raw_incidents(spark, tables_dir))
    _run(upserts.start_update_upserts(spark, _stream_source(tables_dir, tables.INCIDENT_UPDATES), base, f"{folder}/table", f"{folder}/checkpoint"))
    return upserts.read_published_table(spark, f"{folder}/table")


def stream_case_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "case_reminders")
    base = updates.report_base(raw_incidents(spark, tables_dir))
    _run(reminders.start_case_reminders(spark, _stream_source(tables_dir, tables.INCIDENT_UPDATES), base, f"{folder}/table", f"{folder}/checkpoint"))
    return reminders.read_reminders(spark, f"{folder}/table")


# --- planning and scripts ----------------------------------------------------------------

def category_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.category_transition_matrix(raw_incidents(spark, tables_dir), merge_incident_updates(spark, tables_dir))


def repeat_addresses_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.repeat_addresses_by_year(typed_incidents(spark, tables_dir))


def patrol_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.patrol_allocation(typed_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def sql_script_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the example script; ``python -m blotter sql`` runs a file of your own."""
    folder = job_folder(spark, "sql_script")
    return scripts.run_script(spark, raw_incidents(spark, tables_dir), scripts.EXAMPLE_SCRIPT, folder).drop("error")


# --- the whole report --------------------------------------------------------------------

def incident_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.incident_report_run(spark, raw_incidents(spark, tables_dir),
                                    table_folder(spark, "report", tables_dir))


# --- building blocks on the whole table --------------------------------------------------

def register_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.register_view(spark, typed_incidents(spark, tables_dir))


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.select_columns(raw_incidents(spark, tables_dir))


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.derive_column(raw_incidents(spark, tables_dir))


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.project_alias(raw_incidents(spark, tables_dir))


def cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.cte(spark, raw_incidents(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_equals(typed_incidents(spark, tables_dir))


def filter_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_bbox(typed_incidents(spark, tables_dir))


def filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_threshold(raw_incidents(spark, tables_dir))


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_in(typed_incidents(spark, tables_dir))


def filter_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_like(raw_incidents(spark, tables_dir))


def filter_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.filter_boolean(raw_incidents(spark, tables_dir))


def having(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.having(spark, raw_incidents(spark, tables_dir))


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.count_by_key(typed_incidents(spark, tables_dir))


def count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.count_by_keys(typed_incidents(spark, tables_dir))


def group_by_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sql_on_view(spark, raw_incidents(spark, tables_dir), blocks.GROUP_BY_ORDINAL_QUERY)


def group_by_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.group_by_alias(raw_incidents(spark, tables_dir))


def sort_count_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sort_count_desc(typed_incidents(spark, tables_dir))


def sort_count_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sort_count_asc(typed_incidents(spark, tables_dir))


def sort_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sort_keys(typed_incidents(spark, tables_dir))


def sort_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sort_mixed(typed_incidents(spark, tables_dir))


def sort_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.sql_on_view(spark, raw_incidents(spark, tables_dir), blocks.SORT_ORDINAL_QUERY)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.top_categories(typed_incidents(spark, tables_dir))


def substring_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.substring_fixed(raw_incidents(spark, tables_dir))


def substring_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.substring_tail(raw_incidents(spark, tables_dir))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.parse_date(raw_incidents(spark, tables_dir))


def extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.extract_month(raw_incidents(spark, tables_dir))


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.extract_year(raw_incidents(spark, tables_dir))


def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.parse_time(raw_incidents(spark, tables_dir))


def extract_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.extract_hour(raw_incidents(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.coerce_numeric(raw_incidents(spark, tables_dir))


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.month_label(raw_incidents(spark, tables_dir))


def year_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.year_from_text(raw_incidents(spark, tables_dir))


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.hour_label(raw_incidents(spark, tables_dir))


# --- comparing periods -------------------------------------------------------------------

def weekly_command_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_command_report(typed_incidents(spark, tables_dir))


def category_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.category_level_shifts(typed_incidents(spark, tables_dir))


def seasonally_adjusted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.seasonally_adjusted_counts(typed_incidents(spark, tables_dir))


def case_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.case_backlog_by_month(raw_incidents(spark, tables_dir), tables.incident_updates(spark, tables_dir))


def space_time_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.space_time_hotspots(raw_incidents(spark, tables_dir), tables.districts(spark, tables_dir))


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.category_from_description(raw_incidents(spark, tables_dir))


def compare_export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fresh download of the export, as the update feed leaves it, changes against the stored one."""
    raw = raw_incidents(spark, tables_dir)
    return snapshots.compare_exports(raw, snapshots.with_current_values(raw, merge_incident_updates(spark, tables_dir)))


def repair_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the incident rows, write the repaired table (replacing any earlier run) and read it back."""
    repaired = repairs.repair_incidents(raw_incidents(spark, tables_dir), tables.offense_codes(spark, tables_dir), tables.districts(spark, tables_dir))
    path = table_folder(spark, "repaired_incidents", tables_dir)
    write_table(repaired, path)
    return read_back(spark, path, repaired.schema)


def link_crime_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.link_crime_series(raw_incidents(spark, tables_dir))
