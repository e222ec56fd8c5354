"""Every query with a reference SQL statement matches DuckDB on the same tables.

Runs on the sf0.01 tables and on the small table set with nulls, repeated
rows and repeated keys. Queries whose order is part of their result are
also compared row by row in order.
"""

import pytest

from blotter import catalog
from blotter.plans import basics, blocks, events, periods, places, quality, reports, snapshots, trends, typing, updates, validation
from blotter.streaming import feeds
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, duck_rows, spark_rows

# (query, reference SQL, whether the row order is fully defined)
CASES = [
    (catalog.compare_export_snapshots, snapshots.COMPARE_EXPORT_SNAPSHOTS_SQL, False),
    (catalog.weekly_command_report, periods.WEEKLY_COMMAND_REPORT_SQL, False),
    (catalog.category_level_shifts, periods.CATEGORY_LEVEL_SHIFTS_SQL, False),
    (catalog.seasonally_adjusted_counts, periods.SEASONALLY_ADJUSTED_COUNTS_SQL, False),
    (catalog.case_backlog_by_month, updates.CASE_BACKLOG_BY_MONTH_SQL, False),
    (catalog.space_time_hotspots, places.SPACE_TIME_HOTSPOTS_SQL, False),
    (catalog.category_transition_matrix, updates.CATEGORY_TRANSITION_MATRIX_SQL, False),
    (catalog.repeat_addresses_by_year, trends.REPEAT_ADDRESSES_BY_YEAR_SQL, False),
    (catalog.normalize_incidents, typing.NORMALIZE_INCIDENTS_SQL, False),
    (catalog.dedupe_incident_rows, typing.DEDUPE_INCIDENT_ROWS_SQL, False),
    (catalog.validate_incidents, validation.VALIDATE_INCIDENTS_SQL, False),
    (catalog.category_counts, reports.CATEGORY_COUNTS_SQL, True),
    (catalog.district_counts, reports.DISTRICT_COUNTS_SQL, True),
    (catalog.weekday_box_by_year_day, reports.WEEKDAY_BOX_BY_YEAR_DAY_SQL, True),
    (catalog.weekday_box_by_date, reports.WEEKDAY_BOX_BY_DATE_SQL, False),
    (catalog.monthly_counts_text, reports.MONTHLY_COUNTS_TEXT_SQL, True),
    (catalog.monthly_category_counts, reports.MONTHLY_CATEGORY_COUNTS_SQL, True),
    (catalog.monthly_counts, reports.MONTHLY_COUNTS_SQL, True),
    (catalog.months_by_volume, reports.MONTHS_BY_VOLUME_SQL, True),
    (catalog.hourly_counts, reports.HOURLY_COUNTS_SQL, True),
    (catalog.holiday_hourly_counts, reports.HOLIDAY_HOURLY_COUNTS_SQL, True),
    (catalog.holidays_hourly_counts, reports.HOLIDAYS_HOURLY_COUNTS_SQL, True),
    (catalog.dates_hourly_counts, reports.DATES_HOURLY_COUNTS_SQL, True),
    (catalog.hours_by_volume, reports.HOURS_BY_VOLUME_SQL, True),
    (catalog.top_districts, reports.TOP_DISTRICTS_SQL, True),
    (catalog.top_districts_category_hour, reports.TOP_DISTRICTS_CATEGORY_HOUR_SQL, True),
    (catalog.restrict_to_top_k, reports.RESTRICT_TO_TOP_K_SQL, False),
    (catalog.series_category, reports.SERIES_CATEGORY_SQL, True),
    (catalog.series_district, reports.SERIES_DISTRICT_SQL, True),
    (catalog.series_month, reports.SERIES_MONTH_SQL, True),
    (catalog.series_hour, reports.SERIES_HOUR_SQL, True),
    (catalog.preview_rows, basics.PREVIEW_ROWS_SQL, False),
    (catalog.capped_result_delivery, reports.CATEGORY_COUNTS_SQL, True),
    (catalog.text_slices, basics.TEXT_SLICES_SQL, False),
    (catalog.month_year_labels, basics.MONTH_YEAR_LABELS_SQL, False),
    (catalog.sql_over_incidents, basics.SQL_OVER_INCIDENTS_SQL, True),
    (catalog.distinct_incidents_by_category, quality.DISTINCT_INCIDENTS_BY_CATEGORY_SQL, False),
    (catalog.multi_offense_incidents, quality.MULTI_OFFENSE_INCIDENTS_SQL, False),
    (catalog.category_pairs_in_incident, quality.CATEGORY_PAIRS_IN_INCIDENT_SQL, False),
    (catalog.canonical_categories, quality.CANONICAL_CATEGORIES_SQL, False),
    (catalog.offense_code_mismatch, quality.OFFENSE_CODE_MISMATCH_SQL, False),
    (catalog.offense_code_counts, quality.OFFENSE_CODE_COUNTS_SQL, False),
    (catalog.incidents_by_severity, quality.INCIDENTS_BY_SEVERITY_SQL, False),
    (catalog.weekday_mismatch, quality.WEEKDAY_MISMATCH_SQL, False),
    (catalog.category_share_by_district, quality.CATEGORY_SHARE_BY_DISTRICT_SQL, False),
    (catalog.resolution_mix_by_category, quality.RESOLUTION_MIX_BY_CATEGORY_SQL, False),
    (catalog.weekday_counts, quality.WEEKDAY_COUNTS_SQL, True),
    (catalog.data_quality_summary, quality.DATA_QUALITY_SUMMARY_SQL, False),
    (catalog.resolution_rate_by_category, quality.RESOLUTION_RATE_BY_CATEGORY_SQL, False),
    (catalog.arrest_rate_district_year, quality.ARREST_RATE_DISTRICT_YEAR_SQL, False),
    (catalog.top_address_hotspots, quality.TOP_ADDRESS_HOTSPOTS_SQL, True),
    (catalog.density_grid_counts, quality.DENSITY_GRID_COUNTS_SQL, False),
    (catalog.incidents_per_capita, places.INCIDENTS_PER_CAPITA_SQL, False),
    (catalog.assign_district_by_location, places.ASSIGN_DISTRICT_BY_LOCATION_SQL, False),
    (catalog.coordinate_outliers, places.COORDINATE_OUTLIERS_SQL, False),
    (catalog.district_mismatch_counts, places.DISTRICT_MISMATCH_COUNTS_SQL, False),
    (catalog.stream_window_counts, feeds.WINDOW_COUNTS_SQL, False),
    (catalog.stream_late_updates, feeds.LATE_UPDATES_SQL, False),
    (catalog.stream_dedupe_updates, feeds.UPDATE_DEDUPE_SQL, False),
    (catalog.stream_running_category_totals, feeds.RUNNING_CATEGORY_TOTALS_SQL, False),
    (catalog.yearly_category_trend, trends.YEARLY_CATEGORY_TREND_SQL, False),
    (catalog.monthly_yoy_change, trends.MONTHLY_YOY_CHANGE_SQL, False),
    (catalog.cumulative_monthly_counts, trends.CUMULATIVE_MONTHLY_COUNTS_SQL, False),
    (catalog.daily_counts_filled, trends.DAILY_COUNTS_FILLED_SQL, False),
    (catalog.rolling_district_daily, trends.ROLLING_DISTRICT_DAILY_SQL, False),
    (catalog.anomaly_days, trends.ANOMALY_DAYS_SQL, False),
    (catalog.day_hour_matrix, trends.DAY_HOUR_MATRIX_SQL, False),
    (catalog.category_hour_pivot, trends.CATEGORY_HOUR_PIVOT_SQL, False),
    (catalog.top_categories_per_district, trends.TOP_CATEGORIES_PER_DISTRICT_SQL, False),
    (catalog.district_year_rank, trends.DISTRICT_YEAR_RANK_SQL, False),
    (catalog.district_peak_hour, trends.DISTRICT_PEAK_HOUR_SQL, False),
    (catalog.holiday_vs_ordinary_hours, trends.HOLIDAY_VS_ORDINARY_HOURS_SQL, False),
    (catalog.rollup_district_category, trends.ROLLUP_DISTRICT_CATEGORY_SQL, False),
    (catalog.cube_year_district_category, trends.CUBE_YEAR_DISTRICT_CATEGORY_SQL, False),
    (catalog.near_repeat_pairs, events.NEAR_REPEAT_PAIRS_SQL, False),
    (catalog.address_incident_sessions, events.ADDRESS_INCIDENT_SESSIONS_SQL, False),
    (catalog.merge_incident_updates, updates.MERGE_INCIDENT_UPDATES_SQL, False),
    (catalog.stream_incident_updates_upsert, updates.MERGE_INCIDENT_UPDATES_SQL, False),
    (catalog.resolution_history, updates.RESOLUTION_HISTORY_SQL, False),
    (catalog.open_cases_by_district, updates.OPEN_CASES_BY_DISTRICT_SQL, False),
    (catalog.reclassification_counts, updates.RECLASSIFICATION_COUNTS_SQL, False),
    (catalog.update_to_resolution_hours, updates.UPDATE_TO_RESOLUTION_HOURS_SQL, False),
    (catalog.late_update_rate_by_source, updates.LATE_UPDATE_RATE_BY_SOURCE_SQL, False),
    (catalog.district_response_hours, updates.DISTRICT_RESPONSE_HOURS_SQL, False),
    (catalog.register_view, blocks.REGISTER_VIEW_SQL, False),
    (catalog.select_columns, blocks.SELECT_COLUMNS_SQL, False),
    (catalog.derive_column, blocks.DERIVE_COLUMN_SQL, False),
    (catalog.project_alias, blocks.PROJECT_ALIAS_SQL, False),
    (catalog.cte, blocks.CTE_SQL, False),
    (catalog.filter_equals, blocks.FILTER_EQUALS_SQL, False),
    (catalog.filter_bbox, blocks.FILTER_BBOX_SQL, False),
    (catalog.filter_threshold, blocks.FILTER_THRESHOLD_SQL, False),
    (catalog.filter_in, blocks.FILTER_IN_SQL, False),
    (catalog.filter_like, blocks.FILTER_LIKE_SQL, False),
    (catalog.filter_boolean, blocks.FILTER_BOOLEAN_SQL, False),
    (catalog.having, blocks.HAVING_SQL, False),
    (catalog.count_by, blocks.COUNT_BY_SQL, False),
    (catalog.count_by_keys, blocks.COUNT_BY_KEYS_SQL, False),
    (catalog.group_by_ordinal, blocks.GROUP_BY_ORDINAL_SQL, False),
    (catalog.group_by_alias, blocks.GROUP_BY_ALIAS_SQL, False),
    (catalog.sort_count_desc, blocks.SORT_COUNT_DESC_SQL, True),
    (catalog.sort_count_asc, blocks.SORT_COUNT_ASC_SQL, True),
    (catalog.sort_keys, blocks.SORT_KEYS_SQL, True),
    (catalog.sort_mixed, blocks.SORT_MIXED_SQL, True),
    (catalog.sort_ordinal, blocks.SORT_ORDINAL_SQL, True),
    (catalog.top_k, blocks.TOP_K_SQL, True),
    (catalog.substring_fixed, blocks.SUBSTRING_FIXED_SQL, False),
    (catalog.substring_tail, blocks.SUBSTRING_TAIL_SQL, False),
    (catalog.parse_date, blocks.PARSE_DATE_SQL, False),
    (catalog.extract_month, blocks.EXTRACT_MONTH_SQL, False),
    (catalog.extract_year, blocks.EXTRACT_YEAR_SQL, False),
    (catalog.parse_time, blocks.PARSE_TIME_SQL, False),
    (catalog.extract_hour, blocks.EXTRACT_HOUR_SQL, False),
    (catalog.coerce_numeric, blocks.COERCE_NUMERIC_SQL, False),
    (catalog.month_label, blocks.MONTH_LABEL_SQL, False),
    (catalog.year_from_text, blocks.YEAR_FROM_TEXT_SQL, False),
    (catalog.hour_label, blocks.HOUR_LABEL_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, query, sql, ordered):
    got = spark_rows(query(spark, tables_dir))
    want = duck_rows(duck_for(tables_dir), sql)
    assert_same_rows(got, want, ordered=False)
    if ordered:
        assert_same_rows(got, want, ordered=True)
