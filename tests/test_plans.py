"""Physical plans: pruning, pushdown, top-k, broadcast semi-join, no Python in built-in analyses."""

import contextlib
import io

import pytest

from blotter import catalog


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Tables cached by other tests would replace the Parquet scans in these plans.
    spark.catalog.clearCache()


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_category_counts_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = plan_of(catalog.category_counts(spark, sf001))
    assert "ReadSchema: struct<Category:string>" in plan
    assert "partial_count" in plan


def test_weekday_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(catalog.weekday_box_by_date(spark, sf001))
    assert "EqualTo(DayOfWeek,Sunday)" in plan


@pytest.mark.parametrize("query", ["hours_by_volume", "series_hour", "dates_hourly_counts"])
def test_date_filter_reaches_the_scan(spark, sf001, query):
    plan = plan_of(getattr(catalog, query)(spark, sf001))
    assert "EqualTo(Date,12/15/2017)" in plan or "In(Date, [12/15/2015,12/15/2016,12/15/2017])" in plan


def test_top_districts_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(catalog.top_districts(spark, sf001))


def test_drill_down_uses_broadcast_semi_join(spark, sf001):
    plan = plan_of(catalog.top_districts_category_hour(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("name", [
    "category_counts", "weekday_box_by_year_day", "months_by_volume", "hourly_counts",
    "top_districts_category_hour", "series_month", "text_slices", "month_year_labels",
    "near_repeat_pairs", "address_incident_sessions", "assign_district_by_location", "validate_incidents",
])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_function_runs_arrow_batched(spark, sf001):
    assert "ArrowEvalPython" in plan_of(catalog.python_function_column(spark, sf001))


def test_near_repeat_windows_share_one_shuffle(spark, sf001):
    plan = plan_of(catalog.near_repeat_pairs(spark, sf001))
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") <= 4
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_spatial_lookup_is_an_equi_join(spark, sf001):
    plan = plan_of(catalog.assign_district_by_location(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
