"""Typing and text slicing on small hand-made rows, including malformed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import basics, reports
from blotter.plans.typing import distinct_rows, normalize_incidents
from blotter.schema import RAW_COLUMNS, RAW_SCHEMA

# Invented export rows for the tests: one clean row, a quoted description, a point on
# the box edge, unpadded and impossible dates and times, empty fields, a wrong weekday.
DIRTY = [
    ("001", "LARCENY/THEFT", "plain", "Sunday", "12/25/2016", "00:05", "SOUTHERN", "NONE", "1 Block",
     "-122.4250", "37.7600", "(37.7600, -122.4250)", "100000000001"),
    ("001", "CATEGORY_B", 'said "stop", left', "Sunday", "12/25/2016", "23:59", "SOUTHERN", "NONE", "1 Block",
     "-122.4250", "37.7600", None, "100000000002"),
    ("002", "CATEGORY_B", "on the edge", "Sunday", "01/01/2017", "12:00", "MISSION", "NONE", "2 Block",
     "-122.4213", "37.7600", None, "200000000003"),
    ("003", "CATEGORY_B", "far east", "Sunday", "12/31/2017", "12:00", "MISSION", "NONE", "3 Block",
     "-122.3900", "37.7800", None, "300000000004"),
    ("004", "CATEGORY_C", "unpadded", "Friday", "3/4/2016", "7:05", "NORTHERN", "NONE", "4 Block",
     "n/a", "37.7600", None, "400000000005"),
    ("005", "CATEGORY_C", "impossible", "Monday", "02/30/2016", "24:00", "DISTRICT_0", "NONE", "5 Block",
     "-122.4250", "37.7600", None, "500000000006"),
    ("006", None, "empty fields", None, None, None, None, "NONE", "6 Block", None, None, None, "600000000007"),
    ("007", "CATEGORY_C", "wrong weekday", "Sunday", "12/15/2017", "09:30", "DISTRICT_1", "NONE", "7 Block",
     "-122.4250", "37.7600", None, "700000000008"),
    ("008", "CATEGORY_C", "iso date", "Friday", "2016-03-04", "09:30", "DISTRICT_1", "NONE", "8 Block",
     "+122.5", ".5", None, "800000000009"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(DIRTY, RAW_SCHEMA)


@pytest.fixture(scope="module")
def typed(raw):
    return normalize_incidents(raw).cache()


def by_id(df, col="incident_id"):
    return {r[col]: r for r in df.collect()}


def test_every_row_kept_and_bad_values_null(typed):
    rows = {r.description: r for r in typed.collect()}
    rows.update({"001": rows["plain"], "004": rows["unpadded"], "005": rows["impossible"],
                 "006": rows["empty fields"], "007": rows["wrong weekday"], "008": rows["iso date"]})
    assert len(typed.collect()) == len(DIRTY)
    for bad in ("004", "005", "006"):
        assert rows[bad].incident_date is None or bad == "006"
        assert rows[bad].incident_hour is None
    assert rows["008"].incident_date is None
    assert rows["001"].incident_date == dt.date(2016, 12, 25)
    assert rows["001"].incident_hour == 0 and rows["007"].incident_hour == 9
    assert rows["004"].lon is None and rows["006"].lon is None
    assert rows["008"].lon == 122.5 and rows["008"].lat == 0.5
    assert rows["001"].incident_year == 2016 and rows["001"].incident_month == 12
    assert rows["001"].pd_id == 100000000001


def test_text_copied_unchanged(typed):
    rows = by_id(typed)
    assert rows["002"].description == "on the edge"
    assert typed.where(F.col("description") == 'said "stop", left').count() == 1


def test_text_slices_keep_text_behaviour(spark, raw):
    rows = {r.pd_id: r for r in basics.text_slices(raw).collect()}
    assert rows[400000000005].hour_text == "7:"
    assert rows[400000000005].hour_label == "7"
    assert rows[500000000006].hour_text == "24"
    assert rows[600000000007].hour_text is None and rows[600000000007].hour_label is None
    assert rows[100000000001].month_day_text == "12/25"
    assert rows[100000000001].year_text == "2016"


def test_month_year_labels(raw):
    rows = {r.pd_id: r for r in basics.month_year_labels(raw).collect()}
    assert rows[400000000005].month_label == "3/2016"
    assert rows[500000000006].month_label == "02/2016" and rows[500000000006].year_value == 2016
    assert rows[800000000009].month_label is None and rows[800000000009].year_value is None
    assert rows[600000000007].month_label is None


def test_category_counts_order_and_null_group(typed):
    out = [(r.category, r.n) for r in reports.category_counts(typed).collect()]
    assert out == [("CATEGORY_C", 4), ("CATEGORY_B", 3), ("LARCENY/THEFT", 1), (None, 1)]


def test_box_edges_excluded(typed):
    out = [(r.incident_date, r.n) for r in reports.weekday_box_by_date(typed).collect()]
    # 002 sits exactly on the east edge and is out; 007 is a Friday stored as Sunday and is in.
    assert out == [(dt.date(2016, 12, 25), 2), (dt.date(2017, 12, 15), 1)]
    assert reports.weekday_box_by_year_day(typed).collect()[0].n == 1
    assert reports.weekday_box_by_year_day(typed, box=reports.BOX_SQL_CORRECTED).count() == 0


def test_box_rejects_inverted_bounds():
    with pytest.raises(ValueError):
        reports.Box(west=-122.4, east=-122.5, south=37.7, north=37.8)


def test_hourly_null_group_first(typed):
    out = [(r.incident_hour, r.n) for r in reports.hourly_counts(typed).collect()]
    assert out[0] == (None, 3)
    assert sum(n for _, n in out) == len(DIRTY)


def test_top_districts_ties_and_null_district(spark, typed):
    out = [(r.district, r.n) for r in reports.top_districts(typed, 3).collect()]
    assert out == [("DISTRICT_1", 2), ("MISSION", 2), ("SOUTHERN", 2)]
    assert reports.top_districts(typed, 50).count() == 6
    kept = reports.incidents_in_top_districts(typed, 3)
    assert kept.columns == typed.columns and kept.count() == 6


def test_null_district_ranks_but_matches_nothing(spark):
    rows = [("1", None, "x")] * 3 + [("2", "A", "y")]
    df = spark.createDataFrame(rows, "incident_id string, district string, category string")
    from blotter.operators.counting import restrict_to_top_k
    assert restrict_to_top_k(df, "district", 1).count() == 0
    assert restrict_to_top_k(df, "district", 2).count() == 1


def test_raw_columns_are_the_export_header():
    assert RAW_COLUMNS[0] == "IncidntNum" and RAW_COLUMNS[-1] == "PdId" and len(RAW_COLUMNS) == 13


def test_ansi_off_gives_same_typing(spark, raw):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(normalize_incidents(raw).collect(), key=lambda r: r.pd_id)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = sorted(normalize_incidents(raw).collect(), key=lambda r: r.pd_id)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert off == on


def test_empty_table(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    typed = normalize_incidents(empty)
    assert reports.category_counts(typed).count() == 0
    assert reports.top_districts_category_hour(typed).count() == 0
    assert reports.series_month(empty).count() == 0


def test_clean_label_folds_case_and_outer_white_space(spark):
    from blotter.functions.parsing import clean_label
    df = spark.createDataFrame([(" \t larceny/Theft \x0b\n",), ("A B",), (None,), ("  ",)], "c string")
    assert [r.x for r in df.select(clean_label("c").alias("x")).collect()] == ["LARCENY/THEFT", "A B", None, ""]


def test_copies_are_dropped_after_rows_are_dealt_by_id(raw):
    """A task that reads a large file must not hold its distinct rows."""
    plan = distinct_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("hashpartitioning(PdId")
