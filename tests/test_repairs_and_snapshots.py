"""Repairs and snapshot comparison on small made-up rows with results worked out by hand."""

import datetime as dt

from blotter.plans.repairs import repair_incidents
from blotter.plans.snapshots import compare_exports, with_current_values
from blotter.schema import DISTRICTS_SCHEMA
from tests.test_periods import raw


def test_every_missing_value_is_repaired_from_the_next_best_source(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    districts = spark.createDataFrame([(1, "PARK", "s", 1, 1.0, ring)], DISTRICTS_SCHEMA)
    codes = spark.createDataFrame([(11, "ARSON")], "offense_code int, category string")
    whole = {"IncidntNum": "1", "Date": "02/03/2016", "Time": "07:05", "Category": "Theft ", "PdDistrict": "bay", "Address": "A", "X": "0.5", "Y": "0.5"}
    rows = [
        {**whole, "PdId": "100011"}, {**whole, "PdId": "100011"}, {**whole, "PdId": "200011", "X": "0.4"}, {**whole, "PdId": "300011", "X": "0.4", "Y": "0.9"},
        {**whole, "PdId": "400011", "Date": "2/3/2016", "Time": "7:05", "Category": " ", "PdDistrict": None, "X": "-120.5", "Y": "90.0"},
        {**whole, "PdId": "500012", "Date": "2016-02-30", "Time": "24:00", "Category": None, "PdDistrict": "", "Address": "B", "X": None},
        {**whole, "PdId": "600012", "Date": "2016-02-29", "Address": None, "Y": "n/a"}]
    day = dt.date(2016, 2, 3)
    found = repair_incidents(raw(spark, rows), codes, districts).collect()
    got = {r.pd_id // 100_000: tuple(r)[1:] for r in found}
    assert len(found) == 6
    assert got == {
        1: (day, 7, "THEFT", "BAY", 0.5, 0.5, []), 2: (day, 7, "THEFT", "BAY", 0.4, 0.5, []), 3: (day, 7, "THEFT", "BAY", 0.4, 0.9, []),
        # All three points of the address occur once, since repeated rows count once; the smallest wins.
        4: (day, 7, "ARSON", "PARK", 0.4, 0.5, ["category", "district", "incident_date", "incident_hour", "point"]),
        5: (None, None, None, None, None, None, []),
        6: (dt.date(2016, 2, 29), 7, "THEFT", "BAY", None, None, ["incident_date"])}


def test_snapshots_differ_by_added_removed_and_changed_rows(spark):
    old = raw(spark, [{"PdId": "1", "Address": "A"}, {"PdId": "1", "Address": "A"}, {"PdId": "2", "Address": "", "Time": "x"}, {"PdId": "3"}, {"PdId": "4", "Category": "a", "X": "1", "IncidntNum": "9"}])
    new = raw(spark, [{"PdId": "1", "Address": "A", "IncidntNum": "0"}, {"PdId": "2", "Time": "x", "IncidntNum": "2"}, {"PdId": "4", "Category": "A", "IncidntNum": "9"}, {"PdId": "5"}])
    old = old.replace({"1": "0"}, subset=["IncidntNum"])
    want = [(3, "removed", []), (4, "changed", ["Category", "X"]), (5, "added", [])]
    assert sorted(map(tuple, compare_exports(old, new).collect())) == want
    assert sorted((r.pd_id, r.change) for r in compare_exports(new, old).collect()) == [(3, "added"), (4, "changed"), (5, "removed")]
    assert compare_exports(old, old.select(*reversed(old.columns))).count() == 0


def test_repairs_drop_copies_after_rows_are_dealt_by_id(spark):
    districts = spark.createDataFrame([], DISTRICTS_SCHEMA)
    rows = repair_incidents(raw(spark, [{"PdId": "100011"}]), spark.createDataFrame([], "offense_code int, category string"), districts)
    assert "hashpartitioning(PdId" in rows._jdf.queryExecution().executedPlan().toString()


def test_comparing_an_export_with_its_updated_state_shuffles_it_once(spark):
    export = raw(spark, [{"PdId": "1", "Category": "A"}, {"PdId": "1", "Category": "A"}, {"PdId": "2", "Address": "x"}, {"PdId": "3"}])
    merged = spark.createDataFrame([(1, "B", None), (2, None, None), (4, "C", "NONE")], "pd_id bigint, category string, resolution string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = compare_exports(export, with_current_values(export, merged))
        assert sorted(map(tuple, found.collect())) == [(1, "changed", ["Category"]), (3, "removed", []), (4, "added", [])]
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One shuffle of the export and one of the merged values.
    assert sum("- Exchange hashpartitioning" in line for line in plan.splitlines()) == 2
