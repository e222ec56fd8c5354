"""Patrol shares, rising addresses and SQL scripts, on small made-up rows with results worked out by hand."""

import tempfile

from blotter.plans import trends
from blotter.plans.scripts import run_script, split_statements


def test_patrols_by_largest_remainders(spark):
    districts = spark.createDataFrame([("A",), ("B",)], "district string")
    typed = spark.createDataFrame([(" a ", 1)] * 3 + [("B", 1)] * 2 + [("B", 2)] * 2 + [("C", 1), ("A", None)], "district string, incident_hour int")
    rows = {(r.district, r.incident_hour): (r.n, r.patrols) for r in trends.patrol_allocation(typed, districts, total=10).collect()}
    assert len(rows) == 48 and sum(p for _, p in rows.values()) == 10
    # 10 * 3/7 = 4.29, 10 * 2/7 = 2.86 twice: the two patrols left go to the larger remainders.
    assert (rows["A", 1], rows["B", 1], rows["B", 2], rows["A", 0]) == ((3, 4), (2, 3), (2, 3), (0, 0))
    assert {r.patrols for r in trends.patrol_allocation(typed.limit(0), districts).collect()} == {0}


def test_every_unbroken_run_of_rises_is_one_row(spark):
    counts = {"X": [1, 2, 3, 4, 4, 5, 6, 7], "Y": [3, 2, 1, 2, 3, 3, 0, 1], "Z": [0, 0, 0, 0, 1, 2, 3, 0], None: [9] * 8}
    rows = [(address, 2000 + y) for address, by_year in counts.items() for y, n in enumerate(by_year) for _ in range(n)]
    typed = spark.createDataFrame([*rows, ("X", None)], "address string, incident_year int")
    got = sorted(map(tuple, trends.repeat_addresses_by_year(typed).collect()))
    assert got == [("X", 2000, 2003, [1, 2, 3, 4]), ("X", 2004, 2007, [4, 5, 6, 7]), ("Z", 2003, 2006, [0, 1, 2, 3])]
    assert trends.repeat_addresses_by_year(typed.limit(0)).count() == 0


def test_script_keeps_results_and_goes_on_after_an_error(spark):
    script = "-- a ; comment\nSELECT ';' AS x, 1 AS y;; /* ; */ ;\nSELECT nothing;CREATE OR REPLACE TEMP VIEW v AS SELECT * FROM incident_reports; SELECT * FROM v"
    assert len(split_statements(script)) == 4
    folder = tempfile.mkdtemp(prefix="blotter-script-")
    raw = spark.createDataFrame([("a",), ("b",)], "Category string")
    rows = run_script(spark, raw, script, folder).collect()
    assert [(r.succeeded, r.n_rows, r.result_columns) for r in rows] == [(True, 1, ["x", "y"]), (False, None, None), (True, 0, []), (True, 2, ["Category"])]
    assert rows[1].error and spark.read.parquet(f"{folder}/statement_4").count() == 2


def test_script_survives_java_errors_and_stores_repeated_names(spark):
    folder = tempfile.mkdtemp(prefix="blotter-script-")
    script = "SELECT java_method('java.lang.Integer', 'parseInt', 'x'); SELECT 1 AS a, 2 AS A, 3 AS a_2, NULL AS b; SELECT raise_error('made up'); SELECT 4 AS c"
    rows = run_script(spark, spark.createDataFrame([("a",)], "Category string"), script, folder).collect()
    assert [(r.succeeded, r.result_columns) for r in rows] == [(False, None), (True, ["a", "A", "a_2", "b"]), (False, None), (True, ["c"])]
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/statement_2").collect()] == [(1, 2, 3, None)]
