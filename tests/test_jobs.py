"""Batch jobs: CSV ingest round trip, incremental loads with repeats and repair, the report run."""

import os
import tempfile

from blotter.plans import jobs, validation
from blotter.functions.parsing import strict_hour
from blotter.plans.typing import normalize_incidents, read_typed_table, write_typed_table
from blotter.schema import RAW_SCHEMA
from blotter.sources import tables
from tests.helpers import assert_same_rows, spark_rows

# Invented rows with awkward text: commas, doubled quotes, a line break, outer spaces,
# non-ASCII letters, an empty string and nulls.
AWKWARD = [
    ("000000001", " LARCENY/THEFT ", 'said "stop", then\nleft', "Sunday", "12/25/2016", "00:05", "SOUTHERN",
     "NONE", "800 Block of WHARFSIDE ST", "-122.4250", "37.7600", "(37.76, -122.425)", "100000000001"),
    ("000000002", "Assault", "café, naïve façade", None, "3/4/2016", "7:05", " MISSION", "", "A / B",
     "n/a", None, None, "200000000002"),
    ("000000003", None, None, None, None, None, None, None, None, None, None, None, "300000000003"),
]


def _scratch():
    return tempfile.mkdtemp(prefix="blotter-jobs-")


def _deliver(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".csv"):
                dst = os.path.join(target, os.path.basename(p) + ".csv")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, name), dst)


def test_report_run_writes_every_table(spark, sf0001):
    raw = tables.incident_reports(spark, sf0001)
    out = _scratch() + "/report"
    summary = {r.table: r.n_rows for r in jobs.incident_report_run(spark, raw, out).collect()}
    assert summary["incidents"] == raw.count()
    assert set(jobs.TYPED_ANALYSES) | set(jobs.RAW_ANALYSES) <= set(summary)
    assert summary["top_districts"] == 3
    # The typed table is stored in year/month folders.
    assert any(name.startswith("incident_year=") for name in os.listdir(f"{out}/incidents"))


def test_typed_table_without_rows_and_with_few_files(spark, sf001):
    root = tempfile.mkdtemp(prefix="blotter-typed-")
    raw = tables.incident_reports(spark, sf001)
    write_typed_table(normalize_incidents(raw.limit(0)), f"{root}/none")
    assert read_typed_table(spark, f"{root}/none").count() == 0
    write_typed_table(normalize_incidents(raw).repartition(8), f"{root}/all")
    files = [f for _, _, names in os.walk(f"{root}/all") for f in names if f.endswith(".parquet")]
    assert read_typed_table(spark, f"{root}/all").count() == raw.count()
    assert len(files) < 250  # 185 months


def test_time_followed_by_a_line_feed_is_not_a_time(spark):
    df = spark.createDataFrame([("07:05",), ("07:05\n",)], "Time string")
    assert [r.h for r in df.select(strict_hour("Time").alias("h")).collect()] == [7, None]


def test_checked_rows_are_stored_typed_or_with_their_reasons(spark):
    good = ("000000001", "ASSAULT", "x", "Sunday", "12/25/2016", "00:05", "PARK", "NONE", "A / B", "-122.4", "37.7", None, "100012345")
    bad = ("000000002", " ", "café", "Monday", "3/4/2016", "7:05", "park", None, None, "n/a", None, None, "200012345")
    codes = spark.createDataFrame([(12345, "ASSAULT")], "offense_code int, category string")
    districts = spark.createDataFrame([("PARK",)], "district string")
    path = _scratch() + "/checked"
    for _ in range(2):  # a rerun replaces the table
        validation.write_checked(validation.validate_incidents(spark.createDataFrame([good, good, bad], RAW_SCHEMA), codes, districts), path)
    assert_same_rows(spark_rows(validation.clean_rows(spark, path)), spark_rows(normalize_incidents(spark.createDataFrame([good], RAW_SCHEMA))))
    assert [tuple(r) for r in validation.quarantined_rows(spark, path).collect()] == [(200012345, *bad, ["bad_coordinates", "bad_date", "bad_time", "missing_category"])]
    assert os.path.isdir(f"{path}/valid=true/incident_year=2016/incident_month=12")
