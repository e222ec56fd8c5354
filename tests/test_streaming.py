"""Streaming jobs: same final result for any micro-batch split and across restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import reports, updates
from blotter.plans.typing import normalize_incidents
from blotter.schema import UPDATES_SCHEMA
from blotter.sources import tables
from blotter.streaming import feeds, upserts
from tests.helpers import assert_same_rows, spark_rows

ONE_FILE_PER_BATCH = feeds.Trigger(max_files_per_trigger=1)


def _scratch():
    return tempfile.mkdtemp(prefix="blotter-stream-")


def _split(df, folder, parts):
    """Write ``df`` (in row order) as ``parts`` Parquet files of consecutive rows, numbered in order."""
    numbered = df.withColumn("__i", F.monotonically_increasing_id())
    rows = numbered.orderBy("__i").collect()
    size = -(-len(rows) // parts)
    schema = df.schema
    spark = df.sparkSession
    paths = []
    for p in range(parts):
        chunk = [tuple(r[c] for c in df.columns) for r in rows[p * size:(p + 1) * size]]
        path = os.path.join(folder, f"part{p:03d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, os.path.basename(p) + ".parquet"))


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return tables.incident_updates(spark, sf001).cache()


@pytest.fixture(scope="module")
def feed_parts(spark, feed):
    folder = _scratch()
    return _split(feed, folder, 6)


def _restarting_run(start, parts, watched):
    """Deliver parts two at a time, restarting the job after each delivery."""
    for i in range(0, len(parts), 2):
        _deliver(parts[i:i + 2], watched)
        start().awaitTermination()


def test_dedupe_across_restarts(spark, feed, feed_parts):
    root = _scratch()
    watched, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    _restarting_run(lambda: feeds.start_update_dedupe(spark, watched, out, ck, ONE_FILE_PER_BATCH),
                    feed_parts, watched)
    got = spark.read.parquet(out)
    assert got.count() == feed.select("update_id").distinct().count()
    assert_same_rows(spark_rows(got.select(*feed.columns)), spark_rows(feed.dropDuplicates(["update_id"])))


def test_windows_and_late_updates_across_restarts(spark, feed, feed_parts):
    root = _scratch()
    watched = f"{root}/in"
    _restarting_run(lambda: feeds.start_update_windows(spark, watched, f"{root}/counts", f"{root}/late",
                                                       f"{root}/ck", ONE_FILE_PER_BATCH), feed_parts, watched)
    once = feed.dropDuplicates(["update_id"])
    want_counts = feeds.window_counts(once)
    assert_same_rows(spark_rows(feeds.read_window_counts(spark, f"{root}/counts")), spark_rows(want_counts))
    assert_same_rows(spark_rows(feeds.read_late_updates(spark, f"{root}/late")), spark_rows(feeds.late_rows(once)))


def test_no_update_is_lost_in_a_feed_without_order(spark, sf0001):
    root = _scratch()
    shuffled = tables.incident_updates(spark, sf0001).orderBy(F.xxhash64("update_id", "note"))
    parts, watched = _split(shuffled, f"{root}/parts", 4), f"{root}/in"
    _restarting_run(lambda: feeds.start_update_windows(spark, watched, f"{root}/counts", f"{root}/late",
                                                       f"{root}/ck", ONE_FILE_PER_BATCH), parts, watched)
    on_time = feeds.read_window_counts(spark, f"{root}/counts").agg(F.sum("n")).first()[0]
    late = feeds.read_late_updates(spark, f"{root}/late").count()
    assert late > 0 and on_time + late == shuffled.select("update_id").distinct().count()


def test_upserts_across_restarts_equal_batch_merge(spark, sf001, feed, feed_parts):
    root = _scratch()
    raw = tables.incident_reports(spark, sf001)
    _restarting_run(lambda: upserts.start_update_upserts(spark, f"{root}/in", updates.report_base(raw), f"{root}/table", f"{root}/ck", ONE_FILE_PER_BATCH, 1000),
                    feed_parts, f"{root}/in")
    assert_same_rows(spark_rows(upserts.read_published_table(spark, f"{root}/table")), spark_rows(updates.merge_incident_updates(raw, feed)))


def change(update_id, incident, version, op="UPSERT", resolution=None, category=None):
    """An invented change of the one offense of an incident."""
    t = dt.datetime(2020, 1, 1)
    return (update_id, incident * 100_000, version, op, resolution, category, t, t, "cad", None)


def test_a_batch_rewrites_only_the_blocks_it_touches_and_survives_a_stop(spark):
    root = _scratch()
    base = spark.createDataFrame([(i * 100_000, "A", "NONE") for i in range(40)], "pd_id bigint, category string, resolution string")
    batches = [[change(1, 3, 3, "DELETE"), change(2, 4, 2, category="NEW")], [change(3, 3, 2, resolution="X"), change(4, 4, 1, resolution="Y", category="OLD")],
               [change(5, 35, 1, resolution="Z"), change(5, 35, 1, resolution="Z")], [change(6, 90, 1, category="ADDED")]]

    def run(rows):
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        upserts.start_update_upserts(spark, f"{root}/in", base, f"{root}/table", f"{root}/ck", ONE_FILE_PER_BATCH, 10).awaitTermination()

    for rows in batches[:2]:
        run(rows)
    # What a job leaves that is killed while it writes its third batch: files without the mark of a finished write.
    os.makedirs(f"{root}/table/batch=2/block=3/")
    with open(f"{root}/table/batch=2/block=3/part-0.parquet", "w") as half:
        half.write("PAR1")
    assert upserts.read_published_table(spark, f"{root}/table").count() == 39
    for rows in batches[2:]:
        run(rows)
    blocks = {b: sorted(x for x in os.listdir(f"{root}/table/batch={b}") if x.startswith("block")) for b in range(4)}
    assert blocks == {0: ["block=0"], 1: ["block=0"], 2: ["block=3"], 3: ["block=9"]}
    got = {r.pd_id // 100_000: tuple(r)[1:] for r in upserts.read_published_table(spark, f"{root}/table").collect()}
    want = {i: ("A", "NONE", 0) for i in range(40) if i != 3} | {4: ("NEW", "Y", 2), 35: ("A", "Z", 1), 90: ("ADDED", None, 1)}
    assert got == want


def test_replaced_blocks_of_one_run_are_removed(spark):
    root = _scratch()
    base = spark.createDataFrame([(100_000, "A", "NONE")], "pd_id bigint, category string, resolution string")
    for i in range(6):
        spark.createDataFrame([change(i, 1, i + 1, resolution=f"R{i}")], UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
    upserts.start_update_upserts(spark, f"{root}/in", base, f"{root}/table", f"{root}/ck", ONE_FILE_PER_BATCH).awaitTermination()
    left = [b for b in range(6) if os.path.exists(f"{root}/table/batch={b}/block=0")]
    assert left == [3, 4, 5] and os.path.exists(f"{root}/table/batch=-1/block=0")
    assert [tuple(r) for r in upserts.read_published_table(spark, f"{root}/table").collect()] == [(100_000, "A", "R5", 6)]


def test_running_totals_equal_category_counts(spark, sf001):
    raw = tables.incident_reports(spark, sf001)
    folder = _scratch()
    parts = _split(raw, folder, 4)
    root = _scratch()
    watched = f"{root}/in"
    _restarting_run(lambda: feeds.start_category_totals(spark, watched, f"{root}/out", f"{root}/ck",
                                                        ONE_FILE_PER_BATCH), parts, watched)
    got = feeds.read_latest_totals(spark, f"{root}/out")
    assert_same_rows(spark_rows(got), spark_rows(reports.category_counts(normalize_incidents(raw))))


def test_update_schema_declared():
    assert [f.name for f in UPDATES_SCHEMA.fields][:3] == ["update_id", "pd_id", "version"]
