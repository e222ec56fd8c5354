"""Crime series, case reminders and the refreshed monthly summary on small made-up rows."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from blotter.plans import monthly_summary, series
from blotter.plans.series import link_crime_series
from blotter.schema import UPDATES_SCHEMA
from blotter.streaming import feeds, reminders
from tests.test_periods import raw

D = dt.date


def offense(number, x, y, day, category="THEFT", incident=None):
    return {"PdId": str(number), "IncidntNum": str(number if incident is None else incident), "X": x, "Y": y, "Date": f"{day:%m/%d/%Y}", "Category": category}


def compared_pair_by_pair(rows):
    """Series by comparing every pair of offenses."""
    points = [(int(r["PdId"]), r["IncidntNum"], r["Category"].strip().upper(), Decimal(r["X"]), Decimal(r["Y"]), dt.datetime.strptime(r["Date"], "%m/%d/%Y")) for r in rows]
    label = {p[0]: p[0] for p in points}
    near = Decimal("0.002")
    links = [(a[0], b[0]) for a in points for b in points
             if a[0] < b[0] and a[2] == b[2] and abs(a[3] - b[3]) <= near and abs(a[4] - b[4]) <= near and abs((a[5] - b[5]).days) <= 7]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    incidents = {}
    for p in points:
        incidents.setdefault(label[p[0]], set()).add(p[1])
    return {(p[0], label[p[0]], len(incidents[label[p[0]]])) for p in points if len(incidents[label[p[0]]]) > 1}


def test_series_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(700):
        x, y = (Decimal(start) + Decimal(rnd.randrange(0, 50)) / 2000 + Decimal(rnd.choice([0, 0, 1, -1])) / 10**12 for start in ("-122.41", "37.75"))
        rows.append(offense(i + 1, str(x), str(y), D(2015, 12, 1) + dt.timedelta(rnd.randrange(60)), rnd.choice(["theft", "THEFT ", "Arson"]), rnd.randrange(600)))
    want = compared_pair_by_pair(rows)
    assert len({series for _, series, _ in want}) > 20
    assert {tuple(r) for r in link_crime_series(raw(spark, rows + rows[:50])).collect()} == want


def test_cells_of_several_blocks_are_linked_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(series, "POINTS_PER_TASK", 2)
    # Cells are two units wide: the point of an odd one lies next to the following cell's, and too far from the one before.
    members = spark.createDataFrame([("A", i, 2 * i + i % 2, 0, 0) for i in range(40)], "category string, cell bigint, x bigint, y bigint, day bigint")
    links = series.linked_cells(members, {"x": 1, "y": 1, "day": 1})
    assert sorted(map(tuple, links.collect())) == [(i, i + 1) for i in range(1, 39, 2)]
    plan = links._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("- Exchange" in line for line in plan.splitlines()) == 1


def test_points_link_up_to_the_limit_and_not_beyond(spark):
    day = D(1969, 12, 30)
    apart = dt.timedelta(7)
    rows = [offense(1, "-122.400000000001", "37.7", day), offense(2, "-122.398000000001", "37.702", day + apart), offense(3, "-122.396000000000", "37.702", day + apart),
            offense(4, "10", "10", day), offense(5, "10", "10", day + apart + dt.timedelta(1)), offense(6, "20", "20", day, incident=6), offense(7, "20", "20", day, incident=6),
            offense(8, "-120.5", "90.0", day), offense(9, "-120.5", "90", day), {**offense(10, "1", "1", day), "Category": None}, {**offense(11, "1", "1", day), "X": "n/a"}]
    assert {tuple(r) for r in link_crime_series(raw(spark, rows)).collect()} == {(1, 1, 2), (2, 1, 2)}
    assert link_crime_series(raw(spark, [])).count() == 0


def change(update_id, case, version, day, resolution=None, op="UPSERT", category=None):
    """An invented change, received on a day counted from the start of 2020."""
    at = dt.datetime(2020, 1, 1) + dt.timedelta(day)
    return (update_id, case, version, op, resolution, category, at, at, "cad", None)


CHANGES = [
    change(1, 100_000, 1, 0), change(2, 100_000, 2, 30), change(3, 100_000, 3, 60.5, "ARREST, BOOKED"),     # a change on the last day of the wait counts
    change(4, 200_000, 2, 0, "NONE"), change(5, 200_000, 1, 40, "ARREST, BOOKED"),                          # an older version that comes later changes nothing
    change(6, 300_000, 1, 0), change(7, 300_000, 2, 50, op="DELETE"), change(8, 300_000, 3, 90, "NONE"),
    change(9, 400_000, 1, 10), change(10, 500_000, 1, 80), change(11, 600_000, 1, 120)]
#: Case and day of the last change before each wait. Case 4 is reported as solved, and case 6 is not due yet.
REMINDED = {(100_000, 30), (200_000, 0), (200_000, 40), (300_000, 0), (300_000, 90), (500_000, 80)}


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_reminders_do_not_depend_on_order_batches_and_restarts(spark, seed):
    root = tempfile.mkdtemp(prefix="blotter-reminders-")
    base = spark.createDataFrame([(100_000, "NONE"), (400_000, "UNFOUNDED"), (500_000, None), (700_000, "NONE")], "pd_id bigint, resolution string")
    rows = CHANGES + CHANGES[:4]
    if seed is not None:
        random.Random(seed).shuffle(rows)
    for part in (rows[:6], rows[6:9], rows[9:]):
        spark.createDataFrame(part, UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        reminders.start_case_reminders(spark, f"{root}/in", base, f"{root}/table", f"{root}/ck", feeds.Trigger(max_files_per_trigger=1), 2).awaitTermination()
    got = [tuple(r) for r in reminders.read_reminders(spark, f"{root}/table").collect()]
    start, wait = dt.datetime(2020, 1, 1), dt.timedelta(hours=720)
    assert sorted(got) == sorted((case, start + dt.timedelta(day), start + dt.timedelta(day) + wait) for case, day in REMINDED)


def test_a_delivery_rewrites_its_months_and_counts_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="blotter-summary-")
    report = lambda case, day, **more: {"PdId": str(case * 100_000), "Date": day, "Category": "Theft ", "PdDistrict": "park", "Resolution": "NONE", **more}
    none = spark.createDataFrame([], UPDATES_SCHEMA)
    changes = lambda *rows: spark.createDataFrame(list(rows), UPDATES_SCHEMA)
    summary = lambda: {tuple(r) for r in monthly_summary.read_monthly_summary(spark, folder).collect()}
    apply = lambda name, rows, updates: monthly_summary.apply_delivery(spark, name, raw(spark, rows), updates, folder, incidents_per_block=2)
    may, june = D(2016, 5, 1), D(2016, 6, 1)

    # The change of case 9 comes before its report. Case 3 has no real date.
    assert apply("a", [report(1, "05/31/2016"), report(2, "06/01/2016"), report(2, "06/01/2016"), report(3, "6/1/2016")], changes(change(1, 900_000, 1, 0, "Arrest, cited")))
    assert summary() == {(may, "PARK", "THEFT", 1, 0), (june, "PARK", "THEFT", 1, 0)}
    assert not apply("a", [report(4, "05/01/2016")], none)

    second = ([report(9, "06/30/2016", PdDistrict=None), report(1, "05/31/2016")], changes(change(2, 200_000, 1, 0, category="arson"), change(2, 200_000, 1, 0, category="arson")))
    with monkeypatch.context() as patch:
        def stop(*args, **options):
            raise RuntimeError("stopped")
        patch.setattr(monthly_summary, "write_table", stop)
        with pytest.raises(RuntimeError):
            apply("b", *second)
    assert apply("b", *second)
    want = {(may, "PARK", "THEFT", 1, 0), (june, "PARK", "ARSON", 1, 0), (june, None, "THEFT", 1, 1)}
    assert summary() == want
    assert os.listdir(f"{folder}/summary/batch=2") and not os.path.exists(f"{folder}/summary/batch=2/block={2016 * 12 + 5}")

    assert apply("b again", *second) and summary() == want
    assert apply("c", [], changes(change(3, 100_000, 1, 0, op="DELETE"))) and summary() == want - {(may, "PARK", "THEFT", 1, 0)}
    assert [tuple(r) for r in monthly_summary.deliveries(spark, folder).orderBy("number").collect()] == [("a", 1), ("b", 2), ("b again", 3), ("c", 4)]
