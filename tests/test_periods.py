"""Period comparisons against hand-worked rows and against trying everything."""

import datetime as dt
import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from blotter.plans import models, periods, places, updates
from blotter.plans.typing import normalize_incidents
from blotter.schema import DISTRICTS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, UPDATES_SCHEMA

D = dt.date


def raw(spark, rows):
    """Raw rows from dicts; a row id is made up where none is given."""
    full = [{"PdId": str(10**6 + i), "IncidntNum": str(i), **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in full], RAW_SCHEMA)


def typed(spark, rows):
    return normalize_incidents(raw(spark, rows))


def on(day, category=" theft", district="Mission ", times=1):
    return [{"Date": day.strftime("%m/%d/%Y"), "Category": category, "PdDistrict": district}] * times


def test_weekly_report_around_a_leap_day(spark):
    rows = on(D(2015, 2, 28), times=2) + on(D(2015, 3, 1), times=5) + on(D(2016, 2, 22)) + on(D(2016, 2, 28), times=3) + on(D(2016, 3, 6), "arson") + on(D(2016, 1, 1), district=None)
    got = {(r.report_date, r.category): tuple(r)[3:9] for r in periods.weekly_command_report(typed(spark, rows)).collect()}
    assert got[D(2015, 3, 1), "THEFT"] == (7, 0, 7, 0, 7, 0)
    assert got[D(2016, 2, 28), "THEFT"] == (4, 0, 4, 0, 4, 2)  # up to 28 February a year ago
    assert got[D(2016, 3, 6), "THEFT"] == (0, 4, 4, 0, 4, 7)
    assert got[D(2016, 3, 6), "ARSON"] == (1, 0, 1, 0, 1, 0)
    assert (D(2015, 2, 22), "THEFT") not in got and (D(2016, 2, 28), "ARSON") not in got
    leap = on(D(2003, 2, 28), times=3) + on(D(2003, 3, 1), times=9) + on(D(2004, 2, 29), times=2)
    last = [r for r in periods.weekly_command_report(typed(spark, leap)).collect() if r.report_date == D(2004, 2, 29)]
    assert [(r.n_ytd, r.prev_ytd, round(r.ytd_change, 9)) for r in last] == [(2, 3, round(2 / 3 - 1, 9))]


def months(first, n):
    return [D(first + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_level_shift_equals_trying_every_split(spark):
    r = random.Random(1)
    series = {c: [r.randint(3, 12) + (level if i > at else 0) for i in range(40)] for c, level, at in (("A", 8, 20), ("B", 0, 0), ("C", -3, 30))}
    series["TIES"] = [i % 2 for i in range(40)]
    series["FLAT"] = [2] * 40
    rows = [x for c, counts in series.items() for day, n in zip(months(2010, 40), counts) for x in on(day, c, times=n)]
    rows += on(months(2010, 41)[-1] - dt.timedelta(1), "FLAT") + on(months(2010, 41)[-1], "LATE")  # the last month is not whole
    series["FLAT"][-1] += 1

    def rest(part):
        return sum((x - sum(part) / len(part))**2 for x in part)

    want = {}
    for c, counts in series.items():
        sums = {i: round(rest(counts[:i]) + rest(counts[i:]), 9) for i in range(12, 29)}
        i = min(sums, key=lambda i: (sums[i], i))
        want[c] = (months(2010, 40)[i], sum(counts[:i]) / i, sum(counts[i:]) / (40 - i), 1 - sums[i] / rest(counts))
    got = {r.category: tuple(r)[1:] for r in periods.category_level_shifts(typed(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][0] == want[c][0] and got[c][1:] == pytest.approx(want[c][1:], abs=1e-8)


def test_adjusted_counts_lose_the_season_and_keep_the_trend(spark):
    season = [6, -6, 0, 0, 2, -2, 0, 0, 0, 0, 3, -3]
    rows = [x for i, day in enumerate(months(2010, 36)) for x in on(day, times=20 + i + season[i % 12])] + on(D(2012, 12, 31), "OTHER")
    got = periods.seasonally_adjusted_counts(typed(spark, rows)).where("category = 'THEFT'").orderBy("month_start").collect()
    assert [r.adjusted for r in got] == pytest.approx([20 + i for i in range(36)])
    assert [r.trend for r in got[6:30]] == pytest.approx([20 + i for i in range(6, 30)])
    assert {r.trend for r in got[:6] + got[30:]} == {None}
    assert periods.seasonally_adjusted_counts(typed(spark, rows[:300])).count() == 0


def change(update_id, pd_id, version, op, resolution, day):
    at = dt.datetime(*day)
    return (update_id, pd_id, version, op, resolution, None, at, at, "cad", None)


def test_backlog_follows_versions_known_by_each_month(spark):
    cases = raw(spark, [
        {"PdId": "1", "Date": "01/10/2016", "PdDistrict": "park ", "Resolution": "NONE"}, {"PdId": "1", "Date": "01/10/2016", "PdDistrict": "park ", "Resolution": "NONE"},
        {"PdId": "2", "Date": "01/31/2016", "PdDistrict": "PARK", "Resolution": None}, {"PdId": "3", "Date": "04/01/2016", "Resolution": "CITED"}, {"PdId": "4", "Date": "x"}])
    feed = spark.createDataFrame([
        change(1, 1, 3, "UPSERT", "NONE", (2016, 2, 5)), change(2, 1, 2, "UPSERT", "ARREST", (2016, 3, 5)),  # version 2 was made after version 3
        change(3, 2, 1, "DELETE", None, (2016, 2, 1)), change(3, 2, 1, "DELETE", None, (2016, 2, 1)), change(4, 2, 2, "UPSERT", None, (2016, 3, 31)),
        change(5, 3, 1, "UPSERT", "NONE", (2015, 12, 1)), change(6, 9, 1, "UPSERT", "NONE", (2016, 1, 1)), change(7, 1, 4, "DELETE", None, (2016, 5, 1))], UPDATES_SCHEMA)
    got = sorted(tuple(r) for r in updates.case_backlog_by_month(cases, feed).where("district IS NOT NULL").collect())
    assert got == [(D(2016, 1, 1), "PARK", 2, 2), (D(2016, 2, 1), "PARK", 1, 1), (D(2016, 3, 1), "PARK", 2, 2), (D(2016, 4, 1), "PARK", 2, 2)]
    assert [tuple(r) for r in updates.case_backlog_by_month(cases, feed).where("district IS NULL").collect()] == [(D(2016, 4, 1), None, 1, 1)]


def test_hotspots_equal_a_sum_over_all_neighbours(spark):
    ring = [(-122.5, 37.7), (-122.4, 37.7), (-122.4, 37.8), (-122.5, 37.8)]
    city = spark.createDataFrame([(1, "PARK", "s", 1, 1.0, ring)], DISTRICTS_SCHEMA)
    r = random.Random(2)
    cells = [(r.randrange(5), r.randrange(4), r.randrange(3)) for _ in range(60)] + [(2, 2, 1)] * 25 + [(0, 0, 0), (4, 3, 2)]
    rows = [{"X": f"{-122.45 + x * 0.005:.4f}", "Y": f"{37.75 + y * 0.005:.4f}", "Date": f"{m + 1:02}/05/2016"} for x, y, m in cells]
    rows += [{"X": "-120.5", "Y": "90.0", "Date": "01/05/2016"}, {"X": rows[0]["X"], "Y": "37.75", "Date": "1/5/2016"}]
    n = Counter(cells)
    every = [(x, y, m) for x in range(5) for y in range(4) for m in range(3)]
    mean = sum(n[e] for e in every) / 60
    spread = sqrt(sum(n[e]**2 for e in every) / 60 - mean**2)
    want = {}
    for e in every:
        near = [o for o in every if all(abs(a - b) <= 1 for a, b in zip(e, o))]
        k = len(near)
        want[-24490 + e[0], 7550 + e[1], D(2016, e[2] + 1, 1)] = (n[e], (sum(n[o] for o in near) - mean * k) / (spread * sqrt((60 * k - k * k) / 59)))
    got = {(r.cell_x, r.cell_y, r.month_start): (r.n, r.z) for r in places.space_time_hotspots(raw(spark, rows), city).collect()}
    assert got.keys() == want.keys()
    assert all(got[e][0] == want[e][0] and got[e][1] == pytest.approx(want[e][1]) for e in want)
    flat = places.space_time_hotspots(raw(spark, rows[:1]), city).collect()
    assert [(r.n, r.z) for r in flat] == [(1, None)]


def test_category_from_description(spark, sf001):
    table = spark.read.parquet(f"{sf001}/incident_reports.parquet")
    got = models.category_from_description(table).join(table.selectExpr("CAST(PdId AS LONG) AS pd_id", "Descript").distinct(), "pd_id").collect()
    asked = [r for r in got if r.category is not None and r.Descript is not None]
    assert len(asked) > 1000 and sum(r.category == r.predicted_category for r in asked) >= 0.95 * len(asked)
    answers = defaultdict(set)
    for r in got:
        answers[r.Descript].add(r.predicted_category)
    assert all(len(a) == 1 and None not in a for a in answers.values())


def test_category_from_description_ignores_later_categories(spark):
    early = [{"Date": "05/01/2016", "Category": c, "Descript": d} for c, d in (("Theft", "stolen bike"), ("theft ", "stolen car"), ("ARSON", "fire in a car"), (None, "odd"))]
    late = [{"Date": "01/01/2017", "Category": c, "Descript": d} for c, d in (("NEW", "stolen bike"), (None, "A fire"), ("ARSON", None), ("ARSON", "unheard"))]
    got = {r.pd_id - 10**6: (r.category, r.predicted_category) for r in models.category_from_description(raw(spark, early + late)).collect()}
    assert got == {4: ("NEW", "THEFT"), 5: (None, "ARSON"), 6: ("ARSON", "THEFT"), 7: ("ARSON", "THEFT")}
    assert [r.predicted_category for r in models.category_from_description(raw(spark, late[:1])).collect()] == [None]
