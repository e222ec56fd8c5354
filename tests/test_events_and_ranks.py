"""Near repeats, address sessions and exact order statistics against brute force."""

import datetime as dt
import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from blotter.operators.ranks import kth_smallest
from blotter.plans import events
from blotter.schema import RAW_SCHEMA


def _raw_events(spark, n=1500, seed=3):
    """Invented export rows: a hot address with most rows, a few others, repeats and bad times."""
    rng = random.Random(seed)
    base = dt.datetime(2016, 12, 30, 20, 0)
    rows = []
    for i in range(n):
        addr = "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", "C", None])
        t = base + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 119, 120, 121]) + rng.randrange(0, 3000))
        inc = f"{rng.randrange(0, 400):09d}"
        time_text = t.strftime("%H:%M") if rng.random() > 0.02 else "7:05"
        rows.append((inc, "C", "d", "Monday", t.strftime("%m/%d/%Y"), time_text, "D", "NONE", addr,
                     "-122.4", "37.7", None, f"{i:013d}"))
    rows += rows[:50]  # re-exported copies
    return spark.createDataFrame(rows, RAW_SCHEMA), rows


def _py_events(rows):
    out = set()
    for r in rows:
        inc, date, time, addr = r[0], r[4], r[5], r[8]
        if addr is None or len(time) != 5:
            continue
        ts = dt.datetime.strptime(date + " " + time, "%m/%d/%Y %H:%M")
        out.add((inc, addr, ts))
    return out


def test_near_repeat_pairs_brute_force(spark):
    raw, rows = _raw_events(spark)
    evs = _py_events(rows)
    want = {}
    by_addr = {}
    for e in evs:
        by_addr.setdefault(e[1], []).append(e)
    for addr, es in by_addr.items():
        c = sum(1 for a, b in combinations(es, 2)
                if a[0] != b[0] and abs((a[2] - b[2]).total_seconds()) <= 3600)
        if c:
            want[addr] = c
    got = {r.address: r.n_pairs for r in events.near_repeat_pairs(raw).collect()}
    assert got == want


def test_sessions_brute_force(spark):
    raw, rows = _raw_events(spark)
    evs = sorted(_py_events(rows), key=lambda e: (e[1], e[2]))
    want = set()
    by_addr = {}
    for e in evs:
        by_addr.setdefault(e[1], []).append(e)
    for addr, es in by_addr.items():
        es.sort(key=lambda e: e[2])
        cur = [es[0]]
        for e in es[1:]:
            if (e[2] - cur[-1][2]).total_seconds() > 7200:
                want.add((addr, cur[0][2], cur[-1][2], len(cur), len({x[0] for x in cur})))
                cur = [e]
            else:
                cur.append(e)
        want.add((addr, cur[0][2], cur[-1][2], len(cur), len({x[0] for x in cur})))
    got = {(r.address, r.session_start, r.session_end, r.n_events, r.n_incidents)
           for r in events.address_incident_sessions(raw).collect()}
    assert got == want


def test_sessions_chain_across_days(spark):
    # Invented events every 100 minutes for three days at one address: one session.
    start = dt.datetime(2017, 1, 1, 0, 0)
    rows = []
    for i in range(45):
        t = start + dt.timedelta(minutes=100 * i)
        rows.append((f"{i:09d}", "C", "d", "x", t.strftime("%m/%d/%Y"), t.strftime("%H:%M"), "D", "N", "ONE",
                     "0", "0", None, f"{i:013d}"))
    out = events.address_incident_sessions(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(out) == 1 and out[0].n_events == 45


def test_kth_smallest_exact_with_hot_and_null_groups(spark):
    rng = random.Random(9)
    rows = [("hot", rng.random()) for _ in range(20000)]
    rows += [(None, rng.random()) for _ in range(7)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0)]
    rows += [("hot", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.m) for r in kth_smallest(df, ["g"], "v", 0.5, "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        k = math.ceil(len(vs) / 2)
        assert got[g] == (len(vs), vs[k - 1])


def test_events_drop_bad_rows(spark):
    raw, _ = _raw_events(spark, n=200)
    ev = events.address_events(raw)
    assert ev.where(F.col("address").isNull() | F.col("t").isNull()).count() == 0
