"""Approximate answers within their stated bounds, and models checked on held-out data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import estimates, models, trends
from blotter.sources import tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return tables.incident_reports(spark, sf001).cache()


def test_approx_distinct_within_five_percent(spark, sf001, raw):
    est = {r.district: r.n_incidents_est for r in catalog.approx_distinct_incidents_by_district(spark, sf001).collect()}
    exact = {r.PdDistrict: r.n for r in raw.groupBy("PdDistrict").agg(F.count_distinct("IncidntNum").alias("n"))
             .collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, sf001, raw):
    n = raw.count()
    got = {r.address: r.n_est for r in catalog.approx_top_addresses(spark, sf001).collect()}
    exact = {r.Address: r.n for r in raw.where(F.col("Address").isNotNull()).groupBy("Address")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, c in got.items():
        assert abs(c - exact[a]) <= 0.001 * n


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_daily_quantiles_rank_bounds(spark, sf001):
    typed = catalog.typed_incidents(spark, sf001)
    d = tables.districts(spark, sf001)
    daily = {}
    for r in trends.district_daily_filled(typed, d).collect():
        daily.setdefault(r.district, []).append(r.n)
    for r in estimates.approx_daily_count_quantiles(typed, d).collect():
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(daily[r.district], r[name], q)


def test_update_lag_percentiles_rank_bounds(spark, sf001):
    u = tables.incident_updates(spark, sf001).dropDuplicates(["update_id"])
    lags = {}
    for r in u.select("source", F.expr("timestampdiff(MICROSECOND, event_time, received_at) / 1e6").alias("l")) \
            .collect():
        lags.setdefault(r.source, []).append(r.l)
    for r in catalog.approx_update_lag_percentiles(spark, sf001).collect():
        assert r.n == len(lags[r.source])
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(lags[r.source], r[name], q)


def test_sample_sizes_per_stratum(spark, sf001):
    rows = catalog.dedupe_incident_rows(spark, sf001)
    sizes = {r.s: r.m for r in rows.groupBy(F.upper(F.trim("district")).alias("s"))
             .agg(F.count(F.lit(1)).alias("m")).collect()}
    a = estimates.stratified_sample_by_district(rows, seed=1)
    b = estimates.stratified_sample_by_district(rows, seed=2)
    got = {r.s: r.k for r in a.groupBy(F.upper(F.trim("district")).alias("s")).agg(F.count(F.lit(1)).alias("k"))
           .collect()}
    for s, m in sizes.items():
        k = got.get(s, 0)
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1
    assert a.select("pd_id").distinct().count() == a.count()
    ids_a = {r.pd_id for r in a.select("pd_id").collect()}
    ids_b = {r.pd_id for r in b.select("pd_id").collect()}
    assert ids_a != ids_b
    assert ids_a == {r.pd_id for r in estimates.stratified_sample_by_district(rows, seed=1).collect()}


def test_kmeans_is_a_fixed_point(spark, sf001):
    raw = tables.incident_reports(spark, sf001)
    d = tables.districts(spark, sf001)
    points = models.hotspot_points(raw, d).collect()
    out = catalog.kmeans_hotspots(spark, sf001).collect()
    assert len(out) == 8 and all(r.n > 0 for r in out)
    assert sum(r.n for r in out) == len(points)
    centers = sorted((r.cluster_id, r.center_lon, r.center_lat) for r in out)
    sums = {c[0]: [0.0, 0.0, 0] for c in centers}
    for p in points:
        dists = [(p.lon - x) ** 2 + (p.lat - y) ** 2 for _, x, y in centers]
        j = centers[dists.index(min(dists))][0]
        s = sums[j]
        s[0] += p.lon
        s[1] += p.lat
        s[2] += 1
    for cid, x, y in centers:
        s = sums[cid]
        assert abs(s[0] / s[2] - x) <= 1e-6 and abs(s[1] / s[2] - y) <= 1e-6
        assert s[2] == next(r.n for r in out if r.cluster_id == cid)


def test_forecast_beats_repeating_the_last_year(spark, sf001):
    typed = catalog.typed_incidents(spark, sf001)
    d = tables.districts(spark, sf001)
    hist = models.district_monthly_history(typed, d).toPandas()
    hist = hist[hist.month_idx < hist.month_idx.max()]
    err_model, err_naive = 0.0, 0.0
    for years in range(1, 7):
        last = hist.month_idx.max() - 12 * years
        for _, g in hist.sort_values("month_idx").groupby("district"):
            train, test = g[g.month_idx <= last], g[(g.month_idx > last) & (g.month_idx <= last + 12)]
            err_model += abs(models.fit_seasonal_trend(train, 12)["forecast_n"].to_numpy() - test["n"].to_numpy()).sum()
            err_naive += abs(train["n"].to_numpy()[-12:] - test["n"].to_numpy()).sum()
    assert err_model < err_naive
    out = catalog.monthly_count_forecast(spark, sf001)
    assert out.count() == 12 * d.count()
    assert out.where(F.col("forecast_n") < 0).count() == 0


def test_half_a_month_does_not_move_the_forecast(spark, sf001):
    typed = catalog.typed_incidents(spark, sf001).where("incident_date < '2018-05-01'")
    d = tables.districts(spark, sf001)
    half = catalog.typed_incidents(spark, sf001)
    key = ["district", "incident_year", "incident_month"]
    rows = [sorted(map(tuple, models.monthly_count_forecast(t, d).select(*key, F.round("forecast_n", 6)).collect())) for t in (typed, half)]
    assert rows[0] == rows[1]


def test_classifier_learns_a_link_and_scores_every_row(spark):
    # Made-up rows: the hour decides the category, and some inputs are missing.
    rows = [(2014 + i % 4 if i % 50 else None, "THEFT" if i % 24 < 10 else "FRAUD", i % 24, dt.date(2014 + i % 4, 1, 1 + i % 28),
             "SOUTHERN" if i % 7 else None, -122.4 if i % 5 else None, 37.7 if i % 5 else None) for i in range(4000)]
    typed = spark.createDataFrame(rows, "incident_year int, category string, incident_hour int, incident_date date, district string, lon double, lat double")
    out = {r.split: r for r in models.category_classifier(spark, typed).collect()}
    assert sum(r.n for r in out.values()) == 4000
    assert out["test"].accuracy > 0.9 > 0.7 > out["test"].majority_accuracy


def test_classifier_on_the_stored_table(spark, sf001):
    rows = {r.split: r for r in catalog.category_classifier(spark, sf001).collect()}
    assert rows["test"].n > 0 and rows["test"].accuracy >= rows["test"].majority_accuracy
