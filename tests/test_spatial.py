"""District assignment from coordinates against a brute-force point-in-polygon check."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.plans import places
from blotter.schema import DISTRICTS_SCHEMA, RAW_SCHEMA
from blotter.sources import tables


def _on_segment(px, py, a, b):
    cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
    return (cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0])
            and min(a[1], b[1]) <= py <= max(a[1], b[1]))


def brute_contains(ring, px, py):
    inside = False
    for i, a in enumerate(ring):
        b = ring[(i + 1) % len(ring)]
        if _on_segment(px, py, a, b):
            return True
        if (a[1] > py) != (b[1] > py):
            x = (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0]
            if px < x:
                inside = not inside
    return inside


# Invented districts: two squares sharing an edge, a triangle and a concave "L".
POLYGONS = [
    (1, "WEST", [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]),
    (2, "EAST", [(1.0, 0.0), (2.0, 0.0), (2.0, 1.0), (1.0, 1.0)]),
    (3, "TRI", [(0.0, 2.0), (2.0, 2.0), (1.0, 3.0)]),
    (4, "ELL", [(3.0, 0.0), (5.0, 0.0), (5.0, 1.0), (4.0, 1.0), (4.0, 3.0), (3.0, 3.0)]),
]


@pytest.fixture(scope="module")
def districts(spark):
    rows = [(i, name, f"{name} Station", 1000, 1.0, [{"lon": x, "lat": y} for x, y in ring])
            for i, name, ring in POLYGONS]
    return spark.createDataFrame(rows, DISTRICTS_SCHEMA)


def test_matches_brute_force(spark, districts):
    rng = random.Random(5)
    pts = [(round(rng.uniform(-0.5, 5.5), 2), round(rng.uniform(-0.5, 3.5), 2)) for _ in range(3000)]
    # Vertices, shared edges and corners must be decided by the smallest id.
    pts += [(1.0, 0.5), (1.0, 1.0), (0.0, 0.0), (2.0, 2.0), (4.0, 1.0), (4.5, 1.0), (1.0, 3.0)]
    raw_rows = [(str(i), None, None, None, None, None, "X", None, None, repr(x), repr(y), None, str(100000 + i))
                for i, (x, y) in enumerate(pts)]
    raw_rows.append(("n1", None, None, None, None, None, "X", None, None, "n/a", "1.0", None, "999999"))
    raw_rows.append(("n2", None, None, None, None, None, "X", None, None, None, "1.0", None, "999998"))
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMA)
    got = {r.pd_id: r.located_district for r in places.assign_district_by_location(raw, districts).collect()}
    for i, (x, y) in enumerate(pts):
        want = next((name for _, name, ring in POLYGONS if brute_contains(ring, x, y)), None)
        assert got[100000 + i] == want, (x, y)
    assert got[999999] is None and got[999998] is None


def test_real_districts_cover_points(spark, sf001):
    raw = tables.incident_reports(spark, sf001)
    d = tables.districts(spark, sf001)
    rows = places.assign_district_by_location(raw, d)
    rings = [(r.district, [(p.lon, p.lat) for p in r.boundary]) for r in d.orderBy("district_id").collect()]
    sample = rows.join(raw.select(F.col("PdId").cast("bigint").alias("pd_id"), "X", "Y"), "pd_id") \
        .where(F.col("X").rlike("^-?[0-9.]+$") & F.col("Y").rlike("^-?[0-9.]+$")).limit(400).collect()
    for r in sample:
        x, y = float(r.X), float(r.Y)
        want = next((name for name, ring in rings if brute_contains(ring, x, y)), None)
        assert r.located_district == want


def test_outlier_reasons_and_mismatch_law(spark, sf001):
    raw = tables.incident_reports(spark, sf001)
    d = tables.districts(spark, sf001)
    reasons = {r.reason for r in places.coordinate_outliers(raw, d).collect()}
    assert reasons <= {"missing", "unparsable", "placeholder", "outside"}
    assert "placeholder" in reasons and "missing" in reasons
    counts = places.district_mismatch_counts(raw, d)
    assert counts.agg(F.sum("n")).first()[0] == raw.count()
