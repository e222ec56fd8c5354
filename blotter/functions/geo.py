"""Point-in-polygon tests as native column expressions.

A polygon is an ``array<struct<lon, lat>>`` ring whose last vertex joins the
first. The test runs inside the JVM as a higher-order ``aggregate`` over the
edges, so it stays in generated code with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_in_polygon_sql(ring: str, lon: str, lat: str) -> str:
    """SQL for: the point lies inside the ring or on its boundary.

    Crossing-number rule for the interior, plus an exact collinearity test
    per edge so that points on an edge or a vertex count as inside.
    """
    a = f"{ring}[i]"
    b = f"{ring}[(i + 1) % size({ring})]"
    crosses = (
        f"(({a}.lat > {lat}) != ({b}.lat > {lat})) AND "
        f"({lon} < try_divide(({b}.lon - {a}.lon) * ({lat} - {a}.lat), {b}.lat - {a}.lat) + {a}.lon)"
    )
    on_edge = (
        f"(({b}.lon - {a}.lon) * ({lat} - {a}.lat) = ({b}.lat - {a}.lat) * ({lon} - {a}.lon)) AND "
        f"{lon} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) AND "
        f"{lat} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat)"
    )
    return (
        f"aggregate(sequence(0, size({ring}) - 1), named_struct('inside', false, 'edge', false), "
        f"(acc, i) -> named_struct('inside', acc.inside != coalesce({crosses}, false), "
        f"'edge', acc.edge OR coalesce({on_edge}, false)), "
        f"acc -> acc.inside OR acc.edge)"
    )


def point_in_polygon(ring: str, lon: str, lat: str) -> Column:
    """Column form of :func:`point_in_polygon_sql` (column names as arguments)."""
    return F.expr(point_in_polygon_sql(ring, lon, lat))


def bounding_box(ring: str) -> dict[str, Column]:
    """West, east, south and north bounds of a ring column."""
    return {
        "west": F.expr(f"array_min(transform({ring}, p -> p.lon))"),
        "east": F.expr(f"array_max(transform({ring}, p -> p.lon))"),
        "south": F.expr(f"array_min(transform({ring}, p -> p.lat))"),
        "north": F.expr(f"array_max(transform({ring}, p -> p.lat))"),
    }


def segment_touches_box_sql(a: str, b: str, x0: str, x1: str, y0: str, y1: str, tol: float = 1e-12) -> str:
    """SQL for: the segment ``a``-``b`` meets the closed box ``[x0, x1] x [y0, y1]``.

    Conservative: a corner within ``tol`` of the segment's line counts as
    touching, so rounding can only make the answer "touches".
    """
    corners = [(x0, y0), (x0, y1), (x1, y0), (x1, y1)]
    sides = [f"(({b}.lon - {a}.lon) * ({cy} - {a}.lat) - ({b}.lat - {a}.lat) * ({cx} - {a}.lon))"
             for cx, cy in corners]
    all_left = " AND ".join(f"{d} > {tol}" for d in sides)
    all_right = " AND ".join(f"{d} < -{tol}" for d in sides)
    overlap = (f"greatest({a}.lon, {b}.lon) >= {x0} AND least({a}.lon, {b}.lon) <= {x1} AND "
               f"greatest({a}.lat, {b}.lat) >= {y0} AND least({a}.lat, {b}.lat) <= {y1}")
    return f"(({overlap}) AND NOT (({all_left}) OR ({all_right})))"


def ring_touches_box_sql(ring: str, x0: str, x1: str, y0: str, y1: str) -> str:
    """SQL for: some edge of the ring meets the closed box."""
    a = f"{ring}[i]"
    b = f"{ring}[(i + 1) % size({ring})]"
    return f"exists(sequence(0, size({ring}) - 1), i -> {segment_touches_box_sql(a, b, x0, x1, y0, y1)})"
