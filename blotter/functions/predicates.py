"""Row predicates used by the analyses, as plain column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(col: Column | str, value) -> Column:
    """Exact, case-sensitive equality; null never matches."""
    return _col(col) == F.lit(value)


def strictly_inside(lon: Column | str, lat: Column | str, west: float, east: float,
                    south: float, north: float) -> Column:
    """Point strictly inside a rectangle: a point on any edge is out, a null coordinate is out."""
    x, y = _col(lon), _col(lat)
    return (x > west) & (x < east) & (y > south) & (y < north)


def above(col: Column | str, bound) -> Column:
    """Value strictly greater than a bound."""
    return _col(col) > F.lit(bound)


def one_of(col: Column | str, values) -> Column:
    """Membership in a list of values; null never matches."""
    return _col(col).isin(list(values))


def starts_with(col: Column | str, prefix: str) -> Column:
    """Text starting with a prefix (what ``LIKE 'prefix%'`` tests)."""
    return _col(col).startswith(prefix)


def any_of(*predicates: Column) -> Column:
    """Disjunction of predicates."""
    return reduce(lambda a, b: a | b, predicates)


def all_of(*predicates: Column) -> Column:
    """Conjunction of predicates."""
    return reduce(lambda a, b: a & b, predicates)
