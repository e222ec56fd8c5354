"""Crime series: offenses of one category linked by closeness in place and time.

Space and time are cut into cells just small enough that all points of a cell are linked. Two points of different cells can only
be linked if the cells touch. Whether any such pair exists is found by a sweep over both cells' points, so no pairs of
points are formed, however many offenses fall into one street corner. The linked cells' components are the series.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.components import components
from blotter.sources.sinks import stored

# Coordinates are whole numbers of this part of a degree: the last of the twelve decimal places that the typing keeps.
UNITS_PER_DEGREE = 10**12
AXES = ("x", "y", "day")
BLOCK = ("category", *[f"block_{axis}" for axis in AXES])
CELLS_PER_BLOCK = 8
# Points that a task compares, some of them with all 26 neighbours of their cell.
POINTS_PER_TASK = 50_000


def _units(text: str) -> Column:
    return (P.exact_decimal(text) * F.lit(UNITS_PER_DEGREE)).try_cast("bigint")


def offense_points(raw: DataFrame) -> DataFrame:
    """Offenses with a category, a date and a usable point, in whole numbers; others drop out, as do points over nine million degrees off."""
    lon, lat = P.decimal_number("X"), P.decimal_number("Y")
    rows = raw.where(~P.is_placeholder_point(lon, lat)).select(
        P.row_id("PdId").alias("pd_id"), F.col("IncidntNum").alias("incident_id"), P.clean_label("Category").alias("category"),
        _units("X").alias("x"), _units("Y").alias("y"), F.unix_date(P.strict_date("Date")).cast("bigint").alias("day"))
    return rows.dropna(subset=["pd_id", "category", *AXES])


def _corner(axis: str, reach: int) -> Column:
    return F.col(axis) - F.pmod(F.col(axis), F.lit(reach + 1))


def _block(axis: str, reach: int, step: int = 0) -> Column:
    """The lowest corner of the block that holds the point, moved by ``step`` cells."""
    moved = F.col(axis) + step * (reach + 1)
    return moved - F.pmod(moved, F.lit(CELLS_PER_BLOCK * (reach + 1)))


def near_blocks(members: DataFrame, reach: dict[str, int]) -> DataFrame:
    """The distinct points of ``category, cell`` and the axes, dealt by category and block of ``CELLS_PER_BLOCK`` cells an axis (``block_x`` and so on).

    A point whose cell can be a step's end for a cell of another block also goes there.
    """
    dealt = members.select("category", "cell", *AXES)
    for axis in AXES:
        blocks = [_block(axis, reach[axis], -n) for n in ((0, 1) if axis == AXES[0] else (-1, 0, 1))]
        dealt = dealt.withColumn(f"block_{axis}", F.explode(F.array_distinct(F.array(*blocks))))
    return dealt.repartition(1 + members.count() // POINTS_PER_TASK, *BLOCK).distinct()


def touching_cells(near: DataFrame, reach: dict[str, int]) -> DataFrame:
    """Pairs of cells of one category that touch, once each: ``a, b``, the step from ``a`` to ``b`` on each axis (-1, 0 or 1), and the block of ``a``."""
    steps = [s for s in product((-1, 0, 1), repeat=len(AXES)) if s > (0,) * len(AXES)]
    corners = [f"cell_{axis}" for axis in AXES]
    cells = near.groupBy(*BLOCK, "cell").agg(*[F.min(axis).alias(axis) for axis in AXES])
    at_home = reduce(and_, [F.col(f"block_{axis}").eqNullSafe(_block(axis, reach[axis])) for axis in AXES])
    step = F.explode(F.array(*[F.struct(*[F.lit(n).alias(f"step_{axis}") for n, axis in zip(s, AXES)]) for s in steps]))
    sides = cells.where(at_home).withColumn("step", step).select(
        *BLOCK, F.col("cell").alias("a"), "step.*", *[(_corner(axis, reach[axis]) + F.col(f"step.step_{axis}") * (reach[axis] + 1)).alias(f"cell_{axis}") for axis in AXES])
    others = cells.select(*BLOCK, F.col("cell").alias("b"), *[_corner(axis, reach[axis]).alias(f"cell_{axis}") for axis in AXES])
    # A window keeps rows in their block's task, where a join on more than the block would shuffle them.
    met = sides.unionByName(others, allowMissingColumns=True).withColumn("b", F.max("b").over(Window.partitionBy(*BLOCK, *corners)))
    return met.where("a IS NOT NULL AND b IS NOT NULL").select(*BLOCK, "a", "b", *[f"step_{axis}" for axis in AXES])


def linked_cells(members: DataFrame, reach: dict[str, int]) -> DataFrame:
    """Pairs of touching cells, as ``a, b``, that hold a pair of points within reach on every axis.

    Points are shuffled once, by blocks of cells; all that follows happens within a block.

    Seen in the direction of the step, all of ``b`` lies beyond ``a``, so a point of ``b`` must only lie below a limit that the point of ``a``
    sets on each axis with a step. Days are few in a cell: a point of ``b`` counts for every later limit. Along x the points are
    swept in order, and the lowest y so far is compared with the limit.
    """
    near = near_blocks(members, reach)
    side = F.explode(F.array(*[F.struct(F.col(end).alias("cell"), F.lit(end == "a").alias("sets_limit")) for end in ("a", "b")]))
    pair = F.struct("a", "b", *[f"step_{axis}" for axis in AXES], "side.sets_limit")
    pairs = touching_cells(near, reach).withColumn("side", side).groupBy(*BLOCK, F.col("side.cell").alias("cell")).agg(F.collect_list(pair).alias("pairs"))
    of_cell = Window.partitionBy(*BLOCK, "cell").orderBy(F.col("pairs").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    paired = near.unionByName(pairs, allowMissingColumns=True).withColumn("pairs", F.first("pairs", ignorenulls=True).over(of_cell))
    sides = paired.where("x IS NOT NULL").select(*BLOCK, *AXES, F.inline("pairs"))
    limit = lambda axis: F.when(F.col("sets_limit"), F.lit(reach[axis])).otherwise(F.lit(0))
    along = {axis: F.when(F.col(f"step_{axis}") == 0, F.lit(0)).otherwise(F.col(axis) * F.col(f"step_{axis}") + limit(axis)) for axis in AXES}
    first_day = F.when(F.col("step_day") > 0, _corner("day", reach["day"])).otherwise(-_corner("day", reach["day"]) - reach["day"])
    last_limit = F.when(F.col("sets_limit") | (F.col("step_day") == 0), F.col("to_day")).otherwise(F.greatest("to_day", first_day + reach["day"] - 1))
    points = sides.withColumn("to_day", along["day"]).select(
        *BLOCK, "a", "b", "sets_limit", along["x"].alias("to_x"), along["y"].alias("to_y"), F.explode(F.sequence("to_day", last_limit)).alias("to_day"))
    rows = points.groupBy(*BLOCK, "a", "b", "to_day", "to_x").agg(
        F.max(F.when(F.col("sets_limit"), F.col("to_y"))).alias("limit"), F.min(F.when(~F.col("sets_limit"), F.col("to_y"))).alias("lowest"))
    so_far = Window.partitionBy(*BLOCK, "a", "b", "to_day").orderBy("to_x").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("lowest", F.min("lowest").over(so_far)).where("lowest <= limit")
    return found.select(*BLOCK, "a", "b").distinct().select("a", "b")


def link_crime_series(raw: DataFrame, degrees: float = 0.002, days: int = 7) -> DataFrame:
    """Series of at least two incidents: ``pd_id``, its ``series_id`` (the smallest ``pd_id``) and ``n_incidents``.

    Offenses of one category are linked when their dates are at most ``days`` and both coordinates at most ``degrees`` apart; a series
    is all that links reach from one another.
    """
    reach = {"x": round(degrees * UNITS_PER_DEGREE), "y": round(degrees * UNITS_PER_DEGREE), "day": days}
    cell = ["category", *[f"cell_{axis}" for axis in AXES]]
    points = offense_points(raw).select("*", *[_corner(axis, reach[axis]).alias(f"cell_{axis}") for axis in AXES]).repartition(*cell).distinct()
    lowest = F.min("pd_id").over(Window.partitionBy(*cell).orderBy("pd_id").rowsBetween(Window.unboundedPreceding, 0))
    members = stored(points.withColumn("cell", lowest), "series_members")
    links = linked_cells(members, reach)
    series = components(links).select(F.col("node").alias("cell"), "component_id")
    found = members.select("pd_id", "incident_id", "cell").join(series, "cell", "left").select("pd_id", "incident_id", F.coalesce("component_id", "cell").alias("series_id"))
    sizes = found.groupBy("series_id").agg(F.count_distinct("incident_id").alias("n_incidents")).where("n_incidents > 1")
    return found.join(sizes, "series_id").select("pd_id", "series_id", "n_incidents")
