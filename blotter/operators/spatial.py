"""Locating points in polygons with a grid index.

Each polygon is listed under every grid cell its bounding box touches. A
point looks up the polygons of its own cell through a broadcast equi-join
on the cell key. Cells that no polygon edge touches have one answer for all
their points, decided once when the index is built; only points in cells
crossed by an edge run the exact point-in-polygon test on the cell's few
candidates. The index size depends on the polygons' area and the cell size,
not on the number of points, and is checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import bounding_box, point_in_polygon_sql, ring_touches_box_sql
from blotter.operators.joins import small_side

# Grid cells along the typical polygon's longer side; the cell size follows from it.
CELLS_PER_POLYGON_SIDE = 32
# Largest index that is broadcast: cells plus the corners of the polygons they carry.
INDEX_LIMIT = 2_000_000
# Margin (degrees) added around each cell when deciding that no edge touches it, so that
# points assigned to the cell by rounding still lie inside the tested box.
CELL_MARGIN = 1e-9


def _cell(value, cells_per_degree: float):
    return F.floor(value * F.lit(float(cells_per_degree))).cast("bigint")


def choose_cells_per_degree(polygons: DataFrame, ring_col: str) -> float:
    """Grid resolution so that a polygon of average size spans about ``CELLS_PER_POLYGON_SIDE`` cells.

    Reads one aggregate of the (small) polygon table.
    """
    box = bounding_box(ring_col)
    side = F.greatest(box["east"] - box["west"], box["north"] - box["south"])
    extent = polygons.agg(F.avg(side)).first()[0]
    if not extent or extent <= 0:
        return 1.0
    return float(max(1, round(CELLS_PER_POLYGON_SIDE / extent)))


def polygon_grid_index(polygons: DataFrame, id_col: str, ring_col: str, cells_per_degree: float,
                       label_col: str | None = None) -> DataFrame:
    """One row per grid cell with the polygons whose bounding box touches it.

    Output: ``cell_x, cell_y, candidates, clean, clean_id, clean_label`` where
    candidates is an array of ``struct(id, label, ring)`` sorted by id (label is
    null without ``label_col``). ``clean`` marks cells no candidate edge
    touches; for those, ``clean_id``/``clean_label`` is the answer for every
    point of the cell (the smallest id containing the cell, or null).
    """
    box = bounding_box(ring_col)
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    with_box = polygons.select(F.col(id_col).alias("pid"), label.alias("label"), F.col(ring_col).alias("ring"),
                               *[v.alias(k) for k, v in box.items()])
    cells = with_box.select(
        "pid", "label", "ring",
        F.explode(F.sequence(_cell(F.col("west"), cells_per_degree),
                             _cell(F.col("east"), cells_per_degree))).alias("cell_x"),
        _cell(F.col("south"), cells_per_degree).alias("y0"), _cell(F.col("north"), cells_per_degree).alias("y1"),
    ).select("pid", "label", "ring", "cell_x", F.explode(F.sequence("y0", "y1")).alias("cell_y"))
    grouped = cells.groupBy("cell_x", "cell_y").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pid").alias("id"), F.col("label").alias("label"),
                                             F.col("ring").alias("ring")))).alias("candidates"))
    size = 1.0 / cells_per_degree
    box = grouped.withColumns({
        "__x0": F.col("cell_x") * size - CELL_MARGIN, "__x1": (F.col("cell_x") + 1) * size + CELL_MARGIN,
        "__y0": F.col("cell_y") * size - CELL_MARGIN, "__y1": (F.col("cell_y") + 1) * size + CELL_MARGIN,
    })
    touched = F.expr(f"exists(candidates, c -> {ring_touches_box_sql('c.ring', '__x0', '__x1', '__y0', '__y1')})")
    center = point_in_polygon_sql("c.ring", "((__x0 + __x1) / 2)", "((__y0 + __y1) / 2)")
    at_center = F.try_element_at(F.expr(f"filter(candidates, c -> {center})"), F.lit(1))
    return box.select(
        "cell_x", "cell_y", F.when(touched, F.col("candidates")).alias("candidates"), (~touched).alias("clean"),
        at_center["id"].alias("clean_id"), at_center["label"].alias("clean_label"),
    )


def locate_points(points: DataFrame, polygons: DataFrame, lon: str, lat: str,
                  id_col: str, ring_col: str, out_col: str, label_col: str | None = None) -> DataFrame:
    """Append the id (or, with ``label_col``, the label) of the polygon containing each point.

    Boundary points count as inside. A point on a shared edge or corner goes
    to the smallest id; a point with a null coordinate or in no polygon gets
    null. Every input row is kept.
    """
    cells_per_degree = choose_cells_per_degree(polygons, ring_col)
    corners = F.coalesce(F.expr("aggregate(candidates, 0L, (total, c) -> total + size(c.ring))"), F.lit(0))
    index = small_side(polygon_grid_index(polygons, id_col, ring_col, cells_per_degree, label_col), INDEX_LIMIT, corners)
    keyed = points.withColumn("__cx", _cell(F.col(lon), cells_per_degree)) \
        .withColumn("__cy", _cell(F.col(lat), cells_per_degree))
    joined = keyed.join(index, (keyed["__cx"] == index["cell_x"]) & (keyed["__cy"] == index["cell_y"]), "left")
    test = point_in_polygon_sql("c.ring", f"`{lon}`", f"`{lat}`")
    hit = F.expr(f"filter(candidates, c -> {test})")
    field = "label" if label_col else "id"
    exact = F.try_element_at(hit, F.lit(1))[field]
    # Points with a null coordinate never match; clean cells take the cell's answer.
    answer = F.when(F.col(lon).isNull() | F.col(lat).isNull(), F.lit(None)) \
        .when(F.col("clean"), F.col(f"clean_{field}")).otherwise(exact)
    located = joined.withColumn(out_col, answer)
    return located.drop("__cx", "__cy", "cell_x", "cell_y", "candidates", "clean", "clean_id", "clean_label")
