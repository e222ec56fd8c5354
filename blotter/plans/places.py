"""Where incidents happen: district assignment from coordinates, outliers, rates and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.calendar import materialize, month_index
from blotter.operators.counting import count_by
from blotter.operators.spatial import locate_points
from blotter.plans.quality import grid_cell
from blotter.plans.typing import distinct_rows


def _points(raw: DataFrame) -> DataFrame:
    return raw.withColumn("lon", P.decimal_number("X")).withColumn("lat", P.decimal_number("Y"))


def with_located_district(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Raw rows plus ``lon``, ``lat`` and ``located_district``: the district whose polygon holds the point.

    Boundary points count as inside; a point on a shared edge goes to the
    smallest district_id; unparsable or outside points get null.
    """
    return locate_points(_points(raw), districts, "lon", "lat", "district_id", "boundary",
                         "located_district", label_col="district")


def assign_district_by_location(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per offense row id: the stated district and the district located from coordinates."""
    rows = distinct_rows(raw.select("PdId", "PdDistrict", "X", "Y"))
    return with_located_district(rows, districts).select(
        P.row_id("PdId").alias("pd_id"),
        F.col("PdDistrict").alias("stated_district"),
        "located_district",
    )


def coordinate_outliers(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Offense rows whose point is missing, unparsable, the placeholder, or in no district."""
    rows = with_located_district(distinct_rows(raw.select("PdId", "X", "Y")), districts)
    reason = (
        F.when(F.col("X").isNull() | F.col("Y").isNull(), "missing")
        .when(F.col("lon").isNull() | F.col("lat").isNull(), "unparsable")
        .when(P.is_placeholder_point(F.col("lon"), F.col("lat")), "placeholder")
        .when(F.col("located_district").isNull(), "outside")
    )
    return (rows.select(P.row_id("PdId").alias("pd_id"), "X", "Y", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def district_mismatch_counts(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows per (stated district, located district); the counts sum to the row count."""
    rows = with_located_district(raw.select("PdDistrict", "X", "Y"), districts)
    counts = count_by(rows, P.clean_label("PdDistrict").alias("stated"),
                      F.col("located_district").alias("located"))
    agrees = F.coalesce(F.col("stated") == F.col("located"), F.lit(False))
    return counts.select("stated", "located", agrees.alias("agrees"), "n")


def incidents_per_capita(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows per district relative to its population and area; every district appears."""
    counts = count_by(raw, P.clean_label("PdDistrict").alias("district"))
    table = districts.select("district", "population", "area_km2")
    joined = table.join(counts, "district", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    return joined.select(
        "district", "n", "population",
        F.try_divide(F.col("n") * F.lit(1000.0), F.col("population")).alias("per_1000_residents"),
        F.try_divide(F.col("n").cast("double"), F.col("area_km2")).alias("per_km2"),
    )


INCIDENTS_PER_CAPITA_SQL = f"""
SELECT d.district, coalesce(c.n, 0) AS n, d.population,
       coalesce(c.n, 0) * 1000.0 / d.population AS per_1000_residents,
       coalesce(c.n, 0) / d.area_km2 AS per_km2
FROM districts d LEFT JOIN (
  SELECT {P.clean_label_sql('PdDistrict')} AS district, count(*) AS n
  FROM incident_reports GROUP BY 1) c ON c.district = d.district
"""


# Reference SQL (DuckDB) for the point-in-polygon lookup: crossing number over the
# polygon edges plus an exact on-edge test; the smallest containing district_id wins.
_LOCATED_SQL = r"""
edges AS (
  SELECT district_id, district, boundary[i] AS a, boundary[(i % len(boundary)) + 1] AS c
  FROM (SELECT *, unnest(range(1, len(boundary) + 1)) AS i FROM districts)),
hits AS (
  SELECT p.k, e.district_id, e.district,
         sum(CASE WHEN ((e.a.lat > p.lat) <> (e.c.lat > p.lat))
                   AND p.lon < (e.c.lon - e.a.lon) * (p.lat - e.a.lat) / (e.c.lat - e.a.lat) + e.a.lon
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.c.lon - e.a.lon) * (p.lat - e.a.lat) = (e.c.lat - e.a.lat) * (p.lon - e.a.lon)
                 AND p.lon BETWEEN least(e.a.lon, e.c.lon) AND greatest(e.a.lon, e.c.lon)
                 AND p.lat BETWEEN least(e.a.lat, e.c.lat) AND greatest(e.a.lat, e.c.lat)) AS on_edge
  FROM pts p JOIN edges e ON p.lon IS NOT NULL AND p.lat IS NOT NULL
  GROUP BY 1, 2, 3),
located AS (
  SELECT k, arg_min(district, district_id) AS located_district FROM hits
  WHERE crossings % 2 = 1 OR on_edge GROUP BY 1)
"""

_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

ASSIGN_DISTRICT_BY_LOCATION_SQL = f"""
WITH pts AS (
  SELECT DISTINCT CAST(PdId AS BIGINT) AS k, PdDistrict AS stated,
         CASE WHEN regexp_full_match(X, {_DECIMAL}) THEN CAST(X AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(Y, {_DECIMAL}) THEN CAST(Y AS DOUBLE) END AS lat
  FROM incident_reports),
{_LOCATED_SQL}
SELECT p.k AS pd_id, p.stated AS stated_district, l.located_district FROM pts p LEFT JOIN located l USING (k)
"""

COORDINATE_OUTLIERS_SQL = f"""
WITH pts AS (
  SELECT DISTINCT CAST(PdId AS BIGINT) AS k, X, Y,
         CASE WHEN regexp_full_match(X, {_DECIMAL}) THEN CAST(X AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(Y, {_DECIMAL}) THEN CAST(Y AS DOUBLE) END AS lat
  FROM incident_reports),
{_LOCATED_SQL}
SELECT * FROM (
  SELECT p.k AS pd_id, p.X, p.Y,
         CASE WHEN p.X IS NULL OR p.Y IS NULL THEN 'missing'
              WHEN p.lon IS NULL OR p.lat IS NULL THEN 'unparsable'
              WHEN p.lon = -120.5 AND p.lat = 90.0 THEN 'placeholder'
              WHEN l.located_district IS NULL THEN 'outside' END AS reason
  FROM pts p LEFT JOIN located l USING (k))
WHERE reason IS NOT NULL
"""

DISTRICT_MISMATCH_COUNTS_SQL = f"""
WITH pts AS (
  SELECT row_number() OVER () AS k, {P.clean_label_sql('PdDistrict')} AS stated,
         CASE WHEN regexp_full_match(X, {_DECIMAL}) THEN CAST(X AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(Y, {_DECIMAL}) THEN CAST(Y AS DOUBLE) END AS lat
  FROM incident_reports),
{_LOCATED_SQL}
SELECT p.stated, l.located_district AS located,
       coalesce(p.stated = l.located_district, false) AS agrees, count(*) AS n
FROM pts p LEFT JOIN located l USING (k) GROUP BY 1, 2, 3
"""


def space_time_hotspots(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of every map cell and month: how far the incidents in and around it exceed what chance gives.

    Incidents are counted per cell and month once. The neighbours' sum of the whole grid then comes from three sums over a cell and its two
    neighbours, along one axis after the other, so no cell is joined with its neighbours. The score is null where the grid
    does not vary or all of it is one neighbourhood.
    """
    day = P.strict_date("Date")
    located = with_located_district(raw.select("X", "Y", "Date"), districts).where(F.col("located_district").isNotNull() & day.isNotNull())
    axes = ["cell_x", "cell_y", "month"]
    counts = materialize(count_by(located, grid_cell("X").alias("cell_x"), grid_cell("Y").alias("cell_y"), month_index(F.year(day), F.month(day)).alias("month")))
    ends = counts.agg(F.struct(*[F.min(a).alias(f"{a}_lo") for a in axes], *[F.max(a).alias(f"{a}_hi") for a in axes],
                               F.sum("n").cast("double").alias("total"), F.sum(F.col("n") * F.col("n")).cast("double").alias("squares"))).scalar()
    grid = counts.sparkSession.range(1)
    for axis in axes:
        grid = grid.select("*", F.explode(F.sequence(ends[f"{axis}_lo"], ends[f"{axis}_hi"])).alias(axis))
    cells = grid.drop("id").join(counts, axes, "left").withColumn("n", F.coalesce("n", F.lit(0))).withColumns({"s": F.col("n"), "k": F.lit(1)})
    for axis in axes:
        near = Window.partitionBy(*[a for a in axes if a != axis]).orderBy(axis).rowsBetween(-1, 1)
        cells = cells.withColumns({"s": F.sum("s").over(near), "k": F.sum("k").over(near)})

    size = [ends[f"{a}_hi"] - ends[f"{a}_lo"] + 1 for a in axes]
    cells = cells.withColumns({"c": (size[0] * size[1] * size[2]).cast("double"), "total": ends["total"], "squares": ends["squares"]})
    spread = "sqrt((c * squares - total * total) * (c * k - k * k) / (c - 1))"  # c times the divisor
    score = F.expr(f"CASE WHEN c > k AND c * squares > total * total THEN (c * s - total * k) / {spread} END")
    start = F.expr("make_date(CAST(month DIV 12 AS INT), CAST(month % 12 + 1 AS INT), 1)")
    return cells.select("cell_x", "cell_y", start.alias("month_start"), "n", score.alias("z"))


SPACE_TIME_HOTSPOTS_SQL = f"""
WITH pts AS (
  SELECT row_number() OVER () AS k, CAST(date_trunc('month', try_strptime(Date, '%m/%d/%Y')) AS DATE) AS m, X, Y, CAST(X AS DOUBLE) AS lon, CAST(Y AS DOUBLE) AS lat
  FROM incident_reports WHERE regexp_full_match(X, {_DECIMAL}) AND regexp_full_match(Y, {_DECIMAL})
    AND regexp_full_match(Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL),
{_LOCATED_SQL},
  kept AS (SELECT CAST(floor(CAST(X AS DECIMAL(30,12)) * 200) AS BIGINT) AS x, CAST(floor(CAST(Y AS DECIMAL(30,12)) * 200) AS BIGINT) AS y, m
           FROM pts JOIN located USING (k)),
  g AS (SELECT x, y, CAST(m AS DATE) AS m FROM (SELECT unnest(range((SELECT min(x) FROM kept), (SELECT max(x) FROM kept) + 1)) AS x),
               (SELECT unnest(range((SELECT min(y) FROM kept), (SELECT max(y) FROM kept) + 1)) AS y),
               (SELECT unnest(range((SELECT min(m) FROM kept), (SELECT max(m) FROM kept) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m)),
  c AS (SELECT x, y, m, coalesce(n, 0) AS n FROM g LEFT JOIN (SELECT x, y, m, count(*) AS n FROM kept GROUP BY ALL) USING (x, y, m)),
  steps AS (SELECT * FROM (SELECT unnest([-1, 0, 1]) AS dx), (SELECT unnest([-1, 0, 1]) AS dy), (SELECT unnest([-1, 0, 1]) AS dm)),
  near AS (SELECT x + dx AS x, y + dy AS y, CAST(m + to_months(CAST(dm AS INTEGER)) AS DATE) AS m, sum(n) AS s, count(*) AS k FROM c, steps GROUP BY 1, 2, 3),
  w AS (SELECT count(*) AS c, avg(n) AS mean, stddev_pop(n) AS d FROM c)
SELECT x AS cell_x, y AS cell_y, m AS month_start, n,
       CASE WHEN d > 0 AND c > k THEN (s - mean * k) / (d * sqrt((c * k - k * k) / (c - 1))) END AS z
FROM c JOIN near USING (x, y, m), w
"""
