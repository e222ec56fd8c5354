"""Filling missing and malformed values of incident rows from what else is known about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.operators.spatial import locate_points
from blotter.plans.typing import distinct_rows, typed_columns
from blotter.schema import RAW_COLUMNS


def lenient_date(text: str) -> Column:
    """A real date written with one-digit months or days, or as ``yyyy-MM-dd``; else null."""
    year_first = F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(F.when(F.col(text).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "M/d/yyyy")), year_first)


def lenient_hour(text: str) -> Column:
    """The hour of a time whose hour may have one digit; else null."""
    return F.when(F.col(text).rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"), F.split_part(F.col(text), F.lit(":"), F.lit(1)).cast("int"))


def _usable_point() -> Column:
    return F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~P.is_placeholder_point(F.col("lon"), F.col("lat"))


def usual_points(rows: DataFrame) -> DataFrame:
    """The most frequent usable point of each address, the smallest of equals, as ``address, usual``.

    Points are counted before an address is looked at as a whole, so a busy one costs a row for each point of it.
    """
    counts = rows.where(_usable_point() & F.col("address").isNotNull()).groupBy("address", "lon", "lat").agg(F.count("*").alias("n"))
    return counts.groupBy("address").agg(F.min_by(F.struct("lon", "lat"), F.struct(-F.col("n"), "lon", "lat")).alias("usual"))


def repair_incidents(raw: DataFrame, codes: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per offense row id with its values repaired, and ``repairs``: which of them were filled or replaced, alphabetically.

    Dates and hours are read again less strictly. A missing category comes from the offense code. A missing or placeholder point
    becomes the most frequent point of the same address, and a missing district the one that holds the resulting point.
    """
    rows = distinct_rows(raw.select(*RAW_COLUMNS)).select(
        *typed_columns(), lenient_date("Date").alias("other_date"), lenient_hour("Time").alias("other_hour"),
        *[F.when(P.clean_label(c) != "", P.clean_label(c)).alias(f"clean_{c}") for c in ("Category", "PdDistrict")], P.offense_code("PdId").alias("offense_code"))
    by_code = codes.select("offense_code", P.clean_label("category").alias("code_category"))
    known = rows.join(by_code, "offense_code", "left").join(usual_points(rows), "address", "left")
    usable = _usable_point()
    filled = known.select(
        "pd_id", F.coalesce("incident_date", "other_date").alias("incident_date"), F.coalesce("incident_hour", "other_hour").alias("incident_hour"),
        F.coalesce("clean_Category", "code_category").alias("category"), F.col("clean_PdDistrict").alias("stated"),
        *[F.when(usable, F.col(c)).otherwise(F.col(f"usual.{c}")).alias(c) for c in ("lon", "lat")],
        F.array(F.when(F.col("clean_Category").isNull() & F.col("code_category").isNotNull(), "category"),
                F.when(F.col("incident_date").isNull() & F.col("other_date").isNotNull(), "incident_date"),
                F.when(F.col("incident_hour").isNull() & F.col("other_hour").isNotNull(), "incident_hour"),
                F.when(~usable & F.col("usual").isNotNull(), "point")).alias("repairs"))
    located = locate_points(filled, districts, "lon", "lat", "district_id", "boundary", "located", label_col="district")
    district = F.when(F.col("stated").isNull() & F.col("located").isNotNull(), "district")
    return located.select("pd_id", "incident_date", "incident_hour", "category", F.coalesce("stated", "located").alias("district"), "lon", "lat",
                          F.array_sort(F.array_compact(F.array_append("repairs", district))).alias("repairs"))
