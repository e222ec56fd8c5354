"""Dense calendars for gap filling, built lazily from the data's own span.

The span (first and last day) is computed as scalar subqueries, so the
calendar is generated by Spark at run time with no value passing through the
Python driver, and its size is the number of days, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_folder


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a frame that several later steps read once, and cut its lineage.

    The frame is written to the shared checkpoint folder, so every reader
    (span subqueries, gap-filling joins, multi-pass order statistics) reads
    the stored rows instead of re-scanning and re-aggregating the source, and
    a lost executor does not force a recomputation from the raw scan.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def span(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Smallest and largest non-null value of ``col``, as columns of one scalar subquery.

    Both bounds come from a single aggregate that Spark evaluates once.
    """
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def day_span(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """First and last non-null day of ``date_col``, as scalar-subquery columns."""
    return span(df, date_col)


def day_calendar(anchor: DataFrame, first: Column, last: Column, name: str = "incident_date") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive (none when the span is empty).

    ``anchor`` is any one-row-producing frame of the same session; only its
    session is used to generate the calendar.
    """
    seed = anchor.sparkSession.range(1)
    return seed.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias(name)) \
        .where(F.col(name).isNotNull())


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0: consecutive months differ by one."""
    return year * 12 + (month - 1)


def month_calendar(anchor: DataFrame, first_index: Column, last_index: Column) -> DataFrame:
    """One row per month index from ``first_index`` to ``last_index``, with year and month."""
    seed = anchor.sparkSession.range(1)
    idx = seed.select(F.explode(F.sequence(first_index, last_index)).alias("month_idx"))
    return idx.select(
        "month_idx",
        F.floor(F.col("month_idx") / 12).cast("int").alias("incident_year"),
        (F.col("month_idx") % 12 + 1).cast("int").alias("incident_month"),
    )
