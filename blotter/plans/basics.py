"""Building blocks exposed as queries: text slices, labels, previews, SQL and Python columns."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import text as TX
from blotter.operators.counting import preview
from blotter.plans.typing import distinct_rows, with_typed
from blotter.sources.sinks import collect_capped
from blotter.functions.parsing import row_id
from blotter.runtime import ship_by_value


def text_slices(raw: DataFrame) -> DataFrame:
    """Month, month-day, year and hour cut from the raw text, one row per offense row id."""
    rows = distinct_rows(raw.select("PdId", "Date", "Time"))
    return rows.select(
        row_id("PdId").alias("pd_id"),
        TX.month_text("Date").alias("month_text"),
        TX.month_day_text("Date").alias("month_day_text"),
        TX.year_tail_text("Date").alias("year_text"),
        TX.hour_text("Time").alias("hour_text"),
        TX.hour_label("Time").alias("hour_label"),
    )


TEXT_SLICES_SQL = """
SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, substr(Date, 1, 2) AS month_text,
       substr(Date, 1, 5) AS month_day_text, substr(Date, 7) AS year_text,
       substr(Time, 1, 2) AS hour_text, split_part(Time, ':', 1) AS hour_label
FROM incident_reports
"""


def month_year_labels(raw: DataFrame) -> DataFrame:
    """A month-year label and a numeric year from the raw date text, one row per offense row id."""
    rows = distinct_rows(raw.select("PdId", "Date"))
    return rows.select(
        row_id("PdId").alias("pd_id"),
        TX.month_label("Date").alias("month_label"),
        TX.year_value("Date").alias("year_value"),
    )


MONTH_YEAR_LABELS_SQL = """
SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id,
       CASE WHEN split_part(Date, '/', 1) <> '' AND split_part(Date, '/', 3) <> ''
            THEN split_part(Date, '/', 1) || '/' || split_part(Date, '/', 3) END AS month_label,
       TRY_CAST(NULLIF(split_part(Date, '/', 3), '') AS INTEGER) AS year_value
FROM incident_reports
"""


def preview_rows(typed: DataFrame, rows: int = 5) -> DataFrame:
    """The first typed rows ordered by row id (a top-n, not a full sort)."""
    return preview(typed, rows, [F.asc_nulls_last("pd_id")])


PREVIEW_ROWS_SQL = with_typed("SELECT * FROM typed ORDER BY pd_id NULLS LAST LIMIT 5")


def deliver_capped(spark: SparkSession, result: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Deliver an aggregated result to the client, failing when it exceeds ``max_rows``.

    The delivered pandas rows are turned back into a DataFrame with the same
    schema and order, so the delivery can be chained and checked.
    """
    local: pd.DataFrame = collect_capped(result, max_rows)
    return spark.createDataFrame(local, schema=result.schema)


def sql_over_incidents(spark: SparkSession, typed: DataFrame, sql: str,
                       view: str = "incidents", args: dict | None = None) -> DataFrame:
    """Register the typed table under ``view`` (replacing an earlier binding) and run SQL over it.

    ``args`` binds named parameters (``:name``) in the SQL text.
    """
    typed.createOrReplaceTempView(view)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


# A standing question in SQL: incidents per district, busiest first, by position.
DISTRICTS_BY_SQL = (
    "SELECT district, COUNT(*) AS n FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"
)

SQL_OVER_INCIDENTS_SQL = with_typed(
    "SELECT district, COUNT(*) AS n FROM typed GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"
)


def python_function_column(df: DataFrame, column: str, fn: Callable, return_type: T.DataType,
                           name: str | None = None) -> DataFrame:
    """Append ``fn(column)`` computed by a user's Python function, for every row.

    The function runs as an Arrow-batched Python UDF (values travel between the
    JVM and Python in columnar batches). A null input gives null without
    calling ``fn``. Prefer built-in column functions where one exists.
    """
    def guarded(value):
        return None if value is None else fn(value)

    ship_by_value(fn)
    udf = F.udf(guarded, return_type, useArrow=True)
    return df.withColumn(name or f"{column}_fn", udf(F.col(column)))


def part_of_day(time_text: str) -> str:
    """Night, morning, afternoon or evening of an ``HH:mm`` time; ``unknown`` for other text."""
    hour = time_text[:2]
    if len(time_text) != 5 or not hour.isdigit() or int(hour) > 23:
        return "unknown"
    return ("night", "morning", "afternoon", "evening")[int(hour) // 6]
