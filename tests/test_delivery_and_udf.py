"""Capped delivery to the client, SQL over a named view, and user Python functions."""

import pytest
from pyspark.sql import types as T

from blotter.plans import basics
from blotter.sources.sinks import ResultTooLarge, collect_capped


def test_capped_delivery_refuses_oversized(spark):
    df = spark.range(10)
    assert len(collect_capped(df, 10)) == 10
    with pytest.raises(ResultTooLarge):
        collect_capped(df, 9)
    assert basics.deliver_capped(spark, df.orderBy("id"), 10).collect()[3].id == 3


def test_sql_over_view_with_args(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",)], "district string")
    out = basics.sql_over_incidents(spark, df, "SELECT district, count(*) AS n FROM incidents "
                                    "WHERE district = :d GROUP BY 1", args={"d": "A"})
    assert [(r.district, r.n) for r in out.collect()] == [("A", 2)]


def test_python_function_column_passes_nulls(spark):
    df = spark.createDataFrame([("07:05",), (None,), ("7:05",)], "Time string")
    out = basics.python_function_column(df, "Time", basics.part_of_day, T.StringType(), name="h")
    assert [r.h for r in out.collect()] == ["morning", None, "unknown"]
