"""Writing result tables and delivering small results to the client."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.session import job_folder


class ResultTooLarge(RuntimeError):
    """Raised when a result meant for the client exceeds its row cap."""


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` makes a rerun replace it instead of appending."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table by its declared schema, which also holds for a table without rows."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return a reader of the written table.

    Later steps read files that every executor can reach, so lost executors cost no recomputation,
    and a result used by several steps is computed once.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_capped(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Deliver a small result to the client as pandas, refusing results above ``max_rows``.

    Only ``max_rows + 1`` rows ever leave the executors, so an oversized result
    fails fast instead of being silently cut.
    """
    if max_rows < 0:
        raise ValueError("max_rows must be >= 0")
    head = df.limit(max_rows + 1).toPandas()
    if len(head) > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows; refusing to deliver it")
    return head
