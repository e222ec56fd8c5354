"""A stored monthly summary of incidents that deliveries of reports and changes keep current.

Two tables lie in one folder: what is known of each row id, in blocks of neighbouring incident numbers, and the summary, in
blocks of one month. A delivery rewrites the blocks of the row ids that it names. What these rows counted before and
count now gives the difference for each month, and only months with a difference are written again. The delivery's name is recorded
last; if a run fails before that, its rerun starts from the state before it and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.plans.typing import distinct_by_row_id
from blotter.plans.updates import fold_updates, refold
from blotter.sources.block_tables import BlockTable, incident_block
from blotter.sources.sinks import write_table

INCIDENTS_PER_BLOCK = 10_000
KNOWN = ("pd_id bigint, version int, deleted boolean, category string, category_version int, resolution string, resolution_version int, "
         "incident_date date, district string")
SUMMARY = "month_start date, district string, category string, n bigint, n_arrest bigint"
DELIVERIES = "delivery string, number int"


def _summary(spark: SparkSession, folder: str) -> BlockTable:
    return BlockTable(spark, f"{folder}/summary", SUMMARY, F.year("month_start") * 12 + F.month("month_start"))


def _reported(raw: DataFrame) -> DataFrame:
    rows = distinct_by_row_id(raw, category=F.col("Category"), resolution=F.col("Resolution"), incident_date=P.strict_date("Date"), district=P.clean_label("PdDistrict"))
    since = lambda c: F.when(F.col(c).isNotNull(), F.lit(0)).alias(f"{c}_version")
    return rows.select("*", F.lit(0).alias("version"), F.lit(False).alias("deleted"), since("category"), since("resolution"))


def _combined(rows: DataFrame) -> DataFrame:
    return refold(rows, F.max("incident_date").alias("incident_date"), F.max("district").alias("district"))


def _counts(known: DataFrame, sign: int) -> DataFrame:
    """The summary's rows for some row ids, added (``sign`` 1) or taken away (-1). Rows without a report have no date yet."""
    return known.where("NOT deleted AND incident_date IS NOT NULL").select(
        F.trunc("incident_date", "month").alias("month_start"), "district", P.clean_label("category").alias("category"),
        F.lit(sign).alias("n"), (P.starts_with_arrest("resolution").cast("int") * sign).alias("n_arrest"))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month_start", "district", "category").agg(F.sum("n").alias("n"), F.sum("n_arrest").alias("n_arrest"))


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries applied so far, with their running numbers."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/deliveries")
    known = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(DELIVERIES).parquet(f"{folder}/deliveries") if known else spark.createDataFrame([], DELIVERIES)


def apply_delivery(spark: SparkSession, delivery: str, raw: DataFrame, updates: DataFrame, folder: str, incidents_per_block: int = INCIDENTS_PER_BLOCK) -> bool:
    """Bring the summary in ``folder`` up to date with one delivery of report rows and changes, and record it by name.

    Returns whether it was applied: a recorded delivery is skipped. Rows that came before under another name change nothing
    either, and a change may come before its report. One run at a time may write to a folder.
    """
    applied = deliveries(spark, folder)
    last, repeated = applied.agg(F.coalesce(F.max("number"), F.lit(0)), F.coalesce(F.bool_or(F.col("delivery") == delivery), F.lit(False))).first()
    if repeated:
        return False
    number = last + 1
    rows = BlockTable(spark, f"{folder}/incidents", KNOWN, incident_block(incidents_per_block))
    touched = rows.change(_reported(raw).unionByName(fold_updates(updates), allowMissingColumns=True), _combined, number)
    before, after = rows.blocks(touched, before=number), rows.blocks(touched, before=number + 1)
    difference = _added_up(_counts(after, 1).unionByName(_counts(before, -1))).where("n <> 0 OR n_arrest <> 0")
    _summary(spark, folder).change(difference, _added_up, number)
    write_table(spark.createDataFrame([(delivery, number)], DELIVERIES).coalesce(1), f"{folder}/deliveries", mode="append")
    return True


def read_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents (``n``) and those solved by arrest per month, district and category, after the newest delivery."""
    return _summary(spark, folder).read().where("n > 0")
