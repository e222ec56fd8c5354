"""Reminders of open cases that have had no change for 30 days, kept current while the update feed comes in.

Time is cut into periods as long as the wait. Only the last change that a case gets within a period can be followed by a wait
without changes, and such a wait ends in the next period. So a row for each case and period, with its first and last
time of receipt and the newest values by version, says all that reminders need. The stream keeps these rows as its state;
they are the same for any order, repetition and batching of the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.block_tables import BlockTable, incident_block
from blotter.streaming.feeds import Trigger, keep_state_on_disk, read_updates_stream
from blotter.streaming.upserts import INCIDENTS_PER_BLOCK

WAIT_HOURS = 30 * 24
#: A case's changes of one period: when they came, what the newest versions say, and when a reminder falls due if no later change came first.
PERIODS = ("pd_id bigint, period bigint, first_received timestamp_ntz, last_received timestamp_ntz, version int, deleted boolean, "
           "resolution string, resolution_version int, due_at timestamp_ntz")


def _table(spark: SparkSession, path: str, incidents_per_block: int = INCIDENTS_PER_BLOCK) -> BlockTable:
    return BlockTable(spark, path, PERIODS, incident_block(incidents_per_block))


def changes_by_period(updates: DataFrame) -> DataFrame:
    """One row for each case and period that has changes; ``period`` is its start in microseconds."""
    since = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    resolved = F.when(F.col("resolution").isNotNull(), F.col("version"))
    return updates.groupBy("pd_id", (since - F.pmod(since, F.lit(WAIT_HOURS * 3_600_000_000))).alias("period")).agg(
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"), F.max("version").alias("version"),
        F.max_by(F.col("op") == "DELETE", F.col("version")).alias("deleted"),
        F.max_by("resolution", resolved).alias("resolution"), F.max(resolved).alias("resolution_version"))


def with_due_times(periods: DataFrame) -> DataFrame:
    """Combine rows of the same case and period, and set ``due_at`` where a period leaves an open case without changes for the whole wait."""
    whole = periods.groupBy("pd_id", "period").agg(
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"),
        F.max("version").alias("version"), F.max_by("deleted", "version").alias("deleted"),
        F.max_by("resolution", "resolution_version").alias("resolution"), F.max("resolution_version").alias("resolution_version"))
    case = Window.partitionBy("pd_id").orderBy("period")
    so_far = case.rowsBetween(Window.unboundedPreceding, 0)
    resolution = F.max(F.when(F.col("resolution").isNotNull(), F.struct("resolution_version", "resolution"))).over(so_far)["resolution"]
    deleted = F.max(F.struct("version", "deleted")).over(so_far)["deleted"]
    due_at = F.col("last_received") + F.make_dt_interval(hours=F.lit(WAIT_HOURS))
    following = F.lead("first_received").over(case)
    waits = ~deleted & (resolution.isNull() | (resolution == "NONE")) & (following.isNull() | (following > due_at))
    return whole.withColumn("due_at", F.when(waits, due_at))


def start_case_reminders(spark: SparkSession, source: str, base: DataFrame, table_path: str, checkpoint: str,
                         trigger: Trigger = Trigger(), incidents_per_block: int = INCIDENTS_PER_BLOCK):
    """Keep the reminders at ``table_path`` current from the update stream; ``base`` holds the reported ``pd_id, resolution``.

    State and progress lie in ``checkpoint``. A micro-batch rewrites the blocks of the cases that it touches, so a reminder
    that a late change disproves goes, and a batch that runs again after a stop gives the same table.
    """
    keep_state_on_disk(spark)
    table = _table(spark, table_path, incidents_per_block)
    if not table.started():
        known = {"pd_id": F.col("pd_id"), "version": F.lit(0), "deleted": F.lit(False), "resolution": F.col("resolution"),
                 "resolution_version": F.when(F.col("resolution").isNotNull(), F.lit(0))}
        kinds = [column.split() for column in PERIODS.split(", ")]
        table.start(base.select(*[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds]))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.change(batch.withColumn("due_at", F.lit(None).cast("timestamp_ntz")), with_due_times, batch_id)

    writer = changes_by_period(read_updates_stream(spark, source, trigger)).writeStream.outputMode("update")
    return trigger.apply(writer.foreachBatch(write).option("checkpointLocation", checkpoint)).start()


def read_reminders(spark: SparkSession, table_path: str) -> DataFrame:
    """Reminders that are due by the newest change received: ``pd_id, last_received, due_at``."""
    periods = _table(spark, table_path).read()
    return periods.where(F.col("due_at") <= periods.agg(F.max("last_received")).scalar()).select("pd_id", "last_received", "due_at")


# Reference SQL (DuckDB): the state after each change from all changes received by then.
CASE_REMINDERS_SQL = """
WITH u AS (SELECT DISTINCT pd_id, version, op, resolution, received_at FROM incident_updates),
  r AS (SELECT DISTINCT CAST(PdId AS BIGINT) AS pd_id, Resolution AS resolution FROM incident_reports),
  s AS (SELECT c.pd_id, c.received_at, arg_max(p.op, p.version) AS op,
               arg_max(p.resolution, p.version) FILTER (WHERE p.resolution IS NOT NULL) AS resolution
        FROM (SELECT DISTINCT pd_id, received_at FROM u) c JOIN u p ON p.pd_id = c.pd_id AND p.received_at <= c.received_at GROUP BY 1, 2)
SELECT s.pd_id, s.received_at AS last_received, s.received_at + INTERVAL 720 HOUR AS due_at
FROM s LEFT JOIN r ON r.pd_id = s.pd_id
WHERE s.op <> 'DELETE' AND coalesce(s.resolution, r.resolution, 'NONE') = 'NONE'
  AND s.received_at + INTERVAL 720 HOUR <= (SELECT max(received_at) FROM u)
  AND NOT EXISTS (SELECT 1 FROM u n WHERE n.pd_id = s.pd_id AND n.received_at > s.received_at AND n.received_at <= s.received_at + INTERVAL 720 HOUR)
"""
