"""The incident table kept current from the update stream, rewriting only what a micro-batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.updates import fold_updates, refold
from blotter.sources.block_tables import BlockTable, incident_block
from blotter.streaming.feeds import Trigger, read_updates_stream

INCIDENTS_PER_BLOCK = 10_000
#: State of a row id: its newest values with the versions that set them, and whether its newest version deletes it.
STATE = "pd_id bigint, version int, deleted boolean, category string, category_version int, resolution string, resolution_version int"


def _table(spark: SparkSession, path: str, incidents_per_block: int = INCIDENTS_PER_BLOCK) -> BlockTable:
    return BlockTable(spark, path, STATE, incident_block(incidents_per_block))


def reported_state(base: DataFrame) -> DataFrame:
    """The state of ``pd_id, category, resolution`` rows before any change: version 0 set all of their values."""
    since = lambda c: F.when(F.col(c).isNotNull(), F.lit(0)).alias(f"{c}_version")
    return base.select("pd_id", F.lit(0).alias("version"), F.lit(False).alias("deleted"), "category", since("category"), "resolution", since("resolution"))


def start_update_upserts(spark: SparkSession, source: str, base: DataFrame, table_path: str, checkpoint: str,
                         trigger: Trigger = Trigger(), incidents_per_block: int = INCIDENTS_PER_BLOCK):
    """Merge the update stream into the table at ``table_path``, which starts as ``base`` (``pd_id, category, resolution``).

    The merge takes the newest value by version and is the same however often and in which order a change comes, so the
    table does not depend on batches, copies, stops and restarts. ``incidents_per_block`` must stay the same for a table.
    """
    table = _table(spark, table_path, incidents_per_block)
    if not table.started():
        table.start(reported_state(base))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.change(fold_updates(batch), refold, batch_id)

    writer = read_updates_stream(spark, source, trigger).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_published_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as of the newest finished batch: ``pd_id, category, resolution, version`` of all rows that exist."""
    return _table(spark, table_path).read().where("NOT deleted").select("pd_id", "category", "resolution", "version")
