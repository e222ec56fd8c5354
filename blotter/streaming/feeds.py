"""Streaming jobs: de-duplication, hourly windows, late-arrival routing, running totals and file ingest.

Every job reads with a declared schema, keeps its progress (and any state)
in a checkpoint folder, and writes either through a file sink (exactly-once
by its commit log) or through ``foreachBatch`` into a folder per batch id,
which a replayed batch overwrites with identical content. A job can therefore
be stopped and restarted at any point without loss or double counting.

Re-delivered updates are exact copies of an earlier one, and changes arrive in any
order, at any distance. De-duplication therefore remembers every ``update_id`` it has
seen. The ids lie in a state store on disk (RocksDB), whose changes go to the
checkpoint, so memory does not follow their number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.typing import normalize_incidents
from blotter.schema import RAW_SCHEMA, UPDATES_SCHEMA
from blotter.sources.export_csv import CSV_READ_OPTIONS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# An update is late when it arrives more than this long after the change.
LATE_AFTER_SECONDS = 24 * 3600


@dataclass
class Trigger:
    """How a run consumes its source: everything available now, or every ``interval``."""

    available_now: bool = True
    interval: str | None = None
    max_files_per_trigger: int | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or "10 seconds")


def read_updates_stream(spark: SparkSession, source: str, trigger: Trigger) -> DataFrame:
    """The update feed as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_trigger)
    return reader.parquet(source)


def read_reports_stream(spark: SparkSession, source: str, trigger: Trigger) -> DataFrame:
    """The raw export as a stream of Parquet files, thirteen declared string columns."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_trigger)
    return reader.parquet(source)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let queries started from now on keep their state in RocksDB, unless the session names another store."""
    if not spark.conf.get(STATE_STORE, "").strip() or spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def dedupe_updates(stream: DataFrame) -> DataFrame:
    """Drop re-delivered updates, keeping the first arrival of each ``update_id``, however late a copy comes."""
    keep_state_on_disk(stream.sparkSession)
    return stream.dropDuplicates(["update_id"])


def _lag_seconds():
    return F.expr("timestampdiff(MICROSECOND, event_time, received_at)")


def late_rows(updates: DataFrame) -> DataFrame:
    """Updates that arrived more than a day after the change, with their lateness in whole seconds."""
    lag_us = _lag_seconds()
    return updates.where(lag_us > F.lit(LATE_AFTER_SECONDS * 1_000_000)).select(
        "update_id", "pd_id", "event_time", "received_at",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


def window_counts(updates: DataFrame) -> DataFrame:
    """On-time updates per source in hourly event-time windows aligned to whole hours."""
    on_time = updates.where(_lag_seconds() <= F.lit(LATE_AFTER_SECONDS * 1_000_000))
    return on_time.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "source") \
        .agg(F.count(F.lit(1)).alias("n"))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_update_windows(spark: SparkSession, source: str, counts_path: str, late_path: str,
                         checkpoint: str, trigger: Trigger = Trigger()):
    """Count on-time updates per hourly window and source; route late updates to a side table.

    De-duplication state lives in the checkpoint. Each micro-batch writes its
    window counts and its late rows into folders named by the batch id, so a
    replayed batch replaces its own output. The totals are the sums over
    batches (see :func:`read_window_counts`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs read the batch; keep it so the source and state are read once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            window_counts(batch).write.mode("overwrite").parquet(_batch_folder(counts_path, batch_id))
            late_rows(batch).write.mode("overwrite").parquet(_batch_folder(late_path, batch_id))
        finally:
            batch.unpersist()

    stream = dedupe_updates(read_updates_stream(spark, source, trigger))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_window_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Final hourly counts: the per-batch counts summed per (window_start, source)."""
    return spark.read.parquet(counts_path).groupBy("window_start", "source").agg(F.sum("n").alias("n"))


def read_late_updates(spark: SparkSession, late_path: str) -> DataFrame:
    """All late updates routed so far."""
    return spark.read.parquet(late_path).select(
        "update_id", "pd_id", "event_time", "received_at", "lateness_seconds")


def start_update_dedupe(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        trigger: Trigger = Trigger()):
    """Append each distinct update once to a Parquet table (file sink, exactly once)."""
    stream = dedupe_updates(read_updates_stream(spark, source, trigger))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return trigger.apply(writer).start()


def start_category_totals(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          trigger: Trigger = Trigger()):
    """Running row totals per category of the export stream; a complete snapshot per micro-batch.

    The totals are kept in the checkpointed state store (one entry per
    category); each batch publishes all of them into its own folder.
    """
    totals = read_reports_stream(spark, source, trigger).groupBy(F.col("Category").alias("category")) \
        .agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out_path, batch_id))

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_latest_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals published by the most recent micro-batch."""
    ids = _batch_ids(spark, out_path)
    if not ids:
        return spark.createDataFrame([], "category string, n bigint")
    return spark.read.parquet(_batch_folder(out_path, ids[-1])).select("category", "n")


def start_csv_ingest(spark: SparkSession, watch_folder: str, table_path: str, checkpoint: str,
                     trigger: Trigger = Trigger(max_files_per_trigger=1)):
    """Type every row of each new export CSV file in a folder, exactly once, into a Parquet table.

    Files are read with the declared thirteen-string schema; with
    ``enforceSchema`` off, each file's header must name the schema's columns,
    so a file whose header does not match fails instead of binding columns by
    position.
    """
    reader = (spark.readStream.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS)
              .option("enforceSchema", "false"))
    if trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_trigger)
    typed = normalize_incidents(reader.csv(watch_folder))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return trigger.apply(writer).start()


# Reference SQL (DuckDB) for the final results of the update-stream jobs.
_ONCE_SQL = "SELECT DISTINCT * FROM incident_updates"

UPDATE_DEDUPE_SQL = _ONCE_SQL

LATE_UPDATES_SQL = f"""
SELECT update_id, pd_id, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM ({_ONCE_SQL}) WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000
"""

WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, source, count(*) AS n
FROM ({_ONCE_SQL}) WHERE epoch_us(received_at) - epoch_us(event_time) <= 86400000000
GROUP BY 1, 2
"""

RUNNING_CATEGORY_TOTALS_SQL = "SELECT Category AS category, count(*) AS n FROM incident_reports GROUP BY 1"
