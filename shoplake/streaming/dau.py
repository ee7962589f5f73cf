"""Daily-active-device streams.

``dau_dedup`` emits each (day, device) once with bounded state: a 26-hour
event-time watermark outlasts a UTC day, so two launches of one device on
one day always meet in state, and state of days behind the watermark is
dropped.  ``start_dau_table`` keeps the exact DAU table instead: each
micro-batch is reduced to earliest launches and merged into the touched
day partitions, which a replay leaves unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import activity, logs
from shoplake.sinks.tables import merge_days, path_exists, write_batch

DAU_DELAY = "26 hours"


def dau_dedup(messages: DataFrame, delay: str = DAU_DELAY) -> DataFrame:
    """Launches deduplicated per (td, mid) within the watermark (streaming)."""
    launches = logs.flatten_launches(logs.decode_logs(messages))
    return (launches.filter(F.col("td").isNotNull())
            .withColumn("event_time", F.timestamp_millis(F.when(F.col("td").isNotNull(), F.col("ts"))))
            .withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["td", "mid"])
            .select(*activity.DAU_COLUMNS))


def start_dau_dedup(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    delay: str = DAU_DELAY) -> StreamingQuery:
    """Append deduplicated launches to Parquet under a checkpoint."""
    writer = (dau_dedup(messages, delay).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 seconds")
    return writer.start()


def start_dau_table(messages: DataFrame, table: str, checkpoint: str, rejects: str | None = None,
                    available_now: bool = True, on_batch=None) -> StreamingQuery:
    """Maintain the exact DAU table from a log stream.

    Each micro-batch is decoded (rejects go to the quarantine folder,
    replaced per batch), reduced to each device's earliest launch per day
    and merged into the day partitions.  Progress lives in the checkpoint,
    so a restart resumes after the last committed batch, and a batch
    replayed after a crash merges to the same table.  ``on_batch(batch_id)``,
    if given, is called after each batch's table write (for monitoring).
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = logs.launches_and_rejects(batch).persist()
        if rejects:
            write_batch(found.filter("reason is not null").select("partition", "offset", "reason", "value"), rejects, batch_id)
        first = activity.dau_first_launch(logs.flatten_launches(found.filter("reason is null")))
        merge_days(spark, first.select(*activity.DAU_COLUMNS), table, "td", ["mid"],
                   ["ts", "th", "uid", "ar", "ba", "ch", "md", "os", "vc"])
        found.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    writer = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 seconds")
    return writer.start()


def read_dau_table(spark: SparkSession, table: str) -> DataFrame | None:
    return spark.read.parquet(table).select(*activity.DAU_COLUMNS) if path_exists(spark, table) else None
