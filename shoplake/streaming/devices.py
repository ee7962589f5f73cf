"""Active, new and returning devices per day, corrected when launches come late."""

from __future__ import annotations

import pyspark.cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplake.operators import logs
from shoplake.sinks.buckets import BucketTable, add_up, by_range
from shoplake.sinks.tables import write_batch
from shoplake.streaming import device_state

pyspark.cloudpickle.register_pickle_by_value(device_state)


def day_totals(spark: SparkSession, output: str) -> BucketTable:
    return BucketTable(spark, f"{output}/days", device_state.CHANGES, by_range("day", 100))


def _figures(days: DataFrame) -> DataFrame:
    return days.select(F.date_from_unix_date("day").alias("td"), "dau", "new_devices",
                       (F.col("dau") - F.col("new_devices")).alias("returning"))


def start_new_devices(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      every: str = "4 seconds") -> StreamingQuery:
    """Count devices per UTC day from a log stream.

    Keyed state remembers every device and its days, so a launch counts once however often and late it
    comes.  After each batch, the days that changed are published with their new figures, under ``published`` by batch id.
    """
    launches = logs.flatten_launches(logs.decode_logs(messages)).filter("td is not null")
    changes = launches.select("mid", F.unix_date("td").alias("day")).groupBy("mid").applyInPandasWithState(
        device_state.day_changes, device_state.CHANGES, device_state.STATE, "append", GroupStateTimeout.NoTimeout)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("day").agg(F.sum("dau").alias("dau"), F.sum("new_devices").alias("new_devices"))
        write_batch(_figures(add_up(day_totals(batch.sparkSession, output), sums, ["day"], batch_id)), f"{output}/published", batch_id)

    writer = changes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def read_day_figures(spark: SparkSession, output: str) -> DataFrame:
    """The current figures of all days: ``td``, ``dau``, ``new_devices``, ``returning``."""
    return _figures(day_totals(spark, output).read())
