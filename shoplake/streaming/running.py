"""Starting streams with as many state partitions as the cluster can work on at once.

A stateful stream opens and saves one state store for each partition, operator and batch, however few rows they hold.
With far more partitions than cores, batches spend most of their time on that.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"
#: An elastic cluster may have few cores when a stream starts; a stream's state can't be dealt anew later.
LEAST = 8


def state_partitions(spark: SparkSession) -> int:
    """One for each core, but no more than the session's shuffle partitions."""
    return min(int(spark.conf.get(PARTITIONS)), max(spark.sparkContext.defaultParallelism, LEAST))


def start(writer: DataStreamWriter, spark: SparkSession, available_now: bool, every: str) -> StreamingQuery:
    """Start a stream; its batches shuffle into ``state_partitions``, and the session keeps its own setting.

    A stream that has a checkpoint keeps the number it began with.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(state_partitions(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)
