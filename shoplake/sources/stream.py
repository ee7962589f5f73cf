"""Streaming readers for message topics.

On a cluster the topics come from the broker (``read_kafka``); offline, a
folder of message files with the same columns is read as a file stream
(``read_message_files``).  Both give topic, partition, offset, key, value,
ingest_time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import MESSAGE


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of message Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def starting_offsets(topic: str, positions: dict[int, int]) -> str:
    """The broker source's ``startingOffsets`` JSON for per-partition positions
    (inclusive), e.g. from the committed offsets of a consumer group."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(positions.items())}})


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A broker topic as a message stream.  ``start`` is 'earliest', 'latest'
    or a ``starting_offsets`` JSON."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ingest_time"))


def write_kafka(df: DataFrame, servers: str, checkpoint: str, topic_column: str = "target"):
    """Send each row to the topic it names, with a null key (streaming)."""
    out = df.select(F.col(topic_column).alias("topic"), F.lit(None).cast("string").alias("key"),
                    F.col("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())
