"""Consumer progress: committed positions, lag, resuming a topic, late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def committed_offsets(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): latest committed_at,
    ties to the larger offset; stale commits win when they are the latest.

    Columns: group_id, topic, partition, next_offset, committed_at, commits.
    """
    latest = F.max(F.struct("committed_at", "next_offset")).alias("latest")
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(latest, F.count(F.lit(1)).alias("commits"))
            .select("group_id", "topic", "partition", F.col("latest.next_offset").alias("next_offset"),
                    F.col("latest.committed_at").alias("committed_at"), "commits"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition of its topic.

    ``messages`` holds topic, partition, offset for all topics.  One scan:
    each message meets the groups reading its topic and their resume point
    for its partition (both tables are one row per group and partition,
    small next to the messages), then a map-side-combined aggregation gives
    the partition end and the count of messages at or after the resume
    point.  Partitions a group never committed count all their messages.
    """
    resume = committed_offsets(commits).select("group_id", "topic", "partition", "next_offset")
    groups = commits.select("group_id", "topic").distinct()
    behind = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return (messages.select("topic", "partition", "offset")
            .join(groups, "topic")
            .join(resume, ["group_id", "topic", "partition"], "left")
            .groupBy("group_id", "topic", "partition")
            .agg(F.max("next_offset").alias("next_offset"),
                 (F.max("offset") + 1).alias("end_offset"),
                 F.count(F.when(behind, F.lit(1))).alias("lag")))


def read_from_offsets(messages: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages at or after the group's resume point in each partition.

    Partitions the group never committed start at their earliest message.
    The resume points (one per partition) are joined to the messages
    without shuffling the messages.
    """
    starts = (committed_offsets(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic)))
              .select("partition", F.col("next_offset").alias("_start")))
    return (messages.join(F.broadcast(starts), "partition", "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .select(*messages.columns))


def late_rows(launches: DataFrame, delay_ms: int, bucket_seconds: int = 60) -> DataFrame:
    """Rows an event-time watermark of ``delay_ms`` would drop.

    For each row, ``ahead`` is the largest ``ts`` among rows with a strictly
    smaller ``ingest_time``; a row is late when ``ahead - ts > delay_ms``.

    The running maximum over all rows in receive order is computed in two
    levels so no task sees all rows: per distinct receive instant the max
    ts (map-side reduced); an exclusive prefix max over per-bucket maxima
    (one row per ``bucket_seconds`` of receive time, small); and within a
    bucket a window over its distinct receive instants, whose count is
    bounded by the bucket length at millisecond resolution.
    """
    bucket_us = bucket_seconds * 1_000_000
    per_instant = (launches.groupBy("ingest_time").agg(F.max("ts").alias("inst_max"))
                   .withColumn("bucket", F.floor(F.unix_micros("ingest_time") / F.lit(bucket_us))))
    per_bucket = per_instant.groupBy("bucket").agg(F.max("inst_max").alias("bucket_max"))
    before_bucket = per_bucket.withColumn(
        "prior_max", F.max("bucket_max").over(
            Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
    within = per_instant.withColumn(
        "in_bucket_prior", F.max("inst_max").over(
            Window.partitionBy("bucket").orderBy("ingest_time")
            .rowsBetween(Window.unboundedPreceding, -1)))
    ahead = (within.join(before_bucket.select("bucket", "prior_max"), "bucket")
             .select("ingest_time", F.greatest("prior_max", "in_bucket_prior").alias("ahead")))
    return (launches.join(ahead, "ingest_time")
            .filter(F.col("ahead").isNotNull() & ((F.col("ahead") - F.col("ts")) > F.lit(delay_ms)))
            .withColumn("behind_ms", F.col("ahead") - F.col("ts")))
