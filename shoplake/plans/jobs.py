"""Batch jobs that write the warehouse tables, replay-safe.

Each job reads the raw tables under ``root`` and writes under ``target``.
Re-running a job over the same or a larger input gives the same tables:
wide rows replace their ``dt`` partitions, snapshots are keyed upserts,
the DAU table is merged per touched day.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timefmt import utc_date
from shoplake.operators import activity, audience, dimensions, leaderboards, logs
from shoplake.plans import batch
from shoplake.sinks.snapshots import merge_keyed
from shoplake.sinks.tables import merge_days, write_batch, write_text_by_day, write_topics
from shoplake.sources.tables import APP_LOGS, read_messages

# These jobs read all messages, so their output is one batch that a re-run replaces.
WHOLE = 0


def write_order_wide(spark: SparkSession, root: str, target: str) -> None:
    """The wide table, partitioned by ``dt``; a re-run replaces the days it writes."""
    (batch.order_wide(spark, root).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{target}/order_wide"))


def write_dimensions(spark: SparkSession, root: str, target: str, as_of=batch.DEFAULT_AS_OF) -> None:
    """Every dimension snapshot as a keyed table, upserted by id.

    Rows carry ``last_pos``, the source position of the change they come
    from; a newer change replaces a stored row, an older or repeated one
    does not.
    """
    versions = batch._Versions(spark, root, batch.USERS)
    for name, table in dimensions.CATALOG_DIMENSIONS.items():
        merge_keyed(spark, dimensions.dimension(versions.catalog, table, with_position=True),
                    f"{target}/dim_{name}", ["id"], ["last_pos"])
    merge_keyed(spark, dimensions.dim_user(versions.trade, as_of, with_position=True),
                f"{target}/dim_user", ["id"], ["last_pos"])


def write_consumed_users(spark: SparkSession, root: str, target: str) -> None:
    """Customer state keyed by user: a user's recorded first order never changes."""
    users = batch.consumed_users(spark, root)
    merge_keyed(spark, users, f"{target}/consumed_users", ["user_id"], ["first_order_id"], keep="first",
                existing_wins=True)


def write_dau(spark: SparkSession, root: str, target: str, group: str | None = batch.DAU_GROUP) -> None:
    """Merge launches into the day-partitioned DAU table and quarantine rejects.

    With ``group``, only messages at or after the group's committed position
    are read, as a restarted job would; the merge keeps each device's
    earliest launch, so overlapping reads add nothing.
    """
    messages = (batch.source_from_offsets(spark, root, group) if group
                else read_messages(spark, root, APP_LOGS))
    classified = logs.classify_logs(messages)
    rejects = classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
    merge_keyed(spark, rejects, f"{target}/_rejects/app_logs", ["partition", "offset"], ["offset"], existing_wins=True)
    first = activity.dau_first_launch(logs.flatten_launches(logs.decode_logs(messages)))
    merge_days(spark, first.select(*activity.DAU_COLUMNS), f"{target}/dau", "td", ["mid"],
               ["ts", "th", "uid", "ar", "ba", "ch", "md", "os", "vc"])


def write_log_split(spark: SparkSession, root: str, target: str) -> None:
    """Route raw logs to launch and common topics, archive raw text by day,
    and keep unparsable messages in quarantine."""
    routed = logs.split_logs(read_messages(spark, root, APP_LOGS))
    write_topics(routed.filter(F.col("route") != "reject").select("partition", "offset", "value",
                                                                  F.col("route").alias("target")),
                 f"{target}/topics", batch_id=WHOLE)
    write_text_by_day(routed, f"{target}/archive", "archive_day", batch_id=WHOLE)
    write_batch(routed.filter(F.col("route") == "reject"), f"{target}/_rejects/log_split", WHOLE)


def write_cdc_topics(spark: SparkSession, root: str, target: str) -> None:
    """Route both change sources to their ODS topics (one folder per target)."""
    write_topics(batch.maxwell_cdc_router(spark, root).withColumnRenamed("row", "value"), f"{target}/ods",
                 batch_id=WHOLE)
    write_topics(batch.canal_cdc_router(spark, root).withColumnRenamed("row", "value"), f"{target}/ods",
                 batch_id=WHOLE + 1)
    write_batch(batch.cdc_rejects(spark, root), f"{target}/_rejects/cdc", WHOLE)


def write_order_facts(spark: SparkSession, root: str, target: str) -> None:
    """Enriched order and line fact tables, keyed by id (first version wins)."""
    merge_keyed(spark, batch.order_info_enrich(spark, root), f"{target}/dwd_order_info", ["id"], ["id"],
                existing_wins=True)
    merge_keyed(spark, batch.order_detail_enrich(spark, root), f"{target}/dwd_order_detail", ["id"], ["id"],
                existing_wins=True)


def write_order_wide_as_of(spark: SparkSession, root: str, target: str) -> None:
    """All versions of the dimensions with their validity, and the wide table with attributes as of order time."""
    for name, table in {**dimensions.CATALOG_DIMENSIONS, "user": batch.USERS}.items():
        batch.dimension_history(spark, root, table).write.mode("overwrite").parquet(f"{target}/history_{name}")
    (batch.order_wide_as_of(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(f"{target}/order_wide_as_of"))


def write_day_summaries(spark: SparkSession, target: str, days: list[str] | None = None) -> None:
    """A summary of the active devices of each day of the DAU table, or of those ``days`` that late launches changed."""
    dau = spark.read.parquet(f"{target}/dau")
    if days is not None:
        dau = dau.filter(F.col("td").isin([F.lit(d).cast("date") for d in days]))
    (audience.day_summaries(dau).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("td").parquet(f"{target}/device_days"))


def write_spu_sums(spark: SparkSession, root: str, target: str) -> None:
    """Product revenue per hour, day, week and month."""
    leaderboards.store_sums(batch.spu_amount_deltas(spark, root), f"{target}/spu_sums", WHOLE)


def write_order_channels(spark: SparkSession, root: str, target: str) -> None:
    """Orders and their amount per day of creation and install channel."""
    (batch.order_channel(spark, root).groupBy(utc_date(F.col("create_time")).alias("dt"), "ch")
     .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
     .write.mode("overwrite").parquet(f"{target}/order_channels"))
