"""Batch readers for the raw tables.

A warehouse folder holds one Parquet dataset per raw table:
``app_logs``, ``trade_changes``, ``catalog_changes`` (messages with broker
columns) and ``consumer_offsets`` (offset commits).  Timestamps are read as
UTC instants whatever the writer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_LOGS = "app_logs"
TRADE_CHANGES = "trade_changes"
CATALOG_CHANGES = "catalog_changes"
CONSUMER_OFFSETS = "consumer_offsets"

# Topic names and the table holding each topic.
TOPIC_TABLES = {"app-log": APP_LOGS, "trade-cdc": TRADE_CHANGES, "catalog-cdc": CATALOG_CHANGES}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _as_instant(df: DataFrame, column: str) -> DataFrame:
    if dict(df.dtypes).get(column) == "timestamp_ntz":
        # A zone-less timestamp holds UTC wall-clock time.
        return df.withColumn(column, F.convert_timezone(F.lit("UTC"), F.current_timezone(),
                                                         F.col(column)).cast("timestamp"))
    return df


def read_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A message table: topic, partition, offset, key, value, ingest_time."""
    return _as_instant(spark.read.parquet(table_path(root, name)), "ingest_time")


def read_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset commits: group_id, topic, partition, next_offset, committed_at."""
    df = spark.read.parquet(table_path(root, CONSUMER_OFFSETS))
    return _as_instant(df, "committed_at")
