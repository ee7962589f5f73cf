"""Dimension tables kept current by streams of their own.

Each batch of changes is reduced to the last change per key and merged into one
table per dimension, by source position.  Tables are kept in buckets of neighbouring ids, of which
a batch rewrites those with changed rows.  Fact streams read the newest
snapshots in every batch, so they never parse dimension changes themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import cdc, dimensions
from shoplake.schemas import DIMENSION_TABLES
from shoplake.sinks.buckets import BucketTable, by_range, upsert
from shoplake.streaming.running import start


def dimension_table(spark: SparkSession, path: str, name: str) -> BucketTable:
    return BucketTable(spark, f"{path}/{name}", DIMENSION_TABLES[name], by_range("id", 100_000))


def _start(changes: DataFrame, order: list[str], tables: dict[str, str],
           decode: Callable[[DataFrame, str], DataFrame], path: str, checkpoint: str,
           available_now: bool, every: str) -> StreamingQuery:
    changes = changes.filter(F.col("table_name").isin(list(tables.values()))).drop("row")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        versions = dimensions.key_versions(batch, order, first_for=[]).persist()
        changed = {r.table_name for r in versions.select("table_name").distinct().collect()}

        def merge(name: str) -> None:
            upsert(dimension_table(batch.sparkSession, path, name), decode(versions, tables[name]), "id", "last_pos", batch_id)

        # The tables are small and independent; one after the other, they would mostly wait for the start of jobs.
        with ThreadPool(len(tables)) as pool:
            pool.map(inheritable_thread_target(batch.sparkSession)(merge), [name for name, table in tables.items() if table in changed])
        versions.unpersist()

    writer = changes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, changes.sparkSession, available_now, every)


def start_catalog_dimensions(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                             every: str = "5 seconds") -> StreamingQuery:
    """Keep the province, item, product, brand and category tables from catalog changes."""
    return _start(cdc.route_statement_changes(messages), dimensions.CATALOG_ORDER, dimensions.CATALOG_DIMENSIONS,
                  lambda versions, table: dimensions.dimension(versions, table, with_position=True),
                  path, checkpoint, available_now, every)


def start_user_dimension(messages: DataFrame, path: str, checkpoint: str, as_of: dt.date | str,
                         available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Keep the user table, with age bands as of a day, from trade changes."""
    return _start(cdc.route_row_changes(cdc.naming(messages, ["user_info"])), dimensions.TRADE_ORDER, {"user": "user_info"},
                  lambda versions, table: dimensions.dim_user(versions, as_of, with_position=True),
                  path, checkpoint, available_now, every)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Each item's product from the newest snapshots: ``sku_id``, ``spu_id``, ``spu_name``."""
    names = read_dimension(spark, path, "spu").select(F.col("id").alias("spu_id"), "spu_name")
    return read_dimension(spark, path, "sku").select(F.col("id").alias("sku_id"), "spu_id").join(names, "spu_id", "left")


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The current rows of one dimension; empty before its first change arrives."""
    return dimension_table(spark, path, name).read().drop("last_pos")
