"""Order streams: join, line deduplication, allocation, first orders,
per-batch dimension refresh and product deltas.

Orders and lines arrive as row-level change streams.  The order-line join
is a watermarked stream-stream interval join on creation time.  Each
order enters the join once (its first version), and each joined line is
emitted once.  Allocation keeps two running sums per order in checkpointed
state; product deltas are aggregated per micro-batch and committed with
the batch id, so a replay writes them once.
"""

from __future__ import annotations

import pyspark.cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplake.functions import jsonpath as J
from shoplake.operators import cdc, orders, products
from shoplake.sinks.buckets import BucketTable, by_range
from shoplake.sinks.tables import read_batches, resolve, write_batch, write_topics
from shoplake.streaming import allocation_state, first_version_state
from shoplake.streaming.dimensions import read_dimension, read_products
from shoplake.streaming.running import start

# The per-order state functions run in Python workers; ship their modules'
# code with the task so executors need no installed copy of this package.
pyspark.cloudpickle.register_pickle_by_value(allocation_state)
pyspark.cloudpickle.register_pickle_by_value(first_version_state)

ORDER_FACT_TOPIC = "DWD_ORDER_INFO"

JOIN_WITHIN_SECONDS = 10
DELAY = "1 minute"
WIDE_STREAM_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_num",
    "sku_price", "benefit_reduce_amount", "original_total_amount", "feight_fee",
    "final_total_amount", "spu_id", "spu_name"]


def order_stream(messages: DataFrame) -> DataFrame:
    """Decoded order versions from a trade change stream."""
    return orders.order_rows(cdc.route_row_changes(messages))


def line_stream(messages: DataFrame) -> DataFrame:
    """Decoded order-line versions from a trade change stream."""
    return orders.line_rows(cdc.route_row_changes(messages))


def first_versions(messages: DataFrame, tables: list[str]) -> DataFrame:
    """The first version of each row of ``tables`` by source position, once, from a trade change stream.

    State remembers which rows have passed, so the order in which files or tasks deliver a batch
    doesn't matter.  It is kept for blocks of neighbouring ids.  ``row`` is the whole message; ``message_images`` reads
    the row images, so those of later versions are never read.
    """
    changes = cdc.keyed_row_changes(messages, tables).select(
        "table_name", "id", "partition", "offset", F.unix_micros("ingest_time").alias("ingest_micros"), F.col("value").alias("row"))
    keyed = changes.withColumn("block", F.shiftright("id", first_version_state.BLOCK_BITS))
    return keyed.groupBy("table_name", "block").applyInPandasWithState(
        first_version_state.first_version, first_version_state.FIRST_VERSION, first_version_state.PASSED, "append",
        GroupStateTimeout.NoTimeout)


def _routed(versions: DataFrame, data: Column) -> DataFrame:
    return versions.select("table_name", "id", "partition", "offset",
                           F.timestamp_micros("ingest_micros").alias("ingest_time"), data.alias("data"))


def message_images(versions: DataFrame) -> DataFrame:
    """The rows of ``first_versions`` as routed changes, ready for ``order_rows`` and ``line_rows``."""
    return _routed(versions, J.node(F.parse_json("row"), "$.data"))


def row_images(versions: DataFrame) -> DataFrame:
    """Logged first versions, whose ``row`` is the row image alone, as routed changes."""
    return _routed(versions, F.parse_json("row"))


def start_first_versions(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         every: str = "4 seconds") -> StreamingQuery:
    """Log each order and order line once, in its first version; the join streams read this log."""
    firsts = first_versions(messages, ["order_info", "order_detail"])
    writer = (firsts.withColumn("row", J.text(F.parse_json("row"), "$.data")).writeStream.format("parquet")
              .partitionBy("table_name").option("path", path).option("checkpointLocation", checkpoint))
    return start(writer, messages.sparkSession, available_now, every)


def read_first_versions(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The logged orders and order lines as two streams."""
    log = row_images(spark.readStream.schema(first_version_state.FIRST_VERSION).parquet(path))
    return orders.order_rows(log), orders.line_rows(log)


def join_streams(order_s: DataFrame, line_s: DataFrame, within_seconds: int = JOIN_WITHIN_SECONDS,
                 delay: str = DELAY, watermarked: bool = False) -> DataFrame:
    """Interval join of order and line streams on creation time.

    Both sides carry a watermark of ``delay`` on ``create_time``, which
    bounds the join state.  Output columns are prefixed ``o_`` and ``l_``;
    the line's event-time column is dropped so later stateful steps see
    one event time (the order's).
    """
    o = order_s if watermarked else order_s.withWatermark("create_time", delay)
    line = line_s if watermarked else line_s.withWatermark("create_time", delay)
    o = o.select([F.col(c).alias(f"o_{c}") for c in o.columns])
    line = line.select([F.col(c).alias(f"l_{c}") for c in line.columns])
    bound = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((F.col("l_order_id") == F.col("o_id"))
            & (F.col("l_create_time") >= F.col("o_create_time") - bound)
            & (F.col("l_create_time") <= F.col("o_create_time") + bound))
    return line.join(o, cond, "inner")


def joined_pairs(joined: DataFrame) -> DataFrame:
    """The pair columns of a joined stream (line id, order id, both times, gap)."""
    return joined.select(
        F.col("l_id").alias("order_detail_id"), F.col("l_order_id").alias("order_id"),
        F.col("o_create_time").alias("order_create_time"),
        F.col("l_create_time").alias("line_create_time"),
        (F.unix_millis("l_create_time") - F.unix_millis("o_create_time")).alias("gap_ms"))


def first_seen(stream: DataFrame, key: str, delay: str = DELAY) -> DataFrame:
    """Keep the first arriving row per key within the watermark on create_time."""
    return stream.withWatermark("create_time", delay).dropDuplicatesWithinWatermark([key])


def dedup_lines(order_s: DataFrame, line_s: DataFrame, within_seconds: int = JOIN_WITHIN_SECONDS,
                delay: str = DELAY) -> DataFrame:
    """Each joined line once, carrying the first version of its order.

    Feed it from ``read_first_versions``: then each order and line arrives
    once, in its first version by source position.  Other inputs are reduced
    to the version that arrives first, so a later status update never
    re-enters the join.  Joined rows are deduplicated by line id within the
    watermark.
    """
    o = first_seen(order_s, "id", delay)
    line = first_seen(line_s, "id", delay)
    joined = join_streams(o, line, within_seconds, delay, watermarked=True)
    wide = joined.select(
        F.col("l_id").alias("order_detail_id"), F.col("l_order_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"), F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"), F.col("l_sku_id").alias("sku_id"),
        F.col("l_sku_num").alias("sku_num"), F.col("l_order_price").alias("sku_price"),
        F.col("o_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("o_original_total_amount").alias("original_total_amount"),
        F.col("o_feight_fee").alias("feight_fee"), F.col("o_final_total_amount").alias("final_total_amount"),
        F.col("l_sku_id").alias("_sku"), F.col("l_ingest_time").alias("ingest_time"))
    return wide.dropDuplicatesWithinWatermark(["order_detail_id"])


# ---------------------------------------------------------------- allocation state

def allocate_stream(lines: DataFrame) -> DataFrame:
    """Allocate streamed wide lines with running sums per order, kept for blocks of neighbouring orders."""
    keyed = lines.withColumn("block", F.shiftright("order_id", allocation_state.BLOCK_BITS))
    return keyed.groupBy("block").applyInPandasWithState(
        allocation_state.allocate_group, allocation_state.ALLOCATED_SCHEMA,
        allocation_state.ALLOCATION_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_allocation(order_s: DataFrame, line_s: DataFrame, allocated_path: str, deltas_path: str,
                     checkpoint: str, dimensions_path: str, available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Join, deduplicate and allocate lines; commit allocated lines and
    product deltas per micro-batch together with the batch id.

    Products come from the newest snapshots under ``dimensions_path``, read again in every batch.  A replayed
    batch overwrites its own partitions, so the allocation output and the deltas are written exactly once.
    """
    allocated = allocate_stream(dedup_lines(order_s, line_s))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        skus = read_products(spark, dimensions_path).withColumnRenamed("sku_id", "_sku")
        enriched = batch.join(skus, batch["sku_id"] == skus["_sku"], "left").drop("_sku", "ingest_time")
        write_batch(enriched, allocated_path, batch_id)
        write_batch(products.spu_amount_deltas(enriched), deltas_path, batch_id)
        batch.unpersist()

    writer = allocated.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, order_s.sparkSession, available_now, every)


# ---------------------------------------------------------------- first orders

def consumed_users(spark: SparkSession, path: str) -> BucketTable:
    """The customers who have ordered, with their first order, in buckets of neighbouring user ids."""
    return BucketTable(spark, path, "user_id long, if_consumed string, first_order_id long", by_range("user_id", 100_000))


def record_first_orders(batch: DataFrame, state_path: str, batch_id: int) -> DataFrame:
    """Flag a batch's orders and record the first order of each user new to the state.

    Only buckets with users of the batch are read, and only those with new users written: mostly the
    newest.  A replay starts from the state before the batch and records the same rows.
    """
    table = consumed_users(batch.sparkSession, state_path)
    firsts = orders.first_order_ids(batch).persist()
    asked = table.touched(firsts)
    new = (firsts.join(table.read(asked, before=batch_id), "user_id", "left_anti")
           .select("user_id", F.lit("1").alias("if_consumed"), "first_order_id"))
    grown = table.touched(new)
    table.replace(table.read(grown, before=batch_id).unionByName(new), grown, batch_id)
    firsts.unpersist()
    return orders.flag_first_orders(batch, table.read(asked))


def start_first_orders(order_s: DataFrame, output_path: str, state_path: str, checkpoint: str,
                       available_now: bool = True, every: str = "4 seconds") -> StreamingQuery:
    """Flag first orders across batches, remembering customers in a state table.

    Per batch: each user not yet in the state gets the batch's earliest
    order (smallest create_time, id) as first order and is recorded with
    that order id; every order is '1' exactly when it is its user's
    recorded first order.  Output rows are written under the batch id, so a
    replay rewrites the same rows.  The output table is an
    append log of versions; ``read_first_orders`` resolves each order to
    its first captured version.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged = record_first_orders(batch, state_path, batch_id).select(
            "id", "user_id", "create_time", "if_first_order", "partition", "offset")
        write_batch(flagged, output_path, batch_id)
        batch.unpersist()

    writer = order_s.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, order_s.sparkSession, available_now, every)


def read_first_orders(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per order id: its first captured version and flag."""
    log = read_batches(spark, output_path)
    return resolve(log, ["id"], ["partition", "offset"]).select("id", "user_id", "create_time",
                                                                "if_first_order")


# ---------------------------------------------------------------- order facts

def start_order_facts(messages: DataFrame, dimensions_path: str, output: str, checkpoint: str,
                      available_now: bool = True, every: str = "4 seconds") -> StreamingQuery:
    """Enrich each order once, in its first version, and publish it.

    Keyed state remembers which orders have passed, so updates and re-sent
    orders add nothing.  Province and customer attributes come from the
    newest snapshots at each batch; an order never waits for them.
    Writes ``facts`` and ``topics`` under ``output``, by batch id, and keeps ``consumed_users`` there.
    """
    firsts = first_versions(messages, ["order_info"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = orders.order_rows(message_images(batch)).persist()
        flagged = record_first_orders(new, f"{output}/consumed_users", batch_id)
        facts = orders.enrich_orders(flagged, read_dimension(spark, dimensions_path, "province"),
                                     read_dimension(spark, dimensions_path, "user"))
        facts = facts.select(*orders.ENRICHED_ORDER_COLUMNS).persist()
        write_batch(facts, f"{output}/facts", batch_id)
        write_topics(facts.select(F.to_json(F.struct("*")).alias("value"), F.lit(ORDER_FACT_TOPIC).alias("target")),
                     f"{output}/topics", batch_id=batch_id)
        facts.unpersist()
        new.unpersist()

    writer = firsts.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, messages.sparkSession, available_now, every)


# ---------------------------------------------------------------- dimension refresh

def start_dim_refresh(line_s: DataFrame, output_path: str, checkpoint: str, dimensions_path: str,
                      available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Enrich each batch of lines with the dimension rows current at that batch.

    The snapshots under ``dimensions_path`` are read again in every batch, so
    an item added after the job started is seen from the next batch on.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tables = [read_dimension(batch.sparkSession, dimensions_path, name)
                  for name in ("sku", "spu", "trademark", "category3")]
        write_batch(orders.enrich_lines(batch, *tables), output_path, batch_id)

    writer = line_s.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, line_s.sparkSession, available_now, every)


def read_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per line id: its first captured version, enriched."""
    log = read_batches(spark, output_path)
    return resolve(log, ["id"], ["partition", "offset"]).select(*orders.ENRICHED_LINE_COLUMNS)


def start_pairs(order_s: DataFrame, line_s: DataFrame, sink: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append joined (order, line) pairs to Parquet under a checkpoint."""
    writer = (joined_pairs(join_streams(order_s, line_s)).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, order_s.sparkSession, available_now, "5 seconds")


def start_line_dedup(order_s: DataFrame, line_s: DataFrame, sink: str, checkpoint: str, dimensions_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Write each joined line once, with its product from the newest snapshots."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        skus = read_products(batch.sparkSession, dimensions_path).withColumnRenamed("sku_id", "_sku_key")
        write_batch(batch.join(skus, F.col("_sku") == F.col("_sku_key"), "left").select(*WIDE_STREAM_COLUMNS), sink, batch_id)

    writer = dedup_lines(order_s, line_s).writeStream.foreachBatch(per_batch) \
        .option("checkpointLocation", checkpoint)
    return start(writer, order_s.sparkSession, available_now, "5 seconds")

