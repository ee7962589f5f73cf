"""Orders and lines that wait for each other, without a time limit.

An order book keeps every order and line in its first version, in buckets of neighbouring order
ids.  New orders and lines are matched with all that came before, however long ago, and a batch
reads and rewrites only the buckets it touches.  Two jobs live on it:

- ``start_order_wide`` appends each line to the wide table once, when its order is known;
- ``start_hourly_revenue`` keeps every hour's revenue equal to what a batch job would compute from the
  changes read so far, by correcting published hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.timefmt import format_utc_datetime, utc_date, utc_hour
from shoplake.operators import allocation, orders
from shoplake.schemas import ORDER_WIDE
from shoplake.sinks.buckets import BucketTable, add_up, by_range
from shoplake.sinks.tables import write_batch, write_topics
from shoplake.streaming.dimensions import read_dimension
from shoplake.streaming.orders import first_versions, message_images, record_first_orders
from shoplake.streaming.running import start

WIDE_TOPIC = "DWD_ORDER_WIDE_WITHSHARE"
#: Neighbouring order ids in one bucket.
SPAN = 100_000
ORDERS = ("id long, province_id long, order_status string, user_id long, final_total_amount decimal(18,2), "
          "benefit_reduce_amount decimal(18,2), original_total_amount decimal(18,2), feight_fee decimal(18,2), "
          "create_time timestamp, if_first_order string")
#: ``joined_in`` is the batch in which a line met its order; null while it waits.
LINES = ("order_detail_id long, order_id long, sku_id long, sku_price decimal(18,2), sku_num long, sku_name string, "
         "joined_in long")
HOURS = "dt date, hr int, am decimal(18,2), orders long, lines long"


class OrderBook:
    def __init__(self, spark: SparkSession, path: str, span: int = SPAN):
        self.orders = BucketTable(spark, f"{path}/orders", ORDERS, by_range("id", span))
        self.lines = BucketTable(spark, f"{path}/lines", LINES, by_range("order_id", span))

    def admit(self, new_orders: DataFrame, new_lines: DataFrame, batch_id: int) -> DataFrame:
        """Enter the orders and lines of a batch, each in its first version.

        Returns all joined lines of the orders that gained lines by this batch, with ``joined_in`` and
        the columns of the order.  Lines without an order id can't meet one and are left out.
        """
        order_names, line_names = ([c.split()[0] for c in s.split(", ")] for s in (ORDERS, LINES))
        new_lines = new_lines.filter("order_id is not null").select(
            F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price"), "sku_num",
            "sku_name", F.lit(None).cast("long").alias("joined_in"))
        with_orders = self.orders.touched(new_orders)
        self.orders.replace(self.orders.read(with_orders, before=batch_id).unionByName(new_orders.select(*order_names)),
                            with_orders, batch_id)
        with_lines = self.lines.touched(new_lines) | (with_orders & self.lines.numbers())
        placed = self.orders.read(with_lines)
        known = self.lines.read(with_lines, before=batch_id).unionByName(new_lines)
        met = known.join(placed.select(F.col("id").alias("_id")), F.col("order_id") == F.col("_id"), "left")
        joined_in = F.coalesce("joined_in", F.when(F.col("_id").isNotNull(), F.lit(batch_id).cast("long")))
        self.lines.replace(met.withColumn("joined_in", joined_in).select(*line_names), with_lines, batch_id)

        joined = self.lines.read(with_lines).filter("joined_in is not null")
        gained = joined.filter(F.col("joined_in") == batch_id).select("order_id").distinct()
        return joined.join(gained, "order_id").join(placed.withColumnRenamed("id", "order_id"), "order_id")


def _start(messages: DataFrame, per_batch: Callable[[DataFrame, DataFrame, int], None], checkpoint: str,
           available_now: bool, every: str) -> StreamingQuery:
    """Call ``per_batch`` with the new orders, the new lines and the batch id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        new = message_images(batch).persist()
        per_batch(orders.order_rows(new), orders.line_rows(new), batch_id)
        new.unpersist()

    writer = (first_versions(messages, ["order_info", "order_detail"]).writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    return start(writer, messages.sparkSession, available_now, every)


def start_order_wide(messages: DataFrame, dimensions_path: str, output: str, checkpoint: str, span: int = SPAN,
                     available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Append each order line to the wide table and publish it, once, as soon as its order is known.

    An order's paid total is split in the order in which its lines join; a published share is never
    changed.  The first-order flag is settled when the order arrives, so lines that come later carry the same.
    Attributes come from the newest dimension snapshots; a line never waits for them.  Writes ``wide`` (by batch id and
    ``dt``) and ``topics`` under ``output``, and keeps its state there.
    """
    def per_batch(new_orders: DataFrame, new_lines: DataFrame, batch_id: int) -> None:
        spark = new_orders.sparkSession
        flagged = record_first_orders(new_orders, f"{output}/consumed_users", batch_id)
        lines = OrderBook(spark, f"{output}/book", span).admit(flagged, new_lines, batch_id)
        shared = allocation.allocate(lines, line_key=["joined_in", "order_detail_id"]).filter(F.col("joined_in") == batch_id)
        province, user, *products = (read_dimension(spark, dimensions_path, name)
                                     for name in ("province", "user", "sku", "spu", "trademark", "category3"))
        placed = orders.add_customer(orders.add_province(shared.withColumn("dt", utc_date(F.col("create_time"))), province), user)
        wide = orders.enrich_lines(placed, *products).select(*ORDER_WIDE.fieldNames()).persist()
        write_batch(wide, f"{output}/wide", batch_id, ("dt",))
        message = wide.withColumn("create_time", format_utc_datetime(F.col("create_time"))).withColumn("dt", F.col("dt").cast("string"))
        write_topics(message.select(F.to_json(F.struct("*")).alias("value"), F.lit(WIDE_TOPIC).alias("target")),
                     f"{output}/topics", batch_id=batch_id)
        wide.unpersist()

    return _start(messages, per_batch, checkpoint, available_now, every)


def read_order_wide(spark: SparkSession, output: str) -> DataFrame:
    """The wide table written so far."""
    return spark.read.schema(ORDER_WIDE).parquet(f"{output}/wide").select(*ORDER_WIDE.fieldNames())


def _hours(lines: DataFrame, sign: int) -> DataFrame:
    """What joined lines add to their hours; each order counts once."""
    shared = allocation.allocate(lines)
    per_order = shared.groupBy("order_id", "create_time").agg(
        F.coalesce(F.sum("final_detail_amount"), F.lit(0)).alias("am"), F.count(F.lit(1)).alias("lines"))
    return per_order.select(
        utc_date(F.col("create_time")).alias("dt"), utc_hour(F.col("create_time")).alias("hr"),
        (F.col("am") * sign).cast("decimal(18,2)").alias("am"), F.lit(sign).cast("long").alias("orders"),
        (F.col("lines") * sign).alias("lines"))


def hour_totals(spark: SparkSession, output: str) -> BucketTable:
    month = F.coalesce(F.year("dt") * 12 + F.month("dt"), F.lit(0)).cast("long")
    return BucketTable(spark, f"{output}/hours", HOURS, month)


def start_hourly_revenue(messages: DataFrame, output: str, checkpoint: str, span: int = SPAN, available_now: bool = True,
                         every: str = "5 seconds") -> StreamingQuery:
    """Keep revenue, orders and lines of every hour of order creation current.

    A new line may change the shares of its order's other lines.  So for each order that gains lines, its
    old contribution is taken back and the new one added.  After each batch, the hours that changed
    are published with their new totals, under ``published`` by batch id.
    """
    def per_batch(new_orders: DataFrame, new_lines: DataFrame, batch_id: int) -> None:
        lines = OrderBook(new_orders.sparkSession, f"{output}/book", span).admit(
            new_orders.withColumn("if_first_order", F.lit(None).cast("string")), new_lines, batch_id)
        changes = _hours(lines, 1).unionByName(_hours(lines.filter(F.col("joined_in") < batch_id), -1))
        changes = changes.groupBy("dt", "hr").agg(*[F.sum(c).alias(c) for c in ("am", "orders", "lines")])
        write_batch(add_up(hour_totals(changes.sparkSession, output), changes, ["dt", "hr"], batch_id), f"{output}/published", batch_id)

    return _start(messages, per_batch, checkpoint, available_now, every)
