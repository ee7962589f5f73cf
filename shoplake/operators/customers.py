"""Customers across the app and the shop: profiles, order attribution and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timefmt import MS_PER_DAY, millis, utc_date_from_millis

_TOUCH = ["ts", "partition", "offset", "mid", "ch"]


def customer_logs(logs: DataFrame) -> DataFrame:
    """Decoded logs of logged-in customers, with their ``user_id``; only a uid of digits is one."""
    digits = F.regexp_like("uid", F.lit(r"^[0-9]+$"))
    return logs.withColumn("user_id", F.when(digits, F.col("uid").try_cast("bigint"))).filter("user_id is not null")


def _latest(value: Column | str, window) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def order_channel(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Each order with the device and channel that its customer's last log before it came from.

    Logs and orders of a customer meet per day, so a customer with a large part of all orders is spread over
    tasks.  The last log of the days before comes from a table with one row per customer and day.
    """
    touches = customer_logs(logs).select("user_id", F.floor(F.col("ts") / MS_PER_DAY).alias("day"), F.col("ts").alias("at"),
                                         F.struct(*_TOUCH).alias("touch"))
    placed = orders.select(F.col("id").alias("order_id"), "user_id", "create_time", F.col("final_total_amount").alias("amount"),
                           millis(F.col("create_time")).alias("at")).withColumn("day", F.floor(F.col("at") / MS_PER_DAY))
    traceable = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    asked = placed.filter(traceable)
    days = asked.select("user_id", "day").distinct().withColumn("last", F.lit(None).cast(touches.schema["touch"].dataType))
    days = days.unionByName(touches.groupBy("user_id", "day").agg(F.max("touch").alias("last"))).groupBy("user_id", "day").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", _latest("last", earlier).alias("earlier"))
    both = touches.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    inside = Window.partitionBy("user_id", "day").orderBy("at", "asks", "touch").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("today", _latest("touch", inside)).filter("asks = 1").join(days, ["user_id", "day"], "left")
    credited = found.withColumn("touch", F.coalesce("today", "earlier"))
    rest = placed.filter(~traceable).withColumn("touch", F.lit(None).cast(touches.schema["touch"].dataType))
    columns = ["order_id", "user_id", "create_time", "amount", "touch"]
    return credited.select(*columns).unionByName(rest.select(*columns)).select(
        *columns[:4], "touch.mid", "touch.ch", F.col("touch.ts").alias("touch_ts"))


def customer_profile(users: DataFrame, orders: DataFrame, logs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer known from any source: who they are, how they use the app and what they buy.

    ``lines`` has ``user_id``, ``category3_id`` and ``final_detail_amount``.  Every source is reduced per customer before they meet.
    """
    used = customer_logs(logs).groupBy("user_id").agg(
        F.count_distinct("mid").alias("devices"), F.count_distinct(utc_date_from_millis(F.col("ts"))).alias("active_days"),
        F.max("ts").alias("last_seen_ts"))
    bought = orders.filter("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("final_total_amount").alias("spent"), F.max("create_time").alias("last_order_time"))
    spent = F.coalesce(F.sum("final_detail_amount"), F.lit(0))
    favourite = (lines.filter("user_id is not null and category3_id is not null").groupBy("user_id", "category3_id").agg(spent.alias("amount"))
                 .groupBy("user_id").agg(F.max(F.struct("amount", (-F.col("category3_id")).alias("key"))).alias("top"))
                 .select("user_id", (-F.col("top.key")).alias("top_category3_id")))
    known = users.select(F.col("id").alias("user_id"), "age_group", "gender_name")
    joined = known.join(used, "user_id", "full").join(bought, "user_id", "full").join(favourite, "user_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("devices", "active_days", "orders")}
    return joined.select("user_id", "age_group", "gender_name", counts["devices"], counts["active_days"], "last_seen_ts", counts["orders"],
                         F.coalesce("spent", F.lit(0)).cast("decimal(18,2)").alias("spent"), "last_order_time", "top_category3_id")


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that orders contain together, and how much more often than by chance.

    Orders are reduced to their different products first, so a product on many lines counts once.
    """
    held = lines.filter("spu_id is not null").select("order_id", "spu_id").distinct()
    single = held.groupBy("spu_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (held.withColumnRenamed("spu_id", "spu_a").join(held.withColumnRenamed("spu_id", "spu_b"), "order_id")
             .filter("spu_a < spu_b").groupBy("spu_a", "spu_b").agg(F.count(F.lit(1)).alias("orders")))
    everything = held.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(single.select(F.col("spu_id").alias("spu_a"), F.col("n").alias("orders_a")), "spu_a")
            .join(single.select(F.col("spu_id").alias("spu_b"), F.col("n").alias("orders_b")), "spu_b")
            .select("spu_a", "spu_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
