"""Product revenue deltas and top-n rankings.

Product revenue is stored as deltas per 5-second window of order time
(``stat_time`` is the window end) and re-summed on read, so appending a
micro-batch never rewrites earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timefmt import utc_date, window_end

DELTA_SECONDS = 5


def instant(value: dt.datetime | str):
    """A UTC instant from a datetime (naive means UTC) or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = str(value).replace("T", " ").rstrip("Z")
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def spu_amount_deltas(wide: DataFrame, seconds: int = DELTA_SECONDS) -> DataFrame:
    """Allocated revenue per product per epoch-aligned window of order time.

    Columns: stat_time (window end), spu_id, spu_name, amount.  Product id
    and name are separate group keys, so names containing ':' stay whole.
    Rows without a creation time have no window and are left out.
    """
    return (wide.filter(F.col("create_time").isNotNull())
            .groupBy(window_end(F.col("create_time"), seconds).alias("stat_time"), "spu_id", "spu_name")
            .agg(F.sum("final_detail_amount").cast("decimal(18,2)").alias("amount")))


def spu_amount_daily(deltas: DataFrame, seconds: int = DELTA_SECONDS) -> DataFrame:
    """Product revenue per UTC day of the window start."""
    start = F.col("stat_time") - F.make_dt_interval(secs=F.lit(seconds))
    return (deltas.groupBy(utc_date(start).alias("day"), "spu_id", "spu_name")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount")))


def _top_n(grouped: DataFrame, key: str, n: int) -> DataFrame:
    order = [F.col("amount").desc_nulls_last(), F.col(key).asc_nulls_last(),
             F.col(grouped.columns[1]).asc_nulls_last()]
    top = grouped.orderBy(*order).limit(n)
    # The ranking window runs over at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def spu_top_n(deltas: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue deltas with start < stat_time < end."""
    return best_products(deltas.filter((F.col("stat_time") > instant(start)) & (F.col("stat_time") < instant(end))), n)


def best_products(amounts: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the largest sum of ``amount``."""
    grouped = amounts.groupBy("spu_id", "spu_name").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    return _top_n(grouped, "spu_id", n).select("rank", "spu_id", "spu_name", "amount")


def trademark_top_n(wide: DataFrame, start, end, n: int = 10,
                    seconds: int = DELTA_SECONDS) -> DataFrame:
    """Top ``n`` brands (the SKU's brand) by allocated revenue of orders
    created in [start, end - window), the rows whose window end falls
    strictly between ``start`` and ``end``."""
    lo = instant(start)
    hi = instant(end) - F.make_dt_interval(secs=F.lit(seconds))
    kept = wide.filter((F.col("create_time") >= lo) & (F.col("create_time") < hi))
    grouped = kept.groupBy("tm_id", "tm_name").agg(
        F.sum("final_detail_amount").cast("decimal(18,2)").alias("amount"))
    return _top_n(grouped, "tm_id", n).select("rank", "tm_id", "tm_name", "amount")
