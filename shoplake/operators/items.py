"""Items of the catalog: views against sales, and sales per list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J

MONEY = "decimal(18,2)"


def _or_zero(column: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)


def conversion(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day and item: detail page views and viewing devices, orders, units and revenue.

    ``views`` (day, sku_id, mid, ts) may repeat; ``lines`` are allocated order lines.  Distinct
    devices and orders are counted in two steps, so no item's rows meet in one task.
    """
    seen = (views.dropna(subset=["day", "sku_id"]).distinct()
            .groupBy("day", "sku_id", "mid").agg(F.count(F.lit(1)).alias("views"))
            .groupBy("day", "sku_id").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers")))
    sold = (lines.withColumnRenamed("dt", "day").dropna(subset=["day", "sku_id"])
            .groupBy("day", "sku_id", "order_id")
            .agg(F.sum("sku_num").alias("units"), F.sum("final_detail_amount").alias("revenue"))
            .groupBy("day", "sku_id")
            .agg(F.count("order_id").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    return seen.join(sold, ["day", "sku_id"], "full").select(
        "day", "sku_id", *[_or_zero(c) for c in ("views", "viewers", "orders", "units")], _or_zero("revenue", MONEY))


def price_periods(statement_changes: DataFrame) -> DataFrame:
    """Each item's periods of constant list price, from its captured changes in order of arrival.

    Columns: sku_id, period (from 1), price, valid_from, valid_to (null for the last).
    """
    changes = (statement_changes.filter(F.col("target") == "ODS_SKU_INFO")
               .select(J.long_field(F.col("data"), "$.id").alias("sku_id"),
                       J.decimal_field(F.col("data"), "$.price").alias("price"),
                       "ingest_time", "partition", "offset", "pos")
               .filter(F.col("sku_id").isNotNull()))
    in_order = Window.partitionBy("sku_id").orderBy("ingest_time", "partition", "offset", "pos")
    starts = (changes.withColumn("_same", F.col("price").eqNullSafe(F.lag("price").over(in_order))
                                 & (F.row_number().over(in_order) > 1)).filter(~F.col("_same")))
    return starts.select("sku_id", F.row_number().over(in_order).alias("period"), "price",
                         F.col("ingest_time").alias("valid_from"), F.lead("ingest_time").over(in_order).alias("valid_to"))


def sales_per_price(periods: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and revenue sold in each price period; the first also takes earlier sales."""
    spans = periods.select(F.col("sku_id").alias("_sku"), F.col("period").alias("_period"),
                           F.when(F.col("period") > 1, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    within = ((F.col("sku_id") == F.col("_sku"))
              & (F.col("_from").isNull() | (F.col("create_time") >= F.col("_from")))
              & (F.col("_to").isNull() | (F.col("create_time") < F.col("_to"))))
    sold = (lines.filter(F.col("create_time").isNotNull()).join(spans, within).groupBy("_sku", "_period")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("units"), F.sum("final_detail_amount").alias("revenue")))
    return (periods.join(sold, (F.col("sku_id") == F.col("_sku")) & (F.col("period") == F.col("_period")), "left")
            .select(*periods.columns, _or_zero("lines"), _or_zero("units"), _or_zero("revenue", MONEY)))
