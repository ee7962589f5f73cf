"""Revenue figures over the order line wide table.

The default measure is the allocated line amount ``final_detail_amount``.
The *literal* measure sums the order total over line rows, counting an
order once per line, which is what a dashboard reading the order total
from the line table reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.timefmt import utc_hour

MEASURE_ALLOCATED = "final_detail_amount"
MEASURE_LITERAL = "final_total_amount"


def _day(date: dt.date | str):
    return F.lit(str(date)).cast("date")


def _money_sum(column: str):
    return F.sum(column).cast("decimal(18,2)")


def order_amount_total(wide: DataFrame, date: dt.date | str,
                       measure: str = MEASURE_ALLOCATED) -> DataFrame:
    """One day's revenue as ``sum_amount``; 0.00 for a day without rows."""
    return (wide.filter(F.col("dt") == _day(date))
            .agg(F.coalesce(_money_sum(measure), F.lit(0).cast("decimal(18,2)")).alias("sum_amount")))


def order_amount_by_hour(wide: DataFrame, date: dt.date | str,
                         measure: str = MEASURE_ALLOCATED) -> DataFrame:
    """One day's revenue per UTC hour of order creation, as (hr, am)."""
    return (wide.filter(F.col("dt") == _day(date))
            .groupBy(utc_hour(F.col("create_time")).alias("hr"))
            .agg(_money_sum(measure).alias("am")))


def revenue_today_vs_yesterday_by_hour(wide: DataFrame, date: dt.date | str,
                                       measure: str = MEASURE_ALLOCATED) -> DataFrame:
    """Hourly revenue of ``date`` ('today') and the day before ('yesterday')."""
    day = _day(date)
    return (wide.filter(F.col("dt").isin(day, F.date_sub(day, 1)))
            .groupBy(F.when(F.col("dt") == day, F.lit("today")).otherwise(F.lit("yesterday")).alias("day"),
                     utc_hour(F.col("create_time")).alias("hr"))
            .agg(_money_sum(measure).alias("am")))


def _revenue_by(wide: DataFrame, keys: list[str], extra=()) -> DataFrame:
    return wide.groupBy(*keys).agg(
        _money_sum(MEASURE_ALLOCATED).alias("revenue"),
        F.count_distinct("order_id").alias("orders"), *extra)


def revenue_by_province_day(wide: DataFrame) -> DataFrame:
    """Revenue, orders and lines per day and province."""
    return _revenue_by(wide, ["dt", "province_name"], [F.count(F.lit(1)).alias("lines")])


def revenue_first_vs_repeat(wide: DataFrame) -> DataFrame:
    """Daily revenue split between first orders and repeat orders."""
    return _revenue_by(wide, ["dt", "if_first_order"],
                       [F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("users")])


def revenue_by_age_gender(wide: DataFrame) -> DataFrame:
    """Daily revenue by customer age band and gender label."""
    return _revenue_by(wide, ["dt", "user_age_group", "user_gender"],
                       [F.count(F.lit(1)).alias("lines")])


def revenue_by_category3(wide: DataFrame) -> DataFrame:
    """Daily revenue, units and orders per third-level category."""
    return wide.groupBy("dt", "category3_id", "category3_name").agg(
        _money_sum(MEASURE_ALLOCATED).alias("revenue"),
        F.sum("sku_num").alias("units"), F.count_distinct("order_id").alias("orders"))
