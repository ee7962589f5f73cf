"""Split each order's paid total over its lines, to the cent.

Work is in integer cents.  With ``line = price * quantity``, ``orig`` the
order's original total and ``paid`` its final total, a line's proportional
share is ``line * paid / orig`` rounded half up, computed exactly as
``(2 * line * paid + orig) div (2 * orig)``; it is 0 for a zero-value line
and null when ``orig`` is 0 and the line is not.  Taking an order's lines
by ascending line id, a line *closes* the order when the running sum of
line values, itself included, equals ``orig`` and the line is non-zero or
the order's first.  The closing line gets ``paid`` minus all earlier
shares; the others get their share.  A complete order therefore sums to
exactly ``paid``; an order missing a line has no closing line.

The running sums are a window partitioned by order id, which reuses the
hash partitioning of the order-line join, so no extra shuffle is added.
An order's lines are few, so a window partition stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CENTS = "decimal(38,0)"


def to_cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast(CENTS)


def from_cents(cents: Column) -> Column:
    return (cents.cast(CENTS) / F.lit(100)).cast("decimal(18,2)")


def allocate(wide: DataFrame, whole_units: bool = False, order_key: str = "order_id",
             line_key: str | list[str] = "order_detail_id", price: str = "sku_price",
             quantity: str = "sku_num", original: str = "original_total_amount",
             paid: str = "final_total_amount") -> DataFrame:
    """Add ``final_detail_amount`` (decimal(18,2)) and ``closes_order``.

    Lines are taken in the order of ``line_key``.  With ``whole_units`` each proportional share is cut to whole currency
    units after rounding to the cent; the closing line still takes the
    remainder, so complete orders still sum to the paid total.
    """
    line = to_cents(F.col(price)) * F.col(quantity).cast(CENTS)
    df = (wide.withColumn("_line", line.cast(CENTS))
          .withColumn("_orig", to_cents(F.col(original)))
          .withColumn("_paid", to_cents(F.col(paid))))
    share = (F.when(F.col("_line") == 0, F.lit(0).cast(CENTS))
             .when(F.col("_orig") != 0,
                   F.expr("(2 * _line * _paid + _orig) div (2 * _orig)").cast(CENTS)))
    if whole_units:
        share = (F.floor(share / F.lit(100)) * F.lit(100)).cast(CENTS)
    ordered = Window.partitionBy(order_key).orderBy(line_key)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("_share", share)
          .withColumn("_run", F.sum("_line").over(upto))
          .withColumn("_first", F.row_number().over(ordered) == 1)
          .withColumn("_earlier", F.coalesce(F.sum("_share").over(before), F.lit(0).cast(CENTS))))
    closes = (F.col("_run") == F.col("_orig")) & ((F.col("_line") != 0) | F.col("_first"))
    amount = F.when(closes, F.col("_paid") - F.col("_earlier")).otherwise(F.col("_share"))
    return (df.withColumn("closes_order", F.coalesce(closes, F.lit(False)))
            .withColumn("final_detail_amount", from_cents(amount))
            .drop("_line", "_orig", "_paid", "_share", "_run", "_first", "_earlier"))


def reconcile(allocated: DataFrame) -> DataFrame:
    """Per order: paid, original, lines' value, allocated sum, line count, complete."""
    return allocated.groupBy("order_id").agg(
        F.max("final_total_amount").alias("paid"),
        F.max("original_total_amount").alias("original"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(18,2)").alias("lines_value"),
        F.sum("final_detail_amount").cast("decimal(18,2)").alias("allocated"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.col("closes_order")).alias("complete"))
