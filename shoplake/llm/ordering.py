"""Running totals over groups of any size, without putting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 12


def shuffled(*cols: str) -> Column:
    """A pseudo-random, repeatable 64-bit order over rows."""
    return F.xxhash64(F.lit("shuffle"), *cols)


def cell(order: Column | str, bits: int = CELL_BITS) -> Column:
    """The leading ``bits`` of a 64-bit order: rows of one cell are neighbours."""
    return F.shiftright(F.col(order) if isinstance(order, str) else order, 64 - bits)


def running_total(rows: DataFrame, group: list[str], cells: list[str], order: list[str],
                  value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come before.

    Rows of a group are ordered by ``cells``, then by ``order``.  Only the
    rows of one cell meet in one task; the totals of earlier cells come from
    a pre-aggregated table with one row per cell.  The columns named in
    ``group`` and ``cells`` may not be null.
    """
    keys = [*group, *cells]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, keys)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_start"))
