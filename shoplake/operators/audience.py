"""Active devices over any period, estimated from one small summary per day.

A day's summary is a HyperLogLog sketch of its devices (16 kB at most).  Sketches merge without counting a
device twice, so weeks, months and other periods need no logs.  The relative standard error is under 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the number of registers in a sketch.
PRECISION = 14


def day_summaries(dau: DataFrame) -> DataFrame:
    """One row per day of the DAU table: ``td``, the exact ``dau`` and the ``devices`` sketch."""
    return dau.groupBy("td").agg(F.count(F.lit(1)).alias("dau"), F.hll_sketch_agg("mid", PRECISION).alias("devices"))


def active_between(summaries: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """About how many devices were active from day ``first`` to day ``last``; one row, ``devices``."""
    chosen = summaries.filter(F.col("td").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices")), F.lit(0)).cast("double").alias("devices"))


def active_devices_rolling(summaries: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each day, its ``dau`` and about how many devices were active in the ``spans`` of days that end with it.

    Each summary is sent to the days whose periods it belongs to, and merged there.
    """
    later = summaries.select("devices", F.col("td").alias("_day"), F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"))
    later = later.select("devices", "age", F.date_add("_day", F.col("age")).alias("td"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("devices")))).cast("double").alias(f"devices_{n}d")
              for n in spans]
    return later.join(summaries.select("td", "dau"), "td").groupBy("td", "dau").agg(*merged)
