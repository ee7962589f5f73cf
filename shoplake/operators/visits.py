"""Visits: runs of a device's logs without a long pause, and who returns on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MS = 30 * 60 * 1000


def first_deliveries(page_logs: DataFrame) -> DataFrame:
    """One row per message body, the first by (partition, offset).

    Bodies are told apart by ``digest``, so they aren't shuffled themselves.
    """
    fields = [c for c in page_logs.columns if c not in ("digest", "partition", "offset")]
    return (page_logs.groupBy("digest").agg(F.min(F.struct("partition", "offset", *fields)).alias("first"))
            .select("first.*"))


def sessions(page_logs: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per visit: a device's logs with at most ``pause_ms`` between neighbours.

    Logs within one slot of ``pause_ms`` always belong together, so each device is first reduced to
    one row per slot, before the shuffle.  The window that joins slots then sees few rows even of a
    device that sends a large share of all logs.

    Takes partition, offset, mid, ts, is_launch and page_id (null if the log shows no page).
    """
    # Integer division cuts towards zero; the sign keeps the two slots around 1970 apart.
    slot = [F.expr(f"ts div {int(pause_ms)}").alias("_slot"), (F.col("ts") < 0).alias("_early")]
    page = F.when(F.col("page_id").isNotNull(), F.struct("ts", "partition", "offset", "page_id"))
    facts = {"start_ts": F.min, "end_ts": F.max, "launches": F.sum, "page_views": F.sum, "_entry": F.min, "_exit": F.max}
    slots = (page_logs.select("mid", *slot, F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
                              F.col("is_launch").cast("long").alias("launches"),
                              F.col("page_id").isNotNull().cast("long").alias("page_views"),
                              page.alias("_entry"), page.alias("_exit"))
             .groupBy("mid", "_slot", "_early").agg(*[f(c).alias(c) for c, f in facts.items()]))
    in_order = Window.partitionBy("mid").orderBy("start_ts")
    pause = F.try_subtract(F.col("start_ts"), F.lag("end_ts").over(in_order))
    begins = F.coalesce(pause > pause_ms, F.lit(True)).cast("long")
    return (slots.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_order))
            .groupBy("mid", "_visit").agg(*[f(c).alias(c) for c, f in facts.items()])
            .select("mid", "start_ts", "end_ts", "launches", "page_views",
                    F.col("_entry.page_id").alias("entry_page"), F.col("_exit.page_id").alias("exit_page")))


def retention(dau: DataFrame) -> DataFrame:
    """Of the devices first active on a day, how many are active again each number of days later.

    ``dau`` has one row per day and device, so the window per device holds at most one row a day.
    """
    first = F.min("td").over(Window.partitionBy("mid"))
    counts = (dau.select("td", first.alias("cohort_day"))
              .groupBy("cohort_day", F.date_diff("td", "cohort_day").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("devices")))
    size = F.max(F.when(F.col("day_number") == 0, F.col("devices"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("devices") / F.col("cohort_size")))
