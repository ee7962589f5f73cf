"""Daily active devices (DAU) and the figures derived from them.

The DAU table holds one row per (UTC day ``td``, device ``mid``): the
device's earliest launch that day.  It is built with a grouped
``min(struct(ts, ...))`` rather than a window, so a device that sends a
large share of all logs is pre-aggregated on the map side before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.timefmt import utc_hour2_from_millis, zone_wall_clock
from shoplake.schemas import DEVICE_FIELDS

DAU_COLUMNS = ["td", "mid", "th", "ts", "uid", "ar", "ba", "ch", "md", "os", "vc"]
_OTHER_FIELDS = [f for f in DEVICE_FIELDS if f != "mid"]


def _lit_date(value: dt.date | str):
    return F.lit(str(value)).cast("date")


def dau_first_launch(launches: DataFrame) -> DataFrame:
    """Keep each device's earliest launch per UTC day.

    Takes flattened launch rows (td, mid, ts and device fields).  Ties on
    ``ts`` resolve deterministically on the remaining fields.  A launch
    whose clock gives no calendar date counts for no day.
    """
    first = F.min(F.struct("ts", *_OTHER_FIELDS)).alias("first")
    return (launches.filter(F.col("td").isNotNull()).groupBy("td", "mid").agg(first)
            .select("td", "mid", utc_hour2_from_millis(F.col("first.ts")).alias("th"),
                    F.col("first.ts").alias("ts"),
                    *[F.col(f"first.{f}").alias(f) for f in _OTHER_FIELDS]))


def dau_total(dau: DataFrame, date: dt.date | str) -> DataFrame:
    """Active devices of one day, always one row (0 when none)."""
    return dau.filter(F.col("td") == _lit_date(date)).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, date: dt.date | str) -> DataFrame:
    """Active devices of one day by the hour of their first launch that day."""
    return (dau.filter(F.col("td") == _lit_date(date))
            .groupBy("th").agg(F.count(F.lit(1)).alias("dau")))


def new_devices(dau: DataFrame, date: dt.date | str) -> DataFrame:
    """Devices whose first active day is ``date``; always one row.

    Only days up to ``date`` matter, so later days are pruned before the
    per-device aggregation.
    """
    day = _lit_date(date)
    first = (dau.filter(F.col("td") <= day)
             .groupBy("mid").agg(F.min("td").alias("first_td")))
    return first.agg(F.count(F.when(F.col("first_td") == day, F.lit(1))).alias("new_devices"))


def realtime_totals(dau: DataFrame, date: dt.date | str) -> DataFrame:
    """The dashboard's headline rows: ('dau', active devices), ('newMid', new devices)."""
    active = dau_total(dau, date).select(
        F.lit("dau").alias("id"), F.lit("Active devices").alias("name"), F.col("dau").alias("value"))
    new = new_devices(dau, date).select(
        F.lit("newMid").alias("id"), F.lit("New devices").alias("name"),
        F.col("new_devices").alias("value"))
    return active.unionByName(new)


def dau_today_vs_yesterday(dau: DataFrame, date: dt.date | str) -> DataFrame:
    """Hourly active devices of ``date`` ('today') and the day before ('yesterday').

    One scan of both days, labelled per row.
    """
    day = _lit_date(date)
    before = F.date_sub(day, 1)
    return (dau.filter(F.col("td").isin(day, before))
            .withColumn("day", F.when(F.col("td") == day, F.lit("today")).otherwise(F.lit("yesterday")))
            .groupBy("day", "th").agg(F.count(F.lit(1)).alias("dau")))


def dau_by_channel(dau: DataFrame) -> DataFrame:
    """Active devices per day and install channel (null channel is its own group)."""
    return dau.groupBy("td", "ch").agg(F.count(F.lit(1)).alias("dau"))


def device_first_seen(dau: DataFrame) -> DataFrame:
    """Per device: first active day, first launch time and number of active days."""
    return dau.groupBy("mid").agg(F.min("td").alias("first_td"), F.min("ts").alias("first_ts"),
                                  F.count(F.lit(1)).alias("active_days"))


def dau_daily_counts(dau: DataFrame) -> DataFrame:
    """Per day: active, new (first day ever) and returning devices."""
    per_day = dau.groupBy("td").agg(F.count(F.lit(1)).alias("dau"))
    firsts = (dau.groupBy("mid").agg(F.min("td").alias("td"))
              .groupBy("td").agg(F.count(F.lit(1)).alias("new_devices")))
    return (per_day.join(firsts, "td", "left")
            .select("td", "dau", F.coalesce("new_devices", F.lit(0)).alias("new_devices"))
            .withColumn("returning", F.col("dau") - F.col("new_devices")))


def dau_by_hour_in_zone(launches: DataFrame, date: dt.date | str, zone: str) -> DataFrame:
    """Hourly active devices where days and hours are local to ``zone``.

    Per (local day, device) the earliest launch counts, in its local hour.
    Only launches whose local day is ``date`` are aggregated.
    """
    local = zone_wall_clock(F.timestamp_millis(F.col("ts")), zone)
    per_device = (launches
                  .select("mid", "ts", F.to_date(local).alias("td8"),
                          F.lpad(F.hour(local).cast("string"), 2, "0").alias("h"))
                  .filter(F.col("td8") == _lit_date(date))
                  .groupBy("mid").agg(F.min(F.struct("ts", "h")).alias("first")))
    return (per_device.groupBy(F.col("first.h").alias("th8"))
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_approx(launches: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day with a HyperLogLog++ sketch.

    The sketch is merged map-side, so per-day work does not grow with the
    number of launches of any single device.  With the default relative
    standard deviation of 1%, a 5% error is five standard deviations.
    """
    return launches.groupBy("td").agg(
        F.approx_count_distinct("mid", relative_sd).cast("double").alias("dau_estimate"))


# Pages of the purchase funnel, in order.
FUNNEL_PAGES = ["home", "good_detail", "cart", "trade"]


def page_funnel(views: DataFrame, pages: list[str] | None = None) -> DataFrame:
    """Per UTC day, devices reaching each funnel step in order.

    A device reaches step k on a day when it viewed each of the first k
    pages that day and each one's first view is no earlier than the
    previous step's.  Per (day, device) only the first view time of each
    page is kept (map-side reduced), so a device with very many page views
    never lands whole in one task.  Columns: td, step, page_id, devices.
    """
    pages = pages or FUNNEL_PAGES
    firsts = views.filter(F.col("page_id").isin(pages)).groupBy("td", "mid").agg(
        *[F.min(F.when(F.col("page_id") == p, F.col("ts"))).alias(f"_p{i}") for i, p in enumerate(pages)])
    reached = F.col("_p0").isNotNull()
    flags = [reached]
    for i in range(1, len(pages)):
        reached = reached & F.col(f"_p{i}").isNotNull() & (F.col(f"_p{i}") >= F.col(f"_p{i - 1}"))
        flags.append(reached)
    counts = firsts.groupBy("td").agg(
        *[F.count(F.when(flag, F.lit(1))).alias(f"_s{i}") for i, flag in enumerate(flags)])
    stack = F.expr("stack({n}, {items})".format(
        n=len(pages), items=", ".join(f"{i + 1}, '{p}', _s{i}" for i, p in enumerate(pages))))
    return (counts.select("td", stack.alias("step", "page_id", "devices"))
            .select("td", F.col("step").cast("int").alias("step"), "page_id",
                    F.col("devices").cast("bigint").alias("devices")))
