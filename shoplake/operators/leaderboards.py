"""Product revenue summed per hour, day, week and month, and rankings from these sums.

Sums are built from hours upwards, so the five-second deltas are read once.  Any period is answered
exactly from the largest stored periods that fit in it; deltas are needed only for
what is left of the hours at its ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.timefmt import utc_date
from shoplake.operators.products import DELTA_SECONDS, best_products
from shoplake.sinks.buckets import BucketTable, add_up

SUMS = "grain string, period_start timestamp, spu_id long, spu_name string, amount decimal(18,2)"
_KEYS = ["grain", "period_start", "spu_id", "spu_name"]
UTC = dt.timezone.utc


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def period_sums(deltas: DataFrame, seconds: int = DELTA_SECONDS) -> DataFrame:
    """Revenue per product and UTC hour, day, week (from Monday) and month, by the start of the deltas' windows."""
    hour = F.timestamp_seconds(F.floor((F.unix_seconds("stat_time") - seconds) / 3600) * 3600)
    hours = deltas.groupBy(hour.alias("hour"), "spu_id", "spu_name").agg(F.sum("amount").alias("amount"))
    day = utc_date(F.col("hour"))
    starts = {"hour": F.col("hour"), "day": _midnight(day), "week": _midnight(F.trunc(day, "week")), "month": _midnight(F.trunc(day, "month"))}
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()])
    return (hours.select(F.inline(periods), "spu_id", "spu_name", "amount").groupBy(*_KEYS)
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount")))


def stored_sums(spark: SparkSession, path: str) -> BucketTable:
    """The table of period sums under ``path``, in buckets by month."""
    day = utc_date(F.col("period_start"))
    return BucketTable(spark, path, SUMS, (F.year(day) * 12 + F.month(day)).cast("long"))


def store_sums(deltas: DataFrame, path: str, version: int) -> None:
    """Add new deltas to the stored sums; those of late lines correct the periods they belong to.

    Repeating a ``version`` adds nothing twice.
    """
    add_up(stored_sums(deltas.sparkSession, path), period_sums(deltas), _KEYS, version)


def leaderboards(sums: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` products of every period, with each one's rank in the period before."""
    named = sums.groupBy("grain", "period_start", "spu_id").agg(
        F.max("spu_name").alias("spu_name"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"))
    period = Window.partitionBy("grain", "period_start").orderBy(F.desc("amount"), F.col("spu_id").asc_nulls_last())
    ranked = named.withColumn("rank", F.row_number().over(period))
    day = utc_date(F.col("period_start"))
    after = (F.when(F.col("grain") == "hour", F.timestamp_seconds(F.unix_seconds("period_start") + 3600))
             .when(F.col("grain") == "day", _midnight(F.date_add(day, 1))).when(F.col("grain") == "week", _midnight(F.date_add(day, 7)))
             .otherwise(_midnight(F.add_months(day, 1))))
    before = ranked.select(F.col("grain").alias("_grain"), after.alias("_start"), F.col("spu_id").alias("_spu"), F.col("rank").alias("previous_rank"))
    same = (F.col("grain") == F.col("_grain")) & (F.col("period_start") == F.col("_start")) & F.col("spu_id").eqNullSafe(F.col("_spu"))
    return ranked.filter(F.col("rank") <= n).join(before, same, "left").select(
        "grain", "period_start", "rank", "spu_id", "spu_name", "amount", "previous_rank")


def _utc(moment: dt.datetime | str) -> dt.datetime:
    moment = moment if isinstance(moment, dt.datetime) else dt.datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def covering(first: dt.datetime, last: dt.datetime) -> list[tuple[str, dt.datetime]]:
    """The fewest months, days and hours that make up the time between two full hours."""
    found = []
    while first < last:
        month = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        ends = {"month": month if first.day == 1 else None, "day": first + dt.timedelta(days=1), "hour": first + dt.timedelta(hours=1)}
        grain, end = next((g, e) for g, e in ends.items() if e and e <= last and (g == "hour" or first.hour == 0))
        found.append((grain, first))
        first = end
    return found


def top_between(sums: DataFrame, deltas: DataFrame, start: dt.datetime | str, end: dt.datetime | str, n: int = 10) -> DataFrame:
    """The top ``n`` products by deltas with start < stat_time < end, exactly, from stored sums.

    Of ``deltas`` only those of a started hour at either end are read.
    """
    start, end = _utc(start), _utc(end)
    hour = dict(minute=0, second=0, microsecond=0)
    first = (start + dt.timedelta(hours=1, microseconds=-1)).replace(**hour)
    last = max(first, (end - dt.timedelta(microseconds=1)).replace(**hour))
    within = F.lit(False)
    whole = covering(first, last)
    for grain in {g for g, _ in whole}:
        within = within | ((F.col("grain") == grain) & F.col("period_start").isin([at for g, at in whole if g == grain]))
    at = F.col("stat_time")
    edges = (at > F.lit(start)) & (at < F.lit(end)) & ((at <= F.lit(first)) | (at > F.lit(last)))
    columns = ["spu_id", "spu_name", "amount"]
    return best_products(sums.filter(within).select(*columns).unionByName(deltas.filter(edges).select(*columns)), n)
