"""Stored day and period summaries answer other periods as the raw rows do."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import audience, leaderboards, products


def test_rolling_devices_stay_within_the_error(spark):
    chosen, first = random.Random(1), dt.date(2026, 10, 1)
    days = [first + dt.timedelta(k) for k in range(60) if k % 11]
    active = {day: {f"m{chosen.randrange(8000)}" for _ in range(600 if day.day % 3 else 3)} for day in [*days, dt.date(2020, 1, 1)]}
    summaries = audience.day_summaries(spark.createDataFrame([(d, m) for d, some in active.items() for m in some], "td date, mid string")).cache()

    def between(a, b):
        return len(set().union(*(some for d, some in active.items() if a <= d <= b)))
    rows = audience.active_devices_rolling(summaries).collect()
    assert {r.td for r in rows} == set(active)
    for r in rows:
        assert r.dau == len(active[r.td])
        for n, estimate in ((7, r.devices_7d), (30, r.devices_30d)):
            exact = between(r.td - dt.timedelta(n - 1), r.td)
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    whole = audience.active_between(summaries, days[3], days[40]).first().devices
    assert whole == pytest.approx(between(days[3], days[40]), rel=0.05)
    assert audience.active_between(summaries, "2019-01-01", "2019-02-01").first().devices == 0


def test_any_period_is_ranked_exactly_from_stored_sums(spark, tmp_path):
    chosen, begin = random.Random(2), dt.datetime(2026, 10, 30, tzinfo=dt.timezone.utc)
    rows = [(begin + dt.timedelta(seconds=5 * chosen.randrange(40 * 17_280)), k % 9 or None, f"p{k % 9}", Decimal(chosen.randrange(-99, 9999)) / 100)
            for k in range(4000)]
    rows += [(begin + dt.timedelta(days=9, seconds=s), 3, "p3", Decimal(10**6)) for s in (0, 5, 3600)]
    deltas = spark.createDataFrame(rows, "stat_time timestamp, spu_id long, spu_name string, amount decimal(18,2)").cache()
    late = F.col("spu_id") == 3
    leaderboards.store_sums(deltas.filter(~late | late.isNull()), str(tmp_path), 0)
    for _ in range(2):
        leaderboards.store_sums(deltas.filter(late), str(tmp_path), 1)
    sums = leaderboards.stored_sums(spark, str(tmp_path)).read().cache()
    day = dt.timedelta(days=9)
    for a, b in ((begin + day, begin + 2 * day), (begin + day - dt.timedelta(seconds=1), begin + day + dt.timedelta(hours=1, seconds=1)),
                 (begin, begin + 4 * day), (begin + dt.timedelta(hours=5, seconds=7), begin + 3 * day + dt.timedelta(minutes=31)),
                 (begin + day, begin + day + dt.timedelta(minutes=9)), (begin + day, begin + day)):
        assert leaderboards.top_between(sums, deltas, a, b, 5).collect() == products.spu_top_n(deltas, a, b, 5).collect(), (a, b)
    assert len(leaderboards.covering(begin, begin + 4 * day)) < 12
