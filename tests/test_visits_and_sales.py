"""Visits, funnels, payments, status changes and item sales on small made-up rows, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import activity, items, orders, visits

MINUTE = 60_000
DAY = dt.date(2026, 11, 16)


def at(hour, minute=0):
    return dt.datetime(2026, 11, 16, hour, minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_visit_ends_after_a_pause(spark):
    logs = [(0, 1, "a", 0, True, None), (0, 2, "a", 30 * MINUTE, False, "home"), (0, 3, "a", 59 * MINUTE, False, "cart"),
            (0, 4, "a", 89 * MINUTE + 1, False, "home"), (0, 5, "b", 5, False, None), (0, 6, "b", -5, True, "home")]
    found = visits.sessions(spark.createDataFrame(logs, "partition int, offset long, mid string, ts long, is_launch boolean, page_id string"))
    assert rows(found) == [("a", 0, 59 * MINUTE, 1, 2, "home", "cart"), ("a", 89 * MINUTE + 1, 89 * MINUTE + 1, 0, 1, "home", "home"),
                           ("b", -5, 5, 1, 1, "home", "home")]


def test_returning_devices_are_counted_by_day(spark):
    seen = [(DAY + dt.timedelta(k), mid) for mid, days in {"a": [0, 1, 3], "b": [0, 3], "c": [1]}.items() for k in days]
    found = visits.retention(spark.createDataFrame(seen, "td date, mid string"))
    assert rows(found.select("cohort_day", "day_number", "devices", "cohort_size", "retention")) == [
        (DAY, 0, 2, 2, 1.0), (DAY, 1, 1, 2, 0.5), (DAY, 3, 2, 2, 1.0), (DAY + dt.timedelta(1), 0, 1, 1, 1.0)]


def test_funnel_steps_need_the_steps_before(spark):
    views = [("a", "x", 1), ("a", "y", 1), ("a", "z", 5), ("b", "x", 4), ("b", "y", 3), ("b", "y", 6), ("b", "z", 9), ("c", "y", 1), ("d", "x", 2)]
    found = activity.page_funnel(spark.createDataFrame([(DAY, *v) for v in views], "td date, mid string, page_id string, ts long"), ["x", "y", "z"])
    assert rows(found) == [(DAY, 1, "x", 3), (DAY, 2, "y", 1), (DAY, 3, "z", 1)]


def test_payments_are_compared_with_their_orders(spark):
    paid = spark.createDataFrame([(1, Decimal(4)), (1, Decimal(6)), (2, Decimal(5)), (3, Decimal(1)), (None, Decimal(9))],
                                 "order_id long, total_amount decimal(18,2)")
    placed = spark.createDataFrame([(1, Decimal(10)), (2, Decimal(7)), (4, Decimal(8))], "id long, final_total_amount decimal(18,2)")
    assert rows(orders.payment_reconcile(paid, placed)) == [
        (1, 2, Decimal(10), Decimal(10), Decimal(0), True), (2, 1, Decimal(5), Decimal(7), Decimal(-2), False), (3, 1, Decimal(1), None, None, False)]


def test_statuses_last_until_the_next(spark):
    log = [(12, 1, "1002", at(9, 1)), (11, 1, "1001", at(9)), (13, 2, "1001", at(8)), (14, None, "1001", at(8)), (15, 1, "1003", None)]
    found = orders.status_timeline(spark.createDataFrame(log, "id long, order_id long, order_status string, operate_time timestamp"))
    assert rows(found) == [(1, 1, "1001", at(9), at(9, 1), 60), (1, 2, "1002", at(9, 1), None, None), (1, 3, "1003", None, None, None),
                           (2, 1, "1001", at(8), None, None)]


def lines(spark):
    sold = [(DAY, 1, 70, 2, Decimal(20), at(7)), (DAY, 1, 70, 1, Decimal(10), at(7)), (DAY, 1, 71, 1, Decimal(12), at(10)), (DAY, 3, 71, 4, Decimal(8), at(10))]
    return spark.createDataFrame(sold, "dt date, sku_id long, order_id long, sku_num long, final_detail_amount decimal(18,2), create_time timestamp")


def test_views_are_set_against_sales(spark):
    views = [(DAY, 1, "a", 1), (DAY, 1, "a", 1), (DAY, 1, "a", 2), (DAY, 1, "b", 1), (DAY, 2, "a", 3), (DAY, None, "a", 4)]
    found = items.conversion(spark.createDataFrame(views, "day date, sku_id long, mid string, ts long"), lines(spark))
    assert rows(found) == [(DAY, 1, 3, 2, 2, 4, Decimal(42)), (DAY, 2, 1, 1, 0, 0, Decimal(0)), (DAY, 3, 0, 0, 1, 4, Decimal(8))]


def test_sales_fall_into_price_periods(spark):
    changes = [(1, "10.00", at(8), 1), (1, "10.00", at(9), 2), (1, "12.00", at(10), 3), (1, "10.00", at(11), 4), (2, "5.00", at(8), 5)]
    captured = spark.createDataFrame([("ODS_SKU_INFO", f'{{"id": "{k}", "price": "{price}"}}', when, 0, n, 0) for k, price, when, n in changes],
                                     "target string, data string, ingest_time timestamp, partition int, offset long, pos int")
    periods = items.price_periods(captured.withColumn("data", F.parse_json("data")))
    assert rows(items.sales_per_price(periods, lines(spark))) == [
        (1, 1, Decimal(10), at(8), at(10), 2, 3, Decimal(30)), (1, 2, Decimal(12), at(10), at(11), 1, 1, Decimal(12)),
        (1, 3, Decimal(10), at(11), None, 0, 0, Decimal(0)), (2, 1, Decimal(5), at(8), None, 0, 0, Decimal(0))]
