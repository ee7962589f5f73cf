"""Operators on small rows built here, including odd rows."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.labels import age_group, gender_name
from shoplake.functions.timefmt import utc_date_from_millis, utc_hour2_from_millis, zone_wall_clock
from shoplake.operators import activity, allocation, cdc, dimensions, logs, offsets, orders

UTC = dt.timezone.utc


def messages(spark, values, topic="t", start_offset=0, ingest=None):
    ingest = ingest or dt.datetime(2026, 11, 15, tzinfo=UTC)
    rows = [(topic, 0, start_offset + i, None, v, ingest + dt.timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key string, "
                                       "value string, ingest_time timestamp")


# ---------------------------------------------------------------- allocation

ALLOCATION_CASES = [
    # line values, original, paid, shares, shares in whole units
    (["10", "10", "10"], "30", "10", ["3.33", "3.33", "3.34"], ["3", "3", "4"]),
    (["10", "10", "10", "0"], "30", "10", ["3.33", "3.33", "3.34", "0"], ["3", "3", "4", "0"]),
    (["10", "10"], "30", "10", ["3.33", "3.33"], ["3", "3"]),
    (["0", "0"], "0", "5", ["5", "0"], ["5", "0"]),
    (["0.10", "0.20"], "0.30", "0.25", ["0.08", "0.17"], ["0", "0.25"]),
    (["1", "1"], "2", "0.01", ["0.01", "0"], ["0", "0.01"]),
    (["1", "1", "1", "1"], "4", "0.02", ["0.01", "0.01", "0.01", "-0.01"], ["0", "0", "0", "0.02"]),
]


def _alloc_frame(spark, cases):
    rows = []
    for order_id, (values, orig, paid, _, _) in enumerate(cases):
        for i, v in enumerate(values):
            rows.append((order_id * 100 + i, order_id, Decimal(v), 1, Decimal(orig), Decimal(paid)))
    return spark.createDataFrame(rows, "order_detail_id long, order_id long, sku_price decimal(18,2), "
                                       "sku_num long, original_total_amount decimal(18,2), "
                                       "final_total_amount decimal(18,2)")


@pytest.mark.parametrize("whole", [False, True])
def test_allocation_edge_cases(spark, whole):
    df = allocation.allocate(_alloc_frame(spark, ALLOCATION_CASES), whole_units=whole)
    got = {r.order_detail_id: r.final_detail_amount for r in df.collect()}
    for order_id, case in enumerate(ALLOCATION_CASES):
        expected = case[4] if whole else case[3]
        for i, value in enumerate(expected):
            assert got[order_id * 100 + i] == Decimal(value), (case, i)


def _sequential(values, orig, paid, whole):
    """Brute-force model of the rule: one line at a time, in integer cents."""
    out, run, earlier = [], 0, 0
    for i, line in enumerate(values):
        share = 0 if line == 0 else (None if orig == 0 else (2 * line * paid + orig) // (2 * orig))
        if whole and share is not None:
            share = share // 100 * 100
        run += line
        closes = run == orig and (line != 0 or i == 0)
        out.append(paid - earlier if closes else share)
        earlier += share or 0
    return out


def test_allocation_matches_sequential_model(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(300):
        n = rng.randint(1, 6)
        values = [rng.choice([0, rng.randint(1, 50000)]) for _ in range(n)]
        orig = sum(values) if rng.random() < 0.8 else sum(values) + rng.randint(1, 999)
        paid = max(0, orig - rng.randint(0, orig // 2 + 1) + rng.randint(0, 2000))
        cases.append((values, orig, paid))
    rows = [(o * 100 + i, o, Decimal(v) / 100, 1, Decimal(orig) / 100, Decimal(paid) / 100)
            for o, (values, orig, paid) in enumerate(cases) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "order_detail_id long, order_id long, sku_price decimal(18,2), "
                                        "sku_num long, original_total_amount decimal(18,2), "
                                        "final_total_amount decimal(18,2)")
    for whole in (False, True):
        got = {r.order_detail_id: r.final_detail_amount
               for r in allocation.allocate(frame, whole_units=whole).collect()}
        for o, (values, orig, paid) in enumerate(cases):
            expected = _sequential(values, orig, paid, whole)
            for i, cents in enumerate(expected):
                value = got[o * 100 + i]
                assert (value is None and cents is None) or value == Decimal(cents) / 100


def test_reconcile_complete_orders_sum_to_paid(spark):
    df = allocation.allocate(_alloc_frame(spark, ALLOCATION_CASES))
    rec = {r.order_id: r for r in allocation.reconcile(df).collect()}
    assert rec[0].complete and rec[0].allocated == rec[0].paid
    assert not rec[2].complete
    assert rec[3].complete and rec[3].allocated == Decimal("5")


# ---------------------------------------------------------------- app logs

def test_log_classification(spark):
    common = '"common":{"mid":"m1","uid":null,"ch":"web"}'
    values = [
        '{%s,"start":{},"ts":1601481983021}' % common,      # launch with an empty start
        '{%s,"start":"","ts":1601481983021}' % common,      # empty text: not a launch
        '{%s,"start":null,"ts":1601481983021}' % common,    # null: not a launch
        '{%s,"ts":"1601481983021"}' % common,               # ts as digit text
        '{%s,"ts":1.5}' % common,                           # ts not an integer
        '{"common":{"mid":""},"ts":1}',                      # empty device id
        '{"common":{"mid":7},"ts":1}',                       # device id not text
        '{"common":{"mid":"m1"},"ts":1,',                    # cut off
        '[1,2]',                                             # not an object
    ]
    df = logs.classify_logs(messages(spark, values)).orderBy("offset").collect()
    assert [r.is_launch for r in df[:4]] == [True, False, False, False]
    assert df[0].start_json == "{}" and df[0].uid is None and df[0].ch == "web"
    assert df[3].ts == 1601481983021
    assert [r.reason for r in df] == [None, None, None, None, "bad_ts", "no_mid", "no_mid",
                                      "bad_json", "bad_json"]
    routes = [r.route for r in logs.split_logs(messages(spark, values)).orderBy("offset").collect()]
    assert routes == ["start", "common", "common", "common", "common", "common", "common",
                      "reject", "reject"]


def test_day_and_hour(spark):
    row = spark.range(1).select(
        utc_date_from_millis(F.lit(1601481983021)).alias("d"), utc_hour2_from_millis(F.lit(1601481983021)).alias("h"),
        F.to_date(zone_wall_clock(F.timestamp_millis(F.lit(1601481983021)), "Asia/Shanghai")).alias("d8"),
        F.hour(zone_wall_clock(F.timestamp_millis(F.lit(1601481983021)), "Asia/Shanghai")).alias("h8")).first()
    assert (row.d, row.h, row.d8, row.h8) == (dt.date(2020, 9, 30), "16", dt.date(2020, 10, 1), 0)


def test_dau_keeps_earliest_and_splits_days(spark):
    day1 = dt.datetime(2026, 11, 15, tzinfo=UTC)
    stamps = [day1 + dt.timedelta(hours=23), day1 + dt.timedelta(hours=1),
              day1 + dt.timedelta(days=1, minutes=1)]
    values = ['{"common":{"mid":"dev"},"start":{},"ts":%d}' % int(t.timestamp() * 1000) for t in stamps]
    values.append('{"common":{"mid":"Dev"},"start":{},"ts":%d}' % int(stamps[0].timestamp() * 1000))
    dau = activity.dau_first_launch(logs.flatten_launches(logs.decode_logs(messages(spark, values))))
    rows = sorted((r.td, r.mid, r.th) for r in dau.collect())
    assert rows == [(dt.date(2026, 11, 15), "Dev", "23"), (dt.date(2026, 11, 15), "dev", "01"),
                    (dt.date(2026, 11, 16), "dev", "00")]
    assert activity.dau_total(dau, "2026-11-15").first().dau == 2
    assert activity.new_devices(dau, "2026-11-16").first().new_devices == 0
    assert activity.dau_total(dau, "2026-01-01").first().dau == 0


# ---------------------------------------------------------------- change capture

def test_row_change_router(spark):
    values = [
        '{"table":"order_info","type":"insert","data":{"id":7}}',
        '{"table":"order_info","type":"update","data":{"id":"7"},"old":{}}',
        '{"table":"order_info","type":"delete","data":{"id":7}}',
        '{"table":"user_info","type":"bootstrap-insert","data":{"id":1}}',
        '{"table":"user_info","type":"bootstrap-start","data":{}}',
        '{"table":"user_info","type":"bootstrap-complete","data":{}}',
        '{"database":"maxwell","table":"bootstrap","type":"insert","data":{"id":1}}',
        '{"table":"user_info","type":"insert","data":null}',
        '{"table":"user_info","type":"insert","data":""}',
        '{"table":"order_info","type":"insert","data":{"id":7',
    ]
    routed = cdc.route_row_changes(messages(spark, values)).orderBy("offset").collect()
    assert [r.offset for r in routed] == [0, 1, 2, 3]
    assert routed[0].target == "ODS_ORDER_INFO" and json.loads(routed[1].row) == {"id": "7"}
    versions = dimensions.key_versions(cdc.route_row_changes(messages(spark, values)), dimensions.TRADE_ORDER)
    assert sorted((r.table_name, r.pk) for r in versions.collect()) == [("order_info", 7), ("user_info", 1)]


def test_statement_change_router_and_rejects(spark):
    values = [
        '{"table":"base_trademark","type":"INSERT","data":[{"tm_id":"1","tm_name":"a"},'
        '{"tm_id":"2","tm_name":"b:c"},{"tm_id":"x","tm_name":"d"}]}',
        '{"table":"sku_info","type":"INSERT","data":[]}',
        '{"table":"sku_info","type":"ALTER","data":null,"isDdl":true}',
        '{"type":"INSERT","data":[{"id":"1"}]}',
        '{"table":"spu_info","data":[{"id":"1"}',
    ]
    msgs = messages(spark, values)
    routed = cdc.route_statement_changes(msgs).collect()
    assert sorted(r.pos for r in routed) == [0, 1, 2]
    dim = dimensions.dimension(dimensions.key_versions(cdc.route_statement_changes(msgs),
                                                       dimensions.CATALOG_ORDER), "base_trademark")
    assert sorted((r.id, r.name) for r in dim.collect()) == [(1, "a"), (2, "b:c")]
    rejects = sorted((r.offset, r.reason) for r in cdc.change_rejects(msgs.limit(0), msgs).collect())
    assert rejects == [(0, "no_key"), (3, "no_table"), (4, "bad_json")]


def test_last_change_wins_even_delete(spark):
    values = ['{"table":"base_province","type":"INSERT","data":[{"id":"5","name":"old"}]}',
              '{"table":"base_province","type":"UPDATE","data":[{"id":"5","name":"new"}]}',
              '{"table":"base_province","type":"DELETE","data":[{"id":"5","name":"gone"}]}']
    # The second input re-sends the last message right after it: nothing changes.
    for vals in (values, values + values[-1:]):
        versions = dimensions.key_versions(cdc.route_statement_changes(messages(spark, vals)),
                                           dimensions.CATALOG_ORDER)
        rows = dimensions.dimension(versions, "base_province").collect()
        assert [(r.id, r.name) for r in rows] == [(5, "gone")]


def test_age_and_gender_labels(spark):
    rows = [("2004-02-06", "M"), ("2004-02-05", "F"), ("1993-02-08", "m"), ("1993-02-07", None), (None, "M")]
    df = spark.createDataFrame(rows, "birthday string, gender string").select(
        age_group(F.col("birthday").cast("date"), "2024-01-31").alias("a"), gender_name(F.col("gender")).alias("g"))
    assert [(r.a, r.g) for r in df.collect()] == [
        ("under_20", "male"), ("20_to_30", "female"), ("20_to_30", "female"), ("over_30", "female"),
        (None, "male")]


# ---------------------------------------------------------------- orders

def test_first_order_flag_ties_and_nulls(spark):
    t = dt.datetime(2026, 11, 2, tzinfo=UTC)
    rows = [(2, 9, t), (1, 9, t), (3, 9, t + dt.timedelta(hours=1)), (4, 8, None), (5, 8, t),
            (6, None, t)]
    df = spark.createDataFrame(rows, "id long, user_id long, create_time timestamp")
    flags = {r.id: r.if_first_order for r in orders.flag_first_orders(df).collect()}
    assert flags == {1: "1", 2: "0", 3: "0", 4: "0", 5: "1", 6: "0"}


def test_orphans_and_time_bounded_join(spark):
    t = dt.datetime(2026, 11, 2, tzinfo=UTC)
    o = spark.createDataFrame([(1, t)], "id long, create_time timestamp")
    lines = spark.createDataFrame(
        [(10, 1, t + dt.timedelta(seconds=3)), (11, 1, t + dt.timedelta(seconds=10)),
         (12, 1, t + dt.timedelta(seconds=11)), (13, 2, t), (14, None, t)],
        "id long, order_id long, create_time timestamp").withColumn("sku_id", F.lit(1).cast("long"))
    assert sorted(r.order_detail_id for r in orders.lines_within(o, lines).collect()) == [10, 11]
    assert sorted(r.id for r in orders.orphan_lines(o, lines).collect()) == [13, 14]


# ---------------------------------------------------------------- offsets

def test_committed_offsets_and_late_rows(spark):
    c = dt.datetime(2026, 11, 20, tzinfo=UTC)
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, c), ("g", "t", 0, 8, c + dt.timedelta(hours=1)), ("g", "t", 0, 8, c + dt.timedelta(hours=1)),
         ("g", "t", 1, 5, c), ("g", "t", 1, 7, c)],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    got = {(r.partition): (r.next_offset, r.commits) for r in offsets.committed_offsets(commits).collect()}
    assert got == {0: (8, 3), 1: (7, 2)}
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1, 2) for o in range(12)],
                                 "topic string, partition int, offset long")
    lag = {r.partition: (r.next_offset, r.end_offset, r.lag) for r in offsets.consumer_lag(commits, msgs).collect()}
    assert lag == {0: (8, 12, 4), 1: (7, 12, 5), 2: (None, 12, 12)}


def test_late_rows_against_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 11, 1, tzinfo=UTC)
    rows = []
    for i in range(400):
        ingest = base + dt.timedelta(seconds=rng.randint(0, 3 * 86400))
        ts = int(ingest.timestamp() * 1000) - rng.choice([0, 1000, 30 * 3600 * 1000, 90 * 3600 * 1000])
        rows.append((0, i, ts, ingest))
    df = spark.createDataFrame(rows, "partition int, offset long, ts long, ingest_time timestamp")
    got = {r.offset: r.behind_ms for r in offsets.late_rows(df, 26 * 3600 * 1000).collect()}
    expected = {}
    for p, off, ts, ingest in rows:
        earlier = [t for _, _, t, i in rows if i < ingest]
        if earlier and max(earlier) - ts > 26 * 3600 * 1000:
            expected[off] = max(earlier) - ts
    assert got == expected


# ---------------------------------------------------------------- products

def test_top_n_bounds_and_ties(spark):
    from shoplake.operators import products
    start, end = dt.datetime(2026, 11, 8, tzinfo=UTC), dt.datetime(2026, 11, 15, tzinfo=UTC)
    rows = [(start, 1, "at start", Decimal("100")), (end, 2, "at end", Decimal("100")),
            (start + dt.timedelta(seconds=5), 9, "a:b", Decimal("7")),
            (start + dt.timedelta(days=1), 4, "tied", Decimal("7")),
            (start + dt.timedelta(days=2), None, None, Decimal("7")),
            (start + dt.timedelta(days=3), 5, "small", Decimal("1"))]
    deltas = spark.createDataFrame(rows, "stat_time timestamp, spu_id long, spu_name string, amount decimal(18,2)")
    for bounds in ((start, end), ("2026-11-08 00:00:00", "2026-11-15 00:00:00")):
        top = products.spu_top_n(deltas, *bounds, n=3).collect()
        assert [(r["rank"], r.spu_id, r.spu_name) for r in top] == [(1, 4, "tied"), (2, 9, "a:b"), (3, None, None)]
