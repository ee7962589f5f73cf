"""Messages that parse but are no usable logs; all values are made up."""

import datetime as dt

import pandas as pd

from shoplake.operators import activity, cdc, logs
from shoplake.streaming.allocation_state import allocate_group


def _messages(spark, values):
    return spark.createDataFrame([(0, k, None, v) for k, v in enumerate(values)],
                                 "partition int, offset long, ingest_time timestamp, value string")


def test_text_after_the_object_and_repeated_fields_are_bad_json(spark):
    good = '{"common":{"mid":"m1"},"start":{},"ts":1793500000000}'
    values = [good, good + " x", good + good, good + "," + good, f" {good}\n", '{"ts":1,"ts":2,"common":{"mid":"m1"}}']
    rejects = {r.offset: r.reason for r in logs.log_rejects(_messages(spark, values)).collect()}
    assert rejects == dict.fromkeys([1, 2, 3, 5], "bad_json")


def test_a_clock_in_nanoseconds_has_no_day(spark):
    values = ['{"common":{"mid":"m%d"},"start":{},"ts":%d}' % (k, ts) for k, ts in enumerate([1793500000000, 1793500000000000000])]
    launches = logs.flatten_launches(logs.decode_logs(_messages(spark, values)))
    assert {r.mid: r.td for r in launches.collect()} == {"m0": dt.date(2026, 11, 1), "m1": None}
    assert [r.mid for r in activity.dau_first_launch(launches).collect()] == ["m0"]


def test_launches_and_rejects_keep_text_only_of_rejects(spark):
    values = ['{"common":{"mid":"m1"},"start":{},"ts":1}', '{"common":{"mid":"m1"},"page":{},"ts":2}', '{"common":{},"ts":3}', "text", None]
    found = logs.launches_and_rejects(_messages(spark, values)).collect()
    assert sorted((r.offset, r.reason, r.value) for r in found) == [
        (0, None, None), (2, "no_mid", values[2]), (3, "bad_json", "text"), (4, "bad_json", None)]


class _State:
    exists = hasTimedOut = False

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, value):
        self.timeout = value


def test_stream_allocation_of_null_values_is_null():
    rows = pd.DataFrame({"order_detail_id": [1, 2], "order_id": [1, 1], "create_time": [pd.Timestamp("2026-11-02")] * 2, "sku_id": [1, 2],
                         "ingest_time": [pd.Timestamp("2026-11-02")] * 2, "sku_price": [10.0, 5.0], "sku_num": [None, 2],
                         "original_total_amount": [10.0, 10.0], "final_total_amount": [None, None]})
    found = next(allocate_group((1,), iter([rows]), _State()))
    assert found["final_detail_amount"].isna().all() and list(found["closes_order"]) == [False, True]


def test_a_closing_bracket_hides_nothing_after_it(spark):
    log = '{"common":{"mid":"m1"},"start":{},"ts":1793500000000}'
    change = '{"database":"shop","table":"order_info","type":"insert","data":{"id":1}}'
    statement = '{"database":"shop","table":"spu_info","type":"INSERT","data":[{"id":"1"}]}'
    tails = ["", "]", "] junk", "}", ",1", "]]", "\n"]
    bad = dict.fromkeys([1, 2, 3, 4, 5], "bad_json")
    assert {r.offset: r.reason for r in logs.log_rejects(_messages(spark, [log + t for t in tails])).collect()} == bad
    found = cdc.change_rejects(_messages(spark, [change + t for t in tails]), _messages(spark, [statement + t for t in tails])).collect()
    assert {(r.source, r.offset): r.reason for r in found} == {(s, k): v for s in ("trade", "catalog") for k, v in bad.items()}
