"""Copies of the trade tables kept from their changes; all messages are made up for the tests."""

import datetime as dt

from shoplake.sources.stream import read_message_files
from shoplake.streaming import mirror

MESSAGES = "topic string, partition int, offset long, key string, value string, ingest_time timestamp"


def _change(table, row, kind="update"):
    return f'{{"table":"{table}","type":"{kind}","data":{row}}}'


def test_a_batch_is_searched_once_for_the_buckets_of_all_tables(spark, tmp_path, monkeypatch):
    searched, search = [], mirror.buckets_of
    monkeypatch.setattr(mirror, "buckets_of", lambda *a: searched.append(a[2:]) or search(*a))
    monkeypatch.setattr(mirror.BucketTable, "touched", lambda *a: searched.append("one table"))
    batches = [
        [_change("cart/line", '{"id":1,"n":1}', "insert"), _change("cart/line", '{"id":25,"n":1}'), _change("user_info", '{"id":"1"}'),
         _change("user_info", '{"id":null}'), _change("only_null", '{"id":null}'), None, "", "text"],
        [_change("cart/line", '{"id":1,"n":2}'), _change("cart/line", '{"id":1,"n":2}'), _change("cart/line", '{"id":25,"n":1}', "delete")],
        [None, _change("user_info", '{"id":1.5}')]]
    for k, values in enumerate(batches):
        rows = [("trade", 0, 100 * k + i, None, v, dt.datetime(2026, 11, 2)) for i, v in enumerate(values)]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        mirror.start_trade_mirror(read_message_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/state", span=10).awaitTermination()
    assert searched == [("table_name",)] * len(batches)
    found = {(r.table_name, r.pk): (r.row, r.deleted) for r in mirror.read_mirror(spark, f"{tmp_path}/out").collect()}
    assert found == {("cart/line", 1): ('{"id":1,"n":2}', False), ("cart/line", 25): ('{"id":25,"n":1}', True), ("user_info", 1): ('{"id":"1"}', False)}
