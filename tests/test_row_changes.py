"""Row changes read for their keys; all messages are made up for the tests."""

from shoplake.operators import cdc, orders
from shoplake.streaming.first_version_state import FIRST_VERSION
from shoplake.streaming.orders import message_images, row_images

TABLES = ["order_info", "order_detail"]


def _message(data, table='"order_info"', kind='"insert"'):
    return f'{{"table":{table},"type":{kind},"data":{data}}}'


def test_keyed_changes_are_the_routed_changes_with_a_key(spark):
    good = _message('{"id":7,"note":"a \\"b\\" \\u00e9","final_total_amount":10.50,"user_id":null}')
    values = [good, _message('{"id":"8"}', '"order_detail"', '"update"'), f" {good}\n", good + " x", good + good, "text", f"[{good}]",
              _message('{"id":1.5}'), _message('{"id":null}'), _message("null"), _message('""'), _message("[]"), _message("{}"),
              _message('{"id":9}', '"user_info"'), _message('{"id":9,"note":"order_info"}', "5"), _message('{"id":9}', '["order_info"]'),
              _message('{"id":9}', kind="null"), _message('{"id":9}', kind="5"), _message('{"id":9}', kind='"bootstrap-complete"'),
              _message('{"id":9,"id":9}'), _message('{"id":10}', kind='"delete"')]
    messages = spark.createDataFrame([(0, k, None, v) for k, v in enumerate(values)],
                                     "partition int, offset long, ingest_time timestamp, value string")
    columns = ["partition", "offset", "ingest_time", "table_name", "id", "row"]
    routed = cdc.route_row_changes(messages)
    expected = routed.filter(routed["table_name"].isin(TABLES)).withColumn(
        "id", cdc.primary_key(routed["table_name"], routed["data"])).filter("id is not null").select(*columns).collect()
    got = cdc.keyed_row_changes(messages, TABLES).select(*columns).collect()
    assert sorted(got, key=lambda r: r.offset) == sorted(expected, key=lambda r: r.offset)
    assert sorted((r.offset, r.id) for r in got) == [(0, 7), (1, 8), (2, 7), (20, 10)]


def test_stored_first_versions_are_parsed_once(spark):
    stored = spark.createDataFrame([("order_info", 7, 0, 1, 0, '{"id":7,"user_id":3}'), ("order_detail", 8, 0, 2, 0, '{"id":8,"order_id":7}')],
                                   FIRST_VERSION)
    found = orders.order_rows(row_images(stored)), orders.line_rows(row_images(stored))
    assert [[r.id for r in rows.collect()] for rows in found] == [[7], [8]]
    for rows in found:
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_row_images_are_written_as_text_only_where_they_are_read(spark):
    messages = spark.createDataFrame([(0, 1, None, _message('{"id":7,"user_id":3}'))], "partition int, offset long, ingest_time timestamp, value string")
    changes = cdc.keyed_row_changes(messages, TABLES)
    plans = [changes.select("id", *more)._jdf.queryExecution().optimizedPlan().toString() for more in (["value"], ["value", "row"])]
    assert " AS row#" not in plans[0] and " AS row#" in plans[1]
    firsts = changes.selectExpr("table_name", "id", "partition", "offset", "0L AS ingest_micros", "value AS row")
    assert [(r.id, r.user_id) for r in orders.order_rows(message_images(firsts)).collect()] == [(7, 3)]
