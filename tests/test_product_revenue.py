"""Product revenue from raw change messages; all messages are made up for the tests."""

import datetime as dt
from decimal import Decimal

from shoplake.plans import batch

MESSAGES = "topic string, partition int, offset long, key string, value string, ingest_time timestamp"


def _order(key, paid, table="order_info", kind="insert", created='"2026-11-02 10:00:01"'):
    return (f'{{"table":"{table}","type":"{kind}","data":{{"id":{key},"user_id":null,"original_total_amount":10.00,'
            f'"final_total_amount":{paid},"create_time":{created}}}}}')


def _line(key, order, price, sku=1, number=1):
    return (f'{{"table":"order_detail","type":"insert","data":{{"id":{key},"order_id":{order},"sku_id":{sku},"sku_name":"desk",'
            f'"order_price":{price},"sku_num":{number}}}}}')


def _tables(spark, root):
    trade = [
        _order(1, "9.00"), _order(1, "5.00", kind="update"), _line(1, 1, "4.00"), _line(2, 1, "6.00", sku="null"), _line(2, 1, "1.00"),
        _order("null", "9.00"), _line("null", 1, "3.00"), _line(3, "null", "3.00"), _order(2, "10.00", created="null"), _line(4, 2, "10.00"),
        _order(3, "null"), _line(5, 3, "10.00", sku=99), _order(4, "8.00", table="order\\u005finfo"), _line(6, 4, "10.00"),
        '{"table":"payment_info","type":"insert","data":{"id":1,"order_id":1}}', "", "no order_info", None]
    catalog = ['{"table":"sku_info","type":"INSERT","data":[{"id":"1","spu_id":"7"}]}', '{"table":"spu_info","type":"INSERT","data":[{"id":"7","spu_name":"desk"}]}']
    for name, values in {"trade_changes": trade, "catalog_changes": catalog}.items():
        rows = [("changes", 0, k, None, v, dt.datetime(2026, 11, 2)) for k, v in enumerate(values)]
        spark.createDataFrame(rows, MESSAGES).write.parquet(f"{root}/{name}.parquet")


def test_revenue_of_odd_rows(spark, tmp_path):
    _tables(spark, tmp_path)
    found = {(r.spu_id, r.spu_name): r.amount for r in batch.spu_amount_deltas(spark, str(tmp_path)).collect()}
    # Order 1 pays 3.60 and 5.40 for its lines; order 4, whose table is named with an escape, pays 8.00.
    assert found == {(7, "desk"): Decimal("11.60"), (None, None): Decimal("5.40")}


def test_other_tables_are_left_out_before_parsing(spark, tmp_path):
    _tables(spark, tmp_path)
    plan = batch._trade_versions(spark, str(tmp_path), fields=batch.PRODUCT_REVENUE_FIELDS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("parseJson") < plan.index("Contains(value")  # inputs stand below what reads them
    assert "$.order_price" in plan and "$.sku_name" not in plan
