"""Order and order-line facts, the first-order flag and the wide table.

Facts keep their first captured version.  The first-order flag is computed
without a per-user window: a grouped ``min_by`` finds each user's first
order id (reduced map-side, so a user with a large share of all orders is
not a hot task), and the flag is a join on the order id, which is uniform.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J
from shoplake.functions.timefmt import millis, parse_utc_datetime, utc_date, utc_hour2
from shoplake.operators.cdc import primary_key
from shoplake.operators.dimensions import first_versions

ORDER_COLUMNS = ["id", "province_id", "order_status", "user_id", "final_total_amount",
                 "benefit_reduce_amount", "original_total_amount", "feight_fee",
                 "expire_time", "create_time"]
ENRICHED_ORDER_COLUMNS = ORDER_COLUMNS + [
    "create_date", "create_hour", "if_first_order", "province_name", "province_area_code",
    "province_iso_code", "user_age_group", "user_gender"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]
ENRICHED_LINE_COLUMNS = LINE_COLUMNS + ["spu_id", "tm_id", "category3_id", "spu_name",
                                        "tm_name", "category3_name"]


def order_fields(d: Column) -> list[Column]:
    """Typed order columns read from a row image (variant)."""
    return [
        J.long_field(d, "$.province_id").alias("province_id"),
        J.text(d, "$.order_status").alias("order_status"),
        J.long_field(d, "$.user_id").alias("user_id"),
        J.decimal_field(d, "$.final_total_amount").alias("final_total_amount"),
        J.decimal_field(d, "$.benefit_reduce_amount").alias("benefit_reduce_amount"),
        J.decimal_field(d, "$.original_total_amount").alias("original_total_amount"),
        J.decimal_field(d, "$.feight_fee").alias("feight_fee"),
        parse_utc_datetime(J.text(d, "$.expire_time")).alias("expire_time"),
        parse_utc_datetime(J.text(d, "$.create_time")).alias("create_time"),
    ]


def line_fields(d: Column) -> list[Column]:
    """Typed order-line columns read from a row image (variant)."""
    return [
        J.long_field(d, "$.order_id").alias("order_id"),
        J.long_field(d, "$.sku_id").alias("sku_id"),
        J.decimal_field(d, "$.order_price").alias("order_price"),
        J.long_field(d, "$.sku_num").alias("sku_num"),
        J.text(d, "$.sku_name").alias("sku_name"),
        parse_utc_datetime(J.text(d, "$.create_time")).alias("create_time"),
    ]


def decode_orders(trade_versions: DataFrame) -> DataFrame:
    """First version of each order, decoded (from key_versions of trade
    changes).  Keeps partition, offset, ingest_time."""
    return (first_versions(trade_versions, "order_info")
            .select(F.col("pk").alias("id"), *order_fields(F.col("data")),
                    "partition", "offset", "ingest_time"))


def decode_lines(trade_versions: DataFrame) -> DataFrame:
    """First version of each order line, decoded (from key_versions of
    trade changes).  Keeps partition, offset, ingest_time."""
    return (first_versions(trade_versions, "order_detail")
            .select(F.col("pk").alias("id"), *line_fields(F.col("data")),
                    "partition", "offset", "ingest_time"))


def _keyed(row_changes: DataFrame, table: str) -> DataFrame:
    """The changes of a table with their ``id``, which is read from the row images unless it is there."""
    rows = row_changes.filter(F.col("table_name") == table)
    return rows if "id" in rows.columns else rows.withColumn("id", primary_key(F.col("table_name"), F.col("data")))


def order_rows(row_changes: DataFrame) -> DataFrame:
    """Every captured order version, decoded (no deduplication; works on streams)."""
    return _keyed(row_changes, "order_info").filter(F.col("id").isNotNull()).select(
        "id", *order_fields(F.col("data")), "partition", "offset", "ingest_time")


def line_rows(row_changes: DataFrame) -> DataFrame:
    """Every captured order-line version, decoded (no deduplication; works on streams)."""
    return _keyed(row_changes, "order_detail").filter(F.col("id").isNotNull()).select(
        "id", *line_fields(F.col("data")), "partition", "offset", "ingest_time")


def first_order_ids(orders: DataFrame) -> DataFrame:
    """Each user's first order: smallest (create_time, id), null times last.

    Columns: user_id, first_order_id.
    """
    rank = F.struct(F.col("create_time").isNull(), F.col("create_time"), F.col("id"))
    return (orders.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min_by("id", rank).alias("first_order_id")))


def flag_first_orders(orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Add ``if_first_order``: '1' for each user's first order, else '0'."""
    firsts = first_order_ids(orders) if firsts is None else firsts
    marks = firsts.select(F.col("first_order_id").alias("_first_id"))
    return (orders.join(marks, orders["id"] == marks["_first_id"], "left")
            .withColumn("if_first_order",
                        F.when(F.col("_first_id").isNotNull(), F.lit("1")).otherwise(F.lit("0")))
            .drop("_first_id"))


def consumed_users(orders: DataFrame) -> DataFrame:
    """Customer state: users who have ordered, with their first order id."""
    return first_order_ids(orders).select("user_id", F.lit("1").alias("if_consumed"),
                                          "first_order_id")


def add_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province's name and codes; null for an unknown province."""
    prov = provinces.select(F.col("id").alias("_prov_id"), F.col("name").alias("province_name"),
                            F.col("area_code").alias("province_area_code"),
                            F.col("iso_code").alias("province_iso_code"))
    return orders.join(prov, F.col("province_id") == F.col("_prov_id"), "left").drop("_prov_id")


def add_customer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add the customer's age band and gender; null for an unknown customer."""
    usr = users.select(F.col("id").alias("_user_id"), F.col("age_group").alias("user_age_group"),
                       F.col("gender_name").alias("user_gender"))
    return orders.join(usr, F.col("user_id") == F.col("_user_id"), "left").drop("_user_id")


def enrich_orders(orders: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Add creation day and hour, province and customer attributes.

    ``orders`` must carry ``if_first_order``.  Both lookups are left joins:
    unknown keys give null attributes and no order is dropped.
    """
    dated = (orders.withColumn("create_date", utc_date(F.col("create_time")))
             .withColumn("create_hour", utc_hour2(F.col("create_time"))))
    return add_customer(add_province(dated, provinces), users)


def add_product_keys(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the item's product, brand and category keys."""
    sku = skus.select(F.col("id").alias("_sku_id"), "spu_id", "tm_id", "category3_id")
    return lines.join(sku, F.col("sku_id") == F.col("_sku_id"), "left").drop("_sku_id")


def add_name(lines: DataFrame, names: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` from a dimension with ``id`` and a name column, looked up by ``key``."""
    label = name if name in names.columns else "name"
    found = names.select(F.col("id").alias("_name_id"), F.col(label).alias(name))
    return lines.join(found, F.col(key) == F.col("_name_id"), "left").drop("_name_id")


def enrich_lines(lines: DataFrame, skus: DataFrame, spus: DataFrame, trademarks: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Add product, brand and category keys from the SKU, then their names.

    Brand and category come from the SKU row, even where its SPU names
    another.  All lookups are left joins.
    """
    keyed = add_name(add_product_keys(lines, skus), spus, "spu_id", "spu_name")
    return add_name(add_name(keyed, trademarks, "tm_id", "tm_name"), categories, "category3_id", "category3_name")


def join_order_lines(orders: DataFrame, lines: DataFrame, within_seconds: int | None = None) -> DataFrame:
    """Inner join of lines to their orders, optionally only where the two
    creation times are at most ``within_seconds`` apart (bounds included).

    Output columns are prefixed: ``o_*`` from the order, ``l_*`` from the line.
    """
    o = orders.select([F.col(c).alias(f"o_{c}") for c in orders.columns])
    line = lines.select([F.col(c).alias(f"l_{c}") for c in lines.columns])
    cond = F.col("l_order_id") == F.col("o_id")
    if within_seconds is not None:
        gap = F.abs(millis(F.col("l_create_time")) - millis(F.col("o_create_time")))
        cond = cond & (gap <= F.lit(within_seconds * 1000))
    return line.join(o, cond, "inner")


def lines_within(orders: DataFrame, lines: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Order-line pairs whose creation times lie within ``within_seconds``."""
    return join_order_lines(orders, lines, within_seconds).select(
        F.col("l_id").alias("order_detail_id"), F.col("l_order_id").alias("order_id"),
        F.col("o_create_time").alias("order_create_time"),
        F.col("l_create_time").alias("line_create_time"),
        (millis(F.col("l_create_time")) - millis(F.col("o_create_time"))).alias("gap_ms"))


def orphan_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order id is null or matches no order."""
    ids = orders.select(F.col("id").alias("_oid"))
    return (lines.join(ids, lines["order_id"] == ids["_oid"], "left_anti")
            .select("id", "order_id", "sku_id", "create_time"))


def wide_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines joined to their orders, projected to the wide-table columns
    (without the allocated amount)."""
    j = join_order_lines(orders, lines)
    return j.select(
        F.col("l_id").alias("order_detail_id"), F.col("l_order_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"), F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"), F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("sku_price"), F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"),
        F.col("o_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("o_original_total_amount").alias("original_total_amount"),
        F.col("o_feight_fee").alias("feight_fee"),
        F.col("o_final_total_amount").alias("final_total_amount"),
        F.col("o_if_first_order").alias("if_first_order"),
        F.col("o_province_name").alias("province_name"),
        F.col("o_province_area_code").alias("province_area_code"),
        F.col("o_user_age_group").alias("user_age_group"),
        F.col("o_user_gender").alias("user_gender"), F.col("o_create_date").alias("dt"),
        F.col("l_spu_id").alias("spu_id"), F.col("l_tm_id").alias("tm_id"),
        F.col("l_category3_id").alias("category3_id"), F.col("l_spu_name").alias("spu_name"),
        F.col("l_tm_name").alias("tm_name"), F.col("l_category3_name").alias("category3_name"))


def orders_enriched(trade_versions: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Decoded, first-version, flagged and enriched orders."""
    orders = decode_orders(trade_versions)
    return enrich_orders(flag_first_orders(orders), provinces, users)


def lines_enriched(trade_versions: DataFrame, skus: DataFrame, spus: DataFrame,
                   trademarks: DataFrame, categories: DataFrame) -> DataFrame:
    """Decoded, first-version, enriched order lines."""
    return enrich_lines(decode_lines(trade_versions), skus, spus, trademarks, categories)


def as_of_date(value: dt.date | str) -> str:
    return str(value)


def decode_payments(trade_versions: DataFrame) -> DataFrame:
    """First version of each payment: id, order_id, user_id, payment_type,
    total_amount, payment_time."""
    d = F.col("data")
    return (first_versions(trade_versions, "payment_info")
            .select(F.col("pk").alias("id"), J.long_field(d, "$.order_id").alias("order_id"),
                    J.long_field(d, "$.user_id").alias("user_id"),
                    J.text(d, "$.payment_type").alias("payment_type"),
                    J.decimal_field(d, "$.total_amount").alias("total_amount"),
                    parse_utc_datetime(J.text(d, "$.payment_time")).alias("payment_time")))


def payment_reconcile(payments: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Per order with payments: number of payments, paid sum, the order's
    final total (null for an unknown order), difference and whether they match.

    Payments are reduced per order first (map-side), then joined to orders
    on the order id.
    """
    paid = payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("total_amount").cast("decimal(18,2)").alias("paid_amount"))
    o = orders_df.select(F.col("id").alias("_oid"), F.col("final_total_amount").alias("order_amount"))
    return (paid.join(o, paid["order_id"] == o["_oid"], "left")
            .select("order_id", "payments", "paid_amount", "order_amount",
                    (F.col("paid_amount") - F.col("order_amount")).cast("decimal(18,2)").alias("difference"),
                    F.coalesce(F.col("paid_amount") == F.col("order_amount"), F.lit(False)).alias("matches")))


def decode_status_log(trade_versions: DataFrame) -> DataFrame:
    """First version of each order status change: id, order_id, order_status, operate_time."""
    d = F.col("data")
    return (first_versions(trade_versions, "order_status_log")
            .select(F.col("pk").alias("id"), J.long_field(d, "$.order_id").alias("order_id"),
                    J.text(d, "$.order_status").alias("order_status"),
                    parse_utc_datetime(J.text(d, "$.operate_time")).alias("operate_time")))


def status_timeline(status_log: DataFrame) -> DataFrame:
    """Each order's statuses in time order, with when each was left and how
    many seconds the order spent in it (null for the current status).

    A window per order: an order has a handful of status changes.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("operate_time").asc_nulls_last(), "id")
    nxt = F.lead("operate_time").over(w)
    return (status_log.filter(F.col("order_id").isNotNull())
            .select("order_id", "order_status", F.col("operate_time").alias("entered_at"),
                    nxt.alias("left_at"), F.row_number().over(w).alias("step"))
            .withColumn("seconds_in_status",
                        (F.unix_seconds("left_at") - F.unix_seconds("entered_at")).cast("bigint"))
            .select("order_id", "step", "order_status", "entered_at", "left_at", "seconds_in_status"))
