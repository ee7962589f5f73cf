"""Batch plans over a warehouse folder of raw tables.

Every function takes ``(spark, root)`` where ``root`` holds the raw tables
(``app_logs``, ``trade_changes``, ``catalog_changes``,
``consumer_offsets``), plus keyword parameters with the dashboard's
defaults.  Each returns a lazy DataFrame: one Catalyst plan from the raw
scans to the answer, which Spark optimizes as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import (
    activity, allocation, audience, cdc, customers, dimensions, drift, history, items, leaderboards, logs, offsets, orders,
    products, revenue, visits)
from shoplake.sources.tables import (
    APP_LOGS, CATALOG_CHANGES, TOPIC_TABLES, TRADE_CHANGES, read_messages, read_offsets)
from shoplake.functions.labels import age_group, gender_name
from shoplake.functions.timefmt import format_utc_datetime, utc_date
from shoplake.schemas import ORDER_WIDE
from shoplake.session import stage

# Dashboard defaults: the day shown, the day customer ages are taken at, the
# top-n period and size, the streaming join bound and the watermark delay
# used for launch logs.
DEFAULT_DATE = dt.date(2026, 11, 15)
DEFAULT_AS_OF = dt.date(2026, 12, 1)
DEFAULT_PERIOD = ("2026-11-08 00:00:00", "2026-11-15 00:00:00")
DEFAULT_TOP_N = 10
JOIN_WITHIN_SECONDS = 10
LAUNCH_DELAY_MS = 26 * 3600 * 1000
LOCAL_ZONE = "Asia/Shanghai"
DAU_GROUP = "dau-daily"
WIDE_TARGET = "DWD_ORDER_WIDE_WITHSHARE"


# ---------------------------------------------------------------- app logs

def decode_app_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed app logs; undecodable messages are left out (see log_rejects)."""
    return logs.decode_logs(read_messages(spark, root, APP_LOGS)).drop("ingest_time")


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """App log messages that cannot be decoded, with the first failing reason."""
    return logs.log_rejects(read_messages(spark, root, APP_LOGS))


def log_split_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every app log message routed to 'start', 'common' or 'reject', with its receive day."""
    return logs.split_logs(read_messages(spark, root, APP_LOGS))


def _launches(spark: SparkSession, root: str) -> DataFrame:
    return logs.flatten_launches(logs.decode_logs(read_messages(spark, root, APP_LOGS)))


def start_log_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Launch logs as flat rows with UTC day and hour; no deduplication."""
    return _launches(spark, root).select("partition", "offset", "mid", "uid", "ar", "ba", "ch",
                                         "md", "os", "vc", "td", "th", "ts")


def _dau(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_first_launch(_launches(spark, root))


def dau_daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per (UTC day, device): the device's earliest launch that day."""
    return _dau(spark, root).select(*activity.DAU_COLUMNS)


def dau_total(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return activity.dau_total(_dau(spark, root), date)


def dau_by_hour(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return activity.dau_by_hour(_dau(spark, root), date)


def new_devices(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return activity.new_devices(_dau(spark, root), date)


def realtime_totals(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return activity.realtime_totals(_dau(spark, root), date)


def dau_today_vs_yesterday(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return activity.dau_today_vs_yesterday(_dau(spark, root), date)


def dau_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_by_channel(_dau(spark, root))


def dau_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_daily_counts(_dau(spark, root))


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return activity.device_first_seen(_dau(spark, root))


def dau_by_hour_local_zone(spark: SparkSession, root: str, date=DEFAULT_DATE,
                           zone: str = LOCAL_ZONE) -> DataFrame:
    return activity.dau_by_hour_in_zone(_launches(spark, root), date, zone)


def dau_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.dau_approx(_launches(spark, root))


def late_launch_logs(spark: SparkSession, root: str, delay_ms: int = LAUNCH_DELAY_MS) -> DataFrame:
    """Launch logs a watermark of ``delay_ms`` (26 hours) would drop."""
    return offsets.late_rows(_launches(spark, root), delay_ms).select(
        "partition", "offset", "mid", "ts", "ingest_time", "behind_ms")


# ---------------------------------------------------------------- offsets

def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    return offsets.committed_offsets(read_offsets(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    messages = None
    for name in TOPIC_TABLES.values():
        part = read_messages(spark, root, name).select("topic", "partition", "offset")
        messages = part if messages is None else messages.unionByName(part)
    return offsets.consumer_lag(read_offsets(spark, root), messages).select(
        "group_id", "topic", "partition", "next_offset", "end_offset", "lag")


def source_from_offsets(spark: SparkSession, root: str, group: str = DAU_GROUP) -> DataFrame:
    """The log topic read from the positions ``group`` last committed."""
    return offsets.read_from_offsets(read_messages(spark, root, APP_LOGS), read_offsets(spark, root),
                                     group, "app-log")


# ---------------------------------------------------------------- change capture

def _row_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.route_row_changes(read_messages(spark, root, TRADE_CHANGES))


def _statement_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.route_statement_changes(read_messages(spark, root, CATALOG_CHANGES))


def maxwell_cdc_router(spark: SparkSession, root: str) -> DataFrame:
    """Row-level trade changes routed to per-table ODS topics."""
    return _row_changes(spark, root).select("partition", "offset", "target", "change_type", "row")


def canal_cdc_router(spark: SparkSession, root: str) -> DataFrame:
    """Statement-level catalog changes unnested and routed to per-table ODS topics."""
    return _statement_changes(spark, root).select("partition", "offset", "pos", "target",
                                                  "change_type", "row")


def cdc_change_log(spark: SparkSession, root: str) -> DataFrame:
    return cdc.change_log(_row_changes(spark, root), _statement_changes(spark, root)).drop("data")


def cdc_rejects(spark: SparkSession, root: str) -> DataFrame:
    return cdc.change_rejects(read_messages(spark, root, TRADE_CHANGES),
                              read_messages(spark, root, CATALOG_CHANGES))


def _trade_versions(spark: SparkSession, root: str, *tables: str, fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Changes of the trade ``tables`` per key: facts keep their first image, users their last.

    A plan can name the ``fields`` that it reads of each table instead.  Then only these travel, and messages of other
    tables aren't parsed.
    """
    if fields is None:
        changes = dimensions.slim_images(_row_changes(spark, root), {t: dimensions.TRADE_FIELDS[t] for t in tables})
    else:
        named = cdc.naming(read_messages(spark, root, TRADE_CHANGES), list(fields))
        changes = dimensions.slim_images(cdc.route_row_changes(named), fields)
    return dimensions.key_versions(changes, dimensions.TRADE_ORDER, first_for=dimensions.FACT_TABLES, last_for=["user_info"])


def _catalog_versions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.key_versions(_statement_changes(spark, root), dimensions.CATALOG_ORDER)


class _Versions:
    """Key versions of the trade ``tables`` and of the catalog, staged once per plan.

    Orders, lines, users and the catalog dimensions all read the same
    parsed and reduced change capture; staging it means each raw message
    is parsed once however many entities the plan needs.  With ``fields``
    instead of tables, all other fields of facts and users are null.
    """

    def __init__(self, spark: SparkSession, root: str, *tables: str, fields: dict[str, list[str]] | None = None):
        self.spark, self.root, self.tables, self.fields = spark, root, tables, fields
        self._trade = self._catalog = None

    @property
    def trade(self) -> DataFrame:
        if self._trade is None:
            self._trade = stage(_trade_versions(self.spark, self.root, *self.tables, fields=self.fields), "trade_versions",
                                partition_by=("table_name",))
        return self._trade

    @property
    def catalog(self) -> DataFrame:
        if self._catalog is None:
            self._catalog = stage(_catalog_versions(self.spark, self.root), "catalog_versions",
                                  partition_by=("table_name",))
        return self._catalog

    def dimension(self, table: str) -> DataFrame:
        return dimensions.dimension(self.catalog, table)


ORDERS, LINES, USERS = "order_info", "order_detail", "user_info"
# What revenue per product and time needs of orders and lines.
PRODUCT_REVENUE_FIELDS = {ORDERS: ["final_total_amount", "original_total_amount", "create_time"],
                          LINES: ["order_id", "sku_id", "order_price", "sku_num"]}


def _dim(spark: SparkSession, root: str, table: str) -> DataFrame:
    changes = _statement_changes(spark, root).filter(F.col("table_name") == table)
    return dimensions.dimension(dimensions.key_versions(changes, dimensions.CATALOG_ORDER, first_for=[]), table)


def dim_province(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "base_province")


def dim_sku(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "sku_info")


def dim_spu(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "spu_info")


def dim_trademark(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "base_trademark")


def dim_category3(spark: SparkSession, root: str) -> DataFrame:
    return _dim(spark, root, "base_category3")


def dim_user(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dimensions.dim_user(_trade_versions(spark, root, USERS), as_of)


# ---------------------------------------------------------------- orders

def _orders(versions: _Versions, as_of=DEFAULT_AS_OF) -> DataFrame:
    return orders.orders_enriched(versions.trade, versions.dimension("base_province"),
                                  dimensions.dim_user(versions.trade, as_of))


def _lines(versions: _Versions) -> DataFrame:
    return orders.lines_enriched(versions.trade, *map(versions.dimension, (
        "sku_info", "spu_info", "base_trademark", "base_category3")))


def order_info_enrich(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _orders(_Versions(spark, root, ORDERS, USERS), as_of).select(*orders.ENRICHED_ORDER_COLUMNS)


def order_detail_enrich(spark: SparkSession, root: str) -> DataFrame:
    return _lines(_Versions(spark, root, LINES)).select(*orders.ENRICHED_LINE_COLUMNS)


def consumed_users(spark: SparkSession, root: str) -> DataFrame:
    return orders.consumed_users(orders.decode_orders(_trade_versions(spark, root, ORDERS)))


def join_order_lines_within(spark: SparkSession, root: str,
                            within_seconds: int = JOIN_WITHIN_SECONDS) -> DataFrame:
    trade = _Versions(spark, root, ORDERS, LINES).trade
    return orders.lines_within(orders.decode_orders(trade), orders.decode_lines(trade), within_seconds)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    trade = _Versions(spark, root, ORDERS, LINES).trade
    return orders.orphan_lines(orders.decode_orders(trade), orders.decode_lines(trade))


def _allocated(spark: SparkSession, root: str, whole_units: bool = False) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES, USERS)
    return allocation.allocate(orders.wide_lines(_orders(versions), _lines(versions)),
                               whole_units=whole_units)


def _allocated_basic(spark: SparkSession, root: str, whole_units: bool = False) -> DataFrame:
    """Allocation over lines joined to orders, without dimension lookups."""
    trade = _Versions(spark, root, ORDERS, LINES).trade
    o = orders.decode_orders(trade).select("id", "original_total_amount", "final_total_amount")
    line = orders.decode_lines(trade).select("id", "order_id", "order_price", "sku_num")
    joined = line.join(o.withColumnRenamed("id", "_oid"), F.col("order_id") == F.col("_oid"))
    return allocation.allocate(joined.drop("_oid").withColumnRenamed("id", "order_detail_id"),
                               whole_units=whole_units, price="order_price")


def allocate_payment(spark: SparkSession, root: str) -> DataFrame:
    return _allocated_basic(spark, root).select("order_detail_id", "order_id", "final_detail_amount")


def allocate_payment_whole_units(spark: SparkSession, root: str) -> DataFrame:
    return _allocated_basic(spark, root, whole_units=True).select(
        "order_detail_id", "order_id", "final_detail_amount")


def allocation_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return allocation.reconcile(
        _allocated_basic(spark, root).withColumnRenamed("order_price", "sku_price")).select(
        "order_id", "paid", "original", "lines_value", "allocated", "line_count", "complete")


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    """The 26-column order line wide table with each line's paid share."""
    return _allocated(spark, root).select(*ORDER_WIDE.fieldNames())


def order_wide_build(spark: SparkSession, root: str) -> DataFrame:
    return order_wide(spark, root)


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows as compact JSON messages for the next topic."""
    wide = order_wide(spark, root)
    fields = [F.col(c) for c in ORDER_WIDE.fieldNames()]
    fields[ORDER_WIDE.fieldNames().index("create_time")] = \
        format_utc_datetime(F.col("create_time")).alias("create_time")
    fields[ORDER_WIDE.fieldNames().index("dt")] = F.date_format("dt", "yyyy-MM-dd").alias("dt")
    return wide.select("order_detail_id", F.lit(WIDE_TARGET).alias("target"),
                       F.to_json(F.struct(*fields)).alias("value"))


# ---------------------------------------------------------------- revenue

def _priced(versions: _Versions, created: DataFrame, *columns: str) -> DataFrame:
    """Allocated lines of the orders ``created``, with day, time, totals and the named ``columns`` of the order."""
    created = created.select(F.col("id").alias("_oid"), utc_date(F.col("create_time")).alias("dt"), "create_time",
                             "original_total_amount", "final_total_amount", *columns)
    lines = orders.decode_lines(versions.trade).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "order_price", "sku_num", "sku_name")
    return allocation.allocate(lines.join(created, F.col("order_id") == F.col("_oid")).drop("_oid"), price="order_price")


def _lines_of_days(spark: SparkSession, root: str, first: Column | None = None, last: Column | None = None,
                   versions: _Versions | None = None) -> DataFrame:
    """Allocated lines of the orders created from day ``first`` to day ``last``, or of all orders.

    Other orders are left out before the join.
    """
    versions = versions or _Versions(spark, root, ORDERS, LINES)
    created = orders.decode_orders(versions.trade)
    if first is not None:
        created = created.filter(utc_date(F.col("create_time")).between(first, last))
    return _priced(versions, created)


def _lines_of_day(spark: SparkSession, root: str, date, days_before: int = 0) -> DataFrame:
    day = F.lit(str(date)).cast("date")
    return _lines_of_days(spark, root, F.date_sub(day, days_before), day)


def _products(lines: DataFrame, versions: _Versions) -> DataFrame:
    """Lines with their product's id and name."""
    return orders.add_name(orders.add_product_keys(lines, versions.dimension("sku_info")),
                           versions.dimension("spu_info"), "spu_id", "spu_name")


def _lines_of_period(versions: _Versions, start, end) -> DataFrame:
    return _lines_of_days(versions.spark, versions.root, F.date_sub(utc_date(products.instant(start)), 1),
                          utc_date(products.instant(end)), versions)


def order_amount_total(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return revenue.order_amount_total(_lines_of_day(spark, root, date), date)


def order_amount_total_literal(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return revenue.order_amount_total(_lines_of_day(spark, root, date), date, revenue.MEASURE_LITERAL)


def order_amount_by_hour(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return revenue.order_amount_by_hour(_lines_of_day(spark, root, date), date)


def order_amount_by_hour_literal(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return revenue.order_amount_by_hour(_lines_of_day(spark, root, date), date, revenue.MEASURE_LITERAL)


def revenue_today_vs_yesterday_by_hour(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    return revenue.revenue_today_vs_yesterday_by_hour(_lines_of_day(spark, root, date, days_before=1), date)


def revenue_by_province_day(spark: SparkSession, root: str) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES)
    placed = orders.add_province(orders.decode_orders(versions.trade), versions.dimension("base_province"))
    return revenue.revenue_by_province_day(_priced(versions, placed, "province_name"))


def revenue_first_vs_repeat(spark: SparkSession, root: str) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES)
    flagged = orders.flag_first_orders(orders.decode_orders(versions.trade))
    return revenue.revenue_first_vs_repeat(_priced(versions, flagged, "if_first_order", "user_id"))


def revenue_by_age_gender(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES, USERS)
    placed = orders.add_customer(orders.decode_orders(versions.trade), dimensions.dim_user(versions.trade, as_of))
    return revenue.revenue_by_age_gender(_priced(versions, placed, "user_age_group", "user_gender"))


def revenue_by_category3(spark: SparkSession, root: str) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES)
    keyed = orders.add_product_keys(_lines_of_days(spark, root, versions=versions), versions.dimension("sku_info"))
    return revenue.revenue_by_category3(
        orders.add_name(keyed, versions.dimension("base_category3"), "category3_id", "category3_name"))


# ---------------------------------------------------------------- products

def spu_amount_deltas(spark: SparkSession, root: str) -> DataFrame:
    versions = _Versions(spark, root, fields=PRODUCT_REVENUE_FIELDS)
    return products.spu_amount_deltas(_products(_lines_of_days(spark, root, versions=versions), versions))


def spu_amount_daily(spark: SparkSession, root: str) -> DataFrame:
    return products.spu_amount_daily(spu_amount_deltas(spark, root))


def spu_top_n(spark: SparkSession, root: str, start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1],
              n: int = DEFAULT_TOP_N) -> DataFrame:
    """Which products earned the most in the period: the dashboard's top list."""
    versions = _Versions(spark, root, ORDERS, LINES)
    lines = _products(_lines_of_period(versions, start, end), versions)
    return products.spu_top_n(products.spu_amount_deltas(lines), start, end, n)


def trademark_top_n(spark: SparkSession, root: str, start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1],
                    n: int = DEFAULT_TOP_N) -> DataFrame:
    versions = _Versions(spark, root, ORDERS, LINES)
    keyed = orders.add_product_keys(_lines_of_period(versions, start, end), versions.dimension("sku_info"))
    lines = orders.add_name(keyed, versions.dimension("base_trademark"), "tm_id", "tm_name")
    return products.trademark_top_n(lines, start, end, n)


# ---------------------------------------------------------------- payments and statuses

def payment_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per order with captured payments: paid sum against the order's final total."""
    trade = _Versions(spark, root, "payment_info", ORDERS).trade
    return orders.payment_reconcile(orders.decode_payments(trade), orders.decode_orders(trade))


def order_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its status changes in time order with the time spent in each."""
    return orders.status_timeline(orders.decode_status_log(_trade_versions(spark, root, "order_status_log")))


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, devices reaching home, goods detail, cart and trade pages in order."""
    return activity.page_funnel(logs.page_views(read_messages(spark, root, APP_LOGS)))


# ---------------------------------------------------------------- visits and items

def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every device's visits: length, launches, page views, entry and exit page."""
    return visits.sessions(visits.first_deliveries(logs.page_logs(read_messages(spark, root, APP_LOGS))))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first day and number of days later, how many of the new devices come back."""
    return visits.retention(_dau(spark, root))


def item_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day and item, detail page views against orders, units and revenue."""
    return items.conversion(logs.item_views(read_messages(spark, root, APP_LOGS)), _lines_of_days(spark, root))


def sku_price_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each item's periods of constant list price, with what was sold in each."""
    return items.sales_per_price(items.price_periods(_statement_changes(spark, root)), _lines_of_days(spark, root))


# ---------------------------------------------------------------- history and drift

def dimension_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All versions of a dimension table's rows, with the time each was valid."""
    if table == USERS:
        return history.periods(_row_changes(spark, root), table, dimensions.TRADE_ORDER)
    return history.periods(_statement_changes(spark, root), table, dimensions.CATALOG_ORDER)


def order_wide_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with province, customer and product attributes as they were when the order was placed."""
    versions, time = _Versions(spark, root, ORDERS, LINES), F.col("create_time")
    flagged = orders.flag_first_orders(orders.decode_orders(versions.trade))
    rows = _priced(versions, flagged, "order_status", "user_id", "province_id", "benefit_reduce_amount", "feight_fee", "if_first_order")
    old = {table: dimension_history(spark, root, table) for table in (*dimensions.CATALOG_DIMENSIONS.values(), USERS)}
    rows = history.add_valid(rows, old["base_province"], "province_id", time, province_name="name", province_area_code="area_code")
    rows = history.add_valid(rows, old[USERS], "user_id", time, _birthday="birthday", user_gender=gender_name(F.col("gender")))
    rows = history.add_valid(rows, old["sku_info"], "sku_id", time, spu_id="spu_id", tm_id="tm_id", category3_id="category3_id")
    rows = history.add_valid(rows, old["spu_info"], "spu_id", time, spu_name="spu_name")
    rows = history.add_valid(rows, old["base_trademark"], "tm_id", time, tm_name="name")
    rows = history.add_valid(rows, old["base_category3"], "category3_id", time, category3_name="name")
    return (rows.withColumn("user_age_group", age_group(F.col("_birthday"), F.col("dt"))).withColumnRenamed("order_price", "sku_price")
            .select(*ORDER_WIDE.fieldNames()))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """New fields and changed types in the messages of all topics."""
    messages = [read_messages(spark, root, name).select("topic", "value", "ingest_time") for name in TOPIC_TABLES.values()]
    return drift.schema_drift(messages[0].unionByName(messages[1]).unionByName(messages[2]))


# ---------------------------------------------------------------- audiences, rankings, customers

def active_devices_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active devices for every day, the latter two estimated from day summaries."""
    return audience.active_devices_rolling(stage(audience.day_summaries(_dau(spark, root)), "device-days"))


def spu_leaderboards(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top products of every hour, day, week and month, with their ranks in the period before."""
    return leaderboards.leaderboards(stage(leaderboards.period_sums(spu_amount_deltas(spark, root)), "spu-sums"), n)


def order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each order credited to the device and channel that its customer used last before it."""
    return customers.order_channel(orders.decode_orders(_Versions(spark, root, ORDERS).trade),
                                   logs.decode_logs(read_messages(spark, root, APP_LOGS)))


def customer_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: who they are, how they use the app and what they buy."""
    versions = _Versions(spark, root, ORDERS, LINES, USERS)
    placed = orders.decode_orders(versions.trade)
    lines = orders.add_product_keys(_priced(versions, placed, "user_id"), versions.dimension("sku_info"))
    return customers.customer_profile(dimensions.dim_user(versions.trade, as_of), placed,
                                      logs.decode_logs(read_messages(spark, root, APP_LOGS)), lines)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that orders contain together more often than by chance."""
    versions = _Versions(spark, root, ORDERS, LINES)
    known = orders.decode_orders(versions.trade).select(F.col("id").alias("order_id"))
    lines = orders.decode_lines(versions.trade).select("order_id", "sku_id").join(known, "order_id", "left_semi")
    return customers.bought_together(stage(orders.add_product_keys(lines, versions.dimension("sku_info")).select("order_id", "spu_id"), "baskets"))
