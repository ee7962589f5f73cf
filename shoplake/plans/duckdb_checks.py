"""DuckDB statements that state what the batch plans return.

Each constant computes, over the raw tables registered as DuckDB views
under their table names, the answer of the batch plan of the same name.
Tests run both engines and compare.  The statements are written for
clarity, not speed: windows over whole tables, no partitioning concerns.
"""

from __future__ import annotations


def _jtype(doc: str, path: str) -> str:
    return f"json_type({doc}, '{path}')"


def _jtext(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def _jlong(doc: str, path: str) -> str:
    """A long from a JSON integer or a string of digits."""
    t, s = _jtype(doc, path), _jtext(doc, path)
    return (f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)")


def _jmoney(doc: str, path: str) -> str:
    t, s = _jtype(doc, path), _jtext(doc, path)
    return (f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST({s} AS DECIMAL(18,2)) END)")


def _jtime(doc: str, path: str) -> str:
    return f"TRY_STRPTIME({_jtext(doc, path)}, '%Y-%m-%d %H:%M:%S')"


def _pk(table: str, doc: str) -> str:
    return f"(CASE WHEN {table} = 'base_trademark' THEN {_jlong(doc, '$.tm_id')} ELSE {_jlong(doc, '$.id')} END)"


def _day(ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"


def _hour2(ms: str) -> str:
    return f"lpad(CAST(((CAST(floor({ms} / 3600000) AS BIGINT) % 24) + 24) % 24 AS VARCHAR), 2, '0')"


def _object(table: str) -> str:
    return (f"SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' "
            f"THEN value END AS j FROM {table}")


_START_TYPE = _jtype("j", "$.start")

LOG_CTES = f"""
log_msg AS ({_object('app_logs')}),
log_class AS (
  SELECT *,
    CASE WHEN {_jtype('j', '$.common.mid')} = 'VARCHAR' THEN {_jtext('j', '$.common.mid')} END AS mid,
    {_jlong('j', '$.ts')} AS ts,
    coalesce({_START_TYPE} <> 'NULL'
             AND NOT ({_START_TYPE} = 'VARCHAR' AND {_jtext('j', '$.start')} = ''), false) AS is_launch
  FROM log_msg),
log_reason AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json' WHEN mid IS NULL OR mid = '' THEN 'no_mid'
                 WHEN ts IS NULL THEN 'bad_ts' END AS reason
  FROM log_class),
logs AS (
  SELECT "partition", "offset", ingest_time, mid,
    {_jtext('j', '$.common.uid')} AS uid, {_jtext('j', '$.common.ar')} AS ar,
    {_jtext('j', '$.common.ba')} AS ba, {_jtext('j', '$.common.ch')} AS ch,
    {_jtext('j', '$.common.md')} AS md, {_jtext('j', '$.common.os')} AS os,
    {_jtext('j', '$.common.vc')} AS vc, ts, is_launch,
    CASE WHEN is_launch THEN CAST(json_extract(j, '$.start') AS VARCHAR) END AS start_json
  FROM log_reason WHERE reason IS NULL),
launches AS (
  SELECT "partition", "offset", ingest_time, mid, uid, ar, ba, ch, md, os, vc,
    {_day('ts')} AS td, {_hour2('ts')} AS th, ts
  FROM logs WHERE is_launch),
dau AS (
  SELECT td, mid, th, ts, uid, ar, ba, ch, md, os, vc FROM (
    SELECT *, row_number() OVER (PARTITION BY td, mid ORDER BY ts, uid NULLS FIRST, ar NULLS FIRST,
      ba NULLS FIRST, ch NULLS FIRST, md NULLS FIRST, os NULLS FIRST, vc NULLS FIRST) AS rn
    FROM launches) WHERE rn = 1)"""

_TRADE_DATA_TYPE = _jtype("j", "$.data")
CDC_CTES = f"""
trade_msg AS ({_object('trade_changes')}),
trade_routed AS (
  SELECT "partition", "offset", ingest_time, {_jtext('j', '$.table')} AS table_name,
    {_jtext('j', '$.type')} AS change_type, json_extract(j, '$.data') AS data
  FROM trade_msg
  WHERE {_jtype('j', '$.table')} = 'VARCHAR' AND {_jtype('j', '$.type')} = 'VARCHAR'
    AND {_jtext('j', '$.type')} NOT IN ('bootstrap-start', 'bootstrap-complete')
    AND {_jtext('j', '$.table')} <> 'bootstrap'
    AND {_TRADE_DATA_TYPE} IS NOT NULL AND {_TRADE_DATA_TYPE} <> 'NULL'
    AND NOT ({_TRADE_DATA_TYPE} = 'VARCHAR' AND {_jtext('j', '$.data')} = '')),
catalog_msg AS ({_object('catalog_changes')}),
catalog_routed AS (
  SELECT "partition", "offset", CAST(r.pos AS INTEGER) AS pos, ingest_time,
    {_jtext('j', '$.table')} AS table_name, {_jtext('j', '$.type')} AS change_type,
    json_extract(j, '$.data[' || r.pos || ']') AS data
  FROM catalog_msg
  CROSS JOIN LATERAL (SELECT range AS pos FROM range(CAST(json_array_length(j, '$.data') AS BIGINT))) r
  WHERE {_jtype('j', '$.table')} = 'VARCHAR' AND {_jtype('j', '$.data')} = 'ARRAY'),
trade_keyed AS (SELECT *, {_pk('table_name', 'data')} AS pk FROM trade_routed),
catalog_keyed AS (SELECT *, {_pk('table_name', 'data')} AS pk FROM catalog_routed),
catalog_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, pk
                 ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
                 FROM catalog_keyed WHERE pk IS NOT NULL) WHERE rn = 1),
dim_province AS (
  SELECT pk AS id, {_jtext('data', '$.name')} AS name, {_jlong('data', '$.region_id')} AS region_id,
    {_jtext('data', '$.area_code')} AS area_code, {_jtext('data', '$.iso_code')} AS iso_code,
    {_jtext('data', '$.iso_code_3166_2')} AS iso_code_3166_2
  FROM catalog_last WHERE table_name = 'base_province'),
dim_sku AS (
  SELECT pk AS id, {_jlong('data', '$.spu_id')} AS spu_id,
    TRY_CAST({_jtext('data', '$.price')} AS DECIMAL(18,2)) AS price,
    {_jtext('data', '$.sku_name')} AS sku_name, {_jtext('data', '$.sku_desc')} AS sku_desc,
    TRY_CAST({_jtext('data', '$.weight')} AS DOUBLE) AS weight, {_jlong('data', '$.tm_id')} AS tm_id,
    {_jlong('data', '$.category3_id')} AS category3_id,
    {_jtext('data', '$.sku_default_img')} AS sku_default_img, {_jtime('data', '$.create_time')} AS create_time
  FROM catalog_last WHERE table_name = 'sku_info'),
dim_spu AS (
  SELECT pk AS id, {_jtext('data', '$.spu_name')} AS spu_name,
    {_jtext('data', '$.description')} AS description,
    {_jlong('data', '$.category3_id')} AS category3_id, {_jlong('data', '$.tm_id')} AS tm_id
  FROM catalog_last WHERE table_name = 'spu_info'),
dim_trademark AS (
  SELECT pk AS id, {_jtext('data', '$.tm_name')} AS name FROM catalog_last WHERE table_name = 'base_trademark'),
dim_category3 AS (
  SELECT pk AS id, {_jtext('data', '$.name')} AS name, {_jlong('data', '$.category2_id')} AS category2_id
  FROM catalog_last WHERE table_name = 'base_category3'),
user_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY "partition" DESC, "offset" DESC) AS rn
                 FROM trade_keyed WHERE table_name = 'user_info' AND pk IS NOT NULL) WHERE rn = 1),
dim_user AS (
  SELECT id, gender, birthday,
    CASE WHEN age < 20 THEN 'under_20' WHEN age <= 30 THEN '20_to_30' WHEN age > 30 THEN 'over_30' END AS age_group,
    CASE WHEN gender = 'M' THEN 'male' ELSE 'female' END AS gender_name
  FROM (SELECT pk AS id, {_jtext('data', '$.gender')} AS gender,
          CAST(TRY_STRPTIME({_jtext('data', '$.birthday')}, '%Y-%m-%d') AS DATE) AS birthday,
          CAST(floor(date_diff('day', CAST(TRY_STRPTIME({_jtext('data', '$.birthday')}, '%Y-%m-%d') AS DATE),
                                DATE '2026-12-01') / 365) AS INTEGER) AS age
        FROM user_last)),
first_version AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, pk ORDER BY "partition", "offset") AS rn
                 FROM trade_keyed WHERE table_name IN ('order_info', 'order_detail') AND pk IS NOT NULL)
  WHERE rn = 1),
orders_raw AS (
  SELECT pk AS id, {_jlong('data', '$.province_id')} AS province_id,
    {_jtext('data', '$.order_status')} AS order_status, {_jlong('data', '$.user_id')} AS user_id,
    {_jmoney('data', '$.final_total_amount')} AS final_total_amount,
    {_jmoney('data', '$.benefit_reduce_amount')} AS benefit_reduce_amount,
    {_jmoney('data', '$.original_total_amount')} AS original_total_amount,
    {_jmoney('data', '$.feight_fee')} AS feight_fee,
    {_jtime('data', '$.expire_time')} AS expire_time, {_jtime('data', '$.create_time')} AS create_time
  FROM first_version WHERE table_name = 'order_info'),
first_orders AS (
  SELECT user_id, id AS first_order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS LAST, id) AS rn
    FROM orders_raw WHERE user_id IS NOT NULL) WHERE rn = 1),
orders AS (
  SELECT o.*, CAST(o.create_time AS DATE) AS create_date, strftime(o.create_time, '%H') AS create_hour,
    CASE WHEN f.first_order_id IS NOT NULL THEN '1' ELSE '0' END AS if_first_order,
    p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
    u.age_group AS user_age_group, u.gender_name AS user_gender
  FROM orders_raw o
  LEFT JOIN first_orders f ON o.id = f.first_order_id
  LEFT JOIN dim_province p ON o.province_id = p.id
  LEFT JOIN dim_user u ON o.user_id = u.id),
lines_raw AS (
  SELECT pk AS id, {_jlong('data', '$.order_id')} AS order_id, {_jlong('data', '$.sku_id')} AS sku_id,
    {_jmoney('data', '$.order_price')} AS order_price, {_jlong('data', '$.sku_num')} AS sku_num,
    {_jtext('data', '$.sku_name')} AS sku_name, {_jtime('data', '$.create_time')} AS create_time
  FROM first_version WHERE table_name = 'order_detail'),
lines AS (
  SELECT l.*, s.spu_id, s.tm_id, s.category3_id, sp.spu_name, t.name AS tm_name, c.name AS category3_name
  FROM lines_raw l
  LEFT JOIN dim_sku s ON l.sku_id = s.id
  LEFT JOIN dim_spu sp ON s.spu_id = sp.id
  LEFT JOIN dim_trademark t ON s.tm_id = t.id
  LEFT JOIN dim_category3 c ON s.category3_id = c.id),
alloc_in AS (
  SELECT l.id AS order_detail_id, l.order_id, l.order_price, l.sku_num,
    o.original_total_amount, o.final_total_amount,
    CAST(l.order_price * 100 AS HUGEINT) * l.sku_num AS line_c,
    CAST(o.original_total_amount * 100 AS HUGEINT) AS orig_c,
    CAST(o.final_total_amount * 100 AS HUGEINT) AS paid_c
  FROM lines l JOIN orders o ON l.order_id = o.id),
alloc_share AS (
  SELECT *, CASE WHEN line_c = 0 THEN CAST(0 AS HUGEINT)
                 WHEN orig_c <> 0 THEN (2 * line_c * paid_c + orig_c) // (2 * orig_c) END AS share_c
  FROM alloc_in),
alloc_share_whole AS (
  SELECT * REPLACE ((share_c // 100) * 100 AS share_c) FROM alloc_share),
"""


def _alloc_steps(source: str, name: str) -> str:
    return f"""
{name}_run AS (
  SELECT *,
    sum(line_c) OVER (PARTITION BY order_id ORDER BY order_detail_id ROWS UNBOUNDED PRECEDING) AS run_c,
    row_number() OVER (PARTITION BY order_id ORDER BY order_detail_id) = 1 AS is_first,
    coalesce(sum(share_c) OVER (PARTITION BY order_id ORDER BY order_detail_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_c
  FROM {source}),
{name} AS (
  SELECT *, coalesce(run_c = orig_c AND (line_c <> 0 OR is_first), false) AS closes,
    CAST(CAST(CASE WHEN run_c = orig_c AND (line_c <> 0 OR is_first) THEN paid_c - earlier_c
                   ELSE share_c END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS final_detail_amount
  FROM {name}_run)"""


ORDER_CTES = CDC_CTES + _alloc_steps("alloc_share", "allocated") + "," + \
    _alloc_steps("alloc_share_whole", "allocated_whole") + """,
wide AS (
  SELECT a.order_detail_id, a.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
    l.order_price AS sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount, o.original_total_amount,
    o.feight_fee, o.final_total_amount, a.final_detail_amount, o.if_first_order, o.province_name,
    o.province_area_code, o.user_age_group, o.user_gender, o.create_date AS dt, l.spu_id, l.tm_id,
    l.category3_id, l.spu_name, l.tm_name, l.category3_name
  FROM allocated a JOIN lines l ON a.order_detail_id = l.id JOIN orders o ON a.order_id = o.id),
deltas AS (
  SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(epoch(create_time) / 5) AS BIGINT) * 5 + 5)
           AS stat_time, spu_id, spu_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount
  FROM wide WHERE create_time IS NOT NULL GROUP BY ALL)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip().rstrip(',')}\n{body}\n"


DECODE_APP_LOGS = _with(LOG_CTES, """SELECT "partition", "offset", mid, uid, ar, ba, ch, md, os, vc, ts,
  is_launch, start_json FROM logs""")
LOG_REJECTS = _with(LOG_CTES, """SELECT "partition", "offset", reason, value FROM log_reason
  WHERE reason IS NOT NULL""")
LOG_SPLIT_ARCHIVE = _with(LOG_CTES, """SELECT "partition", "offset",
  CASE WHEN j IS NULL THEN 'reject' WHEN is_launch THEN 'start' ELSE 'common' END AS route,
  CAST(timezone('UTC', ingest_time) AS DATE) AS archive_day, value FROM log_class""")
START_LOG_FLATTEN = _with(LOG_CTES, """SELECT "partition", "offset", mid, uid, ar, ba, ch, md, os, vc,
  td, th, ts FROM launches""")
DAU_DAILY = _with(LOG_CTES, "SELECT * FROM dau")
DAU_TOTAL = _with(LOG_CTES, "SELECT count(*) AS dau FROM dau WHERE td = DATE '2026-11-15'")
DAU_BY_HOUR = _with(LOG_CTES, "SELECT th, count(*) AS dau FROM dau WHERE td = DATE '2026-11-15' GROUP BY th")
NEW_DEVICES = _with(LOG_CTES, """SELECT count(*) AS new_devices FROM
  (SELECT mid, min(td) AS first_td FROM dau GROUP BY mid) WHERE first_td = DATE '2026-11-15'""")
REALTIME_TOTALS = _with(LOG_CTES, """SELECT 'dau' AS id, 'Active devices' AS name, count(*) AS value
  FROM dau WHERE td = DATE '2026-11-15'
  UNION ALL SELECT 'newMid', 'New devices', count(*) FROM
  (SELECT mid, min(td) AS first_td FROM dau GROUP BY mid) WHERE first_td = DATE '2026-11-15'""")
DAU_TODAY_VS_YESTERDAY = _with(LOG_CTES, """SELECT CASE WHEN td = DATE '2026-11-15' THEN 'today'
  ELSE 'yesterday' END AS day, th, count(*) AS dau FROM dau
  WHERE td IN (DATE '2026-11-15', DATE '2026-11-14') GROUP BY ALL""")
DAU_BY_CHANNEL = _with(LOG_CTES, "SELECT td, ch, count(*) AS dau FROM dau GROUP BY td, ch")
DAU_DAILY_COUNTS = _with(LOG_CTES, """SELECT d.td, d.dau, coalesce(n.new_devices, 0) AS new_devices,
  d.dau - coalesce(n.new_devices, 0) AS returning
  FROM (SELECT td, count(*) AS dau FROM dau GROUP BY td) d
  LEFT JOIN (SELECT first_td AS td, count(*) AS new_devices FROM
             (SELECT mid, min(td) AS first_td FROM dau GROUP BY mid) GROUP BY first_td) n USING (td)""")
DEVICE_FIRST_SEEN = _with(LOG_CTES, """SELECT mid, min(td) AS first_td, min(ts) AS first_ts,
  count(DISTINCT td) AS active_days FROM dau GROUP BY mid""")
DAU_BY_HOUR_LOCAL_ZONE = _with(LOG_CTES, """SELECT th8, count(*) AS dau FROM (
  SELECT mid, arg_min(lpad(CAST(((CAST(floor((ts + 28800000) / 3600000) AS BIGINT) % 24) + 24) % 24
         AS VARCHAR), 2, '0'), ts) AS th8
  FROM launches WHERE (DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER)) = DATE '2026-11-15'
  GROUP BY mid) GROUP BY th8""")
LATE_LAUNCH_LOGS = _with(LOG_CTES + """,
inst AS (
  SELECT ingest_time, max(ts) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS ahead FROM (SELECT ingest_time, max(ts) AS ts FROM launches GROUP BY ingest_time))""",
    """SELECT l."partition", l."offset", l.mid, l.ts, l.ingest_time, i.ahead - l.ts AS behind_ms
FROM launches l JOIN inst i USING (ingest_time) WHERE i.ahead - l.ts > 93600000""")

EXACT_DAU_PER_DAY = _with(LOG_CTES, "SELECT td, CAST(count(DISTINCT mid) AS DOUBLE) AS dau_estimate FROM launches GROUP BY td")

_LATEST_COMMIT = """latest AS (
  SELECT group_id, topic, "partition", next_offset, committed_at, commits FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn,
           count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
    FROM consumer_offsets) WHERE rn = 1)"""

COMMITTED_OFFSETS = _with(_LATEST_COMMIT, "SELECT * FROM latest")
CONSUMER_LAG = _with(_LATEST_COMMIT + """,
msgs AS (SELECT topic, "partition", "offset" FROM app_logs UNION ALL
         SELECT topic, "partition", "offset" FROM trade_changes UNION ALL
         SELECT topic, "partition", "offset" FROM catalog_changes),
pairs AS (SELECT DISTINCT g.group_id, g.topic, m."partition"
          FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) g JOIN msgs m USING (topic))""",
    """SELECT p.group_id, p.topic, p."partition", l.next_offset,
  (SELECT max("offset") + 1 FROM msgs m WHERE m.topic = p.topic AND m."partition" = p."partition") AS end_offset,
  (SELECT count(*) FROM msgs m WHERE m.topic = p.topic AND m."partition" = p."partition"
     AND (l.next_offset IS NULL OR m."offset" >= l.next_offset)) AS lag
FROM pairs p LEFT JOIN latest l USING (group_id, topic, "partition")""")
SOURCE_FROM_OFFSETS = _with(_LATEST_COMMIT, """SELECT a.topic, a."partition", a."offset", a.key, a.value,
  a.ingest_time FROM app_logs a LEFT JOIN (SELECT "partition", next_offset FROM latest
  WHERE group_id = 'dau-daily' AND topic = 'app-log') s USING ("partition")
WHERE s.next_offset IS NULL OR a."offset" >= s.next_offset""")

MAXWELL_CDC_ROUTER = _with(CDC_CTES, """SELECT "partition", "offset", 'ODS_' || upper(table_name) AS target,
  change_type, CAST(data AS VARCHAR) AS row FROM trade_routed""")
CANAL_CDC_ROUTER = _with(CDC_CTES, """SELECT "partition", "offset", pos, 'ODS_' || upper(table_name) AS target,
  change_type, CAST(data AS VARCHAR) AS row FROM catalog_routed""")
CDC_CHANGE_LOG = _with(CDC_CTES, """SELECT 'trade' AS source, "partition", "offset", 0 AS pos, table_name,
  upper(change_type) AS change_type, pk, CAST(data AS VARCHAR) AS row FROM trade_keyed
UNION ALL SELECT 'catalog', "partition", "offset", pos, table_name, upper(change_type), pk,
  CAST(data AS VARCHAR) FROM catalog_keyed""")

_T = _jtext("j", "$.table")
_TRADE_ROUTED = (f"({_jtype('j', '$.type')} = 'VARCHAR' AND {_jtext('j', '$.type')} NOT IN "
                 f"('bootstrap-start', 'bootstrap-complete') AND {_T} <> 'bootstrap' "
                 f"AND {_jtype('j', '$.data')} IS NOT NULL AND {_jtype('j', '$.data')} <> 'NULL' "
                 f"AND NOT ({_jtype('j', '$.data')} = 'VARCHAR' AND {_jtext('j', '$.data')} = ''))")
CDC_REJECTS = _with(CDC_CTES, f"""SELECT 'trade' AS source, "partition", "offset",
  CASE WHEN j IS NULL THEN 'bad_json' WHEN {_jtype('j', '$.table')} IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
       WHEN {_TRADE_ROUTED} AND {_pk(_T, "json_extract(j, '$.data')")} IS NULL THEN 'no_key' END AS reason, value
FROM trade_msg WHERE reason IS NOT NULL
UNION ALL
SELECT 'catalog', "partition", "offset",
  CASE WHEN j IS NULL THEN 'bad_json' WHEN {_jtype('j', '$.table')} IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
       WHEN {_jtype('j', '$.data')} = 'ARRAY' AND EXISTS (
         SELECT 1 FROM catalog_keyed k WHERE k."partition" = c."partition" AND k."offset" = c."offset"
           AND k.pk IS NULL) THEN 'no_key' END AS reason, value
FROM catalog_msg c WHERE reason IS NOT NULL""")

DIM_PROVINCE = _with(CDC_CTES, "SELECT * FROM dim_province")
DIM_SKU = _with(CDC_CTES, "SELECT * FROM dim_sku")
DIM_SPU = _with(CDC_CTES, "SELECT * FROM dim_spu")
DIM_TRADEMARK = _with(CDC_CTES, "SELECT * FROM dim_trademark")
DIM_CATEGORY3 = _with(CDC_CTES, "SELECT * FROM dim_category3")
DIM_USER = _with(CDC_CTES, "SELECT * FROM dim_user")

ORDER_INFO_ENRICH = _with(ORDER_CTES, "SELECT * FROM orders")
ORDER_DETAIL_ENRICH = _with(ORDER_CTES, "SELECT * FROM lines")
CONSUMED_USERS = _with(ORDER_CTES, "SELECT user_id, '1' AS if_consumed, first_order_id FROM first_orders")
JOIN_ORDER_LINES_WITHIN = _with(ORDER_CTES, """SELECT l.id AS order_detail_id, l.order_id,
  o.create_time AS order_create_time, l.create_time AS line_create_time,
  CAST(epoch_ms(l.create_time) - epoch_ms(o.create_time) AS BIGINT) AS gap_ms
FROM lines_raw l JOIN orders_raw o ON l.order_id = o.id
WHERE abs(epoch_ms(l.create_time) - epoch_ms(o.create_time)) <= 10000""")
ORPHAN_ORDER_LINES = _with(ORDER_CTES, """SELECT id, order_id, sku_id, create_time FROM lines_raw l
WHERE NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.id = l.order_id)""")
ALLOCATE_PAYMENT = _with(ORDER_CTES, "SELECT order_detail_id, order_id, final_detail_amount FROM allocated")
ALLOCATE_PAYMENT_WHOLE_UNITS = _with(ORDER_CTES,
                                     "SELECT order_detail_id, order_id, final_detail_amount FROM allocated_whole")
ALLOCATION_RECONCILE = _with(ORDER_CTES, """SELECT order_id, max(final_total_amount) AS paid,
  max(original_total_amount) AS original, CAST(sum(order_price * sku_num) AS DECIMAL(18,2)) AS lines_value,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS allocated, count(*) AS line_count, bool_or(closes) AS complete
FROM allocated GROUP BY order_id""")
ORDER_WIDE_BUILD = _with(ORDER_CTES, "SELECT * FROM wide")
ORDER_AMOUNT_TOTAL = _with(ORDER_CTES, """SELECT coalesce(CAST(sum(final_detail_amount) AS DECIMAL(18,2)), 0)
  AS sum_amount FROM wide WHERE dt = DATE '2026-11-15'""")
ORDER_AMOUNT_TOTAL_LITERAL = _with(ORDER_CTES, """SELECT coalesce(CAST(sum(final_total_amount) AS DECIMAL(18,2)), 0)
  AS sum_amount FROM wide WHERE dt = DATE '2026-11-15'""")
ORDER_AMOUNT_BY_HOUR = _with(ORDER_CTES, """SELECT CAST(hour(create_time) AS INTEGER) AS hr,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS am FROM wide WHERE dt = DATE '2026-11-15' GROUP BY ALL""")
ORDER_AMOUNT_BY_HOUR_LITERAL = _with(ORDER_CTES, """SELECT CAST(hour(create_time) AS INTEGER) AS hr,
  CAST(sum(final_total_amount) AS DECIMAL(18,2)) AS am FROM wide WHERE dt = DATE '2026-11-15' GROUP BY ALL""")
REVENUE_TODAY_VS_YESTERDAY_BY_HOUR = _with(ORDER_CTES, """SELECT
  CASE WHEN dt = DATE '2026-11-15' THEN 'today' ELSE 'yesterday' END AS day, CAST(hour(create_time) AS INTEGER) AS hr,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS am
FROM wide WHERE dt IN (DATE '2026-11-15', DATE '2026-11-14') GROUP BY ALL""")
REVENUE_BY_PROVINCE_DAY = _with(ORDER_CTES, """SELECT dt, province_name,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders,
  count(*) AS lines FROM wide GROUP BY ALL""")
REVENUE_FIRST_VS_REPEAT = _with(ORDER_CTES, """SELECT dt, if_first_order,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders,
  count(*) AS lines, count(DISTINCT user_id) AS users FROM wide GROUP BY ALL""")
REVENUE_BY_AGE_GENDER = _with(ORDER_CTES, """SELECT dt, user_age_group, user_gender,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders,
  count(*) AS lines FROM wide GROUP BY ALL""")
REVENUE_BY_CATEGORY3 = _with(ORDER_CTES, """SELECT dt, category3_id, category3_name,
  CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS revenue, sum(sku_num) AS units,
  count(DISTINCT order_id) AS orders FROM wide GROUP BY ALL""")
SPU_AMOUNT_DELTAS = _with(ORDER_CTES, "SELECT * FROM deltas")
SPU_AMOUNT_DAILY = _with(ORDER_CTES, """SELECT CAST(stat_time - INTERVAL 5 SECOND AS DATE) AS day, spu_id, spu_name,
  CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM deltas GROUP BY ALL""")
SPU_TOP_N = _with(ORDER_CTES, """SELECT CAST(row_number() OVER (ORDER BY amount DESC, spu_id NULLS LAST, spu_name)
  AS INTEGER) AS rank, spu_id, spu_name, amount FROM (
  SELECT spu_id, spu_name, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM deltas
  WHERE stat_time > TIMESTAMP '2026-11-08 00:00:00' AND stat_time < TIMESTAMP '2026-11-15 00:00:00'
  GROUP BY ALL) QUALIFY rank <= 10""")
TRADEMARK_TOP_N = _with(ORDER_CTES, """SELECT CAST(row_number() OVER (ORDER BY amount DESC, tm_id NULLS LAST, tm_name)
  AS INTEGER) AS rank, tm_id, tm_name, amount FROM (
  SELECT tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(18,2)) AS amount FROM wide
  WHERE create_time >= TIMESTAMP '2026-11-08 00:00:00' AND create_time < TIMESTAMP '2026-11-14 23:59:55'
  GROUP BY ALL) QUALIFY rank <= 10""")

PAYMENT_RECONCILE = _with(ORDER_CTES + f""",
payments AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY "partition", "offset") AS rn
                 FROM trade_keyed WHERE table_name = 'payment_info' AND pk IS NOT NULL) WHERE rn = 1),
paid AS (
  SELECT {_jlong('data', '$.order_id')} AS order_id, count(*) AS payments,
         CAST(sum({_jmoney('data', '$.total_amount')}) AS DECIMAL(18,2)) AS paid_amount
  FROM payments WHERE {_jlong('data', '$.order_id')} IS NOT NULL GROUP BY 1)""",
    """SELECT p.order_id, p.payments, p.paid_amount, o.final_total_amount AS order_amount,
  CAST(p.paid_amount - o.final_total_amount AS DECIMAL(18,2)) AS difference,
  coalesce(p.paid_amount = o.final_total_amount, false) AS matches
FROM paid p LEFT JOIN orders_raw o ON p.order_id = o.id""")
ORDER_STATUS_TIMELINE = _with(CDC_CTES.strip().rstrip(",") + f""",
status_log AS (
  SELECT pk AS id, {_jlong('data', '$.order_id')} AS order_id, {_jtext('data', '$.order_status')} AS order_status,
         {_jtime('data', '$.operate_time')} AS operate_time
  FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY "partition", "offset") AS rn
        FROM trade_keyed WHERE table_name = 'order_status_log' AND pk IS NOT NULL) WHERE rn = 1)""",
    """SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS step, order_status, operate_time AS entered_at,
  lead(operate_time) OVER w AS left_at,
  CAST(epoch(lead(operate_time) OVER w) - epoch(operate_time) AS BIGINT) AS seconds_in_status
FROM status_log WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY operate_time NULLS LAST, id)""")

PAGE_FUNNEL = _with(LOG_CTES + f""",
views AS (
  SELECT l.mid, l.ts, {_day('l.ts')} AS td, {_jtext('r.j', '$.page.page_id')} AS page_id
  FROM logs l JOIN log_reason r USING ("partition", "offset")),
firsts AS (
  SELECT td, mid,
    min(ts) FILTER (WHERE page_id = 'home') AS p0, min(ts) FILTER (WHERE page_id = 'good_detail') AS p1,
    min(ts) FILTER (WHERE page_id = 'cart') AS p2, min(ts) FILTER (WHERE page_id = 'trade') AS p3
  FROM views WHERE page_id IN ('home', 'good_detail', 'cart', 'trade') GROUP BY td, mid),
steps AS (
  SELECT td, p0 IS NOT NULL AS s1, p0 IS NOT NULL AND p1 >= p0 AS s2,
    p0 IS NOT NULL AND p1 >= p0 AND p2 >= p1 AS s3, p0 IS NOT NULL AND p1 >= p0 AND p2 >= p1 AND p3 >= p2 AS s4
  FROM firsts)""",
    """SELECT td, 1 AS step, 'home' AS page_id, count(*) FILTER (WHERE s1) AS devices FROM steps GROUP BY td
UNION ALL SELECT td, 2, 'good_detail', count(*) FILTER (WHERE s2) FROM steps GROUP BY td
UNION ALL SELECT td, 3, 'cart', count(*) FILTER (WHERE s3) FROM steps GROUP BY td
UNION ALL SELECT td, 4, 'trade', count(*) FILTER (WHERE s4) FROM steps GROUP BY td""")

APP_SESSIONS = _with(LOG_CTES + f""",
first_sent AS (
  SELECT "partition", "offset", mid, ts, is_launch,
    CASE WHEN {_jtype('j', '$.page.page_id')} = 'VARCHAR' THEN {_jtext('j', '$.page.page_id')} END AS page_id
  FROM log_reason WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") = 1),
paused AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, "partition", "offset") > 1800000, true) AS begins
  FROM first_sent),
visits AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY mid ORDER BY ts, "partition", "offset"
    ROWS UNBOUNDED PRECEDING) AS visit
  FROM paused)""",
    """SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (WHERE is_launch) AS launches,
  count(page_id) AS page_views,
  first(page_id ORDER BY ts, "partition", "offset") FILTER (WHERE page_id IS NOT NULL) AS entry_page,
  last(page_id ORDER BY ts, "partition", "offset") FILTER (WHERE page_id IS NOT NULL) AS exit_page
FROM visits GROUP BY mid, visit""")

DEVICE_RETENTION = _with(LOG_CTES + """,
cohorts AS (SELECT mid, min(td) AS cohort_day FROM dau GROUP BY mid),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)""",
    """SELECT cohort_day, CAST(td - cohort_day AS INTEGER) AS day_number, count(*) AS devices, cohort_size,
  count(*) / cohort_size AS retention
FROM dau JOIN cohorts USING (mid) JOIN sizes USING (cohort_day) GROUP BY cohort_day, td, cohort_size""")

ITEM_CONVERSION = _with(LOG_CTES + "," + ORDER_CTES + f""",
seen AS (
  SELECT DISTINCT {_day('ts')} AS day, {_jlong('j', '$.page.item')} AS sku_id, mid, ts FROM log_reason
  WHERE reason IS NULL AND {_jtext('j', '$.page.page_id')} = 'good_detail' AND {_jtext('j', '$.page.item_type')} = 'sku_id'),
viewed AS (
  SELECT day, sku_id, count(*) AS views, count(DISTINCT mid) AS viewers FROM seen WHERE sku_id IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT dt AS day, sku_id, count(DISTINCT order_id) AS orders, sum(sku_num) AS units, sum(final_detail_amount) AS revenue
  FROM wide WHERE dt IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)""",
    """SELECT day, sku_id, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, coalesce(orders, 0) AS orders,
  CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM viewed FULL JOIN sold USING (day, sku_id)""")

SKU_PRICE_PERIODS = _with(ORDER_CTES + f""",
prices AS (
  SELECT pk AS sku_id, {_jmoney('data', '$.price')} AS price, ingest_time,
    row_number() OVER (PARTITION BY pk ORDER BY ingest_time, "partition", "offset", pos) AS n
  FROM catalog_keyed WHERE table_name = 'sku_info' AND pk IS NOT NULL),
starts AS (
  SELECT a.* FROM prices a LEFT JOIN prices b ON a.sku_id = b.sku_id AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.price IS DISTINCT FROM b.price),
periods AS (
  SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY n) AS INTEGER) AS period, price,
    ingest_time AS valid_from, lead(ingest_time) OVER (PARTITION BY sku_id ORDER BY n) AS valid_to
  FROM starts)""",
    """SELECT p.*, count(w.order_detail_id) AS lines, CAST(coalesce(sum(w.sku_num), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(w.final_detail_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM periods p LEFT JOIN wide w ON w.sku_id = p.sku_id AND (p.period = 1 OR w.create_time >= p.valid_from)
  AND w.create_time < coalesce(p.valid_to, TIMESTAMP '9999-01-01')
GROUP BY ALL""")

def _valid(alias: str, table: str, key: str) -> str:
    """Joins the version of a dimension row that was valid when order ``o`` was placed."""
    placed = "coalesce(o.create_time, TIMESTAMP '0001-01-01')"
    return (f"LEFT JOIN versions {alias} ON {alias}.table_name = '{table}' AND {alias}.pk = {key} "
            f"AND ({alias}.n = 1 OR {alias}.since <= {placed}) AND ({alias}.until IS NULL OR {placed} < {alias}.until)")


ORDER_WIDE_AS_OF = _with(ORDER_CTES + """,
versions AS (
  SELECT table_name, pk, data, ingest_time AS since, row_number() OVER w AS n, lead(ingest_time) OVER w AS until
  FROM (SELECT table_name, pk, data, ingest_time, "partition", "offset", pos FROM catalog_keyed UNION ALL
        SELECT table_name, pk, data, ingest_time, "partition", "offset", 0 FROM trade_keyed WHERE table_name = 'user_info')
  WHERE pk IS NOT NULL
  WINDOW w AS (PARTITION BY table_name, pk ORDER BY ingest_time, "partition", "offset", pos))""",
    f"""SELECT w.* EXCLUDE (age) FROM (
  SELECT w.* REPLACE ({_jtext('p.data', '$.name')} AS province_name, {_jtext('p.data', '$.area_code')} AS province_area_code,
      CASE WHEN age < 20 THEN 'under_20' WHEN age <= 30 THEN '20_to_30' WHEN age > 30 THEN 'over_30' END AS user_age_group,
      CASE WHEN u.pk IS NOT NULL THEN CASE WHEN {_jtext('u.data', '$.gender')} = 'M' THEN 'male' ELSE 'female' END END AS user_gender,
      {_jlong('s.data', '$.spu_id')} AS spu_id, {_jlong('s.data', '$.tm_id')} AS tm_id,
      {_jlong('s.data', '$.category3_id')} AS category3_id, {_jtext('x.data', '$.spu_name')} AS spu_name,
      {_jtext('t.data', '$.tm_name')} AS tm_name, {_jtext('c.data', '$.name')} AS category3_name),
    a.age
  FROM wide w JOIN orders o ON o.id = w.order_id
  {_valid('p', 'base_province', 'o.province_id')} {_valid('u', 'user_info', 'o.user_id')} {_valid('s', 'sku_info', 'w.sku_id')}
  {_valid('x', 'spu_info', _jlong('s.data', '$.spu_id'))} {_valid('t', 'base_trademark', _jlong('s.data', '$.tm_id'))}
  {_valid('c', 'base_category3', _jlong('s.data', '$.category3_id'))}
  CROSS JOIN LATERAL (SELECT CAST(floor(date_diff('day', CAST(TRY_STRPTIME({_jtext('u.data', '$.birthday')}, '%Y-%m-%d') AS DATE),
    w.dt) / 365) AS INTEGER) AS age) a) w""")

SCHEMA_DRIFT = _with("""all_messages AS (
  SELECT topic, ingest_time, value FROM app_logs UNION ALL SELECT topic, ingest_time, value FROM trade_changes
  UNION ALL SELECT topic, ingest_time, value FROM catalog_changes),
bodies AS (
  SELECT topic, CAST(ingest_time AS DATE) AS day, row_number() OVER () AS message, CAST(value AS JSON) AS j,
    CASE WHEN json_type(value, '$.table') = 'VARCHAR' THEN json_extract_string(value, '$.table') END AS table_name
  FROM all_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
found AS (
  SELECT DISTINCT topic, table_name, day, message, replace(regexp_replace(regexp_replace(t.fullkey, '[[][0-9]+[]]', '[]', 'g'), '^[$][.]?', ''), '"', '') AS path,
    CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type
  FROM bodies, json_tree(bodies.j) t WHERE t.type <> 'NULL'),
seen AS (
  SELECT topic, table_name, path, json_type, min(day) AS first_day, max(day) AS last_day, count(*) AS messages FROM found GROUP BY ALL)""",
    """SELECT topic, table_name, path, json_type, CASE
  WHEN first_day = min(first_day) OVER (PARTITION BY topic, table_name) THEN 'initial'
  WHEN first_day > min(first_day) OVER (PARTITION BY topic, table_name, path) THEN 'new_type' ELSE 'new_field' END AS change,
  first_day, last_day, messages
FROM seen QUALIFY path <> ''""")

SPU_LEADERBOARDS = _with(ORDER_CTES + """,
grains AS (SELECT unnest(['hour', 'day', 'week', 'month']) AS grain),
sums AS (
  SELECT grain, CAST(date_trunc(grain, stat_time - INTERVAL 5 SECOND) AS TIMESTAMP) AS period_start, spu_id, max(spu_name) AS spu_name,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
  FROM deltas, grains GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY grain, period_start ORDER BY amount DESC, spu_id NULLS LAST) AS INTEGER) AS rank FROM sums)""",
    """SELECT r.grain, r.period_start, r.rank, r.spu_id, r.spu_name, r.amount, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON r.grain = b.grain AND r.spu_id IS NOT DISTINCT FROM b.spu_id
  AND r.period_start = b.period_start + CAST('1 ' || b.grain AS INTERVAL)
WHERE r.rank <= 10""")

ORDER_CHANNEL = _with(LOG_CTES + "," + ORDER_CTES + """,
touches AS (
  SELECT *, TRY_CAST(uid AS BIGINT) AS user_id FROM logs WHERE regexp_full_match(uid, '[0-9]+'))""",
    """SELECT o.id AS order_id, o.user_id, o.create_time, o.final_total_amount AS amount, t.mid, t.ch, t.ts AS touch_ts
FROM orders o LEFT JOIN touches t ON t.user_id = o.user_id AND t.ts <= epoch_ms(o.create_time)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY t.ts DESC NULLS LAST, t."partition" DESC, t."offset" DESC) = 1""")

CUSTOMER_PROFILE = _with(LOG_CTES + "," + ORDER_CTES + f""",
used AS (
  SELECT TRY_CAST(uid AS BIGINT) AS user_id, count(DISTINCT mid) AS devices, count(DISTINCT {_day('ts')}) AS active_days, max(ts) AS last_seen_ts
  FROM logs WHERE regexp_full_match(uid, '[0-9]+') GROUP BY 1),
bought AS (
  SELECT user_id, count(*) AS orders, sum(final_total_amount) AS spent, max(create_time) AS last_order_time FROM orders GROUP BY 1),
favourite AS (
  SELECT user_id, category3_id FROM wide WHERE category3_id IS NOT NULL GROUP BY user_id, category3_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(final_detail_amount), 0) DESC, category3_id) = 1),
ids AS (
  SELECT id AS user_id FROM dim_user UNION SELECT user_id FROM used UNION SELECT user_id FROM bought)""",
    """SELECT i.user_id, u.age_group, u.gender_name, coalesce(l.devices, 0) AS devices, coalesce(l.active_days, 0) AS active_days, l.last_seen_ts,
  coalesce(b.orders, 0) AS orders, CAST(coalesce(b.spent, 0) AS DECIMAL(18,2)) AS spent, b.last_order_time, f.category3_id AS top_category3_id
FROM ids i LEFT JOIN dim_user u ON u.id = i.user_id LEFT JOIN used l ON l.user_id = i.user_id LEFT JOIN bought b ON b.user_id = i.user_id
  LEFT JOIN favourite f ON f.user_id = i.user_id WHERE i.user_id IS NOT NULL""")

BOUGHT_TOGETHER = _with(ORDER_CTES + """,
held AS (SELECT DISTINCT order_id, spu_id FROM wide WHERE spu_id IS NOT NULL),
single AS (SELECT spu_id, count(*) AS n FROM held GROUP BY 1)""",
    """SELECT a.spu_id AS spu_a, b.spu_id AS spu_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.spu_id < b.spu_id JOIN single x ON x.spu_id = a.spu_id JOIN single y ON y.spu_id = b.spu_id
GROUP BY a.spu_id, b.spu_id""")

# Statement per query name.  The exact per-day count is a yardstick for the
# approximate query, not its answer, so it is kept out.
CHECK_SQL: dict[str, str] = {
    name.lower(): value for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and value.startswith("WITH")
    and name != "EXACT_DAU_PER_DAY"
}


def load(name: str) -> str:
    return CHECK_SQL[name]


def load_all() -> dict[str, str]:
    return dict(CHECK_SQL)
