"""App log ingestion: decode, quarantine, launch/other split, flattening.

Every message body is parsed once into a variant.  A message is a *log*
when it is a JSON object whose ``common.mid`` is a non-empty string and
whose ``ts`` is a JSON integer or a string of digits; anything else is a
reject with the first failing reason.  A log is a *launch* when its
``start`` field is present, not null and not the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J
from shoplake.functions.timefmt import utc_date, utc_date_from_millis, utc_hour2_from_millis
from shoplake.schemas import DEVICE_FIELDS

REASON_BAD_JSON = "bad_json"
REASON_NO_MID = "no_mid"
REASON_BAD_TS = "bad_ts"


def _is_launch(start: Column) -> Column:
    return start.isNotNull() & ~F.is_variant_null(start) & ~J.empty_text(start)


def _log_nodes(v: Column, with_page: bool = False) -> list[Column]:
    others = [J.text(v, f"$.common.{name}").alias(name) for name in DEVICE_FIELDS if name != "mid"]
    page = [J.node(v, "$.page").alias("page")] if with_page else []
    return [v.isNotNull().alias("is_object"),
            J.node(v, "$.common.mid").alias("_mid"), J.node(v, "$.ts").alias("_ts"),
            J.node(v, "$.start").alias("_start"), *others, *page]


def classify_logs(messages: DataFrame, with_page: bool = False) -> DataFrame:
    """Parse each message once and decide whether it is a log.

    Keeps the broker columns and adds ``is_object``, the device fields,
    ``ts``, ``is_launch``, ``start_json`` and ``reason`` (null for logs).
    The parse yields the needed JSON nodes; typed reads run on the nodes.
    """
    obj = F.col("is_object")
    nodes = J.parsed_fields(messages, "value", lambda v: _log_nodes(v, with_page))
    typed = (nodes
             .withColumn("mid", F.when(obj, J.string_field(F.col("_mid"))))
             .withColumn("ts", F.when(obj, J.long_field(F.col("_ts"))))
             .withColumn("is_launch", obj & _is_launch(F.col("_start"))))
    reason = (F.when(~obj, F.lit(REASON_BAD_JSON))
              .when(F.col("mid").isNull() | (F.col("mid") == ""), F.lit(REASON_NO_MID))
              .when(F.col("ts").isNull(), F.lit(REASON_BAD_TS)))
    return (typed
            .withColumn("start_json", F.when(F.col("is_launch"), F.to_json(F.col("_start"))))
            .withColumn("reason", reason)
            .drop("_mid", "_ts", "_start"))


def decode_logs(messages: DataFrame) -> DataFrame:
    """Typed app logs, one row per decodable message.

    Columns: partition, offset, ingest_time, mid, uid, ar, ba, ch, md, os,
    vc, ts, is_launch, start_json.  Re-sent messages stay separate rows.
    """
    return (classify_logs(messages)
            .filter(F.col("reason").isNull())
            .select("partition", "offset", "ingest_time", *DEVICE_FIELDS, "ts", "is_launch",
                    "start_json"))


def log_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not logs: partition, offset, reason, value (unchanged)."""
    return (classify_logs(messages)
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))


def launches_and_rejects(messages: DataFrame) -> DataFrame:
    """Decoded launches, whose ``reason`` and ``value`` are null, and rejects with their text, from one parse.

    Far smaller than the messages: most are neither, and a decoded launch doesn't need its text.
    """
    rejected = F.col("reason").isNotNull()
    return (classify_logs(messages).filter(rejected | F.col("is_launch"))
            .select("partition", "offset", "ingest_time", *DEVICE_FIELDS, "ts", "is_launch", "reason",
                    F.when(rejected, F.col("value")).alias("value")))


def split_logs(messages: DataFrame) -> DataFrame:
    """Route every message: 'start' for launches, 'common' for other JSON
    objects, 'reject' for text that is not a JSON object.

    Columns: partition, offset, route, archive_day (UTC date received), value.
    """
    def nodes(v: Column) -> list[Column]:
        return [v.isNotNull().alias("_object"),
                J.node(v, "$.start").alias("_start")]
    route = (F.when(~F.col("_object"), F.lit("reject"))
             .when(_is_launch(F.col("_start")), F.lit("start"))
             .otherwise(F.lit("common")))
    return (J.parsed_fields(messages, "value", nodes)
            .select("partition", "offset", route.alias("route"),
                    utc_date(F.col("ingest_time")).alias("archive_day"), "value"))


def flatten_launches(logs: DataFrame) -> DataFrame:
    """Launch logs as flat rows with UTC day ``td`` and two-digit hour ``th``.

    Takes decoded logs; keeps every launch (no deduplication).
    """
    return (logs.filter(F.col("is_launch"))
            .select("partition", "offset", "ingest_time", *DEVICE_FIELDS,
                    utc_date_from_millis(F.col("ts")).alias("td"),
                    utc_hour2_from_millis(F.col("ts")).alias("th"), "ts"))


def page_views(messages: DataFrame) -> DataFrame:
    """Page views of decodable logs: mid, ts, td (UTC day), page_id."""
    return (classify_logs(messages, with_page=True)
            .withColumn("page_id", J.text(F.col("page"), "$.page_id"))
            .filter(F.col("reason").isNull() & F.col("page_id").isNotNull())
            .select("mid", "ts", utc_date_from_millis(F.col("ts")).alias("td"), "page_id"))


def page_logs(messages: DataFrame) -> DataFrame:
    """All decodable logs with the page they show, if any, and a digest of the message body.

    Columns: digest, partition, offset, mid, ts, is_launch, page_id.
    """
    return (classify_logs(messages, with_page=True).filter(F.col("reason").isNull())
            .select(F.unhex(F.sha2("value", 256)).alias("digest"), "partition", "offset", "mid", "ts", "is_launch",
                    J.string_field(F.col("page"), "$.page_id").alias("page_id")))


def item_views(messages: DataFrame) -> DataFrame:
    """Views of item detail pages: day, sku_id, mid, ts."""
    page = F.col("page")
    return (classify_logs(messages, with_page=True)
            .filter(F.col("reason").isNull() & (J.string_field(page, "$.page_id") == "good_detail")
                    & (J.string_field(page, "$.item_type") == "sku_id"))
            .select(utc_date_from_millis(F.col("ts")).alias("day"), J.long_field(page, "$.item").alias("sku_id"), "mid", "ts"))
