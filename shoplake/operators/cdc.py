"""Change-data-capture routing for both capture formats.

*Row-level* messages (trade database) carry one row image in ``data`` and
a change ``type``; bootstrap markers, the capture tool's own bookkeeping
table and events without a row are dropped.  *Statement-level* messages
(catalog database) carry an array of row images; each element becomes one
routed row, whatever the statement type.  Routed rows keep their source
position ``(partition, offset, pos)``, which orders the changes of one key
because one key's changes share a source partition.

Routers keep the parsed row as a variant column ``data`` so downstream
decoders read fields without parsing the text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J

SOURCE_TRADE = "trade"
SOURCE_CATALOG = "catalog"

# Change types that only mark the start and end of a full-table copy.
BOOTSTRAP_MARKERS = ["bootstrap-start", "bootstrap-complete"]
# The capture tool's own bookkeeping table.
BOOKKEEPING_TABLE = "bootstrap"
# Tables whose primary key field is not "id".
KEY_FIELDS = {"base_trademark": "tm_id"}

REASON_BAD_JSON = "bad_json"
REASON_NO_TABLE = "no_table"
REASON_NO_KEY = "no_key"


def target_topic(table: Column) -> Column:
    """Topic of a table's raw changes: 'ODS_' plus the table name upper-cased."""
    return F.concat(F.lit("ODS_"), F.upper(table))


def primary_key(table: Column, row: Column) -> Column:
    """The row's primary key as a long (JSON integer or digit string)."""
    expr = J.long_field(row, "$.id")
    for name, field in KEY_FIELDS.items():
        expr = F.when(table == name, J.long_field(row, f"$.{field}")).otherwise(expr)
    return expr


def _row_message_nodes(v: Column) -> list[Column]:
    return [v.isNotNull().alias("is_object"),
            J.node(v, "$.table").alias("_table"), J.node(v, "$.type").alias("_type"),
            J.node(v, "$.data").alias("data")]


def _statement_message_nodes(v: Column) -> list[Column]:
    return [v.isNotNull().alias("is_object"),
            J.node(v, "$.table").alias("_table"), J.text(v, "$.type").alias("change_type"),
            F.try_variant_get(v, "$.data", "array<variant>").alias("rows")]


def classify_row_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse row-level change messages once; add table_name, change_type,
    data, ``routed`` (the router keeps the message) and ``pk``."""
    parsed = (J.parsed_fields(messages, "value", _row_message_nodes, keep)
              .withColumn("table_name", J.string_field(F.col("_table")))
              .withColumn("change_type", J.string_field(F.col("_type"))))
    table, change, data = F.col("table_name"), F.col("change_type"), F.col("data")
    routed = (F.col("is_object") & table.isNotNull() & change.isNotNull()
              & ~change.isin(BOOTSTRAP_MARKERS) & (table != BOOKKEEPING_TABLE)
              & data.isNotNull() & ~F.is_variant_null(data) & ~J.empty_text(data))
    return (parsed.withColumn("routed", F.coalesce(routed, F.lit(False)))
            .withColumn("pk", F.when(F.col("routed"), primary_key(table, data)))
            .drop("_table", "_type"))


def classify_statement_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse statement-level change messages once; add table_name,
    change_type, rows (array of variant images) and ``no_key``."""
    parsed = (J.parsed_fields(messages, "value", _statement_message_nodes, keep)
              .withColumn("table_name", J.string_field(F.col("_table"))).drop("_table"))
    table = F.col("table_name")
    no_key = F.coalesce(F.exists("rows", lambda r: primary_key(table, r).isNull()), F.lit(False))
    return parsed.withColumn("no_key", no_key)


def naming(messages: DataFrame, tables: list[str]) -> DataFrame:
    """The messages that can be changes of ``tables``, found without parsing them.

    JSON text holds a name letter by letter, unless it has a backslash.
    """
    found = F.contains("value", F.lit("\\"))
    for table in tables:
        found = found | F.contains("value", F.lit(table))
    return messages.filter(found)


def route_row_changes(messages: DataFrame) -> DataFrame:
    """Route row-level change messages to per-table topics.

    Columns: partition, offset, ingest_time, table_name, target, change_type,
    data (variant row image), row (row image as JSON text).
    """
    return (classify_row_messages(messages, ["partition", "offset", "ingest_time", "value"])
            .filter(F.col("routed"))
            .select("partition", "offset", "ingest_time", "table_name",
                    target_topic(F.col("table_name")).alias("target"), "change_type",
                    "data", F.to_json("data").alias("row")))


def keyed_row_changes(messages: DataFrame, tables: list[str]) -> DataFrame:
    """The changes of ``tables`` that ``route_row_changes`` routes and that have a readable key.

    Reads single fields of the parsed message without copying it first.
    A row without an object in ``data`` has no key, so this needs no check of its own.
    Writing a row image as text costs as much as all the rest; readers that don't select ``row`` save that.

    Columns: partition, offset, ingest_time, value, table_name, id, row (row image as JSON text).
    """
    keep = ["partition", "offset", "ingest_time", "value"]
    value, seal = F.col("value"), F.col("_seal")
    parsed = naming(messages, tables).select(*keep, J.sealed(value).alias("_seal"))
    found = parsed.select(*keep, F.inline(F.array(F.struct(
        J.is_whole_object(seal, value).alias("_whole"), J.node(seal, "$[0].table").alias("_table"),
        J.node(seal, "$[0].type").alias("_type"), J.node(seal, "$[0].data").alias("_data")))))
    table, change = J.string_field(F.col("_table")), J.string_field(F.col("_type"))
    routed = (found.filter(F.col("_whole") & table.isin(tables) & (table != BOOKKEEPING_TABLE) & ~change.isin(BOOTSTRAP_MARKERS))
              .select(*keep, J.text(F.col("_table")).alias("table_name"), "_data"))
    keyed = routed.select(*keep, "table_name", "_data", F.inline(F.array(F.struct(
        primary_key(F.col("table_name"), F.col("_data")).alias("id"))))).filter("id is not null")
    return keyed.select(*keep, "table_name", "id", J.text(F.col("_data")).alias("row"))


def route_statement_changes(messages: DataFrame) -> DataFrame:
    """Unnest statement-level change messages into one routed row per image.

    Columns: partition, offset, pos, ingest_time, table_name, target,
    change_type, data (variant row image), row (JSON text).
    """
    return (J.parsed_fields(messages, "value", _statement_message_nodes,
                            ["partition", "offset", "ingest_time", "value"])
            .withColumn("table_name", J.string_field(F.col("_table")))
            .filter(F.col("is_object") & F.col("table_name").isNotNull())
            .select("partition", "offset", "ingest_time", "table_name",
                    target_topic(F.col("table_name")).alias("target"), "change_type",
                    F.posexplode("rows").alias("pos", "data"))
            .select("partition", "offset", F.col("pos").cast("int").alias("pos"), "ingest_time",
                    "table_name", "target", "change_type", "data", F.to_json("data").alias("row")))


def change_log(row_changes: DataFrame, statement_changes: DataFrame) -> DataFrame:
    """One change log over both databases.

    Takes the outputs of the two routers.  Columns: source, partition,
    offset, pos, table_name, change_type (upper case), pk, row, data.
    """
    trade = row_changes.select(F.lit(SOURCE_TRADE).alias("source"), "partition", "offset",
                               F.lit(0).alias("pos"), "table_name", "change_type", "data", "row")
    catalog = statement_changes.select(F.lit(SOURCE_CATALOG).alias("source"), "partition",
                                       "offset", "pos", "table_name", "change_type", "data", "row")
    return (trade.unionByName(catalog)
            .select("source", "partition", "offset", "pos", "table_name",
                    F.upper("change_type").alias("change_type"),
                    primary_key(F.col("table_name"), F.col("data")).alias("pk"), "row", "data"))


def change_rejects(trade_messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """Change messages that cannot be used: not JSON, no table, or a routed
    row without a readable primary key.  Purposely dropped messages (markers,
    bookkeeping, events without rows, DDL) are not rejects.

    Columns: source, partition, offset, reason, value.  Works per message,
    with no shuffle: the key check of a statement looks inside its array.
    """
    def classify(parsed: DataFrame, source: str, no_key: Column) -> DataFrame:
        reason = (F.when(~F.col("is_object"), F.lit(REASON_BAD_JSON))
                  .when(F.col("table_name").isNull(), F.lit(REASON_NO_TABLE))
                  .when(no_key, F.lit(REASON_NO_KEY)))
        return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select(F.lit(source).alias("source"), "partition", "offset", "reason", "value"))

    keep = ["partition", "offset", "value"]
    trade = classify_row_messages(trade_messages, keep)
    catalog = classify_statement_messages(catalog_messages, keep)
    return (classify(trade, SOURCE_TRADE, F.col("routed") & F.col("pk").isNull())
            .unionByName(classify(catalog, SOURCE_CATALOG, F.col("no_key"))))
