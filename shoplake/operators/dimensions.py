"""Dimension snapshots from change capture (type-1: current row per key).

For every key the last change by source position wins, whatever its type,
so a delete image still resolves old facts.  Values are decoded from the
row image with typed readers; unreadable values become null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J
from shoplake.functions.labels import age_group, gender_name
from shoplake.functions.timefmt import parse_date, parse_utc_datetime
from shoplake.operators.cdc import primary_key


def _long(field: str):
    return lambda d: J.long_field(d, f"$.{field}")


def _text(field: str):
    return lambda d: J.text(d, f"$.{field}")


def _money(field: str):
    return lambda d: J.decimal_field(d, f"$.{field}")


def _double(field: str):
    return lambda d: J.text(d, f"$.{field}").try_cast("double")


def _datetime(field: str):
    return lambda d: parse_utc_datetime(J.text(d, f"$.{field}"))


def _date(field: str):
    return lambda d: parse_date(J.text(d, f"$.{field}"))


# Decoders of each dimension: output column -> reader of the row image.
DIMENSIONS = {
    "base_province": {"id": _long("id"), "name": _text("name"), "region_id": _long("region_id"),
                      "area_code": _text("area_code"), "iso_code": _text("iso_code"),
                      "iso_code_3166_2": _text("iso_code_3166_2")},
    "sku_info": {"id": _long("id"), "spu_id": _long("spu_id"), "price": _money("price"),
                 "sku_name": _text("sku_name"), "sku_desc": _text("sku_desc"),
                 "weight": _double("weight"), "tm_id": _long("tm_id"),
                 "category3_id": _long("category3_id"),
                 "sku_default_img": _text("sku_default_img"), "create_time": _datetime("create_time")},
    "spu_info": {"id": _long("id"), "spu_name": _text("spu_name"),
                 "description": _text("description"), "category3_id": _long("category3_id"),
                 "tm_id": _long("tm_id")},
    "base_trademark": {"id": _long("tm_id"), "name": _text("tm_name")},
    "base_category3": {"id": _long("id"), "name": _text("name"),
                       "category2_id": _long("category2_id")},
    "user_info": {"id": _long("id"), "gender": _text("gender"), "birthday": _date("birthday")},
}

# Dimension name -> catalog table it comes from.
CATALOG_DIMENSIONS = {"province": "base_province", "sku": "sku_info", "spu": "spu_info",
                      "trademark": "base_trademark", "category3": "base_category3"}

# Fields of the trade tables that facts and dimensions read; the others needn't travel.
TRADE_FIELDS = {
    "order_info": ["province_id", "order_status", "user_id", "final_total_amount", "benefit_reduce_amount",
                   "original_total_amount", "feight_fee", "expire_time", "create_time"],
    "order_detail": ["order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"],
    "payment_info": ["order_id", "user_id", "payment_type", "total_amount", "payment_time"],
    "order_status_log": ["order_id", "order_status", "operate_time"],
    "user_info": ["id", "gender", "birthday"],
}

TRADE_ORDER = ["partition", "offset"]
CATALOG_ORDER = ["partition", "offset", "pos"]
# Tables read as facts (first version) and as dimensions (last version).
FACT_TABLES = ["order_info", "order_detail", "payment_info", "order_status_log"]


def slim_images(changes: DataFrame, fields: dict[str, list[str]]) -> DataFrame:
    """Changes of the tables in ``fields``, with only these fields left in their row images."""
    image = None
    for table, names in fields.items():
        part = F.to_variant_object(F.struct(*[J.node(F.col("data"), f"$.{name}").alias(name) for name in names]))
        image = F.when(F.col("table_name") == table, part) if image is None else image.when(F.col("table_name") == table, part)
    return (changes.filter(F.col("table_name").isin(list(fields)))
            .withColumn("pk", primary_key(F.col("table_name"), F.col("data"))).withColumn("data", image))


def key_versions(changes: DataFrame, order: list[str], first_for: list[str] | None = None,
                 last_for: list[str] | None = None) -> DataFrame:
    """First and last change of every (table, primary key), by source position.

    One grouped aggregation serves every entity of a source: dimensions read
    the last image, facts the first.  ``min_by``/``max_by`` reduce each key
    map-side, so a heavily changed key never lands whole in one task.
    Rows without a readable key are skipped.  ``first_for`` and
    ``last_for`` restrict which tables keep which image (None keeps both
    for every table); the other image is blanked before the shuffle.

    Columns: table_name, pk, first (struct of partition, offset,
    ingest_time, data), last_data, last_pos (position of the last change).
    """
    table, data = F.col("table_name"), F.col("data")
    keyed = changes if "pk" in changes.columns else changes.withColumn("pk", primary_key(table, data))
    position = F.struct(*order)
    first = F.struct("partition", "offset", "ingest_time", "data")
    keyed = keyed.filter(F.col("pk").isNotNull()).select(
        "table_name", "pk", position.alias("_pos"),
        (first if first_for is None else F.when(table.isin(first_for), first)).alias("_first"),
        (data if last_for is None else F.when(table.isin(last_for), data)).alias("_last"))
    return keyed.groupBy("table_name", "pk").agg(
        F.min_by("_first", "_pos").alias("first"), F.max_by("_last", "_pos").alias("last_data"),
        F.max("_pos").alias("last_pos"))


def dimension(versions: DataFrame, table: str, with_position: bool = False) -> DataFrame:
    """Current decoded row per key of a dimension ``table`` (from key_versions).

    ``with_position`` adds ``last_pos``, the source position of the change
    the row comes from, so a stored snapshot can tell newer rows from older.
    """
    data = F.col("last_data")
    extra = [F.col("last_pos")] if with_position else []
    return versions.filter(F.col("table_name") == table).select(
        *[reader(data).alias(name) for name, reader in DIMENSIONS[table].items()], *extra)


def dim_user(trade_versions: DataFrame, as_of: dt.date | str, with_position: bool = False) -> DataFrame:
    """Current user rows with age band (as of ``as_of``) and gender label."""
    users = dimension(trade_versions, "user_info", with_position)
    extra = ["last_pos"] if with_position else []
    return users.select("id", "gender", "birthday",
                        age_group(F.col("birthday"), as_of).alias("age_group"),
                        gender_name(F.col("gender")).alias("gender_name"), *extra)


def first_versions(versions: DataFrame, table: str) -> DataFrame:
    """The first change per key of ``table`` (lowest partition, offset).

    Facts keep the version they were created with; later updates and
    re-sends never replace it.  Columns: pk, partition, offset,
    ingest_time, data.
    """
    return versions.filter(F.col("table_name") == table).select("pk", "first.*")


def stack_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension tables under each other, one row per (dimension, id), with their shared columns.

    Cells that a dimension has no column for are null.
    """
    shared = {"spu_id": "long", "tm_id": "long", "category3_id": "long", "area_code": "string",
              "iso_code": "string", "age_group": "string", "gender_name": "string"}
    stacked = None
    for dimension_name, table in tables.items():
        label = [F.col(c) for c in ("name", f"{dimension_name}_name") if c in table.columns]
        part = table.select(
            F.lit(dimension_name).alias("dimension"), "id", (label or [F.lit(None).cast("string")])[0].alias("name"),
            *[F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in shared.items()])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked
