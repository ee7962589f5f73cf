"""Declared schemas of the raw inputs and the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType)

MONEY = DecimalType(18, 2)

# A message of a topic, as the broker hands it over.
MESSAGE = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("ingest_time", TimestampType()),
])

# A consumer group's offset commit.
OFFSET_COMMIT = StructType([
    StructField("group_id", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("next_offset", LongType()),
    StructField("committed_at", TimestampType()),
])

# Device fields of an app log's "common" block, in output order.
DEVICE_FIELDS = ["mid", "uid", "ar", "ba", "ch", "md", "os", "vc"]

# The 26-column order line wide table.
ORDER_WIDE = StructType([
    StructField("order_detail_id", LongType()),
    StructField("order_id", LongType()),
    StructField("order_status", StringType()),
    StructField("create_time", TimestampType()),
    StructField("user_id", LongType()),
    StructField("sku_id", LongType()),
    StructField("sku_price", MONEY),
    StructField("sku_num", LongType()),
    StructField("sku_name", StringType()),
    StructField("benefit_reduce_amount", MONEY),
    StructField("original_total_amount", MONEY),
    StructField("feight_fee", MONEY),
    StructField("final_total_amount", MONEY),
    StructField("final_detail_amount", MONEY),
    StructField("if_first_order", StringType()),
    StructField("province_name", StringType()),
    StructField("province_area_code", StringType()),
    StructField("user_age_group", StringType()),
    StructField("user_gender", StringType()),
    StructField("dt", DateType()),
    StructField("spu_id", LongType()),
    StructField("tm_id", LongType()),
    StructField("category3_id", LongType()),
    StructField("spu_name", StringType()),
    StructField("tm_name", StringType()),
    StructField("category3_name", StringType()),
])

# Stored dimension snapshots; ``last_pos`` is the source position of the change a row comes from.
_CATALOG_POSITION = "last_pos struct<partition: int, offset: long, pos: int>"
DIMENSION_TABLES = {
    "province": "id long, name string, region_id long, area_code string, iso_code string, "
                f"iso_code_3166_2 string, {_CATALOG_POSITION}",
    "user": "id long, gender string, birthday date, age_group string, gender_name string, "
            "last_pos struct<partition: int, offset: long>",
    "sku": "id long, spu_id long, price decimal(18,2), sku_name string, sku_desc string, weight double, tm_id long, "
           f"category3_id long, sku_default_img string, create_time timestamp, {_CATALOG_POSITION}",
    "spu": f"id long, spu_name string, description string, category3_id long, tm_id long, {_CATALOG_POSITION}",
    "trademark": f"id long, name string, {_CATALOG_POSITION}",
    "category3": f"id long, name string, category2_id long, {_CATALOG_POSITION}",
}
