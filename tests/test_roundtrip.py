"""Encoded wide rows decode back to the same rows."""

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.functions.timefmt import parse_utc_datetime
from shoplake.plans import batch
from shoplake.schemas import ORDER_WIDE
from tests.conftest import data_dir


def test_encode_records_round_trip(spark):
    root = data_dir("odd")
    encoded = batch.encode_records(spark, root)
    text_schema = StructType([StructField(f.name, StringType()) if f.name in ("create_time", "dt") else f
                              for f in ORDER_WIDE.fields])
    decoded = (encoded.select(F.from_json("value", text_schema).alias("r")).select("r.*")
               .withColumn("create_time", parse_utc_datetime(F.col("create_time")))
               .withColumn("dt", F.to_date("dt")))
    wide = batch.order_wide(spark, root)
    assert encoded.filter(F.col("target") != "DWD_ORDER_WIDE_WITHSHARE").count() == 0
    assert decoded.exceptAll(wide).count() == 0 and wide.exceptAll(decoded).count() == 0
    assert encoded.count() == wide.count()
