"""Dimension tables of one batch are merged side by side; all changes are made up for the test."""

import json
from threading import Barrier

from pyspark.sql import functions as F

from shoplake.schemas import MESSAGE
from shoplake.sources.stream import read_message_files
from shoplake.streaming import dimensions


def test_tables_of_a_batch_do_not_wait_for_each_other(spark, tmp_path, monkeypatch):
    changes = [{"table": "base_trademark", "type": "INSERT", "data": [{"tm_id": "1", "tm_name": "a"}]},
               {"table": "base_category3", "type": "INSERT", "data": [{"id": "2", "name": "b", "category2_id": "3"}]}]
    columns = [F.col("value") if f.name == "value" else F.lit("0").cast(f.dataType).alias(f.name) for f in MESSAGE if f.name != "ingest_time"]
    rows = spark.createDataFrame([(json.dumps(c),) for c in changes], "value string").select(*columns, F.timestamp_seconds(F.lit(0)).alias("ingest_time"))
    rows.write.parquet(f"{tmp_path}/in")
    both, merge = Barrier(2, timeout=30), dimensions.upsert

    def upsert(*args):
        both.wait()
        merge(*args)
    monkeypatch.setattr(dimensions, "upsert", upsert)
    dimensions.start_catalog_dimensions(read_message_files(spark, f"{tmp_path}/in"), f"{tmp_path}/dims", f"{tmp_path}/state").awaitTermination()
    found = {name: [(r.id, r.name) for r in dimensions.read_dimension(spark, f"{tmp_path}/dims", name).collect()] for name in ("trademark", "category3")}
    assert found == {"trademark": [(1, "a")], "category3": [(2, "b")]}
