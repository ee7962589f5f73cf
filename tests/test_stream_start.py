"""Streams start with state for the cluster's cores, whatever the session's shuffle partitions; changes are made up for the test."""

import json

from pyspark.sql import functions as F

from shoplake.schemas import MESSAGE
from shoplake.sources.stream import read_message_files
from shoplake.streaming.orders import start_first_versions
from shoplake.streaming.running import PARTITIONS


def test_state_has_a_partition_for_each_core(spark, tmp_path):
    changes = [json.dumps({"table": table, "type": "insert", "data": {"id": i}}) for i, table in enumerate(["order_info", "order-info", "user_info"])]
    changes[1] = changes[1].replace("-", r"\u005f")  # the same name, escaped
    columns = [F.col("value") if f.name == "value" else F.lit("0").cast(f.dataType).alias(f.name) for f in MESSAGE if f.name != "ingest_time"]
    rows = spark.createDataFrame([(c,) for c in changes], "value string").select(*columns, F.timestamp_seconds(F.lit(0)).alias("ingest_time"))
    rows.write.parquet(f"{tmp_path}/in")
    before, cores = spark.conf.get(PARTITIONS), spark.sparkContext.defaultParallelism
    spark.conf.set(PARTITIONS, "60")
    try:
        start_first_versions(read_message_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        assert spark.conf.get(PARTITIONS) == "60"
    finally:
        spark.conf.set(PARTITIONS, before)
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 1]
    assert len([p for p in (tmp_path / "state/state/0").iterdir() if p.name.isdigit()]) == max(cores, 8) < 60
