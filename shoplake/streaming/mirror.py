"""Current copies of all tables of the trade database, kept from its change stream.

Each source table has a table of its own, in buckets of neighbouring keys.  A batch rewrites only the buckets of the rows
it changes.  Deleted rows stay with their last image and a mark, so that old facts still resolve.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import cdc
from shoplake.sinks.buckets import BucketTable, buckets_of, by_range, few_rows, upsert
from shoplake.sinks.tables import read_batches, write_batch

#: Neighbouring keys in one bucket.
SPAN = 100_000
MIRROR = "pk long, row string, deleted boolean, changed_at timestamp, pos struct<partition: int, offset: long>"


def mirror_table(spark: SparkSession, path: str, table: str, span: int = SPAN) -> BucketTable:
    return BucketTable(spark, f"{path}/table-{quote(table, safe='')}", MIRROR, by_range("pk", span))


def start_trade_mirror(messages: DataFrame, path: str, checkpoint: str, span: int = SPAN, available_now: bool = True,
                       every: str = "4 seconds") -> StreamingQuery:
    """Keep a copy of every trade table under ``path``: the last change of each key counts, by source position.

    Changes without a readable key are left out.
    """
    changes = cdc.route_row_changes(messages).select(
        "table_name", cdc.primary_key(F.col("table_name"), F.col("data")).alias("pk"), "row",
        (F.upper("change_type") == "DELETE").alias("deleted"), F.col("ingest_time").alias("changed_at"),
        F.struct("partition", "offset").alias("pos")).filter("pk is not null")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        touched: dict[str, set[int]] = {}
        for name, bucket in buckets_of(batch, by_range("pk", span), "table_name"):
            touched.setdefault(name, set()).add(bucket)
        for name, buckets in touched.items():
            new = batch.filter(F.col("table_name") == name).drop("table_name")
            upsert(mirror_table(spark, path, name, span), new, "pk", "pos", batch_id, buckets)
        write_batch(few_rows(spark, [{"table_name": name} for name in touched], "table_name string"), f"{path}/tables", batch_id)
        batch.unpersist()

    writer = changes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """All copied tables under each other: ``table_name``, ``pk``, ``row``, ``deleted``, ``changed_at``."""
    out = spark.createDataFrame([], f"table_name string, {MIRROR}")
    known = read_batches(spark, f"{path}/tables")
    for name, in known.select("table_name").distinct().collect() if known is not None else ():
        out = out.unionByName(mirror_table(spark, path, name).read().withColumn("table_name", F.lit(name)))
    return out.drop("pos")
