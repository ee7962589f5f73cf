"""Writer jobs and streaming routers: re-running them changes nothing."""

import os

from pyspark.sql import functions as F

from shoplake.operators import leaderboards
from shoplake.plans import batch, jobs
from shoplake.session import run_dir
from shoplake.sinks.snapshots import read_snapshot
from shoplake.sources.stream import read_message_files
from shoplake.sources.tables import APP_LOGS, TRADE_CHANGES, read_messages
from shoplake.streaming import routers
from tests.conftest import data_dir


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_batch_jobs_are_idempotent(spark):
    root, target = data_dir("sf0.001"), run_dir(spark, "jobs-test")
    for _ in range(2):
        jobs.write_order_wide(spark, root, target)
        jobs.write_dimensions(spark, root, target)
        jobs.write_consumed_users(spark, root, target)
        jobs.write_dau(spark, root, target, group=None)
    wide = spark.read.parquet(f"{target}/order_wide")
    assert rows(wide, "order_detail_id", "final_detail_amount") == rows(
        batch.order_wide(spark, root), "order_detail_id", "final_detail_amount")
    assert rows(read_snapshot(spark, f"{target}/dim_sku"), "id", "price") == rows(batch.dim_sku(spark, root), "id", "price")
    assert rows(read_snapshot(spark, f"{target}/consumed_users"), "user_id", "first_order_id") == rows(
        batch.consumed_users(spark, root), "user_id", "first_order_id")
    assert rows(spark.read.parquet(f"{target}/dau"), "td", "mid", "ts") == rows(
        batch.dau_daily(spark, root), "td", "mid", "ts")


def test_summary_jobs_are_idempotent(spark):
    root, target = data_dir("sf0.001"), run_dir(spark, "summary-jobs-test")
    jobs.write_dau(spark, root, target, group=None)
    for days in (None, ["2026-11-16"]):
        jobs.write_day_summaries(spark, target, days)
        jobs.write_spu_sums(spark, root, target)
        jobs.write_order_channels(spark, root, target)
        jobs.write_order_facts(spark, root, target)
        jobs.write_order_wide_as_of(spark, root, target)
    dau = spark.read.parquet(f"{target}/dau").groupBy("td").count()
    assert rows(spark.read.parquet(f"{target}/device_days"), "td", "dau") == rows(dau, "td", "count")
    sums = leaderboards.stored_sums(spark, f"{target}/spu_sums").read().groupBy("grain").agg(F.sum("amount").alias("amount"))
    total = batch.spu_amount_deltas(spark, root).agg(F.sum("amount")).first()[0]
    assert total > 0 and rows(sums, "grain", "amount") == [(grain, total) for grain in ("day", "hour", "month", "week")]
    credited = batch.order_channel(spark, root).agg(F.count("*"), F.sum("amount")).first()
    assert tuple(spark.read.parquet(f"{target}/order_channels").agg(F.sum("orders"), F.sum("amount")).first()) == tuple(credited)
    for table, facts in (("dwd_order_info", batch.order_info_enrich), ("dwd_order_detail", batch.order_detail_enrich)):
        assert rows(read_snapshot(spark, f"{target}/{table}"), "id") == rows(facts(spark, root), "id")
    assert rows(spark.read.parquet(f"{target}/order_wide_as_of"), "order_detail_id") == rows(batch.order_wide(spark, root), "order_detail_id")
    skus = spark.read.parquet(f"{target}/history_sku").select("id").distinct()
    assert rows(skus, "id") == rows(batch.dim_sku(spark, root), "id")


def test_log_split_and_cdc_topics(spark):
    root, target = data_dir("sf0.001"), run_dir(spark, "split-test")
    for _ in range(2):
        jobs.write_log_split(spark, root, target)
        jobs.write_cdc_topics(spark, root, target)
    topics = spark.read.parquet(f"{target}/topics")
    split = batch.log_split_archive(spark, root)
    assert topics.count() == split.filter(F.col("route") != "reject").count()
    archive = spark.read.text(f"{target}/archive")
    assert archive.count() == split.count()
    ods = spark.read.parquet(f"{target}/ods")
    assert ods.count() == batch.maxwell_cdc_router(spark, root).count() + batch.canal_cdc_router(spark, root).count()
    assert ods.filter(F.col("key").isNotNull()).count() == 0


def test_streaming_routers_replay_safely(spark):
    root, base = data_dir("sf0.001"), run_dir(spark, "router-stream-test")
    logs_in, trade_in = f"{base}/logs_in", f"{base}/trade_in"
    raw_logs = read_messages(spark, root, APP_LOGS)
    raw_trade = read_messages(spark, root, TRADE_CHANGES)
    cut = "2026-11-16 00:00:00"
    for part in (F.col("ingest_time") < F.lit(cut).cast("timestamp"),
                 F.col("ingest_time") >= F.lit(cut).cast("timestamp")):
        raw_logs.filter(part).write.mode("append").parquet(logs_in)
        raw_trade.filter(part).write.mode("append").parquet(trade_in)
        routers.start_log_split(read_message_files(spark, logs_in), f"{base}/topics", f"{base}/archive",
                                f"{base}/rejects", f"{base}/ckpt_logs").awaitTermination()
        routers.start_cdc_router(read_message_files(spark, trade_in), f"{base}/ods", f"{base}/cdc_rejects",
                                 f"{base}/ckpt_trade").awaitTermination()
    split = batch.log_split_archive(spark, root)
    assert spark.read.parquet(f"{base}/topics").count() == split.filter(F.col("route") != "reject").count()
    assert rows(spark.read.parquet(f"{base}/ods"), "partition", "offset") == rows(
        batch.maxwell_cdc_router(spark, root), "partition", "offset")
    assert os.path.isdir(f"{base}/archive") or base.startswith(("hdfs:", "s3"))
