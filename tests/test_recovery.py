"""A stream killed after writing a batch, before committing it, recovers exactly."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import batch
from shoplake.session import run_dir
from shoplake.sources.stream import read_message_files
from shoplake.sources.tables import APP_LOGS, read_messages
from shoplake.streaming import dau
from tests.conftest import data_dir


class Crash(RuntimeError):
    pass


def test_dau_table_survives_crash_after_write(spark):
    root, base = data_dir("sf0.001"), run_dir(spark, "recovery-test")
    landing, table, ckpt = f"{base}/landing", f"{base}/dau", f"{base}/ckpt"
    raw = read_messages(spark, root, APP_LOGS)
    cut = F.lit("2026-11-16 00:00:00").cast("timestamp")
    raw.filter(F.col("ingest_time") < cut).write.parquet(landing)

    def crash(batch_id):
        raise Crash(f"stopped after writing batch {batch_id}")

    query = dau.start_dau_table(read_message_files(spark, landing), table, ckpt, on_batch=crash)
    with pytest.raises(Exception):
        query.awaitTermination()
    # The batch was written but not committed: the restart replays it.
    dau.start_dau_table(read_message_files(spark, landing), table, ckpt).awaitTermination()
    raw.filter(F.col("ingest_time") >= cut).write.mode("append").parquet(landing)
    dau.start_dau_table(read_message_files(spark, landing), table, ckpt).awaitTermination()

    got = sorted(tuple(r) for r in spark.read.parquet(table).select("td", "mid", "th", "ts").collect())
    want = sorted(tuple(r) for r in batch.dau_daily(spark, root).select("td", "mid", "th", "ts").collect())
    assert got == want
