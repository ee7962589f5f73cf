"""Sinks: replays change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.session import run_dir
from shoplake.sinks.snapshots import merge_keyed, read_snapshot
from shoplake.sinks.tables import merge_days, read_batches, resolve, write_batch


def test_batch_partitions_are_replaced_on_replay(spark):
    path = run_dir(spark, "sink-test")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write_batch(rows, path, 0)
    write_batch(rows.limit(1), path, 1)
    write_batch(rows.limit(1), path, 1)
    assert read_batches(spark, path).count() == 3
    assert read_batches(spark, path, before=1).count() == 2
    log = read_batches(spark, path)
    assert sorted((r.k, r.batch_id) for r in resolve(log, ["k"], ["batch_id"], "last").collect()) == [(1, 1), (2, 0)]


def test_merge_days_is_idempotent_and_keeps_earliest(spark):
    path = run_dir(spark, "days-test")
    d1, d2 = dt.date(2026, 11, 15), dt.date(2026, 11, 16)
    first = spark.createDataFrame([(d1, "m", 5, "x"), (d2, "m", 9, "y")], "td date, mid string, ts long, th string")
    later = spark.createDataFrame([(d1, "m", 3, "z"), (d1, "n", 7, "w")], "td date, mid string, ts long, th string")
    for batch in (first, later, later, first):
        merge_days(spark, batch, path, "td", ["mid"], ["ts", "th"])
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("td", "mid", "ts", "th").collect())
    assert rows == [(d1, "m", 3, "z"), (d1, "n", 7, "w"), (d2, "m", 9, "y")]
    assert spark.read.parquet(path).filter(F.col("td") == d2).count() == 1


def test_keyed_merge_by_change_position(spark):
    path = run_dir(spark, "keyed-test")
    schema = "id long, name string, pos long"
    merge_keyed(spark, spark.createDataFrame([(1, "new", 5), (2, "b", 1)], schema), path, ["id"], ["pos"])
    merge_keyed(spark, spark.createDataFrame([(1, "old", 3)], schema), path, ["id"], ["pos"])
    merge_keyed(spark, spark.createDataFrame([(1, "new", 5)], schema), path, ["id"], ["pos"])
    assert sorted(tuple(r) for r in read_snapshot(spark, path).collect()) == [(1, "new", 5), (2, "b", 1)]
    merge_keyed(spark, spark.createDataFrame([(1, "newer", 7)], schema), path, ["id"], ["pos"])
    assert sorted(tuple(r) for r in read_snapshot(spark, path).collect()) == [(1, "newer", 7), (2, "b", 1)]


def test_keyed_merge_existing_wins(spark):
    path = run_dir(spark, "state-test")
    schema = "user_id long, first_order_id long"
    merge_keyed(spark, spark.createDataFrame([(7, 20)], schema), path, ["user_id"], ["first_order_id"],
                keep="first", existing_wins=True)
    merge_keyed(spark, spark.createDataFrame([(7, 10), (8, 30)], schema), path, ["user_id"], ["first_order_id"],
                keep="first", existing_wins=True)
    assert sorted(tuple(r) for r in read_snapshot(spark, path).collect()) == [(7, 20), (8, 30)]


def test_keyed_merge_survives_a_crash_and_a_replay(spark):
    path = run_dir(spark, "crash-test")

    def merge(rows, version):
        merge_keyed(spark, spark.createDataFrame(rows, "id long, pos long"), path, ["id"], ["pos"], version=version)

    def stored():
        return sorted(tuple(r) for r in read_snapshot(spark, path).collect())

    merge([(1, 1), (2, 1)], 0)
    merge([(1, 2)], 3)
    broken = spark.createDataFrame([(1, 9)], "id long, pos long").select(
        "id", F.expr("IF(pos = 9, raise_error('executor lost'), pos)").cast("long").alias("pos"))
    with pytest.raises(Exception, match="executor lost"):
        merge_keyed(spark, broken, path, ["id"], ["pos"], version=4)
    assert stored() == [(1, 2), (2, 1)]
    merge([(1, 3)], 4)
    merge([(3, 1)], 4)  # a replay starts from the version before
    assert stored() == [(1, 2), (2, 1), (3, 1)]
