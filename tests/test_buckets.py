"""Bucket tables: which files a batch rewrites, and what a crash leaves behind."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.sinks.buckets import BucketTable, add_up, by_range


def _table(spark, path):
    return BucketTable(spark, str(path), "id long, n long", by_range("id", 10))


def _files(path):
    return {f for f in Path(path).rglob("*.parquet") if "/rows/" in str(f)}


def test_a_small_batch_rewrites_one_bucket(spark, tmp_path):
    table = _table(spark, tmp_path)
    add_up(table, spark.range(0, 100).select("id", F.lit(1).cast("long").alias("n")), ["id"], 0)
    before = _files(tmp_path)
    for version in range(1, 6):
        changed = add_up(table, spark.createDataFrame([(42, 5)], "id long, n long"), ["id"], version)
        assert [tuple(r) for r in changed.collect()] == [(42, 1 + 5 * version)]
    assert all("bucket=4" in str(f) for f in _files(tmp_path) ^ before)
    assert len([f for f in _files(tmp_path) if "bucket=4" in str(f)]) <= 3
    assert {r.id: r.n for r in table.read().collect()} == dict.fromkeys(range(100), 1) | {42: 26}


def test_a_crash_leaves_the_last_version_and_a_replay_counts_once(spark, tmp_path, monkeypatch):
    table, change = _table(spark, tmp_path), spark.createDataFrame([(1, 1), (55, 1)], "id long, n long")
    add_up(table, change, ["id"], 0)
    write = BucketTable._write

    def crash(self, rows, part, *partitions):
        if part == "index":
            raise OSError("lost")
        write(self, rows, part, *partitions)
    monkeypatch.setattr(BucketTable, "_write", crash)
    with pytest.raises(OSError):
        add_up(table, change, ["id"], 1)
    assert {r.id: r.n for r in table.read().collect()} == {1: 1, 55: 1}
    monkeypatch.setattr(BucketTable, "_write", write)
    for _ in range(3):
        add_up(table, change, ["id"], 1)
        assert {r.id: r.n for r in table.read().collect()} == {1: 2, 55: 2}


def test_an_empty_table_and_an_empty_batch(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert table.read().count() == 0
    assert add_up(table, spark.createDataFrame([], "id long, n long"), ["id"], 0).count() == 0


def test_an_empty_table_starts_no_python_workers(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert "ExistingRDD" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert [(f.name, f.dataType.simpleString()) for f in table.read().schema] == [("id", "bigint"), ("n", "bigint")]
