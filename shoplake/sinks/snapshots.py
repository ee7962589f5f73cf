"""Keyed snapshot tables whose last complete version stays readable.

Versions take turns in a few ``slot`` partitions.  A merge reads one slot and
replaces the next, so a crash while writing leaves the version before it whole,
readers of that version aren't disturbed, and storage stays bounded.  For very
large tables, ``MERGE INTO`` on a table format rewrites less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.sinks.tables import path_exists

SLOT, VERSION = "slot", "version"
SLOTS = 3


def newest(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, int] | None:
    """Version and slot of the newest snapshot, optionally among those ``before`` a version."""
    if not path_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    if before is not None:
        table = table.filter(F.col(VERSION) < before)
    found = table.agg(F.max(F.struct(VERSION, SLOT)).alias("newest")).first().newest
    return found and (found.version, found.slot)


def _rows(spark: SparkSession, path: str, slot: int) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(SLOT) == slot).drop(SLOT, VERSION)


def read_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest complete version.  With a ``schema``, a table not written yet reads as empty."""
    found = newest(spark, path)
    if found is None and schema:
        return spark.createDataFrame([], schema)
    if found is None:
        raise FileNotFoundError(f"no snapshot in {path}")
    return _rows(spark, path, found[1])


def merge_keyed(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], order: list[str],
                keep: str = "last", existing_wins: bool = False, version: int | None = None) -> None:
    """Upsert rows into a snapshot table and write its next version.

    Per key the row with the highest (``keep='last'``) or lowest (``'first'``)
    ``order`` wins; with ``existing_wins`` a stored key keeps its row.
    Streams give their batch id as ``version``: a replayed batch starts again
    from the version before it and replaces what it wrote.
    """
    base = newest(spark, path, before=version)
    merged = updates.withColumn("_new", F.lit(1))
    if base:
        merged = _rows(spark, path, base[1]).select(*updates.columns).withColumn("_new", F.lit(0)).unionByName(merged)
    ranks = [F.col(c).asc() if keep == "first" else F.col(c).desc() for c in order]
    ranks.insert(0 if existing_wins else len(ranks), F.col("_new"))
    kept = (merged.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*ranks)))
            .filter("_rank = 1").drop("_rank", "_new"))
    after, slot = (base[0] + 1, (base[1] + 1) % SLOTS) if base else (0, 0)
    (kept.withColumn(VERSION, F.lit(after if version is None else version).cast("long")).withColumn(SLOT, F.lit(slot))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SLOT).parquet(path))
