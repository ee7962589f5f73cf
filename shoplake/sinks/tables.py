"""Replay-safe Parquet sinks: batch partitions, day merges, keyed logs, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.session import run_dir

BATCH = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch as partition ``batch_id=<id>``, replacing it on replay.

    Exactly once together with a streaming checkpoint: a batch replayed
    after a crash has the same id and input, so it overwrites its own
    partition and nothing else.
    """
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *partition_by).parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All committed batch partitions (optionally only those before ``before``)."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if before is None else df.filter(F.col(BATCH) < F.lit(int(before)))


def resolve(log: DataFrame, keys: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """The kept row per key of an append-only log: the lowest (``keep='first'``)
    or highest (``'last'``) by ``order``."""
    cols = [F.col(c).asc() if keep == "first" else F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_days(spark: SparkSession, updates: DataFrame, path: str, day: str, keys: list[str],
               order: list[str]) -> None:
    """Merge rows into a day-partitioned table keeping, per key, the row with
    the smallest ``order``; only the days present in ``updates`` are rewritten.

    The merged days are staged in a fresh folder first, because a Parquet
    path cannot be overwritten while it is being read.  Replaying the same
    updates leaves the table unchanged.
    """
    merged = updates
    if path_exists(spark, path):
        days = updates.select(day).distinct()
        existing = spark.read.parquet(path).join(days, day, "left_semi").select(*updates.columns)
        merged = existing.unionByName(updates)
    first = F.min(F.struct(*order, *[c for c in updates.columns if c not in keys + order + [day]]))
    others = [c for c in updates.columns if c not in keys + [day]]
    reduced = (merged.groupBy(day, *keys).agg(first.alias("_first"))
               .select(day, *keys, *[F.col(f"_first.{c}").alias(c) for c in others]))
    staged = run_dir(spark, "merge-days")
    reduced.write.parquet(staged)
    (spark.read.parquet(staged).select(*updates.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path))


def write_topics(df: DataFrame, path: str, target: str = "target", batch_id: int | None = None) -> None:
    """Route rows to per-topic folders (``target=<topic>``) with a null key.

    With ``batch_id`` the write replaces that batch's files on replay.
    """
    out = df.withColumn("key", F.lit(None).cast("string"))
    if batch_id is None:
        out.write.mode("append").partitionBy(target).parquet(path)
    else:
        write_batch(out, path, batch_id, (target,))


def write_text_by_day(df: DataFrame, path: str, day: str, text: str = "value",
                      batch_id: int | None = None) -> None:
    """Archive raw text lines as daily text files (``<day>=<date>`` folders)."""
    out = df.select(F.col(day).cast("string").alias(day), F.col(text).alias("value"))
    if batch_id is not None:
        out = out.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH, day).text(path))
    else:
        out.write.mode("append").partitionBy(day).text(path)
