"""Exact deduplication of texts with a heavy-hitter split.

Equal texts share a SHA-256 digest.  A few texts may make up a large part of
a corpus (an error page, an empty body), so their copies must not meet in
one task.  A Misra-Gries summary of the digests names every text that could
hold more than ``1 / COUNTERS`` of all rows.  Those candidates, at most
``COUNTERS`` of them, are counted exactly and broadcast, and their copies
are settled where they are read.  The remaining digests have small groups and
go through an ordinary shuffle.

A null text counts as the empty text.  Of equal texts the row with the
largest id stays; ids that are null come last.  If that row is itself
repeated, exactly one of the repeats stays.  An empty table gives an empty
result, and columns with any other names are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import stage

#: Digests that the summary tracks at a time; bounds the broadcast table.
COUNTERS = 512
MERGE_TASKS = 64


def text_digest(text: str = "text") -> Column:
    """The 32-byte SHA-256 of a text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One Misra-Gries summary of weighted digests: at most ``COUNTERS`` rows."""
    held: dict[bytes, int] = {}
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by("digest").aggregate([("weight", "sum")])
        for digest, weight in zip(sums["digest"].to_pylist(), sums["weight_sum"].to_pylist()):
            held[digest] = held.get(digest, 0) + weight
        if len(held) > COUNTERS:
            cut = sorted(held.values(), reverse=True)[COUNTERS]
            held = {digest: weight - cut for digest, weight in held.items() if weight > cut}
    yield pa.RecordBatch.from_pydict(
        {"digest": pa.array(held.keys(), pa.binary()), "weight": pa.array(held.values(), pa.int64())})


def frequent_digests(keyed: DataFrame) -> DataFrame:
    """Every digest that more than ``1 / COUNTERS`` of the rows share, and perhaps
    others: at most ``COUNTERS`` rows with column ``digest``.

    Summaries merge without losing that guarantee, so each partition is
    summarised where it lies, then groups of summaries, then all.
    """
    schema = "digest binary, weight long"
    part = keyed.select("digest", F.lit(1).cast("long").alias("weight")).mapInArrow(_summarise, schema)
    merged = part.repartition(MERGE_TASKS).mapInArrow(_summarise, schema)
    return merged.repartition(1).mapInArrow(_summarise, schema).select("digest")


def heavy_groups(keyed: DataFrame) -> DataFrame:
    """The frequent digests with their exact ``heavy_id`` (largest id) and ``heavy_size``."""
    return (keyed.join(F.broadcast(frequent_digests(keyed)), "digest")
            .groupBy("digest").agg(F.max("id").alias("heavy_id"), F.count(F.lit(1)).alias("heavy_size")))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group of equal texts: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``."""
    keyed = stage(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    heavy = stage(heavy_groups(keyed), "heavy-digests")
    marked = keyed.join(F.broadcast(heavy), "digest", "left")
    settled = F.col("heavy_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("heavy_id"))
    dropped = marked.filter(settled).select(
        "id", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"),
        F.lit(False).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = marked.filter(~settled).select(
        "id", F.coalesce("heavy_id", F.max("id").over(group)).alias("keep_id"),
        F.coalesce("heavy_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("id").desc_nulls_last())) == 1).alias("kept"), "digest")
    return dropped.unionByName(rest)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies of a text, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    keyed = stage(rows.select("id", "digest"), "digests")
    heavy = stage(heavy_groups(keyed), "heavy-digests")
    left = (rows.join(F.broadcast(heavy), "digest", "left")
            .filter(F.col("heavy_size").isNull() | F.col("id").eqNullSafe(F.col("heavy_id"))))
    first = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("nth", F.row_number().over(first)).filter("nth = 1").select("row.*")
