"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import stage


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node on the smallest node in reach, from both sides of its links.

    ``links`` has rows ``a``, ``b``.  First each node's larger neighbours move to its
    smallest neighbour, then its smaller ones do.  Both steps keep the components.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.filter("a != b").distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a")
    moved = small.select(F.explode(F.array(
        F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
    return moved.select("link.*").filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has rows ``a``, ``b`` without nulls.  The number of rounds grows with the logarithm of the
    longest chain, and the links of a round are written before the next one reads them.
    """
    now = stage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, now = mark, stage(_stars(now), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
