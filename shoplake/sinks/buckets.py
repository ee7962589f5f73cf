"""Keyed tables in buckets, of which a batch rewrites only those that it touches.

The rows of a bucket lie in one of a few slots.  A batch writes the new rows of its buckets to their next
slots and then an index that names the slot of every bucket.  Until the index is complete, readers see the version before,
whole.  A replayed batch starts again from that version and replaces what it wrote.  Storage stays
bounded, because slots take turns.

Keys that rise over time should be put into buckets by range: then most changes meet in the newest
buckets, and the number of buckets grows with the table while their size doesn't.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SLOTS = 3
INDEX = "version long, bucket long, part int, slot int"


def by_range(key: str, span: int) -> Column:
    """Buckets of ``span`` neighbouring whole-number keys."""
    return F.floor(F.col(key) / F.lit(span)).cast("long")


def few_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows, or none, as one literal; unlike ``createDataFrame`` it starts no Python workers and no further tasks."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(literal))


def buckets_of(changes: DataFrame, bucket: Column, *by: str) -> list[Row]:
    """The distinct buckets of some rows, for each value of the columns ``by``, found in one pass."""
    return changes.select(*by, bucket.alias("bucket")).distinct().collect()


class BucketTable:
    """A table under ``path`` with columns ``schema``; ``bucket`` gives a row's bucket and is never null.

    Buckets may gain and change rows but never lose all of them.  The index is read once, so an object
    serves one batch or one query.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket
        self._indexes: dict[int, tuple[int, dict[int, int]]] | None = None

    def _index(self, before: int | None = None) -> tuple[int, dict[int, int]]:
        """The newest index's slot, and the slot of each bucket; optionally of a version ``before`` another."""
        if self._indexes is None:
            self._indexes = {}
            try:
                for version, bucket, part, slot in self.spark.read.schema(INDEX).parquet(f"{self.path}/index").collect():
                    self._indexes.setdefault(version, (slot, {}))[1][bucket] = part
            except AnalysisException:
                pass  # nothing written yet
        return self._indexes.get(max((v for v in self._indexes if before is None or v < before), default=None), (-1, {}))

    def numbers(self) -> set[int]:
        """The buckets that have rows."""
        return set(self._index()[1])

    def touched(self, changes: DataFrame) -> set[int]:
        """The buckets of some rows; at most as many as the table has."""
        return {r.bucket for r in buckets_of(changes, self.bucket)}

    def read(self, buckets: set[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest rows of all or some buckets.  Files of other buckets aren't even listed."""
        parts = self._index(before)[1]
        paths = [f"{self.path}/rows/bucket={b}/slot={s}" for b, s in parts.items() if buckets is None or b in buckets]
        if not paths:
            return few_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: set[int], version: int) -> None:
        """Write ``rows`` as the whole content of ``buckets``."""
        slot, parts = self._index(before=version)
        if not buckets:
            return
        new = {b: (parts.get(b, -1) + 1) % SLOTS for b in buckets}
        slots = F.lit(0)
        for k in range(1, SLOTS):
            slots = F.when(F.col("bucket").isin([b for b, s in new.items() if s == k]), k).otherwise(slots)
        self._write(rows.withColumn("bucket", self.bucket).repartition("bucket").withColumn("slot", slots), "rows", "bucket", "slot")
        parts, slot = parts | new, (slot + 1) % SLOTS
        index = [{"version": version, "bucket": b, "part": s, "slot": slot} for b, s in parts.items()]
        self._write(few_rows(self.spark, index, INDEX), "index", "slot")
        self._indexes = {v: x for v, x in self._indexes.items() if x[0] != slot} | {version: (slot, parts)}

    def _write(self, rows: DataFrame, part: str, *partitions: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
         .parquet(f"{self.path}/{part}"))


def upsert(table: BucketTable, rows: DataFrame, key: str, order: str, version: int, touched: set[int] | None = None) -> None:
    """Add ``rows`` to the table; of rows with equal ``key`` the one with the highest ``order`` stays.

    Callers that know which buckets the rows lie in can give them as ``touched``.
    """
    touched = table.touched(rows) if touched is None else touched
    both = table.read(touched, before=version).unionByName(rows)
    last = F.max_by(F.struct(*[c for c in both.columns if c != key]), order).alias("last")
    table.replace(both.groupBy(key).agg(last).select(key, "last.*"), touched, version)


def add_up(table: BucketTable, changes: DataFrame, keys: list[str], version: int) -> DataFrame:
    """Add ``changes`` to the totals that ``table`` keeps for each key, and return the changed rows with their new totals."""
    changes = changes.persist()
    touched = table.touched(changes)
    stored = table.read(touched, before=version)
    kinds = {f.name: f.dataType for f in stored.schema}
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in kinds.items() if c not in keys]
    table.replace(stored.unionByName(changes.select(*kinds)).groupBy(*keys).agg(*sums), touched, version)
    changed = changes.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    out = table.read(touched).join(changed, same, "left_semi")
    changes.unpersist()
    return out
