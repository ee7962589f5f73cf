"""All versions of dimension rows, and lookups of the version valid at a time.

A version is valid from the time its change was received until the next change of the same row.  The
first version also stands for all time before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.cdc import primary_key
from shoplake.operators.dimensions import DIMENSIONS


def periods(changes: DataFrame, table: str, order: list[str]) -> DataFrame:
    """Every version of the rows of a dimension ``table``, decoded, with ``valid_from`` (null for the first
    version) and ``valid_to`` (null for the last).

    A window per row: dimension rows change a few times.  Only decoded columns are shuffled.
    """
    data = F.col("data")
    versions = (changes.filter((F.col("table_name") == table) & primary_key(F.lit(table), data).isNotNull())
                .select("ingest_time", *order, *[reader(data).alias(f"v_{name}") for name, reader in DIMENSIONS[table].items()]))
    row = Window.partitionBy("v_id").orderBy("ingest_time", *order)
    return versions.select(
        *[F.col(f"v_{name}").alias(name) for name in DIMENSIONS[table]],
        F.when(F.row_number().over(row) > 1, F.col("ingest_time")).alias("valid_from"),
        F.lead("ingest_time").over(row).alias("valid_to"))


def add_valid(rows: DataFrame, versions: DataFrame, key: str, time: Column, **columns: Column | str) -> DataFrame:
    """Add ``columns`` of the version of row ``key`` that is valid at ``time``; null for an unknown key.

    At most one version matches, so no row is repeated.  A null time takes the first version.
    """
    found = versions.select(F.col("id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                            *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])
    moment = F.coalesce(time, F.timestamp_seconds(F.lit(-62_000_000_000)))
    valid = (F.col("_from").isNull() | (F.col("_from") <= moment)) & (F.col("_to").isNull() | (moment < F.col("_to")))
    return rows.join(found, (F.col(key) == F.col("_id")) & valid, "left").drop("_id", "_from", "_to")
