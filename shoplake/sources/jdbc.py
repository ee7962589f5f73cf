"""Reading dimension tables or query results from an external SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table name or a ``SELECT`` as a DataFrame.

    For large tables give a numeric ``partition_column`` with bounds so the
    read is split into ``num_partitions`` parallel range queries; filters on
    the result are pushed to the database as a WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append") -> None:
    """Append (or overwrite) a DataFrame into a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
