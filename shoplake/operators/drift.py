"""New fields and changed types in message bodies.

Every body is broken down into the paths of its values with their JSON types.  Tasks count them as they read, so what is
shuffled grows with the number of different fields, not of messages.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import jsonpath as J
from shoplake.functions.timefmt import utc_date

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
#: Counts that a task holds before it passes them on.
HELD = 100_000


def value_types(body: dict) -> set[tuple[str, str]]:
    """The path and JSON type of every value in a message; nulls have none.  The body itself has the path ''."""
    found, waiting = set(), [("", body)]
    while waiting:
        path, value = waiting.pop()
        if value is None:
            continue
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["topic", "table_name", "day", "path", "json_type", "messages"]

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = list(zip(*((*key, n) for key, n in counts.items()))) or [()] * 6
        kinds = [pa.string(), pa.string(), pa.date32(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    counts: Counter = Counter()
    for batch in batches:
        for topic, day, value in zip(*(batch[c].to_pylist() for c in ("topic", "day", "value"))):
            body = json.loads(value)
            table = body.get("table")
            counts.update((topic, table if isinstance(table, str) else None, day, *x) for x in value_types(body))
        if len(counts) > HELD:
            yield rows(counts)
            counts = Counter()
    yield rows(counts)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Every path and type in the messages that are JSON objects, since when and how often it is seen.

    ``change`` tells types that were there from the start ('initial'), fields that came later ('new_field') and
    known fields with a further type ('new_type'), per topic and source table.
    """
    bodies = (messages.withColumn("_seal", J.sealed(F.col("value"))).filter(J.whole_object(F.col("_seal"), F.col("value")).isNotNull())
              .select("topic", utc_date(F.col("ingest_time")).alias("day"), "value"))
    found = (bodies.mapInArrow(_count, "topic string, table_name string, day date, path string, json_type string, messages long")
             .groupBy("topic", "table_name", "path", "json_type")
             .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("messages").alias("messages")))
    first_of_table = F.min("first_day").over(Window.partitionBy("topic", "table_name"))
    first_of_path = F.min("first_day").over(Window.partitionBy("topic", "table_name", "path"))
    change = (F.when(F.col("first_day") == first_of_table, "initial").when(first_of_path < F.col("first_day"), "new_type")
              .otherwise("new_field"))
    return found.withColumn("change", change).filter("path != ''").select(
        "topic", "table_name", "path", "json_type", "change", "first_day", "last_day", "messages")
