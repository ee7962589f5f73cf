"""Typed access to fields of parsed JSON (Spark variants).

Raw message bodies are parsed once with ``try_parse_json``; text that isn't one
JSON object gives a null variant.  Field readers check the JSON type of a value before
converting it, because a plain variant cast would turn ``1.5`` or ``true``
into a long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON type names reported by schema_of_variant for integer values.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
DIGITS = r"^[0-9]+$"


def sealed(text: Column) -> Column:
    """Text and its hash as one JSON array, parsed; null when that isn't valid JSON.

    The parser stops at the end of the first value, whatever follows.  Only if the hash comes second
    has it read the whole text as one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_whole_object(seal: Column, text: Column) -> Column:
    """Whether a ``sealed`` text is one JSON object with nothing after it."""
    whole = F.try_variant_get(seal, "$[1]", "bigint") == F.xxhash64(text)
    return whole & F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))


def whole_object(seal: Column, text: Column) -> Column:
    """The value of a ``sealed`` text if that is one JSON object with nothing after it, else null."""
    return F.when(is_whole_object(seal, text), node(seal, "$[0]"))


def node(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path`` (STRING, BIGINT, OBJECT, VOID...)."""
    return F.schema_of_variant(v if path == "$" else node(v, path))


def text(v: Column, path: str = "$") -> Column:
    """The value as text: strings as they are, other values as JSON text."""
    return F.try_variant_get(v, path, "string")


def string_field(v: Column, path: str = "$") -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", text(v, path))


def long_field(v: Column, path: str = "$") -> Column:
    """A long from a JSON integer or a string of digits; null otherwise."""
    t = json_type(v, path)
    s = text(v, path)
    return (F.when(t.isin(INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & F.regexp_like(s, F.lit(DIGITS)),
                  s.try_cast("bigint")))


def decimal_field(v: Column, path: str = "$", precision: int = 18, scale: int = 2) -> Column:
    """A decimal from a JSON number or numeric text; null otherwise."""
    t = json_type(v, path)
    numeric = t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(numeric | (t == "STRING"),
                  F.try_variant_get(v, path, f"decimal({precision},{scale})"))


def empty_text(v: Column) -> Column:
    """The value is the JSON string ''."""
    return (json_type(v) == "STRING") & (text(v) == "")


def parsed_fields(df: DataFrame, text_column: str, build, keep: list[str] | None = None) -> DataFrame:
    """Parse ``text_column`` once per row and add the columns ``build(v)`` returns.

    ``build`` receives the parsed variant column, null where the text isn't one
    JSON object, and returns aliased columns.  They are produced by one generator over a one-element array:
    a filter on them can then not be pushed below the parse and inlined
    into every branch, which would re-parse each row for every field.
    """
    keep = list(df.columns) if keep is None else keep
    needed = list(dict.fromkeys([*keep, text_column]))
    parsed = (df.select(*needed).withColumn("_seal", sealed(F.col(text_column)))
              .withColumn("_v", whole_object(F.col("_seal"), F.col(text_column))))
    return parsed.select(*keep, F.inline(F.array(F.struct(*build(F.col("_v"))))))
