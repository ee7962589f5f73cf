"""Helpers to compare a Spark result with a DuckDB statement."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = ["app_logs", "trade_changes", "catalog_changes", "consumer_offsets"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _canon_json(value):
    if isinstance(value, dict):
        return {k: _canon_json(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canon_json(v) for v in value]
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral_value() or True else value
    return value


def canon_json(text):
    if text is None:
        return None
    parsed = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    return json.dumps(_canon_json(parsed), sort_keys=True, separators=(",", ":"))


def canon(value, float_digits: int = 6):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, float_digits)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    return value


def rows_of(records, columns, json_columns=()):
    out = []
    for rec in records:
        vals = []
        for name, v in zip(columns, rec):
            vals.append(canon_json(v) if name in json_columns else canon(v))
        out.append(tuple(vals))
    return out


def spark_rows(df, json_columns=()):
    return rows_of([tuple(r) for r in df.collect()], df.columns, json_columns)


def duck_rows(con, sql, json_columns=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rows_of(rel.fetchall(), cols, json_columns)


def diff(left, right, limit=5):
    a, b = collections.Counter(left), collections.Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
