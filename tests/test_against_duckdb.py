"""Every batch plan with a DuckDB statement returns the same rows."""

import pytest

from shoplake.plans import batch
from shoplake.plans.duckdb_checks import CHECK_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir

# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"start_json", "row"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    df = getattr(batch, name)(spark, root)
    cols, expected = duck_rows(duck(root), CHECK_SQL[name], JSON_COLUMNS)
    assert df.columns == cols
    got = spark_rows(df, JSON_COLUMNS)
    only_spark, only_duck = diff(got, expected)
    assert not only_spark and not only_duck, (
        f"{len(got)} vs {len(expected)} rows\nonly in spark: {only_spark}\nonly in duckdb: {only_duck}")
