"""Helpers to collect Spark results and compare them with DuckDB queries on the same tables."""

import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import create_small_dataframe, table_path

_SPARK_TYPES = {
    "BIGINT[]": "array<bigint>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def evaluate_expression(
    spark: SparkSession, value: Column, schema: str, rows: Sequence[Sequence]
) -> list:
    """Evaluate a column expression for each input row, preserving row order."""
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(value).collect()
    ]


def run_sql(tables_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over a directory of input tables, single-threaded for reproducibility."""
    connection = duckdb.connect(config={"threads": 1})
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(tables_dir, table_name)).create_view(
            table_name
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that schema and rows match DuckDB's. Doubles may differ due to summation order."""
    reference = run_sql(tables_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in reference.types
    ]
    assert df.dtypes == list(zip(reference.columns, expected_types))
    actual = collect_sorted_rows(df)
    expected = _sort_rows(reference.fetchall())
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (True, [_sort_key(item) for item in value])
    return (value is not None, value)


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
