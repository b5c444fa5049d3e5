"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripstar.queries.inputs import EXPORTED_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def count_rows(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXPORTED_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_close_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows and their duplicate counts match, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right

    actual = count_rows(actual)
    expected = count_rows(expected)
    unexpected = sorted((actual - expected).elements(), key=sort_key)
    missing = sorted((expected - actual).elements(), key=sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_close_rows(result_df, expected.fetchall())
