"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tarnhouse.schemas import INPUT_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        float(f"{round(value, 7):.10g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual_df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            actual_df.columns == expected.columns
        ), f"{actual_df.columns} != {expected.columns}"
        assert_rows_equal(actual_df, expected.fetchall())
