"""Helpers for comparing results against expected rows or the output of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.catalog import prepend_sql_definitions
from blotter.sources.datasets import DATASETS


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for dataset in DATASETS:
        connection.read_parquet(dataset.table(data_dir).path).create_view(dataset.name)
    if (documents_path := Path(data_dir, "documents.parquet")).exists():
        connection.read_parquet(str(documents_path)).create_view("documents")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB with the library's shared SQL definitions and return its rows."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(prepend_sql_definitions(sql)).fetchall()


def assert_equals_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result. Check row order too if it ends with ORDER BY."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows, ordered="\nORDER BY" in sql)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    actual = _as_tuples(actual)
    expected = _as_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _as_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
