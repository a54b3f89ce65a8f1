"""Helpers to query Parquet tables with DuckDB and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in sort_cols])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return (
            left == right
            or len(left) == len(right)
            and all(map(_values_match, left, right))
        )
    return type(left) is type(right) and left == right


def _to_sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def assert_same_rows(df: DataFrame, expected: DataFrame | pa.Table) -> None:
    actual = df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
