"""Helpers for order-insensitive table comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.schemas import DATASET_SCHEMAS


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes regardless of the system time zone."""
    table = table.select(list(columns)) if columns else table
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    normalized = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries keyed by column name."""
    column_names = table.schema.names
    return [dict(zip(column_names, row)) for row in collect_rows(table)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables or lists of tuples contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(table) if isinstance(table, (DataFrame, pa.Table)) else table,
            key=_row_sort_key,
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of the reference SQL."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _row_sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not _is_number(value)]
    numeric = [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
        for value in row
        if _is_number(value)
    ]
    return non_numeric, numeric


def _values_match(one, other) -> bool:
    if not (_is_number(one) and _is_number(other)):
        return one == other
    return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(one) and math.isnan(other)
    )
