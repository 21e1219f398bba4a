"""Helpers for comparing query results across engines."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from touchline.definitions import definition


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return all rows as sorted tuples with nulls last, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        map(_to_hashable, column.to_pylist())
        for column in table.select(columns or table.column_names).columns
    ]

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*column_values), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both results have the same columns and rows, including duplicates and ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, abs=tolerance) if isinstance(x, float) else x
                for x in expected_row
            )
    assert actual.num_rows == expected.num_rows


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, job_name: str, data_dir
) -> None:
    assert_rows_equal(result, run_duckdb_query(data_dir, definition(job_name)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
