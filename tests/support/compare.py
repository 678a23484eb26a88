"""Helpers for comparing Spark results with DuckDB results and literal rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ringlift.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            table_path = Path(data_dir) / f"{table}.parquet"
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float scalar columns first, so that floating-point error can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in _as_table(result).columns)),
        key=_sort_key,
    )


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result has the expected rows in any order, within floating-point tolerance."""
    actual = rows(result)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = _as_table(result)
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows(actual, rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
