"""Compare Spark results against DuckDB, other Spark results, or hand-written expected rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        return (
            (0,)
            if value is None
            else (1, round(value, 7) if type(value) is float else value)
        )

    return tuple(map(value_sort_key, row))


def to_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Convert a result to a sorted list of tuples, with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        (tuple(map(_strip_timezone, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that ``df`` matches the query's columns, types and rows. Return the row count."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same_rows(actual, expected)
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def list_data_files(folder: str | Path, pattern: str = "part-*") -> set[Path]:
    """List data files recursively. Spark never reuses file names, so equal sets mean no write."""
    return set(Path(folder).rglob(pattern))
