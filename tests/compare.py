"""Helpers for comparing DataFrames with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from haulhouse.sources.feeds import RAW_TABLES


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the raw tables in `data_dir` and return the rows as dicts."""
    columns, rows = _run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows(df.select(*(columns or df.columns)).collect())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that rows and columns match the query result, ignoring surrogate keys, whose values are arbitrary."""
    actual_columns = [name for name in df.columns if not name.endswith("_sk")]
    expected_columns, expected_rows = _run_sql(data_dir, sql)
    assert sorted(expected_columns) == sorted(
        actual_columns
    ), f"{expected_columns} != {actual_columns}"
    actual_rows = sort_rows(
        [row[name] for name in expected_columns] for row in df.collect()
    )
    for actual, expected in zip(actual_rows, sort_rows(expected_rows)):
        assert all(
            map(_values_match, actual, expected)
        ), f"{expected_columns}: {actual} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
