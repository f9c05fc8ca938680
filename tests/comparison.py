"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""

    def to_naive_utc(value):
        return (
            value.replace(tzinfo=None) - value.utcoffset()
            if isinstance(value, datetime)
            else value
        )

    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(to_naive_utc, row)) for row in zip(*columns)]


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its (name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def rank(value) -> tuple:
    """Return a sort key that matches Spark's ordering: nulls first and NaN last."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _row_sort_key(row: Sequence) -> tuple:
    # Compare floats last and at reduced precision so that rounding errors do not affect the sort order.
    exact_keys = [(0,) if isinstance(value, float) else rank(value) for value in row]
    float_keys = [
        rank(float(f"{value:.9g}")) if isinstance(value, float) else (0,)
        for value in row
    ]
    return exact_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_rows_equal(df, expected_rows)
