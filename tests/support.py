"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from barsignal.sources.tables import SCHEMAS

NAN = math.nan
INF = math.inf


def day(n):
    """Return the timestamp ``n`` days after 2020-01-01."""
    return datetime(2020, 1, 1) + timedelta(days=n)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if not isinstance(result, list):
        table = result if isinstance(result, pa.Table) else result.toArrow()
        result = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, result), key=_sort_key)


def collect_column(df, name, order="bar_time"):
    """Collect a column's values into a list, sorted by the ``order`` column."""
    return df.toArrow().sort_by(order)[name].to_pylist()


def assert_rows(actual, expected, rel=1e-9, tol=1e-11):
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row, rel, tol
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, statement, data_dir):
    """Assert that the DataFrame's columns, types and rows match the result of the DuckDB statement."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, expected)


def is_close(actual, expected, rel=1e-9, tol=1e-11):
    """Compare nested values with floating-point tolerance, treating NaN as equal to NaN."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(a, b, rel, tol) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _get_column_types(table):
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]
