"""Order-insensitive assertions that compare a DataFrame with expected rows or a SQL result."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barlane.plans.statements import SQL_FOLDER, load_statements

STATEMENTS = load_statements(SQL_FOLDER)
TOLERANCE = 1e-9


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run `statement` in DuckDB over views of the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert multiset equality. NaN equals NaN, and floats may differ within `TOLERANCE`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `actual` has the same column names, types and rows as `statement` returns."""
    actual_table = actual.toArrow()
    expected_table = run_duckdb_query(data_dir, statement)
    assert _columns(actual_table) == _columns(expected_table)
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("=")[0]) for field in table.schema]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so rounding errors do not affect how rows are paired."""
    labels = [
        str(value.timestamp() if hasattr(value, "tzinfo") else value) for value in row
    ]
    numbers = [
        value for value in row if isinstance(value, (float, int)) and value == value
    ]
    return [
        "" if value in numbers else label for value, label in zip(row, labels)
    ], numbers
