"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import os
from datetime import UTC, datetime
from math import isclose

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paintflow.schemas import SOURCE_SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the source tables in ``folder``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.read_parquet(files).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float values, so rounding cannot affect the order."""

    def normalize_timezone(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
        return value.astimezone(UTC) if is_tz_aware else value

    rows = [
        tuple(map(normalize_timezone, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both have the same columns in the same order and the same rows in any order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names, (
        actual_table.column_names,
        expected_table.column_names,
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other and type(value) is type(other)
