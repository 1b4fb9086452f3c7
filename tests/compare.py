"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _normalize_table(table: pa.Table) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Return (name, type) pairs and sorted rows. Timestamps are cast to epoch microseconds to ignore time zones."""
    types = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    columns = [
        (column.cast(pa.int64()) if dtype == "timestamp" else column).to_pylist()
        for column, dtype in zip(table.columns, types)
    ]
    rows = sorted(zip(*columns), key=_nulls_first_key)
    return list(zip(table.column_names, types)), rows


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual_schema, actual = _normalize_table(df.toArrow())
    expected_schema, expected = _normalize_table(
        connect(data_dir).sql(sql).to_arrow_table()
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_match, left, right))
    ]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
