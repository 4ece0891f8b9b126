"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# These columns hold rounded doubles, so exact ties may round in either direction.
ROUNDING_TOLERANCES = {
    "pct_change_30d": 0.01,
    "mom_pct": 0.01,
    "avg_daily_move_pct": 0.0001,
    "volatility_stddev": 0.0001,
    "max_daily_move_pct": 0.0001,
}


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a DuckDB query and return the result as an Arrow table."""
    return connection.sql(sql).to_arrow_table()


def assert_same_result(
    actual: DataFrame | pa.Table, expected: pa.Table, allow_empty: bool = False
) -> None:
    """Assert that column names, types and rows match in any row order, within float tolerance."""
    assert allow_empty or expected.num_rows, "an empty result proves nothing"
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    column_names = actual.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, column_names, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp" if data_type.tz else "local timestamp"
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(name: str, actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(
            actual,
            wanted,
            rel_tol=1e-9,
            abs_tol=ROUNDING_TOLERANCES.get(name, 0) + 1e-9,
        )
    return actual == wanted
