"""Helpers for comparing query results with their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from assaylake.entities import ENTITIES
from assaylake.sql_definitions import build_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def connect_to_landed(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Like ``connect``, but build the bronze views from landing file rows that pass schema validation."""
    connection = connect(data_dir)
    connection.execute(
        f"CREATE TABLE landed_lines AS FROM ({build_sql('bronze_lines')}) WHERE passes"
    )
    for entity in ENTITIES:
        select_list = ", ".join(f"cells['{name}'] AS {name}" for name in entity.columns)
        connection.execute(
            f"""CREATE OR REPLACE VIEW bronze_{entity.name} AS
                SELECT {select_list}, file_name AS source_file, landed_at FROM landed_lines WHERE entity = '{entity.name}'"""
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(sql).to_arrow_table())
