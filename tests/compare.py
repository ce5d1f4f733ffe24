"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, Row

from curbside.execution import run_concurrently
from curbside.plans.warehouse import Warehouse
from curbside.queries.statements import statement

# Maps DuckDB result type names to their Spark equivalents. Decimal types have the same name in both.
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def sql_records(data_dir: Path | str, name: str) -> list[dict[str, Any]]:
    """Run a named SQL statement in DuckDB and return its rows as dictionaries."""
    with connect(data_dir) as connection:
        result = connection.sql(statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.dtypes == list(
            zip(expected.columns, map(_spark_type, expected.types), strict=True)
        )
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared within `tolerance`."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def collect_table_rows(warehouse: Warehouse) -> dict[str, list[Row]]:
    """Collect the rows of every published table, excluding the `load_run` column."""
    collectors = {
        table.name: table.read().drop("load_run").collect
        for table in warehouse.published_tables
    }
    return dict(
        zip(
            collectors,
            run_concurrently(warehouse.spark, *collectors.values()),
            strict=True,
        )
    )


def assert_same_tables(warehouse: Warehouse, expected: dict[str, list[Row]]) -> None:
    for name, rows in collect_table_rows(warehouse).items():
        assert_same_rows(rows, expected[name])


def _spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    return (
        f"array<{_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES.get(name, name)
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot misalign the comparison."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, 0 if isinstance(value, float) else str(value))
            for value in row
        ]
        return str(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
