"""Helpers for comparing query results with their SQL specifications in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rainfare.sql_specs import SHARED_CTES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(v) for v in row if not isinstance(v, float)]
    return exact_values, [
        f"{round(v, 6) + 0.0:.7g}" if isinstance(v, float) else "" for v in row
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(expected) and found == expected


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within a floating-point tolerance."""
    found = sorted(found, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as ``sql`` run against ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result.collect(), expected.fetchall())


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the SQL specifications' shared CTEs in scope and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(f"{SHARED_CTES} SELECT * FROM ({sql})").fetchall()
