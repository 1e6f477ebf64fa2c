"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of row tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> list[str]:
    """Assert that ``df`` matches the query result on the query's columns, and return the unchecked column names."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert_same_rows(
        [tuple(row) for row in df.select(*expected.columns).collect()],
        expected.fetchall(),
    )
    return [column for column in df.columns if column not in expected.columns]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    extra = Counter(map(_mask_floats, actual))
    missing = Counter(map(_mask_floats, expected))
    extra, missing = extra - missing, missing - extra
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        float_pairs = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if isinstance(pair[0], float)
        ]
        assert all(
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12) for pair in float_pairs
        ), f"{actual_row} != {expected_row}"


def _mask_floats(row: tuple) -> tuple:
    return tuple("float" if isinstance(value, float) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    return [str(value) for value in _mask_floats(row)], [
        value for value in row if isinstance(value, float)
    ]
