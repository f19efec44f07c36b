"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def table(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def run_sql(folder: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        [type(value).__name__ == "float" for value in row],
        non_floats,
        [v for v in row if isinstance(v, float)],
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, allowing a small tolerance for floating-point values only."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n     got {got}\nexpected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_records(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like :func:`assert_rows`, but with expected rows as dicts. Keys that are not result columns are ignored."""
    columns = actual.columns
    assert_rows(actual, ([record[column] for column in columns] for record in expected))


def assert_matches_sql(actual: DataFrame, folder: Path, query: str) -> None:
    columns, rows = run_sql(folder, query)
    assert actual.columns == columns
    assert_rows(actual, rows)
