"""Helpers for comparing Spark results with DuckDB query results and expected rows computed in Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "incidents",
    "incident_changes",
    "landing_files",
    "run_messages",
    "bucket_listings",
    "beats",
    "offense_codes",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _normalize_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates; floats are compared with a tolerance."""
    got = sorted(collect_rows(result), key=_row_sort_key)
    wanted = sorted(_normalize_rows(expected), key=_row_sort_key)
    for got_row, wanted_row in zip(got, wanted):
        rows_match = len(got_row) == len(wanted_row) and all(
            map(_values_match, got_row, wanted_row)
        )
        assert (
            rows_match
        ), f"got {got_row}, expected {wanted_row} ({len(got)} and {len(wanted)} rows)"
    assert len(got) == len(
        wanted
    ), f"surplus {got[len(wanted) :][:3]}, missing {wanted[len(got) :][:3]}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    got = result.toArrow()
    wanted = run_sql(data_dir, sql)
    assert _get_column_types(got) == _get_column_types(
        wanted
    ), f"got {_get_column_types(got)}, expected {_get_column_types(wanted)}"
    assert_same_rows(got, collect_rows(wanted))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    def to_naive_utc(value):
        is_aware = isinstance(value, datetime) and value.tzinfo is not None
        return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value

    return [tuple(map(to_naive_utc, row)) for row in rows]


def _row_sort_key(row: tuple) -> list[str]:
    return ["" if isinstance(value, float) else repr(value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
