"""Helpers for comparing DataFrames with expected rows or SQL results, ignoring row order."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return _sort_rows(tuple(row.values()) for row in rows_of(df))


def read_reports(output_path) -> dict[str, list[dict]]:
    """Read the CSV reports that a job's first run wrote alongside ``output_path``, keyed by report name."""
    return {
        report.name: [
            row
            for part in sorted(report.glob("*.csv"))
            for row in csv.DictReader(part.open())
        ]
        for report in Path(f"{output_path}-reports/run=0").iterdir()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                conn.register(table_path.stem, pq.read_table(table_path))
        return pa.table(conn.sql(sql))


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_tuples(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, (row.values() for row in expected.to_pylist()), tolerance)


def is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return is_close(list(a.items()), list(b.items()), tolerance)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(is_close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return (
            math.isclose(a, b, rel_tol=min(tolerance, 1e-9), abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [str(value) for value in row if not isinstance(value, (float, list, dict))]
        )

    return sorted(rows, key=sort_key)
