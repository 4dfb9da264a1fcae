"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.sources.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    summary = f"{len(extra)} extra: {extra[:3]}, {len(missing)} lacking: {missing[:3]}"
    assert len(extra) == len(missing), summary
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(as_tuples(df.toArrow()), expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(as_tuples(actual), as_tuples(expected))
    return actual.num_rows
