"""Helpers for cross-checking results against DuckDB on the same input files."""

from __future__ import annotations

from collections import Counter

import duckdb

from scanroom.sources.schemas import SCHEMAS
from scanroom.sources.tables import table_path


def query_duckdb(folder, statement):
    """Run a SQL statement against an extract's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _row_multiset(table):
    columns = (
        [
            round(value, 6) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    diff = {
        "extra": list(actual_rows - expected_rows)[:5],
        "missing": list(expected_rows - actual_rows)[:5],
    }
    assert actual_rows == expected_rows, diff
