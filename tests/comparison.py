"""Helpers for comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.snapshot import INPUT_SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a snapshot's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run SQL against a snapshot and any additional ``tables``."""
    with connect(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order can vary.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    is_double = {
        field.name: pa.types.is_floating(field.type) for field in expected.schema
    }
    sort_keys = [(name, "ascending") for name in sorted(is_double, key=is_double.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if is_double[name]:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            values = [table[name].to_numpy() for table in (actual, expected)]
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, e) for a, e in row_pairs if a[name] != e[name]
            )
            raise AssertionError(
                f"{name} differs:\n got    {actual_row}\n wanted {expected_row}"
            )


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> pa.Table:
    """Assert a match with the SQL output, excluding ``ignored_columns``; return the full result."""
    actual = result_df.toArrow()
    assert_same_rows(actual.drop_columns(list(ignored_columns)), run_sql(sql, data_dir))
    return actual
