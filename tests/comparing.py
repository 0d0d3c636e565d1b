"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopclock.sources.dataset import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_normalize_type(data_type.value_type))
    return data_type


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder the rows."""
    sort_fields = [
        column for column in table.schema if not pa.types.is_list(column.type)
    ]
    sort_fields.sort(key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by([(column.name, "ascending") for column in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and values match, ignoring row order and within float tolerance."""
    schemas = [
        [(c.name, _normalize_type(c.type)) for c in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        while pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            tolerance = 1e-6 if actual_col.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance / 100,
                atol=tolerance,
                err_msg=name,
            )
        else:
            pairs = zip(actual_col, expected_col, strict=True)
            assert actual_col.equals(
                expected_col
            ), f"{name}: {next((a, b) for a, b in pairs if a != b)}"
