"""Helpers for normalising and comparing query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_geoparquet_conversion = false")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, order and types, and equal rows in any order. Floats are compared with a tolerance."""
    actual = _normalise_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalise_table(expected)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} instead of {expected.slice(row, 1).to_pylist()}"
            )


def collect_by_pixel(df: DataFrame, *value_columns: str) -> dict:
    """Collect a mapping from each pixel to its value or tuple of values, asserting that pixels are unique."""
    rows = df.select("gx", "gy", *value_columns).collect()
    pixels = {
        (gx, gy): tuple(values) if len(values) > 1 else values[0]
        for gx, gy, *values in rows
    }
    assert len(pixels) == len(rows)
    return pixels


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalise_table(table: pa.Table) -> pa.Table:
    table = pa.table(
        {
            name: pc.cast(table[name], _normalise_type(table[name].type))
            for name in table.column_names
        }
    )
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
