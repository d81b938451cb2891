"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soilbreath.queries import sql_definition
from soilbreath.sources.archive import SCHEMAS, Archive


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an archive folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(archive: Archive, name: str) -> pa.Table:
    """Run the named SQL definition against an archive."""
    return run_sql(archive.folder, sql_definition(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sorted_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sorted_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if not pa.types.is_floating(field.type):
            assert actual_col.equals(expected_col), field.name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        actual_col = actual_col.to_numpy()
        expected_col = expected_col.to_numpy()
        magnitudes = np.abs(expected_col[np.isfinite(expected_col)])
        atol = 1e-10 * magnitudes.mean() if len(magnitudes) else 0
        np.testing.assert_allclose(
            actual_col, expected_col, rtol=1e-7, atol=atol, err_msg=field.name
        )
