"""Helpers for comparing Spark results against DuckDB and against each other."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from oxywarn.queries import sql
from oxywarn.sources.tables import SCHEMAS


def run_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql.build_statement(query_name)).arrow())


def read_report(folder: Path, *names: str) -> pd.DataFrame:
    """Read a job's JSON report under ``folder`` into pandas without using Spark."""
    files = folder.joinpath(*names).glob("*.json")
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    return pd.DataFrame(map(json.loads, lines))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types, nulls and values match, ignoring row order and float rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
