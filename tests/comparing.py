"""Helpers for comparing results with each other and with reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "readings",
    "reading_labels",
    "reading_files",
    "label_files",
    "sensors",
    "channel_limits",
    "service_visits",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    names = sorted(
        table.column_names, key=lambda n: (pa.types.is_floating(table[n].type), n)
    )
    return table.select(names).sort_by([(name, "ascending") for name in names])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls differ in {name}"
        actual_col, expected_col = (
            c.drop_null().to_numpy() for c in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-7, 2e-9, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def to_pandas_by_reading_id(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by reading_id."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index("reading_id", verify_integrity=True).sort_index()
