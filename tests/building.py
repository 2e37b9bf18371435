"""Helpers for building small test DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.odd_fleet import READINGS_SCHEMA, START

READING_INTERVAL = timedelta(minutes=15)


def make_readings(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build readings from the given columns, defaulting to one sensor at 15-minute intervals."""
    n_rows = len(next(iter(columns.values())))
    timestamps = [START + READING_INTERVAL * step for step in range(n_rows)]
    defaults = {name: [1] * n_rows for name in READINGS_SCHEMA.names} | {
        "reading_id": range(n_rows),
        "ts": timestamps,
        "received_at": timestamps,
        "sensor_id": ["unit"] * n_rows,
        "facility": ["Quay"] * n_rows,
    }
    data = defaults | columns
    types = dict(zip(READINGS_SCHEMA.names, READINGS_SCHEMA.types))
    table = pa.table(
        {name: pa.array(values, types.get(name)) for name, values in data.items()}
    )
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def values(df: DataFrame, column: str, order_by: str = "reading_id") -> list:
    """Collect a column into a list, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]
