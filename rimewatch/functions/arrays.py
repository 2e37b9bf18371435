"""Helpers for passing grouped rows to NumPy via Arrow."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from rimewatch.runtime import task_count


def repartition_and_group(df: DataFrame, *keys: str, row_count: int) -> GroupedData:
    """Repartition and group by ``keys`` for a CPU-bound UDF, sized for about ``row_count`` rows.

    The columns get new expression IDs, so two DataFrames with shared lineage can be cogrouped.
    """
    aliased = df.toDF(*df.columns)
    return aliased.repartition(task_count(df.sparkSession, row_count), *keys).groupBy(
        *keys
    )


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a 2-D NumPy array; nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)


def from_list_array(list_array: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths; the inverse of :func:`to_list_array`."""
    combined = list_array.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
