"""Repartitioning that bounds the number of rows per task, regardless of table size.

Spark sizes tasks by compressed bytes, up to a fixed number of partitions. Telemetry compresses so
well that such a task gets millions of rows, and each sort or aggregation in it buffers them all.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rimewatch.partitioning.heavy import find_heavy_groups

TASK_ROWS_SETTING = "spark.rimewatch.taskRows"
DEFAULT_TASK_ROWS = 500_000

Aggregation = Callable[[DataFrame], DataFrame]


def in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition light groups so that downstream windows and aggregations need no further shuffle.

    ``row_count`` is the number of rows those steps will process. Small inputs are returned
    unchanged for Spark to partition.
    """
    num_tasks = _required_task_count(rows, row_count)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def shuffle_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition like :func:`in_bounded_tasks`, even for small inputs.

    This avoids shuffling partial aggregates.
    """
    num_tasks = _required_task_count(rows, row_count)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def in_fixed_tasks(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition like :func:`shuffle_in_bounded_tasks`, into partitions Spark will not coalesce.

    Tables repartitioned with the same ``row_count`` are co-partitioned, so their union needs no shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(_required_task_count(rows, row_count) or parallelism, *keys)


def aggregate_in_bounded_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregation,
    aggregate_heavy: Aggregation | None = None,
) -> DataFrame:
    """Run a high-cardinality aggregation grouped by ``keys`` and additional columns.

    Partial aggregates would be larger than the input, so light groups are shuffled as raw rows.
    Heavy groups still use map-side partial aggregation, through ``aggregate_heavy`` if given.
    """
    heavy = find_heavy_groups(rows, keys)
    light_rows = heavy.outside(rows) if heavy else rows
    result = aggregate(shuffle_in_bounded_tasks(light_rows, keys, rows.count()))
    if heavy is None:
        return result
    return result.unionByName((aggregate_heavy or aggregate)(heavy.inside(rows)))


def _required_task_count(rows: DataFrame, row_count: int | None) -> int | None:
    """Return the number of tasks required, or ``None`` if the default parallelism is enough."""
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)
    num_tasks = math.ceil(
        (rows.count() if row_count is None else row_count) / rows_per_task
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None
