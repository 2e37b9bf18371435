"""Detect data skew by finding heavy groups, those with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.runtime import checkpoint

GROUP_ROWS_SETTING = "spark.rimewatch.maxGroupRows"
DEFAULT_GROUP_ROWS = 65_536

GROUP_SIZE = "_group_size"

_MAX_LOCAL_GROUPS = 10_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold at once."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, None) or DEFAULT_GROUP_ROWS)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


@dataclass(frozen=True)
class HeavyGroups:
    """The groups above the size limit: ``sizes`` holds their keys and ``GROUP_SIZE``."""

    keys: tuple[str, ...]
    sizes: DataFrame
    count: int
    largest: int
    total_rows: int

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a heavy group."""
        return null_safe_join(rows, self.sizes, self.keys, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a heavy group."""
        return null_safe_join(rows, self.sizes, self.keys, "left_anti")

    def with_size(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a heavy group, with ``GROUP_SIZE`` added."""
        return null_safe_join(rows, self.sizes, self.keys, "inner")


def find_heavy_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HeavyGroups | None:
    """Find groups above the size limit, scanning only the keys. Return ``None`` if none exist."""
    return find_heavy_groups_from_sizes(
        rows.groupBy(*keys).agg(F.count("*").alias(GROUP_SIZE)), keys, limit
    )


def find_heavy_groups_from_sizes(
    sizes: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HeavyGroups | None:
    """Like :func:`find_heavy_groups`, but takes a table of all groups' keys and ``GROUP_SIZE``."""
    spark = sizes.sparkSession
    sizes = sizes.filter(col(GROUP_SIZE) > (limit or max_group_rows(spark)))
    local_sizes = sizes.limit(_MAX_LOCAL_GROUPS + 1).toArrow()
    if local_sizes.num_rows == 0:
        return None
    if local_sizes.num_rows <= _MAX_LOCAL_GROUPS:
        counts = local_sizes[GROUP_SIZE].to_pylist()
        sizes = spark.createDataFrame(local_sizes, sizes.schema)
        count = len(counts)
        max_size = max(counts)
        total_rows = sum(counts)
    else:
        sizes = checkpoint(sizes)
        summary = sizes.agg(F.count("*"), F.max(GROUP_SIZE), F.sum(GROUP_SIZE))
        count, max_size, total_rows = summary.first()
    return HeavyGroups(
        tuple(keys), broadcast_if_small(sizes, count), count, max_size, total_rows
    )
