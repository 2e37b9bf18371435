"""Exact quantiles of groups that are too large to sort in one task.

A histogram locates the bucket containing the target rank. The next pass refines only that bucket,
using finer buckets or, once few values remain, one bucket per value. Two passes usually suffice.
Each uses partial aggregation, so only counts are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    get,
    isnull,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

from rimewatch.partitioning.heavy import max_group_rows
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.runtime import checkpoint

# The value range is unknown on the first pass, so each power of two gets this many buckets.
_BUCKETS_PER_OCTAVE = 64
# Exceeds the number of powers of two between the smallest positive double and 1.
_OCTAVES_BELOW_ONE = 1100
_BUCKETS_PER_RANGE = 4096


class Quantile(NamedTuple):
    """A linearly interpolated quantile of a column whose values must be finite or null."""

    value: Column
    fraction: float = 0.5


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: dict[str, Quantile], groups: int
) -> DataFrame:
    """Return one row per group with a column per quantile, omitting groups with only nulls.

    ``groups`` is an upper bound on the group count. ``rows`` is scanned once per pass and should
    be materialized.
    """
    search_keys = (*keys, "_which")
    value = col("_value")
    low = col("_low")
    high = col("_high")
    value_array = array(
        *(quantile.value.cast("double") for quantile in quantiles.values())
    )
    values = rows.select(*keys, posexplode(value_array).alias("_which", "_value"))
    values = values.filter(value.isNotNull())

    log_magnitude = log2(F.abs(value)) + _OCTAVES_BELOW_ONE
    buckets = _histogram(
        values, search_keys, signum(value) * ceil(log_magnitude * _BUCKETS_PER_OCTAVE)
    )
    fraction = get(
        lit([float(quantile.fraction) for quantile in quantiles.values()]), "_which"
    )
    rank = fraction * (F.sum("_count").over(Window.partitionBy(*search_keys)) - 1)
    num_searches = groups * len(quantiles)
    passes = [
        checkpoint(
            _narrow_quantile_search(buckets.withColumn("_rank", rank), search_keys),
            num_searches,
        )
    ]

    fits_in_task = col("_count") <= max_group_rows(rows.sparkSession)
    linear_bucket = floor((value - low) / (high - low) * _BUCKETS_PER_RANGE)
    refined_bucket = when(fits_in_task, value).otherwise(linear_bucket)
    while not (unresolved := passes[-1].filter(isnull("_quantile"))).isEmpty():
        candidates = null_safe_join(
            values, broadcast_if_small(unresolved, num_searches), search_keys, "inner"
        )
        buckets = _histogram(
            candidates.filter(value.between(low, high)),
            (*search_keys, "_rank"),
            refined_bucket,
        )
        passes.append(
            checkpoint(_narrow_quantile_search(buckets, search_keys), num_searches)
        )

    grouped = reduce(DataFrame.unionByName, passes).groupBy(*keys)
    quantile_exprs = (
        F.max(when(col("_which") == index, col("_quantile"))).alias(name)
        for index, name in enumerate(quantiles)
    )
    result = grouped.agg(*quantile_exprs)
    return broadcast_if_small(checkpoint(result, groups), groups) if keys else result


def table_quantiles(
    rows: DataFrame, column: str, fractions: Sequence[float]
) -> list[float | None]:
    """Return a column's exact quantiles over the whole table; each is ``None`` if it has no values."""
    quantiles = {
        f"q{i}": Quantile(col(column), fraction) for i, fraction in enumerate(fractions)
    }
    return list(exact_quantiles(rows, (), quantiles, groups=1).first())


def _histogram(
    values: DataFrame, search_keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values.groupBy(
        *search_keys, coalesce(bucket, lit(0.0)).alias("_bucket")
    ).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _narrow_quantile_search(
    buckets: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Narrow each search to the bucket containing its target rank and the rank within that bucket.

    The quantile is resolved if the bucket has one distinct value or the rank falls between buckets.
    """
    rank = col("_rank")
    count = col("_count")
    preceding_count = col("_before")
    lower = F.min("_high")
    upper = F.max("_low")
    weight = F.max(rank % 1)
    interpolated = (1 - weight) * lower + weight * upper
    quantile = when(lower == upper, lower).when(lower < upper, interpolated)
    bucket_window = Window.partitionBy(*search_keys).orderBy("_bucket")
    return (
        buckets.withColumn("_before", F.sum(count).over(bucket_window) - count)
        .filter(
            (preceding_count <= ceil(rank)) & (preceding_count + count > floor(rank))
        )
        .groupBy(*search_keys)
        .agg(
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
            F.sum(count).alias("_count"),
            F.max(rank - preceding_count).alias("_rank"),
            quantile.alias("_quantile"),
        )
    )
