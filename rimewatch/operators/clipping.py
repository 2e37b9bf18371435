"""Estimate fault-free baselines by removing outliers with iterative sigma clipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from rimewatch.functions.values import (
    FLOAT_TOLERANCE,
    snap_to_zero,
    nullify_non_finite,
    record,
    explode_by_name,
)
from rimewatch.partitioning.heavy import HeavyGroups, find_heavy_groups
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.runtime import checkpoint, materialize
from rimewatch.schema import CHANNELS, SENSOR_SERIES


def clipped_baselines(
    readings: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    channels: Sequence[str] = CHANNELS,
    n_sigma: float = 3.0,
    max_iter: int = 10,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per group and channel.

    Iterates until nothing is removed, up to ``max_iter`` times; ``n_rounds`` counts the iterations
    that removed values. Non-skewed groups are clipped as arrays after one shuffle, while skewed
    groups need one aggregation per iteration.
    """
    df = nullify_non_finite(readings.select(*keys, *channels), channels)
    skewed = find_heavy_groups(df, keys)
    z_threshold = n_sigma + FLOAT_TOLERANCE / 2
    result = _clip_as_arrays(
        skewed.outside(df) if skewed else df, keys, channels, z_threshold, max_iter
    )
    if skewed:
        result = result.unionByName(
            _clip_iteratively(df, skewed, channels, z_threshold, max_iter)
        )
    return result.withColumns(
        {name: snap_to_zero(col(name)) for name in ("mean", "std")}
    )


def _bind_mean_std(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Evaluate ``func(mean, std)``, computing each statistic of the array only once."""
    n, zero = size(values), lit(0.0)

    def finish_from_sum(total: Column) -> Column:
        mean = total / n
        return aggregate(
            values,
            zero,
            lambda acc, x: acc + F.pow(x - mean, 2),
            lambda sum_squares: func(mean, sqrt(try_divide(sum_squares, n - 1))),
        )

    return aggregate(values, zero, lambda acc, x: acc + x, finish_from_sum)


def _clip_as_arrays(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    z_threshold: float,
    max_iter: int,
) -> DataFrame:
    def clip(state: Column, iteration: Column) -> Column:
        values = state["kept"]

        def remove_outliers(mean: Column, std: Column) -> Column:
            in_bounds = F.filter(values, lambda x: F.abs(x - mean) < z_threshold * std)
            return when(std > 0, in_bounds).otherwise(values)

        next_state = record(
            kept=_bind_mean_std(values, remove_outliers),
            before=size(values),
            last=iteration,
        )
        return when(size(values) < state["before"], next_state).otherwise(state)

    values = col("_values")
    inliers = col("_state.kept")
    initial_state = record(kept=values, before=size(values) + 1, last=lit(0))
    converged = (size(inliers) == col("_state.before")).cast("int")
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(*(collect_list(channel).alias(channel) for channel in channels))
        .select(*keys, explode_by_name("channel", channels, _values=col))
        .filter(size(values) > 0)
        .withColumn(
            "_state", aggregate(sequence(lit(1), lit(max_iter)), initial_state, clip)
        )
        .withColumn(
            "_final",
            _bind_mean_std(inliers, lambda mean, std: record(mean=mean, std=std)),
        )
        .select(
            *keys,
            "channel",
            size(values).cast("long").alias("n_values"),
            size(inliers).cast("long").alias("n_kept"),
            (col("_state.last") - converged).alias("n_rounds"),
            "_final.*",
        )
    )


def _clip_iteratively(
    df: DataFrame,
    skewed: HeavyGroups,
    channels: Sequence[str],
    z_threshold: float,
    max_iter: int,
) -> DataFrame:
    """Clip skewed groups. Inliers always form a range, so each iteration needs only its bounds."""
    keys = (*skewed.keys, "channel")
    value = col("value")
    values = materialize(skewed.inside(df))
    values = values.unpivot(list(skewed.keys), list(channels), "channel", "value")
    aggs = (
        count(value).alias("n_kept"),
        avg(value).alias("mean"),
        F.std(value).alias("std"),
    )
    initial_state = {
        "n_values": col("n_kept"),
        "n_rounds": lit(0),
        "_low": lit(float("-inf")),
        "_high": lit(float("inf")),
    }
    state = checkpoint(
        values.groupBy(*keys).agg(*aggs).filter("n_kept > 0").withColumns(initial_state)
    )

    margin = when(col("std") > 0, z_threshold * col("std"))
    for iteration in range(1, max_iter + 1):
        bounds = state.select(
            *keys,
            "n_values",
            "n_rounds",
            col("n_kept").alias("_before"),
            greatest("_low", col("mean") - margin).alias("_low"),
            least("_high", col("mean") + margin).alias("_high"),
        )
        any_removed = (col("n_kept") < col("_before")).cast("int")
        state = checkpoint(
            null_safe_join(
                values,
                broadcast_if_small(bounds, skewed.count * len(channels)),
                keys,
                "inner",
            )
            .filter(value.between(col("_low"), col("_high")))
            .groupBy(*bounds.columns)
            .agg(*aggs)
            .withColumn("n_rounds", col("n_rounds") + any_removed)
        )
        if state.filter(col("n_rounds") == iteration).isEmpty():
            break
    return state.select(*keys, "n_values", "n_kept", "n_rounds", "mean", "std")
