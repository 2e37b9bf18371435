"""Sensor baselines: hourly and daily statistics, hour-of-day profiles and door correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    hour,
    isnotnull,
    percentile_approx,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from rimewatch.functions import clock
from rimewatch.functions.moments import moments_of, pool_moments, baseline_stat_columns
from rimewatch.functions.values import (
    snap_to_zero,
    nullify_non_finite,
    record,
    explode_by_name,
)
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.tasks import aggregate_in_bounded_tasks
from rimewatch.schema import (
    CHANNELS,
    DOOR,
    DOOR_SENSITIVE_CHANNELS,
    SENSOR_SERIES,
    SeriesSpec,
)


def channel_moments(grouped: GroupedData, channels: Sequence[str]) -> DataFrame:
    """Return one row of ``moments`` per group and channel, omitting those with no values.

    Channels are aggregated in wide format before unpivoting to keep shuffles small.
    """
    wide = grouped.agg(
        *(moments_of(col(channel)).alias(channel) for channel in channels)
    )
    per_channel = wide.select("*", explode_by_name("channel", channels, moments=col))
    return per_channel.drop(*channels).filter(col("moments.n") > 0)


def baseline_stats(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Compute hourly and daily count, mean, standard deviation and range per series and channel.

    Readings are shuffled once, by series and day, before being exploded into hour and day grains.
    """
    durations = {"hour": clock.HOUR, "day": clock.DAY}
    periods = explode_by_name(
        "grain",
        list(durations),
        period_start=lambda grain: clock.floor_to_slot(spec.time, durations[grain]),
    )
    day_keys = (*spec.keys, "_day")

    def aggregate_periods(df: DataFrame) -> DataFrame:
        grouped = df.select(*day_keys, *channels, periods).groupBy(
            *day_keys, "grain", "period_start"
        )
        return channel_moments(grouped, channels)

    timestamped = nullify_non_finite(spec.timed(readings), channels)
    timestamped = timestamped.withColumn("_day", col(spec.time).cast("date"))
    return aggregate_in_bounded_tasks(timestamped, day_keys, aggregate_periods).select(
        *spec.keys,
        "channel",
        "grain",
        "period_start",
        *baseline_stat_columns(col("moments")),
    )


def hour_of_day_profile(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Compute baseline statistics per hour of day, pooled over the ``n_days`` that have values."""
    keys = (*spec.keys, "channel", "hour_of_day")
    moments = col("moments")
    hourly_groups = nullify_non_finite(spec.timed(readings), channels).groupBy(
        *spec.keys, col(spec.time).cast("date"), hour(spec.time).alias("hour_of_day")
    )
    return (
        channel_moments(hourly_groups, channels)
        .withColumn("_anchor", F.max(moments["mean"]).over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_days"),
            pool_moments(moments, col("_anchor")).alias("moments"),
        )
        .select(*keys, "n_days", *baseline_stat_columns(moments))
    )


def context_correlation(
    readings: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    context_col: str = DOOR,
    channels: Sequence[str] = DOOR_SENSITIVE_CHANNELS,
) -> DataFrame:
    """Return each channel's Pearson correlation with ``context_col``; null if either is constant."""

    def correlation_stats(channel: str) -> Column:
        x = when(isnotnull(channel), col(context_col))
        y = when(isnotnull(context_col), col(channel))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return record(n_pairs=count(x), ratio=when(both_vary, corr))

    corr = col("_summary.ratio")
    clamped_corr = when(F.abs(corr) > 1, signum(corr)).otherwise(snap_to_zero(corr))
    return (
        nullify_non_finite(readings, (context_col, *channels))
        .groupBy(*keys)
        .agg(*(correlation_stats(channel).alias(channel) for channel in channels))
        .select(*keys, explode_by_name("channel", channels, _summary=col))
        .select(*keys, "channel", "_summary.n_pairs", clamped_corr.alias("correlation"))
    )


def zone_percentiles(
    readings: DataFrame,
    sensors: DataFrame,
    channels: Sequence[str] = CHANNELS,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles per zone kind and channel using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    zones = broadcast_if_small(sensors.select("sensor_id", "zone_kind"))
    sketches = (
        record(n_values=count(c), at=percentile_approx(c, fractions, accuracy)).alias(c)
        for c in channels
    )
    estimates = (
        col("_sketch.at")[i].alias(f"p{p:02}") for i, p in enumerate(percentiles)
    )
    return (
        null_safe_join(
            nullify_non_finite(readings, channels), zones, ["sensor_id"], "left"
        )
        .fillna("unknown", "zone_kind")
        .groupBy("zone_kind")
        .agg(*sketches)
        .select("zone_kind", explode_by_name("channel", channels, _sketch=col))
        .select("zone_kind", "channel", "_sketch.n_values", *estimates)
        .filter(col("n_values") > 0)
    )
