"""Outlier detection queries using rolling, per-sensor and contextual statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from rimewatch.functions.values import any_of, flag
from rimewatch.operators import robust, rolling, trailing
from rimewatch.queries import inputs
from rimewatch.schema import CHANNELS, DOOR, DOOR_SENSITIVE_CHANNELS, SENSOR_SERIES

# Minimum sample size for a reliable median within a context.
_MIN_CONTEXT_VALUES = 8


def _per_channel_columns(*prefixes: str) -> list[str]:
    return [
        *SENSOR_SERIES.identity,
        *(f"{prefix}_{c}" for prefix in prefixes for c in CHANNELS),
    ]


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's mean and standard deviation over a centred eight-row window."""
    stats = rolling.rolling_mean_std(inputs.readings(spark, data_dir))
    return stats.select(_per_channel_columns("mean", "std"))


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centred eight-row z-scores. The window includes the value, so the flag stays 0."""
    rule = rolling.ZScoreRule()
    spike_flag = flag(
        any_of(rolling.is_spike(channel, rule.threshold) for channel in CHANNELS)
    )
    zscores = rolling.rolling_zscore(inputs.readings(spark, data_dir), rule=rule)
    return zscores.select(*_per_channel_columns("z"), spike_flag.alias("flag_zscore"))


def preceding_zscore_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes, such as power surges, with |z| > 3 against the preceding eight readings."""
    return rolling.spikes(inputs.readings(spark, data_dir))


def two_hour_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature z-scores over each sensor's trailing two hours, at any sampling rate."""
    return trailing.trailing_zscores(inputs.readings(spark, data_dir))


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's delta from the previous reading and to the next."""
    deltas = rolling.add_deltas(inputs.readings(spark, data_dir))
    return deltas.select(_per_channel_columns("delta", "next_delta"))


def jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps larger than three standard deviations of the sensor's deltas."""
    return rolling.detect_jumps(inputs.readings(spark, data_dir))


def robust_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements whose per-sensor robust z-score exceeds 3 in magnitude."""
    return robust.robust_outliers(inputs.readings(spark, data_dir)).drop(
        "context_median"
    )


def door_context_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that are outliers for their sensor and door status."""
    return robust.robust_outliers(
        inputs.readings(spark, data_dir),
        channels=DOOR_SENSITIVE_CHANNELS,
        context=[DOOR],
        min_values=_MIN_CONTEXT_VALUES,
    )


def time_of_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that are outliers for their sensor and hour of day."""
    readings = inputs.readings(spark, data_dir).withColumn("hour_of_day", hour("ts"))
    return robust.robust_outliers(
        readings, context=["hour_of_day"], min_values=_MIN_CONTEXT_VALUES
    )
