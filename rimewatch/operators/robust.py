"""Outlier-robust baselines using the median and median absolute deviation (MAD)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rimewatch.functions.values import (
    snap_to_zero,
    exceeds,
    nullify_non_finite,
    prefixed_col,
    explode_by_name,
)
from rimewatch.partitioning.medians import median_table, with_median_mad
from rimewatch.schema import CHANNELS, SENSOR_SERIES, SeriesSpec

# The MAD of a standard normal distribution, and a lower bound that prevents division by zero.
NORMAL_MAD = 0.6745
MAD_FLOOR = 1e-9


def apply_mad_floor(mad: Column) -> Column:
    """Clamp the MAD to at least ``MAD_FLOOR``, preserving nulls."""
    return when(mad < MAD_FLOOR, MAD_FLOOR).otherwise(mad)


def robust_z(value: Column, median: Column, mad: Column) -> Column:
    """Return the deviation from the median, scaled to match a z-score on normal data."""
    return NORMAL_MAD * (value - median) / apply_mad_floor(mad)


def medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return one row per group with the count ``n_<column>`` and the exact ``median_<column>``."""
    return median_table(nullify_non_finite(df, columns), keys, columns)


def median_mad(
    readings: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return one row per group and channel with the count, exact median and MAD of its values."""
    group_stats = median_table(
        nullify_non_finite(readings, channels), keys, channels, mad_of=channels
    )
    per_channel = explode_by_name(
        "channel",
        channels,
        n_values=prefixed_col("n"),
        median=prefixed_col("median"),
        mad=prefixed_col("mad"),
    )
    adjusted_stats = {
        "median": snap_to_zero(col("median")),
        "mad": apply_mad_floor(col("mad")),
    }
    return group_stats.select(*keys, per_channel).withColumns(adjusted_stats)


def robust_zscore(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``robust_z_<column>``, and the group's ``n_``, ``median_`` and ``mad_<column>``."""
    scores = {
        f"robust_z_{c}": robust_z(col(c), col(f"median_{c}"), col(f"mad_{c}"))
        for c in columns
    }
    return with_median_mad(nullify_non_finite(df, columns), keys, columns).withColumns(
        scores
    )


def robust_outliers(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    context: Sequence[str] = (),
    min_values: int = 1,
    threshold: float = 3.0,
) -> DataFrame:
    """Return one row per measurement whose absolute robust z-score exceeds ``threshold``.

    Baselines are grouped by series and by any ``context`` columns, such as door state or hour.
    Rows with a null context value and groups with fewer than ``min_values`` values are skipped.
    """
    valid_readings = readings.select(*spec.identity, *context, *channels).dropna(
        subset=list(context)
    )
    per_channel = explode_by_name(
        "channel",
        channels,
        n_values=prefixed_col("n"),
        value=col,
        context_median=prefixed_col("median"),
        robust_z=prefixed_col("robust_z"),
    )
    return (
        robust_zscore(valid_readings, (*spec.keys, *context), channels)
        .select(*spec.identity, *context, per_channel)
        .filter((col("n_values") >= min_values) & exceeds(F.abs("robust_z"), threshold))
        .select(
            *spec.identity, "channel", *context, "value", "context_median", "robust_z"
        )
    )
