"""Baseline statistics and resampling queries for sensors and the fleet."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.operators import baselines, clipping, grids, robust
from rimewatch.queries import inputs
from rimewatch.sources.tables import read_table


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly and daily mean, standard deviation and range per sensor and channel."""
    return baselines.baseline_stats(inputs.readings(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics per sensor, channel and hour of day, across all days."""
    return baselines.hour_of_day_profile(inputs.readings(spark, data_dir))


def channel_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and median absolute deviation per sensor and channel."""
    return robust.median_mad(inputs.readings(spark, data_dir))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per sensor and channel."""
    return clipping.clipped_baselines(inputs.readings(spark, data_dir))


def door_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature, humidity, CO2 and power with door status for each sensor."""
    return baselines.context_correlation(inputs.readings(spark, data_dir))


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per channel and zone type, for setting fixed limits."""
    sensors = read_table(spark, data_dir, "sensors")
    return baselines.zone_percentiles(inputs.readings(spark, data_dir), sensors)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly means per sensor, including hours with no readings."""
    hourly_means = grids.resample(inputs.readings(spark, data_dir))
    return hourly_means.withColumnRenamed(grids.SLOT_START_COL, "hour_start")


def interpolated_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to 15-minute means per sensor, filling gaps by linear interpolation."""
    return grids.interpolate(inputs.readings(spark, data_dir))
