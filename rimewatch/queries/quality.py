"""Data quality queries for the completeness and validity of readings."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.functions.values import nullify_non_finite
from rimewatch.operators import episodes, limits, quality
from rimewatch.queries import inputs
from rimewatch.schema import CHANNELS, MEASUREMENTS, SENSOR_SERIES


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and number of surplus duplicates per sensor."""
    return quality.load_summary(inputs.readings(spark, data_dir))


def duplicate_timestamp_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per sensor and report whether their measurements match."""
    return quality.find_duplicate_groups(inputs.readings(spark, data_dir))


def keep_first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, keeping the first occurrence."""
    readings = nullify_non_finite(inputs.readings(spark, data_dir), CHANNELS)
    return quality.deduplicate_readings(
        readings.select(*SENSOR_SERIES.identity, "facility", *MEASUREMENTS)
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each missing channel value in a reading."""
    return quality.missing_cells(inputs.readings(spark, data_dir))


def dropout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing values per sensor and channel."""
    return episodes.dropouts(inputs.readings(spark, data_dir))


def flatline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant values per sensor and channel."""
    return episodes.flatlines(inputs.readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 20 minutes between a sensor's consecutive readings."""
    return quality.find_reporting_gaps(inputs.readings(spark, data_dir))


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and counts of duplicate, incomplete and late readings per sensor and day."""
    return quality.daily_scorecard(inputs.readings(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each fixed limit that a measurement breaches."""
    return limits.limit_breaches(
        inputs.readings(spark, data_dir), inputs.limits(spark, data_dir)
    )
