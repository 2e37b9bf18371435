"""Readers for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.operators.limits import Limits
from rimewatch.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table, which has one row per sensor message."""
    return read_table(spark, data_dir, "readings")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually assigned anomaly labels."""
    return read_table(spark, data_dir, "reading_labels")


def limits(spark: SparkSession, data_dir: str) -> Limits:
    """Read the allowed channel ranges and the sensor metadata."""
    ranges = read_table(spark, data_dir, "channel_limits")
    return Limits(ranges, read_table(spark, data_dir, "sensors"))
