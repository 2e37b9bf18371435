"""Queries for drift detection and seasonal decomposition."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.operators import drift, episodes, grids, seasonal
from rimewatch.queries import inputs
from rimewatch.runtime import new_work_folder
from rimewatch.schema import POWER, SENSOR_SERIES, WEAR_CHANNELS
from rimewatch.sources.tables import publish


def drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-row slopes of pressure, vibration and CO2, with robust z-scores per sensor."""
    rule = drift.DriftRule()
    scores = drift.drift_scores(inputs.readings(spark, data_dir), rule=rule)
    return scores.select(*SENSOR_SERIES.identity, *rule.slopes, *rule.scores)


def sustained_drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of steep drift in one direction, a sign of leaks, wear or failing ventilation."""
    return episodes.sustained_drifts(inputs.readings(spark, data_dir))


def approx_drift_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's normal slope range from quantile sketches and publish the result."""
    thresholds = drift.drift_thresholds(
        inputs.readings(spark, data_dir), rank_error=0.002
    )
    return publish(thresholds, new_work_folder(spark, "drift"), "thresholds")


def daily_drift_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pressure and vibration drift per hour from a linear fit over each day."""
    return drift.daily_drift_rates(inputs.readings(spark, data_dir))


def compressor_cycle_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each compressor's duty cycle period from its power consumption."""
    grid = grids.interpolate(inputs.readings(spark, data_dir), channels=[POWER])
    return seasonal.estimate_cycle_period(grid)


def classical_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose pressure and vibration into trend, daily seasonality and residual by moving averages."""
    grid = grids.interpolate(inputs.readings(spark, data_dir), channels=WEAR_CHANNELS)
    return seasonal.classical_decomposition(grid)


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the compressor cycle from pressure and vibration with STL and flag trend deviations."""
    grid = grids.interpolate(inputs.readings(spark, data_dir), channels=WEAR_CHANNELS)
    return seasonal.stl_decomposition(grid)
