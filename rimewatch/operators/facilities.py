"""Facility-level aggregations of sensor data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from rimewatch.functions import clock
from rimewatch.functions.values import safe_divide
from rimewatch.operators.limits import Limits, flag_out_of_range
from rimewatch.operators.verdicts import PREDICTED
from rimewatch.schema import SENSOR_SERIES, SeriesSpec


def daily_report(
    predictions: DataFrame, spec: SeriesSpec = SENSOR_SERIES, site_col: str = "facility"
) -> DataFrame:
    """Roll up flagged reading and sensor counts by site and day, by site, and fleet-wide."""
    daily_sensor_counts = (
        spec.timed(predictions)
        .groupBy(*spec.keys, site_col, col(spec.time).cast("date").alias("ts_date"))
        .agg(count("*").alias("_readings"), F.sum(PREDICTED).alias("_flagged"))
    )
    scope = col("scope")
    rollup_keys = ("scope", site_col, "ts_date")
    sensor_rollup = (
        daily_sensor_counts.withColumn(
            "scope", explode(lit(["day", "facility", "fleet"]))
        )
        .withColumn(site_col, when(scope != "fleet", col(site_col)))
        .withColumn("ts_date", when(scope == "day", col("ts_date")))
        .groupBy(*rollup_keys, *spec.keys)
        .agg(F.sum("_readings").alias("_readings"), F.sum("_flagged").alias("_flagged"))
    )
    # Emit a fleet-level row even if there are no readings.
    default_fleet_row = predictions.sparkSession.sql(
        "SELECT 'fleet' AS scope, 0L _readings, 0L _flagged"
    )
    return (
        sensor_rollup.unionByName(default_fleet_row, allowMissingColumns=True)
        .groupBy(*rollup_keys)
        .agg(
            F.sum("_readings").alias("n_readings"),
            F.sum("_flagged").alias("n_flagged"),
            safe_divide(F.sum("_flagged"), F.sum("_readings")).alias("flagged_share"),
            count_if(col("_readings") > 0).alias("n_sensors"),
            count_if(col("_flagged") > 0).alias("n_flagged_sensors"),
        )
    )


def site_wide_events(
    readings: DataFrame,
    limits: Limits,
    spec: SeriesSpec = SENSOR_SERIES,
    site_col: str = "facility",
    slot_duration: timedelta = clock.QUARTER_HOUR,
    min_affected: int = 2,
) -> DataFrame:
    """Return time slots in which most of a site's reporting sensors breach a limit.

    This indicates a site outage rather than a faulty sensor.
    """
    n_affected = col("n_affected")
    return (
        flag_out_of_range(readings.dropna(subset=[spec.time, site_col]), limits)
        .groupBy(
            site_col,
            clock.floor_to_slot(spec.time, slot_duration).alias("slot_start"),
            *spec.keys
        )
        .agg(F.max("flag_out_of_range").alias("_affected"))
        .groupBy(site_col, "slot_start")
        .agg(count("*").alias("n_sensors"), F.sum("_affected").alias("n_affected"))
        .filter((n_affected >= min_affected) & (2 * n_affected > col("n_sensors")))
    )
