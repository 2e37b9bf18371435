"""Reports that combine detected anomalies with the maintenance log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    row_number,
    when,
)

from rimewatch.functions import clock
from rimewatch.functions.values import flag, record
from rimewatch.operators.verdicts import fired
from rimewatch.partitioning.blocks import split_into_blocks
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.running import (
    MAXIMUM,
    MINIMUM,
    RunningAggregate,
    with_running_aggregates,
)
from rimewatch.runtime import materialize
from rimewatch.schema import SENSOR_SERIES, SeriesSpec

# Order anomaly intervals and visits by start time. On ties, intervals sort before visits.
_TIMELINE = SeriesSpec(time="start_ts", order=("_is_visit", "_id"))


def rank_maintenance_priorities(
    predictions: DataFrame, sensors: DataFrame, visits: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each facility's ``top_n`` registered sensors by drift count since the last repair."""
    last_repairs = (
        visits.filter(col("work_kind") == "repair")
        .groupBy("sensor_id")
        .agg(F.max("ended_at").alias("last_repair_at"))
    )
    sensor_lookup = sensors.select("sensor_id", "facility").join(
        last_repairs, "sensor_id", "left"
    )
    has_pressure_drift = fired("pressure_drift")
    has_vibration_drift = fired("vibration_drift")
    drift_readings = (
        SENSOR_SERIES.timed(predictions)
        .filter(has_pressure_drift | has_vibration_drift)
        .drop("facility")
    )
    priority_window = Window.partitionBy("facility").orderBy(
        desc("n_drifting"), "sensor_id"
    )
    count_cols = ("n_pressure_drift", "n_vibration_drift", "n_drifting")
    return (
        null_safe_join(
            drift_readings, broadcast_if_small(sensor_lookup), ["sensor_id"], "inner"
        )
        .filter(isnull("last_repair_at") | (col("ts") > col("last_repair_at")))
        .groupBy("facility", "sensor_id", "last_repair_at")
        .agg(
            count_if(has_pressure_drift).alias("n_pressure_drift"),
            count_if(has_vibration_drift).alias("n_vibration_drift"),
            count("*").alias("n_drifting"),
        )
        .withColumn("priority", row_number().over(priority_window))
        .filter(col("priority") <= top_n)
        .select("facility", "priority", "sensor_id", "last_repair_at", *count_cols)
    )


def service_followup(
    intervals: DataFrame, visits: DataFrame, response_window: timedelta = clock.DAY
) -> DataFrame:
    """Flag anomaly intervals that overlap a service visit, and find each interval's next visit.

    Intervals and visits are unioned into one timeline per sensor to avoid a range join. A running
    maximum gives the latest end time of visits that started before an interval, and a
    forward-looking minimum gives the next visit.
    """
    anomaly_events = intervals.select(
        "sensor_id",
        lit(False).alias("_is_visit"),
        col("first_reading_id").alias("_id"),
        "start_ts",
        "end_ts",
    )
    visit_events = visits.dropna(subset=["sensor_id", "started_at"]).select(
        "sensor_id",
        lit(True).alias("_is_visit"),
        col("visit_id").alias("_id"),
        col("started_at").alias("start_ts"),
        greatest("started_at", "ended_at").alias("end_ts"),
    )
    is_visit = col("_is_visit")
    start = col("start_ts")
    end = col("end_ts")
    timeline = with_running_aggregates(
        split_into_blocks(
            materialize(anomaly_events.unionByName(visit_events.distinct())), _TIMELINE
        ),
        _busy_until=RunningAggregate(MAXIMUM, when(is_visit, end)),
        _next=RunningAggregate(
            MINIMUM, when(is_visit, record(at=start, id=col("_id"))), onward=True
        ),
    )
    next_start = col("_next.at")
    in_response_window = next_start <= end + clock.interval_lit(response_window)
    response_seconds = clock.whole_units_between(start, next_start, clock.SECOND)
    return (
        timeline.to_rows()
        .filter(~is_visit)
        .select(
            "sensor_id",
            col("_id").alias("first_reading_id"),
            start,
            end,
            flag((col("_busy_until") >= start) | (next_start <= end)).alias(
                "during_service"
            ),
            when(in_response_window, col("_next.id")).alias("next_visit_id"),
            when(in_response_window, response_seconds).alias("response_seconds"),
        )
    )
