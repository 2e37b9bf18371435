"""Boundary condition tests for each report, with hand-calculated expected values."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from rimewatch.functions.clock import DAY, MICROSECOND, MINUTE, SECOND
from rimewatch.operators import episodes, facilities, maintenance
from rimewatch.operators.drift import daily_drift_rates
from rimewatch.operators.limits import Limits
from rimewatch.queries import baselines, outliers, scoring
from rimewatch.schema import PRESSURE, TEMPERATURE, VIBRATION
from tests.building import make_readings
from tests.odd_fleet import START

VISITS_SCHEMA = (
    "visit_id long, sensor_id string, started_at timestamp_ntz, ended_at timestamp_ntz"
)


def make_timestamps(*minute_offsets: float) -> list:
    return [START + timedelta(minutes=offset) for offset in minute_offsets]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def write_tables(tmp_path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def up_to_five_degrees(spark) -> Limits:
    limit_rows = [
        (1, None, TEMPERATURE, None, 5.0),
        (2, "frozen", TEMPERATURE, None, -18.0),
    ]
    schema = "limit_id long, zone_kind string, channel string, low_limit double, high_limit double"
    sensors = spark.createDataFrame(
        [("unit", "chilled")], "sensor_id string, zone_kind string"
    )
    return Limits(spark.createDataFrame(limit_rows, schema), sensors)


def test_two_hour_window_includes_start_and_excludes_current_timestamp(spark, tmp_path):
    timestamps = [
        *make_timestamps(0, 30, 60, 120, 120),
        START + 120 * MINUTE + MICROSECOND,
    ]
    readings = make_readings(spark, ts=timestamps, temperature_c=[1, 2, 3, 5, 6, 4])
    result = outliers.two_hour_zscores(spark, write_tables(tmp_path, readings=readings))
    assert collect_sorted(result, "reading_id", "n_context", "z", "flag_zscore")[
        2:
    ] == [
        (2, 2, None, 0),
        (3, 3, pytest.approx(3), 0),
        (4, 3, pytest.approx(4), 1),
        (5, 4, 0, 0),
    ]


def test_sigma_clipping_keeps_exactly_three_sigma_and_removes_outliers_iteratively(
    spark, tmp_path
):
    readings = make_readings(
        spark, temperature_c=[0] * 17 + [-3, 3], airflow_ms=[0] * 17 + [1, 1000]
    )
    result = baselines.clipped_baselines(
        spark, write_tables(tmp_path, readings=readings)
    )
    stats_by_channel = {
        row.channel: (row.n_kept, row.n_rounds, row.mean, row.std)
        for row in result.collect()
    }
    assert stats_by_channel[TEMPERATURE] == pytest.approx((19, 0, 0, 1))
    assert stats_by_channel["airflow_ms"] == (17, 2, 0, 0)


def test_excursion_skips_gaps_and_ends_at_limit(spark, up_to_five_degrees):
    readings = make_readings(
        spark,
        ts=make_timestamps(0, 5, 10, 70, 71.5, 80),
        temperature_c=[7, None, 6, 9, 5, 8],
    )
    result = episodes.temperature_excursions(readings, up_to_five_degrees)
    assert collect_sorted(
        result, "first_reading_id", "n_readings", "limit_c", "degree_minutes"
    ) == [
        (0, 3, 5, 2 * 10 + 1 * 15 + 4 * 1.5),
        (5, 1, 5, 3 * 15),
    ]


def test_door_left_open_requires_at_least_thirty_minutes(spark):
    readings = make_readings(
        spark,
        ts=[*make_timestamps(0, 30, 40, 50), START + 80 * MINUTE - MICROSECOND],
        door_status=[1, 1, None, 1, 1],
        temperature_c=[1, 2, 9, None, 7],
    )
    result = episodes.door_openings(readings)
    columns = (
        "first_reading_id",
        "peak_temperature_c",
        "temperature_rise_c",
        "left_open",
    )
    assert collect_sorted(result, *columns) == [(0, 2, None, 1), (3, 7, -2, 0)]


def test_service_overlap_and_one_day_followup_bounds_are_inclusive(spark):
    start, end = make_timestamps(0, 60)
    intervals = spark.createDataFrame(
        [
            (sensor_id, reading_id, start, end)
            for reading_id, sensor_id in enumerate("abcd")
        ],
        "sensor_id string, first_reading_id long, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    visits = [
        (1, "a", start - DAY, start),
        (3, "b", end + DAY, None),
        (2, "b", end + DAY, None),
        (4, "c", end + DAY + MICROSECOND, start),
        (5, "d", start + 1.9 * SECOND, start - DAY),
    ]
    result = maintenance.service_followup(
        intervals, spark.createDataFrame(visits, VISITS_SCHEMA)
    )
    assert collect_sorted(
        result, "sensor_id", "during_service", "next_visit_id", "response_seconds"
    ) == [
        ("a", 1, None, None),
        ("b", 0, 2, 25 * 3600),
        ("c", 0, None, None),
        ("d", 1, 5, 1),
    ]


def test_maintenance_priority_counts_drift_strictly_after_repair_and_breaks_ties_by_sensor_id(
    spark,
):
    flagged = make_readings(
        spark,
        sensor_id=["a", "a", "b", "b", "Z", "c", "unlisted"],
        flag_pressure_drift=[1, 1, 1, 0, 1, 1, 1],
        flag_vibration_drift=[0, 0, 1, 1, 0, 0, 1],
    )
    sensors = make_readings(spark, sensor_id=list("abcZ"), facility=[None] * 4)
    visits = [(1, "a", None, START, "repair"), (2, "b", None, START + DAY, "Repair")]
    visits = spark.createDataFrame(visits, f"{VISITS_SCHEMA}, work_kind string")
    result = maintenance.rank_maintenance_priorities(flagged, sensors, visits)
    assert collect_sorted(
        result, "priority", "sensor_id", "n_drifting", "last_repair_at"
    ) == [
        (1, "b", 2, None),
        (2, "Z", 1, None),
        (3, "a", 1, START),
    ]


def test_site_wide_event_requires_two_affected_sensors_and_a_majority(
    spark, up_to_five_degrees
):
    readings = make_readings(
        spark,
        ts=make_timestamps(0, 1, 14.9, 2, 15, 16, 17, 18, 30, 31),
        sensor_id=[*"aabc", *"abcd", *"aa"],
        temperature_c=[6, 6, 6, 5, 6, 6, 0, 0, 6, 6],
    )
    result = facilities.site_wide_events(readings, up_to_five_degrees)
    assert collect_sorted(result, "slot_start", "n_sensors", "n_affected") == [
        (START, 3, 2)
    ]


def test_detection_delay_uses_first_flag_and_first_label(spark, tmp_path):
    timestamps = make_timestamps(0, 1.999, 500, 510, 520)
    readings = make_readings(spark, ts=timestamps, temperature_c=[1, None, None, 2, 3])
    label_values = [*zip(timestamps, [1, 1, 1, 0, 1]), (timestamps[3], 1)]
    labels = spark.createDataFrame(
        [
            (label_id, ts, "unit", is_anomaly, None)
            for label_id, (ts, is_anomaly) in enumerate(label_values)
        ],
        "label_id long, ts timestamp_ntz, sensor_id string, is_anomaly int, anomaly_type string",
    )
    data_dir = write_tables(tmp_path, readings=readings, reading_labels=labels)
    columns = "first_reading_id", "n_readings", "n_caught", "delay_seconds"
    result = scoring.fault_detection_delay(spark, data_dir)
    assert collect_sorted(result, *columns) == [(0, 3, 2, 119), (4, 1, 0, None)]


def test_daily_drift_rate_requires_twelve_distinct_timestamps_and_uses_elapsed_time(
    spark,
):
    hours = [*range(11), 23.5, *range(24, 35), 34, 35]
    pressures = [*(30 - hour / 4 for hour in hours[:-1]), math.nan]
    readings = make_readings(
        spark,
        ts=make_timestamps(*(60 * hour for hour in hours)),
        **{PRESSURE: pressures},
    )
    columns = "ts_date", "channel", "n_values", "slope_per_hour", "r_squared"
    assert collect_sorted(daily_drift_rates(readings), *columns) == [
        (START.date(), VIBRATION, 12, 0, None),
        (START.date(), PRESSURE, 12, pytest.approx(-0.25), pytest.approx(1)),
        (START.date() + DAY, VIBRATION, 13, 0, None),
    ]
