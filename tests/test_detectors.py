"""Tests for the rule-based detectors, using series small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from rimewatch.operators import drift, episodes, quality, robust, rolling
from rimewatch.operators.long_windows import max_abs_zscores
from rimewatch.operators.rolling import SPIKE_RULE, ZScoreRule
from rimewatch.operators.verdicts import Rules, detect_rules
from rimewatch.runtime import session_settings
from rimewatch.schema import CHANNELS, POWER, PRESSURE, TEMPERATURE, SeriesSpec
from tests.building import READING_INTERVAL, make_readings, values
from tests.comparing import assert_same_rows
from tests.odd_fleet import START

NAN = float("nan")


def test_duplicate_timestamps_are_all_flagged_and_deduplication_keeps_first(spark):
    readings = make_readings(
        spark,
        reading_id=[5, 3, 4, 1, 2, 0],
        sensor_id=["a", "a", "a", "a", "a", "b"],
        ts=[START, START, START + READING_INTERVAL, None, None, None],
    )
    flags = values(quality.flag_duplicates(readings), "flag_duplicate_timestamp")
    assert flags == [0, 1, 1, 1, 0, 1]
    assert values(quality.deduplicate_readings(readings), "reading_id") == [0, 1, 3, 4]


def test_flag_missing_includes_nan_and_infinity_but_ignores_door_status(spark):
    readings = make_readings(
        spark, airflow_ms=[None, NAN, np.inf, -999], door_status=[0, 0, 0, None]
    )
    assert values(quality.flag_missing(readings), "flag_missing_data") == [1, 1, 1, 0]


@pytest.mark.parametrize("window", [5, 8])
def test_centred_windows_match_pandas(spark, window):
    noise = pd.Series(np.random.default_rng(1).normal(size=40)).mask(lambda x: x > 0.5)
    result = rolling.rolling_mean_std(
        make_readings(spark, temperature_c=noise), rule=ZScoreRule(window)
    )
    actual = result.toPandas().sort_values("reading_id")
    expected = noise.rolling(window, min_periods=3, center=True).agg(["mean", "std"])
    np.testing.assert_allclose(
        actual[["mean_temperature_c", "std_temperature_c"]], expected
    )


@pytest.mark.parametrize("rows_per_batch", ["5", "10000"])
def test_long_windows_match_spark_window_frames(
    spark, odd_readings, tiny_groups, rows_per_batch
):
    max_abs_z = greatest(*(F.abs(f"z_{channel}") for channel in CHANNELS)).alias("z_21")
    scores = rolling.rolling_zscore(odd_readings, rule=ZScoreRule(21))
    expected = scores.select("reading_id", max_abs_z)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_same_rows(
            max_abs_zscores(odd_readings, [4, 21]).select(expected.columns), expected
        )


def test_default_zscore_misses_spike_included_in_its_own_window(spark):
    readings = make_readings(spark, temperature_c=[0.1] * 10 + [50] + [0.1] * 10)
    with pytest.warns(UserWarning, match="never fire"):
        flagged = rolling.flag_zscore(readings, channels=[TEMPERATURE])
    scores = values(flagged, "z_temperature_c")
    assert scores[0] is None and scores[10] == pytest.approx(7 / 8**0.5)
    assert not any(values(flagged, "flag_temperature_c_zscore"))


@pytest.mark.parametrize("rule", [SPIKE_RULE, ZScoreRule(window=16)])
def test_zscore_rule_with_reachable_threshold_appears_in_flagged_by(spark, rule):
    readings = make_readings(
        spark,
        power_consumption_kwh=[3, 3.1] * 5 + [10] + [3, 3.1] * 5,
        airflow_ms=[2] * 10 + [None] + [2] * 10,
        temperature_c=[1, 2, 3] * 7,
    )
    reasons = values(detect_rules(readings, rules=Rules(zscore=rule)), "flagged_by")
    assert reasons == [""] * 10 + [f"missing_data, {POWER}_zscore"] + [""] * 10


def test_flatline_is_flagged_from_fourth_row_but_episode_covers_all_rows(spark):
    readings = make_readings(spark, temperature_c=[1, 2, 2, 2, 2, 2, None, 2, 2, 2])
    flags = values(rolling.flag_flatline(readings), "flag_temperature_c_flatline")
    assert flags == [0, 0, 0, 0, 1, 1, 0, 0, 0, 0]
    (episode,) = episodes.flatlines(readings, channels=[TEMPERATURE]).collect()
    assert (episode.first_reading_id, episode.n_readings, episode.stuck_value) == (
        1,
        5,
        2,
    )


@pytest.mark.parametrize("window", [2, 5, 12])
def test_slopes_are_least_squares_fits_of_complete_windows(spark, window):
    pressure = np.random.default_rng(2).normal(28, 1, 40)
    pressure[20] = NAN
    rule = drift.DriftRule({PRESSURE: "pressure"}, window)
    trend = drift.rolling_trend(
        make_readings(spark, refrigerant_pressure_psi=pressure), rule=rule
    )
    for end, slope in enumerate(values(trend, "slope_pressure")):
        if end < window - 1 or 20 <= end < 20 + window:
            assert slope is None
        else:
            covariance = np.cov(range(window), pressure[end + 1 - window : end + 1])
            assert slope == pytest.approx(covariance[0, 1] / covariance[0, 0])


def test_flag_drift_detects_leak_and_ignores_constant_channel(spark):
    pressure = np.random.default_rng(3).normal(28, 0.05, 200)
    pressure[180:] -= 0.4 * np.arange(20)
    flagged = drift.flag_drift(make_readings(spark, refrigerant_pressure_psi=pressure))
    flags = values(flagged, "flag_pressure_drift")
    assert all(flags[184:]) and sum(flags[:180]) <= 3
    assert not any(values(flagged, "flag_co2_drift"))


def test_median_is_interpolated_and_mad_has_lower_bound(spark):
    readings = make_readings(
        spark, temperature_c=[1, 2, 3, 4, NAN], airflow_ms=[None] * 5
    )
    assert robust.medians(readings, ["sensor_id"], [TEMPERATURE]).first()[1:] == (
        4,
        2.5,
    )
    stats_by_channel = {
        row.channel: (row.median, row.mad)
        for row in robust.median_mad(readings).collect()
    }
    assert stats_by_channel[TEMPERATURE] == (2.5, 1.0)
    assert stats_by_channel[POWER] == (1.0, 1e-9)
    assert stats_by_channel["airflow_ms"] == (None, None)


def test_results_are_independent_of_other_sensors_and_partitioning(odd_readings):
    sensor_filter = col("sensor_id") == "faulty"
    single_sensor_result = detect_rules(
        odd_readings.where(sensor_filter).repartition(5)
    )
    assert_same_rows(
        single_sensor_result, detect_rules(odd_readings).where(sensor_filter)
    )


def test_operators_support_custom_column_names_and_composite_keys(
    odd_readings, tiny_groups
):
    column_mapping = {"sensor_id": "device", "ts": "at", "reading_id": "seq"}
    renamed = odd_readings.withColumnsRenamed(column_mapping).withColumn(
        "site", lit(None).cast("int")
    )
    flagged = detect_rules(renamed, SeriesSpec(("site", "device"), "at", ("seq",)))
    assert_same_rows(
        flagged.drop("site"),
        detect_rules(odd_readings).withColumnsRenamed(column_mapping),
    )


def test_intervals_from_precomputed_flags_match_intervals_from_readings(odd_readings):
    intervals_from_flags = episodes.flagged_intervals(
        detect_rules(odd_readings), Rules().detectors
    )
    assert_same_rows(intervals_from_flags, episodes.anomaly_intervals(odd_readings))


@pytest.mark.parametrize(
    "make",
    [
        lambda: ZScoreRule(frame="trailing"),
        lambda: ZScoreRule(window=2),
        lambda: drift.DriftRule(window=1),
        lambda: SeriesSpec(keys=()),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
