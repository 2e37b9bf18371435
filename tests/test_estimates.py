"""Tests for results with no exact SQL reference: STL and sketch-based approximate quantiles."""

import math

import numpy as np
import pytest

from rimewatch.operators import grids, seasonal
from rimewatch.queries import baselines, trends
from rimewatch.queries.baselines_sql import INTERPOLATED_GRID
from rimewatch.queries.shared_sql import CLEAN_READINGS, DRIFT_CHANNELS, by_channel
from rimewatch.queries.trends_sql import DRIFT_SCORES
from rimewatch.schema import PRESSURE, VIBRATION, WEAR_CHANNELS
from tests import brute_force
from tests.building import make_readings
from tests.comparing import assert_same_rows, run_sql


def assert_near_rank(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(values)
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_stl_covers_grid_and_matches_reference_loess_fits(spark, odd_dir):
    components = trends.stl_decomposition(spark, odd_dir).toArrow()
    eligible_series_sql = f"""
        SELECT sensor_id, channel, slot_start, value AS observed
        FROM {by_channel(f"({INTERPOLATED_GRID})", WEAR_CHANNELS)} WHERE value IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY sensor_id, channel) >= 56"""
    assert_same_rows(components.select(range(4)), run_sql(eligible_series_sql, odd_dir))

    by_series = (
        components.to_pandas()
        .sort_values("slot_start")
        .groupby(["sensor_id", "channel"])
    )
    for key in [("plain", PRESSURE), ("faulty", VIBRATION), ("rig", PRESSURE)]:
        actual = by_series.get_group(key)
        trend, seasonality = brute_force.stl_decompose(actual["observed"].to_numpy())
        np.testing.assert_allclose(actual["trend"], trend, atol=1e-7)
        np.testing.assert_allclose(actual["seasonal"], seasonality, atol=1e-7)
        np.testing.assert_allclose(
            actual["residual"], actual["observed"] - trend - seasonality, atol=1e-7
        )
        abs_deviation = np.abs(trend - np.median(trend))
        assert (
            actual["flag_drift"]
            == (0.6745 * abs_deviation / np.median(abs_deviation) > 3)
        ).all()
    assert not by_series.get_group(("constant", PRESSURE))["flag_drift"].any()


@pytest.mark.parametrize(
    "period, decompose",
    [
        (8, seasonal.stl_decomposition),
        (8, lambda grid: seasonal.classical_decomposition(grid, period=8)),
        (5, lambda grid: seasonal.classical_decomposition(grid, period=5)),
    ],
)
def test_decomposition_recovers_known_trend_and_seasonality(spark, period, decompose):
    trend = 30 - 0.05 * np.arange(61)
    seasonality = np.sin(2 * np.pi * np.arange(61) / period)
    grid = grids.interpolate(
        make_readings(spark, refrigerant_pressure_psi=trend + seasonality)
    )
    components = (
        decompose(grid)
        .where(f"channel = '{PRESSURE}'")
        .toPandas()
        .sort_values("slot_start")
    )
    np.testing.assert_allclose(components["trend"][4:-4], trend[4:-4], atol=1e-8)
    np.testing.assert_allclose(components["seasonal"], seasonality, atol=1e-8)


def test_approx_fleet_quantiles_are_within_rank_error(spark, medium_dir):
    sql = f"""
        SELECT coalesce(zone_kind, 'unknown') AS zone_kind, channel, value
        FROM {by_channel(CLEAN_READINGS)} LEFT JOIN sensors USING (sensor_id) WHERE value IS NOT NULL"""
    groups = (
        run_sql(sql, medium_dir).to_pandas().groupby(["zone_kind", "channel"])["value"]
    )
    rows = baselines.approx_fleet_quantiles(spark, medium_dir).collect()
    assert len(rows) == groups.ngroups
    for zone, channel, count, *estimates in rows:
        values = groups.get_group((zone, channel))
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.01, 0.05, 0.5, 0.95, 0.99)):
            assert_near_rank(estimate, values, quantile, 0.001)


def test_approx_drift_thresholds_are_within_rank_error(spark, odd_dir, tiny_groups):
    scores = run_sql(DRIFT_SCORES, odd_dir).to_pandas()
    scores = scores.rename(
        columns={f"slope_{name}": channel for name, channel in DRIFT_CHANNELS.items()}
    )
    slopes = scores.melt("sensor_id", list(DRIFT_CHANNELS.values())).dropna()
    groups = slopes.groupby(["sensor_id", "variable"])["value"]
    rows = trends.approx_drift_thresholds(spark, odd_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.sensor_id, row.channel))
        assert row.n_slopes == len(values) and row.mad >= 1e-9
        assert_near_rank(row.median_slope, values, 0.5, 0.01)
        assert_near_rank(row.mad, (values - row.median_slope).abs(), 0.5, 0.01)
        assert row.high_slope - row.median_slope == pytest.approx(3 * row.mad / 0.6745)
        assert row.median_slope - row.low_slope == pytest.approx(3 * row.mad / 0.6745)
