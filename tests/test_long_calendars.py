"""Tests for time grids and decompositions of series with large gaps caused by sensor clock errors."""

import pytest
from pyspark.sql.functions import avg, count, spark_partition_id

from rimewatch.functions.clock import DAY
from rimewatch.functions.stl import StlSettings
from rimewatch.operators import grids, seasonal
from rimewatch.partitioning.heavy import DEFAULT_GROUP_ROWS, GROUP_ROWS_SETTING
from rimewatch.runtime import materialize, session_settings
from rimewatch.schema import PRESSURE, VIBRATION
from tests.building import READING_INTERVAL, make_readings
from tests.comparing import assert_same_rows
from tests.odd_fleet import START


def test_25_year_gap_keeps_all_slots_in_bounded_blocks(spark):
    gap = 25 * 365 * DAY
    n_slots = gap // READING_INTERVAL + 1
    readings = make_readings(
        spark, ts=[START - gap, START], refrigerant_pressure_psi=[0, n_slots - 1]
    )
    partition_sizes = (
        grids.resample(readings)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 25 * 365 * 24 + 1
        and partition_sizes.max() < partition_sizes.sum() / 3
    )

    grid = materialize(grids.interpolate(readings, channels=[PRESSURE]))
    count_and_mean = grid.agg(count(PRESSURE), avg(PRESSURE)).first()
    assert count_and_mean == pytest.approx((n_slots, n_slots // 2))
    blocks = seasonal._build_observation_blocks(
        grid, ["sensor_id"], [PRESSURE], StlSettings().reach
    )
    block_sizes = blocks.rows.groupBy(*blocks.partition).count().toPandas()["count"]
    assert block_sizes.max() < 1.25 * DEFAULT_GROUP_ROWS


def test_blockwise_stl_matches_full_series_stl(spark):
    values = [(n * 7919) % 13 + n / 500 for n in range(3000)]
    timestamps = [
        START + READING_INTERVAL * n - 5 * DAY * (n < 700) for n in range(3000)
    ]
    with_leading_nulls = [None] * 1490 + values[1490:]
    readings = make_readings(
        spark, ts=timestamps, **{PRESSURE: values, VIBRATION: with_leading_nulls}
    )
    expected = seasonal.stl_decomposition(grids.interpolate(readings)).toArrow()
    with session_settings(spark, {GROUP_ROWS_SETTING: "500"}):
        assert_same_rows(
            seasonal.stl_decomposition(grids.interpolate(readings)), expected
        )
