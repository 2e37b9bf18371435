"""Tests that task count scales with table size, keeping task size bounded and results unchanged."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from rimewatch.functions import stl
from rimewatch.functions.arrays import to_list_array
from rimewatch.operators import baselines, drift, grids, seasonal
from rimewatch.partitioning.tasks import TASK_ROWS_SETTING
from rimewatch.runtime import materialize, session_settings
from rimewatch.schema import CHANNELS, POWER, WEAR_CHANNELS
from tests.comparing import assert_same_rows

SLOTS = 201
SENSORS_PER_TASK = 8


@pytest.fixture(scope="module")
def fleet(spark) -> DataFrame:
    """Return readings in every other time slot, from enough sensors for two tasks per core."""
    n_sensors = 2 * SENSORS_PER_TASK * spark.sparkContext.defaultParallelism
    df = spark.range(n_sensors * (SLOTS // 2 + 1)).selectExpr(
        "id AS reading_id",
        f"string(id % {n_sensors}) AS sensor_id",
        f"TIMESTAMP_NTZ '2025-03-29 00:00:00' + INTERVAL 30 MINUTES * (id div {n_sensors}) AS ts",
        *(f"xxhash64(id, '{name}') / 1e18 AS {name}" for name in CHANNELS),
    )
    return materialize(df)


def assert_same_in_small_tasks(spark, job) -> None:
    with session_settings(spark, {TASK_ROWS_SETTING: str(SENSORS_PER_TASK * SLOTS)}):
        actual = job().withColumn("task", spark_partition_id()).toArrow()
    assert (
        actual.to_pandas().groupby("task")["sensor_id"].nunique().max()
        <= 3 * SENSORS_PER_TASK
    )
    assert_same_rows(actual.drop_columns("task"), job())


def test_classical_decomposition_limits_series_per_task(spark, fleet):
    def job() -> DataFrame:
        return seasonal.classical_decomposition(
            grids.interpolate(fleet, channels=WEAR_CHANNELS)
        )

    assert_same_in_small_tasks(spark, job)


def test_stl_limits_series_per_task(spark, fleet):
    def job() -> DataFrame:
        return seasonal.stl_decomposition(
            grids.interpolate(fleet, channels=WEAR_CHANNELS)
        )

    assert_same_in_small_tasks(spark, job)


def test_stl_peak_memory_is_bounded():
    values = np.random.default_rng(0).normal(size=(2000, 480))
    list_array = to_list_array(values.ravel(), np.full(2000, 480))
    tracemalloc.start()
    components = stl._decompose_lists(list_array, stl.StlSettings())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * values.nbytes
    trend, _ = stl._decompose(values[-100:], stl.StlSettings())
    np.testing.assert_allclose(
        components.field("trend")[-100:].to_pylist(), trend, atol=1e-12
    )


def get_plan_before_first_shuffle(df: DataFrame) -> str:
    """Return the physical plan upstream of the first shuffle. Assumes the plan has no branches."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_daily_drift_shuffles_once_without_map_side_aggregation(fleet):
    rates = drift.daily_drift_rates(fleet)
    assert rates._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert "Aggregate" not in get_plan_before_first_shuffle(rates)


def test_cycle_period_limits_series_per_task(spark, fleet):
    def job() -> DataFrame:
        return seasonal.estimate_cycle_period(
            grids.interpolate(fleet, channels=[POWER])
        )

    assert_same_in_small_tasks(spark, job)


def test_interpolate_averages_slots_after_shuffle(spark, fleet):
    assert "Aggregate" not in get_plan_before_first_shuffle(grids.interpolate(fleet))
    assert_same_in_small_tasks(spark, lambda: grids.interpolate(fleet))


def test_baselines_are_aggregated_after_shuffle_in_small_tasks(spark, fleet):
    expected = baselines.baseline_stats(fleet)
    assert "Aggregate" not in get_plan_before_first_shuffle(expected)
    with session_settings(spark, {TASK_ROWS_SETTING: "800"}):
        actual = (
            baselines.baseline_stats(fleet)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert (
        actual.to_pandas().groupby(["task", "channel", "grain"])["n_values"].sum().max()
        < 2000
    )
    assert_same_rows(actual.drop_columns("task"), expected)
