"""Tests that each row gets its series' median and MAD, computed from a single sorted array."""

from rimewatch.operators.drift import drift_scores
from rimewatch.partitioning import medians
from rimewatch.partitioning.blocks import single_block_per_series
from rimewatch.schema import SENSOR_SERIES, TEMPERATURE
from tests.building import make_readings
from tests.comparing import assert_same_rows


def test_drift_scores_avoid_percentile_aggregate(spark):
    scores = drift_scores(make_readings(spark, temperature_c=range(20)))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "percentile(" not in plan and plan.count("Window [") == 3


def test_medians_handle_single_row_series_and_nulls(spark):
    values_by_sensor = {
        "alone": [4.0],
        "empty": [None, None],
        "ends empty": [1.0, 7.0, 2.0, 2.5, None],
        "only last": [None, 3.0],
        None: [5.0, -1.0, 5.0, None, 9.0, 0.0],
    }
    sensor_ids, temperatures = zip(
        *(
            (sensor, value)
            for sensor, values in values_by_sensor.items()
            for value in values
        )
    )
    df = make_readings(spark, sensor_id=sensor_ids, temperature_c=temperatures)
    blocks = medians.mark_last_rows(single_block_per_series(df, SENSOR_SERIES))
    actual = medians.with_series_median_mad(blocks, [TEMPERATURE]).to_rows()
    assert_same_rows(
        actual, medians.windowed_median_mad(df, ["sensor_id"], [TEMPERATURE])
    )
