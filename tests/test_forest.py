"""Tests for feature scaling and isolation forests."""

import math

import numpy as np
import pandas as pd
import pytest
from rimewatch.models.scaling import Scaling
from rimewatch.queries.models_sql import SCALED_FEATURES
from rimewatch.runtime import session_settings
from rimewatch.schema import CHANNELS, CO2, POWER, TEMPERATURE
from tests.building import make_readings, values
from tests.comparing import to_pandas_by_reading_id, run_sql


@pytest.fixture(scope="module")
def features(odd_dir):
    return to_pandas_by_reading_id(run_sql(SCALED_FEATURES, odd_dir))


def test_scaling_imputes_median_and_uses_population_stddev(spark):
    readings = make_readings(
        spark, temperature_c=[1, 2, 3, 10, None], airflow_ms=[None] * 5
    )
    scaler = Scaling.fit(readings)
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert values(scaler.impute(readings), "filled_temperature_c") == list(imputed)
    scaled = to_pandas_by_reading_id(scaler.standardize(readings))
    np.testing.assert_allclose(
        scaled["scaled_temperature_c"], (imputed - 3.7) / imputed.std()
    )
    assert (scaled[["scaled_airflow_ms", "scaled_door_status"]] == 0).all(axis=None)


@pytest.fixture(scope="module")
def planted():
    """Return Gaussian noise with a power spike in row 10 and a multivariate outlier in row 20."""
    noise = pd.DataFrame(
        np.random.default_rng(4).normal(size=(600, 7)), columns=CHANNELS
    )
    noise.loc[10, POWER] = 30
    noise.loc[20, [TEMPERATURE, CO2]] = [12, -12]
    return noise
