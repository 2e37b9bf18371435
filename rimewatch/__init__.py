"""Find, explain and score anomalies in cold-store sensor telemetry with Spark."""

import sys

from pyspark import cloudpickle

from rimewatch.schema import CHANNELS, FEATURES, SENSOR_SERIES, SeriesSpec

__all__ = ["CHANNELS", "FEATURES", "SENSOR_SERIES", "SeriesSpec"]

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
