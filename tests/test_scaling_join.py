"""Tests that scaling statistics too large to broadcast are joined without sorting the readings."""

from rimewatch.models.scaling import Scaling
from rimewatch.partitioning import joins
from rimewatch.runtime import session_settings
from tests.building import make_readings
from tests.comparing import assert_same_rows


def test_large_statistics_table_uses_shuffled_hash_join(spark, monkeypatch):
    readings = make_readings(
        spark, sensor_id=["a", "b", None, "new"] * 5, temperature_c=range(20)
    )
    scaling = Scaling.fit(readings.filter("sensor_id IS DISTINCT FROM 'new'"))
    expected = scaling.standardize(readings).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scaled = scaling.standardize(readings)
        assert (
            "ShuffledHashJoin" in scaled._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(scaled, expected)
