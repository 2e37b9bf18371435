"""Tests that anomaly label joins use sort-merge only when the hash table might not fit in memory."""

import pytest

from rimewatch.operators import labels, tuning
from rimewatch.partitioning import joins
from rimewatch.runtime import session_settings
from tests.building import make_readings


@pytest.mark.parametrize(
    "hashed_rows, join", [(100, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_large_label_set_uses_hash_join_only_if_it_fits_in_task_memory(
    spark, monkeypatch, hashed_rows, join
):
    monkeypatch.setattr(labels, "_FEW_LABELS", 10)
    monkeypatch.setattr(joins, "_MAX_HASHED_ROWS", hashed_rows)
    join_key_exprs = (
        "string(id % 20) AS sensor_id",
        "CAST(NULL AS timestamp_ntz) AS ts",
    )
    readings = spark.range(40).selectExpr("id AS reading_id", *join_key_exprs)
    reading_labels = spark.range(40).selectExpr(
        "id AS label_id", *join_key_exprs, "int(id % 7 = 0) is_anomaly"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labelled = labels.add_anomaly_labels(readings, reading_labels)
        assert join in labelled._jdf.queryExecution().executedPlan().toString()
        anomaly_ids = [row.reading_id for row in labelled.collect() if row.is_anomaly]
    assert sorted(anomaly_ids) == [0, 7, 14, 20, 27, 34]


def test_detection_delays_avoid_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(labels, "_FEW_LABELS", 1)
    readings = make_readings(spark, temperature_c=[1.0, 2.0, None, 4.0, 5.0])
    reading_labels = readings.selectExpr(
        "reading_id AS label_id",
        "sensor_id",
        "ts",
        "int(reading_id IN (1, 2, 3)) AS is_anomaly",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delays = tuning.detection_delays(readings, reading_labels)
        assert (
            "SortMergeJoin"
            not in delays._jdf.queryExecution().executedPlan().toString()
        )
        assert delays.select("n_readings", "n_caught", "delay_seconds").collect() == [
            (3, 1, 900)
        ]
