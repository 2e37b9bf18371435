"""Tests that the low- and high-frequency sensor code paths use the same trailing time window."""

import numpy as np
import pytest

from rimewatch.operators.trailing import trailing_zscores


def make_readings(spark, first_id: int, minutes: int):
    return spark.range(200).selectExpr(
        f"id + {first_id} AS reading_id",
        f"'every {minutes}' AS sensor_id",
        f"TIMESTAMP_NTZ '2025-03-30 00:00:00' + INTERVAL {minutes} MINUTES * (id div 2) AS ts",
        "sin(id) AS temperature_c",
    )


def test_low_frequency_readings_are_sorted_once_without_explode(spark):
    plan = (
        trailing_zscores(make_readings(spark, 0, 15))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Generate" not in plan and plan.count("Sort [") == 1


def test_window_includes_start_and_excludes_end_at_any_frequency(spark):
    scores = trailing_zscores(
        make_readings(spark, 0, 15).union(make_readings(spark, 200, 3))
    )
    rows = scores.orderBy("reading_id").collect()
    values = np.sin(np.arange(200))
    assert len(rows) == 400
    for row in rows:
        index = row.reading_id % 200
        window_size = 16 if row.reading_id < 200 else 80
        window = values[: index - index % 2][-window_size:]
        z = (
            (values[index] - window.mean()) / window.std(ddof=1)
            if len(window) > 2
            else None
        )
        assert (row.n_context, row.z) == (len(window), pytest.approx(z))
