"""Tests that streaming spike z-scores match Spark's sliding-window results without using those frames."""

import pytest

from rimewatch.functions.values import nullify_non_finite
from rimewatch.operators.rolling import SPIKE_RULE, ZScoreRule, add_zscores
from rimewatch.partitioning.blocks import split_into_blocks
from rimewatch.runtime import session_settings
from rimewatch.schema import CHANNELS, SENSOR_SERIES
from rimewatch.streaming.sequences import FlatlineSpikeAlerts
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "rule", [SPIKE_RULE, ZScoreRule(5, "preceding", min_periods=2)]
)
def test_zscores_match_across_blocks_and_arrow_batches(
    spark, odd_readings, tiny_groups, tmp_path, rule
):
    job = FlatlineSpikeAlerts(spark, str(tmp_path), rule)
    df = nullify_non_finite(
        odd_readings.select(*SENSOR_SERIES.identity, *CHANNELS), CHANNELS
    )
    blocks = split_into_blocks(df, SENSOR_SERIES, job.reach)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        scored = job.examine(blocks)[0].to_rows().drop("_stuck")
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert f"RowFrame, {-rule.window}, -1" not in plan
        assert_same_rows(scored, add_zscores(blocks, CHANNELS, rule).to_rows())
