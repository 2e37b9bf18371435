"""Tests that skewed groups are split into blocks without changing results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    lead,
    lit,
    when,
)

from rimewatch.operators.verdicts import detect_rules
from rimewatch.partitioning import blocks, heavy, joins
from rimewatch.partitioning.blocks import IS_OWNED, split_into_blocks
from rimewatch.partitioning.heavy import GROUP_ROWS_SETTING, find_heavy_groups
from rimewatch.partitioning.quantiles import Quantile, exact_quantiles, table_quantiles
from rimewatch.partitioning.running import (
    MAXIMUM,
    MINIMUM,
    RunningAggregate,
    with_running_aggregates,
)
from rimewatch.queries.detection_sql import RULE_VERDICTS
from rimewatch.runtime import session_settings
from rimewatch.schema import SENSOR_SERIES
from tests.comparing import assert_same_rows, run_sql


def sensor_window():
    return Window.partitionBy("sensor_id").orderBy(asc_nulls_last("ts"), "reading_id")


def test_small_series_are_not_flagged_as_heavy(odd_readings):
    assert find_heavy_groups(odd_readings, ["sensor_id"]) is None


@pytest.mark.parametrize("before, after", [(0, 0), (11, 1), (0, 5), (400, 300)])
def test_splitting_preserves_window_frames(odd_readings, tiny_groups, before, after):
    def collect_neighbours(window):
        return {
            "near": collect_list("reading_id").over(window.rowsBetween(-before, after))
        }

    series_blocks = split_into_blocks(odd_readings, SENSOR_SERIES, before, after)
    actual = series_blocks.with_columns(
        collect_neighbours(series_blocks.window)
    ).to_rows()
    expected = odd_readings.withColumns(collect_neighbours(sensor_window()))
    columns = ["reading_id", col("near").cast("string")]
    assert_same_rows(actual.select(columns), expected.select(columns))


@pytest.mark.parametrize(
    "time", ["NULL", "'2025-03-29'", "timestamp_seconds(id % 977)"]
)
def test_sampled_boundaries_limit_block_size_with_null_or_tied_timestamps(
    spark, tiny_groups, time
):
    spark.conf.set(GROUP_ROWS_SETTING, "5000")
    df = spark.range(60_000).selectExpr(
        "id AS reading_id",
        "string(NULL) AS sensor_id",
        f"CAST({time} AS TIMESTAMP_NTZ) AS ts",
    )
    series_blocks = split_into_blocks(df, SENSOR_SERIES, before=11, after=3)
    sizes = (
        series_blocks.rows.groupBy(*series_blocks.partition)
        .agg(count("*"), count_if(IS_OWNED))
        .collect()
    )
    assert len(sizes) == 12
    assert max(size[-2] for size in sizes) < 1.3 * 5000
    assert sum(size[-1] for size in sizes) == 60_000

    def get_frame_endpoints(window):
        return {f"at_{n}": lead("reading_id", n).over(window) for n in (-11, 3)}

    expected = df.withColumns(get_frame_endpoints(sensor_window()))
    assert_same_rows(
        series_blocks.with_columns(get_frame_endpoints(series_blocks.window)).to_rows(),
        expected,
    )


def test_results_are_unchanged_when_size_limits_are_exceeded(
    odd_readings, odd_dir, tiny_groups, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(heavy, "_MAX_LOCAL_GROUPS", 1)
    monkeypatch.setattr(blocks, "MAX_BLOCKS_PER_SERIES", 3)
    expected = run_sql(RULE_VERDICTS, odd_dir)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(odd_readings.sparkSession, no_broadcast_conf):
        assert_same_rows(
            detect_rules(odd_readings).select(expected.column_names), expected
        )


def test_running_aggregates_span_block_boundaries(odd_readings, tiny_groups):
    sparse_id = when(col("reading_id") % 400 == 0, col("reading_id"))
    df = odd_readings.select(*SENSOR_SERIES.identity)
    actual = with_running_aggregates(
        split_into_blocks(df, SENSOR_SERIES),
        so_far=RunningAggregate(MAXIMUM, sparse_id),
        to_come=RunningAggregate(MINIMUM, sparse_id, onward=True),
    )
    forward_window = sensor_window().rowsBetween(0, Window.unboundedFollowing)
    expected = {
        "so_far": F.max(sparse_id).over(sensor_window()),
        "to_come": F.min(sparse_id).over(forward_window),
    }
    assert_same_rows(actual.to_rows(), df.withColumns(expected))


def test_quantiles_are_exact_for_edge_case_distributions(spark, tiny_groups):
    rng = np.random.default_rng(0)
    groups = {
        "normal": rng.normal(size=5000),
        "narrow": 1e6 + rng.normal(size=4001) * 1e-7,
        "nested": np.concatenate([1 + rng.random(900) * 1e-13, [1.001, 1.002]]),
        "wide": rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000),
        "two values": np.repeat([-1.5, 2.0], 500),
        "zeros": np.repeat([-0.0, 0.0, 5e-324], 300),
        "single": np.array([3.0]),
    }
    pdf = pd.concat(pd.DataFrame({"name": name, "x": x}) for name, x in groups.items())
    probabilities = (0, 0.05, 0.5, 0.77, 1)
    specs = {
        f"q{index}": Quantile(col("x"), q) for index, q in enumerate(probabilities)
    }
    actual = exact_quantiles(
        spark.createDataFrame(pdf), ["name"], specs, len(groups)
    ).collect()
    assert len(actual) == len(groups)
    for name, *quantiles in actual:
        np.testing.assert_allclose(
            quantiles, np.quantile(groups[name], probabilities), rtol=1e-15
        )


def test_quantile_of_all_null_column_is_none(spark):
    df = spark.range(3).select(lit(None).cast("double").alias("x"))
    assert table_quantiles(df, "x", [0.5]) == [None]
