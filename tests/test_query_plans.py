"""Tests for the physical plan properties that large runs depend on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, length, repeat, spark_partition_id

from rimewatch.operators.labels import attach_labels
from rimewatch.partitioning import blocks, medians
from rimewatch.partitioning.joins import is_broadcastable
from rimewatch.plans.detection import detect
from rimewatch.queries import baselines, operations, outliers, quality, trends
from rimewatch.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    session_settings,
    shared_folder,
    task_count,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (quality.missing_cells, 0),
        (operations.anomaly_intervals, 1),
        (quality.flatline_episodes, 1),
        (outliers.jump_outliers, 1),
        (outliers.two_hour_zscores, 1),
        (outliers.robust_value_outliers, 1),
        (baselines.clipped_baselines, 1),
        (baselines.baseline_stats, 1),
        (trends.sustained_drift_episodes, 1),
        (trends.classical_decomposition, 2),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(
    spark, small_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_scan_prunes_columns_and_pushes_down_filters(
    spark, odd_dir, tiny_groups, plan_of
):
    plan = plan_of(quality.reporting_gaps(spark, odd_dir))
    scan = re.search(r"FileScan parquet \[(.*?)\].*", plan)
    assert re.findall(r"(\w+)#", scan[1]) == ["reading_id", "ts", "sensor_id"]
    assert "PushedFilters: [IsNotNull(ts)]" in scan[0]


def test_label_join_shuffles_each_side_once_and_handles_skew(spark, plan_of):
    def make_df(id_column: str, sensor_expr: str) -> DataFrame:
        columns = (
            f"xxhash64(id) AS {id_column}",
            f"string({sensor_expr}) AS sensor_id",
        )
        return spark.range(90_000, numPartitions=6).selectExpr(
            *columns, "timestamp(NULL) AS ts"
        )

    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    labels = materialize(make_df("label_id", "id").selectExpr("*", "1 AS is_anomaly"))
    with session_settings(spark, cluster_like_conf):
        uniform_df = attach_labels(materialize(make_df("reading_id", "id")), labels)
        assert plan_of(uniform_df).count("Exchange") == 2
        skewed_df = attach_labels(
            make_df("reading_id", "if(id % 3 = 0, 0, id)"), labels
        )
        pdf = skewed_df.select(
            spark_partition_id().alias("task"), "is_anomaly"
        ).toPandas()
    assert pdf["is_anomaly"].sum() == len(pdf) == 90_000
    assert pdf["task"].value_counts().max() < 10_000


def test_detect_checks_skew_and_shuffles_series_once(
    odd_readings, plan_of, monkeypatch
):
    skew_checks, plans = [], []
    for module in (blocks, medians):
        monkeypatch.setattr(
            module, "find_heavy_groups", lambda _, keys: skew_checks.append(keys)
        )

    def spy_materialize(df: DataFrame) -> DataFrame:
        df.collect()
        plans.append(
            plan_of(df).split("== Initial Plan")[0].split("InMemoryTableScan", 1)
        )
        return materialize(df)

    monkeypatch.setattr("rimewatch.plans.detection.checkpoint", spy_materialize)
    detect(odd_readings, store=spy_materialize)
    (stats_plan, cached_plan), (scoring_plan, _) = plans
    assert skew_checks == [("sensor_id",)] and cached_plan.count("Exchange") == 1
    assert "Exchange hashpartitioning" not in stats_plan + scoring_plan


def test_task_count_scales_with_row_count(spark):
    assert (
        task_count(spark)
        == task_count(spark, 1000)
        < task_count(spark, 10**10)
        == 10_000
    )


def test_long_strings_count_towards_broadcast_limit(spark):
    df = spark.range(1000).select(
        repeat(col("id").cast("string"), 30_000).alias("name")
    )
    assert is_broadcastable(df.select(length("name"))) and not is_broadcastable(
        df.select(array("name"))
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)
