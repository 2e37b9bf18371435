"""Tests that median tables bound task size and run other aggregates separately from collect_list."""

from pyspark.sql.functions import avg, count, median

from rimewatch.partitioning.medians import median_table
from rimewatch.partitioning.tasks import TASK_ROWS_SETTING
from rimewatch.runtime import session_settings
from tests.comparing import assert_same_rows


def test_median_table_separates_avg_from_collect_list_and_scales_task_count(spark):
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    df = spark.range(100 * n_tasks).selectExpr(
        "nullif(id % 30, 0) AS unit",
        "if(id % 7 = 0 OR id % 30 = 1, NULL, sin(id)) AS x",
    )
    mean = avg("x").alias("mean")
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        actual = median_table(df, ["unit"], ["x"], also=[mean])
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not any(
        "collect_list" in node and "avg(" in node for node in plan.splitlines()
    )
    assert f", {n_tasks}), REPARTITION_BY_NUM" in plan
    builtin_aggs = count("x").alias("n_x"), median("x").alias("median_x"), mean
    assert_same_rows(actual, df.groupBy("unit").agg(*builtin_aggs))
