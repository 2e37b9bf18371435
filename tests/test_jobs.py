"""End-to-end tests for batch jobs: published tables, failure recovery and idempotency."""

import re
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, regexp_replace

from rimewatch import runtime
from rimewatch.models.triage import PROBABILITY_COL, Triage, build_alarm_features
from rimewatch.operators.rolling import ZScoreRule
from rimewatch.operators.verdicts import Rules, detect_rules, rule_blocks
from rimewatch.plans import refresh
from rimewatch.plans.backfill import ReadingHistory
from rimewatch.plans.detection import run_detection, run_on_tables, run_on_uploads
from rimewatch.plans.holdout import triage_recent_alarms
from rimewatch.plans.refresh import VerdictStore
from rimewatch.queries import inputs
from rimewatch.queries.detection_sql import VERDICTS_BY_LOAD
from rimewatch.queries.ingest_sql import (
    BACKFILLED_HISTORY,
    LOADED_LABELS,
    LOADED_READINGS,
)
from rimewatch.queries.scoring_sql import LABELLED_VERDICTS
from rimewatch.runtime import session_settings
from rimewatch.schema import MissingColumnsError
from rimewatch.sources.tables import publish, read_table, table_path
from tests.building import make_readings
from tests.comparing import assert_same_rows, to_pandas_by_reading_id, run_sql


def assert_rules_plus_forest(results, labelled_verdicts) -> None:
    """Assert that results match the rule verdicts, plus isolation forest flags on 5% of rows."""
    rule_reasons = regexp_replace("flagged_by", "(, )?isolation_forest", "")
    rules_only = results.withColumn("flagged_by", rule_reasons).drop(
        "predicted_anomaly"
    )
    assert_same_rows(rules_only, labelled_verdicts.select(rules_only.columns))
    pdf = results.toPandas()
    assert (
        abs(pdf["flagged_by"].str.endswith("isolation_forest").sum() - len(pdf) / 20)
        <= 1
    )
    assert (pdf["predicted_anomaly"] == (pdf["flagged_by"] != "")).all()


def cells(actual: pd.Series, predicted: pd.Series) -> list[int]:
    """Return the confusion matrix counts as [tn, fp, fn, tp]."""
    return [((actual == a) & (predicted == p)).sum() for a in (0, 1) for p in (0, 1)]


def test_rerun_completes_interrupted_run(
    spark, odd_dir, odd_readings, tmp_path, monkeypatch
):
    def fail_on_chart_points(df, folder, name):
        if name == "chart_points":
            raise InterruptedError
        return publish(df, folder, name)

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}").toPandas()

    faulty_df = odd_readings.where("sensor_id = 'faulty'")
    labels = inputs.labels(spark, odd_dir)
    publish(spark.range(1), str(tmp_path), "manifest")
    with pytest.raises(InterruptedError):
        run_detection(faulty_df, labels, str(tmp_path), publisher=fail_on_chart_points)
    assert not (tmp_path / "manifest").exists()

    paths = (table_path(odd_dir, name) for name in ("readings", "reading_labels"))
    results = run_on_tables(spark, *paths, str(tmp_path))
    assert {*read_output("manifest")["table"], "manifest"} == {
        p.name for p in tmp_path.glob("[a-z]*")
    }
    assert_rules_plus_forest(results, run_sql(f"FROM {LABELLED_VERDICTS}", odd_dir))

    pdf = read_output("results")
    tn, fp, fn, tp = cells(pdf["is_anomaly"], pdf["predicted_anomaly"])
    assert list(read_output("confusion_matrix")["n_readings"]) == [tn, fp, fn, tp]
    assert list(read_output("class_report")["support"][:2]) == [tn + fp, fn + tp]
    assert read_output("metrics")["recall"][0] == tp / (tp + fn)
    assert read_output("recall_by_type")["caught"].sum() >= tp
    assert read_output("load_summary")["n_readings"].sum() == len(pdf)
    assert len(read_output("false_positives")) == fp and len(
        read_output("chart_points")
    ) == 4 * len(pdf)

    # Other applications may use the shared folder too, so isolate this run in a subfolder.
    work_dir = runtime.new_work_folder(spark, "rerun")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: work_dir)
    run_detection(faulty_df, None, str(tmp_path))
    assert {p.name for p in tmp_path.glob("[a-z]*")} == {
        "results",
        "load_summary",
        "manifest",
    }
    scratch_dir = Path(work_dir.removeprefix("file:"))
    assert scratch_dir.is_dir() and not list(scratch_dir.rglob("scratch-*"))


def test_missing_column_fails_before_any_write(odd_readings, tmp_path):
    with pytest.raises(MissingColumnsError, match="readings: .* door_status"):
        run_detection(odd_readings.drop("door_status"), None, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_run_on_uploads_scores_valid_rows(spark, small_dir, tmp_path):
    paths = (table_path(small_dir, name) for name in ("reading_files", "label_files"))
    results = run_on_uploads(spark, *paths, str(tmp_path))
    row_number_sql = "row_number() OVER (ORDER BY file_id, line_no)"
    sql = f"""
        WITH readings AS (SELECT *, {row_number_sql} AS reading_id FROM ({LOADED_READINGS})),
            reading_labels AS (SELECT *, {row_number_sql} AS label_id FROM ({LOADED_LABELS}))
        FROM {LABELLED_VERDICTS}"""
    assert_rules_plus_forest(results, run_sql(sql, small_dir))
    matrix = pd.concat(map(pd.read_csv, (tmp_path / "confusion_matrix").glob("*.csv")))
    assert matrix["n_readings"].sum() == results.count()
    assert {"readings_quarantine", "labels_quarantine"} < {
        path.name for path in tmp_path.iterdir()
    }


def test_backfill_is_independent_of_batching_order_and_replays(
    spark, odd_dir, odd_readings, tmp_path
):
    files = read_table(spark, odd_dir, "reading_files")
    history = ReadingHistory(spark, str(tmp_path))
    conflicting_file = files.where("file_id = 0").withColumns(
        {
            "file_id": lit(99).cast("long"),
            "content": regexp_replace("content", "Quay", "Pier"),
        }
    )
    history.store(odd_readings)
    for uploads in (
        conflicting_file,
        files.where("file_id > 5"),
        files,
        files,
        conflicting_file,
    ):
        history.merge(uploads)
    assert_same_rows(history.read(), run_sql(BACKFILLED_HISTORY, odd_dir))
    rejects = history.quarantine.read().toPandas().set_index(["file_id", "line_no"])
    assert rejects.index.is_unique and rejects.loc[(0, 4), "reason"] == "bad_ts"


def to_upload_csv(log_text: str) -> str:
    header, *lines = log_text.removeprefix("\ufeff").split("\n")
    header = re.sub(r"\bts\b", "other", header.lower()).replace("timestamp", "ts")
    for name, value in {"sensor_id": "unnamed", "facility": ""}.items():
        if name not in header:
            header = f"{name},{header}"
            lines = [f"{value},{line}" if line.strip("\r") else line for line in lines]
    return "\n".join([header, *lines])


def test_refresh_resumes_handles_late_data_and_writes_only_changes(
    spark, odd_dir, odd_readings, tmp_path
):
    def assert_verdicts_match_sql(condition: str) -> None:
        readings_cte = f"WITH readings AS (FROM main.readings WHERE {condition})"
        assert_same_rows(
            store.read(), run_sql(readings_cte + VERDICTS_BY_LOAD, odd_dir)
        )

    store = VerdictStore(spark, str(tmp_path))
    assert store.read().isEmpty()
    initial_filter = "received_at < '2025-03-30 12:00:00' AND reading_id % 50 <> 7"
    store.catch_up(odd_readings.where(initial_filter))
    assert_verdicts_match_sql(initial_filter)

    (tmp_path / "verdicts" / "batch=2" / "_SUCCESS").unlink()
    assert store.done_loads() == [0, 1]
    store.catch_up(odd_readings, through=date(2025, 3, 30))
    assert_verdicts_match_sql("received_at < '2025-03-31'")
    store.catch_up(odd_readings)
    completed_loads = store.done_loads()
    store.catch_up(odd_readings.unionByName(odd_readings))
    assert store.done_loads() == completed_loads
    assert_verdicts_match_sql("true")

    written = spark.read.parquet(f"{tmp_path}/verdicts").toPandas().sort_values("batch")
    previous_flags = written.groupby("reading_id")["flagged_by"].shift()
    assert (
        previous_flags.notna().any() and (previous_flags != written["flagged_by"]).all()
    )


def test_incremental_load_sorts_only_new_and_neighbouring_rows(
    spark, tmp_path, monkeypatch
):
    def spy_rule_blocks(df, spec, rules):
        row_counts.append(df.count())
        return rule_blocks(df, spec, rules)

    row_counts = []
    rules = Rules(zscore=ZScoreRule(window=15, threshold=2))
    monkeypatch.setattr(refresh, "rule_blocks", spy_rule_blocks)
    readings = make_readings(
        spark, refrigerant_pressure_psi=[(n * n % 17) ** 3 for n in range(3 * 96)]
    )
    verdicts = (
        VerdictStore(spark, str(tmp_path), rules).catch_up(readings).drop("load_date")
    )
    assert row_counts == [96, 96 + 2 * 12, 96 + 2 * 12]
    assert_same_rows(
        verdicts, detect_rules(readings, rules=rules).select(verdicts.columns)
    )


def test_incremental_load_shuffles_stored_slopes_once(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    pressures = [(n * 7919) % 13 + (n > 150) * n for n in range(190)]
    readings = make_readings(
        spark, refrigerant_pressure_psi=pressures, sensor_id=["unit", None] * 95
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts = (
            VerdictStore(spark, str(tmp_path)).catch_up(readings).drop("load_date")
        )
    slope_plans = [
        plan for plan in plans if re.search(r"FileScan parquet \[[^]]*,slope_", plan)
    ]
    assert len(slope_plans) == 2
    for plan in slope_plans:
        after_join, before_join = plan.split("ShuffledHashJoin")
        assert "Exchange" not in after_join
        assert before_join.count("Exchange hashpartitioning(sensor#") == 2
    assert_same_rows(verdicts, detect_rules(readings).select(verdicts.columns))


def test_triage_ranks_holdout_alarms_without_label_leakage(spark, medium_dir, tmp_path):
    readings = inputs.readings(spark, medium_dir)
    labels = inputs.labels(spark, medium_dir)
    scored = triage_recent_alarms(readings, labels, str(tmp_path))
    sql = f"""
        SELECT reading_id, l.is_anomaly FROM {LABELLED_VERDICTS} v
        LEFT JOIN reading_labels l USING (label_id)
        WHERE predicted_anomaly = 1 AND v.ts >= '2025-04-01'"""
    true_labels = to_pandas_by_reading_id(run_sql(sql, medium_dir))["is_anomaly"]
    probability = to_pandas_by_reading_id(scored)[PROBABILITY_COL]
    assert (
        probability.index.equals(true_labels.index) and probability.between(0, 1).all()
    )
    faults, false_alarms = (
        probability[true_labels == label].to_numpy() for label in (1, 0)
    )
    auc = (faults[:, None] > false_alarms).mean()
    assert auc > 0.85

    metrics = spark.read.parquet(f"{tmp_path}/triage_quality").first()
    assert metrics[:3] == pytest.approx(
        (len(faults), len(false_alarms), auc), abs=0.001
    )
    is_holdout = col("ts").cast("date") >= "2025-04-01"
    holdout_alarms = build_alarm_features(readings).where(is_holdout)
    train_labels = labels.where(~is_holdout)
    assert_same_rows(Triage.load(str(tmp_path)).rate(holdout_alarms), scored)
    assert_same_rows(
        triage_recent_alarms(readings, train_labels, f"{tmp_path}/again"), scored
    )
