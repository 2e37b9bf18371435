"""Tests for label joins and evaluation reports, using cases small enough to verify by hand."""

import pytest

from rimewatch.operators import evaluation
from rimewatch.operators.labels import attach_labels
from tests.building import READING_INTERVAL, make_readings, values
from tests.odd_fleet import START

LABELS_SCHEMA = (
    "label_id long, ts timestamp_ntz, sensor_id string, is_anomaly int, facility string"
)


def test_attach_labels_uses_first_label_without_duplicating_rows(spark):
    readings = make_readings(
        spark,
        ts=[START, START, None, START + READING_INTERVAL, START + 2 * READING_INTERVAL],
    )
    labels = [
        (2, START, "unit", 0, "second"),
        (1, START, "unit", 1, "first"),
        (3, None, "unit", 1, "untimed"),
        (4, START + READING_INTERVAL, "unit", None, None),
        (5, START + READING_INTERVAL, "unit", 1, "too late"),
        (6, START + 2 * READING_INTERVAL, "UNIT", 1, "orphan"),
    ]
    labelled = attach_labels(readings, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert values(labelled, "is_anomaly") == [1, 1, 1, 0, 0]
    assert values(labelled, "facility_truth") == [
        "first",
        "first",
        "untimed",
        None,
        None,
    ]


def test_no_positive_predictions_yield_zero_metrics_and_full_confusion_matrix(spark):
    scored = make_readings(spark, is_anomaly=[0, 0, 1], predicted_anomaly=[0, 0, 0])
    assert evaluation.binary_metrics(scored).first() == (2, 0, 1, 0, 0.0, 0.0, 0.0)
    assert sorted(
        evaluation.confusion_table(evaluation.confusion_counts(scored)).collect()
    ) == [
        ("Anomaly", "Anomaly", 0),
        ("Anomaly", "Normal", 1),
        ("Normal", "Anomaly", 0),
        ("Normal", "Normal", 2),
    ]


def test_classification_report_includes_macro_and_weighted_averages(spark):
    counts = spark.sql("SELECT 6L AS tn, 2L AS fp, 1L AS fn, 1L AS tp")
    report = {
        name: metrics for name, *metrics in evaluation.class_report(counts).collect()
    }
    assert report["Normal"] == pytest.approx([6 / 7, 0.75, 0.8, 8])
    assert report["Anomaly"] == pytest.approx([1 / 3, 0.5, 0.4, 2])
    assert report["accuracy"] == [None, None, 0.7, 10]
    assert report["macro avg"][1:] == pytest.approx([0.625, 0.6, 10])
    assert report["weighted avg"][1:] == pytest.approx([0.7, 0.72, 10])


def test_recall_counts_each_anomaly_type_and_rounds_half_to_even(spark):
    scored = make_readings(
        spark,
        anomaly_type=["leak|door"] + ["leak"] * 15 + [None, "", "harmless"],
        is_anomaly=[1] * 18 + [0],
        predicted_anomaly=[1] + [0] * 18,
    )
    assert evaluation.recall_by_type(scored).collect() == [
        ("door", 1, 1, 0, 100.0),
        ("leak", 16, 1, 15, 6.2),
        ("unknown", 2, 0, 2, 0.0),
    ]
