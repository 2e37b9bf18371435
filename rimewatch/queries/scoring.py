"""Queries that evaluate the detectors against manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimewatch.operators import evaluation, labels, tuning
from rimewatch.operators.verdicts import Rules, detect_rules
from rimewatch.plans import model_review
from rimewatch.plans.detection import detect
from rimewatch.queries import inputs
from rimewatch.schema import FEATURES, SENSOR_SERIES


def _readings_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings = inputs.readings(spark, data_dir).select(
        *SENSOR_SERIES.identity, *FEATURES
    )
    return readings, inputs.labels(spark, data_dir)


def _scored_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = detect_rules(inputs.readings(spark, data_dir))
    return labels.add_anomaly_labels(predictions, inputs.labels(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the first label entered for its sensor and timestamp."""
    readings, reading_labels = _readings_and_labels(spark, data_dir)
    return labels.attach_labels(
        readings.select(*SENSOR_SERIES.identity), reading_labels
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled readings, orphan labels and conflicting labels per sensor."""
    return labels.label_coverage(*_readings_and_labels(spark, data_dir))


def evaluate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for the rules plus the isolation forest."""
    readings, reading_labels = _readings_and_labels(spark, data_dir)
    metrics = evaluation.binary_metrics(
        labels.add_anomaly_labels(detect(readings), reading_labels)
    )
    n_anomalous = col("tp") + col("fn")
    n_normal = col("tn") + col("fp")
    totals = (n_anomalous + n_normal).alias("n_readings"), n_anomalous.alias(
        "n_anomalous"
    )
    return metrics.select(*totals, "*")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the rule-based predictions."""
    counts = evaluation.confusion_counts(_scored_by_rules(spark, data_dir))
    return evaluation.confusion_table(counts)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, their averages, and accuracy for the rules."""
    counts = evaluation.confusion_counts(_scored_by_rules(spark, data_dir))
    return evaluation.class_report(counts)


def facility_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per facility for the rule-based predictions."""
    return evaluation.binary_metrics(_scored_by_rules(spark, data_dir), by=["facility"])


def recall_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall per fault type for the rule-based predictions."""
    return evaluation.recall_by_type(_scored_by_rules(spark, data_dir))


def false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal readings that the rules flag, with the reasons."""
    return evaluation.false_positives(_scored_by_rules(spark, data_dir))


def overlay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points for four key channels, with labels and rule-based predictions."""
    return evaluation.overlay_points(_scored_by_rules(spark, data_dir))


def fault_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rules detect each labelled fault episode, and the detection delay."""
    return tuning.detection_delays(*_readings_and_labels(spark, data_dir))


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule separately and count the detections unique to it."""
    return tuning.compare_detectors(
        _scored_by_rules(spark, data_dir), Rules().detectors
    )


def detector_catches_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per rule and fault type."""
    return evaluation.detections_by_type(
        _scored_by_rules(spark, data_dir), Rules().detectors
    )


def approach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules, drift statistics and the isolation forest, separately and combined."""
    return model_review.compare_approaches(*_readings_and_labels(spark, data_dir))


def approach_catches_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per fault type for quality rules, drift statistics and the isolation forest."""
    return model_review.catches_by_approach(*_readings_and_labels(spark, data_dir))


def contamination_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full detector at five contamination rates and flag the best F1."""
    return model_review.tune_contamination(*_readings_and_labels(spark, data_dir))


def drift_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift rules' precision and recall at thresholds from 2 to 6."""
    thresholds = [half_steps / 2 for half_steps in range(4, 13)]
    return tuning.sweep_drift_thresholds(
        *_readings_and_labels(spark, data_dir), thresholds
    )


def zscore_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centred z-score's precision and recall at four window sizes and three thresholds."""
    readings, reading_labels = _readings_and_labels(spark, data_dir)
    return tuning.sweep_zscore_windows(
        readings, reading_labels, (8, 16, 32, 96), (2.0, 2.5, 3.0)
    )
