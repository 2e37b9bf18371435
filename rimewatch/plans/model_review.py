"""Evaluate the isolation forest and the rules against the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit

from rimewatch.functions.values import any_of, flag
from rimewatch.models.forest import DETECTOR, RAW_SCORE, Forest
from rimewatch.operators.evaluation import detections_by_type
from rimewatch.operators.labels import LABEL_COL, add_anomaly_labels
from rimewatch.operators.tuning import Candidate, compare_candidates
from rimewatch.operators.verdicts import (
    PREDICTED,
    any_flag,
    detect_rules,
    fired,
    flag_columns,
)
from rimewatch.partitioning.quantiles import table_quantiles
from rimewatch.plans.detection import Detector, detect
from rimewatch.runtime import checkpoint, materialize
from rimewatch.schema import SENSOR_SERIES


def _detectors_by_approach(detector: Detector) -> dict[str, list[str]]:
    rules = detector.rules
    return {
        "rule_based": rules.quality_detectors,
        "statistical": rules.drift_detectors + rules.spike_detectors,
        "learned": [DETECTOR],
        "ensemble": detector.detectors,
    }


def compare_approaches(
    readings: DataFrame, labels: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Evaluate rule-based, statistical and learned detection separately and as an ensemble."""
    anomaly_count = count_if(col(LABEL_COL) == 1)
    candidates = [
        Candidate(
            any_of(map(fired, detectors)),
            {"approach": name, "n_anomalous": anomaly_count},
        )
        for name, detectors in _detectors_by_approach(detector).items()
    ]
    return compare_candidates(
        add_anomaly_labels(detect(readings, detector=detector), labels), candidates
    )


def catches_by_approach(
    readings: DataFrame, labels: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Count the readings detected by each approach, per anomaly type."""
    approaches = _detectors_by_approach(detector)
    flags = dict(zip(flag_columns(approaches), map(any_flag, approaches.values())))
    scored = add_anomaly_labels(
        detect(readings, detector=detector).withColumns(flags), labels
    )
    return detections_by_type(scored, list(approaches)).withColumnRenamed(
        "detector", "approach"
    )


def tune_contamination(
    readings: DataFrame,
    labels: DataFrame,
    percentages: Sequence[int] = (1, 2, 5, 10, 20),
    detector: Detector = Detector(),
) -> DataFrame:
    """Evaluate the full detector at several contamination rates and mark the best F1.

    The rate only affects the score cutoff, so training and scoring run once for all rates.
    """
    forest = Forest.grow(readings, settings=detector.forest)
    scores = forest.raw_scores(detect_rules(readings, rules=detector.rules))
    scores = materialize(scores.select(*SENSOR_SERIES.instant, PREDICTED, RAW_SCORE))
    cutoffs = table_quantiles(
        scores, RAW_SCORE, [percentage / 100 for percentage in percentages]
    )

    def build_candidate(percentage: int, cutoff: float | None) -> Candidate:
        is_outlier = col(RAW_SCORE) < lit(cutoff)
        columns = {
            "contamination_pct": percentage,
            "n_anomalous": count_if(col(LABEL_COL) == 1),
            "n_forest": count_if(is_outlier),
        }
        return Candidate(is_outlier | (col(PREDICTED) == 1), columns)

    candidates = list(map(build_candidate, percentages, cutoffs))
    report = checkpoint(
        compare_candidates(add_anomaly_labels(scores, labels), candidates)
    )
    best_pct = report.orderBy(desc("f1"), "contamination_pct").first()[
        "contamination_pct"
    ]
    return report.withColumn("is_best", flag(col("contamination_pct") == best_pct))
