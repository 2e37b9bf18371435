"""Evaluate detectors and their parameters against labels, scoring all candidates in one pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count_if, inline, lit, when

from rimewatch.functions import clock
from rimewatch.functions.values import any_of, exceeds, flag, record, total
from rimewatch.operators.drift import DriftRule, drift_scores
from rimewatch.operators.evaluation import confusion_aggregates, with_metrics
from rimewatch.operators.labels import (
    LABEL_COL,
    add_anomaly_labels,
    filter_labelled_anomalies,
)
from rimewatch.operators.long_windows import max_abs_zscores
from rimewatch.operators.verdicts import (
    Rules,
    add_rule_flags,
    fired,
    flag_columns,
    rule_blocks,
)
from rimewatch.partitioning.runs import RunAggregate, collapse_runs, number_rows
from rimewatch.schema import CHANNELS, LABEL_SERIES, SENSOR_SERIES, SeriesSpec


class Candidate(NamedTuple):
    """A prediction expression and the extra columns (literals or aggregates) to report with it."""

    predicted: Column
    columns: Mapping[str, object]


def compare_candidates(
    labelled: DataFrame, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return one row per candidate with its confusion counts, precision, recall and F1."""
    result_structs = (
        record(
            **{name: lit(value) for name, value in columns.items()},
            **confusion_aggregates(predicted),
        )
        for predicted, columns in candidates
    )
    return with_metrics(
        labelled.agg(array(*result_structs).alias("_lines")).select(inline("_lines"))
    )


def compare_detectors(labelled: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Evaluate each detector. ``sole_tp`` and ``sole_fp`` count rows no other detector flags."""
    has_single_flag = col("_alone")
    is_anomaly = col(LABEL_COL) == 1
    candidates = [
        Candidate(
            fired(detector),
            {
                "detector": detector,
                "sole_tp": count_if(fired(detector) & has_single_flag & is_anomaly),
                "sole_fp": count_if(fired(detector) & has_single_flag & ~is_anomaly),
            },
        )
        for detector in detectors
    ]
    labelled = labelled.withColumn(
        "_alone", total(map(col, flag_columns(detectors))) == 1
    )
    report = compare_candidates(labelled, candidates)
    return report.select(
        *report.drop("sole_tp", "sole_fp").columns, "sole_tp", "sole_fp"
    )


def _max_abs(columns: Sequence[str]) -> Column:
    return array_max(array(*map(F.abs, columns)))


def sweep_drift_thresholds(
    readings: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float],
    spec: SeriesSpec = SENSOR_SERIES,
    label_spec: SeriesSpec = LABEL_SERIES,
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Evaluate the combined drift detectors at each threshold."""
    scores = drift_scores(readings.select(*spec.identity, *rule.channels), spec, rule)
    max_scores = scores.select(*spec.instant, _max_abs(rule.scores).alias("_score"))
    candidates = [
        Candidate(exceeds(col("_score"), threshold), {"threshold": float(threshold)})
        for threshold in thresholds
    ]
    return compare_candidates(
        add_anomaly_labels(max_scores, labels, label_spec), candidates
    )


def sweep_zscore_windows(
    readings: DataFrame,
    labels: DataFrame,
    windows: Sequence[int],
    thresholds: Sequence[float],
    spec: SeriesSpec = SENSOR_SERIES,
    label_spec: SeriesSpec = LABEL_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Evaluate the combined centred z-score detectors at each window size and threshold."""
    scores = max_abs_zscores(readings, windows, spec, channels)
    candidates = [
        Candidate(
            exceeds(col(f"z_{window}"), threshold),
            {"window_rows": window, "threshold": float(threshold)},
        )
        for window in windows
        for threshold in thresholds
    ]
    return compare_candidates(
        add_anomaly_labels(scores, labels, label_spec), candidates
    )


def detection_delays(
    readings: DataFrame,
    labels: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    label_spec: SeriesSpec = LABEL_SERIES,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return the detection count and delay per fault (a run of consecutive labelled anomalies)."""
    blocks = rule_blocks(readings.select(*spec.identity, *rules.columns), spec, rules)
    blocks = add_rule_flags(number_rows(blocks), rules)
    # A semi-join would be pushed down below the prediction and shuffle all its score columns.
    predictions = spec.timed(blocks.rows).withColumn(
        "_caught", any_of(map(fired, rules.detectors))
    )
    label_rows = labels.select(*label_spec.identity, LABEL_COL)
    anomalies = filter_labelled_anomalies(predictions, label_rows, label_spec)
    is_detected = col("_caught")
    runs = collapse_runs(
        blocks.with_rows(anomalies),
        n_caught=RunAggregate(F.sum, flag(is_detected)),
        _caught_at=RunAggregate(F.min, when(is_detected, col(spec.time))),
    )
    delay = clock.whole_units_between(col("start_ts"), col("_caught_at"), clock.SECOND)
    return runs.withColumn("delay_seconds", delay).drop("_caught_at")
