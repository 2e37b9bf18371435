"""The combined detector, and the job that runs it, evaluates it and publishes results and reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from rimewatch.functions.values import nullify_non_finite
from rimewatch.models.forest import DETECTOR, SCORE, Forest, ForestSettings
from rimewatch.models.scaling import Scaling
from rimewatch.operators import evaluation
from rimewatch.operators.labels import LABEL_COL, FAULT_TYPES_COL, attach_labels
from rimewatch.operators.quality import load_summary
from rimewatch.operators.verdicts import (
    PREDICTED,
    REASONS,
    BlockStep,
    Rules,
    add_window_features,
    flag_columns,
    rule_blocks,
    with_drift_flags,
    with_verdict,
)
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.medians import series_median_table
from rimewatch.plans import loading
from rimewatch.runtime import ScratchSpace, checkpoint, materialize, run_concurrently
from rimewatch.schema import (
    LABEL_SERIES,
    MEASUREMENTS,
    SENSOR_SERIES,
    UPLOAD_SERIES,
    SeriesSpec,
    require_columns,
)
from rimewatch.sources import csv_files
from rimewatch.sources.tables import prepare_output_path, publish

# Writes a DataFrame as a named table in a directory and reads it back.
Publisher = Callable[[DataFrame, str, str], DataFrame]

# Tables written only by labeled runs. An unlabeled run must remove any stale copies.
_LABEL_TABLES = (
    "labels",
    "labels_quarantine",
    "metrics",
    "confusion_matrix",
    "class_report",
    "recall_by_type",
    "false_positives",
    "chart_points",
)


@dataclass(frozen=True)
class Detector:
    """Rules for single-channel faults, and a forest for multivariate faults.

    ``with_scores`` includes the underlying slopes and scores alongside each verdict.
    """

    rules: Rules = field(default_factory=Rules)
    forest: ForestSettings = ForestSettings()
    with_scores: bool = False

    @property
    def detectors(self) -> list[str]:
        """All detector names, in the order they appear in a verdict's reasons."""
        rules = self.rules
        leading_detectors = rules.quality_detectors + rules.drift_detectors
        return [*leading_detectors, DETECTOR, *rules.spike_detectors]


def detect(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    detector: Detector = Detector(),
    store: Callable[[DataFrame], DataFrame] = materialize,
    extra_step: BlockStep | None = None,
) -> DataFrame:
    """Return the readings with each detector's flag, the forest score and a verdict with reasons.

    Series are counted and shuffled once, and reused for window features, slope medians and feature
    scaling. The forest's threshold depends on all scores, so the scored rows are materialized with
    ``store``. ``extra_step`` adds further columns within the same shuffle.
    """
    rules = detector.rules
    features = detector.forest.features
    slopes = detector.rules.drift.slopes
    forest_only_features = [name for name in features if name not in rules.columns]
    blocks = rule_blocks(
        nullify_non_finite(readings, forest_only_features), spec, rules
    )
    blocks = extra_step(blocks) if extra_step else blocks
    passthrough_columns = blocks.to_rows().columns
    blocks = add_window_features(blocks, rules).without_borrowed()
    blocks.rows.persist()
    try:
        scaling_aggregates = Scaling.summaries(features)
        medians = checkpoint(
            series_median_table(
                blocks, [*features, *slopes], slopes, scaling_aggregates
            )
        )
        scaling = Scaling.from_medians(medians, spec.keys, features)
        forest = Forest.grow(readings, spec, detector.forest, scaling)

        slope_stats = medians.select(
            *spec.keys, *(f"{p}_{s}" for p in ("median", "mad") for s in slopes)
        )
        rows = null_safe_join(
            blocks.rows,
            broadcast_if_small(slope_stats, scaling.n_groups),
            spec.keys,
            "left",
        )
        score_columns = rules.scores if detector.with_scores else ()
        output_columns = (
            *passthrough_columns,
            *score_columns,
            *flag_columns(rules.detectors),
        )
        raw_scores = store(
            forest.raw_scores(with_drift_flags(rows, rules).select(*output_columns))
        )
    finally:
        blocks.rows.unpersist()
    flagged = forest.calibrate(raw_scores, detector.forest.contamination).judge(
        raw_scores
    )
    return with_verdict(flagged, detector.detectors)


def result_table(
    scored: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the columns to publish: identifiers, measurements, verdict, and any labels or extras."""
    label_columns = [
        name for name in (LABEL_COL, FAULT_TYPES_COL) if name in scored.columns
    ]
    id_columns = (*spec.order, *spec.keys, "facility", spec.time)
    return scored.select(
        *id_columns, *MEASUREMENTS, PREDICTED, REASONS, *label_columns, *extra_columns
    )


def write_results(
    results: DataFrame, output: str, publisher: Publisher = csv_files.publish_csv
) -> DataFrame:
    """Publish the ``results`` table and read it back, keeping empty reasons as empty strings."""
    return publisher(results, output, "results").fillna("", REASONS)


def run_detection(
    readings: DataFrame,
    labels: DataFrame | None,
    output: str,
    spec: SeriesSpec = SENSOR_SERIES,
    label_spec: SeriesSpec = LABEL_SERIES,
    detector: Detector = Detector(),
    publisher: Publisher = publish,
) -> DataFrame:
    """Run detection, evaluate against the labels if given, and publish all tables under ``output``.

    Each table is overwritten, and ``manifest``, which lists them, exists only once all are written.
    An interrupted job can safely be rerun. Returns the results as stored.
    """
    spark = readings.sparkSession
    required_columns = (*spec.identity, "facility", *MEASUREMENTS)
    require_columns(readings, required_columns, "readings")
    label_step = None
    label_columns = (*label_spec.identity, LABEL_COL, FAULT_TYPES_COL)
    if labels is not None:
        require_columns(labels, label_columns, "labels")
        label_step = partial(
            attach_labels, labels=labels.select(*label_columns), spec=label_spec
        )

    with ScratchSpace() as scratch:
        scored = detect(
            readings.select(*required_columns),
            spec,
            detector,
            scratch.store,
            label_step,
        )
        for name in ("manifest", *(_LABEL_TABLES if labels is None else ())):
            prepare_output_path(spark, output, name)
        score_columns = [*detector.rules.scores, SCORE] if detector.with_scores else ()
        results = write_results(
            result_table(scored, spec, score_columns), output, publisher
        )
    reports = build_reports(results, spec)
    run_concurrently(
        spark,
        (partial(publisher, report, output, name) for name, report in reports.items()),
    )
    table_names = explode(lit(["results", *reports])).alias("table")
    publisher(spark.range(1, numPartitions=1).select(table_names), output, "manifest")
    return results


def build_reports(
    results: DataFrame, spec: SeriesSpec = SENSOR_SERIES
) -> dict[str, DataFrame]:
    """Return the reports for a results table, keyed by name. All but ``load_summary`` need labels."""
    reports = {"load_summary": load_summary(results, spec)}
    if LABEL_COL in results.columns:
        counts = checkpoint(evaluation.confusion_counts(results))
        reports |= {
            "metrics": evaluation.with_metrics(counts),
            "confusion_matrix": evaluation.confusion_table(counts),
            "class_report": evaluation.class_report(counts),
            "recall_by_type": evaluation.recall_by_type(results),
            "false_positives": evaluation.false_positives(results, spec),
            "chart_points": evaluation.overlay_points(results, spec),
        }
    return reports


def run_on_tables(
    spark: SparkSession,
    readings_path: str,
    labels_path: str | None,
    output: str,
    detector: Detector = Detector(),
) -> DataFrame:
    """Run the detection job on Parquet readings and labels, and write Parquet output."""
    labels = spark.read.parquet(labels_path) if labels_path else None
    return run_detection(
        spark.read.parquet(readings_path), labels, output, detector=detector
    )


def run_on_uploads(
    spark: SparkSession,
    readings_path: str,
    labels_path: str | None,
    output: str,
    detector: Detector = Detector(),
) -> DataFrame:
    """Run the detection job on raw upload tables and write CSV, quarantining invalid files and lines."""
    loaders = [lambda: loading.load_readings(spark.read.parquet(readings_path), output)]
    if labels_path:
        loaders.append(
            lambda: loading.load_labels(spark.read.parquet(labels_path), output)
        )
    return _run_on_loaded_readings(run_concurrently(spark, loaders), output, detector)


def run_on_csv(
    spark: SparkSession,
    readings_path: str,
    labels_path: str | None,
    output: str,
    detector: Detector = Detector(),
) -> DataFrame:
    """Run the same job as :func:`run_on_uploads` on CSV log files or directories.

    Logs without a sensor ID are treated as a single series.
    """
    loaders = [lambda: loading.load_reading_logs(spark, readings_path, output)]
    if labels_path:
        loaders.append(lambda: loading.load_label_logs(spark, labels_path, output))
    return _run_on_loaded_readings(run_concurrently(spark, loaders), output, detector)


def _run_on_loaded_readings(
    loaded: list[loading.LoadResult], output: str, detector: Detector
) -> DataFrame:
    readings = loaded[0].rows
    labels = loaded[1].rows if loaded[1:] else None
    spec = UPLOAD_SERIES
    return run_detection(
        readings, labels, output, spec, spec, detector, csv_files.publish_csv
    )
