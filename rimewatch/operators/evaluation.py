"""Evaluate anomaly predictions against labels.

The reports take *scored* rows: readings with a 0/1 ``is_anomaly`` and ``predicted_anomaly``.
Ratios with a zero denominator are reported as 0.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    rint,
    split,
    when,
)

from rimewatch.functions.values import finite, record, explode_by_name, safe_divide
from rimewatch.operators.labels import LABEL_COL, FAULT_TYPES_COL
from rimewatch.operators.verdicts import PREDICTED, REASONS, fired, filter_positives
from rimewatch.schema import CHART_CHANNELS, SENSOR_SERIES, SeriesSpec

# Maps each confusion matrix cell to its (actual, predicted) classes.
_CONFUSION_CELLS = {
    "tn": ("Normal", "Normal"),
    "fp": ("Normal", "Anomaly"),
    "fn": ("Anomaly", "Normal"),
    "tp": ("Anomaly", "Anomaly"),
}


def confusion_aggregates(predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for tn, fp, fn and tp. Null predictions count as negative."""
    actual = col(LABEL_COL) == 1
    tp = count_if(actual & predicted)
    fp = count_if(~actual & predicted)
    return {
        "tn": count_if(~actual) - fp,
        "fp": fp,
        "fn": count_if(actual) - tp,
        "tp": tp,
    }


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tn, fp, fn and tp overall, or per group if ``by`` is given."""
    cells = confusion_aggregates(col(PREDICTED) == 1)
    return scored.groupBy(*by).agg(
        *(count.alias(cell) for cell, count in cells.items())
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the anomaly class to confusion counts."""
    return counts.withColumns(_precision_recall_f1(col("tp"), col("fp"), col("fn")))


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts with precision, recall and F1."""
    return with_metrics(confusion_counts(scored, by))


def confusion_table(counts: DataFrame) -> DataFrame:
    """Unpivot confusion counts into four (actual, predicted) rows, including zero counts."""
    cells = (
        record(actual=lit(actual), predicted=lit(predicted), n_readings=col(cell))
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return counts.select(inline(array(*cells)))


def class_report(counts: DataFrame) -> DataFrame:
    """Compute per-class metrics, macro and weighted averages and accuracy from confusion counts."""
    tn, fp, fn, tp = map(col, _CONFUSION_CELLS)
    class_metrics = counts.select(
        record(**_precision_recall_f1(tn, fn, fp), support=tn + fp).alias("normal"),
        record(**_precision_recall_f1(tp, fp, fn), support=tp + fn).alias("anomaly"),
        (tn + tp).alias("correct"),
    )
    normal = col("normal")
    anomaly = col("anomaly")
    support = normal["support"] + anomaly["support"]
    null_metric = lit(None).cast("double")

    def average_metrics(normal_weight: Column, anomaly_weight: Column) -> Column:
        total_weight = normal_weight + anomaly_weight
        means = {
            name: safe_divide(
                normal_weight * normal[name] + anomaly_weight * anomaly[name],
                total_weight,
            )
            for name in ("precision", "recall", "f1")
        }
        return record(**means, support=support)

    accuracy = safe_divide(col("correct"), support)
    report_rows = {
        "Normal": normal,
        "Anomaly": anomaly,
        "accuracy": record(
            precision=null_metric, recall=null_metric, f1=accuracy, support=support
        ),
        "macro avg": average_metrics(lit(1), lit(1)),
        "weighted avg": average_metrics(normal["support"], anomaly["support"]),
    }
    report = class_metrics.select(
        explode_by_name("row_name", list(report_rows), line=report_rows.get)
    )
    return report.select("row_name", "line.*")


def explode_fault_types(
    df: DataFrame, column: str = FAULT_TYPES_COL, separator: str = "|"
) -> DataFrame:
    """Explode delimited fault types into ``single_type``, using ``unknown`` if null or empty."""
    types = when(col(column) != "", col(column)).otherwise("unknown")
    return df.withColumn("single_type", explode(split(types, re.escape(separator))))


def recall_by_type(scored: DataFrame) -> DataFrame:
    """Count detected and missed readings per fault type. A reading counts under all its types."""
    n_total = col("total_points")
    n_detected = col("caught")
    # A single division keeps .5 ties exact, and rint rounds them half to even.
    recall_pct = rint(n_detected * 1000 / n_total) / 10
    return (
        explode_fault_types(filter_positives(scored, LABEL_COL))
        .groupBy("single_type")
        .agg(F.count("*").alias("total_points"), F.sum(PREDICTED).alias("caught"))
        .withColumns({"missed": n_total - n_detected, "catch_rate_pct": recall_pct})
        .orderBy("single_type")
    )


def detections_by_type(scored: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Count detected readings per fault type and detector."""
    detection_counts = (
        count_if(fired(detector)).alias(detector) for detector in detectors
    )
    return (
        explode_fault_types(filter_positives(scored, LABEL_COL))
        .groupBy("single_type")
        .agg(F.count("*").alias("total_points"), *detection_counts)
        .unpivot(["single_type", "total_points"], list(detectors), "detector", "caught")
        .select("single_type", "detector", "total_points", "caught")
    )


def false_positives(scored: DataFrame, spec: SeriesSpec = SENSOR_SERIES) -> DataFrame:
    """Return flagged readings that are labelled normal, with the reasons they were flagged."""
    return (
        filter_positives(scored)
        .filter(col(LABEL_COL) == 0)
        .select(*spec.identity, REASONS)
    )


def overlay_points(
    scored: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHART_CHANNELS,
) -> DataFrame:
    """Return points for a chart faceted by channel, with ``labelled`` and ``detected`` flags."""
    return scored.select(
        *spec.identity,
        explode_by_name("channel", channels, value=finite),
        col(LABEL_COL).alias("labelled"),
        col(PREDICTED).alias("detected"),
    )
