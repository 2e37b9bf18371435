"""Supporting metrics for each rule flag, to help staff distinguish faults from false alarms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnull,
    lit,
    stddev_samp,
    when,
)

from rimewatch.functions.values import snap_to_zero, flag, record, total
from rimewatch.operators.robust import NORMAL_MAD, apply_mad_floor
from rimewatch.operators.verdicts import (
    REASONS,
    Rules,
    add_rule_flags,
    fired,
    filter_positives,
    rule_blocks,
    with_verdict,
)
from rimewatch.partitioning.running import with_series_aggregates
from rimewatch.schema import SENSOR_SERIES, SeriesSpec

_METRIC_FIELDS = ("value", "score", "slope", "low_slope", "high_slope")


def build_flag_evidence(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per reading, triggered ``detector`` and affected ``channel``.

    Evidence is computed in the same pass as the verdict. Depending on the detector, ``score`` is
    the number of rows sharing a timestamp, the number of missing channels, the standard deviation
    of a flatline window, or the signed z-score of a drift or spike. Drift rows also include the
    ``slope`` and its normal range.
    """
    blocks = rule_blocks(readings, spec, rules)
    flatline_window = blocks.window.rowsBetween(1 - rules.flatline.window, 0)
    stddevs = {
        f"_spread_{c}": stddev_samp(c).over(flatline_window)
        for c in rules.flatline_channels
    }
    blocks = add_rule_flags(blocks.with_columns(stddevs), rules)
    alarms = blocks.with_rows(
        filter_positives(with_verdict(blocks.rows, rules.detectors))
    )
    alarms = with_series_aggregates(alarms, {"_copies": count("*")}, by=[spec.time])

    n_missing = total(flag(isnull(channel)) for channel in rules.channels)
    findings = [
        _build_finding("duplicate_timestamp", spec.time, score=col("_copies")),
        *(
            when(isnull(c), _build_finding("missing_data", c, score=n_missing))
            for c in rules.channels
        ),
        *(
            _build_finding(
                f"{name}_flatline", c, value=col(c), score=col(f"_spread_{c}")
            )
            for c, name in rules.flatline_channels.items()
        ),
        *(_build_drift_finding(channel, rules) for channel in rules.drift.channels),
        *(
            _build_finding(detector, c, value=col(c), score=col(f"z_{c}"))
            for c, detector in zip(rules.channels, rules.spike_detectors)
        ),
    ]
    exploded_findings = inline(array_compact(array(*findings)))
    return alarms.rows.select(*spec.identity, REASONS, exploded_findings)


def _build_finding(detector: str, channel: str, **metrics: Column) -> Column:
    fields = {
        name: snap_to_zero(metrics.get(name, lit(None)).cast("double"))
        for name in _METRIC_FIELDS
    }
    finding = record(detector=lit(detector), channel=lit(channel), **fields)
    return when(fired(detector), finding)


def _build_drift_finding(channel: str, rules: Rules) -> Column:
    slope = rules.drift.slope(channel)
    margin = rules.drift.threshold * apply_mad_floor(col(f"mad_{slope}")) / NORMAL_MAD
    return _build_finding(
        f"{rules.drift.channels[channel]}_drift",
        channel,
        value=col(channel),
        score=col(rules.drift.score(channel)),
        slope=col(slope),
        low_slope=col(f"median_{slope}") - margin,
        high_slope=col(f"median_{slope}") + margin,
    )
