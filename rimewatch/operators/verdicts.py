"""Run the rule-based detectors and combine any set of flags into a prediction with reasons."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from rimewatch.functions.values import any_of, flag, nullify_non_finite
from rimewatch.operators.drift import DriftRule, add_slopes, score_slopes
from rimewatch.operators.quality import is_duplicate_timestamp
from rimewatch.operators.rolling import (
    FlatlineRule,
    ZScoreRule,
    add_zscores,
    is_flatline,
    is_spike,
)
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.medians import mark_last_rows, with_series_median_mad
from rimewatch.schema import CHANNELS, SENSOR_SERIES, TEMPERATURE, SeriesSpec

PREDICTED = "predicted_anomaly"
REASONS = "flagged_by"

# A transform that adds columns using the existing block partitioning, avoiding an extra shuffle.
BlockStep = Callable[[Blocks], Blocks]


@dataclass(frozen=True)
class Rules:
    """Configuration for all rule-based detectors.

    ``flatline_channels`` maps each column checked for flatlines to its short name.
    """

    channels: Sequence[str] = CHANNELS
    flatline_channels: Mapping[str, str] = field(
        default_factory=lambda: {TEMPERATURE: "temperature"}
    )
    flatline: FlatlineRule = FlatlineRule()
    drift: DriftRule = field(default_factory=DriftRule)
    zscore: ZScoreRule = ZScoreRule()

    @property
    def columns(self) -> list[str]:
        """The measurement columns required by the rules."""
        return list(
            dict.fromkeys(
                [*self.channels, *self.flatline_channels, *self.drift.channels]
            )
        )

    @property
    def quality_detectors(self) -> list[str]:
        """The names of the data quality detectors."""
        flatline_detectors = (
            f"{name}_flatline" for name in self.flatline_channels.values()
        )
        return ["duplicate_timestamp", "missing_data", *flatline_detectors]

    @property
    def drift_detectors(self) -> list[str]:
        """The names of the drift detectors."""
        return [f"{name}_drift" for name in self.drift.channels.values()]

    @property
    def spike_detectors(self) -> list[str]:
        """The names of the z-score detectors; empty if the rule can never fire (the default)."""
        return [f"{c}_zscore" for c in self.channels] if self.zscore.can_fire else []

    @property
    def detectors(self) -> list[str]:
        """All detector names, in the order they appear in ``flagged_by``."""
        return self.quality_detectors + self.drift_detectors + self.spike_detectors

    @property
    def scores(self) -> list[str]:
        """The slope and z-score columns used to compute the drift and spike flags."""
        zscore_cols = (
            f"z_{channel}" for channel in self.channels if self.spike_detectors
        )
        return [*self.drift.slopes, *self.drift.scores, *zscore_cols]

    @property
    def reach(self) -> tuple[int, int]:
        """The number of preceding and following rows the rules need."""
        before, after = self.zscore.reach if self.spike_detectors else (1, 1)
        return max(before, self.drift.window - 1, self.flatline.window - 1), max(
            after, 1
        )


def flag_columns(detectors: Sequence[str]) -> list[str]:
    """Return the names of the detectors' 0/1 flag columns."""
    return [f"flag_{detector}" for detector in detectors]


def fired(detector: str) -> Column:
    """Return whether a detector's flag is set."""
    return col(f"flag_{detector}") == 1


def any_flag(detectors: Sequence[str]) -> Column:
    """Return 1 if any of the detectors fired, else 0."""
    return flag(any_of(map(fired, detectors)))


def explain_flags(detectors: Sequence[str]) -> Column:
    """Concatenate the names of the detectors that fired, in the given order; empty if none did."""
    return concat_ws(", ", *(when(fired(detector), detector) for detector in detectors))


def with_verdict(flagged: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Add ``predicted_anomaly`` and ``flagged_by``."""
    return flagged.withColumns(
        {PREDICTED: any_flag(detectors), REASONS: explain_flags(detectors)}
    )


def filter_positives(rows: DataFrame, column: str = PREDICTED) -> DataFrame:
    """Return the rows where the given prediction, flag or label column is 1."""
    return rows.filter(col(column) == 1)


def rule_blocks(
    readings: DataFrame, spec: SeriesSpec, rules: Rules, packed: bool = False
) -> Blocks:
    """Split the readings into blocks with enough overlap for every rule's window."""
    readings = nullify_non_finite(readings, rules.columns)
    return split_into_blocks(readings, spec, *rules.reach, packed=packed)


def add_quality_flags(blocks: Blocks, rules: Rules) -> Blocks:
    """Add flags for duplicate timestamps, missing values and flatlines."""
    conditions = [
        is_duplicate_timestamp(blocks),
        any_of(isnull(channel) for channel in rules.channels),
        *(
            is_flatline(blocks, channel, rules.flatline)
            for channel in rules.flatline_channels
        ),
    ]
    return blocks.with_columns(
        dict(zip(flag_columns(rules.quality_detectors), map(flag, conditions)))
    )


def add_window_features(blocks: Blocks, rules: Rules) -> Blocks:
    """Add the features that need only a bounded window: quality flags, spike flags and slopes."""
    if rules.spike_detectors:
        spike_flags = (
            flag(is_spike(channel, rules.zscore.threshold))
            for channel in rules.channels
        )
        blocks = add_zscores(blocks, rules.channels, rules.zscore)
        blocks = blocks.with_columns(
            dict(zip(flag_columns(rules.spike_detectors), spike_flags))
        )
    return add_slopes(add_quality_flags(blocks, rules), rules.drift)


def with_drift_flags(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add drift scores and flags. Requires the slopes and their per-series medians and MADs."""
    drift_flags = {
        f"flag_{name}": flag(condition)
        for name, condition in rules.drift.fires().items()
    }
    return score_slopes(rows, rules.drift).withColumns(drift_flags)


def add_rule_flags(blocks: Blocks, rules: Rules) -> Blocks:
    """Add every rule's flag and underlying scores. All rules share one shuffle and sort."""
    blocks = add_window_features(mark_last_rows(blocks), rules)
    blocks = with_series_median_mad(blocks, rules.drift.slopes)
    return blocks.with_rows(with_drift_flags(blocks.rows, rules))


def flag_rules(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    rules: Rules = Rules(),
    with_scores: bool = False,
    extra_step: BlockStep | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add each rule's flag and, optionally, its scores. Non-finite values are replaced with null.

    ``extra_step`` adds more columns using the same shuffle as the rules. ``packed`` reduces the
    shuffle size for callers that keep every column.
    """
    blocks = rule_blocks(readings, spec, rules, packed)
    blocks = extra_step(blocks) if extra_step else blocks
    flagged = add_rule_flags(blocks, rules).to_rows()
    score_cols = rules.scores if with_scores else ()
    return flagged.select(
        *blocks.to_rows().columns, *score_cols, *flag_columns(rules.detectors)
    )


def detect_rules(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    rules: Rules = Rules(),
    with_scores: bool = False,
    extra_step: BlockStep | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add the rule flags and the combined prediction. Requires no labels or Python workers."""
    flagged = flag_rules(readings, spec, rules, with_scores, extra_step, packed)
    return with_verdict(flagged, rules.detectors)
