"""Rolling-window statistics for detecting spikes, flatlines and jumps.

Windows are row-based, not time-based: duplicate timestamps count as rows and gaps are ignored.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    stddev_samp,
    try_divide,
    when,
)

from rimewatch.functions.values import (
    FLOAT_TOLERANCE,
    any_of,
    snap_to_zero,
    exceeds,
    flag,
    nullify_non_finite,
    prefixed_col,
    explode_by_name,
)
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.running import with_series_aggregates
from rimewatch.schema import CHANNELS, SENSOR_SERIES, TEMPERATURE, SeriesSpec


@dataclass(frozen=True)
class ZScoreRule:
    """Flags values more than ``threshold`` standard deviations from the rolling mean.

    The defaults are two hours of 15-minute readings and the three-sigma rule. A ``centered``
    window includes the current row, and a ``preceding`` window ends just before it.
    """

    window: int = 8
    frame: Literal["centered", "preceding"] = "centered"
    min_periods: int = 3
    threshold: float = 3.0

    def __post_init__(self) -> None:
        if self.frame not in ("centered", "preceding"):
            raise ValueError(
                f"frame must be 'centered' or 'preceding', not {self.frame!r}"
            )
        if not 2 <= self.min_periods <= self.window:
            raise ValueError("min_periods must lie between 2 and the window's length")

    @property
    def offsets(self) -> tuple[int, int]:
        """The start and end of the window frame, relative to the current row."""
        if self.frame == "preceding":
            return -self.window, -1
        return -(self.window // 2), (self.window - 1) // 2

    @property
    def reach(self) -> tuple[int, int]:
        """The number of preceding and following rows the window needs."""
        start, end = self.offsets
        return -start, max(end, 0)

    @property
    def can_fire(self) -> bool:
        """Whether a z-score can exceed the threshold.

        If the window includes the current row, |z| is at most (n - 1) / sqrt(n) (Shiffler 1988).
        """
        max_zscore = (self.window - 1) / math.sqrt(self.window)
        return self.frame == "preceding" or max_zscore > self.threshold


# Excludes the current row from the baseline, so a spike cannot inflate it and go undetected.
SPIKE_RULE = ZScoreRule(frame="preceding", min_periods=8)


@dataclass(frozen=True)
class FlatlineRule:
    """Flags a stuck probe when its last ``window`` values (one hour by default) are constant."""

    window: int = 4
    tolerance: float = 1e-6


def add_mean_std(blocks: Blocks, channels: Sequence[str], rule: ZScoreRule) -> Blocks:
    """Add ``mean_<channel>`` and ``std_<channel>``, null with fewer than ``min_periods`` values."""
    frame = blocks.window.rowsBetween(*rule.offsets)
    counts = {f"_n_{c}": count(c).over(frame) for c in channels}
    means = {f"mean_{c}": avg(c).over(frame) for c in channels}
    stds = {f"std_{c}": stddev_samp(c).over(frame) for c in channels}
    masked_stats = {
        name: when(col(f"_n_{c}") >= rule.min_periods, col(name))
        for c in channels
        for name in (f"mean_{c}", f"std_{c}")
    }
    rows = blocks.rows.withColumns(counts | means | stds).withColumns(masked_stats)
    return blocks.with_rows(rows.drop(*counts))


def add_zscores(blocks: Blocks, channels: Sequence[str], rule: ZScoreRule) -> Blocks:
    """Add ``z_<channel>``, null where the window has too few values or zero variance."""
    scores = {
        f"z_{c}": snap_to_zero(try_divide(col(c) - col(f"mean_{c}"), f"std_{c}"))
        for c in channels
    }
    rows = add_mean_std(blocks, channels, rule).rows.withColumns(scores)
    return blocks.with_rows(
        rows.drop(*(f"{p}_{c}" for p in ("mean", "std") for c in channels))
    )


def is_spike(channel: str, threshold: float) -> Column:
    """Return whether a channel's absolute z-score exceeds the threshold."""
    return exceeds(F.abs(f"z_{channel}"), threshold)


def is_flatline(blocks: Blocks, channel: str, rule: FlatlineRule) -> Column:
    """Return whether the window ending at the current row is full and constant within tolerance."""
    frame = blocks.window.rowsBetween(1 - rule.window, 0)
    is_full = count(channel).over(frame) == rule.window
    return is_full & (stddev_samp(channel).over(frame) < rule.tolerance)


def rolling_mean_std(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    rule: ZScoreRule = ZScoreRule(),
) -> DataFrame:
    """Add each channel's rolling mean and sample standard deviation."""
    blocks = split_into_blocks(
        nullify_non_finite(readings, channels), spec, *rule.reach
    )
    stat_cols = [f"{statistic}_{c}" for statistic in ("mean", "std") for c in channels]
    rows = add_mean_std(blocks, channels, rule).to_rows()
    return rows.withColumns({name: snap_to_zero(col(name)) for name in stat_cols})


def rolling_zscore(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    rule: ZScoreRule = ZScoreRule(),
) -> DataFrame:
    """Add ``z_<channel>``, the z-score against the rolling mean and standard deviation."""
    blocks = split_into_blocks(
        nullify_non_finite(readings, channels), spec, *rule.reach
    )
    return add_zscores(blocks, channels, rule).to_rows()


def flag_zscore(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    rule: ZScoreRule = ZScoreRule(),
) -> DataFrame:
    """Add the z-scores and ``flag_<channel>_zscore``. Warn if the rule can never fire."""
    if not rule.can_fire:
        warnings.warn(
            f"{rule} can never fire; try SPIKE_RULE or a longer window", stacklevel=2
        )
    flags = {f"flag_{c}_zscore": flag(is_spike(c, rule.threshold)) for c in channels}
    return rolling_zscore(readings, spec, channels, rule).withColumns(flags)


def spikes(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    rule: ZScoreRule = SPIKE_RULE,
) -> DataFrame:
    """Return one row per reading and channel flagged by the z-score rule."""
    return (
        rolling_zscore(readings, spec, channels, rule)
        .select(
            *spec.identity,
            explode_by_name("channel", channels, value=col, z=prefixed_col("z")),
        )
        .filter(exceeds(F.abs("z"), rule.threshold))
    )


def flag_flatline(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channel: str = TEMPERATURE,
    rule: FlatlineRule = FlatlineRule(),
) -> DataFrame:
    """Add ``flag_<channel>_flatline``, which is set only once a full window is constant."""
    blocks = split_into_blocks(
        nullify_non_finite(readings, [channel]), spec, before=rule.window - 1
    )
    flags = {f"flag_{channel}_flatline": flag(is_flatline(blocks, channel, rule))}
    return blocks.with_columns(flags).to_rows()


def _build_delta_blocks(
    readings: DataFrame, spec: SeriesSpec, channels: Sequence[str]
) -> Blocks:
    blocks = split_into_blocks(
        nullify_non_finite(readings, channels), spec, before=1, after=1
    )
    window = blocks.window
    lag_deltas = {f"delta_{c}": col(c) - lag(c).over(window) for c in channels}
    lead_deltas = {f"next_delta_{c}": lead(c).over(window) - col(c) for c in channels}
    return blocks.with_columns(lag_deltas | lead_deltas)


def add_deltas(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Add backward (``delta_<channel>``) and forward (``next_delta_<channel>``) differences."""
    return _build_delta_blocks(readings, spec, channels).to_rows()


def detect_jumps(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    n_sigma: float = 3.0,
) -> DataFrame:
    """Return one row per delta exceeding ``n_sigma`` standard deviations of its series' deltas."""

    def is_jump(delta: Column, delta_std: Column) -> Column:
        return (delta_std >= FLOAT_TOLERANCE) & exceeds(
            try_divide(F.abs(delta), delta_std), n_sigma
        )

    delta_col = prefixed_col("delta")
    std_col = prefixed_col("delta_std")
    std_aggs = {f"delta_std_{c}": stddev_samp(delta_col(c)) for c in channels}
    return (
        with_series_aggregates(_build_delta_blocks(readings, spec, channels), std_aggs)
        .to_rows()
        .filter(any_of(is_jump(delta_col(c), std_col(c)) for c in channels))
        .select(
            *spec.identity,
            explode_by_name("channel", channels, delta=delta_col, delta_std=std_col),
        )
        .filter(is_jump(col("delta"), col("delta_std")))
    )
