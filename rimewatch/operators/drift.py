"""Detect gradual faults, such as leaks and bearing wear, that are invisible in a single reading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    percentile_approx,
    regr_r2,
    regr_slope,
    when,
)

from rimewatch.functions import clock
from rimewatch.functions.values import (
    snap_to_zero,
    exceeds,
    finite,
    flag,
    nullify_non_finite,
    prefixed_col,
    explode_by_name,
    total,
)
from rimewatch.operators.robust import NORMAL_MAD, apply_mad_floor, robust_z
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.medians import (
    mark_last_rows,
    median_table,
    with_series_median_mad,
)
from rimewatch.partitioning.tasks import aggregate_in_bounded_tasks
from rimewatch.runtime import checkpoint, materialize
from rimewatch.schema import (
    CO2,
    PRESSURE,
    SENSOR_SERIES,
    VIBRATION,
    WEAR_CHANNELS,
    SeriesSpec,
)


@dataclass(frozen=True)
class DriftRule:
    """Rule that flags a channel whose slope over ``window`` rows is an outlier for its series.

    The default window covers three hours. ``channels`` maps each monitored column to the short
    name used in its slope, score and flag columns.
    """

    channels: Mapping[str, str] = field(
        default_factory=lambda: {
            PRESSURE: "pressure",
            VIBRATION: "vibration",
            CO2: "co2",
        }
    )
    window: int = 12
    threshold: float = 3.0

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a slope needs a window of at least two rows")

    def slope(self, channel: str) -> str:
        """Return the name of a channel's slope column."""
        return f"slope_{self.channels[channel]}"

    def score(self, channel: str) -> str:
        """Return the name of a channel's score column."""
        return f"robust_z_{self.channels[channel]}"

    @property
    def slopes(self) -> list[str]:
        """The names of all slope columns."""
        return [self.slope(channel) for channel in self.channels]

    @property
    def scores(self) -> list[str]:
        """The names of all score columns."""
        return [self.score(channel) for channel in self.channels]

    def fires(self) -> dict[str, Column]:
        """Map each drift detector's name to its condition on the score column."""
        return {
            f"{name}_drift": exceeds(F.abs(self.score(channel)), self.threshold)
            for channel, name in self.channels.items()
        }


def add_slopes(blocks: Blocks, rule: DriftRule) -> Blocks:
    """Add rolling least-squares slopes; null unless the window is complete.

    For evenly spaced rows, the slope is a fixed weighted sum of differences between symmetric
    pairs of rows in the window. Differencing first cancels the channel's offset before rounding.
    """
    window, n = blocks.window, rule.window

    def slope_expr(channel: str) -> Column:
        lags = [col(channel), *(lag(channel, k).over(window) for k in range(1, n))]
        weighted_diffs = (
            (n - 1 - 2 * k) * (lags[k] - lags[n - 1 - k]) for k in range((n + 1) // 2)
        )
        return total(weighted_diffs) / (n * (n * n - 1) / 6)

    blocks = blocks.with_columns(
        {rule.slope(channel): slope_expr(channel) for channel in rule.channels}
    )
    return blocks.with_columns({name: snap_to_zero(col(name)) for name in rule.slopes})


def score_slopes(df: DataFrame, rule: DriftRule) -> DataFrame:
    """Add robust z-scores. ``df`` must include the slopes and their per-series medians and MADs."""
    scores = {
        score: robust_z(col(slope), col(f"median_{slope}"), col(f"mad_{slope}"))
        for slope, score in zip(rule.slopes, rule.scores)
    }
    return df.withColumns(scores)


def add_drift_scores(blocks: Blocks, rule: DriftRule) -> Blocks:
    """Add slopes and their robust z-scores. Drops overlap rows, so apply row windows first."""
    blocks = with_series_median_mad(
        add_slopes(mark_last_rows(blocks), rule), rule.slopes
    )
    temp_cols = (
        f"{prefix}_{slope}"
        for prefix in ("n", "median", "mad")
        for slope in rule.slopes
    )
    return blocks.with_rows(score_slopes(blocks.rows, rule).drop(*temp_cols))


def drift_blocks(readings: DataFrame, spec: SeriesSpec, rule: DriftRule) -> Blocks:
    """Split readings into blocks with enough lookback for the rule's slope window."""
    return split_into_blocks(
        nullify_non_finite(readings, rule.channels), spec, before=rule.window - 1
    )


def rolling_trend(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Add ``slope_<name>`` for each monitored channel."""
    return add_slopes(drift_blocks(readings, spec, rule), rule).to_rows()


def drift_scores(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Add ``slope_<name>`` and its robust z-score, ``robust_z_<name>``."""
    scored = add_drift_scores(drift_blocks(readings, spec, rule), rule).to_rows()
    return scored.withColumns({name: snap_to_zero(col(name)) for name in rule.scores})


def flag_drift(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Add the drift scores and ``flag_<name>_drift``."""
    flags = {
        f"flag_{name}": flag(condition) for name, condition in rule.fires().items()
    }
    return drift_scores(readings, spec, rule).withColumns(flags)


def drift_thresholds(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    rule: DriftRule = DriftRule(),
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the median, MAD and normal range of slopes per series and channel.

    A nonzero ``rank_error``, such as 0.002, approximates both medians with sketches in two passes.
    """
    keys = spec.keys
    slopes = rolling_trend(readings, spec, rule).select(
        *keys, *(col(rule.slope(channel)).alias(channel) for channel in rule.channels)
    )
    channels = list(rule.channels)
    if rank_error:
        stats = _approx_median_table(
            materialize(slopes), keys, channels, round(1 / rank_error)
        )
    else:
        stats = median_table(slopes, keys, channels, mad_of=channels)
    per_channel = explode_by_name(
        "channel",
        channels,
        n_slopes=prefixed_col("n"),
        median_slope=prefixed_col("median"),
        mad=lambda channel: apply_mad_floor(col(f"mad_{channel}")),
    )
    median = col("median_slope")
    margin = rule.threshold * col("mad") / NORMAL_MAD
    return (
        stats.select(*keys, per_channel)
        .filter(col("n_slopes") > 0)
        .withColumns({"low_slope": median - margin, "high_slope": median + margin})
    )


def _approx_median_table(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int
) -> DataFrame:
    counts = (count(c).alias(f"n_{c}") for c in columns)
    medians = (
        percentile_approx(c, 0.5, accuracy).alias(f"median_{c}") for c in columns
    )
    medians_df = checkpoint(df.groupBy(*keys).agg(*counts, *medians))
    mads = (
        percentile_approx(F.abs(col(c) - col(f"median_{c}")), 0.5, accuracy).alias(
            f"mad_{c}"
        )
        for c in columns
    )
    joined = null_safe_join(df, broadcast_if_small(medians_df), keys, "inner")
    return joined.groupBy(*medians_df.columns).agg(*mads)


def daily_drift_rates(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = WEAR_CHANNELS,
    min_timestamps: int = 12,
) -> DataFrame:
    """Fit a linear regression on elapsed time per channel and day to measure gradual drift."""
    time, value = col(spec.time), col("value")
    date = time.cast("date")
    hours = clock.elapsed(date.cast("timestamp_ntz"), time, clock.HOUR)
    has_variance = F.min(value) < F.max(value)
    keys = (*spec.keys, "channel", "ts_date")
    n_timestamps = count_distinct("_hours").alias("_times")
    fit_aggs = (
        count("*").alias("n_values"),
        when(has_variance, snap_to_zero(regr_slope(value, "_hours")))
        .otherwise(0.0)
        .alias("slope_per_hour"),
        when(has_variance, snap_to_zero(regr_r2(value, "_hours"))).alias("r_squared"),
    )

    def group_by_day(df: DataFrame) -> GroupedData:
        values = df.select(*id_cols, explode_by_name("channel", channels, value=col))
        return values.filter(finite("value").isNotNull()).groupBy(*keys)

    def fit_skewed(df: DataFrame) -> DataFrame:
        """Run the distinct count separately to avoid shuffling regression sums per timestamp."""
        return null_safe_join(
            group_by_day(df).agg(*fit_aggs),
            group_by_day(df).agg(n_timestamps),
            keys,
            "inner",
        )

    id_cols = (*spec.keys, "ts_date", "_hours")
    timestamped = spec.timed(readings).withColumns({"ts_date": date, "_hours": hours})
    fits = aggregate_in_bounded_tasks(
        timestamped,
        (*spec.keys, "ts_date"),
        lambda df: group_by_day(df).agg(*fit_aggs, n_timestamps),
        fit_skewed,
    )
    return fits.filter(col("_times") >= min_timestamps).drop("_times")
