"""Z-scores over a trailing time window, computed in linear time.

A range frame recomputes the whole window for each row, which only suits low-frequency sensors.
Dense or heavy series are bucketed into periods of the window's length. A reading's window is then
a suffix of the previous period plus a prefix of the current one, and both are running aggregates.
Nothing is subtracted, so an outlier causes no rounding error after it leaves the window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_divide, when

from rimewatch.functions import clock
from rimewatch.functions.moments import merged, moments_of, sample_std
from rimewatch.functions.values import snap_to_zero, exceeds, finite, flag
from rimewatch.partitioning.blocks import split_into_blocks
from rimewatch.partitioning.heavy import max_group_rows
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.running import (
    MOMENTS,
    RunningAggregate,
    with_running_aggregates,
)
from rimewatch.partitioning.tasks import in_bounded_tasks
from rimewatch.runtime import checkpoint
from rimewatch.schema import SENSOR_SERIES, TEMPERATURE, SeriesSpec

# Each reading is scored, enters the window, and leaves it one span later. Events with the same
# timestamp sort in this order, which makes the window start inclusive and its end exclusive.
_SCORED, _ENTERS, _LEAVES = range(3)
# A series with more readings than this in any period is too dense for a range frame.
_MAX_RANGE_FRAME_ROWS = 32


def trailing_zscores(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channel: str = TEMPERATURE,
    span: timedelta = timedelta(hours=2),
    min_periods: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute the z-score of each finite value at time t against the window ``[t - span, t)``."""
    period = clock.slot_number(col(spec.time), span).alias("_period")
    rows = spec.timed(readings).filter(finite(channel).isNotNull())
    rows = rows.select(*spec.identity, channel, period)
    hot_keys = _find_dense_or_heavy_series(rows, spec)
    if n_hot_keys := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        regular_rows, hot_rows = (
            null_safe_join(rows, hot_keys, spec.keys, how)
            for how in ("left_anti", "left_semi")
        )
        running_stats = _running_window_stats(hot_rows, spec, channel, span)
        rows = _range_frame_stats(regular_rows, spec, channel, span).unionByName(
            running_stats
        )
    else:
        rows = _range_frame_stats(rows, spec, channel, span)
    moments = col("_context")
    z = try_divide(col(channel) - moments["mean"], sample_std(moments))
    return rows.select(
        *spec.identity,
        moments["n"].alias("n_context"),
        when(moments["n"] >= min_periods, snap_to_zero(z)).alias("z"),
    ).withColumn("flag_zscore", flag(exceeds(F.abs("z"), threshold)))


def _find_dense_or_heavy_series(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the keys of series that are too dense for a range frame or too large for one task."""
    period_counts = rows.groupBy(*spec.keys, "_period").agg(count("*").alias("_rows"))
    is_heavy = F.sum("_rows") > max_group_rows(rows.sparkSession)
    is_hot_key = ((F.max("_rows") > _MAX_RANGE_FRAME_ROWS) | is_heavy).alias("_busy")
    return checkpoint(
        period_counts.groupBy(*spec.keys).agg(is_hot_key).filter("_busy").drop("_busy")
    )


def _range_frame_stats(
    rows: DataFrame, spec: SeriesSpec, channel: str, span: timedelta
) -> DataFrame:
    window = Window.partitionBy(*spec.keys).orderBy("_micros")
    frame = window.rangeBetween(-(span // clock.MICROSECOND), -1)
    moments = moments_of(col(channel), lambda aggregate: aggregate.over(frame))
    return (
        in_bounded_tasks(rows, spec.keys)
        .withColumn("_micros", clock.to_micros(col(spec.time)))
        .select(*spec.identity, channel, moments.alias("_context"))
    )


def _running_window_stats(
    rows: DataFrame, spec: SeriesSpec, channel: str, span: timedelta
) -> DataFrame:
    event_type, value = col("_step"), col(channel)
    events = rows.withColumn(
        "_step", explode(lit([_SCORED, _ENTERS, _LEAVES]))
    ).withColumns(
        {
            "_period": col("_period") + flag(event_type == _LEAVES),
            spec.time: col(spec.time)
            + clock.interval_lit(span) * flag(event_type == _LEAVES),
        }
    )
    event_spec = SeriesSpec((*spec.keys, "_period"), spec.time, ("_step", *spec.order))
    blocks = with_running_aggregates(
        split_into_blocks(events, event_spec),
        _entered=RunningAggregate(MOMENTS, when(event_type == _ENTERS, value)),
        _yet_to_leave=RunningAggregate(
            MOMENTS, when(event_type == _LEAVES, value), onward=True
        ),
    )
    moments = merged(col("_entered"), col("_yet_to_leave")).alias("_context")
    return (
        blocks.to_rows()
        .filter(event_type == _SCORED)
        .select(*spec.identity, channel, moments)
    )
