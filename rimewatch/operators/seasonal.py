"""Seasonal-trend decomposition and cycle period estimation.

These operators take the output of :func:`rimewatch.operators.grids.interpolate`, whose series have
no interior gaps. Short series are processed in place; long ones are split into overlapping blocks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
)

from rimewatch.functions import clock
from rimewatch.functions.stl import StlSettings, stl
from rimewatch.functions.values import FLOAT_TOLERANCE, snap_to_zero, flag, record
from rimewatch.operators.grids import SLOT_START_COL, grid_blocks
from rimewatch.operators.robust import robust_z
from rimewatch.partitioning.blocks import IS_SPLIT, IS_OWNED, Blocks
from rimewatch.partitioning.medians import heavy_median_mad, with_array_median_mad
from rimewatch.partitioning.running import with_series_aggregates
from rimewatch.schema import POWER, SENSOR_SERIES, WEAR_CHANNELS


def _build_observation_blocks(
    grid: DataFrame, keys: Sequence[str], channels: Sequence[str], overlap: int
) -> Blocks:
    blocks = grid_blocks(grid, keys, overlap, overlap).by_channel(channels, "observed")
    return blocks.with_rows(blocks.rows.filter(isnotnull("observed")))


def classical_decomposition(
    grid: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    channels: Sequence[str] = WEAR_CHANNELS,
    period: int = 96,
    every: timedelta = clock.QUARTER_HOUR,
) -> DataFrame:
    """Decompose series into trend (centred moving average), seasonal (phase means) and residual.

    ``period`` is measured in slots of length ``every``. Series under two periods are dropped.
    """
    half_period = period // 2
    blocks = _build_observation_blocks(grid, keys, channels, half_period)
    window = blocks.window
    # Centre an even period by half-weighting both endpoints. The trend is null if one is missing.
    endpoint_sum = F.lag("observed", half_period).over(window) + lead(
        "observed", half_period
    ).over(window)
    interior_sum = F.sum("observed").over(
        window.rowsBetween(1 - half_period, half_period - 1)
    )
    trend = (interior_sum + endpoint_sum * (1.0 if period % 2 else 0.5)) / period
    phase = pmod(clock.slot_number(col(SLOT_START_COL), every), period)
    blocks = blocks.with_columns({"trend": trend, "_phase": phase})

    detrended = col("observed") - col("trend")
    phase_aggs = {"_phase_mean": avg(detrended), "_phase_slots": count(detrended)}
    blocks = with_series_aggregates(blocks, phase_aggs, by=["_phase"])
    phase_mean_sum = F.sum(try_divide(detrended, "_phase_slots"))
    blocks = with_series_aggregates(
        blocks, {"_all_means": phase_mean_sum, "_slots": count("*")}
    )
    seasonal = col("_phase_mean") - col("_all_means") / period
    return blocks.rows.filter(col("_slots") >= 2 * period).select(
        *keys,
        "channel",
        SLOT_START_COL,
        "observed",
        snap_to_zero(col("trend")).alias("trend"),
        snap_to_zero(seasonal).alias("seasonal"),
        snap_to_zero(detrended - seasonal).alias("residual"),
    )


def stl_decomposition(
    grid: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    channels: Sequence[str] = WEAR_CHANNELS,
    settings: StlSettings = StlSettings(),
    threshold: float = 3.0,
) -> DataFrame:
    """Compute STL trend, seasonal and residual components. ``flag_drift`` marks trend outliers."""
    blocks = _build_observation_blocks(grid, keys, channels, settings.reach)
    point_fields = SLOT_START_COL, "observed", IS_OWNED
    array_cols = {name: col("_points")[name] for name in point_fields}
    array_cols |= {name: col("_parts")[name] for name in ("trend", "seasonal")}
    components = (
        blocks.rows.groupBy(*blocks.partition)
        .agg(sort_array(collect_list(struct(*point_fields))).alias("_points"))
        .filter(size("_points") >= settings.min_length)
        .withColumn("_parts", stl(array_cols["observed"], settings))
        .withColumns(array_cols)
    )
    slot_cols = *blocks.spec.keys, inline(arrays_zip(*array_cols))
    unsplit_series = with_array_median_mad(components.filter(~col(IS_SPLIT)), "trend")
    rows = unsplit_series.select(*slot_cols, "median_trend", "mad_trend")
    if blocks.heavy:
        split_rows = components.filter(IS_SPLIT).select(*slot_cols).filter(IS_OWNED)
        rows = rows.unionByName(
            heavy_median_mad(split_rows, blocks.heavy, ["trend"]).drop("n_trend")
        )
    score = robust_z(col("trend"), col("median_trend"), col("mad_trend"))
    return rows.select(
        *keys,
        "channel",
        SLOT_START_COL,
        "observed",
        "trend",
        "seasonal",
        (col("observed") - col("trend") - col("seasonal")).alias("residual"),
        flag(F.abs(score) > threshold).alias("flag_drift"),
    )


def estimate_cycle_period(
    grid: DataFrame,
    keys: Sequence[str] = SENSOR_SERIES.keys,
    channel: str = POWER,
    lags: Sequence[int] = range(4, 17),
    min_slots: int = 48,
) -> DataFrame:
    """Find each series' lag, in slots, with the highest autocorrelation (the smallest on ties)."""
    blocks = grid_blocks(grid.filter(isnotnull(channel)), keys, before=max(lags))
    blocks = blocks.with_columns(
        {f"_lag{n}": F.lag(channel, n).over(blocks.window) for n in lags}
    )
    blocks = with_series_aggregates(blocks, {"_mean": avg(channel)})

    def sum_cross_products(lagged_col: str) -> Column:
        return F.sum((col(channel) - col("_mean")) * (col(lagged_col) - col("_mean")))

    def build_candidate(lag: int) -> Column:
        correlation = try_divide(f"_lag{lag}", "_squares")
        return record(
            rank=-F.round(correlation, 9), lag=lit(lag), correlation=correlation
        )

    n_slots = col("n_slots")
    return (
        blocks.rows.groupBy(*keys)
        .agg(
            count("*").alias("n_slots"),
            sum_cross_products(channel).alias("_squares"),
            *(sum_cross_products(f"_lag{lag}").alias(f"_lag{lag}") for lag in lags),
        )
        .filter(
            (n_slots >= min_slots)
            & (col("_squares") > (n_slots - 1) * FLOAT_TOLERANCE**2)
        )
        .withColumn("_best", array_min(array(*map(build_candidate, lags))))
        .select(
            *keys,
            n_slots,
            col("_best.lag").alias("period_slots"),
            snap_to_zero(col("_best.correlation")).alias("autocorrelation"),
        )
    )
