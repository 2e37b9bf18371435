"""Resampling and interpolation on regular time grids.

Readings are averaged per slot before any grouping by series, so the length of a resampled series
depends only on its calendar (the slots from its first reading to its last), not on its sampling
rate. A single clock reset can extend a calendar to decades, so long calendars are gap-filled in
chunks and split into blocks like any other skewed series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from rimewatch.functions import clock
from rimewatch.functions.values import snap_to_zero, finite, flag, record
from rimewatch.partitioning.blocks import (
    Blocks,
    split_into_blocks,
    single_block_per_series,
)
from rimewatch.partitioning.heavy import max_group_rows
from rimewatch.partitioning.running import (
    MAXIMUM,
    MINIMUM,
    RunningAggregate,
    with_running_aggregates,
)
from rimewatch.partitioning.tasks import aggregate_in_bounded_tasks, in_bounded_tasks
from rimewatch.runtime import materialize, task_count
from rimewatch.schema import CHANNELS, DOOR, SENSOR_SERIES, SeriesSpec

SLOT_START_COL = "slot_start"

# Long gaps are filled in chunks of at most this many slots.
_FILL_CHUNK_SLOTS = 4096
# Number of consecutive slots whose readings are averaged in the same task.
_SLOTS_PER_GROUP = 1024
# Metadata set on a grid's ``SLOT_START_COL`` so that downstream steps can skip recounting rows.
_SHORT_CALENDARS_METADATA = {"short_calendars": True}


def grid_blocks(
    grid: DataFrame, keys: Sequence[str], before: int = 0, after: int = 0
) -> Blocks:
    """Split a grid's series into blocks, unless column metadata marks them as short."""
    spec = SeriesSpec(tuple(keys), SLOT_START_COL, (SLOT_START_COL,))
    if grid.schema[SLOT_START_COL].metadata == _SHORT_CALENDARS_METADATA:
        return single_block_per_series(grid, spec)
    return split_into_blocks(materialize(grid), spec, before, after)


def _count_calendar_slots(
    readings: DataFrame, spec: SeriesSpec, slot_duration: timedelta
) -> tuple[int, int]:
    """Return the slot count across all calendars and across those too long for one task."""
    first_slot, last_slot = (
        clock.slot_number(agg_fn(spec.time), slot_duration) for agg_fn in (F.min, F.max)
    )
    slot_counts = readings.groupBy(*spec.keys).agg(
        (last_slot - first_slot + 1).alias("slots")
    )
    slots_if_oversized = when(
        col("slots") > max_group_rows(readings.sparkSession), col("slots")
    )
    total_slots, oversized_slots = slot_counts.agg(
        F.sum("slots"), F.sum(slots_if_oversized)
    ).first()
    return total_slots or 0, oversized_slots or 0


def _build_grid(
    readings: DataFrame,
    spec: SeriesSpec,
    slot_duration: timedelta,
    means: dict[str, Column],
) -> DataFrame:
    """Build a dense grid with one row per series and slot, aggregated using ``means``.

    Each observed slot is exploded to fill the gap that follows it. Short calendars are not
    repartitioned for gap filling, so their tasks are sized by the row count of the filled grid.
    """
    total_slots, oversized_slots = _count_calendar_slots(readings, spec, slot_duration)
    observed_slot = col("_held")
    chunk_start = col("_stretch")
    gap_end = col("_next_held") - 1

    def to_slot_start(slot: Column) -> Column:
        return clock.slot_start(slot, slot_duration).alias(
            SLOT_START_COL,
            metadata={} if oversized_slots else _SHORT_CALENDARS_METADATA,
        )

    def aggregate_slots(df: DataFrame) -> DataFrame:
        agg_exprs = count("*").alias("n_readings"), *(
            mean.alias(name) for name, mean in means.items()
        )
        return (
            df.groupBy(*spec.keys, "_run", observed_slot).agg(*agg_exprs).drop("_run")
        )

    bucketed = spec.timed(readings).withColumn(
        "_held", clock.slot_number(col(spec.time), slot_duration)
    )
    bucketed = bucketed.withColumn(
        "_run", observed_slot - pmod(observed_slot, _SLOTS_PER_GROUP)
    )
    slots = aggregate_in_bounded_tasks(bucketed, (*spec.keys, "_run"), aggregate_slots)
    slots = slots.select("*", to_slot_start(observed_slot))
    if not oversized_slots:
        slots = in_bounded_tasks(slots, spec.keys, total_slots)
    blocks = grid_blocks(slots, spec.keys, after=1)
    spark = readings.sparkSession
    next_observed_slot = coalesce(
        lead(observed_slot).over(blocks.window), observed_slot + 1
    )
    chunk_size = min(_FILL_CHUNK_SLOTS, max_group_rows(spark))
    chunks = (
        blocks.with_columns({"_next_held": next_observed_slot})
        .to_rows()
        .withColumn(
            "_stretch", explode(sequence(observed_slot, gap_end, lit(chunk_size)))
        )
    )
    if oversized_slots:
        chunks = chunks.repartition(
            task_count(spark, oversized_slots), *spec.keys, chunk_start
        )
    is_observed = col("_slot") == observed_slot
    return chunks.withColumn(
        "_slot",
        explode(sequence(chunk_start, least(chunk_start + (chunk_size - 1), gap_end))),
    ).select(
        *spec.keys,
        "_slot",
        to_slot_start(col("_slot")),
        (col("n_readings") * flag(is_observed)).alias("n_readings"),
        *(when(is_observed, col(name)).alias(name) for name in means),
    )


def resample(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    slot_duration: timedelta = clock.HOUR,
    door_col: str | None = DOOR,
) -> DataFrame:
    """Resample each series to per-slot means, from its first reading to its last.

    Empty slots are kept, with null means.
    """
    means = {channel: avg(finite(channel)) for channel in channels}
    if door_col:
        means["door_open_share"] = avg((col(door_col) == 1).cast("int"))
    grid = _build_grid(readings, spec, slot_duration, means)
    return grid.drop("_slot").withColumns(
        {name: snap_to_zero(col(name)) for name in means}
    )


def interpolate(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    slot_duration: timedelta = clock.QUARTER_HOUR,
) -> DataFrame:
    """Resample to per-slot means and linearly interpolate gaps of any length.

    Leading and trailing nulls are not extrapolated.
    """
    slot = col("_slot")
    grid = _build_grid(
        readings, spec, slot_duration, {c: avg(finite(c)) for c in channels}
    )
    blocks = grid_blocks(grid, spec.keys)
    endpoints = {}
    for c in channels:
        observation = when(isnotnull(c), record(slot=slot, value=col(c)))
        endpoints[f"_from_{c}"] = RunningAggregate(MAXIMUM, observation)
        endpoints[f"_to_{c}"] = RunningAggregate(MINIMUM, observation, onward=True)

    def interpolate_channel(c: str) -> Column:
        start = col(f"_from_{c}")
        end = col(f"_to_{c}")
        value_delta = end["value"] - start["value"]
        slot_delta = end["slot"] - start["slot"]
        return coalesce(
            c,
            start["value"]
            + try_divide(value_delta * (slot - start["slot"]), slot_delta),
        )

    grid = (
        with_running_aggregates(blocks, **endpoints)
        .to_rows()
        .withColumns({c: interpolate_channel(c) for c in channels})
    )
    values = (snap_to_zero(col(c)).alias(c) for c in channels)
    return grid.select(*spec.keys, SLOT_START_COL, "n_readings", *values)
