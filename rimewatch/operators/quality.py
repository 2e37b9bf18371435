"""Data quality checks for duplicate timestamps, missing values and reporting gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
)

from rimewatch.functions import clock
from rimewatch.functions.values import any_of, finite, flag, nullify_non_finite
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.schema import CHANNELS, MEASUREMENTS, SENSOR_SERIES, SeriesSpec

_SLOTS_PER_DAY = clock.DAY // clock.QUARTER_HOUR


def is_duplicate_timestamp(blocks: Blocks) -> Column:
    """Return whether another row in the series has the same timestamp.

    Requires one row of block overlap on each side.
    """
    timestamp = struct(blocks.spec.time)
    return (lag(timestamp).over(blocks.window) == timestamp) | (
        lead(timestamp).over(blocks.window) == timestamp
    )


def is_incomplete(channels: Sequence[str] = CHANNELS) -> Column:
    """Return whether any channel is null or non-finite."""
    return any_of(finite(channel).isNull() for channel in channels)


def flag_duplicates(readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES) -> DataFrame:
    """Add ``flag_duplicate_timestamp``, marking all duplicates, including the first occurrence."""
    blocks = split_into_blocks(readings, spec, before=1, after=1)
    flags = {"flag_duplicate_timestamp": flag(is_duplicate_timestamp(blocks))}
    return blocks.with_columns(flags).to_rows()


def flag_missing(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add ``flag_missing_data``, marking readings with a missing value in any channel."""
    return readings.withColumn("flag_missing_data", flag(is_incomplete(channels)))


def missing_cells(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return one row per reading and missing channel."""
    return (
        readings.filter(is_incomplete(channels))
        .unpivot(list(spec.identity), list(channels), "channel", "value")
        .filter(finite("value").isNull())
        .drop("value")
    )


def deduplicate_readings(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES
) -> DataFrame:
    """Keep the first row in input order per series and timestamp. Null timestamps compare equal."""
    value_cols = [column for column in readings.columns if column not in spec.instant]
    first_row = min_by(struct(*value_cols), spec.input_order())
    deduplicated = readings.groupBy(*spec.instant).agg(first_row.alias("_first"))
    return deduplicated.select(*spec.instant, "_first.*").select(*readings.columns)


def load_summary(readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES) -> DataFrame:
    """Return each series' time range and its counts of rows, duplicates and null timestamps."""
    row_count = col("count")
    return (
        readings.groupBy(*spec.instant)
        .count()
        .groupBy(*spec.keys)
        .agg(
            F.sum(row_count).alias("n_readings"),
            F.sum(row_count - 1).alias("surplus_duplicates"),
            F.sum(row_count * flag(col(spec.time).isNull())).alias("n_without_ts"),
            F.min(spec.time).alias("first_ts"),
            F.max(spec.time).alias("last_ts"),
        )
    )


def find_duplicate_groups(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    value_cols: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Return one row per series and duplicated timestamp.

    ``n_versions`` is 1 for identical resends and greater than 1 when the values conflict.
    """
    versions = (
        nullify_non_finite(readings, value_cols)
        .groupBy(*spec.instant, *value_cols)
        .agg(count("*").alias("_copies"), F.min(spec.input_order()).alias("_first"))
    )
    return (
        versions.groupBy(*spec.instant)
        .agg(
            F.min("_first").alias("first_reading_id"),
            F.sum("_copies").alias("n_readings"),
            count("*").alias("n_versions"),
        )
        .filter(col("n_readings") > 1)
        .select("first_reading_id", *spec.instant, "n_readings", "n_versions")
    )


def find_reporting_gaps(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    gap_threshold: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Return gaps longer than ``gap_threshold`` between consecutive timestamps in a series."""
    blocks = split_into_blocks(spec.timed(readings), spec, before=1)
    start, end = col("gap_start"), col(spec.time)
    return (
        blocks.with_columns({"gap_start": lag(end).over(blocks.window)})
        .to_rows()
        .filter(end - start > clock.interval_lit(gap_threshold))
        .select(
            *spec.keys,
            start,
            end.alias("gap_end"),
            clock.whole_units_between(start, end, clock.SECOND).alias("gap_seconds"),
        )
    )


def daily_scorecard(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    arrival_col: str = "received_at",
    late_threshold: timedelta = clock.HOUR,
) -> DataFrame:
    """Return data quality metrics per series and day.

    Includes duplicate, incomplete and late row counts, and the share of 15-minute slots with data.
    """
    event_time = col(spec.time)
    timestamp_counts = (
        spec.timed(readings)
        .groupBy(*spec.instant)
        .agg(
            count("*").alias("_copies"),
            count_if(is_incomplete(channels)).alias("_incomplete"),
            count_if(
                col(arrival_col) > event_time + clock.interval_lit(late_threshold)
            ).alias("_late"),
        )
    )
    # Track covered 15-minute slots in one bitmask per half day to avoid a distinct count.
    slot = pmod(clock.slot_number(event_time, clock.QUARTER_HOUR), _SLOTS_PER_DAY)
    half_day_slots = 48
    slot_bit = call_function(
        "shiftleft", lit(1).cast("long"), (slot % half_day_slots).cast("int")
    )
    am_mask = bit_or(slot_bit * flag(slot < half_day_slots))
    pm_mask = bit_or(slot_bit * flag(slot >= half_day_slots))
    return timestamp_counts.groupBy(
        *spec.keys, event_time.cast("date").alias("ts_date")
    ).agg(
        F.sum("_copies").alias("n_readings"),
        F.sum(col("_copies") - 1).alias("surplus_duplicates"),
        F.sum("_incomplete").alias("n_incomplete"),
        F.sum("_late").alias("n_late"),
        ((bit_count(am_mask) + bit_count(pm_mask)) / _SLOTS_PER_DAY).alias("coverage"),
    )
