"""Group consecutive readings into episodes, which staff investigate instead of individual rows.

Rows with a null timestamp are excluded, and a gap between timestamps does not end an episode.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, least, lit, when

from rimewatch.functions import clock
from rimewatch.functions.values import (
    any_of,
    exceeds,
    finite,
    flag,
    nullify_non_finite,
    prefixed_col,
    explode_by_name,
)
from rimewatch.operators.drift import DriftRule, add_drift_scores, drift_blocks
from rimewatch.operators.limits import Limits, is_above_limit
from rimewatch.operators.verdicts import (
    Rules,
    add_rule_flags,
    explain_flags,
    fired,
    flag_columns,
    rule_blocks,
)
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.runs import (
    RunAggregate,
    at_end,
    at_start,
    collapse_runs,
    number_rows,
)
from rimewatch.schema import CHANNELS, DOOR, SENSOR_SERIES, TEMPERATURE, SeriesSpec


def _aggregate_intervals(numbered: Blocks, detectors: Sequence[str]) -> DataFrame:
    flags = flag_columns(detectors)
    flagged_rows = numbered.spec.timed(numbered.rows).filter(
        any_of(map(fired, detectors))
    )
    aggs = {name: RunAggregate(F.max, col(name)) for name in flags}
    runs = collapse_runs(numbered.with_rows(flagged_rows), **aggs)
    return runs.withColumn("detectors", explain_flags(detectors)).drop(*flags)


def flagged_intervals(
    flagged: DataFrame, detectors: Sequence[str], spec: SeriesSpec = SENSOR_SERIES
) -> DataFrame:
    """Return runs of rows with any ``flag_<detector>`` set, listing the detectors that fired."""
    return _aggregate_intervals(
        number_rows(split_into_blocks(spec.timed(flagged), spec)), detectors
    )


def anomaly_intervals(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rules: Rules = Rules()
) -> DataFrame:
    """Compute the rule flags and their :func:`flagged_intervals` in the same shuffle."""
    blocks = rule_blocks(readings.select(*spec.identity, *rules.columns), spec, rules)
    return _aggregate_intervals(
        add_rule_flags(number_rows(blocks), rules), rules.detectors
    )


def dropouts(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return runs of missing values per channel, with the timestamp of the next reading."""
    blocks = split_into_blocks(
        nullify_non_finite(spec.timed(readings), channels), spec, after=1
    )
    blocks = number_rows(blocks).with_columns(
        {"_next": lead(spec.time).over(blocks.window)}
    )
    missing_rows = (
        blocks.rows.filter(any_of(map(isnull, channels)))
        .select("*", explode_by_name("channel", channels, _missing=isnull))
        .filter("_missing")
    )
    recovered_ts = RunAggregate(at_end, col("_next"))
    return collapse_runs(
        blocks.with_rows(missing_rows), ["channel"], recovered_ts=recovered_ts
    )


def flatlines(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
    min_readings: int = 4,
) -> DataFrame:
    """Return runs of at least ``min_readings`` equal values, including each run's first row."""
    if min_readings < 2:
        raise ValueError("a flatline needs at least two readings")
    blocks = split_into_blocks(
        nullify_non_finite(spec.timed(readings), channels), spec, 1, 1
    )
    window = blocks.window
    repeat_flags = {
        f"_repeated_{c}": col(c).isin(lag(c).over(window), lead(c).over(window))
        for c in channels
    }
    per_channel = explode_by_name(
        "channel", channels, stuck_value=col, _stuck=prefixed_col("_repeated")
    )
    flatline_rows = (
        number_rows(blocks)
        .rows.withColumns(repeat_flags)
        .filter(any_of(map(col, repeat_flags)))
        .select("*", per_channel)
        .filter("_stuck")
    )
    runs = collapse_runs(blocks.with_rows(flatline_rows), ["channel", "stuck_value"])
    columns = runs.drop("stuck_value").columns
    return runs.filter(col("n_readings") >= min_readings).select(
        *columns, "stuck_value"
    )


def sustained_drifts(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    rule: DriftRule = DriftRule(),
    min_readings: int = 4,
) -> DataFrame:
    """Return runs of anomalous slopes in the same direction, with each run's peak slope."""
    blocks = drift_blocks(readings.select(*spec.identity, *rule.channels), spec, rule)
    blocks = add_drift_scores(number_rows(blocks), rule)
    per_channel = explode_by_name(
        "channel",
        list(rule.channels),
        _slope=lambda channel: col(rule.slope(channel)),
        _score=lambda channel: col(rule.score(channel)),
    )
    drift_rows = (
        spec.timed(blocks.rows)
        .select("*", per_channel)
        .filter(exceeds(F.abs("_score"), rule.threshold))
        .withColumn("direction", when(col("_score") > 0, "up").otherwise("down"))
    )
    runs = collapse_runs(
        blocks.with_rows(drift_rows),
        ["channel", "direction"],
        _highest=RunAggregate(F.max, col("_slope")),
        _lowest=RunAggregate(F.min, col("_slope")),
    )
    peak = when(col("direction") == "up", col("_highest")).otherwise(col("_lowest"))
    return runs.filter(col("n_readings") >= min_readings).select(
        *spec.keys,
        "channel",
        *(f"first_{name}" for name in spec.order),
        "direction",
        "start_ts",
        "end_ts",
        "n_readings",
        peak.alias("peak_slope"),
    )


def door_openings(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    left_open_after: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return door-open runs, with the peak temperature rise from the reading before each run."""
    blocks = split_into_blocks(
        nullify_non_finite(spec.timed(readings), [TEMPERATURE]), spec, before=1
    )
    blocks = number_rows(blocks).with_columns(
        {"_before": lag(TEMPERATURE).over(blocks.window)}
    )
    runs = collapse_runs(
        blocks.with_rows(blocks.rows.filter(col(DOOR) == 1)),
        peak_temperature_c=RunAggregate(F.max, col(TEMPERATURE)),
        _before=RunAggregate(at_start, col("_before")),
    )
    duration = col("end_ts") - col("start_ts")
    return runs.withColumns(
        {
            "temperature_rise_c": col("peak_temperature_c") - col("_before"),
            "left_open": flag(duration >= clock.interval_lit(left_open_after)),
        }
    ).drop("_before")


def temperature_excursions(
    readings: DataFrame,
    limits: Limits,
    spec: SeriesSpec = SENSOR_SERIES,
    max_interval: timedelta = clock.QUARTER_HOUR,
) -> DataFrame:
    """Return runs above the temperature limit, with the heat exposure in degree-minutes.

    Each reading is weighted by the time until the next one, capped at ``max_interval``.
    Readings without a temperature are ignored.
    """
    valid_readings = spec.timed(readings).filter(finite(TEMPERATURE).isNotNull())
    blocks = split_into_blocks(valid_readings, spec, after=1)
    blocks = number_rows(blocks).with_columns(
        {"_next": lead(spec.time).over(blocks.window)}
    )
    excursion_rows = limits.attach(blocks.rows, [TEMPERATURE]).filter(
        is_above_limit(TEMPERATURE)
    )
    limit = col(f"high_{TEMPERATURE}")
    minutes_to_next = clock.elapsed(col(spec.time), col("_next"), clock.MINUTE)
    minutes = least(minutes_to_next, lit(max_interval / clock.MINUTE))
    return collapse_runs(
        blocks.with_rows(excursion_rows),
        limit_c=RunAggregate(F.min, limit),
        peak_temperature_c=RunAggregate(F.max, col(TEMPERATURE)),
        degree_minutes=RunAggregate(F.sum, (col(TEMPERATURE) - limit) * minutes),
    )
