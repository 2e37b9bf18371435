"""Shared fragments of the DuckDB reference SQL that defines the expected query results.

The SQL runs on a single machine and favours clarity, using whole-series windows and plain joins.
"""

from collections.abc import Iterable

from rimewatch.schema import CHANNELS, CO2, PRESSURE, VIBRATION

DRIFT_CHANNELS = {"pressure": PRESSURE, "vibration": VIBRATION, "co2": CO2}
RULE_NAMES = (
    "duplicate_timestamp",
    "missing_data",
    "temperature_flatline",
    *(f"{name}_drift" for name in DRIFT_CHANNELS),
)


def expand_template(
    template: str, names: Iterable = CHANNELS, separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def denoised(expr: str) -> str:
    """Build an expression that replaces values within floating-point tolerance of 0 with 0."""
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def by_channel(relation: str, channels: Iterable[str] = CHANNELS) -> str:
    """Build a subquery that unpivots the channels into ``channel`` and ``value`` columns."""
    names = expand_template("'@'", channels)
    values = expand_template("@", channels)
    return f"(SELECT *, unnest([{names}]) AS channel, unnest([{values}]) AS value FROM {relation})"


def with_run_id(relation: str, state_expr: str, keys: str = "sensor_id") -> str:
    """Build a gaps-and-islands subquery that adds ``state`` and ``run`` columns.

    Consecutive rows with the same state share a ``run``. Rows with a null timestamp are dropped.
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts, reading_id)
                - row_number() OVER (PARTITION BY {keys}, state ORDER BY ts, reading_id) AS run
        FROM (SELECT *, {state_expr} AS state FROM {relation} WHERE ts IS NOT NULL))"""


def z_score(expr: str, window_name: str, min_values: int) -> str:
    """Build an expression for the z-score of ``expr`` over a named window."""
    return f"""CASE WHEN count({expr}) OVER {window_name} >= {min_values}
        AND min({expr}) OVER {window_name} < max({expr}) OVER {window_name}
        THEN ({expr} - avg({expr}) OVER {window_name}) / stddev_samp({expr}) OVER {window_name} END"""


def with_slopes(relation: str) -> str:
    """Build a subquery that adds a 12-row rolling slope for each drift channel."""
    slopes = ", ".join(
        f"""CASE WHEN count({channel}) OVER last_12 = 12 THEN list_sum(list_transform(
            list({channel}) OVER last_12, lambda y, x: (x - 6.5) * (y - {channel}))) / 143
        END AS slope_{name}""" for name, channel in DRIFT_CHANNELS.items()
    )
    return f"(SELECT *, {slopes} FROM {relation} WINDOW last_12 AS ({SERIES_WINDOW} ROWS 11 PRECEDING))"


SERIES_WINDOW = "PARTITION BY sensor_id ORDER BY ts NULLS LAST, reading_id"

CLEAN_READINGS = f"(SELECT * REPLACE ({expand_template('CASE WHEN isfinite(@) THEN @ END AS @')}) FROM readings)"
TIMESTAMPED_READINGS = f"(SELECT * FROM {CLEAN_READINGS} WHERE ts IS NOT NULL)"

RUN_COLUMNS = """first(reading_id ORDER BY ts, reading_id) AS first_reading_id,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings"""

STATISTICS = f"""count(*) AS n_values, {denoised("avg(value)")} AS mean,
    {denoised("stddev_samp(value)")} AS std, min(value) AS min_value, max(value) AS max_value"""

SCORED_SLOPES = f"""(
    SELECT *, {expand_template('''0.6745 * off_@ / greatest(median(abs(off_@)) OVER sensor, 1e-9)
        AS robust_z_@''', DRIFT_CHANNELS)}
    FROM (
        SELECT *, {expand_template("slope_@ - median(slope_@) OVER whole AS off_@", DRIFT_CHANNELS)}
        FROM {with_slopes(CLEAN_READINGS)} WINDOW whole AS (PARTITION BY sensor_id))
    WINDOW sensor AS (PARTITION BY sensor_id))"""

REASONS = f"""concat_ws(', ', {expand_template("CASE WHEN flag_@ = 1 THEN '@' END", RULE_NAMES)})"""

VERDICTS = f"""(
    SELECT *, greatest({expand_template("flag_@", RULE_NAMES)}) AS predicted_anomaly, {REASONS} AS flagged_by
    FROM (
        SELECT *,
            if(count(*) OVER (PARTITION BY sensor_id, ts) > 1, 1, 0) AS flag_duplicate_timestamp,
            if({expand_template("@ IS NULL", separator=" OR ")}, 1, 0) AS flag_missing_data,
            if(count(temperature_c) OVER last_4 = 4
               AND stddev_samp(temperature_c) OVER last_4 < 1e-6, 1, 0)
                AS flag_temperature_flatline,
            {expand_template("if(round(abs(robust_z_@), 9) > 3, 1, 0) AS flag_@_drift", DRIFT_CHANNELS)}
        FROM {SCORED_SLOPES} WINDOW last_4 AS ({SERIES_WINDOW} ROWS 3 PRECEDING)))"""

SENSOR_LIMITS = """(
    SELECT sensor_id, limit_id, channel,
        CASE WHEN isfinite(low_limit) THEN low_limit END AS low_limit,
        CASE WHEN isfinite(high_limit) THEN high_limit END AS high_limit
    FROM (SELECT DISTINCT sensor_id FROM readings) LEFT JOIN sensors s USING (sensor_id)
    JOIN channel_limits l ON l.zone_kind IS NULL OR l.zone_kind = s.zone_kind)"""

UPPER_TEMPERATURE_LIMITS = f"""(
    SELECT sensor_id, min(high_limit) AS limit_c FROM {SENSOR_LIMITS}
    WHERE channel = 'temperature_c' GROUP BY ALL)"""
