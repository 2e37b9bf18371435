"""Reference SQL for the baseline and resampling queries."""

from rimewatch.queries.shared_sql import (
    CLEAN_READINGS,
    STATISTICS,
    TIMESTAMPED_READINGS,
    by_channel,
    expand_template,
)
from rimewatch.schema import DOOR_SENSITIVE_CHANNELS


def _slot_grid_sql(interval: str) -> str:
    """Build SQL for means per time bucket over each sensor's time range, keeping empty buckets."""
    return f"""(
    WITH held AS (
        SELECT sensor_id, time_bucket(INTERVAL {interval}, ts) AS slot_start, count(*) AS n,
            {expand_template("avg(@) AS @")}, avg((door_status = 1)::INT) AS door_open_share
        FROM {TIMESTAMPED_READINGS} GROUP BY ALL),
    grid AS (
        SELECT sensor_id,
            unnest(generate_series(min(slot_start), max(slot_start), INTERVAL {interval}))
                AS slot_start
        FROM held GROUP BY sensor_id)
    SELECT * EXCLUDE (n), coalesce(n, 0) AS n_readings
    FROM grid LEFT JOIN held USING (sensor_id, slot_start))"""


BASELINE_STATS = expand_template(
    f"""
    SELECT sensor_id, channel, '@' AS grain, date_trunc('@', ts)::TIMESTAMP AS period_start,
        {STATISTICS}
    FROM {by_channel(TIMESTAMPED_READINGS)} WHERE value IS NOT NULL GROUP BY ALL""",
    ("hour", "day"),
    " UNION ALL ",
)

HOUR_OF_DAY_PROFILE = f"""
SELECT sensor_id, channel, hour(ts)::INT AS hour_of_day, count(DISTINCT ts::DATE) AS n_days,
    {STATISTICS}
FROM {by_channel(TIMESTAMPED_READINGS)} WHERE value IS NOT NULL GROUP BY ALL"""

MEDIAN_MAD = f"""
SELECT sensor_id, channel, count(value) AS n_values, median(value) AS median,
    if(count(value) > 0, greatest(mad(value), 1e-9), NULL) AS mad
FROM {by_channel(CLEAN_READINGS)} GROUP BY ALL"""

_CLIPPING_PASSES = ", ".join(
    f"""pass_{iteration} AS MATERIALIZED (
        SELECT sensor_id, channel, value, coalesce(dropped_in, CASE
            WHEN min(value) OVER kept < max(value) OVER kept
                AND round(abs(value - avg(value) OVER kept) / stddev_samp(value) OVER kept, 9) > 3
            THEN {iteration} END) AS dropped_in
        FROM pass_{iteration - 1} WINDOW kept AS (PARTITION BY sensor_id, channel, dropped_in))"""
    for iteration in range(1, 11)
)

CLIPPED_BASELINES = f"""
WITH pass_0 AS (
    SELECT sensor_id, channel, value, NULL::INT AS dropped_in
    FROM {by_channel(CLEAN_READINGS)} WHERE value IS NOT NULL),
{_CLIPPING_PASSES}
SELECT sensor_id, channel, count(*) AS n_values, count(*) - count(dropped_in) AS n_kept,
    coalesce(max(dropped_in), 0) AS n_rounds, avg(value) FILTER (dropped_in IS NULL) AS mean,
    stddev_samp(value) FILTER (dropped_in IS NULL) AS std
FROM pass_10 GROUP BY ALL"""

DOOR_CORRELATION = f"""
SELECT sensor_id, channel, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT *, if(value IS NULL, NULL, door_status) AS x, if(door_status IS NULL, NULL, value) AS y
    FROM {by_channel(CLEAN_READINGS, DOOR_SENSITIVE_CHANNELS)})
GROUP BY ALL"""

HOURLY_MEANS = (
    f"SELECT * RENAME (slot_start AS hour_start) FROM {_slot_grid_sql('1 HOUR')}"
)

_NEAREST_KNOWN = """
    last_value(if(@ IS NULL, NULL, [epoch(slot_start), @]) IGNORE NULLS) OVER earlier AS from_@,
    first_value(if(@ IS NULL, NULL, [epoch(slot_start), @]) IGNORE NULLS) OVER later AS to_@"""
_LINEAR_INTERPOLATION = """coalesce(@, from_@[2]
    + (to_@[2] - from_@[2]) * (epoch(slot_start) - from_@[1]) / (to_@[1] - from_@[1])) AS @"""

INTERPOLATED_GRID = f"""
SELECT sensor_id, slot_start, n_readings, {expand_template(_LINEAR_INTERPOLATION)}
FROM (
    SELECT *, {expand_template(_NEAREST_KNOWN)} FROM {_slot_grid_sql("15 MINUTE")}
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY slot_start),
        later AS (PARTITION BY sensor_id ORDER BY slot_start
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""
