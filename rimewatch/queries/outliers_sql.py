"""SQL queries for outlier scoring."""

from rimewatch.queries.shared_sql import (
    CLEAN_READINGS,
    SERIES_WINDOW,
    TIMESTAMPED_READINGS,
    by_channel,
    expand_template,
    z_score,
)
from rimewatch.schema import DOOR_SENSITIVE_CHANNELS

_CHANNEL_SERIES = "PARTITION BY sensor_id, channel ORDER BY ts NULLS LAST, reading_id"
_CENTRED_WINDOW = (
    f"WINDOW around AS ({SERIES_WINDOW} ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)"
)


def spikes(relation: str) -> str:
    """Build a query for values over three standard deviations from the mean of the previous eight."""
    return f"""
    SELECT reading_id, sensor_id, ts, channel, value, {z_score("value", "earlier", 8)} AS z
    FROM {by_channel(relation)}
    WINDOW earlier AS ({_CHANNEL_SERIES} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY round(abs(z), 9) > 3"""


def _robust_outliers_sql(relation: str, partition_keys: str, min_values: int) -> str:
    return f"""(
    SELECT *, 0.6745 * (value - context_median)
        / greatest(median(abs(value - context_median)) OVER (PARTITION BY {partition_keys}), 1e-9)
        AS robust_z
    FROM (
        SELECT *, median(value) OVER alike AS context_median FROM {relation}
        WINDOW alike AS (PARTITION BY {partition_keys}) QUALIFY count(value) OVER alike >= {min_values})
    QUALIFY round(abs(robust_z), 9) > 3)"""


ROLLING_MEAN_STD = f"""
SELECT reading_id, sensor_id, ts,
    {expand_template("if(count(@) OVER around >= 3, avg(@) OVER around, NULL) AS mean_@")},
    {expand_template("if(count(@) OVER around >= 3, stddev_samp(@) OVER around, NULL) AS std_@")}
FROM {CLEAN_READINGS} {_CENTRED_WINDOW}"""

ROLLING_ZSCORES = f"""
SELECT *, if(greatest({expand_template("abs(z_@)")}) > 3, 1, 0) AS flag_zscore
FROM (
    SELECT reading_id, sensor_id, ts, {expand_template(z_score("@", "around", 3) + " AS z_@")}
    FROM {CLEAN_READINGS} {_CENTRED_WINDOW})"""

SPIKES = spikes(CLEAN_READINGS)

TWO_HOUR_ZSCORES = f"""
SELECT *, if(round(abs(z), 9) > 3, 1, 0) AS flag_zscore
FROM (
    SELECT reading_id, sensor_id, ts, count(*) OVER earlier AS n_context,
        {z_score("temperature_c", "earlier", 3)} AS z
    FROM {TIMESTAMPED_READINGS} WHERE temperature_c IS NOT NULL
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY ts
        RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))"""

DELTAS = f"""
SELECT reading_id, sensor_id, ts, {expand_template("@ - lag(@) OVER series AS delta_@")},
    {expand_template("lead(@) OVER series - @ AS next_delta_@")}
FROM {CLEAN_READINGS} WINDOW series AS ({SERIES_WINDOW})"""

JUMPS = f"""
SELECT reading_id, sensor_id, ts, channel, delta,
    stddev_samp(delta) OVER (PARTITION BY sensor_id, channel) AS delta_std
FROM (SELECT *, value - lag(value) OVER ({_CHANNEL_SERIES}) AS delta FROM {by_channel(CLEAN_READINGS)})
QUALIFY delta_std >= 1e-9 AND round(abs(delta) / delta_std, 9) > 3"""

ROBUST_OUTLIERS = f"""
SELECT reading_id, sensor_id, ts, channel, value, robust_z
FROM {_robust_outliers_sql(by_channel(CLEAN_READINGS), "sensor_id, channel", 1)}"""

_DOOR_VALUES = by_channel(CLEAN_READINGS, DOOR_SENSITIVE_CHANNELS)

DOOR_CONTEXT_OUTLIERS = f"""
SELECT reading_id, sensor_id, ts, channel, door_status, value, context_median, robust_z
FROM {_robust_outliers_sql(_DOOR_VALUES, "sensor_id, channel, door_status", 8)}
WHERE door_status IS NOT NULL"""

TIME_OF_DAY_OUTLIERS = f"""
SELECT reading_id, sensor_id, ts, channel, hour(ts)::INT AS hour_of_day, value, context_median,
    robust_z
FROM {_robust_outliers_sql(by_channel(TIMESTAMPED_READINGS), "sensor_id, channel, hour(ts)", 8)}"""
