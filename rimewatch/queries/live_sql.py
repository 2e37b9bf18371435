"""Reference SQL for the final output of the streaming jobs."""

from rimewatch.queries.outliers_sql import spikes
from rimewatch.queries.quality_sql import LIMIT_BREACHES, MISSING_CELLS
from rimewatch.queries.shared_sql import (
    CLEAN_READINGS,
    DRIFT_CHANNELS,
    SERIES_WINDOW,
    STATISTICS,
    TIMESTAMPED_READINGS,
    UPPER_TEMPERATURE_LIMITS,
    by_channel,
    expand_template,
    with_slopes,
)

_ON_TIME = f"(SELECT * FROM {CLEAN_READINGS} WHERE received_at <= ts + INTERVAL 1 HOUR)"

THRESHOLD_ALERTS = f"""
SELECT reading_id, sensor_id, ts, channel, value, if(bool_or(side = 'low'), 'low', 'high') AS alert
FROM ({LIMIT_BREACHES}) GROUP BY ALL
UNION ALL SELECT *, NULL, 'missing' FROM ({MISSING_CELLS})"""

DEDUPLICATED_READINGS = f"""
SELECT * EXCLUDE (received_at), count(*) OVER copies AS n_copies FROM {_ON_TIME}
WINDOW copies AS (PARTITION BY sensor_id, ts) QUALIFY reading_id = min(reading_id) OVER copies"""

HOURLY_BASELINES = f"""
SELECT sensor_id, channel, date_trunc('hour', ts) AS hour_start, {STATISTICS}
FROM {by_channel(_ON_TIME)} WHERE value IS NOT NULL GROUP BY ALL"""

TEMPERATURE_INCIDENTS = f"""
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    max(temperature_c) AS peak_temperature_c
FROM (
    SELECT *, sum(opens) OVER ({SERIES_WINDOW}) AS incident
    FROM (
        SELECT *, if(ts <= lag(ts) OVER ({SERIES_WINDOW}) + INTERVAL 40 MINUTE, 0, 1) AS opens
        FROM {_ON_TIME} JOIN {UPPER_TEMPERATURE_LIMITS} USING (sensor_id) WHERE temperature_c > limit_c))
GROUP BY sensor_id, incident"""

SENSOR_STATUS = f"""
SELECT * EXCLUDE (received_at), count(*) OVER (PARTITION BY sensor_id) AS n_readings FROM {TIMESTAMPED_READINGS}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id) = 1"""

FLATLINE_SPIKE_ALERTS = f"""
SELECT reading_id, sensor_id, ts, channel || '_zscore' AS detector FROM ({spikes(_ON_TIME)})
UNION ALL
SELECT reading_id, sensor_id, ts, 'temperature_flatline' FROM {_ON_TIME}
WINDOW last_4 AS ({SERIES_WINDOW} ROWS 3 PRECEDING)
QUALIFY count(temperature_c) OVER last_4 = 4 AND stddev_samp(temperature_c) OVER last_4 < 1e-6"""

DRIFT_ALERTS = f"""
WITH slopes AS MATERIALIZED (
    SELECT reading_id, sensor_id, ts, ts >= (SELECT max(ts)::DATE - 1 FROM readings) AS is_recent,
        unnest([{expand_template("'@'", DRIFT_CHANNELS.values())}]) AS channel,
        unnest([{expand_template("slope_@", DRIFT_CHANNELS)}]) AS slope
    FROM {with_slopes(_ON_TIME)}),
fitted AS (
    SELECT sensor_id, channel, median(slope) AS usual, greatest(mad(slope), 1e-9) AS spread
    FROM slopes WHERE NOT is_recent GROUP BY ALL)
SELECT reading_id, sensor_id, ts, channel, slope, 0.6745 * (slope - usual) / spread AS robust_z
FROM slopes JOIN fitted USING (sensor_id, channel)
WHERE is_recent AND round(abs(robust_z), 9) > 3"""

SILENCES = """
SELECT sensor_id, received_at AS last_heard_at,
    lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_at FROM readings)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 1 HOUR"""

_DRIFT_FLAGS = ", ".join(
    f"if(reading_id IN (SELECT reading_id FROM drifts WHERE channel = '{channel}'), 1, 0)"
    f" AS flag_{name}_drift"
    for name, channel in DRIFT_CHANNELS.items()
)

LIVE_RULE_FLAGS = f"""
WITH drifts AS MATERIALIZED ({DRIFT_ALERTS})
SELECT reading_id, sensor_id, ts,
    if(count(*) OVER (PARTITION BY sensor_id, ts) > 1, 1, 0) AS flag_duplicate_timestamp,
    if({expand_template("@ IS NULL", separator=" OR ")}, 1, 0) AS flag_missing_data,
    if(count(temperature_c) OVER last_4 = 4 AND stddev_samp(temperature_c) OVER last_4 < 1e-6, 1, 0)
        AS flag_temperature_flatline,
    {_DRIFT_FLAGS}
FROM {_ON_TIME} WINDOW last_4 AS ({SERIES_WINDOW} ROWS 3 PRECEDING)
QUALIFY ts >= (SELECT max(ts)::DATE - 1 FROM readings)"""
