"""Reference SQL for the incident, facility report and maintenance queries."""

from rimewatch.queries.quality_sql import LIMIT_BREACHES
from rimewatch.queries.shared_sql import (
    REASONS,
    RULE_NAMES,
    RUN_COLUMNS,
    SERIES_WINDOW,
    TIMESTAMPED_READINGS,
    VERDICTS,
    UPPER_TEMPERATURE_LIMITS,
    expand_template,
    with_run_id,
)

ANOMALY_INTERVALS = f"""
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_readings, {REASONS} AS detectors
FROM (
    SELECT sensor_id, {RUN_COLUMNS}, {expand_template("max(flag_@) AS flag_@", RULE_NAMES)}
    FROM {with_run_id(VERDICTS, "predicted_anomaly")} WHERE state = 1 GROUP BY sensor_id, run)"""

_WITH_PREVIOUS = f"(SELECT *, lag(temperature_c) OVER ({SERIES_WINDOW}) AS previous FROM {TIMESTAMPED_READINGS})"

DOOR_OPENINGS = f"""
SELECT sensor_id, {RUN_COLUMNS}, max(temperature_c) AS peak_temperature_c,
    max(temperature_c) - first(previous ORDER BY ts, reading_id) AS temperature_rise_c,
    if(max(ts) >= min(ts) + INTERVAL 30 MINUTE, 1, 0) AS left_open
FROM {with_run_id(_WITH_PREVIOUS, "door_status")} WHERE state = 1 GROUP BY sensor_id, run"""

_WITH_MINUTES = f"""(
    SELECT *, least((epoch_us(lead(ts) OVER ({SERIES_WINDOW})) - epoch_us(ts)) / 6e7, 15) AS minutes
    FROM {TIMESTAMPED_READINGS} JOIN {UPPER_TEMPERATURE_LIMITS} USING (sensor_id) WHERE temperature_c IS NOT NULL)"""

TEMPERATURE_EXCURSIONS = f"""
SELECT sensor_id, {RUN_COLUMNS}, limit_c, max(temperature_c) AS peak_temperature_c,
    sum((temperature_c - limit_c) * minutes) AS degree_minutes
FROM {with_run_id(_WITH_MINUTES, "temperature_c > limit_c")}
WHERE state GROUP BY sensor_id, limit_c, run"""

FACILITY_DAILY_REPORT = f"""
SELECT CASE grouping(facility, ts_date) WHEN 0 THEN 'day' WHEN 1 THEN 'facility' ELSE 'fleet' END
        AS scope,
    facility, ts_date, count(*) AS n_readings, count(*) FILTER (predicted_anomaly = 1) AS n_flagged,
    n_flagged / greatest(n_readings, 1) AS flagged_share, count(DISTINCT sensor_id) AS n_sensors,
    count(DISTINCT sensor_id) FILTER (predicted_anomaly = 1) AS n_flagged_sensors
FROM (SELECT *, ts::DATE AS ts_date FROM {VERDICTS} WHERE ts IS NOT NULL)
GROUP BY ROLLUP (facility, ts_date)"""

FACILITY_WIDE_EVENTS = f"""
SELECT facility, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start,
    count(DISTINCT sensor_id) AS n_sensors,
    count(DISTINCT sensor_id) FILTER (reading_id IN (SELECT reading_id FROM ({LIMIT_BREACHES})))
        AS n_affected
FROM readings WHERE ts IS NOT NULL AND facility IS NOT NULL
GROUP BY facility, slot_start HAVING n_affected >= 2 AND n_affected > n_sensors / 2"""

ATTENTION_LIST = f"""
SELECT facility, sensor_id, last_repair_at,
    count(*) FILTER (flag_pressure_drift = 1) AS n_pressure_drift,
    count(*) FILTER (flag_vibration_drift = 1) AS n_vibration_drift, count(*) AS n_drifting,
    row_number() OVER (PARTITION BY facility ORDER BY count(*) DESC, sensor_id)::INT AS priority
FROM (SELECT * EXCLUDE (facility) FROM {VERDICTS}) JOIN sensors USING (sensor_id)
LEFT JOIN (
    SELECT sensor_id, max(ended_at) AS last_repair_at FROM service_visits
    WHERE work_kind = 'repair' GROUP BY ALL) USING (sensor_id)
WHERE ts > coalesce(last_repair_at, '-infinity')
    AND 1 IN (flag_pressure_drift, flag_vibration_drift)
GROUP BY facility, sensor_id, last_repair_at QUALIFY priority <= 3"""

SERVICE_FOLLOWUP = f"""
SELECT sensor_id, first_reading_id, start_ts, end_ts,
    max(if(started_at <= end_ts AND greatest(started_at, ended_at) >= start_ts, 1, 0))
        AS during_service,
    first(visit_id ORDER BY started_at, visit_id) FILTER (follows) AS next_visit_id,
    min(epoch_us(started_at) - epoch_us(start_ts)) FILTER (follows) // 1000000 AS response_seconds
FROM (
    SELECT *, started_at BETWEEN start_ts AND end_ts + INTERVAL 24 HOUR AS follows
    FROM ({ANOMALY_INTERVALS}) LEFT JOIN service_visits USING (sensor_id))
GROUP BY ALL"""
