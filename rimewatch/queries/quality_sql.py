"""SQL queries for the data quality reports."""

from rimewatch.queries.shared_sql import (
    CLEAN_READINGS,
    RUN_COLUMNS,
    SENSOR_LIMITS,
    SERIES_WINDOW,
    TIMESTAMPED_READINGS,
    by_channel,
    expand_template,
    with_run_id,
)
from rimewatch.schema import MEASUREMENTS

LOAD_SUMMARY = """
SELECT sensor_id, count(*) AS n_readings, count(*) - count(DISTINCT [ts]) AS surplus_duplicates,
    count(*) - count(ts) AS n_without_ts, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY ALL"""

DUPLICATE_GROUPS = f"""
SELECT min(reading_id) AS first_reading_id, sensor_id, ts, count(*) AS n_readings,
    count(DISTINCT ({expand_template("@", MEASUREMENTS)})) AS n_versions
FROM {CLEAN_READINGS} GROUP BY ALL HAVING count(*) > 1"""

FIRST_READINGS = f"""
SELECT * EXCLUDE (received_at) FROM {CLEAN_READINGS}
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY sensor_id, ts)"""

MISSING_CELLS = f"""
SELECT reading_id, sensor_id, ts, channel FROM {by_channel(CLEAN_READINGS)} WHERE value IS NULL"""

_WITH_NEXT = f"(SELECT *, lead(ts) OVER ({SERIES_WINDOW}) AS next_ts FROM {TIMESTAMPED_READINGS})"

DROPOUTS = f"""
SELECT sensor_id, channel, {RUN_COLUMNS}, last(next_ts ORDER BY ts, reading_id) AS recovered_ts
FROM {with_run_id(by_channel(_WITH_NEXT), "value IS NULL", "sensor_id, channel")}
WHERE state GROUP BY sensor_id, channel, run"""

FLATLINES = f"""
SELECT sensor_id, channel, {RUN_COLUMNS}, state AS stuck_value
FROM {with_run_id(by_channel(CLEAN_READINGS), "value", "sensor_id, channel")}
WHERE state IS NOT NULL GROUP BY sensor_id, channel, state, run HAVING count(*) >= 4"""

REPORTING_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM readings)
WHERE gap_end > gap_start + INTERVAL 20 MINUTE"""

DAILY_SCORECARD = f"""
SELECT sensor_id, ts::DATE AS ts_date, count(*) AS n_readings,
    count(*) - count(DISTINCT ts) AS surplus_duplicates,
    count(*) FILTER ({expand_template("@ IS NULL", separator=" OR ")}) AS n_incomplete,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late,
    count(DISTINCT time_bucket(INTERVAL 15 MINUTE, ts)) / 96 AS coverage
FROM {TIMESTAMPED_READINGS} GROUP BY ALL"""

LIMIT_BREACHES = f"""
SELECT reading_id, sensor_id, ts, limit_id, channel, value,
    if(value < low_limit, 'low', 'high') AS side,
    if(value < low_limit, low_limit, high_limit) AS limit_value
FROM {by_channel(CLEAN_READINGS)} JOIN {SENSOR_LIMITS} USING (sensor_id, channel)
WHERE value < low_limit OR value > high_limit"""
