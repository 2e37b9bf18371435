"""SQL queries for drift slopes, cycle periods and classical decomposition."""

from rimewatch.queries.baselines_sql import INTERPOLATED_GRID
from rimewatch.queries.shared_sql import (
    DRIFT_CHANNELS,
    RUN_COLUMNS,
    SCORED_SLOPES,
    TIMESTAMPED_READINGS,
    by_channel,
    expand_template,
    with_run_id,
)
from rimewatch.schema import WEAR_CHANNELS

DRIFT_SCORES = f"""
SELECT reading_id, sensor_id, ts, {expand_template("slope_@, robust_z_@", DRIFT_CHANNELS)}
FROM {SCORED_SLOPES}"""

_SCORES_BY_CHANNEL = f"""(
    SELECT *, unnest([{expand_template("'@'", DRIFT_CHANNELS.values())}]) AS channel,
        unnest([{expand_template("slope_@", DRIFT_CHANNELS)}]) AS slope,
        round(unnest([{expand_template("robust_z_@", DRIFT_CHANNELS)}]), 9) AS score
    FROM {SCORED_SLOPES})"""
_DIRECTION = "CASE WHEN score > 3 THEN 'up' WHEN score < -3 THEN 'down' END"

SUSTAINED_DRIFTS = f"""
SELECT sensor_id, channel, state AS direction, {RUN_COLUMNS},
    if(state = 'up', max(slope), min(slope)) AS peak_slope
FROM {with_run_id(_SCORES_BY_CHANNEL, _DIRECTION, "sensor_id, channel")}
WHERE state IS NOT NULL GROUP BY sensor_id, channel, state, run HAVING count(*) >= 4"""

DAILY_DRIFT_RATES = f"""
SELECT sensor_id, channel, ts::DATE AS ts_date, count(*) AS n_values,
    if(min(value) < max(value), regr_slope(value, hours), 0) AS slope_per_hour,
    if(min(value) < max(value), corr(value, hours) ** 2, NULL) AS r_squared
FROM (SELECT *, epoch_us(ts::TIME) / 3.6e9 AS hours FROM {by_channel(TIMESTAMPED_READINGS, WEAR_CHANNELS)})
WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ts) >= 12"""

CYCLE_PERIODS = f"""
WITH centred AS MATERIALIZED (
    SELECT sensor_id, slot_start, count(*) OVER sensor AS n_slots,
        power - avg(power) OVER sensor AS d, var_pop(power) OVER sensor * n_slots AS squares
    FROM (SELECT *, power_consumption_kwh AS power FROM ({INTERPOLATED_GRID}))
    WHERE power IS NOT NULL WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY n_slots >= 48 AND stddev_samp(power) OVER sensor > 1e-9)
SELECT a.sensor_id, a.n_slots, k::INT AS period_slots, sum(a.d * b.d / a.squares) AS autocorrelation
FROM (SELECT *, unnest(range(4, 17)) AS k FROM centred) a
JOIN centred b ON b.sensor_id = a.sensor_id AND b.slot_start = a.slot_start + k * INTERVAL 15 MINUTE
GROUP BY a.sensor_id, a.n_slots, k
QUALIFY row_number() OVER (
    PARTITION BY a.sensor_id ORDER BY round(autocorrelation, 9) DESC, k) = 1"""

CLASSICAL_DECOMPOSITION = f"""
WITH trends AS MATERIALIZED (
    SELECT sensor_id, channel, slot_start, slot_start::TIME AS phase, value AS observed,
        (sum(value) OVER (series ROWS BETWEEN 48 PRECEDING AND 48 FOLLOWING)
            - (lag(value, 48) OVER series + lead(value, 48) OVER series) / 2) / 96 AS trend
    FROM {by_channel(f"({INTERPOLATED_GRID})", WEAR_CHANNELS)} WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_id, channel ORDER BY slot_start)
    QUALIFY count(*) OVER (PARTITION BY sensor_id, channel) >= 192),
phases AS (
    SELECT sensor_id, channel, phase, avg(observed - trend)
        - avg(avg(observed - trend)) OVER (PARTITION BY sensor_id, channel) AS seasonal
    FROM trends GROUP BY sensor_id, channel, phase)
SELECT * EXCLUDE (phase), observed - trend - seasonal AS residual
FROM trends JOIN phases USING (sensor_id, channel, phase)"""
