"""Reference SQL for the rule verdict queries."""

from rimewatch.queries.outliers_sql import SPIKES
from rimewatch.queries.scoring_sql import LABELLED_VERDICTS
from rimewatch.queries.shared_sql import (
    DRIFT_CHANNELS,
    RULE_NAMES,
    SERIES_WINDOW,
    VERDICTS,
    by_channel,
    denoised,
    expand_template,
)
from rimewatch.schema import MEASUREMENTS

RULE_VERDICTS = f"""
SELECT reading_id, sensor_id, ts, {expand_template("flag_@", RULE_NAMES)}, predicted_anomaly, flagged_by
FROM {VERDICTS}"""

RULE_AND_SPIKE_VERDICTS = f"""
SELECT reading_id, sensor_id, ts, if(spiking IS NULL, predicted_anomaly, 1) AS predicted_anomaly,
    concat_ws(', ', nullif(flagged_by, ''),
        {expand_template("CASE WHEN '@' IN spiking THEN '@_zscore' END")}) AS flagged_by
FROM {VERDICTS} LEFT JOIN (
    SELECT reading_id, list(channel) AS spiking FROM ({SPIKES}) GROUP BY ALL) USING (reading_id)"""

EXPORTED_RESULTS = f"""
SELECT reading_id, sensor_id, nullif(facility, '') AS facility, ts, {expand_template("@", MEASUREMENTS)},
    predicted_anomaly, flagged_by, is_anomaly, nullif(anomaly_type, '') AS anomaly_type
FROM {LABELLED_VERDICTS}"""

VERDICTS_BY_LOAD = f"""
SELECT reading_id, sensor_id, ts, received_at::DATE AS load_date, predicted_anomaly, flagged_by
FROM {VERDICTS}"""

_DRIFT_EVIDENCE = " UNION ALL BY NAME ".join(
    f"""SELECT reading_id, '{name}_drift' AS detector, '{channel}' AS channel, {channel} AS value,
        robust_z_{name} AS score, slope_{name} AS slope, slope_{name} - off_{name} AS usual,
        3 * greatest(median(abs(off_{name})) OVER (PARTITION BY sensor_id), 1e-9) / 0.6745 AS band
    FROM verdicts QUALIFY flag_{name}_drift = 1"""
    for name, channel in DRIFT_CHANNELS.items()
)

FLAG_EVIDENCE = f"""
WITH verdicts AS {VERDICTS}, findings AS (
    SELECT reading_id, 'duplicate_timestamp' AS detector, 'ts' AS channel,
        count(*) OVER (PARTITION BY sensor_id, ts)::DOUBLE AS score
    FROM verdicts QUALIFY score > 1
    UNION ALL BY NAME
    SELECT reading_id, 'missing_data' AS detector, channel,
        count(*) OVER (PARTITION BY reading_id) AS score
    FROM {by_channel("verdicts")} WHERE value IS NULL
    UNION ALL BY NAME
    SELECT reading_id, 'temperature_flatline' AS detector, 'temperature_c' AS channel,
        temperature_c AS value, stddev_samp(temperature_c) OVER ({SERIES_WINDOW} ROWS 3 PRECEDING) AS score
    FROM verdicts QUALIFY flag_temperature_flatline = 1
    UNION ALL BY NAME {_DRIFT_EVIDENCE})
SELECT reading_id, sensor_id, ts, flagged_by, detector, channel,
    {expand_template(denoised("@") + " AS @", ("value", "score", "slope"))},
    {denoised("usual - band")} AS low_slope, {denoised("usual + band")} AS high_slope
FROM findings JOIN verdicts USING (reading_id)"""
