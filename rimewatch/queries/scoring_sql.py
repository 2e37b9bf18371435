"""SQL queries that evaluate predictions against labels."""

from rimewatch.queries.shared_sql import (
    CLEAN_READINGS,
    DRIFT_CHANNELS,
    RULE_NAMES,
    RUN_COLUMNS,
    SCORED_SLOPES,
    SERIES_WINDOW,
    VERDICTS,
    by_channel,
    expand_template,
    with_run_id,
    z_score,
)
from rimewatch.schema import CHART_CHANNELS

_LABEL_JOIN_CONDITION = "r.sensor_id = l.sensor_id AND r.ts IS NOT DISTINCT FROM l.ts"


def _join_labels_sql(relation: str) -> str:
    return f"""(
    SELECT r.*, l.label_id, if(l.is_anomaly = 1, 1, 0) AS is_anomaly, l.anomaly_type
    FROM {relation} r LEFT JOIN (
        SELECT * FROM reading_labels
        QUALIFY label_id = min(label_id) OVER (PARTITION BY sensor_id, ts)) l ON {_LABEL_JOIN_CONDITION})"""


def _metrics_sql(prediction_expr: str) -> str:
    return f"""
    count(*) FILTER (is_anomaly = 0 AND ({prediction_expr}) IS NOT TRUE) AS tn,
    count(*) FILTER (is_anomaly = 0 AND ({prediction_expr})) AS fp,
    count(*) FILTER (is_anomaly = 1 AND ({prediction_expr}) IS NOT TRUE) AS fn,
    count(*) FILTER (is_anomaly = 1 AND ({prediction_expr})) AS tp,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""


def _unpivot_detectors_sql(relation: str) -> str:
    return f"""(
    SELECT *, unnest([{expand_template("'@'", RULE_NAMES)}]) AS detector,
        unnest([{expand_template("flag_@", RULE_NAMES)}]) = 1 AS fired,
        {expand_template("flag_@", RULE_NAMES, " + ")} = 1 AS alone
    FROM {relation})"""


LABELLED_VERDICTS = _join_labels_sql(VERDICTS)

_FAULT_TYPES = f"""(
    SELECT *, unnest(string_split(coalesce(nullif(anomaly_type, ''), 'unknown'), '|'))
        AS single_type
    FROM {LABELLED_VERDICTS} WHERE is_anomaly = 1)"""

LABELLED_READINGS = f"""
SELECT reading_id, sensor_id, ts, label_id, is_anomaly, anomaly_type FROM {_join_labels_sql("readings")}"""

LABEL_COVERAGE = f"""
SELECT coalesce(r.sensor_id, l.sensor_id) AS sensor_id,
    coalesce(sum(r.n), 0)::BIGINT AS n_readings, coalesce(sum(l.n), 0)::BIGINT AS n_labels,
    sum(if(l.n IS NULL, r.n, 0))::BIGINT AS n_unlabelled,
    sum(if(r.n IS NULL, l.n, 0))::BIGINT AS n_orphan_labels,
    count(*) FILTER (l.clash) AS n_conflicts
FROM (SELECT sensor_id, ts, count(*) AS n FROM readings GROUP BY ALL) r
FULL JOIN (
    SELECT sensor_id, ts, count(*) AS n, list_has_all(list(is_anomaly), [0, 1]) AS clash
    FROM reading_labels GROUP BY ALL) l ON {_LABEL_JOIN_CONDITION}
GROUP BY ALL"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(reading_id) AS n_readings
FROM (VALUES (0, 0, 'Normal', 'Normal'), (0, 1, 'Normal', 'Anomaly'),
             (1, 0, 'Anomaly', 'Normal'), (1, 1, 'Anomaly', 'Anomaly'))
    cells(is_anomaly, predicted_anomaly, actual, predicted)
LEFT JOIN {LABELLED_VERDICTS} USING (is_anomaly, predicted_anomaly) GROUP BY ALL"""

CLASS_REPORT = f"""
WITH counts AS (
    SELECT row_name, sum(n_readings) FILTER (actual = row_name AND predicted = row_name) AS hits,
        sum(n_readings) FILTER (predicted = row_name) AS claimed,
        sum(n_readings) FILTER (actual = row_name) AS n
    FROM (SELECT *, unnest(['Normal', 'Anomaly']) AS row_name FROM ({CONFUSION_MATRIX}))
    GROUP BY ALL),
classes AS MATERIALIZED (
    SELECT *, hits / greatest(claimed, 1) AS p, hits / greatest(n, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS w
    FROM counts)
SELECT row_name, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(n), 1), sum(n)::BIGINT
    FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(w * p), sum(w * r), sum(w * f), sum(n)::BIGINT FROM classes"""

FACILITY_METRICS = f"""
SELECT facility, {_metrics_sql("predicted_anomaly = 1")} FROM {LABELLED_VERDICTS} GROUP BY facility"""

RECALL_BY_TYPE = f"""
SELECT single_type, count(*) AS total_points, count(*) FILTER (predicted_anomaly = 1) AS caught,
    total_points - caught AS missed,
    round_even(1000 * caught / total_points, 0) / 10 AS catch_rate_pct
FROM {_FAULT_TYPES} GROUP BY single_type"""

FALSE_POSITIVES = f"""
SELECT reading_id, sensor_id, ts, flagged_by FROM {LABELLED_VERDICTS}
WHERE is_anomaly = 0 AND predicted_anomaly = 1"""

OVERLAY_POINTS = f"""
SELECT reading_id, sensor_id, ts, channel, value, is_anomaly AS labelled,
    predicted_anomaly AS detected
FROM {by_channel(LABELLED_VERDICTS, CHART_CHANNELS)}"""

DETECTION_DELAYS = f"""
SELECT sensor_id, {RUN_COLUMNS}, count(*) FILTER (predicted_anomaly = 1) AS n_caught,
    (epoch_us(min(ts) FILTER (predicted_anomaly = 1)) - epoch_us(min(ts))) // 1000000
        AS delay_seconds
FROM {with_run_id(LABELLED_VERDICTS, "is_anomaly")} WHERE state = 1 GROUP BY sensor_id, run"""

DETECTOR_COMPARISON = f"""
SELECT detector, {_metrics_sql("fired")},
    count(*) FILTER (fired AND alone AND is_anomaly = 1) AS sole_tp,
    count(*) FILTER (fired AND alone AND is_anomaly = 0) AS sole_fp
FROM {_unpivot_detectors_sql(LABELLED_VERDICTS)} GROUP BY detector"""

CATCHES_BY_TYPE = f"""
SELECT single_type, detector, count(*) AS total_points, count(*) FILTER (fired) AS caught
FROM {_unpivot_detectors_sql(_FAULT_TYPES)} GROUP BY ALL"""

DRIFT_THRESHOLD_SWEEP = f"""
SELECT threshold, {_metrics_sql("round(score, 9) > threshold")}
FROM (
    SELECT is_anomaly, greatest({expand_template("abs(robust_z_@)", DRIFT_CHANNELS)}) AS score,
        unnest(range(4, 13)) / 2 AS threshold
    FROM {_join_labels_sql(SCORED_SLOPES)})
GROUP BY threshold"""

_MAX_ABS_Z = expand_template(
    f"""
    SELECT sensor_id, ts, @ AS window_rows,
        greatest({expand_template(f"abs({z_score('@', 'around', 3)})")}) AS score
    FROM {CLEAN_READINGS}
    WINDOW around AS ({SERIES_WINDOW} ROWS BETWEEN @ // 2 PRECEDING AND @ // 2 - 1 FOLLOWING)""",
    (8, 16, 32, 96),
    " UNION ALL ",
)

ZSCORE_WINDOW_SWEEP = f"""
SELECT window_rows, threshold, {_metrics_sql("round(score, 9) > threshold")}
FROM (SELECT *, unnest([2, 2.5, 3])::DOUBLE AS threshold FROM {_join_labels_sql(f"({_MAX_ABS_Z})")})
GROUP BY window_rows, threshold"""
