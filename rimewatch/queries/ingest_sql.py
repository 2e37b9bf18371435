"""Reference SQL for the file ingestion queries."""

from rimewatch.queries.shared_sql import TIMESTAMPED_READINGS, expand_template
from rimewatch.schema import CHANNELS, MEASUREMENTS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_READING_COLUMNS = ("ts", "sensor_id", "facility", *MEASUREMENTS)
_LABEL_COLUMNS = ("ts", "sensor_id", "is_anomaly", "anomaly_type")


def _parsed_lines_sql(files_table: str, columns: tuple[str, ...]) -> str:
    """Build SQL that extracts ``columns`` as strings and validates each CSV line and its header."""
    return rf"""(
    WITH lines AS (
        SELECT file_id, file_name, uploaded_at, coalesce(content, '') = '' AS is_empty,
            unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
        FROM (
            SELECT *, regexp_split_to_array(
                regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n') AS parts
            FROM {files_table})),
    split AS (
        SELECT *, regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AS well_quoted,
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] AS fields
        FROM lines),
    headers AS (
        SELECT file_id, fields AS names, well_quoted
            AND {expand_template("len([f FOR f IN fields IF f = '@']) = 1", columns, " AND ")} AS good_header
        FROM split WHERE line_no = 1)
    SELECT *, {expand_template("nullif(fields[list_position(names, '@')], '') AS @", columns)},
        good_header AND line_no > 1 AND well_quoted AND len(fields) = len(names)
        AND sensor_id IS NOT NULL
        AND (ts IS NULL OR regexp_full_match(ts,
            '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            AND ts NOT LIKE '0000%' AND try_cast(ts AS TIMESTAMP) IS NOT NULL) AS sound
    FROM split JOIN headers USING (file_id))"""


_IS_NUMBER = r"""(@ IS NULL OR @ = 'NaN'
    OR regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND coalesce(isfinite(try_cast(@ AS DOUBLE)), false))"""

_READING_LINES = rf"""(
    SELECT *, sound AND {expand_template(_IS_NUMBER, CHANNELS, " AND ")}
        AND (door_status IS NULL OR regexp_full_match(door_status, '[+-]?\d+')
            AND try_cast(door_status AS INT) IS NOT NULL) AS accepted
    FROM {_parsed_lines_sql("reading_files", _READING_COLUMNS)})"""

UPLOADED_READINGS = f"""
SELECT file_id, line_no, uploaded_at, ts::TIMESTAMP AS ts, sensor_id, facility,
    door_status::INT AS door_status, {expand_template("nullif(@, 'NaN')::DOUBLE AS @")}
FROM {_READING_LINES} WHERE accepted"""

LOADED_READINGS = f"SELECT * EXCLUDE (uploaded_at) FROM ({UPLOADED_READINGS})"

LOADED_LABELS = f"""
SELECT file_id, line_no, ts::TIMESTAMP AS ts, sensor_id, is_anomaly::INT AS is_anomaly, anomaly_type
FROM {_parsed_lines_sql("label_files", _LABEL_COLUMNS)}
WHERE sound AND coalesce(is_anomaly, '0') IN ('0', '1')"""

FILE_AUDIT = f"""
SELECT file_id, file_name,
    CASE WHEN is_empty THEN 'empty' WHEN good_header THEN 'loaded' ELSE 'bad_header' END AS status,
    count(*) FILTER (line_no > 1 AND line <> '') AS n_lines,
    count(*) FILTER (accepted) AS n_accepted,
    n_lines - n_accepted AS n_rejected,
    n_accepted - count(DISTINCT (sensor_id, try_cast(ts AS TIMESTAMP))) FILTER (accepted)
        AS surplus_duplicates
FROM {_READING_LINES} GROUP BY file_id, file_name, status"""

BACKFILLED_HISTORY = f"""
SELECT sensor_id, ts, facility, {expand_template("@", MEASUREMENTS)}, origin
FROM (
    SELECT *, 'collector' AS origin FROM {TIMESTAMPED_READINGS}
    UNION ALL BY NAME SELECT *, 'file' AS origin FROM ({LOADED_READINGS}) WHERE ts IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts ORDER BY origin, reading_id, file_id, line_no) = 1"""
