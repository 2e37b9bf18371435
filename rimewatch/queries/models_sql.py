"""Reference SQL for feature scaling and the local outlier factor."""

from rimewatch.queries.shared_sql import CLEAN_READINGS, denoised, expand_template
from rimewatch.schema import FEATURES

_SCALED = denoised("(@ - avg(@) OVER sensor) / stddev_pop(@) OVER sensor")

SCALED_FEATURES = f"""
SELECT reading_id, sensor_id, ts,
    {expand_template(f"if(min(@) OVER sensor < max(@) OVER sensor, {_SCALED}, 0) AS scaled_@", FEATURES)}
FROM (
    SELECT * REPLACE ({expand_template("coalesce(@, median(@) OVER (PARTITION BY sensor_id)) AS @", FEATURES)})
    FROM {CLEAN_READINGS})
WINDOW sensor AS (PARTITION BY sensor_id)"""

DAILY_OUTLIER_FACTORS = f"""
WITH points AS MATERIALIZED (
    SELECT reading_id, sensor_id, ts, [{expand_template("scaled_@", FEATURES)}] AS point
    FROM ({SCALED_FEATURES})),
edges AS MATERIALIZED (
    SELECT a.reading_id, b.reading_id AS neighbour, list_distance(a.point, b.point) AS distance,
        row_number() OVER (
            PARTITION BY a.reading_id ORDER BY round(distance, 9), neighbour) AS place
    FROM points a JOIN points b ON a.sensor_id = b.sensor_id
        AND a.ts::DATE IS NOT DISTINCT FROM b.ts::DATE AND a.reading_id <> b.reading_id
    QUALIFY place <= 20),
radii AS (SELECT reading_id AS neighbour, max_by(distance, place) AS radius FROM edges GROUP BY 1),
densities AS (
    SELECT reading_id, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density
    FROM edges JOIN radii USING (neighbour) GROUP BY ALL),
factors AS (
    SELECT e.reading_id, avg(theirs.density / own.density) AS lof
    FROM edges e JOIN densities own ON own.reading_id = e.reading_id
    JOIN densities theirs ON theirs.reading_id = e.neighbour GROUP BY ALL)
SELECT reading_id, sensor_id, ts, lof, if(round(lof, 9) > 1.5, 1, 0) AS flag_lof
FROM points LEFT JOIN factors USING (reading_id)"""
