"""DuckDB reference queries for ``feed``."""

from wakemap.queries.inputs_sql import CATEGORY, FIXES, haversine_sql, x_to_gx, y_to_gy

_PIXEL_COLUMNS = f"{x_to_gx('x', 7)} AS gx, {y_to_gy('y', 7)} AS gy"
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)
_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

INGEST_REPORT_CSV = f"""
WITH lines AS (SELECT line_id, if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line) AS line FROM report_lines),
split AS (
    SELECT *, [if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c) FOR c IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g]]
        AS f
    FROM (SELECT *, regexp_extract(line, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS m FROM lines)),
judged AS MATERIALIZED (
    SELECT line_id, f, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(line, '{_CSV_LINE_PATTERN}') THEN 'bad_layout'
        WHEN f[1] = 'vessel_id' THEN 'header'
        WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') OR starts_with(f[2], '0000')
            OR strftime(try_strptime(f[2], '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM f[2]
            OR NOT regexp_full_match(f[3], {_DECIMAL_PATTERN}) OR NOT regexp_full_match(f[4], {_DECIMAL_PATTERN})
            OR (f[5] != '' AND NOT regexp_full_match(f[5], {_DECIMAL_PATTERN})) THEN 'bad_value'
        WHEN abs(f[3]::DOUBLE) > 90 OR abs(f[4]::DOUBLE) > 180 THEN 'out_of_range'
        ELSE 'ok' END AS status
    FROM split),
typed AS (
    SELECT line_id, f[1]::BIGINT AS vessel_id, f[2]::TIMESTAMP AS reported_at, f[3]::DOUBLE AS lat, f[4]::DOUBLE AS lon,
        nullif(f[5], '')::DOUBLE AS speed_kn, nullif(f[6], '') AS vessel_name, nullif(f[7], '') AS vessel_group
    FROM judged WHERE status = 'ok')
SELECT * EXCLUDE (f) FROM judged LEFT JOIN typed USING (line_id)
"""

BUILD_TRACKS_FROM_REPORTS = f"""
WITH {FIXES}
SELECT vessel_id, make_timestamp(min(micros)) AS start_time, make_timestamp(max(micros)) AS end_time,
    count(*) AS n_vertices,
    sum({haversine_sql("lon", "lat", "lon1", "lat1")}) FILTER (lon1 IS NOT NULL) AS ground_m,
    min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
FROM strides GROUP BY vessel_id, line_no HAVING n_vertices > 1
"""

RENDER_REPORTS_BY_REGISTRY = f"""
WITH {FIXES},
entries AS (
    SELECT * FROM vessel_registry WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vessel_id, valid_from ORDER BY entry_id DESC) = 1)
SELECT {_PIXEL_COLUMNS}, {CATEGORY} AS category, count(*) AS fixes, count(DISTINCT fixes.vessel_id) AS vessels
FROM fixes ASOF LEFT JOIN entries ON fixes.vessel_id = entries.vessel_id AND reported_at >= valid_from
GROUP BY ALL
"""

VESSEL_TIME_DENSITY = f"""
WITH {FIXES}
SELECT {_PIXEL_COLUMNS}, count(*) AS fixes, count(DISTINCT vessel_id) AS vessels,
    coalesce(sum(stride_micros), 0) / 1e6 AS dwell_s,
    avg(speed_kn) FILTER (speed_kn >= 0 AND speed_kn < 102.3e0) AS mean_speed_kn
FROM strides GROUP BY ALL
"""

ENCOUNTER_DENSITY = f"""
WITH {FIXES},
kept AS (
    SELECT vessel_id, lon, lat, {_PIXEL_COLUMNS}, floor(micros / 60e6) AS minute_no FROM fixes
    QUALIFY row_number() OVER (PARTITION BY vessel_id, minute_no ORDER BY micros) = 1),
pairs AS (
    SELECT a.*, b.vessel_id AS other_id, {haversine_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS distance
    FROM kept a JOIN kept b ON a.minute_no = b.minute_no AND a.vessel_id < b.vessel_id)
SELECT gx, gy, count(*) AS encounters, count(DISTINCT (vessel_id, other_id)) AS vessel_pairs,
    min(distance) AS min_distance_m
FROM pairs WHERE distance <= 300 GROUP BY ALL
"""

# Input pixels for ``anchorage_clusters``.
MOTIONLESS_FIXES_PER_PIXEL = f"""
WITH {FIXES}
SELECT {x_to_gx("x", 10)} AS gx, {y_to_gy("y", 10)} AS gy, count(*) AS fixes
FROM fixes WHERE speed_kn >= 0 AND speed_kn < 0.5 GROUP BY ALL
"""
