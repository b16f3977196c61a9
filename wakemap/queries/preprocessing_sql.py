"""DuckDB reference queries for ``preprocessing``."""

from wakemap.queries.inputs_sql import (
    GEO_TRACKS,
    LATEST_RECORD_IDS,
    RAW_TRACKS,
    y_to_lat,
    x_to_lon,
    quadkey,
    x_to_tx,
    y_to_ty,
)

PREPROCESS_WKB_TRACKS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, track_id, vessel_group, n_lines, n_vertices, xmin, ymin, xmax, ymax, start_x, start_y FROM raw_valid
"""

PREPROCESS_GEOPARQUET_TRACKS = f"""
WITH RECURSIVE {GEO_TRACKS}
SELECT fid, vessel_id, vessel_group, n_lines, n_vertices, xmin, ymin, xmax, ymax, planar_m
FROM geo_valid
JOIN (SELECT id, sum(sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2))) AS planar_m FROM geo_segments GROUP BY id) USING (id)
"""

PREPROCESS_FIRST_FILES = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, source_file, n_vertices, xmin, ymin, xmax, ymax FROM raw_valid
WHERE source_file IN (SELECT DISTINCT source_file FROM raw_tracks ORDER BY source_file LIMIT 3)
"""

VALIDATE_TRACK_SHAPES = f"""
WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS}
SELECT table_name, id AS row_id, reason, n_bytes::INT AS n_bytes
FROM (SELECT 'raw_tracks' AS table_name, * FROM raw_checked UNION ALL SELECT 'geo_tracks', * FROM geo_checked)
WHERE reason IS NOT NULL
"""

TRACKS_TO_DEGREES = f"""
WITH RECURSIVE {GEO_TRACKS}
SELECT fid, n_vertices, {x_to_lon("xmin")} AS west, {y_to_lat("ymin")} AS south, {x_to_lon("xmax")} AS east,
    {y_to_lat("ymax")} AS north, {x_to_lon("end_x")} AS end_lon, {y_to_lat("end_y")} AS end_lat
FROM geo_valid
"""

SPATIAL_BUCKET_EXTENTS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT {quadkey("tx", "ty", 7)} AS quadkey, count(*) AS tracks, sum(n_vertices)::BIGINT AS vertices,
    min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM (SELECT *, {x_to_tx("(xmin + xmax) / 2", 7)} AS tx, {y_to_ty("(ymin + ymax) / 2", 7)} AS ty FROM raw_valid)
GROUP BY 1
"""

UPSERT_TRACK_STORE = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT track_id, record_id, make_timestamp(epoch_us(received_at)) AS received_at, category, n_vertices, xmin, ymin,
    xmax, ymax
FROM raw_valid WHERE id IN {LATEST_RECORD_IDS}
"""

# Sort keys for ``balanced_spatial_layout``, which may place shard boundaries anywhere in this order.
TRACK_QUADKEYS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, {quadkey("tx", "ty", 14)} AS quadkey
FROM (SELECT *, {x_to_tx("(xmin + xmax) / 2", 14)} AS tx, {y_to_ty("(ymin + ymax) / 2", 14)} AS ty FROM raw_valid)
"""
