"""DuckDB reference queries for ``live``: the batch equivalent of each streaming job."""

from wakemap.queries.inputs import ALL_WATERS
from wakemap.queries.inputs_sql import (
    CELLS,
    FIXES,
    LATEST_LOG_ENTRIES,
    LATEST_RECORD_IDS,
    RAW_TRACKS,
    REGIONS,
    segment_hits_sql,
    in_cover_sql,
    x_to_tx,
    y_to_ty,
    lon_to_x,
    lat_to_y,
)

STREAM_PREPROCESS_TRACKS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT source_file, count(id) AS stored_rows, count(*) - count(id) AS quarantined_rows,
    coalesce(sum(n_vertices), 0)::BIGINT AS vertices, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax,
    max(ymax) AS ymax
FROM raw_tracks LEFT JOIN raw_valid USING (record_id, source_file) GROUP BY source_file
"""

STREAM_DENSITY_UPSERT = f"""
WITH RECURSIVE {RAW_TRACKS}, newest AS (SELECT * FROM raw_segments WHERE id IN {LATEST_RECORD_IDS})
SELECT gx, gy, category, count(*) AS hits FROM {segment_hits_sql("newest", 7)} WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL
"""

STREAM_PYRAMID_REFRESH = f"""
WITH {CELLS}
SELECT * FROM (
    SELECT zoom, tx, ty, count(*) AS pixels, sum(total)::BIGINT AS hits, max(total) AS max_total
    FROM totals GROUP BY ALL)
JOIN (SELECT zoom, tx, ty, count(DISTINCT category)::INT AS categories FROM counts GROUP BY ALL) USING (zoom, tx, ty)
"""

STREAM_HOURLY_TILE_ACTIVITY = f"""
WITH {FIXES}
SELECT date_trunc('hour', make_timestamp(epoch_us(reported_at))) AS hour_start,
    {x_to_tx(lon_to_x("lon"), 7)} AS tx, {y_to_ty(lat_to_y("lat"), 7)} AS ty, count(*) AS reports,
    count(DISTINCT vessel_id) AS vessels,
    count(*) FILTER (epoch_us(received_at) - epoch_us(reported_at) > 600e6) AS late_reports
FROM (SELECT DISTINCT ON (report_id) * FROM reports) GROUP BY ALL
"""

STREAM_REGION_VISITS = f"""
WITH {FIXES}, {REGIONS},
seen AS (
    SELECT DISTINCT region_id, vessel_id, epoch_us(reported_at) AS micros
    FROM reports JOIN regions ON lon BETWEEN west AND east AND lat BETWEEN south AND north),
gaps AS (SELECT *, micros - lag(micros) OVER (PARTITION BY region_id, vessel_id ORDER BY micros) AS gap FROM seen),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY region_id, vessel_id ORDER BY micros) AS visit
    FROM gaps)
SELECT region_id, vessel_id, make_timestamp(min(micros)) AS first_seen, make_timestamp(max(micros)) AS last_seen,
    count(*) AS sightings
FROM numbered GROUP BY region_id, vessel_id, visit
"""

STREAM_LIVE_LINE_COUNTS = f"""
WITH {FIXES}, segments AS (SELECT * FROM strides WHERE x1 IS NOT NULL)
SELECT gx, gy, count(*) AS hits FROM {segment_hits_sql("segments", 7)} GROUP BY ALL
"""

STREAM_RUN_PROGRESS = f"""
WITH {LATEST_LOG_ENTRIES}
SELECT * FROM (
    SELECT run_id, count(*) AS tiles, count(*) FILTER (last_status = 'written') AS tiles_written,
        count(*) FILTER (last_status = 'failed') AS tiles_failed,
        count(*) FILTER (last_status = 'started') AS tiles_running
    FROM last_entries GROUP BY run_id)
JOIN (
    SELECT run_id, count(DISTINCT log_id) FILTER (status = 'failed') AS failures,
        make_timestamp(epoch_us(max(logged_at))) AS last_logged_at
    FROM tile_log GROUP BY run_id) USING (run_id)
"""
