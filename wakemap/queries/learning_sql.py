"""DuckDB reference queries for ``learning``, and evaluation data for models with no exact expected output."""

from wakemap.queries.inputs_sql import (
    CELLS,
    GEO_TRACKS,
    RAW_TRACKS,
    x_to_gx,
    y_to_gy,
    x_to_tx,
    y_to_ty,
)

SCORE_UNUSUAL_TRACKS = f"""
WITH RECURSIVE {RAW_TRACKS}, {CELLS},
points AS (
    SELECT record_id, category, coalesce(total, 0) AS t, coalesce(hits, 0) AS c
    FROM (SELECT record_id, category, 5 AS zoom, {x_to_gx("x", 5)} AS gx, {y_to_gy("y", 5)} AS gy FROM raw_vertices)
    LEFT JOIN totals USING (zoom, gx, gy) LEFT JOIN counts USING (zoom, gx, gy, category))
SELECT record_id, category,
    avg(ln((SELECT coalesce(sum(total), 0) + 1 FROM totals WHERE zoom = 5) / (t + 1))) AS place_score,
    avg(ln((t + (SELECT count(DISTINCT category) + 1 FROM counts)) / (c + 1))) AS class_score,
    avg((t = 0)::INT) AS unseen_share
FROM points GROUP BY record_id, category
"""

TRACK_ENDS = f"WITH RECURSIVE {GEO_TRACKS} SELECT fid, start_x, start_y, end_x, end_y FROM geo_valid"

DAILY_DEPARTURES = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT {x_to_tx("start_x", 5)} AS tx, {y_to_ty("start_y", 5)} AS ty,
    make_timestamp(epoch_us(start_time))::DATE AS start_date,
    count(*) AS departures
FROM raw_valid WHERE start_time IS NOT NULL GROUP BY ALL
"""
