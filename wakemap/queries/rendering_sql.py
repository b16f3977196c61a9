"""DuckDB equivalents of the ``rendering`` queries. Each segment is fully rasterised before pixels are filtered."""

from wakemap.queries.inputs import ALL_WATERS, HARBOUR, MAINLAND
from wakemap.queries.inputs_sql import (
    CELLS,
    GEO_TRACKS,
    LATEST_RECORD_IDS,
    RAW_TRACKS,
    REGIONS,
    cover,
    pixel_distances_sql,
    haversine_sql,
    segment_hits_sql,
    in_cover_sql,
    x_to_tx,
    y_to_ty,
    x_to_u,
    y_to_v,
    lon_to_x,
    lat_to_y,
)

RENDER_CATEGORY_COUNTS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, category, count(*) AS hits FROM {segment_hits_sql("raw_segments", 10)} WHERE {in_cover_sql(ALL_WATERS, 10)}
GROUP BY ALL
"""

RENDER_LINE_COUNTS = f"""
WITH RECURSIVE {GEO_TRACKS}
SELECT gx, gy, count(*) AS hits FROM {segment_hits_sql("geo_segments", 5)} WHERE {in_cover_sql(MAINLAND, 5)} GROUP BY ALL
"""

RENDER_COVERAGE = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, 1 - min(distance) AS coverage FROM {pixel_distances_sql("raw_segments", 7)}
WHERE {in_cover_sql(MAINLAND, 7)} GROUP BY ALL HAVING coverage >= 1e-6
"""

RENDER_REGION_OVERRIDE = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT 'tile_10_' || gx // 1024 || '_' || gy // 1024 AS tile_name, category,
    (1023 - gy % 1024)::INT AS cell_row, (gx % 1024)::INT AS cell_col, count(*) AS hits
FROM {segment_hits_sql("raw_segments", 10)} WHERE {in_cover_sql(HARBOUR, 10)} GROUP BY ALL
"""

_FIRST_TX, _LAST_TX, _FIRST_TY, _LAST_TY = cover(None, "zoom")

RENDER_ALL_REGIONS = f"""
WITH RECURSIVE {RAW_TRACKS}, {REGIONS},
covers AS (
    SELECT region_id, zoom, {_FIRST_TX} AS first_tx, {_LAST_TX} AS last_tx, {_FIRST_TY} AS first_ty,
        {_LAST_TY} AS last_ty
    FROM regions),
nearby AS (
    SELECT covers.*, x0, y0, x1, y1, opens_line FROM raw_segments JOIN covers
    ON {x_to_tx("least(x0, x1)", "zoom")} <= last_tx AND {x_to_tx("greatest(x0, x1)", "zoom")} >= first_tx
        AND {y_to_ty("greatest(y0, y1)", "zoom")} <= last_ty AND {y_to_ty("least(y0, y1)", "zoom")} >= first_ty),
pixels AS (
    SELECT region_id, zoom, gx, gy, count(*) AS hits FROM {segment_hits_sql("nearby", "zoom")}
    WHERE gx // 1024 BETWEEN first_tx AND last_tx AND gy // 1024 BETWEEN first_ty AND last_ty GROUP BY ALL)
SELECT region_id, zoom, (gx // 1024)::INT AS tx, (gy // 1024)::INT AS ty,
    count(*) AS pixels, sum(hits)::BIGINT AS hits, max(hits) AS max_hits
FROM pixels GROUP BY ALL
"""

RENDER_WITHOUT_JUMPS = f"""
WITH RECURSIVE {RAW_TRACKS},
kept AS (
    SELECT x0, y0, x1, y1,
        lag(segment_no) OVER (PARTITION BY id, line_no ORDER BY segment_no)
        IS DISTINCT FROM segment_no - 1 AS opens_line
    FROM raw_segments WHERE {haversine_sql("lon0", "lat0", "lon1", "lat1")} <= 50000 AND abs(lon1 - lon0) <= 180)
SELECT gx, gy, count(*) AS hits FROM {segment_hits_sql("kept", 7)} GROUP BY ALL
"""

COVERAGE_FAIR_WIDTH = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, sum(greatest(0, 1 - distance)) / sqrt(2) AS density
FROM (SELECT id, gx, gy, min(distance) AS distance FROM {pixel_distances_sql("raw_segments", 7)} GROUP BY ALL)
WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL HAVING density >= 1e-6
"""

COVERAGE_BY_CATEGORY_PYRAMID = f"""
WITH RECURSIVE {GEO_TRACKS},
base AS (
    SELECT gx, gy, category, least(1, 1.5e0 - min(distance)) AS coverage FROM {pixel_distances_sql("geo_segments", 5)}
    WHERE {in_cover_sql(MAINLAND, 5)} GROUP BY ALL HAVING coverage >= 1e-6)
SELECT (5 - depth)::INT AS zoom, gx >> depth AS gx, gy >> depth AS gy, category, sum(coverage) AS coverage
FROM (SELECT *, unnest(range(6)) AS depth FROM base) GROUP BY 1, 2, 3, 4
"""

LINE_WIDTH_MASS_REPORT = f"""
WITH RECURSIVE {GEO_TRACKS},
lengths AS (
    SELECT category,
        sum(sqrt(pow({x_to_u("x1", 7)} - {x_to_u("x0", 7)}, 2) + pow({y_to_v("y1", 7)} - {y_to_v("y0", 7)}, 2))) AS length_px
    FROM geo_segments GROUP BY ALL),
aliased AS (SELECT category, count(*) AS hits FROM {segment_hits_sql("geo_segments", 7)} GROUP BY ALL),
smooth AS (
    SELECT category, sum(greatest(0, 1 - distance)) AS mass_1
    FROM (SELECT id, category, gx, gy, min(distance) AS distance FROM {pixel_distances_sql("geo_segments", 7)} GROUP BY ALL)
    WHERE least(gx, gy) >= 0 AND greatest(gx, gy) < 1024 << 7 GROUP BY ALL)
SELECT category, length_px, hits, mass_1, mass_1 / sqrt(2) AS mass_071,
    hits / nullif(length_px, 0) AS hits_per_px, mass_071 / nullif(length_px, 0) AS mass_per_px
FROM lengths JOIN aliased USING (category) JOIN smooth USING (category)
"""

TRANSIT_COUNTS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, count(*) AS hits, count(DISTINCT track_id) AS tracks, count(DISTINCT vessel_id) AS vessels
FROM {segment_hits_sql("raw_segments", 7)} WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL
"""

FLOW_DIRECTION_MAP = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, count(*) FILTER (is_level AND x1 > x0) AS eastbound, count(*) FILTER (is_level AND x1 < x0) AS westbound,
    count(*) FILTER (NOT is_level AND y1 > y0) AS northbound, count(*) FILTER (NOT is_level AND y1 < y0) AS southbound
FROM (SELECT *, abs(x1 - x0) >= abs(y1 - y0) AS is_level FROM {segment_hits_sql("raw_segments", 7)})
WHERE step > 0 AND {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL
"""

YEAR_CHANGE_MAP = f"""
WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS},
last_year AS (
    SELECT gx, gy, count(*) AS b FROM {segment_hits_sql("geo_segments", 7)} WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL),
this_year AS (
    SELECT gx, gy, count(*) AS a FROM {segment_hits_sql("raw_segments", 7)} WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL)
SELECT gx, gy, coalesce(b, 0) AS hits_before, coalesce(a, 0) AS hits_after,
    (a / sum(a) OVER ()) / (b / sum(b) OVER ()) AS share_ratio,
    CASE WHEN b IS NULL THEN 'new' WHEN a IS NULL THEN 'gone' ELSE 'kept' END AS trend
FROM last_year FULL JOIN this_year USING (gx, gy)
"""

MONTHLY_DENSITY = f"""
WITH RECURSIVE {RAW_TRACKS},
layers AS (
    SELECT coalesce(strftime(make_timestamp(epoch_us(start_time)), '%Y-%m'), 'unknown') AS start_month, gx, gy,
        count(*) AS hits
    FROM {segment_hits_sql("raw_segments", 5)} WHERE {in_cover_sql(ALL_WATERS, 5)} GROUP BY ALL)
SELECT *, least(1, ln(1 + hits) / ln(1 + (SELECT quantile_cont(hits, 0.98e0) FROM layers))) AS shade FROM layers
"""

APPLY_TRACK_CORRECTIONS = f"""
WITH RECURSIVE {RAW_TRACKS},
published AS (
    SELECT id FROM raw_rows QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY received_at, record_id) = 1),
weighted AS (SELECT *, (id IN {LATEST_RECORD_IDS})::INT - (id IN (FROM published))::INT AS weight FROM raw_segments)
SELECT gx, gy, category, sum(weight)::BIGINT AS delta FROM {segment_hits_sql("weighted", 10)}
WHERE {in_cover_sql(ALL_WATERS, 10)} GROUP BY ALL HAVING delta != 0
"""

MERGE_COUNTS_INTO_STORE = f"""
WITH RECURSIVE {RAW_TRACKS}, {CELLS},
drawn AS (
    SELECT gx, gy, category, count(*) AS new_hits FROM {segment_hits_sql("raw_segments", 7)}
    WHERE {in_cover_sql(ALL_WATERS, 7)} GROUP BY ALL)
SELECT gx, gy, category, coalesce(hits, 0) AS old_hits, old_hits + coalesce(new_hits, 0) AS hits
FROM (SELECT * FROM counts WHERE zoom = 7) FULL JOIN drawn USING (gx, gy, category)
"""

# Hits per track and tile: the population that ``preview_density_sampled`` samples from.
TRACK_HITS_PER_TILE = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, (gx // 1024)::INT AS tx, (gy // 1024)::INT AS ty, count(*) AS hits
FROM {segment_hits_sql("raw_segments", 5)} WHERE {in_cover_sql(ALL_WATERS, 5)} GROUP BY ALL
"""

# Only rasterise segments whose bounding box is within a kilometre of the harbour.
_HARBOUR_SEGMENTS = f"""(SELECT * FROM raw_segments
    WHERE greatest(x0, x1) > {lon_to_x(HARBOUR.west)} - 1000 AND least(x0, x1) < {lon_to_x(HARBOUR.east)} + 1000
      AND greatest(y0, y1) > {lat_to_y(HARBOUR.south)} - 1000 AND least(y0, y1) < {lat_to_y(HARBOUR.north)} + 1000)"""

HARBOUR_DETAIL_PYRAMID = f"""
WITH RECURSIVE {RAW_TRACKS},
base AS (
    SELECT gx, gy, category, count(*) AS hits FROM {segment_hits_sql(_HARBOUR_SEGMENTS, 16)} WHERE {in_cover_sql(HARBOUR, 16)}
    GROUP BY ALL),
levels AS (
    SELECT zoom::INT AS zoom, gx >> (16 - zoom) AS x, gy >> (16 - zoom) AS y, category, sum(hits)::BIGINT AS n
    FROM base, range(17) AS zooms(zoom) GROUP BY 1, 2, 3, 4)
SELECT zoom, (x // 1024)::INT AS tx, (y // 1024)::INT AS ty, category,
    count(*) AS pixels, sum(n)::BIGINT AS hits, max(n) AS max_hits,
    first(x ORDER BY n DESC, y, x) AS peak_gx, first(y ORDER BY n DESC, y, x) AS peak_gy
FROM levels GROUP BY ALL
"""
