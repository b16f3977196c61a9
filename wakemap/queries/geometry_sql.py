"""DuckDB reference queries for ``geometry``."""

from wakemap.queries.inputs import ALL_WATERS, HARBOUR
from wakemap.queries.inputs_sql import (
    GEO_TRACKS,
    LATEST_RECORD_IDS,
    RAW_TRACKS,
    REGIONS,
    WORLD_SIZE_M,
    cover_size_sql,
    cover_tiles_sql,
    haversine_sql,
    x_to_gx,
    y_to_gy,
    in_cover_sql,
    y_to_lat,
    x_to_lon,
    cell_bounds_sql,
    x_to_tx,
    y_to_ty,
    lon_to_x,
    lat_to_y,
)


def _clip_segments_sql(segments_with_boxes: str) -> str:
    """Return SQL for segments that intersect their row's box, with the ``enter`` and ``leave`` clipping fractions."""
    x_fractions, y_fractions = (
        f"({axis}min - {axis}0) / nullif({axis}1 - {axis}0, 0), ({axis}max - {axis}0) / nullif({axis}1 - {axis}0, 0)"
        for axis in "xy"
    )
    return f"""(SELECT *, greatest(0, least({x_fractions}), least({y_fractions})) AS enter, least(1, greatest({x_fractions}), greatest({y_fractions})) AS leave
        FROM {segments_with_boxes}
        WHERE enter <= leave AND (x0 != x1 OR x0 BETWEEN xmin AND xmax) AND (y0 != y1 OR y0 BETWEEN ymin AND ymax))"""


def _touched_tiles_sql(min_zoom: int, max_zoom: int) -> str:
    """Return SQL that clips raw segments to each tile they intersect in the ``ALL_WATERS`` tile cover.

    Candidate tiles are the 3x3 neighbourhoods of points sampled along each segment.
    """
    return _clip_segments_sql(
        f"""(SELECT *, {cell_bounds_sql("tx", "ty", "(1 << zoom)")} FROM (
        SELECT DISTINCT * EXCLUDE (stop, around),
            ({x_to_tx("x0 + (x1 - x0) * stop / stops", "zoom")} + around % 3 - 1)::INT AS tx,
            ({y_to_ty("y0 + (y1 - y0) * stop / stops", "zoom")} + around // 3 - 1)::INT AS ty
        FROM (SELECT *, unnest(range(9)) AS around FROM (SELECT *, unnest(generate_series(0, stops)) AS stop FROM (
            SELECT *, floor(greatest(abs(x1 - x0), abs(y1 - y0)) / {WORLD_SIZE_M} * (1 << zoom))::BIGINT + 1 AS stops
            FROM (SELECT record_id, category, line_no, segment_no, x0, y0, x1, y1,
                unnest(generate_series({min_zoom}, {max_zoom}))::INT AS zoom FROM raw_segments)))))
        WHERE {in_cover_sql(ALL_WATERS, "zoom", "tx", "ty")})"""
    )


TRACK_VERTICES = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, line_no, vertex_no, lon, lat, x, y FROM raw_vertices
"""

TRACK_SEGMENTS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, line_no, segment_no, {x_to_gx("x0", 10)} AS gx0, {y_to_gy("y0", 10)} AS gy0,
    {x_to_gx("x1", 10)} AS gx1, {y_to_gy("y1", 10)} AS gy1, greatest(abs(gx1 - gx0), abs(gy1 - gy0)) AS n_steps,
    {haversine_sql("lon0", "lat0", "lon1", "lat1")} AS ground_m
FROM raw_segments
"""

EQUAL_AREA_DENSITY = f"""
WITH RECURSIVE {RAW_TRACKS},
placed AS (
    SELECT id, {haversine_sql("lon0", "lat0", "lon1", "lat1")} / 1000 AS whole_km,
        sqrt(2 * 298.257223563e0 - 1) / 298.257223563e0 AS e,
        [(1 - e * e) * (s / (1 - pow(e * s, 2)) + atanh(e * s) / e)
            FOR s IN [sin(radians(lat0)), sin(radians(lat1)), 1e0]] AS belts,
        [6378137 * sqrt(abs(belts[3] - belt)) / 25000 FOR belt IN belts] AS radii,
        radii[1] * sin(radians(lon0)) AS u0, -radii[1] * cos(radians(lon0)) AS v0,
        radii[2] * sin(radians(lon1)) AS u1, -radii[2] * cos(radians(lon1)) AS v1
    FROM raw_segments WHERE least(lat0, lat1) > -90),
crossings AS (
    SELECT *, list_sort([0e0, 1e0]
        || [(k - u0) / (u1 - u0) FOR k IN range(floor(least(u0, u1))::INT + 1, ceil(greatest(u0, u1))::INT)]
        || [(k - v0) / (v1 - v0) FOR k IN range(floor(least(v0, v1))::INT + 1, ceil(greatest(v0, v1))::INT)]) AS cuts
    FROM placed),
pieces AS (SELECT * EXCLUDE (cuts), unnest(cuts[:-2]) AS t0, unnest(cuts[2:]) AS t1 FROM crossings)
SELECT floor(u0 + (u1 - u0) * (t0 + t1) / 2)::BIGINT AS cell_x, floor(v0 + (v1 - v0) * (t0 + t1) / 2)::BIGINT AS cell_y,
    coalesce(vessel_group, 'unknown') AS category, sum(whole_km * (t1 - t0)) AS km, km / 625 AS km_per_km2
FROM pieces JOIN raw_valid USING (id) WHERE whole_km * (t1 - t0) > 1e-6 GROUP BY 1, 2, 3
"""

TRACKS_IN_BOX = f"""
WITH RECURSIVE {RAW_TRACKS},
boxed AS (
    SELECT *, {lon_to_x(HARBOUR.west)} AS xmin, {lat_to_y(HARBOUR.south)} AS ymin,
        {lon_to_x(HARBOUR.east)} AS xmax, {lat_to_y(HARBOUR.north)} AS ymax
    FROM raw_segments)
SELECT record_id, category, n_vertices, xmin, ymin, xmax, ymax FROM raw_valid
WHERE id IN (SELECT id FROM {_clip_segments_sql("boxed")})
"""

_BOUNDS_AGGREGATES = "count(*) AS tracks, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax"

TOTAL_BOUNDS = f"""
WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS}
SELECT *, {x_to_lon("xmin")} AS west, {y_to_lat("ymin")} AS south, {x_to_lon("xmax")} AS east, {y_to_lat("ymax")} AS north
FROM (SELECT 'raw_tracks' AS table_name, {_BOUNDS_AGGREGATES} FROM raw_valid
    UNION ALL SELECT 'geo_tracks', {_BOUNDS_AGGREGATES} FROM geo_valid)
"""

REGION_EXTENT_OVERLAPS = f"""
WITH RECURSIVE {GEO_TRACKS}, {REGIONS},
boxes AS (
    SELECT region_id, {lon_to_x("west")} AS l, {lat_to_y("south")} AS b, {lon_to_x("east")} AS r, {lat_to_y("north")} AS t FROM regions)
SELECT region_id, fid, xmin >= l AND xmax <= r AND ymin >= b AND ymax <= t AS inside
FROM geo_valid JOIN boxes ON xmin < r AND xmax > l AND ymin < t AND ymax > b
"""

REGION_TILE_COVER = f"""
WITH {REGIONS}, requests AS (SELECT * REPLACE (unnest(generate_series(0, zoom))::INT AS zoom) FROM regions)
SELECT region_id, zoom, tx, ty, 'tile_' || zoom || '_' || tx || '_' || ty AS tile_name,
    {cell_bounds_sql("tx", "ty", "(1 << zoom)")}
FROM {cover_tiles_sql("requests")}
"""

TRACK_TILE_JOIN = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT record_id, tx, ty, count(*) AS segments FROM {_touched_tiles_sql(10, 10)} GROUP BY ALL
"""

TRACK_LENGTH_BY_TILE = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT tx, ty, category, sum((leave - enter) * sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2))) AS planar_m
FROM {_touched_tiles_sql(10, 10)}
WHERE NOT (x0 = xmax AND x1 = xmax) AND NOT (y0 = ymin AND y1 = ymin)
GROUP BY ALL HAVING planar_m >= 0.01e0
"""

OCCUPANCY_REPORT = f"""
WITH RECURSIVE {RAW_TRACKS},
occupied AS (SELECT zoom, count(DISTINCT (tx, ty)) AS tiles FROM {_touched_tiles_sql(5, 14)} GROUP BY zoom)
SELECT zoom, {cover_size_sql(ALL_WATERS, "zoom")} AS cover_tiles, coalesce(tiles, 0) AS occupied_tiles,
    occupied_tiles / cover_tiles AS occupancy, {WORLD_SIZE_M} / (1024 << zoom) AS pixel_m
FROM (SELECT unnest(generate_series(5, 14))::INT AS zoom) LEFT JOIN occupied USING (zoom)
"""

ADAPTIVE_TILE_SPLIT = f"""
WITH RECURSIVE {RAW_TRACKS},
tiles AS MATERIALIZED (
    SELECT zoom, {x_to_tx("x", "zoom")} AS tx, {y_to_ty("y", "zoom")} AS ty, count(*) AS vertices,
        count(DISTINCT id) AS tracks
    FROM (SELECT id, x, y, unnest(range(15))::INT AS zoom FROM raw_vertices) GROUP BY ALL),
tree AS (
    SELECT * FROM tiles WHERE zoom = 0
    UNION ALL
    SELECT child.* FROM tree JOIN tiles child
        ON child.zoom = tree.zoom + 1 AND child.tx // 2 = tree.tx AND child.ty // 2 = tree.ty
    WHERE tree.vertices > 1000)
SELECT * FROM tree WHERE vertices <= 1000 OR zoom = 14
"""

GATE_CROSSINGS = f"""
WITH RECURSIVE {RAW_TRACKS},
usable_gates AS MATERIALIZED (
    SELECT * FROM count_gates
    WHERE abs(lon1) <= 180 AND abs(lon2) <= 180 AND abs(lat1) <= 85 AND abs(lat2) <= 85
        AND (lon1, lat1) != (lon2, lat2)),
gates AS (
    SELECT gate_id, {lon_to_x("lon1")} AS ax, {lat_to_y("lat1")} AS ay, {lon_to_x("lon2")} - ax AS dx, {lat_to_y("lat2")} - ay AS dy
    FROM usable_gates),
crossings AS (
    SELECT *, dx * (y1 - ay) - dy * (x1 - ax) >= 0 AS ends_left
    FROM raw_segments JOIN gates ON (dx * (y0 - ay) - dy * (x0 - ax) >= 0) != (dx * (y1 - ay) - dy * (x1 - ax) >= 0)
    WHERE ((x0 - ax) * (y1 - y0) - (y0 - ay) * (x1 - x0)) / (dx * (y1 - y0) - dy * (x1 - x0)) BETWEEN 0 AND 1)
SELECT gate_id, category, count(*) FILTER (ends_left) AS to_left, count(*) FILTER (NOT ends_left) AS to_right,
    count(DISTINCT track_id) AS tracks, count(DISTINCT vessel_id) AS vessels
FROM crossings GROUP BY ALL
"""

# The exact counts that ``distinct_vessels_pyramid_approx`` estimates.
EXACT_VESSELS_PER_TILE = f"""
WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS},
points AS (SELECT vessel_id, x, y FROM raw_vertices UNION ALL SELECT vessel_id, x, y FROM geo_vertices)
SELECT zoom, {x_to_tx("x", "zoom")} AS tx, {y_to_ty("y", "zoom")} AS ty, count(*) AS vertices,
    count(DISTINCT vessel_id) AS vessels
FROM (SELECT *, unnest(range(11))::INT AS zoom FROM points WHERE vessel_id IS NOT NULL) GROUP BY ALL
"""

REGION_FLOW_MATRIX = f"""
WITH RECURSIVE {RAW_TRACKS}, {REGIONS},
trips AS (
    SELECT id, vessel_id, category, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
        first(lon ORDER BY line_no, vertex_no) AS lon0, first(lat ORDER BY line_no, vertex_no) AS lat0,
        last(lon ORDER BY line_no, vertex_no) AS lon1, last(lat ORDER BY line_no, vertex_no) AS lat1
    FROM raw_valid_points WHERE id IN {LATEST_RECORD_IDS} GROUP BY ALL)
SELECT a.region_id AS origin_id, b.region_id AS destination_id, category, count(*) AS trips,
    count(DISTINCT vessel_id) AS vessels, quantile_cont(seconds, 0.5) FILTER (seconds >= 0) AS median_seconds
FROM trips
JOIN regions AS a ON lon0 BETWEEN a.west AND a.east AND lat0 BETWEEN a.south AND a.north
JOIN regions AS b ON lon1 BETWEEN b.west AND b.east AND lat1 BETWEEN b.south AND b.north
GROUP BY ALL
"""
