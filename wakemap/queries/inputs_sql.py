"""Shared SQL expressions and input table definitions for the DuckDB reference queries.

The table constants are common table expressions for a ``WITH RECURSIVE`` clause. The queries favour obvious
correctness over performance, and share no logic with the Spark code that they validate.
"""

from wakemap.canvas import Box

WORLD_SIZE_M = "(2 * pi() * 6378137e0)"
CATEGORY = "coalesce(vessel_group, 'unknown')"


def lon_to_x(lon: str | float) -> str:
    """Return SQL that projects a longitude to Web Mercator metres."""
    return f"(6378137e0 * radians(({lon})::DOUBLE))"


def lat_to_y(lat: str | float) -> str:
    """Return SQL that projects a latitude to Web Mercator metres."""
    return f"(6378137e0 * ln(tan(pi() / 4 + radians(least(greatest({lat}, -85.0511287798e0), 85.0511287798e0)) / 2)))"


def x_to_lon(x: str) -> str:
    """Return SQL that converts Web Mercator metres to a longitude."""
    return f"degrees(({x}) / 6378137e0)"


def y_to_lat(y: str) -> str:
    """Return SQL that converts Web Mercator metres to a latitude."""
    return f"degrees(2 * atan(exp(({y}) / 6378137e0)) - pi() / 2)"


def x_to_u(x: str, zoom: str | int) -> str:
    """Return SQL for the fractional pixel column."""
    return f"((0.5e0 + ({x}) / {WORLD_SIZE_M}) * (1024 << {zoom}))"


def y_to_v(y: str, zoom: str | int) -> str:
    """Return SQL for the fractional pixel row."""
    return f"((0.5e0 - ({y}) / {WORLD_SIZE_M}) * (1024 << {zoom}))"


def x_to_gx(x: str, zoom: str | int) -> str:
    """Return SQL for the global pixel column."""
    return f"least(greatest(floor({x_to_u(x, zoom)}), 0), (1024 << {zoom}) - 1)::BIGINT"


def y_to_gy(y: str, zoom: str | int) -> str:
    """Return SQL for the global pixel row."""
    return f"least(greatest(floor({y_to_v(y, zoom)}), 0), (1024 << {zoom}) - 1)::BIGINT"


def x_to_tx(x: str, zoom: str | int) -> str:
    """Return SQL for the tile column."""
    return f"({x_to_gx(x, zoom)} // 1024)::INT"


def y_to_ty(y: str, zoom: str | int) -> str:
    """Return SQL for the tile row."""
    return f"({y_to_gy(y, zoom)} // 1024)::INT"


def cell_bounds_sql(column: str, row: str, grid_size: str | int) -> str:
    """Return SQL for the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` columns of a grid cell."""
    return f"""({column} / {grid_size} - 0.5e0) * {WORLD_SIZE_M} AS xmin, (0.5e0 - ({row} + 1) / {grid_size}) * {WORLD_SIZE_M} AS ymin,
        (({column} + 1) / {grid_size} - 0.5e0) * {WORLD_SIZE_M} AS xmax, (0.5e0 - {row} / {grid_size}) * {WORLD_SIZE_M} AS ymax"""


def cover(box: Box | None, zoom: str | int) -> tuple[str, str, str, str]:
    """Return SQL for the inclusive tile range ``(min_tx, max_tx, min_ty, max_ty)`` covering a bounding box.

    If ``box`` is None, use each row's own bounding box columns.
    """
    west, south, east, north = (
        getattr(box, side, side) for side in ("west", "south", "east", "north")
    )
    return (
        x_to_tx(lon_to_x(west), zoom),
        x_to_tx(lon_to_x(east), zoom),
        y_to_ty(lat_to_y(north), zoom),
        y_to_ty(lat_to_y(south), zoom),
    )


def in_cover_sql(
    box: Box | None, zoom: str | int, tx: str = "gx // 1024", ty: str = "gy // 1024"
) -> str:
    """Return a SQL predicate for whether a pixel or tile is in a bounding box's tile cover."""
    min_tx, max_tx, min_ty, max_ty = cover(box, zoom)
    return f"{tx} BETWEEN {min_tx} AND {max_tx} AND {ty} BETWEEN {min_ty} AND {max_ty}"


def cover_size_sql(box: Box | None, zoom: str) -> str:
    """Return SQL for the number of tiles covering a bounding box."""
    min_tx, max_tx, min_ty, max_ty = cover(box, zoom)
    return f"({max_tx} - {min_tx} + 1)::BIGINT * ({max_ty} - {min_ty} + 1)"


def cover_tiles_sql(boxes: str) -> str:
    """Return SQL that explodes each row into the tiles ``tx``, ``ty`` covering its bounding box at its zoom."""
    min_tx, max_tx, min_ty, max_ty = cover(None, "zoom")
    return f"""(SELECT *, unnest(generate_series({min_ty}, {max_ty}))::INT AS ty
        FROM (SELECT *, unnest(generate_series({min_tx}, {max_tx}))::INT AS tx FROM {boxes}))"""


def quadkey(tx: str, ty: str, zoom: int) -> str:
    """Return SQL for a tile's base-4 quadkey."""
    return " || ".join(
        f"(2 * (({ty} >> {bit}) & 1) + (({tx} >> {bit}) & 1))::VARCHAR"
        for bit in reversed(range(zoom))
    )


def haversine_sql(lon0: str, lat0: str, lon1: str, lat1: str) -> str:
    """Return SQL for the haversine distance in metres."""
    return f"""(2 * 6371000e0 * asin(sqrt(least(1, pow(sin(radians({lat1} - {lat0}) / 2), 2)
        + cos(radians({lat0})) * cos(radians({lat1})) * pow(sin(radians({lon1} - {lon0}) / 2), 2)))))"""


def colour_index(total: str, scale: str) -> str:
    """Return SQL for the log-scaled index into a 256-entry palette."""
    return f"least(255, floor(256 * ln(1 + {total}) / ln(1 + {scale}) + 1e-9))::INT"


def segment_hits_sql(segments: str, zoom: str | int) -> str:
    """Return SQL that rasterises segments to one ``gx``, ``gy`` row per hit; step 0 is the start of a line."""

    def interpolate_pixel_sql(axis: str) -> str:
        unrounded = f"({axis}0 + ({axis}1 - {axis}0) * step / greatest(steps, 1))"
        round_half_up = f"({axis}1 > {axis}0) = favours_end"
        return f"if({round_half_up}, floor({unrounded} + 0.5e0), ceil({unrounded} - 0.5e0))::BIGINT AS {axis}"

    return f"""(SELECT *, {interpolate_pixel_sql("gx")}, {interpolate_pixel_sql("gy")} FROM (
        SELECT *, unnest(generate_series(if(opens_line, 0, 1), steps)) AS step FROM (
            SELECT *, {x_to_gx("x0", zoom)} AS gx0, {y_to_gy("y0", zoom)} AS gy0,
                {x_to_gx("x1", zoom)} AS gx1, {y_to_gy("y1", zoom)} AS gy1,
                greatest(abs(gx1 - gx0), abs(gy1 - gy0)) AS steps,
                if(abs(gx1 - gx0) >= abs(gy1 - gy0), gx1 > gx0, gy1 < gy0) AS favours_end
            FROM {segments})))"""


def pixel_distances_sql(segments: str, zoom: int) -> str:
    """Return SQL pairing each segment with every pixel ``gx``, ``gy`` whose ``distance`` is under 1.5 pixels.

    The result may contain duplicate pairs.
    """
    return f"""(SELECT *, sqrt(pow(pu - t * du, 2) + pow(pv - t * dv, 2)) AS distance FROM (
        SELECT *, gx + 0.5e0 - u0 AS pu, gy + 0.5e0 - v0 AS pv,
            if(du = 0 AND dv = 0, 0, least(1, greatest(0, (pu * du + pv * dv) / (du * du + dv * dv)))) AS t
        FROM (
            SELECT *, floor(u0 + du * stop / stops)::BIGINT + around % 7 - 3 AS gx,
                floor(v0 + dv * stop / stops)::BIGINT + around // 7 - 3 AS gy
            FROM (SELECT *, unnest(range(49)) AS around FROM (SELECT *, unnest(generate_series(0, stops)) AS stop FROM (
                SELECT id, category, {x_to_u("x0", zoom)} AS u0, {y_to_v("y0", zoom)} AS v0,
                    {x_to_u("x1", zoom)} - u0 AS du, {y_to_v("y1", zoom)} - v0 AS dv,
                    floor(greatest(abs(du), abs(dv)) / 3)::BIGINT + 1 AS stops
                FROM {segments}))))) WHERE distance < 1.5)"""


def _big_endian_sql(offset: str, n_bytes: int, byte_order: str) -> str:
    hex_digits = f"hex(shape[{offset} + 1 : {offset} + {n_bytes}])"
    reversed_groups = "".join(f"\\{group}" for group in range(n_bytes, 0, -1))
    return f"if({byte_order} = '01', regexp_replace({hex_digits}, '{'(..)' * n_bytes}', '{reversed_groups}'), {hex_digits})"


def _wkb_header_sql(offset: str) -> str:
    geometry_type, n_elements = (
        f"try_cast('0x' || {_big_endian_sql(f'{offset} + {field_offset}', 4, 'flag')} AS BIGINT)"
        for field_offset in (1, 5)
    )
    return f"hex(shape[{offset} + 1 : {offset} + 1]) AS flag, {geometry_type} AS kind, {n_elements} AS size"


def _tracks(name: str, id_column: str, in_degrees: bool) -> str:
    """Return the CTEs that parse and validate a track table's WKB geometry.

    These include ``NAME_checked`` (every row with its rejection reason, if any), ``NAME_valid``,
    ``NAME_vertices`` and ``NAME_segments``.
    """
    source_x, source_y = (
        f"unhex({_big_endian_sql(f'start + 16 * vertex_no + {field_offset}', 8, 'byte_order')})::BIT::DOUBLE"
        for field_offset in (9, 17)
    )
    x_limit, y_limit = (180, 90) if in_degrees else ("20037508.35e0", "20037508.35e0")
    x, y = (lon_to_x("lon"), lat_to_y("lat")) if in_degrees else ("lon", "lat")
    return f"""
{name}_heads AS (
    SELECT *, octet_length(shape) AS n_bytes, {_wkb_header_sql("0")}
    FROM (SELECT {id_column} AS id, shape::BLOB AS shape FROM {name}_tracks)),
{name}_lines(id, shape, members, line_no, start, byte_order, n, stop) AS (
    SELECT id, shape, if(kind = 5, size, 1), -1, 0::BIGINT, '', 0::BIGINT, if(kind = 5, 9, 0)::BIGINT
    FROM {name}_heads WHERE n_bytes >= 9 AND flag IN ('00', '01') AND kind IN (2, 5)
    UNION ALL
    SELECT id, shape, members, line_no + 1, stop, flag, size, stop + 9 + 16 * size
    FROM (SELECT *, {_wkb_header_sql("stop")} FROM {name}_lines WHERE line_no + 1 < members)
    WHERE flag IN ('00', '01') AND kind = 2 AND stop + 9 + 16 * size <= octet_length(shape)),
{name}_complete AS (
    SELECT id, coalesce(min(n) FILTER (line_no >= 0), 0) AS shortest FROM {name}_lines GROUP BY id
    HAVING bool_or(line_no + 1 = members AND stop = octet_length(shape))),
{name}_points AS MATERIALIZED (
    SELECT id, line_no, vertex_no::INT AS vertex_no, {source_x} AS lon, {source_y} AS lat
    FROM (SELECT *, unnest(range(n)) AS vertex_no FROM {name}_lines)),
{name}_checked AS MATERIALIZED (
    SELECT id, n_bytes, CASE
        WHEN shape IS NULL THEN 'missing'
        WHEN n_bytes >= 5 AND flag IN ('00', '01') AND kind NOT IN (2, 5) THEN 'other_type'
        WHEN shortest IS NULL THEN 'malformed'
        WHEN shortest < 2 THEN 'too_short'
        WHEN id IN (SELECT id FROM {name}_points WHERE abs(lon) > {x_limit} OR abs(lat) > {y_limit})
            THEN 'bad_coordinate' END AS reason
    FROM {name}_heads LEFT JOIN {name}_complete USING (id)),
{name}_rows AS (
    SELECT {id_column} AS id, * EXCLUDE (shape), {CATEGORY} AS category FROM {name}_tracks
    WHERE {id_column} IN (SELECT id FROM {name}_checked WHERE reason IS NULL)),
{name}_valid_points AS MATERIALIZED (SELECT * FROM {name}_rows JOIN {name}_points USING (id)),
{name}_vertices AS (SELECT *, {x} AS x, {y} AS y FROM {name}_valid_points),
{name}_segments AS (
    SELECT * EXCLUDE (lon, lat, x, y), vertex_no AS segment_no, vertex_no = 0 AS opens_line,
        lon AS lon0, lat AS lat0, x AS x0, y AS y0, lead(lon) OVER along AS lon1, lead(lat) OVER along AS lat1,
        lead(x) OVER along AS x1, lead(y) OVER along AS y1
    FROM {name}_vertices WINDOW along AS (PARTITION BY id, line_no ORDER BY vertex_no) QUALIFY x1 IS NOT NULL),
{name}_valid AS (
    SELECT * FROM {name}_rows JOIN (
        SELECT id, count(DISTINCT line_no)::INT AS n_lines, count(*)::INT AS n_vertices,
            min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
            first(x ORDER BY line_no, vertex_no) AS start_x, first(y ORDER BY line_no, vertex_no) AS start_y,
            last(x ORDER BY line_no, vertex_no) AS end_x, last(y ORDER BY line_no, vertex_no) AS end_y
        FROM {name}_vertices GROUP BY id) USING (id))"""


RAW_TRACKS = _tracks("raw", "record_id", in_degrees=True)
GEO_TRACKS = _tracks("geo", "fid", in_degrees=False)

# DuckDB may evaluate a range predicate from Parquet statistics, which ignore NaN, so check isfinite explicitly.
VALID_BOX = """-180 <= west AND west < east AND east <= 180 AND -90 <= south AND south < north AND north <= 90
    AND isfinite(east) AND isfinite(north) AND zoom BETWEEN 0 AND 14"""

REGIONS = f"regions AS MATERIALIZED (SELECT * FROM map_regions WHERE {VALID_BOX})"

CELLS = f"""
tile_names AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT tile_name, try_cast(split_part(tile_name, '_', 2) AS INT) AS zoom,
            try_cast(split_part(tile_name, '_', 3) AS INT) AS tx, try_cast(split_part(tile_name, '_', 4) AS INT) AS ty
        FROM tile_cells)
    WHERE tile_name = 'tile_' || zoom || '_' || tx || '_' || ty AND zoom BETWEEN 0 AND 14
        AND least(tx, ty) >= 0 AND greatest(tx, ty) < pow(2, least(zoom, 14))),
cells AS (
    SELECT run_id, tile_name, zoom, tx, ty, {CATEGORY} AS category, hits,
        1024 * tx::BIGINT + cell_col AS gx, 1024 * ty::BIGINT + 1023 - cell_row AS gy
    FROM tile_cells JOIN tile_names USING (tile_name)
    WHERE cell_row BETWEEN 0 AND 1023 AND cell_col BETWEEN 0 AND 1023 AND hits > 0),
counts AS (
    SELECT *, (gx // 1024)::INT AS tx, (gy // 1024)::INT AS ty FROM (
        SELECT (7 - depth)::INT AS zoom, gx >> depth AS gx, gy >> depth AS gy, category, sum(hits)::BIGINT AS hits
        FROM (SELECT *, unnest(range(8)) AS depth FROM cells WHERE zoom = 7) GROUP BY 1, 2, 3, 4)),
totals AS (SELECT zoom, tx, ty, gx, gy, sum(hits)::BIGINT AS total FROM counts GROUP BY ALL)"""

FIXES = f"""
reports AS MATERIALIZED (
    SELECT * FROM position_reports
    WHERE vessel_id IS NOT NULL AND reported_at IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90),
fixes AS (
    SELECT *, {lon_to_x("lon")} AS x, {lat_to_y("lat")} AS y, epoch_us(reported_at) AS micros FROM reports
    QUALIFY row_number() OVER (PARTITION BY vessel_id, reported_at ORDER BY report_id) = 1),
lined_fixes AS (
    SELECT *, sum(opens_line::INT) OVER (PARTITION BY vessel_id ORDER BY micros) AS line_no FROM (
        SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY vessel_id ORDER BY micros) > 1800e6, true)
            AS opens_line
        FROM fixes)),
strides AS (
    SELECT *, x AS x0, y AS y0, lead(x) OVER along AS x1, lead(y) OVER along AS y1, lead(lon) OVER along AS lon1,
        lead(lat) OVER along AS lat1, lead(micros) OVER along - micros AS stride_micros
    FROM lined_fixes WINDOW along AS (PARTITION BY vessel_id, line_no ORDER BY micros))"""

LATEST_LOG_ENTRIES = """
last_entries AS (
    SELECT run_id, tile_name, status AS last_status FROM tile_log
    QUALIFY row_number() OVER (PARTITION BY run_id, tile_name ORDER BY logged_at DESC, log_id DESC) = 1)"""

LATEST_RECORD_IDS = """(SELECT id FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY received_at DESC, record_id DESC) = 1)"""
