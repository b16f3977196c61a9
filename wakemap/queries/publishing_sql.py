"""DuckDB reference queries for ``publishing``."""

from itertools import pairwise

from wakemap.palettes import RAMPS
from wakemap.queries.inputs import ALL_WATERS
from wakemap.queries.inputs_sql import (
    CELLS,
    RAW_TRACKS,
    WORLD_SIZE_M,
    colour_index,
    segment_hits_sql,
    in_cover_sql,
)
from wakemap.queries.rendering_sql import RENDER_COVERAGE


def _ramp_sql(stops: dict[int, str]) -> str:
    when_clauses = []
    for low, high in pairwise(stops):
        start_rgba, end_rgba = (
            (*bytes.fromhex(stops[stop][1:]), 255 if stop else 0)
            for stop in (low, high)
        )
        channel_pairs = zip(start_rgba, end_rgba, strict=True)
        channels = (
            f"floor({a} + ({b} - {a}) * (capped - {low}) / {high - low})::INT"
            for a, b in channel_pairs
        )
        when_clauses.append(
            f"WHEN capped <= {high} THEN printf('#%02x%02x%02x%02x', {', '.join(channels)})"
        )
    return f"CASE {' '.join(when_clauses)} END"


def _channel_sql(hex_position: int) -> str:
    low, high = (
        f"('0x' || substr({colour}, {hex_position}, 2))::INT"
        for colour in ("low", "high")
    )
    return f"floor({low} + ({high} - {low}) * (place % 255) / 255)::INT"


def _pyramid_images_sql(base_sql: str, value_column: str, sql_type: str) -> str:
    """Build SQL that computes image metadata for every pyramid level from a query of zoom-7 pixels."""
    return f"""
WITH levels AS (
    SELECT (7 - depth)::INT AS zoom, gx >> depth AS gx, gy >> depth AS gy, sum({value_column})::{sql_type} AS total
    FROM (SELECT gx, gy, {value_column}, unnest(range(8)) AS depth FROM ({base_sql})) GROUP BY 1, 2, 3),
scaled AS (
    SELECT *, (gx // 1024)::INT AS tx, (gy // 1024)::INT AS ty
    FROM levels JOIN (SELECT zoom, quantile_cont(total, 0.98e0) AS scale FROM levels GROUP BY zoom) USING (zoom))
SELECT zoom, tx, ty, 'png/' || zoom || '/' || tx || '/' || ty || '.png' AS path, scale, count(*) AS pixels,
    sum(total)::{sql_type} AS {value_column}, sum(51 + 4 * {colour_index("total", "scale")} // 5)::BIGINT AS alpha_sum
FROM scaled GROUP BY ALL"""


_RENDERED_HITS = f"""
WITH RECURSIVE {RAW_TRACKS}
SELECT gx, gy, 1 AS hits FROM {segment_hits_sql("raw_segments", 7)} WHERE {in_cover_sql(ALL_WATERS, 7)}"""

RAW_TRACKS_TO_MAP = _pyramid_images_sql(_RENDERED_HITS, "hits", "BIGINT")

SMOOTH_LINES_TO_MAP = _pyramid_images_sql(RENDER_COVERAGE, "coverage", "DOUBLE")

POST_PROCESS_RUN = _pyramid_images_sql(
    f"WITH {CELLS} SELECT * FROM cells WHERE zoom = 7", "hits", "BIGINT"
)

POST_PROCESS_CLEAN_LEVELS = f"""
WITH {CELLS}
SELECT zoom, coalesce(images, 0) AS image_tiles, coalesce(tiles, 0) AS count_tiles, coalesce(kept, 0)::BIGINT AS hits
FROM (SELECT zoom, count(DISTINCT (tx, ty)) AS images FROM totals GROUP BY zoom)
FULL JOIN (SELECT zoom, count(DISTINCT tile_name) AS tiles, sum(hits) AS kept FROM cells WHERE zoom >= 7 GROUP BY zoom)
USING (zoom)
"""

EXPORT_GEOTIFF_BANDS = f"""
WITH {CELLS}
SELECT tx, ty, row_number() OVER (PARTITION BY tx, ty ORDER BY category)::INT AS band,
    'tiff/tile_7_' || tx || '_' || ty || '.tif' AS path, category, count(*) AS pixels,
    sum(hits::FLOAT::DOUBLE) AS value_sum,
    (tx / 128 - 0.5e0) * {WORLD_SIZE_M} AS left_m, (0.5e0 - ty / 128) * {WORLD_SIZE_M} AS top_m, {WORLD_SIZE_M} / (1024 << 7) AS pixel_m
FROM counts WHERE zoom = 7 GROUP BY tx, ty, category
"""

DENSE_BAND_BLOCKS = f"""
WITH {CELLS},
blocks AS (
    SELECT DISTINCT (gx // 32)::INT AS block_x, (gy // 32)::INT AS block_y, category,
        dense_rank() OVER (PARTITION BY tx, ty ORDER BY category)::INT AS band
    FROM counts WHERE zoom = 7),
entries AS (
    SELECT *, 7 AS zoom, 32 * block_x + entry % 32 AS gx, 32 * block_y + entry // 32 AS gy
    FROM (SELECT *, unnest(range(1024)) AS entry FROM blocks))
SELECT block_x, block_y, category, band, list(coalesce(hits, 0)::FLOAT ORDER BY entry) AS cell_values
FROM entries LEFT JOIN counts USING (zoom, gx, gy, category) GROUP BY ALL
"""

NORMALISE_PIXELS = f"""
WITH {CELLS}
SELECT gx, gy, total, least(1, ln(1 + total) / ln(1 + s)) AS log_value, least(1, total / s) AS linear_value,
    ln(1 + total) / ln(1 + m) AS global_value
FROM totals JOIN (SELECT zoom, quantile_cont(total, 0.98e0) AS s, max(total) AS m FROM totals GROUP BY zoom)
USING (zoom)
WHERE zoom = 7
"""

COLOURISE_WITH_PALETTES = f"""
WITH {CELLS},
usable AS MATERIALIZED (
    SELECT palette, colours, coalesce(min_alpha, 0) AS faintest, coalesce(max_alpha, 255) AS fullest FROM palettes
    WHERE len(colours) >= 2 AND faintest BETWEEN 0 AND 255 AND fullest BETWEEN 0 AND 255
        AND len([c FOR c IN colours IF regexp_full_match(c, '#[0-9a-fA-F]{{6}}')]) = len(colours)),
steps AS (
    SELECT *, colour_index * (len(colours) - 1) AS place, colours[place // 255 + 1] AS low,
        coalesce(colours[place // 255 + 2], low) AS high
    FROM (SELECT *, unnest(range(256))::INT AS colour_index FROM usable)),
pixels AS (
    SELECT gx, gy, {colour_index("total", "quantile_cont(total, 0.98e0) OVER ()")} AS colour_index FROM totals
    WHERE zoom = 5)
SELECT palette, gx, gy, colour_index, {_channel_sql(2)} AS red, {_channel_sql(4)} AS green, {_channel_sql(6)} AS blue,
    floor(faintest + (fullest - faintest) * colour_index / 255)::INT AS alpha
FROM pixels JOIN steps USING (colour_index)
"""

STYLE_RAMP_COLOURS = f"""
WITH {CELLS}
SELECT gx, gy, total, {_ramp_sql(RAMPS["blue"])} AS blue, {_ramp_sql(RAMPS["dark"])} AS dark, {_ramp_sql(RAMPS["light"])} AS light
FROM (SELECT *, least(total, 100) AS capped FROM totals WHERE zoom = 7)
"""

# The 98th percentile of a sorted list, multiplied by 50 so that it is an exact integer.
_EXACT_SCALE = """50 * ranked[49 * (len(ranked) - 1) // 50 + 1]::HUGEINT + 49 * (len(ranked) - 1) % 50
    * coalesce(ranked[49 * (len(ranked) - 1) // 50 + 2] - ranked[49 * (len(ranked) - 1) // 50 + 1], 0)"""

REPUBLISH_CHANGED_TILES = f"""
WITH {CELLS}, deliveries AS (SELECT DISTINCT run_id AS delivery FROM cells WHERE zoom = 7 ORDER BY run_id DESC LIMIT 3),
states AS MATERIALIZED (
    SELECT delivery AS run_id, (7 - depth)::INT AS zoom, gx >> depth AS gx, gy >> depth AS gy,
        sum(hits)::BIGINT AS total, (sum(hits) FILTER (run_id < delivery))::BIGINT AS earlier
    FROM (SELECT *, unnest(range(8)) AS depth FROM cells WHERE zoom = 7) JOIN deliveries ON run_id <= delivery
    GROUP BY 1, 2, 3, 4),
scales AS (
    SELECT run_id, zoom, side, {_EXACT_SCALE} AS fiftieths FROM (
        SELECT run_id, zoom, side, list(n ORDER BY n) AS ranked
        FROM (UNPIVOT states ON total, earlier INTO NAME side VALUE n) GROUP BY ALL)),
levels AS (
    SELECT run_id, zoom, max(fiftieths) FILTER (side = 'total') / 50 AS scale,
        count(*) = 1 OR min(fiftieths) < max(fiftieths) AS has_moved
    FROM scales GROUP BY ALL)
SELECT run_id, zoom, tx, ty,
    CASE WHEN count(earlier) = 0 THEN 'new' WHEN sum(total) > sum(earlier) THEN 'changed'
        WHEN has_moved THEN 'rescaled' ELSE 'kept' END AS action,
    'png/' || zoom || '/' || tx || '/' || ty || '.png' AS path, scale, count(*) AS pixels, sum(total)::BIGINT AS hits,
    sum(51 + 4 * {colour_index("total", "scale")} // 5)::BIGINT AS alpha_sum
FROM (SELECT *, (gx // 1024)::INT AS tx, (gy // 1024)::INT AS ty FROM states JOIN levels USING (run_id, zoom))
GROUP BY run_id, zoom, tx, ty, scale, has_moved
"""

# Expected blocks for ``export_cog_mosaic``, excluding the raw bytes and byte ranges.
MOSAIC_BLOCKS = f"""
WITH {CELLS}
SELECT zoom, dense_rank() OVER (ORDER BY category)::INT AS band, block_x, block_y, category, pixels, value_sum,
    (block_x / (2 << zoom) - 0.5e0) * {WORLD_SIZE_M} AS left_m, (0.5e0 - block_y / (2 << zoom)) * {WORLD_SIZE_M} AS top_m
FROM (SELECT zoom, (gx // 512)::INT AS block_x, (gy // 512)::INT AS block_y, category, count(*) AS pixels,
          sum(hits::FLOAT::DOUBLE) AS value_sum FROM counts GROUP BY ALL)
"""
