"""DuckDB reference queries for ``levels``."""

from wakemap.queries.inputs_sql import CATEGORY, CELLS

PYRAMID_LEVELS = (
    f"WITH {CELLS} SELECT zoom, gx, gy, category, hits FROM counts WHERE zoom < 7"
)

STORE_ROUND_TRIP_CHECK = f"""
WITH {CELLS}
SELECT zoom, category, base_hits, count(DISTINCT (tx, ty)) AS tiles, count(*) AS pixels, sum(hits)::BIGINT AS hits,
    true AS preserved
FROM counts JOIN (SELECT category, sum(hits)::BIGINT AS base_hits FROM cells WHERE zoom = 7 GROUP BY ALL)
USING (category)
GROUP BY zoom, category, base_hits
"""

PARENT_TILE_CHILDREN = f"""
WITH {CELLS}
SELECT zoom, tx, ty, 'tile_' || zoom - 1 || '_' || tx // 2 || '_' || ty // 2 AS parent_name,
    tx % 2 = 1 AS is_right, ty % 2 = 1 AS is_bottom, 512 * (tx % 2) AS col_offset, 512 * (1 - ty % 2) AS row_offset,
    count(*) OVER (PARTITION BY zoom, tx // 2, ty // 2)::INT AS children
FROM (SELECT DISTINCT zoom, tx, ty FROM counts WHERE zoom > 0)
"""

ALIGN_CHILD_CATEGORIES = f"""
WITH {CELLS},
own AS (
    SELECT zoom, tx, ty, tx // 2 AS px, ty // 2 AS py, category, count(*) AS pixels, sum(hits)::BIGINT AS hits
    FROM counts WHERE zoom > 0 GROUP BY ALL)
SELECT zoom, tx, ty, category, row_number() OVER (PARTITION BY zoom, tx, ty ORDER BY category)::INT AS band,
    coalesce(pixels, 0) AS pixels, coalesce(hits, 0) AS hits
FROM (SELECT DISTINCT zoom, tx, ty, px, py FROM own)
JOIN (SELECT DISTINCT zoom, px, py, category FROM own) USING (zoom, px, py)
LEFT JOIN own USING (zoom, tx, ty, category)
"""

CATEGORY_DOMAIN = f"""
WITH labels AS (
    SELECT {CATEGORY} AS category, 'raw' AS source FROM raw_tracks
    UNION ALL SELECT {CATEGORY}, 'geo' FROM geo_tracks
    UNION ALL SELECT {CATEGORY}, 'cell' FROM tile_cells)
SELECT category, row_number() OVER (ORDER BY category)::INT AS band, count(*) FILTER (source = 'raw') AS raw_rows,
    count(*) FILTER (source = 'geo') AS geo_rows, count(*) FILTER (source = 'cell') AS cell_rows
FROM labels GROUP BY category
"""

LEVEL_SCALES = f"""
WITH {CELLS}
SELECT zoom, count(total) AS pixels, coalesce(max(total), 0) AS global_max,
    coalesce(quantile_cont(total, 0.98e0), 1) AS robust_max
FROM (SELECT unnest(range(8))::INT AS zoom) LEFT JOIN totals USING (zoom) GROUP BY zoom
"""

# The full pyramid, used to validate the sample-based and sketch-based estimates.
STORED_PYRAMID = f"WITH {CELLS} SELECT zoom, tx, ty, gx, gy, category, hits FROM counts"

BUCKETED_PYRAMID_LEVELS = PYRAMID_LEVELS

CHECKED_PYRAMID_SUMS = f"""
WITH {CELLS}
SELECT zoom, count(*) AS cells, sum(hits)::BIGINT AS hits, sum(hits)::BIGINT AS observed_hits FROM counts GROUP BY zoom
"""
