"""DuckDB reference queries for ``density``."""

from wakemap.queries.inputs_sql import (
    CELLS,
    REGIONS,
    y_to_lat,
    x_to_lon,
    cell_bounds_sql,
)

_FOOTPRINTS_CTE = f"""
footprints AS (
    SELECT *, {x_to_lon("(xmin + xmax) / 2")} AS lon, {y_to_lat("(ymin + ymax) / 2")} AS lat
    FROM (SELECT gx, gy, total, {cell_bounds_sql("gx", "gy", 1024 << 7)} FROM totals WHERE zoom = 7))"""

PIXEL_FOOTPRINTS = f"WITH {CELLS}, {_FOOTPRINTS_CTE} SELECT * FROM footprints"

DOMINANT_CATEGORY_MAP = f"""
WITH {CELLS}
SELECT gx, gy, sum(hits)::BIGINT AS total, count(*)::INT AS categories,
    first(category ORDER BY hits DESC, category) AS top_category, max(hits) / sum(hits) AS top_share
FROM counts WHERE zoom = 7 GROUP BY gx, gy
"""

BUSIEST_PIXELS = f"""
WITH {CELLS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY hits DESC, gy, gx) AS place FROM counts WHERE zoom = 7),
best_around AS (
    SELECT category, gx + around % 3 - 1 AS gx, gy + around // 3 - 1 AS gy, min(place) AS place
    FROM (SELECT *, unnest(range(9)) AS around FROM ranked) GROUP BY 1, 2, 3)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY place)::INT AS peak_no, gx, gy, hits
FROM ranked JOIN best_around USING (category, gx, gy, place) QUALIFY peak_no <= 20
"""

SMOOTH_DENSITY_MAP = f"""
WITH {CELLS},
blurred AS (
    SELECT zoom, gx + around % 3 - 1 AS gx, gy + around // 3 - 1 AS gy,
        sum(total * [1, 2, 1, 2, 4, 2, 1, 2, 1][around + 1]) / 16 AS smooth
    FROM (SELECT *, unnest(range(9)) AS around FROM totals WHERE zoom = 7) GROUP BY 1, 2, 3)
SELECT gx, gy, coalesce(total, 0) AS total, smooth FROM blurred LEFT JOIN totals USING (zoom, gx, gy)
WHERE least(gx, gy) >= 0 AND greatest(gx, gy) < 1024 << 7
"""

REGION_TRAFFIC_STATS = f"""
WITH {CELLS}, {REGIONS}, {_FOOTPRINTS_CTE},
inside AS (
    SELECT region_id, gx, gy, total
    FROM regions LEFT JOIN footprints ON lon BETWEEN west AND east AND lat BETWEEN south AND north),
leaders AS (
    SELECT region_id, first(category ORDER BY hits DESC, category) AS top_category
    FROM (SELECT region_id, category, sum(hits) AS hits FROM inside JOIN counts USING (gx, gy) WHERE zoom = 7
        GROUP BY ALL)
    GROUP BY region_id)
SELECT region_id, count(total) AS pixels, coalesce(sum(total), 0)::BIGINT AS hits, max(total) AS max_total,
    median(total) AS median_total, top_category
FROM inside LEFT JOIN leaders USING (region_id) GROUP BY region_id, top_category
"""
