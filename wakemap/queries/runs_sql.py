"""DuckDB equivalents of the ``runs`` queries."""

from wakemap.queries.inputs_sql import (
    CELLS,
    LATEST_LOG_ENTRIES,
    VALID_BOX,
    WORLD_SIZE_M,
    cover_size_sql,
    cover_tiles_sql,
    cell_bounds_sql,
)

_JSON_TYPES = {
    "INT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "VARCHAR": "'VARCHAR'",
}


def _json_value_sql(path: str, sql_type: str) -> str:
    type_matches = f"json_type(record, '$.{path}') IN ({_JSON_TYPES[sql_type]})"
    return f"if({type_matches}, try_cast(record ->> '$.{path}' AS {sql_type}), NULL)"


def _setting_sql(name: str, sql_type: str) -> str:
    return _json_value_sql(f"config.visualization.{name}", sql_type)


_VALID_RUNS = f"""
records AS MATERIALIZED (SELECT run_id, run_record AS record FROM render_runs WHERE json_valid(run_record)),
usable_runs AS MATERIALIZED (
    SELECT *, {_setting_sql("zoom", "INT")} AS zoom, {_setting_sql("bbox[0]", "DOUBLE")} AS west,
        {_setting_sql("bbox[1]", "DOUBLE")} AS south, {_setting_sql("bbox[2]", "DOUBLE")} AS east,
        {_setting_sql("bbox[3]", "DOUBLE")} AS north, {_json_value_sql("timestamp", "VARCHAR")} AS stamp
    FROM records WHERE json_array_length(record, '$.config.visualization.bbox') = 4 AND {VALID_BOX})"""

RUN_CATALOG = f"""
WITH {_VALID_RUNS},
entries AS (
    SELECT run_id, if(regexp_full_match(stamp, '[0-9]{{8}}_[0-9]{{6}}'), try_strptime(stamp, '%Y%m%d_%H%M%S'), NULL)
        AS started_at,
        {_json_value_sql("input_file", "VARCHAR")} AS input_file, zoom, {_setting_sql("line_width", "DOUBLE")} AS line_width,
        {_setting_sql("category_column", "VARCHAR")} AS category_column,
        coalesce({_setting_sql("batch_size", "INT")}, 20) AS batch_size, {cover_size_sql(None, "zoom")} AS cover_tiles
    FROM usable_runs)
SELECT run_id, zoom IS NOT NULL AS usable, entries.* EXCLUDE (run_id) FROM render_runs LEFT JOIN entries USING (run_id)
"""

TILE_GEOREFERENCE = f"""
WITH {CELLS}
SELECT tile_name, zoom IS NOT NULL AS is_valid, zoom, tx, ty, {cell_bounds_sql("tx", "ty", "(1 << zoom)")},
    {WORLD_SIZE_M} / (1024 << zoom) AS pixel_m
FROM (SELECT DISTINCT tile_name FROM tile_cells) LEFT JOIN tile_names USING (tile_name)
"""

TILE_STATS = f"""
WITH {CELLS}
SELECT run_id, tile_name, count(DISTINCT (gx, gy)) AS pixels, sum(hits)::BIGINT AS hits,
    count(DISTINCT category)::INT AS categories, max(band_count)::BIGINT AS max_count, max(total)::BIGINT AS max_total
FROM (
    SELECT *, sum(hits) OVER (PARTITION BY run_id, tile_name, gx, gy, category) AS band_count,
        sum(hits) OVER (PARTITION BY run_id, tile_name, gx, gy) AS total
    FROM cells)
GROUP BY ALL
"""

TILE_MANIFEST = f"""
WITH {CELLS}, {LATEST_LOG_ENTRIES},
starts AS (
    SELECT run_id, tile_name, count(DISTINCT log_id) AS starts FROM tile_log WHERE status = 'started' GROUP BY ALL),
held AS (SELECT run_id, tile_name, count(*) AS n, sum(hits)::BIGINT AS total FROM cells GROUP BY ALL)
SELECT run_id, tile_name, last_status, coalesce(starts, 0) AS attempts, coalesce(n, 0) AS cells,
    coalesce(total, 0) AS hits,
    coalesce(last_status = 'written' AND n > 0, false) AS is_committed
FROM last_entries LEFT JOIN starts USING (run_id, tile_name) FULL JOIN held USING (run_id, tile_name)
"""

PENDING_TILES = f"""
WITH {CELLS}, {LATEST_LOG_ENTRIES}, {_VALID_RUNS},
wanted AS (
    SELECT run_id, zoom, tx, ty, 'tile_' || zoom || '_' || tx || '_' || ty AS tile_name
    FROM {cover_tiles_sql("usable_runs")}),
done AS (SELECT * FROM last_entries SEMI JOIN cells USING (run_id, tile_name) WHERE last_status = 'written')
SELECT run_id, zoom, tx, ty, last_status
FROM wanted ANTI JOIN done USING (run_id, tile_name) LEFT JOIN last_entries USING (run_id, tile_name)
"""
