"""Assign segments to the tiles they intersect.

Tiles are computed from each segment rather than joined from a tile table, so this spatial join needs no
shuffle and its cost scales with track length, not map size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Box, Canvas
from wakemap.functions import grid
from wakemap.operators.ranges import explode_short_range


def explode_to_touched_tiles(segments: DataFrame, canvas: Canvas) -> DataFrame:
    """Return one row per segment and canvas tile (``tx``, ``ty``) it intersects, tile edges included."""
    west_to_east = segments.withColumns(
        grid.segment_to_grid(grid.tiles_per_side(canvas.zoom))
    ).selectExpr(
        "*",
        "least(u0, u1) AS west_u",
        "greatest(u0, u1) AS east_u",
        "if(u0 <= u1, v0, v1) AS west_v",
        "if(u0 <= u1, v1, v0) AS east_v",
    )
    tile_columns = _explode_tile_range(
        west_to_east, "tx", "west_u", "east_u", canvas.first_tx, canvas.last_tx
    ).selectExpr(
        "*",
        "if(tx <= west_u, west_v, west_v + (east_v - west_v) * (tx - west_u) / (east_u - west_u)) AS v_in",
        "if(tx + 1 >= east_u, east_v, west_v + (east_v - west_v) * (tx + 1 - west_u) / (east_u - west_u)) AS v_out",
    )
    return _explode_tile_range(
        tile_columns,
        "ty",
        "least(v_in, v_out)",
        "greatest(v_in, v_out)",
        canvas.first_ty,
        canvas.last_ty,
    )


def clip_segments_to_tiles(segments: DataFrame, canvas: Canvas) -> DataFrame:
    """Clip segments to tiles. ``enter`` and ``leave`` bound each piece as fractions of the segment's length.

    A piece lying along an edge is assigned to the tile east or south of it to avoid double counting.
    """
    max_tile_index = grid.tiles_per_side(canvas.zoom) - 1
    x_crossings, y_crossings = (
        f"try_divide({tile_col} - {axis}0, {axis}1 - {axis}0), try_divide({tile_col} + 1 - {axis}0, {axis}1 - {axis}0)"
        for tile_col, axis in (("tx", "u"), ("ty", "v"))
    )
    return (
        explode_to_touched_tiles(segments, canvas)
        .filter(f"u0 != u1 OR tx = least(floor(u0), {max_tile_index})")
        .filter(f"v0 != v1 OR ty = least(floor(v0), {max_tile_index})")
        .selectExpr(
            "*",
            f"greatest(0, least({x_crossings}), least({y_crossings})) AS enter",
            f"least(1, greatest({x_crossings}), greatest({y_crossings})) AS leave",
        )
    )


def sum_length_by_tile(
    segments: DataFrame, canvas: Canvas, *group_cols: str
) -> DataFrame:
    """Sum the planar distance travelled (``planar_m``) per tile and ``group_cols``."""
    length = F.expr(
        "greatest(leave - enter, 0) * sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))"
    )
    return (
        clip_segments_to_tiles(segments, canvas)
        .groupBy("tx", "ty", *group_cols)
        .agg(F.sum(length).alias("planar_m"))
    )


def occupancy(
    segments: DataFrame,
    bbox: Box,
    zooms: Sequence[int],
    tile_size: int = grid.TILE_SIZE,
) -> DataFrame:
    """Count the tiles covering ``bbox`` at each zoom, and how many of them intersect a segment.

    A tile is intersected if and only if one of its children is, so segments are only traversed at the highest zoom.
    """
    covers = [Canvas.covering(bbox, zoom) for zoom in sorted(zooms)]
    max_zoom = covers[-1].zoom
    cover_structs = (
        f"struct({c.zoom}, {c.tiles}L, {c.first_tx}, {c.first_ty}, {c.last_tx}, {c.last_ty})"
        for c in covers
    )
    covers_sql = f"inline(array({', '.join(cover_structs)})) AS (zoom, cover_tiles, first_tx, first_ty, last_tx, last_ty)"
    occupied = (
        explode_to_touched_tiles(segments, covers[0].at_zoom(max_zoom))
        .select("tx", "ty")
        .distinct()
        .selectExpr("*", covers_sql)
        .withColumns(
            {
                axis: grid.ancestor_index(axis, max_zoom - F.col("zoom"))
                for axis in ("tx", "ty")
            }
        )
        .filter("tx BETWEEN first_tx AND last_tx AND ty BETWEEN first_ty AND last_ty")
        .groupBy("zoom")
        .agg(F.count_distinct("tx", "ty").alias("occupied_tiles"))
    )
    return (
        segments.sparkSession.sql(f"SELECT {covers_sql}")
        .join(occupied, "zoom", "left")
        .selectExpr(
            "zoom", "cover_tiles", "coalesce(occupied_tiles, 0) AS occupied_tiles"
        )
        .withColumns(
            {
                "occupancy": F.expr("occupied_tiles / cover_tiles"),
                "pixel_m": grid.pixel_m("zoom", tile_size),
            }
        )
    )


def _explode_tile_range(
    df: DataFrame, tile_col: str, low: str, high: str, first: int, last: int
) -> DataFrame:
    """Explode to the tile indices in [``first``, ``last``] that intersect the closed interval [``low``, ``high``]."""
    with_bounds = df.selectExpr(
        "*",
        f"greatest(ceil({low}) - 1, {first}) AS from_{tile_col}",
        f"least(floor({high}), {last}) AS to_{tile_col}",
    )
    return explode_short_range(
        with_bounds, tile_col, f"int(from_{tile_col})", f"int(to_{tile_col})"
    )
