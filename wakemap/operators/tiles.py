"""Statistics and georeferencing for tiles and pixels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid, mercator
from wakemap.functions.columns import UNKNOWN_CATEGORY, expand_struct_once


def compute_tile_statistics(counts: DataFrame, *tile_cols: str) -> DataFrame:
    """Compute occupied ``pixels``, ``hits``, ``categories``, ``max_count`` and ``max_total`` per tile.

    ``max_count`` is the highest count of a single category in a pixel; ``max_total`` is the highest pixel total.
    A pixel has one row per category, except the unknown category, which can come from both nulls and its own name.
    """
    is_unknown = f"category = '{UNKNOWN_CATEGORY}'"
    max_count = F.expr(
        f"greatest(max(hits), sum(if({is_unknown}, hits, 0))) AS max_count"
    )
    pixel_stats = counts.groupBy(*tile_cols, "gx", "gy").agg(
        F.sum("hits").alias("total"), max_count
    )
    tile_stats = pixel_stats.groupBy(*tile_cols).agg(
        F.count("*").alias("pixels"),
        F.sum("total").alias("hits"),
        F.max("max_count").alias("max_count"),
        F.max("total").alias("max_total"),
    )
    category_counts = counts.groupBy(*tile_cols).agg(
        F.count_distinct("category").cast("int").alias("categories")
    )
    return tile_stats.join(category_counts, list(tile_cols)).select(
        *tile_cols, "pixels", "hits", "categories", "max_count", "max_total"
    )


def with_georeference(tiles: DataFrame, tile_size: int = grid.TILE_SIZE) -> DataFrame:
    """Add each tile's bounds and pixel size in metres, and its CRS."""
    return tiles.withColumns(
        {
            **grid.cell_bounds("tx", "ty", grid.tiles_per_side("zoom")),
            "pixel_m": grid.pixel_m("zoom", tile_size),
            "crs": F.lit(mercator.Crs.MERCATOR.value),
        }
    )


def parse_tile_names(tiles: DataFrame) -> DataFrame:
    """Parse ``tile_name`` into ``zoom``, ``tx`` and ``ty`` (null for invalid names) and add an ``is_valid`` flag."""
    validated = tiles.select(
        "*",
        expand_struct_once(F.struct(grid.is_tile_name("tile_name").alias("is_valid"))),
    )
    parsed_cols = grid.parse_tile_name("tile_name")
    return validated.withColumns(
        {
            name: F.when(F.col("is_valid"), column)
            for name, column in parsed_cols.items()
        }
    )


def with_footprints(
    pixels: DataFrame, zoom: int, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Add each pixel's bounds in metres and its centre in degrees."""
    map_pixels = grid.pixels_per_side(zoom, tile_size)
    return pixels.withColumns(
        {
            **grid.cell_bounds("gx", "gy", map_pixels),
            "lon": mercator.x_to_lon(grid.u_to_x(F.col("gx") + 0.5, map_pixels)),
            "lat": mercator.y_to_lat(grid.v_to_y(F.col("gy") + 0.5, map_pixels)),
        }
    )
