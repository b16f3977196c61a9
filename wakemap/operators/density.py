"""Per-pixel analysis of stored density. Neighbours are found by global coordinates, regardless of tile boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.session import get_num_partitions

_BLOCK_BITS = 7


def find_dominant_categories(counts: DataFrame) -> DataFrame:
    """Return each pixel's ``total``, its number of ``categories``, and the ``top_category`` with its ``top_share``."""
    return counts.groupBy("gx", "gy").agg(
        F.sum("hits").alias("total"),
        F.count("*").cast("int").alias("categories"),
        F.min_by("category", F.struct(-F.col("hits"), "category")).alias(
            "top_category"
        ),
        (F.max("hits") / F.sum("hits")).alias("top_share"),
    )


def smooth_totals(
    totals: DataFrame, zoom: int, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Apply a 3x3 binomial kernel, returning each pixel's original ``total`` and its ``smooth`` value."""
    max_index = grid.pixels_per_side(zoom, tile_size) - 1
    return (
        _explode_to_neighbours(totals)
        .filter(f"gx BETWEEN 0 AND {max_index} AND gy BETWEEN 0 AND {max_index}")
        .groupBy("gx", "gy")
        .agg(
            F.expr("sum(if(dx = 0 AND dy = 0, total, 0)) AS total"),
            F.expr("sum(total * (2 - abs(dx)) * (2 - abs(dy))) / 16 AS smooth"),
        )
    )


def find_peaks(counts: DataFrame, peaks_per_category: int) -> DataFrame:
    """Return each category's highest local maxima (compared with all eight neighbours), ranked by ``peak_no``.

    Ties go to the northernmost pixel, then the westernmost.
    """
    peak_threshold = "CASE WHEN dx = 0 AND dy = 0 THEN 0 WHEN dy > 0 OR (dy = 0 AND dx > 0) THEN hits ELSE hits - 1 END"
    rank_window = Window.partitionBy("category").orderBy(F.desc("hits"), "gy", "gx")
    return (
        _explode_to_neighbours(counts)
        .groupBy("category", "gx", "gy")
        .agg(
            F.expr("max(if(dx = 0 AND dy = 0, hits, 0)) AS hits"),
            F.expr(f"max({peak_threshold}) AS to_beat"),
        )
        .filter("hits > to_beat")
        .select(
            "category",
            F.row_number().over(rank_window).alias("peak_no"),
            "gx",
            "gy",
            "hits",
        )
        .filter(F.col("peak_no") <= peaks_per_category)
    )


def _explode_to_neighbours(pixels: DataFrame) -> DataFrame:
    """Replicate each row to its own pixel and its eight neighbours, recording the offset in ``dx`` and ``dy``.

    Repartitioning by block first lets partial aggregation merge nearly all nine copies before the next shuffle.
    """
    block_keys = (grid.ancestor_index(axis, _BLOCK_BITS) for axis in ("gx", "gy"))
    offsets = ", ".join(f"struct({dx}, {dy})" for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    return (
        pixels.repartition(get_num_partitions(pixels.sparkSession), *block_keys)
        .selectExpr("*", f"inline(array({offsets})) AS (dx, dy)")
        .withColumns({"gx": F.expr("gx + dx"), "gy": F.expr("gy + dy")})
    )
