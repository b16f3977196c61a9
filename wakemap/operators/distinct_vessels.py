"""Estimate distinct vessels per tile. Distinct counts cannot be summed up the pyramid, so HLL sketches are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.pyramid import explode_tile_ancestors

# 2^13 HyperLogLog registers give a standard error of about 1.2 %.
SKETCH_BITS = 13


def vessels_per_tile(vertices: DataFrame, max_zoom: int) -> DataFrame:
    """Return the exact ``vertices`` count and approximate distinct ``vessels`` per tile for zooms 0 to ``max_zoom``."""
    tiles_per_side = grid.tiles_per_side(max_zoom)
    max_zoom_tiles = (
        vertices.filter("vessel_id IS NOT NULL")
        .withColumns(
            {
                "tx": grid.cell_x("x", tiles_per_side).cast("int"),
                "ty": grid.cell_y("y", tiles_per_side).cast("int"),
            }
        )
        .groupBy("tx", "ty", "vessel_id")
        .count()
        .groupBy("tx", "ty")
        .agg(
            F.sum("count").alias("vertices"),
            F.hll_sketch_agg("vessel_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        explode_tile_ancestors(max_zoom_tiles, max_zoom, range(max_zoom + 1))
        .groupBy("zoom", "tx", "ty")
        .agg(
            F.sum("vertices").alias("vertices"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels"),
        )
    )
