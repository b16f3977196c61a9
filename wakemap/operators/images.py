"""Apply colour palettes to pixels and render one PNG per tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.formats import png
from wakemap.functions import colour, grid
from wakemap.operators.joins import lookup_join
from wakemap.palettes import HEX_COLOUR_PATTERN, Palette
from wakemap.session import get_num_partitions

CHANNELS = ("red", "green", "blue", "alpha")


def filter_valid_palettes(palettes: DataFrame) -> DataFrame:
    """Keep palettes with valid colours and alphas. Null ``min_alpha`` and ``max_alpha`` default to 0 and 255."""
    has_valid_colours = F.forall(
        "colours", lambda hex_code: hex_code.rlike(rf"\A{HEX_COLOUR_PATTERN}\z")
    )
    return (
        palettes.fillna({"min_alpha": 0, "max_alpha": 255})
        .filter((F.size("colours") >= 2) & has_valid_colours)
        .filter("min_alpha BETWEEN 0 AND 255 AND max_alpha BETWEEN 0 AND 255")
    )


def build_colour_table(palettes: DataFrame) -> DataFrame:
    """Build a lookup table of RGBA channels for each palette and ``colour_index``."""
    indexed = palettes.withColumn(
        "colour_index", F.explode(F.sequence(F.lit(0), F.lit(colour.MAX_COLOUR_INDEX)))
    )
    channels = colour.palette_channels(
        "colours", "min_alpha", "max_alpha", "colour_index"
    )
    return indexed.withColumns(channels).drop("colours", "min_alpha", "max_alpha")


def apply_palettes(pixels: DataFrame, palettes: DataFrame) -> DataFrame:
    """Look up RGBA channels by ``colour_index``, returning one row per pixel and valid palette."""
    return lookup_join(
        pixels, build_colour_table(filter_valid_palettes(palettes)), ["colour_index"]
    )


def tile_images(
    totals: DataFrame,
    palette: Palette,
    tile_size: int = grid.TILE_SIZE,
    *,
    log_scale: bool = True,
) -> DataFrame:
    """Render one north-up ``png`` per non-empty tile from pixels with ``zoom``, ``total`` and their level's ``scale``.

    Each row includes the non-empty pixel count (``pixels``), the sum of their totals (``hits``) and ``alpha_sum``.
    A task processes one tile at a time, which has at most ``tile_size`` squared rows regardless of traffic.
    """
    normalise = colour.log_share if log_scale else colour.linear_share
    colour_table = np.array([list(step) for step in palette.steps()], np.uint8)
    tile_keys = ["zoom", "tx", "ty"]

    def render_tile(pixels: pa.Table) -> pa.Table:
        rgba = colour_table[pixels["colour_index"].to_numpy()]
        image = png.encode(
            tile_size,
            pixels["gy"].to_numpy() % tile_size,
            pixels["gx"].to_numpy() % tile_size,
            rgba,
        )
        return pa.table(
            {
                **{name: pixels[name][:1] for name in (*tile_keys, "scale")},
                "pixels": [pixels.num_rows],
                "hits": [pc.sum(pixels["total"]).as_py()],
                "alpha_sum": [int(rgba[:, 3].sum())],
                "png": [image],
            }
        )

    total_type = totals.schema["total"].dataType.simpleString()
    schema = f"zoom int, tx int, ty int, scale double, pixels bigint, hits {total_type}, alpha_sum bigint, png binary"
    return (
        totals.withColumns(grid.pixel_to_tile(tile_size))
        .select(
            *tile_keys,
            "gx",
            "gy",
            "total",
            "scale",
            colour.colour_index(normalise("total", "scale")).alias("colour_index"),
        )
        .repartition(get_num_partitions(totals.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(render_tile, schema)
    )
