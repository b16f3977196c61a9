"""Number categories as raster bands, align them across tiles and convert them to dense arrays."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.numbering import numbered
from wakemap.operators.pyramid import sibling_window
from wakemap.session import get_num_partitions


def category_domain(**sources: DataFrame) -> DataFrame:
    """Return each distinct ``category`` with its ``band`` number, in code-point order, and its row count per source."""
    counts = (
        df.groupBy("category").agg(F.count("*").alias(name))
        for name, df in sources.items()
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    domain = unioned.groupBy("category").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sources)
    )
    bands, _ = numbered(domain, "band", "category")
    return bands.select("category", F.col("band").cast("int"), *sources)


def summarise_bands(
    pixels: DataFrame, *by: str, tile_size: int = grid.TILE_SIZE, **measures: Column
) -> DataFrame:
    """Aggregate ``pixels``, ``hits``, ``max_hits`` and any extra ``measures`` by tile and the ``by`` columns."""
    measures = {
        "pixels": F.count("*"),
        "hits": F.sum("hits"),
        "max_hits": F.max("hits"),
        **measures,
    }
    tiles = pixels.withColumns(grid.pixel_to_tile(tile_size)).groupBy("tx", "ty", *by)
    return tiles.agg(*(measure.alias(name) for name, measure in measures.items()))


def summarise_band_peaks(
    pixels: DataFrame, *by: str, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Extend ``summarise_bands`` with the ``max_hits`` pixel, breaking ties by lowest ``peak_gy``, then ``peak_gx``.

    Pixels with equal hits are pre-aggregated using primitive types, because taking the max of a struct forces a sort.
    """
    first_pixel = F.min(F.expr("shiftleft(bigint(gy), 32) + gx"))
    by_hit_count = summarise_bands(
        pixels.withColumn("height", F.col("hits")),
        *by,
        "height",
        tile_size=tile_size,
        first=first_pixel,
    )
    peak = F.max_by("first", "height")
    return by_hit_count.groupBy("tx", "ty", *by).agg(
        *(F.sum(name).alias(name) for name in ("pixels", "hits")),
        F.max("max_hits").alias("max_hits"),
        peak.bitwiseAND(0xFFFFFFFF).alias("peak_gx"),
        F.shiftright(peak, 32).alias("peak_gy"),
    )


def align_sibling_bands(summary: DataFrame) -> DataFrame:
    """Give all non-empty sibling tiles the same numbered bands, filling missing bands with zeros."""
    tile = F.struct("tx", "ty")
    with_siblings = summary.withColumns(
        {
            "band": F.dense_rank().over(sibling_window().orderBy("category")),
            "family": F.collect_set(tile).over(sibling_window()),
        }
    )
    tile_totals = (
        F.sum(F.when(F.col("sibling") == tile, F.col(name)).otherwise(0)).alias(name)
        for name in ("pixels", "hits")
    )
    return (
        with_siblings.withColumn("sibling", F.explode("family"))
        .groupBy("zoom", "sibling.tx", "sibling.ty", "category", "band")
        .agg(*tile_totals)
    )


def build_dense_blocks(
    counts: DataFrame, block_px: int = 32, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Build a dense ``cell_values`` array of ``block_px`` squared floats per block and category, north row first.

    ``band`` numbers the categories within the block's tile. Output rows are grouped by tile, and are
    densified only after the last shuffle and sort.
    """
    if tile_size % block_px:
        raise ValueError(
            f"blocks of {block_px} pixels do not fill tiles of {tile_size}"
        )

    def fill(cells: pa.Array) -> pa.Array:
        values = np.zeros((len(cells), block_px * block_px), np.float32)
        offsets, hits = (field.to_numpy() for field in cells.flatten().flatten())
        values[np.repeat(np.arange(len(cells)), cells.value_lengths()), offsets] = hits
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, block_px * block_px, np.int32), values.ravel()
        )

    offset_in_block = F.expr(
        f"int(gy % {block_px} * {block_px} + gx % {block_px}) AS place"
    )
    block_columns = {
        "block_x": grid.block_index("gx", block_px),
        "block_y": grid.block_index("gy", block_px),
    }
    indexed = counts.withColumns({**grid.pixel_to_tile(tile_size), **block_columns})
    band_keys = ["tx", "ty", "category"]
    blocks = indexed.groupBy(*band_keys, *block_columns).agg(
        F.collect_list(F.struct(offset_in_block, "hits")).alias("cells")
    )
    tile_window = Window.partitionBy("tx", "ty").orderBy("category")
    return (
        blocks.join(
            indexed.select(*band_keys)
            .distinct()
            .withColumn("band", F.row_number().over(tile_window)),
            band_keys,
        )
        .repartition(get_num_partitions(counts.sparkSession), "tx", "block_y")
        .sortWithinPartitions("tx", "ty")
        .withColumn("cell_values", F.arrow_udf(fill, "array<float>")("cells"))
        .drop("cells")
    )
