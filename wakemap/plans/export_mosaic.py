"""Export a full pyramid for GIS tools as one Cloud Optimized GeoTIFF, with the lower levels as overviews."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.formats import cog, geotiff
from wakemap.formats.cog import BLOCK_SIZE
from wakemap.functions import grid
from wakemap.functions.columns import to_little_endian, make_struct
from wakemap.operators.numbering import with_running_sum
from wakemap.session import get_num_partitions
from wakemap.sources.count_store import CountStore, to_bands
from wakemap.sources.piece_sink import write_pieces
from wakemap.sources.scratch import materialise


def export_mosaic(store: CountStore, base_zoom: int, path: str) -> None:
    """Write a store's levels from ``base_zoom`` down to 0 as one file, overwriting any existing file.

    Each category is a band of 32-bit floats, in code-point order; a map without counts gets one empty band. Blocks
    are compressed in parallel, and a running sum of their sizes gives their byte offsets, lowest zoom first.
    """
    spark = store.spark
    zooms = range(base_zoom, -1, -1)
    pixels = to_bands(store.read(*zooms), "zoom")
    category_rows = (
        to_bands(store.read(0)).select("category").distinct().take(cog.MAX_BANDS + 1)
    )
    if len(category_rows) > cog.MAX_BANDS:
        raise ValueError(f"a TIFF cannot have more than {cog.MAX_BANDS} bands")
    categories = sorted(name for (name,) in category_rows) or [""]
    layout = cog.plan_layout(categories, zooms, store.tile_size)

    def lookup_by_zoom(getter: Callable[[cog.Level], int]) -> Column:
        return F.lit([getter(level) for level in reversed(layout.levels)]).cast(
            "array<long>"
        )[F.col("zoom")]

    bands = spark.createDataFrame(
        pa.table({"category": categories, "band": range(len(categories))})
    )
    blocks_across = lookup_by_zoom(lambda level: level.blocks_across)
    slot = (
        F.col("band") * blocks_across + grid.block_index("gy", BLOCK_SIZE)
    ) * blocks_across + grid.block_index("gx", BLOCK_SIZE)
    blocks = materialise(
        _compress_blocks(
            pixels.join(F.broadcast(bands), "category").withColumn("slot", slot)
        ),
        "blocks",
    )
    blocks_with_offsets, total_bytes = with_running_sum(
        blocks.withColumn("size", F.length("piece")), "before", "size", "zoom", "slot"
    )

    block_offset = F.col("before") + layout.blocks_at
    index_entries = (
        make_struct(
            position=lookup_by_zoom(get_start) + F.col("slot") * dtype.itemsize,
            piece=to_little_endian(value, dtype.itemsize),
        )
        for get_start, dtype, value in (
            (lambda level: level.offsets_at, cog.OFFSET_TYPE, block_offset),
            (lambda level: level.sizes_at, cog.SIZE_TYPE, F.col("size")),
        )
    )
    pieces = blocks_with_offsets.select(
        F.inline(
            F.array(
                make_struct(position=block_offset, piece=F.col("piece")), *index_entries
            )
        )
    )
    header = spark.createDataFrame(
        pa.table(
            {"position": list(layout.pieces), "piece": list(layout.pieces.values())}
        )
    )
    write_pieces(pieces.union(header), path, layout.blocks_at + total_bytes)


def _compress_blocks(pixels: DataFrame) -> DataFrame:
    """Return one compressed ``piece`` per ``zoom`` and ``slot``. Block size is bounded by area, regardless of traffic."""

    @F.arrow_udf("binary")
    def compress(blocks: pa.Array) -> pa.Array:
        cells = (
            [field.to_numpy() for field in block.values.flatten()] for block in blocks
        )
        return pa.array(
            [
                geotiff.compress(indices, values, BLOCK_SIZE)
                for indices, values in cells
            ],
            pa.binary(),
        )

    cell = F.expr(
        f"struct(int(gy % {BLOCK_SIZE} * {BLOCK_SIZE} + gx % {BLOCK_SIZE}) AS place, float(value) AS value)"
    )
    blocks = pixels.repartition(
        get_num_partitions(pixels.sparkSession), "zoom", "slot"
    ).groupBy("zoom", "slot")
    return blocks.agg(F.collect_list(cell).alias("cells")).select(
        "zoom", "slot", compress("cells").alias("piece")
    )
