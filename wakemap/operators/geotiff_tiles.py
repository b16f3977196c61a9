"""Encode tiles as GeoTIFFs. Blocks are compressed in parallel, so assembling a tile only shuffles compressed bytes."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakemap.formats import geotiff
from wakemap.functions import grid
from wakemap.functions.columns import expand_struct_once
from wakemap.session import get_num_partitions

_SUMMARY_FIELDS = {"pixels": pa.int64(), "value_sum": pa.float64()}
_BLOCK_TYPE = pa.struct({**_SUMMARY_FIELDS, "data": pa.binary(), "error": pa.string()})
_BANDS_TYPE = pa.list_(pa.struct({"category": pa.string(), **_SUMMARY_FIELDS}))
_FILE_TYPE = pa.struct(
    {"bands": _BANDS_TYPE, "tiff": pa.binary(), "error": pa.string()}
)


def encode_geotiff_tiles(
    pixels: DataFrame, zoom: int, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Encode one ``tiff`` per tile, with one band of ``value`` per category.

    Each row includes the georeference and a ``bands`` summary. A tile that fails to encode has an ``error`` instead.
    """

    @F.arrow_udf(from_arrow_type(_FILE_TYPE))
    def assemble_tiles(
        tiles: pa.Array, lefts: pa.Array, tops: pa.Array, pixel_sizes: pa.Array
    ) -> pa.Array:
        georefs = zip(
            lefts.to_pylist(), tops.to_pylist(), pixel_sizes.to_pylist(), strict=True
        )
        return pa.array(
            [
                _try_encode(_encode_file, tile.as_py(), tile_size, georef)
                for tile, georef in zip(tiles, georefs)
            ],
            _FILE_TYPE,
        )

    @F.arrow_udf(from_arrow_type(_BLOCK_TYPE))
    def compress_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [_try_encode(_encode_block, cells.values) for cells in blocks], _BLOCK_TYPE
        )

    block_size = geotiff.BLOCK
    row = f"gy % {tile_size}"
    column = f"gx % {tile_size}"
    block_index = F.expr(
        f"int({row} div {block_size} * {geotiff.blocks_across(tile_size)} + {column} div {block_size})"
    )
    cell = F.expr(
        f"struct(int({row} % {block_size} * {block_size} + {column} % {block_size}) AS place, float(value) AS value)"
    )
    block_keys = ["tx", "ty", "category", "number"]
    num_partitions = get_num_partitions(pixels.sparkSession)
    georeference = _georeference_columns(zoom, F.col("tx"), F.col("ty"), tile_size)
    return (
        pixels.withColumns({**grid.pixel_to_tile(tile_size), "number": block_index})
        .repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        .agg(F.collect_list(cell).alias("cells"))
        .select(*block_keys, expand_struct_once(compress_blocks("cells")))
        .repartition(num_partitions, "tx", "ty")
        .groupBy("tx", "ty")
        .agg(
            F.collect_list(F.struct("category", "number", *_BLOCK_TYPE.names)).alias(
                "blocks"
            )
        )
        .withColumns(georeference)
        .select(
            "tx",
            "ty",
            *georeference,
            expand_struct_once(assemble_tiles("blocks", *georeference)),
        )
    )


def encode_empty_geotiff(zoom: int, tx: Column, ty: Column, tile_size: int) -> Column:
    """Encode a GeoTIFF with one all-zero band for a tile with no traffic. Return null if ``tx`` or ``ty`` is null."""

    @F.arrow_udf("binary")
    def encode(lefts: pa.Array, tops: pa.Array, pixel_sizes: pa.Array) -> pa.Array:
        georefs = zip(
            lefts.to_pylist(), tops.to_pylist(), pixel_sizes.to_pylist(), strict=True
        )
        tiffs = [
            None if None in georef else geotiff.encode({"": {}}, tile_size, *georef)
            for georef in georefs
        ]
        return pa.array(tiffs, pa.binary())

    return encode(*_georeference_columns(zoom, tx, ty, tile_size).values())


def _georeference_columns(
    zoom: int, tx: Column, ty: Column, tile_size: int
) -> dict[str, Column]:
    tiles_per_side = grid.tiles_per_side(zoom)
    return {
        "left_m": grid.u_to_x(tx, tiles_per_side),
        "top_m": grid.v_to_y(ty, tiles_per_side),
        "pixel_m": grid.pixel_m(zoom, tile_size),
    }


def _try_encode(encoder, *args) -> dict:
    """Call ``encoder``, returning any exception as an ``error`` field so that one bad tile cannot fail the task."""
    try:
        return encoder(*args)
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}


def _encode_block(cells: pa.StructArray) -> dict:
    indices, values = (field.to_numpy() for field in cells.flatten())
    return {
        "pixels": len(values),
        "value_sum": values.sum(dtype=np.float64),
        "data": geotiff.compress(indices, values),
    }


def _encode_file(
    blocks: list[dict], tile_size: int, georeference: tuple[float, float, float]
) -> dict:
    blocks_by_category = defaultdict(list)
    for block in sorted(blocks, key=lambda block: (block["category"], block["number"])):
        if block["error"]:
            return {"error": block["error"]}
        blocks_by_category[block["category"]].append(block)
    bands = {
        category: {block["number"]: block["data"] for block in band_blocks}
        for category, band_blocks in blocks_by_category.items()
    }
    summary = [
        {
            "category": category,
            **{
                field: sum(block[field] for block in band_blocks)
                for field in _SUMMARY_FIELDS
            },
        }
        for category, band_blocks in blocks_by_category.items()
    ]
    return {"bands": summary, "tiff": geotiff.encode(bands, tile_size, *georeference)}
