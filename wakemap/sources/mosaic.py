"""Read a Cloud Optimized GeoTIFF written by ``export_mosaic`` using byte-range reads, like a remote GIS client."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Box
from wakemap.formats.cog import (
    BLOCK_SIZE,
    OFFSET_TYPE,
    SIZE_TYPE,
    Level,
    decompress_block,
    read_layout,
)
from wakemap.functions import grid
from wakemap.functions.columns import expand_struct_once
from wakemap.session import get_num_partitions
from wakemap.sources import files
from wakemap.sources.files import resolve_arrow_path

_BYTE_RANGES_SCHEMA = "zoom int, band int, block_x int, block_y int, byte_offset bigint, byte_count bigint"
_BLOCKS_PER_BATCH = 64


def read_blocks(
    spark: SparkSession,
    path: str,
    zooms: Iterable[int] | None = None,
    bbox: Box | None = None,
) -> DataFrame:
    """Read the stored blocks, optionally filtered to those at ``zooms`` that intersect ``bbox``.

    Only matching blocks and index entries are fetched. Each row has the block's ``zoom``, 1-based ``band``,
    ``category``, grid position, north-west corner, byte range and ``block_bytes``.
    """
    uri = files.get_qualified_uri(spark, path)
    with _open_input_file(uri) as file:
        categories, levels = read_layout(file.read_at)
    by_zoom = {level.zoom: level for level in levels}
    requested_zooms = set(by_zoom if zooms is None else zooms)
    if not requested_zooms or not requested_zooms <= by_zoom.keys():
        raise ValueError(
            f"{path} holds the zooms {sorted(by_zoom)}, not {sorted(requested_zooms)}"
        )

    def look_up_byte_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _open_input_file(uri) as file:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield from _read_block_ranges(file, by_zoom[row["zoom"]], **row)

    @F.arrow_udf("binary")
    def fetch_blocks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        with _open_input_file(uri) as file:
            for offsets, sizes in batches:
                blocks = map(file.read_at, sizes.to_pylist(), offsets.to_pylist())
                yield from (
                    pa.array(chunk, pa.binary())
                    for chunk in batched(blocks, _BLOCKS_PER_BATCH)
                )

    index_df = reduce(
        DataFrame.union,
        (
            _get_index_ranges(spark, by_zoom[zoom], len(categories), bbox)
            for zoom in requested_zooms
        ),
    )
    byte_ranges_df = index_df.repartition(get_num_partitions(spark)).mapInArrow(
        look_up_byte_ranges, _BYTE_RANGES_SCHEMA
    )
    grid_size = F.lit(
        [
            by_zoom[zoom].side if zoom in by_zoom else 0
            for zoom in range(max(by_zoom) + 1)
        ]
    )[F.col("zoom")]
    band_lookup = pa.table(
        {
            "band": pa.array(range(1, len(categories) + 1), pa.int32()),
            "category": categories,
        }
    )
    return byte_ranges_df.join(
        F.broadcast(spark.createDataFrame(band_lookup)), "band"
    ).withColumns(
        {
            "left_m": grid.u_to_x(F.col("block_x") * BLOCK_SIZE, grid_size),
            "top_m": grid.v_to_y(F.col("block_y") * BLOCK_SIZE, grid_size),
            "block_bytes": fetch_blocks("byte_offset", "byte_count"),
        }
    )


def with_block_sums(blocks_df: DataFrame) -> DataFrame:
    """Add each block's non-zero pixel count (``pixels``) and sum of pixel values (``value_sum``)."""

    @F.arrow_udf("pixels bigint, value_sum double")
    def compute_block_sums(block_bytes: pa.Array) -> pa.Array:
        arrays = (decompress_block(block.as_buffer()) for block in block_bytes)
        sums = [
            (np.count_nonzero(array), array.sum(dtype=np.float64)) for array in arrays
        ]
        return pa.array(
            sums, pa.struct({"pixels": pa.int64(), "value_sum": pa.float64()})
        )

    return blocks_df.select("*", expand_struct_once(compute_block_sums("block_bytes")))


def _get_index_ranges(
    spark: SparkSession, level: Level, num_bands: int, bbox: Box | None
) -> DataFrame:
    """Return the ``first`` and ``last`` block column to look up for each band and block row intersecting ``bbox``."""
    bounds = (bbox or Box(-180, -90, 180, 90)).in_metres()
    first, last = (
        grid.block_index(grid.cell_x(x, level.side), BLOCK_SIZE)
        for x in (bounds.xmin, bounds.xmax)
    )
    top, bottom = (
        grid.block_index(grid.cell_y(y, level.side), BLOCK_SIZE)
        for y in (bounds.ymax, bounds.ymin)
    )
    columns = (
        F.lit(level.zoom),
        F.col("id").cast("int"),
        F.explode(F.sequence(top, bottom)),
        first,
        last,
    )
    return (
        spark.range(1, num_bands + 1, numPartitions=1)
        .select(*columns)
        .toDF("zoom", "band", "block_y", "first", "last")
    )


def _read_block_ranges(
    file: pa.NativeFile,
    level: Level,
    zoom: int,
    band: int,
    block_y: int,
    first: int,
    last: int,
) -> Iterator[pa.RecordBatch]:
    start_index = (
        (band - 1) * level.blocks_across + block_y
    ) * level.blocks_across + first

    def read_index(offset: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            file.read_at(
                (last - first + 1) * dtype.itemsize,
                offset + start_index * dtype.itemsize,
            ),
            dtype,
        )

    sizes = read_index(level.sizes_at, SIZE_TYPE)
    if len(non_empty := np.flatnonzero(sizes)):
        block_keys = np.array(
            np.broadcast_arrays(zoom, band, first + non_empty, block_y), np.int32
        )
        byte_ranges = np.array(
            [read_index(level.offsets_at, OFFSET_TYPE)[non_empty], sizes[non_empty]],
            np.int64,
        )
        yield pa.record_batch(
            [*block_keys, *byte_ranges],
            [field.split()[0] for field in _BYTE_RANGES_SCHEMA.split(", ")],
        )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)
