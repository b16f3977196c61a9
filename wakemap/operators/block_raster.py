"""Count hits on high-resolution maps, where a segment crosses many pixels and a task's tracks rarely overlap.

Map-side aggregation gains almost nothing in that case. Instead, segments are split at the boundaries of square blocks,
the pieces are shuffled by block and band, and each task counts hits per block in a streaming pass. No pixels are
shuffled, and a task holds only one block and one chunk of hits in memory, however dense the block is. The counts are
identical to those of ``raster.rasterise_tracks``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from wakemap.canvas import Canvas
from wakemap.operators import raster
from wakemap.operators.batches import slice_by_weight, runs
from wakemap.operators.tracks import segments
from wakemap.session import get_num_partitions

BLOCK_PX = 512
HITS_PER_BATCH = 1 << 16

_PIXELS_PER_BLOCK = BLOCK_PX**2
# ``spot`` is the row-major offset of a piece's first pixel in its block; ``error`` is the Bresenham error term there.
_PIECE_EXPRESSIONS = {
    "spot": f"gy % {BLOCK_PX} * {BLOCK_PX} + gx % {BLOCK_PX}",
    "length": "last_step - first_step + 1",
    "dx": "gx1 - gx0",
    "dy": "gy1 - gy0",
    "error": "(2 * first_step * least(abs(gx1 - gx0), abs(gy1 - gy0)) + bias) % (2 * greatest(n_steps, 1))",
}


def draw_counts(tracks: DataFrame, canvas: Canvas, *by: str) -> DataFrame:
    """Count ``hits`` by pixel and the ``by`` columns. Each task emits its pixels grouped by block."""
    pieces = raster.split_segments_by_block(
        segments(tracks), canvas, BLOCK_PX
    ).selectExpr(
        "shiftleft(block_x, 32) + block_y AS block",
        *by,
        *(f"int({expr}) AS {name}" for name, expr in _PIECE_EXPRESSIONS.items()),
    )
    gx, gy, hits = (StructField(name, LongType()) for name in ("gx", "gy", "hits"))
    return (
        pieces.repartition(get_num_partitions(tracks.sparkSession), "block", *by)
        .sortWithinPartitions("block", *by)
        .mapInArrow(
            _count_hits,
            StructType([gx, gy, *(pieces.schema[name] for name in by), hits]),
        )
    )


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count hits per pixel, using a dense array for blocks that may span chunks and a sort for the rest."""
    counts = np.zeros(_PIXELS_PER_BLOCK, np.int64)
    pending_block = None

    def flush_block(block: pa.RecordBatch) -> pa.RecordBatch:
        nonzero_offsets = np.flatnonzero(counts != 0)
        hits, counts[nonzero_offsets] = counts[nonzero_offsets], 0
        return _build_pixel_batch(block, nonzero_offsets, hits)

    for pieces in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_weight(batch["length"].to_numpy(), HITS_PER_BATCH)
    ):
        blocks, block_indices = runs(pieces.drop_columns(list(_PIECE_EXPRESSIONS)))
        if pending_block is not None and not pending_block.equals(blocks[:1]):
            yield flush_block(pending_block)
        offsets = _places(pieces, block_indices)
        pending_block = blocks[-1:]
        if last_block_start := block_indices[-1] * _PIXELS_PER_BLOCK:
            np.add.at(counts, offsets[offsets < _PIXELS_PER_BLOCK], 1)
            yield flush_block(blocks[:1])
            yield _build_pixel_batch(
                blocks,
                *np.unique(
                    offsets[
                        (offsets >= _PIXELS_PER_BLOCK) & (offsets < last_block_start)
                    ],
                    return_counts=True,
                ),
            )
            offsets = offsets[offsets >= last_block_start] - last_block_start
        np.add.at(counts, offsets, 1)
    if pending_block is not None:
        yield flush_block(pending_block)


def _places(pieces: pa.RecordBatch, block_indices: np.ndarray) -> np.ndarray:
    """Return the flat pixel offset of every hit, with blocks laid out consecutively by index."""
    start_offset, length, dx, dy, error = (
        pieces[name].to_numpy().astype(np.int64) for name in _PIECE_EXPRESSIONS
    )
    strides = np.sign(dx), np.sign(dy) * BLOCK_PX
    major_stride, minor_stride = np.where(abs(dx) >= abs(dy), strides, strides[::-1])
    rise = 2 * np.minimum(abs(dx), abs(dy))
    run = 2 * np.maximum(abs(dx), abs(dy)).clip(min=1)
    step = np.arange(length.sum()) - (np.cumsum(length) - length).repeat(length)
    # Adding 0.5 keeps each quotient at least 2**-32 from an integer, well above floating-point error within a block.
    minor_steps = (
        step * (rise / run).repeat(length) + ((error + 0.5) / run).repeat(length)
    ).astype(np.int64)
    return (
        (block_indices * _PIXELS_PER_BLOCK + start_offset).repeat(length)
        + step * major_stride.repeat(length)
        + minor_steps * minor_stride.repeat(length)
    )


def _build_pixel_batch(
    blocks: pa.RecordBatch, offsets: np.ndarray, hits: np.ndarray
) -> pa.RecordBatch:
    block_keys = blocks.take(offsets // _PIXELS_PER_BLOCK)
    block = block_keys["block"].to_numpy()
    bands = block_keys.drop_columns(["block"])
    gx = (block >> 32) * BLOCK_PX + (offsets & BLOCK_PX - 1)
    gy = (block & 0xFFFFFFFF) * BLOCK_PX + (offsets // BLOCK_PX & BLOCK_PX - 1)
    return pa.record_batch(
        [gx, gy, *bands.columns, hits], ["gx", "gy", *bands.column_names, "hits"]
    )
