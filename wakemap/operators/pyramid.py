"""Build lower zoom levels by summing 2x2 groups of pixels.

Pixel DataFrames are sparse: they hold ``gx``, ``gy``, an optional ``category`` and a value, and missing pixels are 0.
Parent coordinates are computed with a bit shift, and child pixels can be summed without a shared category list.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.batches import slice_by_weight, runs, rebatch_by_key
from wakemap.session import get_num_partitions

MAX_DEPTH = 7
PIXELS_PER_PACK = 256
PIXELS_AT_ONCE = 1 << 16

_SIDE = 1 << MAX_DEPTH


def sum_pixel_totals(pixels: DataFrame, *by: str, value: str = "hits") -> DataFrame:
    """Sum ``value`` across categories into ``total``, grouped by pixel and the ``by`` columns."""
    return pixels.groupBy(*by, "gx", "gy").agg(F.sum(value).alias("total"))


def to_ancestor_pixels(pixels: DataFrame, depth: Column | int) -> DataFrame:
    """Replace ``gx`` and ``gy`` with the ancestor pixel's coordinates ``depth`` zoom levels lower, without aggregating."""
    return pixels.withColumns(
        {axis: grid.ancestor_index(axis, depth) for axis in ("gx", "gy")}
    )


def levels(
    base: DataFrame,
    base_zoom: int,
    zooms: Iterable[int],
    *by: str,
    value: str = "hits",
    packed: bool = False,
) -> DataFrame:
    """Sum ``value`` by ``zoom``, pixel and the ``by`` columns, for any zoom levels up to ``base_zoom``.

    A pixel's nearest ``MAX_DEPTH`` ancestors all fall within its own block of 128x128 base pixels. A single shuffle
    by block therefore covers all those levels, and block size is bounded regardless of traffic density.

    Use ``packed`` when neighbouring pixels are clustered in the input, as in a stored level. Pixels are then shuffled
    as arrays, each level is aggregated from the previous one, and each task emits its sums in Z-order.
    """
    zooms, min_block_zoom = list(zooms), base_zoom - MAX_DEPTH
    if not 0 <= min(zooms) <= max(zooms) <= base_zoom:
        raise ValueError(f"zooms {zooms} must lie between 0 and {base_zoom}")
    if coarse_zooms := [zoom for zoom in zooms if zoom < min_block_zoom]:
        options = {"value": value, "packed": packed}
        coarse_levels = levels(
            levels(base, base_zoom, [min_block_zoom], *by, **options),
            min_block_zoom,
            coarse_zooms,
            *by,
            **options,
        )
        fine_zooms = [zoom for zoom in zooms if zoom >= min_block_zoom]
        return (
            levels(base, base_zoom, fine_zooms, *by, **options).unionByName(
                coarse_levels
            )
            if fine_zooms
            else coarse_levels
        )
    block_cols = {
        "block_x": grid.ancestor_index("gx", MAX_DEPTH),
        "block_y": grid.ancestor_index("gy", MAX_DEPTH),
    }
    if packed:
        return _build_packed_levels(
            base.withColumns(block_cols), base_zoom, zooms, by, value
        )
    depth = base_zoom - F.col("zoom")
    return (
        base.withColumns(block_cols)
        .repartition(get_num_partitions(base.sparkSession), *block_cols)
        .withColumn("zoom", F.explode(F.lit(zooms)))
        .groupBy(
            *block_cols,
            "zoom",
            *(grid.ancestor_index(axis, depth).alias(axis) for axis in ("gx", "gy")),
            *by,
        )
        .agg(F.sum(value).alias(value))
        .drop(*block_cols)
    )


def explode_tile_ancestors(
    tiles: DataFrame, base_zoom: int, zooms: Iterable[int]
) -> DataFrame:
    """Explode each row into one row per ``zoom``, setting ``tx`` and ``ty`` to the ancestor tile at that level."""
    per_zoom = tiles.withColumn("zoom", F.explode(F.lit(list(zooms))))
    return per_zoom.withColumns(
        {
            axis: grid.ancestor_index(axis, base_zoom - F.col("zoom"))
            for axis in ("tx", "ty")
        }
    )


def sibling_window() -> Window:
    """Return a window partitioned by parent tile, with at most four tiles per partition."""
    return Window.partitionBy(
        "zoom", grid.ancestor_index("tx", 1), grid.ancestor_index("ty", 1)
    )


def with_parent_tile(tiles: DataFrame, tile_size: int = grid.TILE_SIZE) -> DataFrame:
    """Add each tile's parent name, its quadrant within the parent and the parent's child count.

    Input tiles must be distinct. Quadrant offsets are measured from the parent's south-west corner.
    """
    is_right, is_bottom = (F.col(axis).bitwiseAND(1) == 1 for axis in ("tx", "ty"))
    return tiles.withColumns(
        {
            "parent_name": grid.tile_name(
                F.col("zoom") - 1,
                grid.ancestor_index("tx", 1),
                grid.ancestor_index("ty", 1),
            ),
            "is_right": is_right,
            "is_bottom": is_bottom,
            "col_offset": F.when(is_right, tile_size // 2).otherwise(0),
            "row_offset": F.when(is_bottom, 0).otherwise(tile_size // 2),
            "children": F.count("*").over(sibling_window()).cast("int"),
        }
    )


def _build_packed_levels(
    base: DataFrame, base_zoom: int, zooms: list[int], by: tuple[str, ...], value: str
) -> DataFrame:
    """Compute ``levels`` with Arrow for pixels that already have ``block_x`` and ``block_y`` columns.

    ``spot`` is a pixel's row-major index within its block.
    """
    keys = ["block_x", "block_y", *by]
    pixel_offset = F.expr(
        f"smallint(nvl(gy & {_SIDE - 1}, 0) * {_SIDE} + nvl(gx & {_SIDE - 1}, 0)) AS spot"
    )
    amount = F.col(value).cast(base.select(F.sum(value)).schema[0].dataType)
    block_pixels = base.select(*keys, pixel_offset, amount.alias("amount"))

    def pack_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([("spot", "list"), ("amount", "list")])
            )
            yield from (_split_into_packs(chunk, keys) for chunk in blocks.to_batches())

    def aggregate_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_with_sizes = (
            (batch, batch["spot_list"].value_lengths().to_numpy()) for batch in batches
        )
        chunks = (
            batch[row_slice]
            for batch, sizes in batches_with_sizes
            for row_slice in slice_by_weight(sizes, PIXELS_AT_ONCE)
        )
        for packs in rebatch_by_key(chunks, keys):
            yield from _aggregate_block_levels(packs, base_zoom, zooms, by, value)

    pack_schema = block_pixels.select(
        *keys,
        F.array("spot").alias("spot_list"),
        F.array("amount").alias("amount_list"),
    ).schema
    level_schema = base.select(
        F.lit(base_zoom).alias("zoom"), "gx", "gy", *by, amount.alias(value)
    ).schema
    return (
        block_pixels.mapInArrow(pack_pixels, pack_schema.toNullable())
        .repartition("block_x", "block_y")
        .withColumn("position", grid.morton_code("block_x", "block_y"))
        .sortWithinPartitions("position", *keys)
        .mapInArrow(aggregate_packs, level_schema.toNullable())
    )


def _split_into_packs(blocks: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Split block arrays into rows of at most ``PIXELS_PER_PACK`` pixels, so that row count bounds batch size."""
    end_offsets = np.cumsum(blocks["spot_list"].value_lengths().to_numpy())
    pack_offsets = np.union1d(
        end_offsets, np.arange(0, end_offsets[-1], PIXELS_PER_PACK)
    ).astype(np.int32)
    packs = blocks.select(keys).take(np.searchsorted(end_offsets, pack_offsets[1:]))
    for name in ("spot_list", "amount_list"):
        packs = packs.append_column(
            name, pa.ListArray.from_arrays(pack_offsets, blocks[name].flatten())
        )
    return packs


def _aggregate_block_levels(
    packs: pa.RecordBatch,
    base_zoom: int,
    zooms: list[int],
    by: tuple[str, ...],
    value: str,
) -> Iterator[pa.RecordBatch]:
    """Aggregate complete blocks, yielding one batch per zoom level.

    Each intermediate sum is keyed by the index of its north-west base pixel.
    """
    blocks, block_ids = runs(packs.select(["block_x", "block_y", *by]))
    pixel_offsets = packs["spot_list"]
    amounts = packs["amount_list"].flatten()
    flat_indices = (block_ids * _SIDE**2).repeat(
        pixel_offsets.value_lengths().to_numpy()
    ) + pixel_offsets.flatten().to_numpy()
    for zoom in sorted(set(zooms), reverse=True):
        depth = base_zoom - zoom
        children = pa.table(
            {"place": flat_indices & ~((2**depth - 1) * (_SIDE + 1)), "amount": amounts}
        )
        sums = (
            children.group_by("place", use_threads=False)
            .aggregate([("amount", "sum")])
            .sort_by("place")
        )
        flat_indices, amounts = (
            sums["place"].to_numpy(),
            sums["amount_sum"].combine_chunks(),
        )
        block_keys = blocks.take(flat_indices // _SIDE**2)
        gx, gy = (
            pc.add(
                pc.multiply(block_coord, _SIDE >> depth),
                (axis_index & _SIDE - 1) >> depth,
            ).cast(block_coord.type)
            for block_coord, axis_index in (
                (block_keys["block_x"], flat_indices),
                (block_keys["block_y"], flat_indices // _SIDE),
            )
        )
        columns = [
            pa.repeat(pa.scalar(zoom, pa.int32()), len(block_keys)),
            gx,
            gy,
            *block_keys.columns[2:],
            amounts,
        ]
        yield pa.record_batch(columns, ["zoom", "gx", "gy", *by, value])
