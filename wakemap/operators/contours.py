"""Trace contours around pixels at or above a threshold as closed rings, with no seams at tile boundaries.

Each block traces its own contour fragments, most of which close within the block. Open fragments are linked by pointer
jumping on their endpoints alone, which takes a number of joins logarithmic in the length of the longest ring. Their
corner arrays are only combined afterwards.

With north up, a ring keeps the foreground pixels on its right, and turns right where two of them touch only diagonally.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import MAX_MAP_PIXELS
from wakemap.functions import grid
from wakemap.functions.columns import make_struct
from wakemap.functions.mercator import Crs
from wakemap.operators.tracks import GEOMETRY, with_crs
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise

BLOCK_PX = 1024

# A corner is encoded as y * _ROW_STRIDE + x, and a visit to it as 4 * corner + the incoming heading.
_ROW_STRIDE = MAX_MAP_PIXELS + 1
# Headings are numbered clockwise from east. Pixels around a corner go clockwise from north-east, one bit each.
_EASTWARD = np.array([1, 0, -1, 0])
_SOUTHWARD = np.array([0, 1, 0, -1])
_PIXEL_CORNER_OFFSETS = ((0, 1), (0, 0), (1, 0), (1, 1))

_FRAGMENT_SCHEMA = (
    "level int, entry long, exit long, sides long, area long, corners array<long>"
)


def contour_rings(
    totals: DataFrame, levels: Iterable[int], block_px: int = BLOCK_PX
) -> DataFrame:
    """Return the contour rings around the pixels whose ``total`` is at or above each ``level``.

    ``ring_x`` and ``ring_y`` list the corners where a ring turns, from ``start_x``, ``start_y`` (first in row-major
    order, not repeated). ``is_hole`` marks counter-clockwise rings. ``perimeter`` and ``area`` are in pixels.
    """
    fragments = materialise(
        _build_fragments(totals, sorted(set(levels)), block_px), "contour-stretches"
    )
    closed_fragments = fragments.filter("entry = exit")
    open_fragments = fragments.filter("entry != exit")
    ordered_corners = F.sort_array(
        F.collect_list(F.struct("distance", "corners")), asc=False
    )["corners"]
    merged_rings = (
        open_fragments.join(_rank_ring_fragments(open_fragments), ["level", "entry"])
        .groupBy("level", "ring")
        .agg(
            F.sum("sides").alias("sides"),
            F.sum("area").alias("area"),
            F.flatten(ordered_corners).alias("corners"),
        )
    )
    rings = closed_fragments.drop("entry", "exit").unionByName(
        merged_rings.drop("ring")
    )
    start_index = F.expr("int(array_position(corners, array_min(corners)))")
    rotated_corners = F.expr(
        "concat(slice(corners, first, size(corners)), slice(corners, 1, first - 1))"
    )
    return (
        rings.withColumn("first", start_index)
        .withColumn("corners", rotated_corners)
        .selectExpr(
            "level",
            f"corners[0] % {_ROW_STRIDE} AS start_x",
            f"corners[0] div {_ROW_STRIDE} AS start_y",
            "area < 0 AS is_hole",
            "sides AS perimeter",
            "abs(area) AS area",
            f"transform(corners, corner -> corner % {_ROW_STRIDE}) AS ring_x",
            f"transform(corners, corner -> corner div {_ROW_STRIDE}) AS ring_y",
        )
    )


def rings_to_lines(
    rings: DataFrame, zoom: int, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Convert rings to a track DataFrame of closed linestrings in Mercator metres."""
    map_pixels = grid.pixels_per_side(zoom, tile_size)
    closed_coords = (
        F.array_append(axis, F.col(axis)[0]) for axis in ("ring_x", "ring_y")
    )
    line = F.zip_with(
        *closed_coords,
        lambda x, y: make_struct(
            x=grid.u_to_x(x, map_pixels), y=grid.v_to_y(y, map_pixels)
        ),
    )
    return with_crs(
        rings.withColumn(GEOMETRY, F.array(line)).drop("ring_x", "ring_y"),
        Crs.MERCATOR,
        "linestring",
    )


def _build_fragments(totals: DataFrame, levels: list[int], block_px: int) -> DataFrame:
    """Trace fragments per block. A block owns its pixels' north-west corners, so it needs a west and north halo."""

    def trace_block(block_key: tuple, pixels: pa.Table) -> pa.Table:
        gx, gy, total = (pixels[name].to_numpy() for name in ("gx", "gy", "total"))
        west, north = (index.as_py() * block_px for index in block_key)
        visits = {
            level: _find_corner_visits(
                gx[total >= level], gy[total >= level], west, north, block_px
            )
            for level in levels
        }
        return pa.concat_tables(
            _trace_fragments(level, *level_visits)
            for level, level_visits in visits.items()
        )

    foreground = totals.filter(F.col("total") >= levels[0])
    for axis in ("gx", "gy"):
        blocks = F.sequence(
            grid.block_index(axis, block_px),
            grid.block_index(F.col(axis) + 1, block_px),
        )
        foreground = foreground.withColumn(f"block_{axis}", F.explode(blocks))
    blocks = foreground.repartition(
        get_num_partitions(totals.sparkSession), "block_gx", "block_gy"
    ).groupBy("block_gx", "block_gy")
    return blocks.applyInArrow(trace_block, _FRAGMENT_SCHEMA)


def _find_corner_visits(
    gx: np.ndarray, gy: np.ndarray, west: int, north: int, block_px: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all contour visits to a block's pixel corners in ascending order, with each visit's outgoing heading."""
    x, y = (
        np.concatenate([axis + offset[i] for offset in _PIXEL_CORNER_OFFSETS])
        for i, axis in enumerate((gx, gy))
    )
    is_in_block = (
        (x >= west) & (x < west + block_px) & (y >= north) & (y < north + block_px)
    )
    corners, corner_indices = np.unique(
        (y * _ROW_STRIDE + x)[is_in_block], return_inverse=True
    )
    ahead_left = np.zeros((len(corners), 4), bool)
    ahead_left[corner_indices, np.repeat(np.arange(4), len(gx))[is_in_block]] = True
    ahead_right, behind_right, behind_left = (
        np.roll(ahead_left, -turns, axis=1) for turns in (1, 2, 3)
    )
    corner, heading = arrivals = np.nonzero(behind_right & ~behind_left)
    turn = np.where(ahead_right[arrivals], -ahead_left[arrivals].astype(int), 1)
    return corners[corner] * 4 + heading, (heading + turn) % 4


def _trace_fragments(
    level: int, visits: np.ndarray, out_headings: np.ndarray
) -> pa.Table:
    """Link visits into fragments: first the open fragments that enter the block, then the remaining closed rings."""
    corners = visits >> 2
    next_visits = (
        corners + _SOUTHWARD[out_headings] * _ROW_STRIDE + _EASTWARD[out_headings]
    ) * 4 + out_headings
    next_indices = np.searchsorted(visits, next_visits)
    successors = np.where(
        visits.take(next_indices, mode="clip") == next_visits, next_indices, -1
    )
    entry_indices = np.setdiff1d(np.arange(len(visits)), successors).tolist()

    order = []
    starts = []
    successors = successors.tolist()
    is_traced = [False] * len(visits) + [True]
    for visit in chain(entry_indices, range(len(visits))):
        if not is_traced[visit]:
            starts.append(len(order))
        while not is_traced[visit]:
            is_traced[visit] = True
            order.append(visit)
            visit = successors[visit]

    order, bounds = np.array(order, int), np.array([*starts, len(order)])
    is_turn = (visits % 4 != out_headings)[order]

    def prefix_sums_at_bounds(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])[bounds]

    return pa.table(
        {
            "level": np.full(len(starts), level, np.int32),
            "entry": visits[order[bounds[:-1]]],
            "exit": next_visits[order[bounds[1:] - 1]],
            "sides": np.diff(bounds),
            "area": np.diff(
                prefix_sums_at_bounds(
                    (corners % _ROW_STRIDE * _SOUTHWARD[out_headings])[order]
                )
            ),
            "corners": pa.ListArray.from_arrays(
                prefix_sums_at_bounds(is_turn).astype(np.int32), corners[order[is_turn]]
            ),
        }
    )


def _rank_ring_fragments(fragments: DataFrame) -> DataFrame:
    """Use pointer jumping to find each fragment's ``ring`` (the ring's minimum ``entry``) and ``distance`` ahead to it.

    Each fragment tracks the minimum entry in its span. If the next span has the same minimum, the two cover the whole
    ring, as do those of all its other fragments by then. A fragment whose successor was removed is thus finished too.
    """
    active = fragments.selectExpr(
        "level", "entry", "exit", "entry AS ring", "0L AS distance"
    )
    finished = []
    for iteration in count():
        successors = active.toDF(
            "level", "exit", "beyond", "next_ring", "next_distance"
        )
        updated = active.join(successors, ["level", "exit"], "left").selectExpr(
            "level",
            "entry",
            "beyond AS exit",
            "least(ring, next_ring) AS ring",
            f"if(next_ring < ring, {2**iteration}L + next_distance, distance) AS distance",
            "coalesce(next_ring = ring, true) AS is_finished",
        )
        updated = materialise(updated, "contour-links")
        finished.append(
            updated.filter("is_finished").select("level", "entry", "ring", "distance")
        )
        active = updated.filter("NOT is_finished").drop("is_finished")
        if active.isEmpty():
            return reduce(DataFrame.union, finished)
