"""Represent pixels as a graph partitioned into square blocks of the map.

A shipping lane is a chain of thousands of pixels, so pixel-to-pixel message passing would take
thousands of shuffles. Graph operators instead process one block, plus a halo, within a task, and use
Spark for cross-block work. A block's size is bounded by its area, regardless of traffic.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wakemap.session import get_num_partitions

BLOCK_PX = 1024
BLOCK_KEY = ["block_x", "block_y"]

_COLUMN_BITS = 32
_COLUMN_MASK = (1 << _COLUMN_BITS) - 1


def encode_node(gx: str = "gx", gy: str = "gy") -> Column:
    """Pack pixel coordinates into a node id that sorts north to south, then west to east."""
    return F.shiftleft(gy, _COLUMN_BITS) + F.col(gx)


def decode_node(node_col: str, prefix: str = "") -> dict[str, Column]:
    """Unpack a node id into ``gx`` and ``gy`` columns, with ``prefix`` prepended to their names."""
    return {
        f"{prefix}gx": F.col(node_col).bitwiseAND(_COLUMN_MASK),
        f"{prefix}gy": F.shiftright(node_col, _COLUMN_BITS),
    }


def explode_to_blocks(nodes: DataFrame, block_px: int, halo_px: int) -> DataFrame:
    """Replicate each ``node`` to every block that contains it or lies within ``halo_px`` of it."""
    for name, coordinate in zip(BLOCK_KEY, decode_node("node").values(), strict=True):
        block_bounds = (
            F.floor((coordinate + offset) / block_px) for offset in (-halo_px, halo_px)
        )
        nodes = nodes.withColumn(name, F.explode(F.sequence(*block_bounds)))
    return nodes


def group_by_block(df: DataFrame) -> GroupedData:
    """Group rows by block, repartitioning to spread the blocks across all cores."""
    return df.repartition(get_num_partitions(df.sparkSession), *BLOCK_KEY).groupBy(
        *BLOCK_KEY
    )


def neighbour_offsets(distance_squared: int) -> list[int]:
    """Return the node id offsets of all other pixels within the given squared distance."""
    span = range(-math.isqrt(distance_squared), math.isqrt(distance_squared) + 1)
    return [
        (dy << _COLUMN_BITS) + dx
        for dy in span
        for dx in span
        if 0 < dx * dx + dy * dy <= distance_squared
    ]


def find_neighbour_indices(nodes: np.ndarray, offset: int) -> np.ndarray:
    """Return the index in sorted ``nodes`` of each node's neighbour at ``offset``, or its own index if it has none."""
    indices = np.minimum(np.searchsorted(nodes, nodes + offset), len(nodes) - 1)
    return np.where(nodes[indices] == nodes + offset, indices, np.arange(len(nodes)))
