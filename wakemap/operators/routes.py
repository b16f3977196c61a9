"""Shortest-path sailing distances over pixels with vessel traffic."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.operators import pixel_graph as graph
from wakemap.operators.components import ADJACENT_DISTANCE_SQUARED
from wakemap.operators.numbering import numbered
from wakemap.sources.scratch import materialise

HALO_PX = 64

_UNREACHED = 2**31 - 1
_PASSES_PER_COMPACTION = 8


def with_hub_flag(totals: DataFrame, hub_fraction: Fraction) -> DataFrame:
    """Flag the top ``hub_fraction`` of pixels by total (rounded up) as ``is_hub``. Ties favour north, then west."""
    ranked, pixel_count = numbered(totals, "rank", F.desc("total"), "gy", "gx")
    return ranked.withColumn(
        "is_hub", F.col("rank") <= math.ceil(pixel_count * hub_fraction)
    ).drop("rank")


def compute_hub_distances(
    pixels: DataFrame, block_px: int = graph.BLOCK_PX, halo_px: int = HALO_PX
) -> DataFrame:
    """Find each pixel's nearest hub (``is_hub``) and its distance in adjacent-pixel steps; null if unreachable.

    Ties favour the northernmost hub, then the westernmost. Each iteration relaxes blocks to local convergence
    and writes the improved distances; only blocks that receive updates from another block are reprocessed.
    The wide halo lets a route that repeatedly crosses a block boundary advance many steps per iteration.
    """
    node = graph.encode_node()
    distances = pixels.select(
        node.alias("node"),
        F.expr(f"if(is_hub, 0L, {_UNREACHED}) AS steps"),
        node.alias("hub"),
    )
    active_nodes = graph.explode_to_blocks(distances, block_px, halo_px)
    iteration = 0
    while True:
        relaxed = graph.group_by_block(active_nodes).applyInArrow(
            _relax_block, "node long, steps long, hub long, by_x long, by_y long"
        )
        updates = materialise(relaxed, "hub-distances")
        distances = distances.unionByName(updates.drop("by_x", "by_y"))
        block_updates = graph.explode_to_blocks(updates, block_px, halo_px)
        active_blocks = block_updates.filter(
            "block_x != by_x OR block_y != by_y"
        ).select(*graph.BLOCK_KEY)
        if active_blocks.isEmpty():
            break
        iteration += 1
        if iteration % _PASSES_PER_COMPACTION == 0:
            distances = materialise(_select_nearest_hub(distances), "hub-distances")
        active_nodes = graph.explode_to_blocks(distances, block_px, halo_px).join(
            active_blocks.distinct(), graph.BLOCK_KEY, "semi"
        )

    nearest_hubs = _select_nearest_hub(distances).withColumn(
        "hub", F.when(F.col("steps") < _UNREACHED, F.col("hub"))
    )
    return nearest_hubs.withColumns(
        {**graph.decode_node("node"), **graph.decode_node("hub", "hub_")}
    ).selectExpr(
        "gx", "gy", "if(hub IS NULL, NULL, int(steps)) AS n_steps", "hub_gx", "hub_gy"
    )


def _select_nearest_hub(distances: DataFrame) -> DataFrame:
    return (
        distances.groupBy("node")
        .agg(F.min(F.struct("steps", "hub")).alias("best"))
        .select("node", "best.*")
    )


def _relax_block(block: pa.Table) -> pa.Table:
    """Propagate known distances within one block and return the nodes whose distance or hub improved."""
    block = block.sort_by(
        [("node", "ascending"), ("steps", "ascending"), ("hub", "ascending")]
    )
    nodes, best_row = np.unique(block["node"].to_numpy(), return_index=True)
    steps = block["steps"].to_numpy()[best_row]
    hubs, hub_indices = np.unique(
        block["hub"].to_numpy()[best_row], return_inverse=True
    )
    neighbours = np.column_stack(
        [
            graph.find_neighbour_indices(nodes, offset)
            for offset in graph.neighbour_offsets(ADJACENT_DISTANCE_SQUARED)
        ]
    )

    # Encode step count and hub index in one integer, so taking the minimum also breaks ties between hubs.
    step_cost = len(hubs)
    initial_cost = steps * step_cost + hub_indices
    cost = initial_cost.copy()
    frontier = np.flatnonzero(steps < _UNREACHED)
    while frontier.size:
        targets = neighbours[frontier].ravel()
        candidate_cost = np.repeat(cost[frontier] + step_cost, neighbours.shape[1])
        is_better = candidate_cost < cost[targets]
        np.minimum.at(cost, targets[is_better], candidate_cost[is_better])
        frontier = np.unique(targets[is_better])

    improved = np.flatnonzero(cost < initial_cost)
    source_block = {
        f"by_{axis}": pa.repeat(block[f"block_{axis}"][0], len(improved))
        for axis in "xy"
    }
    return pa.table(
        {
            "node": nodes[improved],
            "steps": cost[improved] // step_cost,
            "hub": hubs[cost[improved] % step_cost],
            **source_block,
        }
    )
