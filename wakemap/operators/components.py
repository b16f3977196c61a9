"""Connected-component labelling and density-based clustering of pixels."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.operators import pixel_graph as graph
from wakemap.sources.scratch import materialise

ADJACENT_DISTANCE_SQUARED = 2
MERGE_FACTOR = 8
MAX_LINKS_PER_TASK = 1_000_000


def label_connected_pixels(
    pixels: DataFrame,
    weight: str,
    distance_squared: int = ADJACENT_DISTANCE_SQUARED,
    block_px: int = graph.BLOCK_PX,
    max_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Label each distinct pixel with its connected component, linking pixels within ``distance_squared``.

    A component is identified by its first pixel in row-major order, ``root_gx`` and ``root_gy``, and has the
    totals ``component_pixels`` and ``component_weight``. Each block labels its local components (patches), and
    only links between patches in adjacent blocks are merged further. Totals are also pre-aggregated per patch,
    so a component that spans the map is never collected into a single task.
    """
    labelled = materialise(
        _label_patches_by_block(pixels, weight, distance_squared, block_px), "patches"
    )
    owned_pixels = labelled.filter("is_home")
    halo_pixels = labelled.filter("NOT is_home").selectExpr("node", "patch AS other")
    links = owned_pixels.join(halo_pixels.hint("shuffle_hash"), "node").select(
        "patch", "other"
    )

    patches = owned_pixels.groupBy("patch").agg(
        F.count("*").alias("pixels"), F.sum("weight").alias("weight")
    )
    patch_roots = _with_roots(patches, links, block_px, max_links)
    sizes = patch_roots.groupBy("root").agg(
        *(F.sum(name).alias(f"component_{name}") for name in ("pixels", "weight"))
    )
    components = materialise(
        patch_roots.select("patch", "root").join(sizes, "root"), "patch-components"
    )
    return (
        owned_pixels.join(components, "patch")
        .withColumns(
            {**graph.decode_node("node"), **graph.decode_node("root", "root_")}
        )
        .select(
            "gx", "gy", "root_gx", "root_gy", "component_pixels", "component_weight"
        )
    )


def find_density_clusters(
    pixels: DataFrame, weight: str, distance_squared: int, min_weight: int
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) on weighted pixels, adding ``is_core``, ``cluster_gx`` and ``cluster_gy``.

    A pixel is core if its neighbourhood's total weight is at least ``min_weight``. Neighbouring core pixels form
    a cluster. Any other pixel is assigned to the cluster of the nearest core pixel in its neighbourhood, if any.
    """
    pixels = materialise(pixels.select("gx", "gy", weight), "weighted-pixels")
    neighbourhood_weight = F.sum(f"near_{weight}")
    classified = _join_neighbours(pixels, pixels, distance_squared).groupBy(
        "gx", "gy", weight
    )
    classified = materialise(
        classified.agg((neighbourhood_weight >= min_weight).alias("is_core")),
        "core-pixels",
    )
    core_pixels = label_connected_pixels(
        classified.filter("is_core"), weight, distance_squared
    ).select("gx", "gy", "root_gx", "root_gy")
    distance_order = F.struct("distance_squared", "near_gy", "near_gx")
    border_pixels = (
        _join_neighbours(
            classified.filter("NOT is_core"), core_pixels, distance_squared
        )
        .groupBy("gx", "gy")
        .agg(
            *(
                F.min_by(f"near_{name}", distance_order).alias(name)
                for name in ("root_gx", "root_gy")
            )
        )
    )
    clusters = core_pixels.unionByName(border_pixels).withColumnsRenamed(
        {"root_gx": "cluster_gx", "root_gy": "cluster_gy"}
    )
    return classified.join(clusters, ["gx", "gy"], "left")


def _label_patches_by_block(
    pixels: DataFrame, weight: str, distance_squared: int, block_px: int
) -> DataFrame:
    """Label each pixel with its ``patch`` in its own block (``is_home``) and in every block whose halo contains it."""
    forward_offsets = [
        offset for offset in graph.neighbour_offsets(distance_squared) if offset > 0
    ]

    def find_patches(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        node_indices = roots = np.arange(len(nodes))
        for offset in forward_offsets:
            roots = union_roots(
                roots, node_indices, graph.find_neighbour_indices(nodes, offset)
            )
        return block.drop_columns(graph.BLOCK_KEY).append_column(
            "patch", pa.array(nodes[roots])
        )

    replicated = graph.explode_to_blocks(
        pixels.withColumn("node", graph.encode_node()),
        block_px,
        math.isqrt(distance_squared),
    )
    is_home = f"gx div {block_px} = block_x AND gy div {block_px} = block_y"
    block_nodes = replicated.selectExpr(
        *graph.BLOCK_KEY, "node", f"bigint({weight}) AS weight", f"{is_home} AS is_home"
    )
    return graph.group_by_block(block_nodes).applyInArrow(
        find_patches, "node long, weight long, is_home boolean, patch long"
    )


def _join_neighbours(
    pixels: DataFrame, candidates: DataFrame, distance_squared: int
) -> DataFrame:
    """Join distinct pixels to the ``candidates`` within range, prefixing the candidate columns with ``near_``.

    The join key is a grid cell as wide as the neighbourhood, so no key has more rows than a cell has pixels.
    """
    radius = math.isqrt(distance_squared)
    cell_px = 2 * radius + 1
    probe_side = graph.explode_to_blocks(
        pixels.withColumn("node", graph.encode_node()), cell_px, radius
    )
    build_side = candidates.selectExpr(
        f"gx div {cell_px} AS block_x",
        f"gy div {cell_px} AS block_y",
        *(f"{c} AS near_{c}" for c in candidates.columns),
    )
    distance_squared_expr = F.expr(
        "(gx - near_gx) * (gx - near_gx) + (gy - near_gy) * (gy - near_gy)"
    )
    pairs = probe_side.join(
        build_side.hint("shuffle_hash"), graph.BLOCK_KEY
    ).withColumn("distance_squared", distance_squared_expr)
    return pairs.filter(F.col("distance_squared") <= distance_squared)


def _with_roots(
    patches: DataFrame, links: DataFrame, block_px: int, max_links: int
) -> DataFrame:
    """Add each patch's component ``root`` by merging linked patches within progressively larger blocks.

    The number of passes depends on the map size, not on path length. Once at most ``max_links`` links
    remain, they are merged in a single final pass.
    """
    patches = patches.withColumn("root", F.col("patch"))
    while True:
        links = materialise(links.filter("patch != other").distinct(), "patch-links")
        is_last_pass = links.count() <= max_links
        block_px = 1 << 32 if is_last_pass else block_px * MERGE_FACTOR
        patch_block, other_block = (
            F.struct(
                *(
                    F.floor(position / block_px)
                    for position in graph.decode_node(endpoint).values()
                )
            )
            for endpoint in ("patch", "other")
        )
        merged = (
            links.filter(patch_block == other_block)
            .groupBy(patch_block)
            .applyInArrow(_merge_patches, "old long, new long")
        )
        root_mapping = materialise(merged, "patch-renames")
        patches = _remap_values(patches, "root", root_mapping)
        if is_last_pass:
            return patches
        links = _remap_values(
            _remap_values(links, "patch", root_mapping), "other", root_mapping
        )


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _merge_patches(links: pa.Table) -> pa.Table:
    patches, endpoints = np.unique(
        [links["patch"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "old": patches,
            "new": patches[
                union_roots(np.arange(len(patches)), *endpoints.reshape(2, -1))
            ],
        }
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge every ``a[i]`` with ``b[i]`` by vectorised union-find and return the minimum of each element's set."""
    roots = roots.copy()
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
