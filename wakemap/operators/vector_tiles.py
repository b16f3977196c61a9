"""Encode tracks as vector tiles whose size is bounded by tile area, regardless of track count.

Tracks are snapped to a grid, so each becomes a sequence of edges between neighbouring cells. Identical edges
are merged into one with a track count. No track is dropped, and a tile has at most four edges per cell
and category. A separate table records which tracks cross each tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.formats import mvt
from wakemap.functions import grid
from wakemap.operators import raster
from wakemap.operators.batches import slice_by_weight
from wakemap.operators.tracks import segments_by_track
from wakemap.session import get_num_partitions

LAYER = "tracks"
CELLS = 512
TILE = ["zoom", "tx", "ty"]
# Encoding needs hundreds of bytes of memory per edge and feature, and a batch can hold millions of edges.
EDGES_AT_ONCE = 1 << 14
FEATURES_AT_ONCE = 256

_ENDS = ["u0", "v0", "u1", "v1"]
# Bit offset of each endpoint coordinate when an edge is packed into one integer. Packing preserves sort order.
_END_BITS = [48, 32, 16, 0]


def extract_tile_edges(
    tracks: DataFrame, max_zoom: int, track_key: str, cells: int = CELLS
) -> DataFrame:
    """Return each track's attributes with its distinct edges in each tile, in tile coordinates.

    An edge that crosses a tile boundary appears in both tiles. The start of a line is a zero-length edge.
    """
    attributes = tracks.drop("geometry").columns
    grid_size = grid.pixels_per_side("zoom", cells)
    canvas_cols = dict(
        zip(
            raster.CANVAS_COLUMNS,
            (grid_size, F.lit(0), F.lit(0), grid_size - 1, grid_size - 1),
            strict=True,
        )
    )
    zoom_segments = segments_by_track(tracks, track_key).withColumn(
        "zoom", F.explode(F.lit([*range(max_zoom + 1)]))
    )
    steps = raster.with_previous_pixel(
        raster.trace_segments(zoom_segments.withColumns(canvas_cols))
    )

    endpoints = "struct(previous_gx AS x, previous_gy AS y), struct(gx AS x, gy AS y)"
    edges = steps.selectExpr(
        *attributes,
        "zoom",
        f"least({endpoints}) AS end0",
        f"greatest({endpoints}) AS end1",
    )
    tile0, tile1 = (
        f"struct(int(end{n}.x div {cells}) AS tx, int(end{n}.y div {cells}) AS ty)"
        for n in (0, 1)
    )
    tile_edges = edges.selectExpr(
        "*", f"inline(if({tile0} = {tile1}, array({tile0}), array({tile0}, {tile1})))"
    )
    cell_centres = (
        f"int((end{n}.{axis} - t{axis} * {cells} + 0.5D) * {mvt.EXTENT // cells}) AS {tile_axis}{n}"
        for n in (0, 1)
        for axis, tile_axis in ("xu", "yv")
    )
    return tile_edges.selectExpr(*attributes, *TILE, *cell_centres).distinct()


def group_tracks_by_tile(edges: DataFrame) -> DataFrame:
    """Return one row per tile and track: its attributes, its number of ``edges``, and their extent in tile coordinates."""
    extent_exprs = (
        "min(u0) AS min_u",
        "min(least(v0, v1)) AS min_v",
        "max(u1) AS max_u",
        "max(greatest(v0, v1)) AS max_v",
    )
    per_track = edges.groupBy(*TILE, *edges.drop(*TILE, *_ENDS).columns)
    return per_track.agg(
        F.expr("count_if(u0 != u1 OR v0 != v1) AS edges"), *map(F.expr, extent_exprs)
    )


def vector_tiles(edges: DataFrame, tile_tracks: DataFrame) -> DataFrame:
    """Encode each non-empty tile as ``mvt``, from ``edges`` and their ``group_tracks_by_tile`` result.

    A feature holds the edges with the same ``category`` and ``tracks`` count, along with the tile's total track
    count for that category (``tile_tracks``). Tracks that stay within one cell are encoded as points.
    """
    line_edges = edges.filter("u0 != u1 OR v0 != v1").select(*TILE, "category", *_ENDS)
    point_edges = tile_tracks.filter("edges = 0").select(
        *TILE, "category", *["min_u", "min_v"] * 2
    )
    edge_counts = (
        line_edges.union(point_edges)
        .groupBy(*line_edges.columns)
        .agg(F.count("*").alias("tracks"))
    )
    point = F.expr("if(u0 = u1 AND v0 = v1, struct(u0, v0), NULL) AS spot")
    shifted_coords = (
        f"shiftleft({coord} + {mvt.EXTENT}L, {shift})"
        for coord, shift in zip(_ENDS, _END_BITS, strict=True)
    )
    features = edge_counts.groupBy(*TILE, "category", "tracks", point).agg(
        F.sort_array(F.collect_list(F.expr(" + ".join(shifted_coords)))).alias("course")
    )
    totals = tile_tracks.groupBy(*TILE, "category").agg(
        F.count("*").alias("tile_tracks")
    )
    geometry_type = F.expr(f"if(spot IS NULL, {mvt.LINE_STRING}, {mvt.POINT})")
    return (
        features.withColumns(
            {
                "kind": geometry_type,
                "commands": F.arrow_udf(_commands, "binary")("course"),
            }
        )
        .drop("spot", "course")
        .join(totals, [*TILE, "category"])
        .repartition(get_num_partitions(edges.sparkSession), *TILE)
        .groupBy(*TILE)
        .applyInArrow(
            _encode_tile,
            "zoom int, tx int, ty int, features bigint, tracks bigint, mvt binary",
        )
    )


def _commands(courses: pa.Array) -> pa.Array:
    lengths = courses.value_lengths().to_numpy()
    encoded = []
    for batch_slice in slice_by_weight(lengths, EDGES_AT_ONCE):
        endpoints = (
            courses[batch_slice].flatten().to_numpy()[:, None] >> np.array(_END_BITS)
            & 0xFFFF
        ) - mvt.EXTENT
        encoded.append(
            mvt.encode_geometries(
                endpoints[:, :2], endpoints[:, 2:], lengths[batch_slice]
            )
        )
    return pa.chunked_array(encoded, pa.binary()).combine_chunks()


def _encode_tile(features: pa.Table) -> pa.Table:
    attributes = ("category", "tracks", "tile_tracks")
    sorted_features = features.sort_by(
        [(name, "ascending") for name in (*attributes, "commands")]
    )
    rows = (
        row
        for batch in sorted_features.to_batches(FEATURES_AT_ONCE)
        for row in batch.to_pylist()
    )
    mvt_features = (
        (
            feature_id,
            row["kind"],
            row["commands"],
            {name: row[name] for name in attributes},
        )
        for feature_id, row in enumerate(rows)
    )
    totals = zip(features["category"], features["tile_tracks"], strict=True)
    track_count = sum(
        {category.as_py(): total.as_py() for category, total in totals}.values()
    )
    summary = {
        "features": [len(features)],
        "tracks": [track_count],
        "mvt": [mvt.encode_tile(LAYER, mvt_features)],
    }
    return pa.table({**{name: features[name][:1] for name in TILE}, **summary})
