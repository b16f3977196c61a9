"""Compute the convex hull of each group of tracks and count the tiles it intersects.

Partial hulls can be merged into the overall hull, so each task pre-aggregates its tracks to a few vertices per group
and only those are shuffled. Even a skewed group with a third of all tracks shuffles at most one row per task.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.functions.columns import let
from wakemap.functions.hulls import convex_hull, hull_edges, hull_meets
from wakemap.functions.planar import Rectangle, overlaps
from wakemap.operators.tracks import GEOMETRY, courses
from wakemap.session import get_num_partitions

_HULL_SCHEMA = "key long, tracks long, xs array<double>, ys array<double>"


def compute_convex_hulls(tracks: DataFrame, group_col: str) -> DataFrame:
    """Compute a convex hull for each value of the integer column ``group_col``.

    Each row has the number of valid ``tracks``, the vertices ``hull_x`` and ``hull_y`` in metres, and the extent.
    """
    points = courses(
        tracks.select(
            F.col(group_col).cast("long").alias("key"), GEOMETRY
        ).sortWithinPartitions("key")
    )
    partial_hulls = points.selectExpr("key", "1L AS tracks", "xs", "ys").mapInArrow(
        _merge_hulls_by_key, _HULL_SCHEMA
    )
    hulls = (
        partial_hulls.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_merge_hulls_by_key, _HULL_SCHEMA)
    )
    extent = {
        f"{axis}{bound}": F.expr(f"array_{bound}(hull_{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }
    return hulls.toDF(group_col, "tracks", "hull_x", "hull_y").withColumns(extent)


def filter_intersecting_hulls(hulls: DataFrame, area: Rectangle) -> DataFrame:
    """Keep hulls that intersect ``area``, given in metres."""
    return (
        hulls.withColumn("edges", hull_edges()).filter(hull_meets(area)).drop("edges")
    )


def with_tile_counts(hulls: DataFrame, group_col: str, canvas: Canvas) -> DataFrame:
    """Add the number of canvas tiles that intersect each extent (``box_tiles``) and each hull (``hull_tiles``).

    Within a tile column, the tiles that intersect a convex shape are contiguous, so only the range's ends are tested.
    """
    tiles_per_side = grid.tiles_per_side(canvas.zoom)
    first_tx = F.greatest(
        grid.cell_x("xmin", tiles_per_side) - 1, F.lit(canvas.first_tx)
    )
    last_tx = F.least(grid.cell_x("xmax", tiles_per_side) + 1, F.lit(canvas.last_tx))
    west = grid.u_to_x("column", tiles_per_side)
    east = grid.u_to_x(F.col("column") + 1, tiles_per_side)

    def count_column_tiles(
        top: Column, bottom: Column, intersects: Callable[[Rectangle], Column]
    ) -> Column:
        candidate_rows = F.array(
            *(
                grid.cell_y(y, tiles_per_side) + offset
                for y in (top, bottom)
                for offset in (-1, 0, 1)
            )
        )
        matching_rows = F.filter(
            candidate_rows,
            lambda row: intersects(
                Rectangle(**grid.cell_bounds("column", row, tiles_per_side))
            ),
        )
        return _count_spanned_rows(matching_rows, canvas)

    edge_ys = F.col("heights")
    count_exprs = {
        "box_tiles": count_column_tiles(
            F.col("ymax"), F.col("ymin"), lambda tile: overlaps(Rectangle(), tile)
        ),
        "hull_tiles": count_column_tiles(
            F.array_max(edge_ys), F.array_min(edge_ys), hull_meets
        ),
    }
    tile_counts = (
        hulls.withColumn("edges", hull_edges())
        .repartition(get_num_partitions(hulls.sparkSession), group_col)
        .withColumn(
            "column",
            F.explode(F.when(first_tx <= last_tx, F.sequence(first_tx, last_tx))),
        )
        .withColumn("heights", _clipped_edge_ys(west, east))
        .groupBy(group_col)
        .agg(
            *(F.sum(count_expr).alias(name) for name, count_expr in count_exprs.items())
        )
    )
    return hulls.join(tile_counts, group_col, "left").fillna(0, list(count_exprs))


def _clipped_edge_ys(west: Column, east: Column) -> Column:
    """Clip a hull's ``edges`` to the strip between two meridians and return the y coordinates of their endpoints."""

    def endpoint_ys(edge: Column) -> Column:
        def clipped_y(x: Column, y: Column) -> Column:
            slope = F.try_divide(edge["y1"] - edge["y0"], edge["x1"] - edge["x0"])
            return y + F.coalesce(
                slope * (F.least(F.greatest(x, west), east) - x), F.lit(0.0)
            )

        return F.array(
            clipped_y(edge["x0"], edge["y0"]), clipped_y(edge["x1"], edge["y1"])
        )

    def overlaps_strip(edge: Column) -> Column:
        return (F.least(edge["x0"], edge["x1"]) <= east) & (
            F.greatest(edge["x0"], edge["x1"]) >= west
        )

    return F.flatten(F.transform(F.filter("edges", overlaps_strip), endpoint_ys))


def _count_spanned_rows(tile_rows: Column, canvas: Canvas) -> Column:
    def span_length(rows: Column) -> Column:
        top = F.greatest(F.array_min(rows), F.lit(canvas.first_ty))
        bottom = F.least(F.array_max(rows), F.lit(canvas.last_ty))
        return F.when((F.size(rows) > 0) & (top <= bottom), bottom - top + 1).otherwise(
            0
        )

    return let(tile_rows, span_length)


def _merge_hulls_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same key into one hull, keeping only the hull's vertices between batches."""

    def merge_chunk(acc: tuple, chunk: tuple) -> tuple:
        return (
            chunk[0],
            acc[1] + chunk[1],
            convex_hull(np.concatenate([acc[2], chunk[2]])),
        )

    for _, chunks in groupby(
        (chunk for batch in batches for chunk in _iter_key_groups(batch)), itemgetter(0)
    ):
        key, track_count, vertices = reduce(merge_chunk, chunks, (None, 0, []))
        yield pa.record_batch(
            {
                "key": [key],
                "tracks": [track_count],
                "xs": [vertices.real],
                "ys": [vertices.imag],
            }
        )


def _iter_key_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    keys = batch["key"].to_numpy()
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist(), len(keys)]
    ):
        group = batch[start:stop]
        points = (
            group["xs"].flatten().to_numpy() + 1j * group["ys"].flatten().to_numpy()
        )
        yield int(keys[start]), int(group["tracks"].to_numpy().sum()), points[
            ~np.isnan(points)
        ]
