"""Douglas-Peucker line simplification (The Canadian Cartographer, 1973)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.formats import wkb
from wakemap.functions import shapes
from wakemap.functions.columns import expand_struct_once
from wakemap.functions.mercator import Crs
from wakemap.operators.tracks import GEOMETRY, ensure_wkb, get_crs, with_crs


def simplify_geometries(tracks: DataFrame, tolerance_m: float) -> DataFrame:
    """Project valid tracks to Mercator metres and drop vertices that deviate by at most ``tolerance_m``.

    ``kept_vertex_nos`` holds each retained vertex's index in its original line. Tracks are
    simplified row by row, so no shuffle is needed.
    """
    tracks = ensure_wkb(tracks)
    read_shapes = shapes.make_shape_reader(get_crs(tracks), Crs.MERCATOR)

    def simplify_shapes(geometry: pa.Array) -> pa.Array:
        lines, _ = read_shapes(geometry)
        keep_mask = _douglas_peucker(lines, tolerance_m)
        vertex_counts = np.diff(
            wkb.sizes_to_offsets(keep_mask)[
                wkb.sizes_to_offsets(lines.vertices_per_line)
            ]
        )
        simplified_lines = lines._replace(
            x=lines.x[keep_mask], y=lines.y[keep_mask], vertices_per_line=vertex_counts
        )
        vertex_indices = wkb.positions_within_runs(lines.vertices_per_line)[
            keep_mask
        ].astype(np.int32)
        kept_vertex_nos = pa.ListArray.from_arrays(
            simplified_lines.shape_offsets.astype(np.int32), vertex_indices
        )
        return shapes.build_struct_array(
            geometry=wkb.encode(simplified_lines), kept_vertex_nos=kept_vertex_nos
        )

    result = F.arrow_udf(
        simplify_shapes, "geometry binary, kept_vertex_nos array<int>"
    )("original")
    original_tracks = tracks.drop(*shapes.MEASURES).withColumnRenamed(
        GEOMETRY, "original"
    )
    simplified_tracks = original_tracks.select("*", expand_struct_once(result)).drop(
        "original"
    )
    return with_crs(simplified_tracks.filter(F.isnotnull(GEOMETRY)), Crs.MERCATOR)


def explode_kept_vertices(simplified_tracks: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per retained vertex, with its original ``vertex_no``."""
    indexed_vertices = F.arrays_zip(
        shapes.vertices(GEOMETRY, Crs.MERCATOR, Crs.MERCATOR).alias("vertex"),
        "kept_vertex_nos",
    )
    return simplified_tracks.select(*keep_cols, F.inline(indexed_vertices)).selectExpr(
        *keep_cols,
        "vertex.line_no",
        "kept_vertex_nos AS vertex_no",
        "vertex.x",
        "vertex.y",
    )


def _douglas_peucker(lines: wkb.LineBatch, tolerance: float) -> np.ndarray:
    """Return a mask of vertices to keep, splitting spans in vectorised passes until all are within ``tolerance``."""
    line_offsets = wkb.sizes_to_offsets(lines.vertices_per_line)
    first = line_offsets[:-1]
    last = line_offsets[1:] - 1
    keep_mask = np.zeros(len(lines.x), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        n_interior = last - first - 1
        start = np.repeat(first, n_interior)
        end = np.repeat(last, n_interior)
        span_offsets = wkb.sizes_to_offsets(n_interior)[:-1]
        vertex = start + 1 + wkb.positions_within_runs(n_interior)
        distance = _distance_to_chord(lines.x, lines.y, vertex, start, end)
        max_distance = np.maximum.reduceat(distance, span_offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, n_interior), vertex, end),
            span_offsets,
        )
        split_mask = max_distance > tolerance
        keep_mask[farthest[split_mask]] = True
        first = np.concatenate([first[split_mask], farthest[split_mask]])
        last = np.concatenate([farthest[split_mask], last[split_mask]])
    return keep_mask


def _distance_to_chord(x, y, vertex, start, end) -> np.ndarray:
    dx = x[end] - x[start]
    dy = y[end] - y[start]
    px = x[vertex] - x[start]
    py = y[vertex] - y[start]
    length_squared = dx * dx + dy * dy
    projection = np.clip(
        (px * dx + py * dy) / np.where(length_squared > 0, length_squared, 1), 0, 1
    )
    return np.hypot(px - projection * dx, py - projection * dy)
