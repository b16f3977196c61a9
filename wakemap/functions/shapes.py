"""Column functions for WKB geometries.

Spark has no built-in that reads vertices out of WKB, so these are Arrow UDFs. Only the shape column
is sent to Python; attributes stay in the JVM, and column pruning and filter pushdown keep working.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.formats import wkb
from wakemap.functions.columns import to_little_endian
from wakemap.functions.mercator import Crs
from wakemap.functions.projections import convert_arrays

LINE = "array<struct<x:double,y:double>>"
LINES = f"array<{LINE}>"

# Per-shape metrics computed by ``inspect``, in the units of the target CRS.
MEASURES = {
    "n_lines": "int",
    "n_vertices": "int",
    "xmin": "double",
    "ymin": "double",
    "xmax": "double",
    "ymax": "double",
    "start_x": "double",
    "start_y": "double",
    "end_x": "double",
    "end_y": "double",
    "planar_length": "double",
}

ShapeReader = Callable[[pa.Array], tuple[wkb.LineBatch, pa.Array]]


def inspect(
    shape: str,
    source: Crs,
    target: Crs,
    *,
    rewrite: bool = False,
    as_lists: bool = False,
) -> Column:
    """Return a struct with the ``MEASURES`` of a valid shape, or the ``reason`` it failed validation.

    With ``rewrite``, also include the reprojected ``geometry`` as WKB, or as nested lists if ``as_lists`` is set.
    """
    read_shapes = make_shape_reader(source, target)
    serialise, geometry_type = (
        (wkb.as_lists, LINES) if as_lists else (wkb.encode, "binary")
    )
    field_types = {
        "reason": "string",
        **MEASURES,
        **({"geometry": geometry_type} if rewrite else {}),
    }

    def inspect_shapes(shapes: pa.Array) -> pa.Array:
        lines, reasons = read_shapes(shapes)
        return build_struct_array(
            reason=reasons,
            **_measure_shapes(lines),
            **({"geometry": serialise(lines)} if rewrite else {}),
        )

    return F.arrow_udf(
        inspect_shapes,
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items()),
    )(shape)


def vertices(shape: str, source: Crs, target: Crs) -> Column:
    """Return an array of a shape's indexed vertices, or an empty array if the shape is invalid."""
    read_shapes = make_shape_reader(source, target)

    def extract_vertices(shapes: pa.Array) -> pa.Array:
        lines, _ = read_shapes(shapes)
        line_no, vertex_no, offsets = _index_line_items(lines, lines.vertices_per_line)
        points = build_struct_array(
            line_no=line_no, vertex_no=vertex_no, x=lines.x, y=lines.y
        )
        return pa.ListArray.from_arrays(offsets, points)

    return F.arrow_udf(
        extract_vertices,
        "array<struct<line_no: int, vertex_no: int, x: double, y: double>>",
    )(shape)


def segments(shape: str, source: Crs, target: Crs) -> Column:
    """Return an array of a shape's indexed segments, empty if it is invalid. Segments never span two lines."""
    read_shapes = make_shape_reader(source, target)

    def extract_segments(shapes: pa.Array) -> pa.Array:
        lines, _ = read_shapes(shapes)
        segments_per_line = lines.vertices_per_line - 1
        line_no, segment_no, offsets = _index_line_items(lines, segments_per_line)
        start = np.arange(len(segment_no)) + np.repeat(
            np.arange(len(segments_per_line)), segments_per_line
        )
        endpoints = {
            "x0": lines.x[start],
            "y0": lines.y[start],
            "x1": lines.x[start + 1],
            "y1": lines.y[start + 1],
        }
        return pa.ListArray.from_arrays(
            offsets,
            build_struct_array(line_no=line_no, segment_no=segment_no, **endpoints),
        )

    fields = (
        "line_no: int, segment_no: int, x0: double, y0: double, x1: double, y1: double"
    )
    return F.arrow_udf(extract_segments, f"array<struct<{fields}>>")(shape)


def course(shape: str, source: Crs, target: Crs) -> Column:
    """Return a shape's coordinates as arrays ``xs`` and ``ys``, with NaN before each line (as compact as WKB)."""
    read_shapes = make_shape_reader(source, target)

    def extract_coordinates(shapes: pa.Array) -> pa.Array:
        lines, _ = read_shapes(shapes)
        line_starts = wkb.sizes_to_offsets(lines.vertices_per_line)[:-1]
        offsets = (
            lines.shape_offsets + wkb.sizes_to_offsets(lines.lines_per_shape)
        ).astype(np.int32)
        xs, ys = (
            pa.ListArray.from_arrays(offsets, np.insert(axis, line_starts, np.nan))
            for axis in lines[:2]
        )
        return build_struct_array(xs=xs, ys=ys)

    return F.arrow_udf(extract_coordinates, "xs array<double>, ys array<double>")(shape)


def packed(lines: str, is_multi: Column) -> Column:
    """Encode lists of lines as WKB. The input must already be valid."""

    def encode_shapes(shapes: pa.Array, multi_flags: pa.Array) -> pa.Array:
        return wkb.encode(wkb.from_lists(shapes, multi_flags))

    return F.arrow_udf(encode_shapes, "binary")(lines, is_multi)


def encode_wkb_vertices(points: Column) -> Column:
    """Encode an array of points (structs of two doubles) as little-endian WKB vertex bytes."""

    def encode_vertices(lines: pa.Array) -> pa.Array:
        coords = np.column_stack(
            [axis.to_numpy() for axis in lines.flatten().flatten()]
        ).astype("<f8")
        offsets = (
            wkb.sizes_to_offsets(lines.value_lengths().to_numpy()) * wkb.VERTEX_BYTES
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(lines), [None, pa.py_buffer(offsets), pa.py_buffer(coords)]
        )

    return F.arrow_udf(encode_vertices, "binary")(points)


def build_wkb_linestring(vertices: Column) -> Column:
    """Build a WKB LineString from one or more concatenated ``encode_wkb_vertices`` results."""
    vertex_count = to_little_endian(
        (F.length(vertices) / wkb.VERTEX_BYTES).cast("int"), 4
    )
    return F.concat(
        F.lit(struct.pack("<BI", 1, wkb.LINE_STRING)), vertex_count, vertices
    )


def make_shape_reader(source: Crs, target: Crs) -> ShapeReader:
    """Return an executor-side function that validates shapes in ``source`` and reprojects their lines to ``target``."""
    limits = source.limits
    steps = source.steps_to(target)
    needs_domain_check = bool(source.projected or target.projected)

    def read_shapes(shapes: pa.Array) -> tuple[wkb.LineBatch, pa.Array]:
        lines, reasons = wkb.decode(shapes, *limits)
        x, y = convert_arrays(lines.x, lines.y, steps)
        lines = lines._replace(x=x, y=y)
        return (
            wkb.reject_non_finite(lines, reasons)
            if needs_domain_check
            else (lines, reasons)
        )

    return read_shapes


def build_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _index_line_items(
    lines: wkb.LineBatch, items_per_line: np.ndarray
) -> list[np.ndarray]:
    """Return each item's line number, its index within that line, and the item offsets of each shape."""
    line_no = np.repeat(
        wkb.positions_within_runs(lines.lines_per_shape), items_per_line
    )
    offsets = wkb.sizes_to_offsets(items_per_line)[
        wkb.sizes_to_offsets(lines.lines_per_shape)
    ]
    return [
        array.astype(np.int32)
        for array in (line_no, wkb.positions_within_runs(items_per_line), offsets)
    ]


def _measure_shapes(lines: wkb.LineBatch) -> dict[str, pa.Array]:
    is_valid = lines.lines_per_shape > 0
    offsets = lines.shape_offsets
    first = offsets[:-1][is_valid]
    last = offsets[1:][is_valid] - 1
    x, y = lines.x, lines.y
    segment_lengths = np.sqrt(
        np.diff(x, prepend=0.0) ** 2 + np.diff(y, prepend=0.0) ** 2
    )
    segment_lengths[wkb.sizes_to_offsets(lines.vertices_per_line)[:-1]] = 0
    valid_measures = {
        "n_lines": lines.lines_per_shape[is_valid].astype(np.int32),
        "n_vertices": (last - first + 1).astype(np.int32),
        "xmin": np.minimum.reduceat(x, first),
        "ymin": np.minimum.reduceat(y, first),
        "xmax": np.maximum.reduceat(x, first),
        "ymax": np.maximum.reduceat(y, first),
        "start_x": x[first],
        "start_y": y[first],
        "end_x": x[last],
        "end_y": y[last],
        "planar_length": np.add.reduceat(segment_lengths, first),
    }
    indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    return {
        name: pa.array(values).take(indices) for name, values in valid_measures.items()
    }
