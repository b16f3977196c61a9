"""Encode and decode two-dimensional WKB LineStrings and MultiLineStrings in Arrow batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_STRING = 2
MULTI_LINE_STRING = 5
HEADER_BYTES = 9
VERTEX_BYTES = 16

# Reasons for rejecting a geometry, in validation order.
REJECTION_REASONS = (
    "missing",
    "other_type",
    "malformed",
    "too_short",
    "bad_coordinate",
)


class LineBatch(NamedTuple):
    """A batch of geometries stored in flat arrays. A rejected geometry has no lines."""

    x: np.ndarray
    y: np.ndarray
    vertices_per_line: np.ndarray
    lines_per_shape: np.ndarray
    is_multi: np.ndarray

    @property
    def shape_offsets(self) -> np.ndarray:
        """Start offset of each geometry in ``x`` and ``y``, followed by the total vertex count."""
        return sizes_to_offsets(self.vertices_per_line)[
            sizes_to_offsets(self.lines_per_shape)
        ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets followed by the total length: [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element within its run: [2, 3] gives [0, 1, 0, 1, 2]."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def decode(
    geometries: pa.Array, x_limit: float, y_limit: float
) -> tuple[LineBatch, pa.Array]:
    """Decode WKB into the lines of all valid geometries and a rejection reason per geometry (null if valid).

    Header counts are bounds-checked against the available bytes before use, so malformed
    input cannot raise an error or exhaust memory.
    """
    raw, start, end = _get_padded_buffer(geometries)
    byte_order, wkb_type, member_counts = _read_headers(raw, start)
    is_multi = wkb_type == MULTI_LINE_STRING
    missing = geometries.is_null().to_numpy(zero_copy_only=False)
    has_type = ~missing & (end - start >= 5) & (byte_order <= 1)
    other_type = has_type & ~is_multi & (wkb_type != LINE_STRING)
    has_header = has_type & ~other_type & (end - start >= HEADER_BYTES)

    well_formed, (line_to_geometry, body_offsets, sizes, line_byte_order) = (
        _locate_lines(
            raw,
            start + HEADER_BYTES * is_multi,
            end,
            np.where(is_multi, member_counts, 1),
            has_header,
        )
    )
    lines_per_shape = np.bincount(line_to_geometry, minlength=len(geometries))
    too_short = lines_per_shape == 0
    too_short[line_to_geometry[sizes < 2]] = True

    vertex_offsets = np.repeat(
        body_offsets, sizes
    ) + VERTEX_BYTES * positions_within_runs(sizes)
    big_endian = np.repeat(line_byte_order == 0, sizes)
    x = _read_values(raw, vertex_offsets, "<f8", big_endian)
    y = _read_values(raw, vertex_offsets + 8, "<f8", big_endian)
    vertex_to_geometry = np.repeat(line_to_geometry, sizes)
    bad_coordinate = np.zeros(len(geometries), bool)
    bad_coordinate[
        vertex_to_geometry[~((np.abs(x) <= x_limit) & (np.abs(y) <= y_limit))]
    ] = True

    failed_checks = np.stack(
        [missing, other_type, ~well_formed, too_short, bad_coordinate]
    )
    valid = ~failed_checks.any(axis=0)
    vertex_mask = valid[vertex_to_geometry]
    lines = LineBatch(
        x[vertex_mask],
        y[vertex_mask],
        sizes[valid[line_to_geometry]],
        lines_per_shape * valid,
        is_multi & valid,
    )
    return lines, pa.array(REJECTION_REASONS).take(
        pa.array(failed_checks.argmax(axis=0), mask=valid)
    )


def encode(lines: LineBatch) -> pa.Array:
    """Encode geometries as little-endian WKB. A geometry with no lines becomes null."""
    sizes = lines.vertices_per_line
    headers_before_line = np.arange(len(sizes)) + np.repeat(
        np.cumsum(lines.is_multi), lines.lines_per_shape
    )
    line_offsets = (
        HEADER_BYTES * headers_before_line + VERTEX_BYTES * sizes_to_offsets(sizes)[:-1]
    )
    headers_before_geometry = sizes_to_offsets(lines.lines_per_shape + lines.is_multi)
    geometry_offsets = (
        HEADER_BYTES * headers_before_geometry + VERTEX_BYTES * lines.shape_offsets
    )

    raw = np.zeros(geometry_offsets[-1] + VERTEX_BYTES, np.uint8)
    _write_headers(
        raw,
        geometry_offsets[:-1][lines.is_multi],
        MULTI_LINE_STRING,
        lines.lines_per_shape[lines.is_multi],
    )
    _write_headers(raw, line_offsets, LINE_STRING, sizes)
    vertex_offsets = np.repeat(
        line_offsets + HEADER_BYTES, sizes
    ) + VERTEX_BYTES * positions_within_runs(sizes)
    doubles = _unaligned_view(raw, "<f8")
    doubles[vertex_offsets], doubles[vertex_offsets + 8] = lines.x, lines.y

    validity_bitmap = np.packbits(lines.lines_per_shape > 0, bitorder="little")
    buffers = [pa.py_buffer(part) for part in (validity_bitmap, geometry_offsets, raw)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lines.lines_per_shape), buffers
    ).cast(pa.binary())


def reject_non_finite(
    lines: LineBatch, reasons: pa.Array
) -> tuple[LineBatch, pa.Array]:
    """Reject geometries with non-finite coordinates, such as those from a vertex outside a projection's domain."""
    line_to_geometry = np.repeat(np.arange(len(reasons)), lines.lines_per_shape)
    vertex_to_geometry = np.repeat(line_to_geometry, lines.vertices_per_line)
    is_finite = np.ones(len(reasons), bool)
    is_finite[vertex_to_geometry[~(np.isfinite(lines.x) & np.isfinite(lines.y))]] = (
        False
    )
    vertex_mask = is_finite[vertex_to_geometry]
    sizes = lines.vertices_per_line[is_finite[line_to_geometry]]
    valid_lines = LineBatch(
        lines.x[vertex_mask],
        lines.y[vertex_mask],
        sizes,
        lines.lines_per_shape * is_finite,
        lines.is_multi & is_finite,
    )
    return valid_lines, pc.if_else(is_finite, reasons, REJECTION_REASONS[-1])


def as_lists(lines: LineBatch) -> pa.Array:
    """Convert geometries to an Arrow ``list<list<struct<x, y>>>`` array. A geometry with no lines becomes null."""
    points = pa.StructArray.from_arrays([lines.x, lines.y], ["x", "y"])
    linestrings = pa.ListArray.from_arrays(
        sizes_to_offsets(lines.vertices_per_line).astype(np.int32), points
    )
    is_null = pa.array(lines.lines_per_shape == 0)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(lines.lines_per_shape).astype(np.int32),
        linestrings,
        mask=is_null,
    )


def from_lists(geometries: pa.Array, is_multi: pa.Array) -> LineBatch:
    """Convert the output of ``as_lists`` back to a ``LineBatch``. Geometries must be valid or null."""
    linestrings = geometries.flatten()
    line_counts = geometries.value_lengths().fill_null(0).to_numpy()
    x, y = (axis.to_numpy() for axis in linestrings.flatten().flatten())
    multi_mask = is_multi.fill_null(False).to_numpy(zero_copy_only=False) & (
        line_counts > 0
    )
    return LineBatch(
        x, y, linestrings.value_lengths().to_numpy(), line_counts, multi_mask
    )


def _locate_lines(
    raw, cursor, end, member_counts, candidates
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the member LineStrings, vectorised across all candidate geometries.

    Return a mask of the geometries that contain exactly their declared LineStrings and, for each of their lines,
    the geometry index, byte offset of the first vertex, vertex count and byte order.
    """
    remaining = np.where(candidates, member_counts, 0)
    line_records = [np.empty((4, 0), np.int64)]
    active = np.flatnonzero(remaining)
    while active.size:
        byte_order, wkb_type, sizes = _read_headers(raw, cursor[active])
        body_offsets = cursor[active] + HEADER_BYTES
        line_ends = body_offsets + VERTEX_BYTES * sizes
        valid = (
            (byte_order <= 1) & (wkb_type == LINE_STRING) & (line_ends <= end[active])
        )
        line_records.append(
            np.stack([active, body_offsets, sizes, byte_order])[:, valid]
        )
        active = active[valid]
        cursor[active] = line_ends[valid]
        remaining[active] -= 1
        active = active[remaining[active] > 0]
    well_formed = candidates & (remaining == 0) & (cursor == end)
    lines = np.concatenate(line_records, axis=1)
    lines = lines[:, well_formed[lines[0]]]
    return well_formed, lines[:, np.argsort(lines[1], kind="stable")]


def _get_padded_buffer(
    geometries: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the data buffer, padded to keep header reads in bounds, and each geometry's start and end offsets."""
    geometries = geometries.cast(pa.large_binary())
    _, offset_buffer, data = geometries.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        geometries.offset : geometries.offset + len(geometries) + 1
    ]
    raw = np.concatenate(
        [np.frombuffer(data or b"", np.uint8), np.zeros(VERTEX_BYTES, np.uint8)]
    )
    return raw, offsets[:-1], offsets[1:]


def _unaligned_view(raw: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element i is the value at byte offset i, since WKB values are unaligned."""
    return np.ndarray(len(raw) - np.dtype(dtype).itemsize + 1, dtype, raw, strides=(1,))


def _read_values(
    raw: np.ndarray, offsets: np.ndarray, dtype: str, big_endian: np.ndarray
) -> np.ndarray:
    values = _unaligned_view(raw, dtype)[offsets]
    values[big_endian] = values[big_endian].byteswap()
    return values


def _read_headers(
    raw: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    byte_order = raw[offsets]
    return (
        byte_order,
        _read_values(raw, offsets + 1, "<u4", byte_order == 0),
        _read_values(raw, offsets + 5, "<u4", byte_order == 0).astype(np.int64),
    )


def _write_headers(
    raw: np.ndarray, offsets: np.ndarray, wkb_type: int, sizes: np.ndarray
) -> None:
    words = _unaligned_view(raw, "<u4")
    raw[offsets], words[offsets + 1], words[offsets + 5] = 1, wkb_type, sizes
