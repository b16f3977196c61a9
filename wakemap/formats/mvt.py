"""Encode vector tiles (MVT 2.1) with a single layer of lines and points."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from wakemap.formats.wkb import sizes_to_offsets

EXTENT = 4096
POINT, LINE_STRING = 1, 2

_MOVE_TO, _LINE_TO = 1, 2
_UINT64_MASK = (1 << 64) - 1


def encode_geometries(
    starts: np.ndarray, ends: np.ndarray, segments_per_feature: np.ndarray
) -> pa.Array:
    """Encode each feature's consecutive line segments, in tile coordinates, as packed geometry commands.

    Connected segments are merged into one line. A feature with a single zero-length segment becomes a point.
    """
    feature_offsets = sizes_to_offsets(segments_per_feature)
    cursor = np.roll(ends, 1, axis=0)
    cursor[feature_offsets[:-1]] = 0
    needs_move = (starts != cursor).any(axis=1)
    needs_move[feature_offsets[:-1]] = True
    has_length = (starts != ends).any(axis=1)

    # Each segment emits up to six integers: MoveTo, dx, dy, LineTo with its command count, dx, dy.
    words = np.empty((len(starts), 6), np.int64)
    words[:, 0] = 1 << 3 | _MOVE_TO
    words[:, 1:3] = _zigzag_encode(starts - cursor)
    words[needs_move, 3] = (
        np.diff(np.flatnonzero(needs_move), append=len(starts)) << 3 | _LINE_TO
    )
    words[:, 4:6] = _zigzag_encode(ends - starts)
    emit_mask = np.column_stack(
        [
            needs_move,
            needs_move,
            needs_move,
            needs_move & has_length,
            has_length,
            has_length,
        ]
    )

    data, word_offsets = _encode_varints(words[emit_mask])
    offsets = word_offsets[
        sizes_to_offsets(emit_mask.sum(axis=1))[feature_offsets]
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(segments_per_feature), buffers)


def encode_tile(layer: str, features: Iterable[tuple[int, int, bytes, dict]]) -> bytes:
    """Encode a tile from (id, geometry type, packed commands, attributes) tuples, omitting null attributes."""
    keys = {}
    values = {}
    body = [_encode_varint_field(15, 2), _bytes(1, layer.encode())]
    for feature_id, geometry_type, commands, attributes in features:
        tags = b"".join(
            _encode_varint(keys.setdefault(key, len(keys)))
            + _encode_varint(values.setdefault(value, len(values)))
            for key, value in attributes.items()
            if value is not None
        )
        body.append(
            _bytes(
                2,
                _encode_varint_field(1, feature_id)
                + _bytes(2, tags)
                + _encode_varint_field(3, geometry_type)
                + _bytes(4, commands),
            )
        )
    body += (_bytes(3, key.encode()) for key in keys)
    body += (
        _bytes(
            4,
            (
                _bytes(1, value.encode())
                if isinstance(value, str)
                else _encode_varint_field(4, value)
            ),
        )
        for value in values
    )
    return _bytes(3, *body, _encode_varint_field(5, EXTENT))


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    return np.where(values < 0, -2 * values - 1, 2 * values)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(
        np.searchsorted(1 << np.arange(7, 35, 7), values, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value <= 0x7F
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_varint_field(field: int, value: int) -> bytes:
    return _encode_varint(field << 3) + _encode_varint(value & _UINT64_MASK)


def _bytes(field: int, *parts: bytes) -> bytes:
    return b"".join(
        (_encode_varint(field << 3 | 2), _encode_varint(sum(map(len, parts))), *parts)
    )
