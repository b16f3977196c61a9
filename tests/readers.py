"""Minimal PNG, GeoTIFF, Zarr and vector tile readers, implemented from the format specifications."""

import io
import json
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from xml.etree import ElementTree

import numpy as np


def read_png(data: bytes) -> np.ndarray:
    """Decode an unfiltered 8-bit RGBA PNG into a (height, width, channels) array."""
    assert data[:8] == bytes([137, 80, 78, 71, 13, 10, 26, 10])
    chunks, offset = {}, 8
    while offset < len(data):
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type], checksum = struct.unpack_from(
            f">{size}sI", data, offset + 8
        )
        assert checksum == zlib.crc32(chunk_type + chunks[chunk_type])
        offset += size + 12
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    width, height, *format_fields = struct.unpack(">II5B", chunks[b"IHDR"])
    assert format_fields == [8, 6, 0, 0, 0]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + 4 * width
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 4)


def read_geotiff(data: bytes) -> tuple[dict[str, np.ndarray], dict[int, tuple]]:
    """Return the bands (keyed by description) and tags of a tiled, Deflate-compressed, planar float TIFF."""
    byte_order, magic, ifd_offset = struct.unpack_from("<2sHI", data)
    assert (byte_order, magic) == (b"II", 42)
    tags = {}
    for entry_index in range(struct.unpack_from("<H", data, ifd_offset)[0]):
        entry_offset = ifd_offset + 2 + 12 * entry_index
        tag, field_type, count, value_offset = struct.unpack_from(
            "<HHII", data, entry_offset
        )
        fmt = f"<{count}{ {2: 's', 3: 'H', 4: 'I', 12: 'd'}[field_type] }"
        tags[tag] = struct.unpack_from(
            fmt, data, entry_offset + 8 if struct.calcsize(fmt) <= 4 else value_offset
        )
    assert list(tags) == sorted(tags)
    (size,), (count,), (block_size,) = tags[256], tags[277], tags[322]
    assert (tags[258], tags[339], tags[259], tags[284]) == (
        (32,) * count,
        (3,) * count,
        (8,),
        (2,),
    )
    decompressed = b"".join(
        zlib.decompress(data[start : start + length])
        for start, length in zip(tags[324], tags[325], strict=True)
    )
    blocks_per_side = -(-size // block_size)
    blocks = np.frombuffer(decompressed, "<f4").reshape(
        count, blocks_per_side, blocks_per_side, block_size, block_size
    )
    bands = blocks.transpose(0, 1, 3, 2, 4).reshape(
        count, blocks_per_side * block_size, -1
    )[:, :size, :size]
    gdal_metadata = ElementTree.fromstring(tags[42112][0].rstrip(b"\0"))
    return {
        item.text or "": bands[int(item.get("sample"))] for item in gdal_metadata
    }, tags


def read_bigtiff(data: bytes) -> list[tuple[dict[int, np.ndarray], int]]:
    """Return the tags and end offset (including tag values) of each IFD in a little-endian BigTIFF."""
    byte_order, magic, offset_size, _, ifd_offset = struct.unpack_from("<2sHHHQ", data)
    assert (byte_order, magic, offset_size) == (b"II", 43, 8)
    ifds = []
    while ifd_offset:
        tags = {}
        entries_end = (
            ifd_offset + 8 + 20 * struct.unpack_from("<Q", data, ifd_offset)[0]
        )
        end_offset = entries_end + 8
        for entry_offset in range(ifd_offset + 8, entries_end, 20):
            tag, field_type, count, value_offset = struct.unpack_from(
                "<HHQQ", data, entry_offset
            )
            dtype = np.dtype(
                {2: "u1", 3: "<u2", 4: "<u4", 12: "<f8", 16: "<u8"}[field_type]
            )
            start = entry_offset + 12 if count * dtype.itemsize <= 8 else value_offset
            tags[tag], end_offset = np.frombuffer(data, dtype, count, start), max(
                end_offset, start + count * dtype.itemsize
            )
        assert list(tags) == sorted(tags)
        ifds.append((tags, end_offset))
        (ifd_offset,) = struct.unpack_from("<Q", data, entries_end)
    return ifds


def read_zarr(array_dir: Path) -> dict:
    """Return the non-zero values of a zlib-compressed Zarr array, keyed by (column, row, category)."""
    metadata = json.loads((array_dir / ".zarray").read_text())
    categories = read_zarr_axis(array_dir.parent / "category")
    chunk_size, values = metadata["chunks"][-1], {}
    for path in array_dir.glob("[0-9]*"):
        band, chunk_y, chunk_x = map(int, path.name.split("."))
        chunk = np.frombuffer(
            zlib.decompress(path.read_bytes()), metadata["dtype"]
        ).reshape(chunk_size, chunk_size)
        for row, column in np.argwhere(chunk):
            values[
                chunk_size * chunk_x + column,
                chunk_size * chunk_y + row,
                categories[band],
            ] = chunk[row, column]
    return values


def read_zarr_axis(array_dir: Path) -> list:
    """Read a one-dimensional Zarr array of numbers or length-prefixed UTF-8 strings."""
    metadata = json.loads((array_dir / ".zarray").read_text())
    values = []
    (size,), (chunk_size,) = metadata["shape"], metadata["chunks"]
    for chunk_index in range(-(-size // chunk_size)):
        chunk = io.BytesIO(zlib.decompress((array_dir / str(chunk_index)).read_bytes()))
        if metadata["filters"] == [{"id": "vlen-utf8"}]:
            assert int.from_bytes(chunk.read(4), "little") == chunk_size
            values += [
                chunk.read(int.from_bytes(chunk.read(4), "little")).decode()
                for _ in range(chunk_size)
            ]
        else:
            values += (
                np.frombuffer(chunk.read(), metadata["dtype"])
                .reshape(chunk_size)
                .tolist()
            )
    return values[:size]


def read_vector_tile(data: bytes) -> dict[int, dict]:
    """Return the features of a single-layer tile keyed by ID, each with its ``kind``, ``attributes`` and ``paths``."""
    (layer,) = map(_parse_message, _parse_message(data)[3])
    assert (layer[15], layer[5]) == ([2], [4096])
    values = [
        value[1][0].decode() if 1 in value else _to_signed_int64(value[4][0])
        for value in map(_parse_message, layer[4])
    ]
    features = {}
    for feature in map(_parse_message, layer[2]):
        tags = list(_decode_varints(iter(feature[2][0])))
        attributes = {
            layer[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2], strict=True)
        }
        (feature_id,), (geometry_type,), (commands,) = (
            feature[1],
            feature[3],
            feature[4],
        )
        features[_to_signed_int64(feature_id)] = {
            "kind": geometry_type,
            "attributes": attributes,
            "paths": _decode_paths(commands),
        }
    return features


def _decode_paths(commands: bytes) -> list[list[tuple[int, int]]]:
    varints, paths, cursor = _decode_varints(iter(commands)), [], (0, 0)
    for command in varints:
        if command & 7 == 1:
            paths.append([])
        for _ in range(command >> 3):
            cursor = tuple(
                coord + ((zigzag >> 1) ^ -(zigzag & 1))
                for coord, zigzag in zip(cursor, varints, strict=False)
            )
            paths[-1].append(cursor)
    return paths


def _decode_varints(stream: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def _parse_message(data: bytes) -> dict[int, list]:
    stream, fields = iter(data), defaultdict(list)
    varints = _decode_varints(stream)
    for key in varints:
        value = next(varints)
        fields[key >> 3].append(
            bytes(next(stream) for _ in range(value)) if key & 7 == 2 else value
        )
    return fields


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)
