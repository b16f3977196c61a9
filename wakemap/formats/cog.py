"""Cloud Optimized GeoTIFF (COG) layout for the whole map: a BigTIFF with one image file directory (IFD) per zoom level.

The header and all IFDs come first, then each level's index of block offsets and sizes, then the blocks. The
indexes grow with the map, so only their file offsets are computed here. Empty blocks have offset and size 0.
"""

import json
import struct
import zlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from wakemap.formats.geotiff import (
    FIELD_TYPES,
    TAGS,
    build_band_fields,
    build_georeference_fields,
)
from wakemap.functions.mercator import WORLD_WIDTH_M

BLOCK_SIZE = 512
MAX_BANDS = 65_535
OFFSET_TYPE = np.dtype("<u8")
SIZE_TYPE = np.dtype("<u4")

_HEADER = struct.pack("<2sHHHQ", b"II", 43, 8, 0, 16)
_COUNT = struct.Struct("<Q")
_ENTRY_HEAD = struct.Struct("<HHQ")
_ENTRY_BYTES = _ENTRY_HEAD.size + _COUNT.size
_INDEX_FORMATS = {"TileOffsets": "Q", "TileByteCounts": "I"}


class Level(NamedTuple):
    """A square image ``side`` pixels wide and the offsets of its two indexes, each ordered by band, row and column."""

    zoom: int
    side: int
    offsets_at: int
    sizes_at: int

    @property
    def blocks_across(self) -> int:
        return -(-self.side // BLOCK_SIZE)


class Layout(NamedTuple):
    """A COG's levels, header segments keyed by file offset (``pieces``), and the start offset of its block data."""

    levels: list[Level]
    pieces: dict[int, bytes]
    blocks_at: int


def plan_layout(categories: list[str], zooms: Iterable[int], tile_size: int) -> Layout:
    """Compute the file layout, with the first zoom level as the main image and the rest as overviews."""
    ifds = {
        zoom: _fields(categories, zoom, tile_size, bool(i))
        for i, zoom in enumerate(zooms)
    }
    segments = {0: _HEADER}
    value_slots = []
    offset = len(_HEADER)
    for i, (zoom, fields) in enumerate(ifds.items(), start=1):
        segments[offset] = _COUNT.pack(len(fields))
        offset += _COUNT.size
        for name in sorted(fields, key=TAGS.get):
            format_char, values = fields[name]
            segments[offset] = _ENTRY_HEAD.pack(
                TAGS[name], FIELD_TYPES[format_char], len(values)
            )
            value_slots.append((zoom, name, offset + _ENTRY_HEAD.size))
            offset += _ENTRY_BYTES
        segments[offset] = _COUNT.pack(offset + _COUNT.size if i < len(ifds) else 0)
        offset += _COUNT.size

    value_offsets = {}
    for zoom, name, slot_offset in sorted(
        value_slots, key=lambda slot: slot[1] in _INDEX_FORMATS
    ):
        format_char, values = ifds[zoom][name]
        size, value_offsets[zoom, name] = (
            len(values) * struct.calcsize(f"<{format_char}"),
            slot_offset,
        )
        if size > _COUNT.size:
            segments[slot_offset], value_offsets[zoom, name] = (
                _COUNT.pack(offset),
                offset,
            )
            offset += size + size % 2
        if name not in _INDEX_FORMATS:
            segments[value_offsets[zoom, name]] = struct.pack(
                f"<{len(values)}{format_char}", *values
            )
    levels = [
        Level(
            zoom,
            tile_size << zoom,
            *(value_offsets[zoom, name] for name in _INDEX_FORMATS),
        )
        for zoom in ifds
    ]
    return Layout(levels, segments, offset)


def read_layout(
    read_range: Callable[[int, int], bytes],
) -> tuple[list[str], list[Level]]:
    """Read a COG's categories and levels, fetching bytes with ``read_range(size, offset)``."""
    if read_range(len(_HEADER), 0) != _HEADER:
        raise ValueError("this is no little-endian BigTIFF with its directories first")
    categories, levels, offset = [], [], len(_HEADER)
    format_chars = {
        field_type: format_char for format_char, field_type in FIELD_TYPES.items()
    }
    while offset:
        (num_entries,) = _COUNT.unpack(read_range(_COUNT.size, offset))
        ifd, tag_ranges = (
            read_range(num_entries * _ENTRY_BYTES + _COUNT.size, offset + _COUNT.size),
            {},
        )
        for entry_offset in range(0, num_entries * _ENTRY_BYTES, _ENTRY_BYTES):
            tag, field_type, num_values, value = struct.unpack_from(
                "<HHQQ", ifd, entry_offset
            )
            size = num_values * struct.calcsize(f"<{format_chars[field_type]}")
            tag_ranges[tag] = size, (
                value
                if size > _COUNT.size
                else offset + _COUNT.size + entry_offset + _ENTRY_HEAD.size
            )
        metadata = json.loads(
            read_range(*tag_ranges[TAGS["ImageDescription"]]).rstrip(b"\0")
        )
        width = int.from_bytes(read_range(*tag_ranges[TAGS["ImageWidth"]]), "little")
        categories += metadata.get("categories", [])
        levels.append(
            Level(
                metadata["zoom"],
                width,
                *(tag_ranges[TAGS[name]][1] for name in _INDEX_FORMATS),
            )
        )
        (offset,) = _COUNT.unpack(ifd[-_COUNT.size :])
    return categories, levels


def decompress_block(block: bytes) -> np.ndarray:
    """Decompress a block into a 2D array with the northernmost row first."""
    return np.frombuffer(
        zlib.decompress(block, bufsize=4 * BLOCK_SIZE * BLOCK_SIZE), "<f4"
    ).reshape(BLOCK_SIZE, BLOCK_SIZE)


def _fields(
    categories: list[str], zoom: int, tile_size: int, is_overview: bool
) -> dict:
    """Build an IFD's fields. Categories are also stored as JSON, as XML band descriptions cannot hold every character."""
    width = tile_size << zoom
    metadata = (
        {"zoom": zoom} if is_overview else {"zoom": zoom, "categories": categories}
    )
    block_indices = range(len(categories) * (-(-width // BLOCK_SIZE)) ** 2)
    fields = {
        "NewSubfileType": ("I", [int(is_overview)]),
        "ImageDescription": ("B", json.dumps(metadata).encode() + b"\0"),
        **build_band_fields(len(categories), width, BLOCK_SIZE),
        **{
            name: (format_char, block_indices)
            for name, format_char in _INDEX_FORMATS.items()
        },
        **(
            {}
            if is_overview
            else build_georeference_fields(
                categories, -WORLD_WIDTH_M / 2, WORLD_WIDTH_M / 2, WORLD_WIDTH_M / width
            )
        ),
    }
    return {name: field for name, field in fields.items() if field[1]}
