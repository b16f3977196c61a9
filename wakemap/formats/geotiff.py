"""Encode internally tiled, deflate-compressed float GeoTIFFs in Web Mercator, with the IFD before the image data."""

import re
import struct
import zlib
from itertools import accumulate
from xml.sax.saxutils import escape

import numpy as np

BLOCK = 256

_EMPTY_BLOCK = zlib.compress(bytes(4 * BLOCK * BLOCK))
_NOT_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# TIFF 6.0 and BigTIFF field types, keyed by struct format character.
FIELD_TYPES = {"B": 2, "H": 3, "I": 4, "d": 12, "Q": 16}

# TIFF 6.0 and GeoTIFF 1.1 tag numbers, plus the tag that GIS tools read band descriptions from.
TAGS = {
    "NewSubfileType": 254,
    "ImageWidth": 256,
    "ImageLength": 257,
    "BitsPerSample": 258,
    "Compression": 259,
    "PhotometricInterpretation": 262,
    "ImageDescription": 270,
    "SamplesPerPixel": 277,
    "PlanarConfiguration": 284,
    "TileWidth": 322,
    "TileLength": 323,
    "TileOffsets": 324,
    "TileByteCounts": 325,
    "ExtraSamples": 338,
    "SampleFormat": 339,
    "ModelPixelScale": 33550,
    "ModelTiepoint": 33922,
    "GeoKeyDirectory": 34735,
    "BandMetadata": 42112,
}
_DEFLATE = 8
_BLACK_IS_ZERO = 1
_BAND_BY_BAND = 2
_FLOAT = 3

# GeoKey directory header followed by three keys: projected model type, PixelIsArea raster type and EPSG:3857.
_GEO_KEYS = (1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, 3857)


def blocks_across(size: int) -> int:
    """Return the number of blocks along one side of a band."""
    return -(-size // BLOCK)


def compress(places: np.ndarray, values: np.ndarray, side: int = BLOCK) -> bytes:
    """Compress a block with ``values`` at the row-major indices ``places`` (top row first) and 0 elsewhere."""
    block = np.zeros(side * side, "<f4")
    block[places] = values
    return zlib.compress(block, 1)


def encode(
    bands: dict[str, dict[int, bytes]],
    size: int,
    left_m: float,
    top_m: float,
    pixel_m: float,
) -> bytes:
    """Encode square bands as a GeoTIFF with its north-west corner at ``left_m``, ``top_m``.

    ``bands`` maps each band description to its compressed blocks, keyed by index. Missing blocks are zero-filled.
    """
    block_indices = range(blocks_across(size) ** 2)
    blocks = [
        band.get(index, _EMPTY_BLOCK)
        for band in bands.values()
        for index in block_indices
    ]
    fields = {
        **build_band_fields(len(bands), size, BLOCK),
        "TileOffsets": ("I", [0] * len(blocks)),
        "TileByteCounts": ("I", [len(block) for block in blocks]),
        **build_georeference_fields(list(bands), left_m, top_m, pixel_m),
    }
    fields["TileOffsets"] = (
        "I",
        list(accumulate(map(len, blocks[:-1]), initial=len(_encode_header(fields)))),
    )
    return _encode_header(fields) + b"".join(blocks)


def build_band_fields(count: int, size: int, block: int) -> dict:
    """Build the TIFF fields, as (type, values) pairs, for square float bands in deflate-compressed blocks."""
    return {
        "ImageWidth": ("I", [size]),
        "ImageLength": ("I", [size]),
        "BitsPerSample": ("H", [32] * count),
        "Compression": ("H", [_DEFLATE]),
        "PhotometricInterpretation": ("H", [_BLACK_IS_ZERO]),
        "SamplesPerPixel": ("H", [count]),
        "PlanarConfiguration": ("H", [_BAND_BY_BAND]),
        "TileWidth": ("H", [block]),
        "TileLength": ("H", [block]),
        "ExtraSamples": ("H", [0] * (count - 1)),
        "SampleFormat": ("H", [_FLOAT] * count),
    }


def build_georeference_fields(
    descriptions: list[str], left_m: float, top_m: float, pixel_m: float
) -> dict:
    """Build the TIFF fields for georeferencing and band descriptions."""
    return {
        "ModelPixelScale": ("d", [pixel_m, pixel_m, 0]),
        "ModelTiepoint": ("d", [0, 0, 0, left_m, top_m, 0]),
        "GeoKeyDirectory": ("H", _GEO_KEYS),
        "BandMetadata": ("B", _describe(descriptions)),
    }


def _escape_xml(text: str) -> str:
    """Escape XML text, backslash-escaping illegal characters and protecting CR from newline normalisation."""
    return escape(
        _NOT_IN_XML.sub(lambda match: ascii(match[0])[1:-1], text), {"\r": "&#13;"}
    )


def _describe(descriptions: list[str]) -> bytes:
    items = "".join(
        f'<Item name="DESCRIPTION" sample="{band}" role="description">{_escape_xml(text)}</Item>'
        for band, text in enumerate(descriptions)
    )
    return f"<GDALMetadata>{items}</GDALMetadata>\0".encode()


def _encode_header(fields: dict) -> bytes:
    """Encode the file header, a single image file directory (IFD), and the values too large to store inline."""
    fields = {
        name: fields[name] for name in sorted(fields, key=TAGS.get) if fields[name][1]
    }
    overflow_offset = 8 + 2 + 12 * len(fields) + 4
    entries, overflow_data = b"", b""
    for name, (format_char, values) in fields.items():
        data = struct.pack(f"<{len(values)}{format_char}", *values)
        inline = (
            data
            if len(data) <= 4
            else struct.pack("<I", overflow_offset + len(overflow_data))
        )
        if len(data) > 4:
            overflow_data += data + bytes(len(data) % 2)
        entries += struct.pack(
            "<HHI4s", TAGS[name], FIELD_TYPES[format_char], len(values), inline
        )
    return (
        struct.pack("<2sHIH", b"II", 42, 8, len(fields))
        + entries
        + bytes(4)
        + overflow_data
    )
