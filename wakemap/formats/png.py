"""Encode 8-bit RGBA PNG images."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
BIT_DEPTH = 8
COLOUR_TYPE_RGBA = 6


def encode(size: int, rows: np.ndarray, columns: np.ndarray, rgba: np.ndarray) -> bytes:
    """Encode a square PNG that is transparent except for the given pixels. Row 0 is the top row."""
    scanlines = np.zeros((size, 1 + 4 * size), np.uint8)
    scanlines[rows[:, None], 1 + 4 * columns[:, None] + np.arange(4)] = rgba
    # Map tiles are mostly empty, so run-length encoding compresses as well as the default strategy and is faster.
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    header = struct.pack(">IIBBBBB", size, size, BIT_DEPTH, COLOUR_TYPE_RGBA, 0, 0, 0)
    data = compressor.compress(scanlines) + compressor.flush()
    return (
        SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", data)
        + _encode_chunk(b"IEND", b"")
    )


def encode_transparent(size: int) -> bytes:
    """Encode a fully transparent square PNG."""
    empty_indices = np.empty(0, np.int64)
    return encode(size, empty_indices, empty_indices, np.empty((0, 4), np.uint8))


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
