"""Decoder for Blosc, the default compression format of Zarr version 2."""

import struct
import zlib

import numpy as np
import pyarrow as pa

_HEADER, _HEADER_BYTES = "<2xBBIII", 16
# Bit masks for the header flags. The three highest bits hold the compressor ID.
_BYTE_SHUFFLE = 1
_UNCOMPRESSED = 2
_BIT_SHUFFLE = 4
_UNSPLIT = 16
_COMPRESSORS = {1: "lz4_raw", 2: "snappy", 3: "zlib", 4: "zstd"}
_MAX_SPLITS, _MIN_SPLIT_BYTES = 16, 128


def decompress(frame: bytes) -> bytes:
    """The content of a frame. The BloscLZ compressor and bit shuffling are refused."""
    flags, item_size, uncompressed_size, block_size, _ = struct.unpack_from(
        _HEADER, frame
    )
    if flags & _UNCOMPRESSED or not uncompressed_size:
        return frame[_HEADER_BYTES : _HEADER_BYTES + uncompressed_size]
    if flags & _BIT_SHUFFLE or flags >> 5 not in _COMPRESSORS:
        raise ValueError("Blosc frames with BloscLZ or bit shuffling cannot be read")
    blocks = []
    for block_index, offset in enumerate(
        struct.unpack_from(
            f"<{-(-uncompressed_size // block_size)}I", frame, _HEADER_BYTES
        )
    ):
        length = min(block_size, uncompressed_size - block_index * block_size)
        can_split = (
            not flags & _UNSPLIT
            and item_size <= _MAX_SPLITS
            and length // item_size >= _MIN_SPLIT_BYTES
        )
        num_splits = item_size if can_split and length == block_size else 1
        block = _decompress_block(
            frame, offset, num_splits, length // num_splits, _COMPRESSORS[flags >> 5]
        )
        blocks.append(_unshuffle(block, item_size) if flags & _BYTE_SHUFFLE else block)
    return b"".join(blocks)


def _decompress_block(
    frame: bytes, offset: int, num_splits: int, split_size: int, compressor: str
) -> bytes:
    parts = []
    for _ in range(num_splits):
        (length,) = struct.unpack_from("<I", frame, offset)
        part = frame[offset + 4 : offset + 4 + length]
        offset = offset + 4 + length
        if length != split_size:
            part = (
                zlib.decompress(part)
                if compressor == "zlib"
                else pa.decompress(part, split_size, compressor, True)
            )
        parts.append(part)
    return b"".join(parts)


def _unshuffle(block: bytes, item_size: int) -> bytes:
    aligned_size = len(block) - len(block) % item_size
    return (
        np.frombuffer(block, np.uint8, aligned_size).reshape(item_size, -1).T.tobytes()
        + block[aligned_size:]
    )
