"""Tests for sharded Zarr stores, using test data built directly from the Zarr specification."""

import json
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.test_zarr_tiles import TILE_SIZE, generate_traffic, write_external_zarr_group
from wakemap.formats.zarr import parse_array
from wakemap.sources.zarr_tiles import TileStores

SHARD, CHUNK = 20, 5


def write_sharded_array(
    store: Path, values: np.ndarray, index_location: str, has_checksum: bool
) -> dict:
    """Write an array as padded shards, with chunks in reverse order and empty chunks omitted. Return its metadata."""
    padded = np.pad(values, (0, -TILE_SIZE % SHARD))
    chunks_per_side = SHARD // CHUNK
    shards = padded.reshape(
        2, chunks_per_side, CHUNK, 2, chunks_per_side, CHUNK
    ).transpose(0, 3, 1, 4, 2, 5)
    for row, column in np.ndindex(2, 2):
        body, index = b"", bytes(4 * has_checksum)
        data_offset = (
            16 * chunks_per_side**2 + len(index) if index_location == "start" else 0
        )
        for chunk in shards[row, column].reshape(chunks_per_side**2, -1)[::-1]:
            compressed = (
                pa.compress(chunk.tobytes(), "zstd", asbytes=True)
                if chunk.any()
                else b""
            )
            index = (
                struct.pack("<2Q", data_offset + len(body), len(compressed))
                if compressed
                else b"\xff" * 16
            ) + index
            body += compressed
        path = store / f"counts/c/{row}/{column}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(index + body if data_offset else body + index)
    bytes_codec = {"name": "bytes", "configuration": {"endian": "little"}}
    sharding_config = {
        "chunk_shape": [CHUNK, CHUNK],
        "codecs": [bytes_codec, {"name": "zstd"}],
        "index_codecs": [bytes_codec] + [{"name": "crc32c"}] * has_checksum,
        "index_location": index_location,
    }
    metadata = {
        "zarr_format": 3,
        "shape": values.shape,
        "data_type": "int32",
        "chunk_grid": {
            "name": "regular",
            "configuration": {"chunk_shape": [SHARD, SHARD]},
        },
        "codecs": [{"name": "sharding_indexed", "configuration": sharding_config}],
        "dimension_names": ["y", "x"],
    }
    (store / "counts/zarr.json").write_text(json.dumps(metadata))
    (store / "zarr.json").write_text(json.dumps({"zarr_format": 3}))
    return metadata


def test_all_shard_layouts_match_unsharded_pixels(spark, tmp_path):
    for tx, layout in enumerate(
        [("end", True), ("end", False), ("start", True), ("start", False)]
    ):
        (values,) = generate_traffic(tx)
        write_sharded_array(tmp_path / f"sharded/tile_2_{tx}_1.zarr", values, *layout)
        write_external_zarr_group(
            tmp_path / f"plain/tile_2_{tx}_1.zarr", 3, counts=(["y", "x"], values)
        )
    sharded, unsharded = (
        TileStores(spark, str(tmp_path / name), TILE_SIZE).read(2).collect()
        for name in ("sharded", "plain")
    )
    assert sorted(sharded) == sorted(unsharded)
    assert sum(pixel.hits for pixel in sharded) == sum(
        generate_traffic(tx).sum() for tx in range(4)
    )


def test_truncated_shard_raises_error(tmp_path):
    array = parse_array(
        write_sharded_array(tmp_path, generate_traffic(0)[0], "start", False), {}
    )
    # Simulate a truncated shard by dropping its last byte.
    with pytest.raises(ValueError, match="past its end"):
        list(array.chunks_of((0, 0), (tmp_path / "counts/c/0/0").read_bytes()[:-1]))
