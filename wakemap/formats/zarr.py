"""Encode and decode the metadata and chunks of labelled Zarr v2 and v3 arrays."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakemap.formats import blosc

TEXT_DTYPE = np.dtype(object)

_GZIP_OR_ZLIB, _GZIP = 47, 31
_DECODERS = {
    "blosc": blosc.decompress,
    "crc32c": lambda data: data[:-4],
    "gzip": lambda data: zlib.decompress(data, _GZIP_OR_ZLIB),
    "zlib": lambda data: zlib.decompress(data, _GZIP_OR_ZLIB),
    "zstd": lambda data: pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(),
}
_SERIALISERS = ("bytes", "transpose", "vlen-utf8")
_SHARDING_CODEC = "sharding_indexed"
# Sentinel offset for a chunk that is missing from a shard.
_MISSING_CHUNK = 2**64 - 1


class ShardSpec(NamedTuple):
    """Layout of a shard: a file of chunks with an index of their offsets and lengths at its start or end."""

    shape: tuple[int, ...]
    index_type: np.dtype
    index_first: bool
    checksum_bytes: int

    def split(
        self, data: bytes, chunk_shape: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, bytes]]:
        """Yield each chunk's origin within the shard and its encoded bytes."""
        grid = np.floor_divide(self.shape, chunk_shape)
        start = (
            0
            if self.index_first
            else len(data) - self.checksum_bytes - 16 * grid.prod()
        )
        index = np.frombuffer(data, self.index_type, 2 * grid.prod(), start).reshape(
            *grid, 2
        )
        for chunk_coords in np.argwhere(index[..., 0] != _MISSING_CHUNK):
            offset, length = index[*chunk_coords].tolist()
            if offset + length > len(data):
                raise ValueError("the index of a Zarr shard points past its end")
            yield chunk_coords * chunk_shape, data[offset : offset + length]


class ArrayMetadata(NamedTuple):
    """Metadata for an array with named ``dims``. Chunks are stored in axis ``order`` and encoded with ``codecs``."""

    dims: tuple[str, ...]
    shape: tuple[int, ...]
    chunks: tuple[int, ...]
    dtype: np.dtype
    attributes: dict
    order: tuple[int, ...] | None = None
    codecs: tuple[str, ...] = ("gzip",)
    shards: ShardSpec | None = None

    def chunks_of(
        self, index: tuple[int, ...], data: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the origin and values of each chunk in the file at ``index``, clipped to the array shape."""
        file_origin = np.multiply(
            index, self.shards.shape if self.shards else self.chunks
        )
        for chunk_offset, encoded in (
            self.shards.split(data, self.chunks) if self.shards else [(0, data)]
        ):
            if ((origin := file_origin + chunk_offset) < self.shape).all():
                yield origin, self.unpack(encoded)[
                    tuple(map(slice, self.shape - origin))
                ]

    def unpack(self, data: bytes) -> np.ndarray:
        """Decode a stored chunk, keeping any padding at the array's edge."""
        for codec in reversed(self.codecs):
            if codec not in _DECODERS:
                raise ValueError(
                    f"the Zarr codec {codec} is not one of {sorted(_DECODERS)}"
                )
            data = _DECODERS[codec](data)
        values = (
            np.array(_texts(data), TEXT_DTYPE)
            if self.dtype == TEXT_DTYPE
            else np.frombuffer(data, self.dtype)
        )
        order = self.order or range(len(self.shape))
        return values.reshape([self.chunks[axis] for axis in order]).transpose(
            np.argsort(order)
        )


def parse_array(metadata: dict, attributes: dict) -> ArrayMetadata:
    """Parse array metadata from ``zarr.json`` (v3), or from ``.zarray`` and ``.zattrs`` (v2)."""
    shape = tuple(metadata["shape"])
    if metadata["zarr_format"] == 2:
        codec_configs = filter(
            None, [*(metadata.get("filters") or []), metadata.get("compressor")]
        )
        codecs = tuple(
            codec["id"] for codec in codec_configs if codec["id"] not in _SERIALISERS
        )
        order = (
            tuple(reversed(range(len(shape)))) if metadata.get("order") == "F" else None
        )
        dims = tuple(attributes.get("_ARRAY_DIMENSIONS", ()))
        dtype = np.dtype(metadata["dtype"])
        return ArrayMetadata(
            dims, shape, tuple(metadata["chunks"]), dtype, attributes, order, codecs
        )
    codec_configs = {
        codec["name"].removeprefix("numcodecs."): codec.get("configuration", {})
        for codec in metadata["codecs"]
    }
    if list(codec_configs) == [_SHARDING_CODEC]:
        return _parse_sharded_array(metadata, codec_configs[_SHARDING_CODEC])
    return ArrayMetadata(
        tuple(metadata.get("dimension_names") or ()),
        shape,
        tuple(metadata["chunk_grid"]["configuration"]["chunk_shape"]),
        _parse_dtype(metadata["data_type"], codec_configs),
        metadata.get("attributes", {}),
        (
            tuple(codec_configs["transpose"]["order"])
            if "transpose" in codec_configs
            else None
        ),
        tuple(name for name in codec_configs if name not in _SERIALISERS),
    )


def pack(values: np.ndarray) -> bytes:
    """Serialise and gzip a full chunk. The encoding is the same in Zarr v2 and v3."""
    if values.dtype == TEXT_DTYPE:
        encoded = [text.encode() for text in values]
        values = struct.pack("<I", len(encoded)) + b"".join(
            struct.pack("<I", len(text)) + text for text in encoded
        )
    return zlib.compress(values, 1, _GZIP)


def chunk_key(name: str, index: tuple[int, ...], version: int) -> str:
    """Return a chunk's storage key relative to its group."""
    return (
        "/".join([name, "c", *map(str, index)])
        if version == 3
        else f"{name}/{'.'.join(map(str, index)) or 0}"
    )


def build_group_metadata(
    arrays: dict[str, ArrayMetadata], version: int
) -> dict[str, dict]:
    """Build the JSON files for a group with chunks encoded by ``pack``. The last holds the consolidated metadata."""
    if version == 3:
        members = {name: _build_v3_metadata(array) for name, array in arrays.items()}
        consolidated = {"kind": "inline", "must_understand": False, "metadata": members}
        group = {
            "zarr_format": 3,
            "node_type": "group",
            "attributes": {},
            "consolidated_metadata": consolidated,
        }
        return {
            **{f"{name}/zarr.json": member for name, member in members.items()},
            "zarr.json": group,
        }
    members = {".zgroup": {"zarr_format": 2}}
    for name, array in arrays.items():
        members[f"{name}/.zarray"] = _build_v2_metadata(array)
        members[f"{name}/.zattrs"] = {
            "_ARRAY_DIMENSIONS": array.dims,
            **array.attributes,
        }
    return {
        **members,
        ".zmetadata": {"zarr_consolidated_format": 1, "metadata": members},
    }


def _parse_sharded_array(metadata: dict, shard_config: dict) -> ArrayMetadata:
    inner = parse_array(
        {
            **metadata,
            "chunk_grid": {"configuration": shard_config},
            "codecs": shard_config["codecs"],
        },
        {},
    )
    index_codecs = {
        codec["name"]: codec.get("configuration", {})
        for codec in shard_config["index_codecs"]
    }
    if inner.shards or index_codecs.keys() - {"bytes", "crc32c"}:
        raise ValueError("nested Zarr shards and transposed indexes cannot be read")
    shape = tuple(metadata["chunk_grid"]["configuration"]["chunk_shape"])
    index_first = shard_config.get("index_location") == "start"
    checksum_bytes = 4 * ("crc32c" in index_codecs)
    return inner._replace(
        shards=ShardSpec(
            shape, _parse_dtype("uint64", index_codecs), index_first, checksum_bytes
        )
    )


def _build_v2_metadata(array: ArrayMetadata) -> dict:
    return {
        "zarr_format": 2,
        "shape": array.shape,
        "chunks": array.chunks,
        "dtype": array.dtype.str,
        "order": "C",
        "fill_value": None if len(array.dims) == 1 else 0,
        "filters": [{"id": "vlen-utf8"}] if array.dtype == TEXT_DTYPE else None,
        "compressor": {"id": "gzip", "level": 1},
    }


def _build_v3_metadata(array: ArrayMetadata) -> dict:
    is_text = array.dtype == TEXT_DTYPE
    serialiser = ("vlen-utf8", {}) if is_text else ("bytes", {"endian": "little"})
    return {
        "zarr_format": 3,
        "node_type": "array",
        "shape": array.shape,
        "data_type": "string" if is_text else array.dtype.name,
        "chunk_grid": {
            "name": "regular",
            "configuration": {"chunk_shape": array.chunks},
        },
        "chunk_key_encoding": {"name": "default", "configuration": {"separator": "/"}},
        "fill_value": "" if is_text else 0,
        "codecs": [
            {"name": name, "configuration": config}
            for name, config in (serialiser, ("gzip", {"level": 1}))
        ],
        "dimension_names": array.dims,
        "attributes": array.attributes,
    }


def _parse_dtype(data_type: str | dict, codec_configs: dict[str, dict]) -> np.dtype:
    if "vlen-utf8" in codec_configs:
        return TEXT_DTYPE
    name = (
        data_type
        if isinstance(data_type, str)
        else f"U{data_type['configuration']['length_bytes'] // 4}"
    )
    return np.dtype(name).newbyteorder(
        ">" if codec_configs.get("bytes", {}).get("endian") == "big" else "<"
    )


def _texts(data: bytes) -> list[str]:
    stream = io.BytesIO(data)

    def read_uint32() -> int:
        return int.from_bytes(stream.read(4), "little")

    return [stream.read(read_uint32()).decode() for _ in range(read_uint32())]
