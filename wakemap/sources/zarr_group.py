"""One small Zarr group on any file system, as a task reads or writes it."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow.fs

from wakemap.formats import zarr
from wakemap.sources.files import whole_file

ChunkIndex = tuple[int, ...]

_CHUNK_KEY_PATTERN = re.compile(r"(?:c[./])?(\d+(?:[./]\d+)*)")


class ZarrGroup:
    """A folder of arrays, in version 2 or 3 of the format, with or without consolidated metadata."""

    def __init__(self, system: pyarrow.fs.FileSystem, path: str):
        self._system = system
        self._path = path

    def arrays(self) -> dict[str, zarr.ArrayMetadata]:
        """The group's arrays in the order of their names."""
        if group := self._json("zarr.json"):
            members = (group.get("consolidated_metadata") or {}).get("metadata")
            members = members or {
                name: self._json(f"{name}/zarr.json") for name in self._folders()
            }
            described = {
                name: (member, {})
                for name, member in members.items()
                if member and "shape" in member
            }
        else:
            entries = (self._json(".zmetadata") or {}).get("metadata")
            find = entries.get if entries else self._json
            names = (
                {key.rpartition("/")[0] for key in entries}
                if entries
                else self._folders()
            )
            described = {
                name: (find(f"{name}/.zarray"), find(f"{name}/.zattrs") or {})
                for name in names
            }
        return {
            name: zarr.parse_array(*described[name])
            for name in sorted(described)
            if described[name][0]
        }

    def chunks(
        self, name: str, array: zarr.ArrayMetadata
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The first element's position and the values of each chunk that is stored, cut to the array's shape."""
        for key, index in self._chunk_keys(name).items():
            if len(index) == len(array.shape):
                yield from array.chunks_of(index, self._bytes(key))

    def labels(self, name: str, array: zarr.ArrayMetadata) -> list[str]:
        """A one-dimensional array as texts."""
        values = np.full(
            array.shape, "" if array.dtype.kind in "OUS" else 0, array.dtype
        )
        for (first,), chunk in self.chunks(name, array):
            values[first : first + len(chunk)] = chunk
        return [
            value.decode() if isinstance(value, bytes) else str(value)
            for value in values.tolist()
        ]

    def write(
        self,
        arrays: dict[str, zarr.ArrayMetadata],
        chunks: dict[str, dict[ChunkIndex, bytes]],
    ) -> None:
        """Store packed chunks and then the metadata, in version 2 unless the folder is a group of version 3 already.

        Nothing is deleted: chunks of an earlier write that would show through are overwritten with zeros.
        """
        version = 2 if self._bytes("zarr.json") is None else 3
        for name, array in arrays.items():
            contents = {
                zarr.chunk_key(name, index, version): data
                for index, data in chunks[name].items()
            }
            if len(array.shape) > 1 and (
                stale := self._chunk_keys(name).keys() - contents.keys()
            ):
                contents |= dict.fromkeys(
                    stale, zarr.pack(np.zeros(array.chunks, array.dtype))
                )
            self._write_all(contents)
        descriptions = zarr.build_group_metadata(arrays, version)
        self._write_all(
            {key: json.dumps(entry).encode() for key, entry in descriptions.items()}
        )

    def _write_all(self, contents: dict[str, bytes]) -> None:
        for key, data in contents.items():
            with whole_file(self._system, f"{self._path}/{key}") as stream:
                stream.write(data)

    def _chunk_keys(self, name: str) -> dict[str, ChunkIndex]:
        folder = f"{self._path}/{name}"
        found = self._system.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True, recursive=True)
        )
        keys = filter(
            None,
            (
                _CHUNK_KEY_PATTERN.fullmatch(entry.path, len(folder) + 1)
                for entry in found
                if entry.is_file
            ),
        )
        return {
            f"{name}/{key[0]}": tuple(map(int, re.split("[./]", key[1])))
            for key in keys
        }

    def _folders(self) -> list[str]:
        found = self._system.get_file_info(pyarrow.fs.FileSelector(self._path))
        return [entry.base_name for entry in found if not entry.is_file]

    def _json(self, key: str) -> dict | None:
        data = self._bytes(key)
        return None if data is None else json.loads(data)

    def _bytes(self, key: str) -> bytes | None:
        try:
            with self._system.open_input_stream(
                f"{self._path}/{key}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None
