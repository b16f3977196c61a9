"""Segment-level token caching: each distinct segment is encoded once, which keeps tokenising a large corpus cheap.

A segment is a run of whitespace followed by a run of non-whitespace characters. No match of ``SPLIT_PATTERN``
crosses from non-whitespace into whitespace, and the pattern has no lookbehind, so the tokens of a text are the
concatenated tokens of its segments.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wakemap.llm.word_arrays import is_space, concat_text_bytes

# The pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are encoded in batches of this size, large enough to amortise a scan of the cache.
ENCODE_BATCH_BYTES = 8 << 20
MAX_CACHE_BYTES = 48 << 20

_OBJECTS_PER_BATCH = 4096

# Non-ASCII whitespace code points, and the last two UTF-8 bytes of each.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES
]

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TokenCache:
    """A cache of token ids by byte string, stored in Arrow arrays that take a fraction of the memory of a dict."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode_lists(
        self, lists: pa.ListArray, encode: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the concatenated token ids of each list of byte strings, calling ``encode`` only on cache misses."""
        num_cached = len(self._strings)
        dict_encoded = pa.concat_arrays(
            [self._strings, lists.values]
        ).dictionary_encode()
        new_ids = encode(dict_encoded.dictionary[num_cached:])
        self._strings, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        self._forget()
        return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)

    def _forget(self) -> None:
        """Evict the newest entries until the cache fits its limit, since frequent strings tend to be cached early."""
        while self._strings.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._strings
        ):
            num_retained = len(self._strings) * 3 // 4
            self._strings, self._ids = (
                self._strings[:num_retained],
                self._ids[:num_retained],
            )


def map_in_batches(
    func: Callable[[list], list],
    strings: pa.Array,
    return_type: pa.DataType = TOKEN_IDS_TYPE,
) -> pa.Array:
    """Apply ``func`` to byte strings in batches, converting only a few thousand to Python objects at a time."""
    batches = (
        strings[start : start + _OBJECTS_PER_BATCH]
        for start in range(0, len(strings), _OBJECTS_PER_BATCH)
    )
    return pa.chunked_array(
        [pa.array(func(batch.to_pylist()), return_type) for batch in batches],
        return_type,
    ).combine_chunks()


def split_segments(texts: pa.Array) -> pa.ListArray:
    """Split each text into segments, as bytes. A null text gives an empty list."""
    data, offsets = concat_text_bytes(texts)
    space_mask = is_space(data)
    split_points = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    suffixes = data[split_points - 2].astype(np.int32) << 8 | data[split_points - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = (
        is_boundary[offsets]
    ) = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets).astype(np.int32), segments
    )


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
