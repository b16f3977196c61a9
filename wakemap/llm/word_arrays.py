"""Vectorised tokenisation of text batches with NumPy, so that tasks hash words without a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about twenty times the memory of their texts, so batches are processed in slices this size.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordOffsets:
    """Word offsets into the concatenated UTF-8 bytes of a batch of texts.

    Words are indexed across all texts: text ``t`` has the words ``firsts[t]`` to ``firsts[t + 1] - 1`` and the
    bytes ``offsets[t]`` to ``offsets[t + 1] - 1``. ``fold_case`` lowercases ASCII letters.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self.data, self.offsets = concat_text_bytes(
            pc.ascii_lower(texts) if fold_case else texts
        )
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.text_of, self.place_of = expand_counts(self.counts)

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words at which a window of ``length`` words can start and end within the same text."""
        return self.place_of + length <= self.counts[self.text_of]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by mixing its eight-byte chunks and summing them."""
        lengths = self.stops - self.starts
        word_index, chunk_index = expand_counts((lengths + 7) >> 3)
        chunk_starts = self.starts[word_index] + 8 * chunk_index
        bits_past_end = (
            8 * np.maximum(chunk_starts + 8 - self.stops[word_index], 0)
        ).view(np.uint64)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        chunk_hashes = mix64(
            (uint64_view[chunk_starts] << bits_past_end)
            + chunk_index.view(np.uint64) * _GOLDEN_GAMMA
        )
        return mix64(
            np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_index == 0))
            + lengths.view(np.uint64)
        )


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``length`` words at each of ``starts``. Each seed gives a different hash function."""
    state = np.full(len(starts), seed, np.uint64)
    multiplier = _GOLDEN_GAMMA + np.uint64(2 * seed)
    for offset in range(length):
        state += word_hashes[offset:][starts]
        state *= multiplier
        state ^= state >> 32
    return mix64(state)


def iter_text_slices(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in slices of about ``target_bytes``, without splitting any text."""
    for texts in batches:
        yield from (
            texts[row_slice] for row_slice in slice_by_bytes(texts, target_bytes)
        )
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory for their lifetime.
    pa.default_memory_pool().release_unused()


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in slices with about ``target_bytes`` of text in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch[column], target_bytes)
        )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of consecutive texts, each smaller than ``target_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the end offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_index = np.repeat(np.arange(len(counts)), counts)
    return (
        group_index,
        np.arange(len(group_index)) - (np.cumsum(counts) - counts)[group_index],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
