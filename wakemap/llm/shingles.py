"""Word shingle sets and their sketches, computed and compared within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakemap.llm.word_arrays import WordOffsets, mix64, hash_windows

_BITS_PER_SHINGLE = 4
_SHINGLES_PER_BATCH = 2048


class SimilarityConfig(NamedTuple):
    """The near-duplicate threshold and the LSH parameters for candidate generation.

    Two sets with Jaccard similarity ``s`` collide in none of their ``bands`` with probability at most
    ``(1 - s ** band_size) ** bands``. With the defaults, this false negative rate is five in a million at the
    threshold, and under one in ten million at 80 percent similarity or above.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    seed: int = 0

    def most_differences(self, size: int, other_size: int) -> int:
        """Return the largest symmetric difference at which two sets still have ``percent`` Jaccard similarity."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def links(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        num_differences = len(np.setxor1d(shingles, other_shingles, assume_unique=True))
        return len(shingles) > 0 and num_differences <= self.most_differences(
            len(shingles), len(other_shingles)
        )


class MinMaxHasher:
    """Min-max hashing (Ji et al., 2013): each permutation gives two values, so half as many are needed as for MinHash.

    The maxima of two sets, like their minima, collide with probability equal to their Jaccard similarity. The two
    events are slightly negatively correlated, which lowers the variance.
    """

    def __init__(self, config: SimilarityConfig) -> None:
        num_hashes = config.bands * config.band_size
        seeds = mix64(
            mix64(np.array([config.seed], np.uint64))
            + np.arange(1, num_hashes + 1, dtype=np.uint64)
        )
        # Multiplying by an odd number permutes the 32-bit integers.
        self._permutations = (seeds[: (num_hashes + 1) // 2, None] | 1).astype(
            np.uint32
        )
        self._salts = mix64(seeds).reshape(config.bands, config.band_size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum under each permutation, followed by the maxima. The set must not be empty."""
        minima, maxima = [], []
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = self._permutations * (
                shingles[start : start + _SHINGLES_PER_BATCH] >> 32
            ).astype(np.uint32)
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])[
            : self._salts.size
        ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of the signature, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            mix64(self.signature(shingles).reshape(self._salts.shape) + self._salts)
            .sum(axis=1)
            .view(np.int64)
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words gives a single shingle, and a text with no words gives none.
    """
    words = WordOffsets(texts, fold_case=True)
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(
        word_hashes, np.arange(len(word_hashes) - shingle_size + 1), shingle_size
    )
    for start, num_words in zip(words.firsts.tolist(), words.counts.tolist()):
        if num_words >= shingle_size:
            sorted_hashes = np.sort(
                shingle_hashes[start : start + num_words - shingle_size + 1]
            )
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield hash_windows(
                word_hashes, np.full(min(num_words, 1), start), num_words
            )


def build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a power-of-two bitmap with a few bits per shingle, where each shingle flips one bit (Sandes et al., 2017)."""
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def symmetric_difference_lower_bound(
    short_bitmap: int, short_bits: int, long_bitmap: int, long_bits: int
) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their parity bitmaps as integers.

    Shared shingles flip the same bits in both bitmaps, so each differing bit implies a shingle found in only one set.
    """
    while long_bits > short_bits:
        long_bits >>= 1
        long_bitmap = (long_bitmap >> long_bits) ^ (
            long_bitmap & ((1 << long_bits) - 1)
        )
    return (short_bitmap ^ long_bitmap).bit_count()
