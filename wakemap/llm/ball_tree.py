"""Exact top-k inner product search over sparse integer vectors, using a ball tree (Ram and Gray, 2012).

For any vector within ``radius`` of a centroid, the inner product with a query is at most the centroid's plus ``radius``
times the query norm. Nodes are visited best-first by this upper bound until none can improve the top k. Bounds are
doubles, padded by more than their rounding error; scores are integers. A query is a set of axes, each of weight 1.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from wakemap.llm.word_arrays import expand_counts

LEAF_SIZE = 128

# Eight times the maximum relative error of one double-precision operation.
_ROUNDING_TOLERANCE = 2.0**-50


class SparseVectors(NamedTuple):
    """Sparse vectors in COO format: each entry has a ``row`` (an index into ``ids``), an ``axis`` and a ``value``."""

    ids: np.ndarray
    row: np.ndarray
    axis: np.ndarray
    value: np.ndarray

    def only(self, mask: np.ndarray) -> "SparseVectors":
        """Filter the vectors by a boolean mask, preserving entry order."""
        entry_mask = mask[self.row]
        new_row = np.cumsum(mask, dtype=np.int32) - 1
        return SparseVectors(
            self.ids[mask],
            new_row[self.row[entry_mask]],
            self.axis[entry_mask],
            self.value[entry_mask],
        )


class TopKCollector:
    """Tracks the top ``k`` positive scores, breaking ties by smaller id, and counts the vectors ``scored``."""

    def __init__(self, k: int) -> None:
        self.scored = 0
        self._k = k
        self._weakest_first: list[tuple[int, int]] = []

    @property
    def hurdle(self) -> int:
        """The minimum score that can still enter the top k."""
        return self._weakest_first[0][0] if len(self._weakest_first) == self._k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k with a batch of scored vectors."""
        self.scored += len(ids)
        is_candidate = scores >= self.hurdle
        for vector_id, score in zip(
            ids[is_candidate].tolist(), scores[is_candidate].tolist()
        ):
            push = (
                heapq.heappush
                if len(self._weakest_first) < self._k
                else heapq.heappushpop
            )
            push(self._weakest_first, (score, -vector_id))

    def ranking(self) -> list[tuple[int, int]]:
        """Return ``(id, score)`` pairs in descending score order."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._weakest_first, reverse=True)
        ]


class BallNode:
    """A ball tree node. Every vector must have at least one entry, and entries must be sorted by axis."""

    def __init__(self, vectors: SparseVectors, leaf_size: int) -> None:
        starts = np.flatnonzero(np.diff(vectors.axis, prepend=-1))
        sizes = np.diff(starts, append=len(vectors.axis))
        values = vectors.value.astype(float)

        def dot(dense: np.ndarray) -> np.ndarray:
            return np.bincount(vectors.row, values * np.repeat(dense, sizes))

        self.axes = vectors.axis[starts]
        self.centroid = np.add.reduceat(values, starts) / len(vectors.ids)
        sq_norm_sums = (
            np.bincount(vectors.row, values * values) + np.square(self.centroid).sum()
        )
        # The subtraction is prone to cancellation, so its error scales with the squared norms, not with the result.
        sq_distances = sq_norm_sums * (
            1 + _ROUNDING_TOLERANCE * (len(starts) + 2)
        ) - 2 * dot(self.centroid)
        self.radius = math.sqrt(sq_distances.max())
        self.halves: list[BallNode] = []
        if len(vectors.ids) <= leaf_size:
            self._vectors = vectors
            self._starts = starts
            self._sizes = sizes
            return
        # Approximate the direction of maximum variance with two power iterations, starting from the farthest vector.
        projections = (sq_distances == sq_distances.max()) + np.linspace(
            0, 1e-3, len(sq_distances)
        )
        for _ in range(2):
            projections = dot(
                np.add.reduceat(
                    values * (projections - projections.mean())[vectors.row], starts
                )
            )
            projections /= max(np.abs(projections).max(), 1.0)
        lower_mask = _lower_split_mask(projections)
        self.halves = [
            BallNode(vectors.only(mask), leaf_size)
            for mask in (lower_mask, ~lower_mask)
        ]

    def bound(self, query: np.ndarray) -> int:
        """Return an upper bound on the scores in this node. Axes that are 0 in all its vectors do not contribute."""
        axis_indices = self._places(query)
        estimate = self.centroid[axis_indices].sum() + self.radius * math.sqrt(
            len(axis_indices)
        )
        return math.floor(
            estimate * (1 + _ROUNDING_TOLERANCE * (len(axis_indices) + 2))
        )

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of a leaf's vectors."""
        axis_indices = self._places(query)
        vectors = self._vectors
        run_index, offset = expand_counts(self._sizes[axis_indices])
        entries = self._starts[axis_indices][run_index] + offset
        scores = np.zeros(len(vectors.ids), np.int64)
        np.add.at(scores, vectors.row[entries], vectors.value[entries])
        return vectors.ids, scores

    def _places(self, query: np.ndarray) -> np.ndarray:
        indices = self.axes.searchsorted(query)
        return indices[self.axes.take(indices, mode="clip") == query]


def build_tree(vectors: SparseVectors, leaf_size: int = LEAF_SIZE) -> BallNode:
    """Build a ball tree over one or more vectors. Each must have at least one entry and no negative values."""
    axis_order = np.argsort(vectors.axis, kind="stable")
    return BallNode(
        SparseVectors(vectors.ids, *(array[axis_order] for array in vectors[1:])),
        leaf_size,
    )


def search_tree(root: BallNode, query: np.ndarray, collector: TopKCollector) -> None:
    """Run a best-first search, passing ``collector`` the scores of every leaf that could change its top k."""
    heap = [(-root.bound(query), id(root), root)]
    while heap and -heap[0][0] >= collector.hurdle:
        *_, node = heapq.heappop(heap)
        if not node.halves:
            collector.offer(*node.scores(query))
        for child in node.halves:
            heapq.heappush(heap, (-child.bound(query), id(child), child))


def _lower_split_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values below the mean, clamping the split so each side gets at least a quarter."""
    min_size = max(len(values) // 4, 1)
    lower_count = min(
        max(int((values < values.mean()).sum()), min_size), len(values) - min_size
    )
    lower_mask = np.zeros(len(values), bool)
    lower_mask[np.argsort(values, kind="stable")[:lower_count]] = True
    return lower_mask
