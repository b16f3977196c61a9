"""An M-tree (Ciaccia, Patella and Zezula, 1997) over a bounded number of integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that raises its norm to ``reach``,
the maximum norm in the tree, and queries are padded with 0 (Bachrach et al., 2014). The squared distance from
a query ``q`` to a vector ``x`` is then ``|q|² + reach² - 2 q·x``, and the nearest vectors score highest.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

FAN_OUT = 16

# Scores are exact, but distances have floating-point error. Bounds are relaxed by this relative tolerance so that
# rounding never prunes a valid result or a tie.
_DISTANCE_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. ``entries`` holds vector ids in a leaf and child page indices in an internal node.

    Each entry has a vector, the covering radius of its subtree, and its distance to this page's routing vector
    in the parent.
    """

    is_leaf: bool
    entries: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class MTree(NamedTuple):
    """An M-tree stored as a list of pages, with the root last."""

    reach: float
    pages: list[Page]

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        min_score: int | None = None,
    ) -> tuple[list[tuple[int, int]], int]:
        """Return the top ``k`` ``(id, score)`` pairs and the number of inner products computed.

        Ties are broken by ascending id. Pages are visited in order of their distance lower bound, until that bound
        exceeds the distance of the current k-th best vector. Within a page, entries are pruned using the stored
        distances and the triangle inequality before their vectors are read. Pass a ``min_score`` from other trees
        to prune from the start.
        """
        query_norm = math.hypot(*query.tolist())
        num_dims = self.pages[-1].vectors.shape[1]
        query = np.pad(query, (0, num_dims))[:num_dims].astype(
            np.int64 if query_norm * self.reach < 2**62 else object
        )
        squared_norm_sum = query_norm**2 + self.reach**2
        tolerance = _DISTANCE_TOLERANCE * (query_norm + self.reach)

        def score_to_distance(score: int) -> float:
            return math.sqrt(max(0.0, squared_norm_sum - 2 * score))

        top_k: list[tuple[int, int]] = []
        radius = (
            math.inf if min_score is None else score_to_distance(min_score) + tolerance
        )
        num_scored = 0
        # The root has no parent, so use NaN: comparisons with it are false and nothing is pruned.
        frontier = [(0.0, len(self.pages) - 1, math.nan)]
        while frontier and frontier[0][0] <= radius:
            _, page_index, distance_to_parent = heapq.heappop(frontier)
            page = self.pages[page_index]
            candidates = np.flatnonzero(
                ~(
                    np.abs(page.parent_distances - distance_to_parent) - page.radii
                    > radius
                )
            )
            scores = page.vectors[candidates] @ query
            num_scored += len(candidates)
            if not page.is_leaf:
                for child, child_radius, score in zip(
                    page.entries[candidates].tolist(),
                    page.radii[candidates].tolist(),
                    scores.tolist(),
                ):
                    heapq.heappush(
                        frontier,
                        (
                            score_to_distance(score) - child_radius,
                            child,
                            score_to_distance(score),
                        ),
                    )
                continue
            eligible = slice(None) if min_score is None else scores >= min_score
            for vector_id, score in zip(
                page.entries[candidates[eligible]].tolist(), scores[eligible].tolist()
            ):
                if vector_id != excluded_id:
                    (heapq.heappush if len(top_k) < k else heapq.heappushpop)(
                        top_k, (score, -vector_id)
                    )
            if len(top_k) == k:
                min_score = top_k[0][0]
                radius = score_to_distance(min_score) + tolerance
        return [
            (-negated_id, score) for score, negated_id in sorted(top_k, reverse=True)
        ], num_scored


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
    """Bulk-load a tree with up to ``page_size`` vectors per leaf. It is balanced even if all vectors are identical."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page] = []

    def add_subtree(indices: np.ndarray) -> tuple[int, int, float]:
        """Build a subtree and return its page index, routing vector index and covering radius."""
        pivot = indices[
            _euclidean_distances(points[indices], points[indices].mean(axis=0)).argmin()
        ]
        pivot_distances = _euclidean_distances(points[indices], points[pivot])
        if len(indices) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[indices],
                    vectors[indices],
                    np.zeros(len(indices)),
                    pivot_distances,
                )
            )
        else:
            groups = [indices]
            while len(groups) < FAN_OUT and len(groups[0]) > page_size:
                groups = [
                    half
                    for group in groups
                    for half in _split_at_median(points, group)
                    if len(half)
                ]
            children, pivots, radii = map(np.array, zip(*map(add_subtree, groups)))
            pages.append(
                Page(
                    False,
                    children,
                    vectors[pivots],
                    radii,
                    _euclidean_distances(points[pivots], points[pivot]),
                )
            )
        return len(pages) - 1, pivot, pivot_distances.max()

    add_subtree(np.arange(len(ids)))
    return MTree(math.sqrt(squared_norms.max()), pages)


def _split_at_median(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split the selected points at the median of their projections onto the line between two distant ones."""
    subset = points[indices]
    endpoint_a = subset[_euclidean_distances(subset, subset[0]).argmax()]
    endpoint_b = subset[_euclidean_distances(subset, endpoint_a).argmax()]
    return np.array_split(
        indices[np.argsort(subset @ (endpoint_b - endpoint_a), kind="stable")], 2
    )


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)
