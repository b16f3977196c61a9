"""Query routing for a forest of M-trees: Voronoi cells around pivots determine which trees a query can prune."""

from typing import NamedTuple

import numpy as np

# Relative tolerance added to the bounds, so that rounding error never prunes a valid result or a tie.
_DISTANCE_TOLERANCE = 1e-6


class VoronoiCells(NamedTuple):
    """Each cell's id (``numbers``), pivot, covering radius (``covers``) and maximum vector norm (``reaches``)."""

    numbers: np.ndarray
    pivots: np.ndarray
    covers: np.ndarray
    reaches: np.ndarray

    def most_promising(self, query: np.ndarray) -> int:
        """Return the id of the cell whose pivot has the highest inner product with ``query``."""
        return self.numbers[
            (self.pivots @ pad_or_truncate(query, self.pivots.shape[1])).argmax()
        ]

    def able_to_reach(self, query: np.ndarray, min_score: int | None) -> np.ndarray:
        """Return the ids of the cells whose triangle-inequality upper bound is at least ``min_score``."""
        query_norm = np.linalg.norm(query.astype(float))
        pivot_bounds = (
            self.pivots @ pad_or_truncate(query, self.pivots.shape[1])
            + query_norm * self.covers
        )
        bounds = np.minimum(
            pivot_bounds, query_norm * self.reaches
        ) + _DISTANCE_TOLERANCE * query_norm * (self.reaches + self.covers)
        return self.numbers if min_score is None else self.numbers[bounds >= min_score]


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct vectors by farthest-first traversal, so that every cluster gets a pivot."""
    points = sample.astype(float)
    squared_norms = np.square(points).sum(axis=1)
    pivot_indices = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < max_pivots and min_sq_distances.max(initial=0) > 0:
        pivot_indices.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            squared_norms - 2 * (points @ points[farthest]) + squared_norms[farthest],
        )
        min_sq_distances[farthest] = 0
    return points[pivot_indices]


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each vector."""
    return (
        np.square(pivots).sum(axis=1)
        - 2 * (pad_or_truncate(vectors, pivots.shape[1]) @ pivots.T)
    ).argmin(axis=1)


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Convert one or more vectors to doubles, truncated or zero-padded to ``width``."""
    result = np.zeros((*vectors.shape[:-1], width))
    result[..., : vectors.shape[-1]] = vectors[..., :width]
    return result
