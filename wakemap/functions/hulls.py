"""Convex hulls, stored as vertex arrays ``hull_x`` and ``hull_y``, counter-clockwise from the smallest (x, y)."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import make_struct
from wakemap.functions.planar import Rectangle, Segment, overlaps, orientation

# A double-precision orientation determinant has the correct sign if its magnitude exceeds this fraction of the
# summed magnitudes of its two products (Shewchuk, 1997).
_ORIENTATION_ERROR_BOUND = 4e-16
_UNDERFLOW_MARGIN = 1e-300


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the exact convex hull vertices of one or more points ``x + iy``, excluding collinear points on edges."""
    points = np.unique(points)
    return np.array(_lower_hull(points)[:-1] + _lower_hull(points[::-1])[:-1] or points)


def hull_edges() -> Column:
    """Return the edges of a row's hull as an array of segments. A single-vertex hull has one zero-length edge."""
    x, y = F.col("hull_x"), F.col("hull_y")

    def make_edge(x0: Column, index: Column) -> Column:
        next_index = (index + 1) % F.size(x)
        return make_struct(x0=x0, y0=y[index], x1=x[next_index], y1=y[next_index])

    return F.transform(x, make_edge)


def hull_meets(area: Rectangle) -> Column:
    """Check whether a row's hull, given by its extent and ``edges`` columns, intersects a rectangle.

    By the separating axis theorem, two convex polygons are disjoint if and only if one lies entirely outside an edge
    of the other. The extent overlap test covers the rectangle's edges.
    """

    def is_separating_edge(edge: Column) -> Column:
        segment = Segment(*(edge[field] for field in Segment()))
        return (
            F.greatest(
                *(
                    orientation(segment, x, y)
                    for x in (area.xmin, area.xmax)
                    for y in (area.ymin, area.ymax)
                )
            )
            < 0
        )

    return overlaps(Rectangle(), area) & ~F.exists("edges", is_separating_edge)


def _lower_hull(points: np.ndarray) -> list[complex]:
    """Build the lower hull with Andrew's monotone chain, after a vectorised prefilter drops definite right turns."""
    while len(points) > 2:
        det, error_bound = _orientation_with_error(
            points[:-2], points[1:-1], points[2:]
        )
        keep_mask = np.concatenate([[True], det >= -error_bound, [True]])
        points = points[keep_mask]
        if keep_mask.mean() > 0.9:
            break
    chain: list[complex] = []
    for point in points.tolist():
        while len(chain) > 1 and not _is_left_turn(chain[-2], chain[-1], point):
            chain.pop()
        chain.append(point)
    return chain


def _orientation_with_error(a, b, c):
    left = (b.real - a.real) * (c.imag - a.imag)
    right = (b.imag - a.imag) * (c.real - a.real)
    return (
        left - right,
        (abs(left) + abs(right)) * _ORIENTATION_ERROR_BOUND + _UNDERFLOW_MARGIN,
    )


def _is_left_turn(a: complex, b: complex, c: complex) -> bool:
    det, error_bound = _orientation_with_error(a, b, c)
    if abs(det) > error_bound:
        return det > 0
    (ax, ay), (bx, by), (cx, cy) = (
        (Fraction(point.real), Fraction(point.imag)) for point in (a, b, c)
    )
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)
