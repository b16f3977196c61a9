"""Brute-force reference implementations of the operators, written directly from their definitions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

Pixel = tuple[int, int]


def north_west_first(pixel: Pixel) -> Pixel:
    """Return a sort key for row-major order: by row, then by column."""
    return pixel[1], pixel[0]


def compute_line_hits(pixels: list[Pixel]) -> Counter:
    """Rasterise a polyline with exact rational arithmetic and return the hit count per pixel."""
    hits = Counter(pixels[:1])
    for start, end in pairwise(pixels):
        dx, dy = end[0] - start[0], end[1] - start[1]
        steps = max(abs(dx), abs(dy))
        favoured = (
            max(start, end)
            if abs(dx) >= abs(dy)
            else min(start, end, key=north_west_first)
        )
        for step in range(1, steps + 1):
            exact_point = (
                start[0] + Fraction(dx * step, steps),
                start[1] + Fraction(dy * step, steps),
            )
            hits[tuple(map(_round_ties_toward, exact_point, favoured))] += 1
    return hits


def distance_to_segment(point, start, end) -> float:
    """Return the shortest distance from a point to a line segment."""
    point, start, end = (complex(*coords) for coords in (point, start, end))
    t = min(max(((point - start) / (end - start)).real, 0), 1) if start != end else 0
    return abs(point - start - t * (end - start))


def line_coverage(vertices, width: float, size: int) -> dict[Pixel, float]:
    """Return the non-zero per-pixel coverage of one polyline on a small square grid."""
    coverage = {}
    for gx, gy in product(range(size), repeat=2):
        distance = min(
            distance_to_segment((gx + 0.5, gy + 0.5), *segment)
            for segment in pairwise(vertices)
        )
        if (value := min(width, 1) * min((max(width, 1) + 1) / 2 - distance, 1)) > 0:
            coverage[gx, gy] = value
    return coverage


def douglas_peucker(points: list, tolerance: float, first: int, last: int) -> set[int]:
    """Return the indices of the vertices retained by Douglas-Peucker simplification."""
    distances = {
        index: distance_to_segment(points[index], points[first], points[last])
        for index in range(first + 1, last)
    }
    if (
        not distances
        or distances[farthest := max(distances, key=distances.get)] <= tolerance
    ):
        return {first, last}
    return douglas_peucker(points, tolerance, first, farthest) | douglas_peucker(
        points, tolerance, farthest, last
    )


def find_neighbours(pixel: Pixel, candidates, distance_squared: int) -> list[Pixel]:
    """Return the candidates within the given squared distance of a pixel, including the pixel itself."""
    offsets = range(-math.isqrt(distance_squared), math.isqrt(distance_squared) + 1)
    nearby = (
        (pixel[0] + dx, pixel[1] + dy)
        for dx in offsets
        for dy in offsets
        if dx * dx + dy * dy <= distance_squared
    )
    return [other for other in nearby if other in candidates]


def flood_fill(pixels, distance_squared: int) -> dict[Pixel, Pixel]:
    """Label each pixel with the first pixel of its connected component in row-major order."""
    roots = {}
    for root in sorted(pixels, key=north_west_first):
        stack = [root]
        while stack:
            if (pixel := stack.pop()) not in roots:
                roots[pixel] = root
                stack += find_neighbours(pixel, pixels, distance_squared)
    return roots


def dbscan(
    weights: dict[Pixel, int], distance_squared: int, min_weight: int
) -> dict[Pixel, tuple]:
    """Return each pixel's weight, core point flag, and the column and row of its cluster's root."""
    cores = {
        p
        for p in weights
        if sum(weights[q] for q in find_neighbours(p, weights, distance_squared))
        >= min_weight
    }
    roots = flood_fill(cores, distance_squared)
    clusters = {}
    for pixel, weight in weights.items():
        nearest_cores = sorted(
            (math.dist(pixel, core), north_west_first(core), core)
            for core in find_neighbours(pixel, cores, distance_squared)
        )
        clusters[pixel] = (
            weight,
            pixel in cores,
            *(roots[nearest_cores[0][2]] if nearest_cores else (None, None)),
        )
    return clusters


def bfs_nearest_hubs(pixels, hubs) -> dict[Pixel, tuple]:
    """Return each pixel's hop count to its nearest hub, and that hub's column and row, using multi-source BFS."""
    visited, frontier, hops = {}, {hub: hub for hub in hubs}, 0
    while frontier:
        visited |= {pixel: (hops, *hub) for pixel, hub in frontier.items()}
        ordered = sorted(
            frontier.items(), key=lambda item: north_west_first(item[1]), reverse=True
        )
        frontier = {
            other: hub
            for pixel, hub in ordered
            for other in find_neighbours(pixel, pixels, 2)
            if other not in visited
        }
        hops += 1
    return {pixel: visited.get(pixel, (None, None, None)) for pixel in pixels}


def _round_ties_toward(value: Fraction, favoured: int) -> int:
    return min(
        math.floor(value),
        math.ceil(value),
        key=lambda rounded: (abs(rounded - value), abs(rounded - favoured)),
    )
