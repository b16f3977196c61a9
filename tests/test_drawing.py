"""Test aliased and anti-aliased line rasterisation against worked examples and a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.compare import collect_by_pixel
from tests.shapes import create_grid_tracks_df
from wakemap.canvas import Canvas
from wakemap.operators.coverage import MIN_COVERAGE, draw_coverage, draw_summed_coverage
from wakemap.operators.raster import rasterise_tracks

CANVAS_3X3 = Canvas.world(0, tile_size=3)
DIAGONAL = [(0, 3), (3, 0)]
STEEP = [(0, 3), (1.5, 0)]
TOP_EDGE = [(0, 0), (1.5, 0)]
LEVEL = [(0, 1.5), (3, 1.5)]
INV_SQRT2 = 1 / math.sqrt(2)


def to_dense_rows(pixels: dict) -> list[list[float]]:
    return [[pixels.get((gx, gy), 0) for gx in range(3)] for gy in range(3)]


def clip_to_canvas(pixels: dict, canvas: Canvas) -> dict:
    left, top, right, bottom = canvas.pixel_window
    return {
        (x, y): value
        for (x, y), value in pixels.items()
        if left <= x <= right and top <= y <= bottom
    }


def centres(course: list[tuple[int, int]]) -> list[tuple[float, float]]:
    return [(gx + 0.5, gy + 0.5) for gx, gy in course]


def test_steep_aliased_line_hits_one_pixel_per_row(spark):
    hits = collect_by_pixel(
        rasterise_tracks(create_grid_tracks_df(spark, [STEEP], 3), CANVAS_3X3), "hits"
    )
    assert to_dense_rows(hits) == [[0, 1, 0], [0, 1, 0], [1, 0, 0]]


@pytest.mark.parametrize(
    ("course", "width", "digits", "rows"),
    [
        (DIAGONAL, 1, 2, [[0, 0.29, 1], [0.29, 1, 0.29], [1, 0.29, 0]]),
        (STEEP, 1, 2, [[0.33, 0.78, 0], [0.78, 0.33, 0], [0.78, 0, 0]]),
        (TOP_EDGE, 1, 2, [[0.5, 0.5, 0], [0, 0, 0], [0, 0, 0]]),
        (LEVEL, INV_SQRT2, 4, [[0, 0, 0], [0.7071, 0.7071, 0.7071], [0, 0, 0]]),
        (STEEP, INV_SQRT2, 4, [[0.2328, 0.549, 0], [0.549, 0.2328, 0], [0.549, 0, 0]]),
        (
            DIAGONAL,
            INV_SQRT2,
            4,
            [[0, 0.2071, 0.7071], [0.2071, 0.7071, 0.2071], [0.7071, 0.2071, 0]],
        ),
    ],
)
def test_coverage_matches_worked_examples(spark, course, width, digits, rows):
    coverage = collect_by_pixel(
        draw_coverage(create_grid_tracks_df(spark, [course], 3), CANVAS_3X3, width),
        "coverage",
    )
    assert np.round(to_dense_rows(coverage), digits).tolist() == rows


@pytest.mark.parametrize(
    "canvas",
    [Canvas.world(3, 5), Canvas(3, 2, 3, 4, 3, tile_size=5), Canvas(3, 7, 0, 7, 0, 5)],
)
def test_hits_match_brute_force_clipped_to_canvas(spark, canvas):
    rng = random.Random(7)
    polylines = [
        [(rng.randrange(40), rng.randrange(40)) for _ in range(rng.randint(2, 5))]
        for _ in range(400)
    ]
    polylines += [
        [(17, 17), (17 + dx, 17 + dy)] for dx in range(-9, 10) for dy in range(-9, 10)
    ]
    hit_rows = rasterise_tracks(
        create_grid_tracks_df(spark, map(centres, polylines), 40), canvas, "track_no"
    ).collect()
    expected = {
        (track_no, *pixel): hits
        for track_no, polyline in enumerate(polylines)
        for pixel, hits in clip_to_canvas(
            brute_force.compute_line_hits(polyline), canvas
        ).items()
    }
    assert {(row.track_no, row.gx, row.gy): row.hits for row in hit_rows} == expected


@pytest.mark.parametrize(("zoom", "tx"), [(14, 9000), (20, 1_000_000)])
def test_world_spanning_line_is_exact_on_single_tile_at_high_zoom(spark, zoom, tx):
    canvas = Canvas(zoom, tx, tx // 2, tx, tx // 2)
    polyline = centres([(0, 0), (canvas.map_pixels - 2, canvas.map_pixels // 2 - 1)])
    hits = collect_by_pixel(
        rasterise_tracks(
            create_grid_tracks_df(spark, [polyline, polyline[::-1]], canvas.map_pixels),
            canvas,
        ),
        "hits",
    )
    assert hits == {(gx, (gx + 1) // 2): 2 for gx in range(tx * 1024, (tx + 1) * 1024)}


@pytest.mark.parametrize("width", [0.5, 1, 2, 3.5])
def test_coverage_matches_brute_force(spark, width):
    rng = random.Random(width)
    canvas = Canvas(2, 1, 0, 2, 2, tile_size=6)
    polylines = [
        [(rng.uniform(0, 24), rng.uniform(0, 24)) for _ in range(rng.randint(2, 4))]
        for _ in range(25)
    ]
    polylines += [
        [(8.2, 3.3)] * 2,
        [(5.7, 2), (5.7, 20)],
        [(3, 18.2), (20, 18.2)],
        [(9, 9.1), (9.01, 9.2), (9, 9.1)],
    ]
    tracks_df = create_grid_tracks_df(spark, polylines, 24)
    max_coverage = Counter()
    summed_coverage = Counter()
    for polyline in polylines:
        coverage = Counter(
            clip_to_canvas(brute_force.line_coverage(polyline, width, 24), canvas)
        )
        max_coverage = max_coverage | coverage
        summed_coverage = summed_coverage + coverage
    for actual_df, expected in (
        (draw_coverage(tracks_df, canvas, width), max_coverage),
        (draw_summed_coverage(tracks_df, canvas, width, "track_no"), summed_coverage),
    ):
        assert collect_by_pixel(actual_df, "coverage") == pytest.approx(
            {p: v for p, v in expected.items() if v >= MIN_COVERAGE}
        )
