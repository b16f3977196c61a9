"""Test convex hulls and their tile intersections against exact references, and the hull-indexed store."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, strategies

from tests.compare import assert_same_table
from tests.shapes import WORLD_WIDTH_M, parse_wkb_lines, create_grid_tracks_df
from wakemap.canvas import Box, Canvas
from wakemap.cli import main
from wakemap.functions.hulls import convex_hull
from wakemap.operators.hulls import compute_convex_hulls, with_tile_counts
from wakemap.operators.tracks import measure_valid_tracks, touching
from wakemap.plans.render import render_canvas
from wakemap.queries import inputs, preprocessing
from wakemap.session import configured
from wakemap.settings import Settings
from wakemap.sources.hull_store import HullStore
from wakemap.sources.track_store import TrackStore


def gift_wrap_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Compute the convex hull by gift wrapping with exact fractions, taking the farthest of any collinear points."""
    exact_points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    hull = [exact_points[0]]
    while True:
        x0, y0 = (bx, by) = hull[-1]
        for x, y in exact_points:
            cross = (bx - x0) * (y - y0) - (by - y0) * (x - x0)
            if cross < 0 or (
                cross == 0 and abs(x - x0) + abs(y - y0) > abs(bx - x0) + abs(by - y0)
            ):
                bx, by = x, y
        if (bx, by) == hull[0]:
            return [(float(x), float(y)) for x, y in hull]
        hull.append((bx, by))


def brute_force_tile_counts(
    hull: list[tuple[float, float]], canvas: Canvas
) -> tuple[int, int]:
    columns, rows = np.mgrid[
        canvas.first_tx : canvas.last_tx + 1, canvas.first_ty : canvas.last_ty + 1
    ]
    west, east = (
        ((columns + offset) / 2**canvas.zoom - 0.5) * WORLD_WIDTH_M for offset in (0, 1)
    )
    north, south = (
        (0.5 - (rows + offset) / 2**canvas.zoom) * WORLD_WIDTH_M for offset in (0, 1)
    )
    xs, ys = zip(*hull)
    intersects_hull = intersects_bbox = (
        (west <= max(xs)) & (east >= min(xs)) & (south <= max(ys)) & (north >= min(ys))
    )
    for (x0, y0), (x1, y1) in zip(hull, hull[1:] + hull[:1]):
        cross_products = [
            (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
            for x in (west, east)
            for y in (south, north)
        ]
        intersects_hull = intersects_hull & (np.max(cross_products, axis=0) >= 0)
    return intersects_bbox.sum(), intersects_hull.sum()


def compute_hull_vertices(
    points: list[tuple[float, float]],
) -> list[tuple[float, float]]:
    return [
        (vertex.real, vertex.imag)
        for vertex in convex_hull(np.array([complex(*point) for point in points]))
    ]


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(-3, 3), strategies.integers(-3, 3)),
        min_size=1,
    )
)
def test_hull_excludes_duplicate_and_collinear_points(points):
    assert compute_hull_vertices(points) == gift_wrap_hull(points)


@given(strategies.lists(strategies.floats(-2e7, 2e7), min_size=1, max_size=30))
def test_hull_is_exact_for_nearly_collinear_points(xs):
    points = [(x, 0.1 * x + 0.3) for x in xs]
    assert compute_hull_vertices(points) == gift_wrap_hull(points)


def test_hull_index_matches_brute_force(spark, data_dir):
    buckets = defaultdict(list)
    for track in measure_valid_tracks(
        inputs.tracks(spark, data_dir, "geo_tracks")
    ).collect():
        normalised_centre = (
            0.5 + (track.xmin + track.xmax) / 2 / WORLD_WIDTH_M,
            0.5 - (track.ymin + track.ymax) / 2 / WORLD_WIDTH_M,
        )
        buckets[
            tuple(min(max(int(coord * 128), 0), 127) for coord in normalised_centre)
        ].append(sum(parse_wkb_lines(track.geometry), []))
    expected = []
    for tile, tracks in buckets.items():
        hull = gift_wrap_hull(sum(tracks, []))
        tile_counts = brute_force_tile_counts(
            hull, Canvas.covering(inputs.ALL_WATERS, 10)
        )
        expected.append((*tile, len(tracks), *map(list, zip(*hull)), *tile_counts))
    assert sorted(preprocessing.bucket_hull_index(spark, data_dir).collect()) == sorted(
        expected
    )


def test_hulls_merge_across_batches_and_partitions_and_count_touching_tiles(spark):
    polylines = (np.random.default_rng(0).integers(0, 33, (600, 2, 2)) / 2).tolist()
    polylines += [
        [[4, 4], [4, 4]],
        [[2, 5], [9, 5]],
        [[6, 1], [6, 15]],
        [[0, 0], [16, 16]],
        [[0.5, 0.5], [1, 0.5]],
    ]
    skewed_lane_expr = (
        "if(track_no < 400, track_no % 2 * track_no % 90, track_no) AS lane"
    )
    tracks_df = create_grid_tracks_df(spark, polylines, 16).selectExpr(
        skewed_lane_expr, "geometry"
    )
    points_by_lane = defaultdict(list)
    canvas = Canvas(4, 2, 3, 13, 12)
    for lane, geometry in tracks_df.collect():
        points_by_lane[lane] += parse_wkb_lines(geometry)[0]
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        hull_rows = with_tile_counts(
            compute_convex_hulls(tracks_df, "lane"), "lane", canvas
        ).collect()
    assert len(hull_rows) == len(points_by_lane)
    for row in hull_rows:
        hull = gift_wrap_hull(points_by_lane[row.lane])
        assert (2 * row.tracks, list(zip(row.hull_x, row.hull_y))) == (
            len(points_by_lane[row.lane]),
            hull,
        )
        assert (row.box_tiles, row.hull_tiles) == brute_force_tile_counts(hull, canvas)


def test_hull_index_prunes_more_files_than_bbox_index_for_diagonal_lanes(
    spark, tmp_path
):
    start_xs = (10 + 2 * lane + ship / 50 for lane in range(12) for ship in range(9))
    polylines = [[(start_x, 20), (start_x + 40, 60)] for start_x in start_xs]
    bbox_store = TrackStore(spark, str(tmp_path / "boxes"))
    hull_store = HullStore(spark, str(tmp_path / "hulls"))
    bbox_store.write(
        create_grid_tracks_df(spark, polylines, 128).withColumnRenamed(
            "track_no", "bucket"
        ),
        file_count=12,
    )
    main(
        [
            "index-hulls",
            "--input-file",
            bbox_store.path,
            "--output-file",
            hull_store.path,
        ],
        spark,
    )

    tile_bounds = Canvas(10, 320, 320, 320, 320).in_metres()
    bbox_df = touching(bbox_store.tracks(near=tile_bounds), tile_bounds)
    hull_df = hull_store.tracks_in_tile(10, 320, 320)
    assert_same_table(hull_df, bbox_df.toArrow())
    assert (
        hull_df.count() > 0
        and len(hull_df.inputFiles()) == 1
        and len(bbox_df.inputFiles()) >= 10
    )

    bbox_settings, hull_settings = (
        Settings(store.path, Box(-68, 54, -66, 56), 6, tile_size=64)
        for store in (bbox_store, hull_store)
    )
    assert_same_table(
        render_canvas(spark, hull_settings, hull_settings.canvas),
        render_canvas(spark, bbox_settings, bbox_settings.canvas).toArrow(),
    )
    with pytest.raises(FileExistsError):
        HullStore(spark, bbox_store.path).write(bbox_store.tracks())
