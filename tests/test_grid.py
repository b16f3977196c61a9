"""Test the Mercator projection, tile covers and grid arithmetic."""

import math
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakemap.canvas import Box, Canvas
from wakemap.functions import grid, mercator
from wakemap.queries.inputs import ALL_WATERS, HARBOUR

spans = st.lists(st.integers(0, 7), min_size=2, max_size=2).map(sorted)
canvas_strategy = st.builds(
    lambda x, y: Canvas(3, x[0], y[0], x[1], y[1]), spans, spans
)


def expand_tile_ranges(*canvases: Canvas) -> list[tuple[int, int]]:
    ranges = (
        (
            range(canvas.first_tx, canvas.last_tx + 1),
            range(canvas.first_ty, canvas.last_ty + 1),
        )
        for canvas in canvases
    )
    return sorted(tile for columns, rows in ranges for tile in product(columns, rows))


def test_covering_tile_counts_from_zoom_5_to_14():
    expected_counts = [
        66,
        210,
        779,
        2952,
        11573,
        45825,
        182369,
        728178,
        2908995,
        11628549,
    ]
    assert [
        Canvas.covering(ALL_WATERS, zoom).tiles for zoom in range(5, 15)
    ] == expected_counts


def test_covering_harbour_and_world_bounds():
    assert expand_tile_ranges(Canvas.covering(HARBOUR, 10)) == [(301, 385)]
    assert Canvas.covering(Box(-180, -90, 180, 90), 4) == Canvas.world(4)


@pytest.mark.parametrize(
    "sides", [(1, 0, 0, 1), (0, 1, 1, 1), (-181, 0, 0, 1), (0, 0, 1, math.nan)]
)
def test_rejects_invalid_bounding_boxes(sides):
    with pytest.raises(ValueError, match="west < east"):
        Box(*sides)


@given(canvas_strategy, canvas_strategy)
def test_without_returns_tile_difference_with_no_duplicates(canvas, other):
    assert expand_tile_ranges(*canvas.without(other)) == sorted(
        set(expand_tile_ranges(canvas)) - set(expand_tile_ranges(other))
    )


@given(canvas_strategy, st.integers(1, 12))
def test_strips_contain_each_tile_exactly_once(canvas, num_strips):
    assert expand_tile_ranges(*canvas.strips(num_strips)) == expand_tile_ranges(canvas)
    assert len(canvas.strips(num_strips)) == min(
        num_strips, canvas.last_tx - canvas.first_tx + 1
    )


def test_pixel_centre_round_trips_through_lon_lat(spark):
    map_pixels = grid.pixels_per_side(14)
    centre = F.col("id") + 0.5
    lon = mercator.x_to_lon(grid.u_to_x(centre, map_pixels))
    lat = mercator.y_to_lat(grid.v_to_y(centre, map_pixels))
    round_trip_df = spark.range(0, map_pixels, 4097).withColumns(
        {
            "gx": grid.cell_x(mercator.lon_to_x(lon), map_pixels),
            "gy": grid.cell_y(mercator.lat_to_y(lat), map_pixels),
        }
    )
    assert round_trip_df.filter("gx != id OR gy != id").isEmpty()


def test_known_values(spark):
    quadkey, antipodal_distance_m, null_y = (
        spark.range(1)
        .select(
            grid.quadkey(grid.morton_code(3, 5), 4),
            mercator.great_circle_m(0, 10, 180, -10),
            mercator.lat_to_y(F.lit(None)),
        )
        .first()
    )
    assert quadkey == "0213"
    assert antipodal_distance_m == pytest.approx(math.pi * 6371000)
    assert null_y is None
