"""Test density contours against a reference that traces pixel boundaries edge by edge."""

from collections import defaultdict

import numpy as np
import pytest

from tests.compare import collect_by_pixel
from tests.shapes import parse_wkb_lines, grid_to_metres
from wakemap.functions.mercator import Crs
from wakemap.operators.contours import contour_rings, rings_to_lines
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.queries import density, inputs
from wakemap.sources.tracks import read_tracks

TOTALS_SCHEMA = "gx long, gy long, total long"


def reference_contour_rings(
    totals: dict[tuple[int, int], int], level: int
) -> list[tuple]:
    foreground = {pixel for pixel, total in totals.items() if total >= level}
    out_edges = defaultdict(set)
    rings = []
    for x, y in foreground:
        edges = {
            (x, y): (1, 0),
            (x + 1, y): (0, 1),
            (x + 1, y + 1): (-1, 0),
            (x, y + 1): (0, -1),
        }
        for corner, (dx, dy) in edges.items():
            if (x + dy, y - dx) not in foreground:
                out_edges[corner].add((dx, dy))
    visited = set()
    for start in sorted(out_edges, key=lambda corner: corner[::-1]):
        for start_direction in (
            direction
            for direction in out_edges[start]
            if (start, direction) not in visited
        ):
            (x, y), (dx, dy), corners, perimeter, area = (
                start,
                start_direction,
                [start],
                0,
                0,
            )
            while ((x, y), (dx, dy)) not in visited:
                visited.add(((x, y), (dx, dy)))
                x, y, perimeter, area = x + dx, y + dy, perimeter + 1, area + y * dx
                next_direction = next(
                    candidate
                    for candidate in ((-dy, dx), (dx, dy), (dy, -dx))
                    if candidate in out_edges[x, y]
                )
                corners += [(x, y)] * (next_direction != (dx, dy))
                dx, dy = next_direction
            rings.append(
                (
                    level,
                    *start,
                    start_direction != (1, 0),
                    perimeter,
                    abs(area),
                    *map(list, zip(*corners[:-1])),
                )
            )
    assert sum(-ring[5] if ring[3] else ring[5] for ring in rings) == len(foreground)
    return rings


def test_density_contours_match_reference(spark, data_dir):
    totals = collect_by_pixel(inputs.read_stored_totals(spark, data_dir), "total")
    expected = [
        ring
        for level in density.CONTOUR_LEVELS
        for ring in reference_contour_rings(totals, level)
    ]
    assert sorted(density.density_contours(spark, data_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("block_px", [1, 7])
def test_holes_diagonal_neighbours_and_long_rings_match_reference_across_blocks(
    spark, block_px
):
    noise = np.random.default_rng(block_px).integers(0, 10, (40, 40))
    totals = {pixel: int(total) for pixel, total in np.ndenumerate(noise) if total}
    pixels_df = spark.createDataFrame(
        [(*pixel, total) for pixel, total in totals.items()], TOTALS_SCHEMA
    )
    expected = [
        ring
        for level in (1, 4, 7, 10)
        for ring in reference_contour_rings(totals, level)
    ]
    assert sorted(
        contour_rings(pixels_df, (1, 4, 7, 10), block_px).collect()
    ) == sorted(expected)


def test_rings_are_written_as_closed_lines_in_metres(spark, tmp_path):
    rings_df = contour_rings(spark.createDataFrame([(1023, 0, 3)], TOTALS_SCHEMA), [2])
    export_geoparquet(rings_to_lines(rings_df, zoom=0), str(tmp_path), Crs.MERCATOR)
    (ring,) = read_tracks(spark, str(tmp_path)).collect()
    corners = [(1023, 0), (1024, 0), (1024, 1), (1023, 1), (1023, 0)]
    assert (ring.level, ring.is_hole, ring.geometry[1]) == (2, False, 2)
    assert parse_wkb_lines(ring.geometry) == [
        [grid_to_metres(*corner, 1024) for corner in corners]
    ]
