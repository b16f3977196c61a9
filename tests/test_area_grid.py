"""Test distance per equal-area cell against a reference that densely samples each segment."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.shapes import line
from wakemap.functions.mercator import MEAN_EARTH_RADIUS_M, Crs
from wakemap.functions.projections import convert_arrays
from wakemap.operators.area_grid import distance_per_cell
from wakemap.sources.tracks import to_tracks

NUM_STEPS = 20_000


def create_tracks_df(spark, polylines):
    return to_tracks(
        spark.createDataFrame(
            [(polyline and line(polyline),) for polyline in polylines], "shape binary"
        )
    )


def great_circle_km(endpoints) -> float:
    lon, lat = np.radians(np.transpose(endpoints))
    start, end = np.transpose(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return 2 * np.arcsin(np.linalg.norm(start - end) / 2) * MEAN_EARTH_RADIUS_M / 1000


@pytest.mark.parametrize("code", ["EPSG:3035", "EPSG:6931", "EPSG:5070"])
def test_distance_per_cell_matches_sampled_reference(spark, code):
    segments = (
        np.random.default_rng(0).uniform((-3, 52), (3, 56), (30, 2, 2)).tolist()
        + [[(0, 52), (0, 54)]] * 2
    )
    expected = Counter()
    for endpoints in segments:
        start, end = np.transpose(
            convert_arrays(*np.transpose(endpoints), Crs.WGS84.steps_to(Crs(code)))
        )
        samples = start + np.outer(
            (np.arange(NUM_STEPS) + 0.5) / NUM_STEPS, end - start
        )
        for cell, sample_count in zip(
            *np.unique(samples // 25_000, axis=0, return_counts=True)
        ):
            expected[tuple(cell)] += (
                great_circle_km(endpoints) * sample_count / NUM_STEPS
            )
    cells = distance_per_cell(
        create_tracks_df(spark, segments), Crs(code), 25_000
    ).collect()
    actual = Counter({(cell.cell_x, cell.cell_y): cell.km for cell in cells})
    assert max(abs(actual[cell] - expected[cell]) for cell in actual | expected) < 0.1
    assert sum(cell.km_per_km2 for cell in cells) * 625 == pytest.approx(
        expected.total()
    )


def test_ignores_degenerate_tracks_and_takes_shortest_path_across_antimeridian(spark):
    antimeridian_segment = [(179.9, 65), (-179.9, 65)]
    tracks_df = create_tracks_df(
        spark, [antimeridian_segment, None, [(5, 5), (5, 5)], [(0, -90), (0, -80)]]
    ).withColumn("enter", F.lit("own"))
    cells_df = distance_per_cell(tracks_df, Crs("EPSG:6931"), 25_000, "enter")
    assert get_physical_plan(cells_df).count("Exchange") == 1
    half_km = pytest.approx(great_circle_km(antimeridian_segment) / 2)
    assert sorted(cells_df.select("cell_x", "enter", "km").collect()) == [
        (-1, "own", half_km),
        (0, "own", half_km),
    ]


def test_rejects_non_equal_area_crs(spark):
    with pytest.raises(ValueError, match="equal-area"):
        distance_per_cell(create_tracks_df(spark, []), Crs("EPSG:3413"), 1000)
