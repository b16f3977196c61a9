"""Test that high-resolution maps and their pyramids match the baseline counts without a per-pixel shuffle or sort."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, get_physical_plan
from tests.shapes import create_grid_tracks_df
from wakemap.canvas import Canvas
from wakemap.operators import block_raster, pyramid, raster
from wakemap.operators.bands import summarise_band_peaks
from wakemap.queries import rendering
from wakemap.session import configured
from wakemap.sources.count_store import CountStore

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
PIXEL_SHUFFLE_PATTERN = r"hashpartitioning\((gx|tx|zoom)#"


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a CountStore writes."""
    original_arranged = CountStore._arranged
    plans = []

    def capture_plan(*args):
        plans.append(get_physical_plan(arranged_df := original_arranged(*args)))
        return arranged_df

    monkeypatch.setattr(CountStore, "_arranged", capture_plan)
    return plans


def test_harbour_pyramid_avoids_pixel_shuffle_and_sort(spark, odd_dir, written_plans):
    summary_df = rendering.harbour_detail_pyramid(spark, odd_dir)
    assert written_plans and not re.search(
        PIXEL_SHUFFLE_PATTERN, "".join(written_plans)
    )
    assert "Sort" not in get_physical_plan(summary_df)


def test_category_render_shuffles_by_block_not_by_pixel(spark, odd_dir, written_plans):
    counts_df = rendering.render_category_counts(spark, odd_dir)
    assert written_plans and all(
        "hashpartitioning(block#" in plan for plan in written_plans
    )
    assert not re.search(PIXEL_SHUFFLE_PATTERN, "".join(written_plans))
    assert not counts_df.schema["gx"].metadata


@pytest.mark.parametrize(
    ("canvas", "batch_rows"),
    [(Canvas(6, 7, 9, 21, 20, 100), 7), (Canvas(20, 500_000, 9, 500_001, 10), 10_000)],
)
def test_block_raster_matches_whole_segment_raster(spark, canvas, batch_rows):
    rng, (left, top, right, bottom) = np.random.default_rng(0), canvas.pixel_window
    nearby_lines = rng.integers(
        (left - 99, top - 99), (right + 99, bottom + 99), (60, 3, 2)
    )
    long_lines = np.concatenate(
        [
            nearby_lines[:, :1],
            rng.integers(0, canvas.map_pixels, (60, 1, 2)),
            nearby_lines[:, 1:2],
        ],
        axis=1,
    )
    block_corner = (
        np.array([left, top]) // block_raster.BLOCK_PX + 1
    ) * block_raster.BLOCK_PX
    short_lines = block_corner + rng.integers(-4, 5, (200, 3, 2))
    zero_length_lines = np.broadcast_to(block_corner, (2, 3, 2))
    polylines = (
        np.concatenate(
            [nearby_lines, nearby_lines[:9], long_lines, short_lines, zero_length_lines]
        )
        + 0.5
    ).tolist()
    category_col = F.expr("array('Cargo', 'cargo ', '', NULL)[track_no % 4]")
    tracks_df = create_grid_tracks_df(spark, polylines, canvas.map_pixels).withColumn(
        "category", category_col
    )
    for group_cols in ([], ["category"]):
        expected = raster.rasterise_tracks(tracks_df, canvas, *group_cols).toArrow()
        with configured(spark, ARROW_BATCH_SIZE_KEY, str(batch_rows)):
            assert_same_table(
                block_raster.draw_counts(tracks_df, canvas, *group_cols), expected
            )


@pytest.mark.parametrize(
    ("amount", "by"),
    [
        ("if(id % 7 = 0, NULL, id + 9007199254740)", ["category"]),
        ("id / 7", []),
        ("1", []),
    ],
)
def test_packed_levels_match_unpacked_levels(spark, amount, by):
    base_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 1000 = 0, NULL, id * 7 % 300 + 65400) AS gx",
        "id div 30 % 200 AS gy",
        "array('Cargo', '', NULL)[int(id % 3)] AS category",
        f"{amount} AS amount",
    )
    expected = pyramid.levels(base_df, 9, [0, 3, 8, 9], *by, value="amount").toArrow()
    with configured(spark, ARROW_BATCH_SIZE_KEY, "50" if by else "10000"):
        assert_same_table(
            pyramid.levels(base_df, 9, [0, 3, 8, 9], *by, value="amount", packed=True),
            expected,
        )


def test_peak_ties_resolve_to_northernmost_then_westernmost_pixel(spark):
    rows = [(0, 0, 2), (1, 7, 5), (9, 3, 5), (8, 3, 5), (1024, 4, 1)]
    peaks_df = summarise_band_peaks(
        spark.createDataFrame(rows, "gx long, gy long, hits long")
    )
    assert sorted(peaks_df.collect()) == [
        (0, 0, 4, 17, 5, 8, 3),
        (1, 0, 1, 1, 1, 1024, 4),
    ]
