"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from wakemap.canvas import Canvas
from wakemap.cli import get_builtin_queries
from wakemap.operators.coverage import draw_summed_coverage
from wakemap.operators.raster import rasterise_tracks
from wakemap.operators.tracks import measure_valid_tracks
from wakemap.queries import inputs

LAZY_QUERIES = [
    "adaptive_tile_split",
    "align_child_categories",
    "busiest_pixels",
    "colourise_with_palettes",
    "encounter_density",
    "gate_crossings",
    "normalise_pixels",
    "occupancy_report",
    "pending_tiles",
    "region_extent_overlaps",
    "region_traffic_stats",
    "render_reports_by_registry",
    "robust_max_sampled",
    "vessel_time_density",
    "year_change_map",
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_type}\b.*?\n\n", plan, re.DOTALL | re.MULTILINE)


def test_rasterisation_uses_one_scan_one_udf_and_one_shuffle_of_partial_aggregates(
    spark, sample_dir, plan_of
):
    tracks = inputs.read_tracks_with_attributes(spark, sample_dir, "raw_tracks")
    plan = plan_of(
        rasterise_tracks(tracks, Canvas.covering(inputs.ALL_WATERS, 10), "vessel_group")
    )
    (scan,), (python_udf,), (shuffle,) = (
        find_plan_nodes(plan, node_type)
        for node_type in ("Scan", "ArrowEvalPython", "Exchange")
    )
    assert "ReadSchema: struct<vessel_group:string,shape:binary>" in scan
    assert re.search(r"shape_segments\(\w+#\d+\)", python_udf)
    assert "partial_count" in plan
    assert "hashpartitioning(gx" in shuffle


def test_summed_coverage_shuffles_whole_tracks_and_pixel_sums_but_no_segments(
    spark, sample_dir, plan_of
):
    tracks = inputs.read_tracks_with_attributes(spark, sample_dir, "raw_tracks")
    track_shuffle, pixel_shuffle = find_plan_nodes(
        plan_of(draw_summed_coverage(tracks, Canvas.world(7), 1, "record_id")),
        "Exchange",
    )
    assert "xs#" in track_shuffle and "x0#" not in track_shuffle
    assert "record_id" not in pixel_shuffle


def test_line_mass_metrics_share_one_scan_and_one_decode(spark, odd_dir, plan_of):
    report = get_builtin_queries()["line_width_mass_report"](spark, odd_dir)
    report.collect()
    final_plan = plan_of(report).partition("== Initial Plan ==")[0]
    assert [
        final_plan.count(node_type)
        for node_type in ("Scan parquet", "ArrowEvalPython", "ReusedExchange")
    ] == [1, 1, 1]


def test_geometries_are_decoded_once_after_attribute_filters(
    spark, sample_dir, plan_of
):
    tracks = measure_valid_tracks(
        inputs.read_tracks_with_attributes(spark, sample_dir, "raw_tracks")
    )
    plan = plan_of(tracks.filter("vessel_id = 7 AND n_vertices > 9").select("xmin"))
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == 1
    assert "EqualTo(vessel_id,7)" in plan


def test_bbox_and_zoom_filters_are_pushed_down(spark, sample_dir, plan_of):
    store = inputs.build_track_store(spark, sample_dir, "raw_tracks")
    assert "LessThanOrEqual(xmin" in plan_of(
        store.tracks(near=inputs.HARBOUR.in_metres())
    )
    assert "StringStartsWith(tile_name,tile_7_)" in plan_of(
        inputs.read_stored_counts(spark, sample_dir)
    )


def test_full_pyramid_adds_one_shuffle_to_base_level(spark, sample_dir, plan_of):
    assert (
        len(
            find_plan_nodes(
                plan_of(inputs.read_stored_count_levels(spark, sample_dir)), "Exchange"
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_or_unpartitioned_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(get_builtin_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[\w#]+ (ASC|DESC))", plan
    )
