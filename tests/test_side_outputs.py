"""Tests for the side outputs that jobs write in addition to their return values."""

import pytest

from tests import odd_tables
from tests.compare import assert_same_table
from wakemap.canvas import Canvas
from wakemap.functions.mercator import Crs
from wakemap.operators.tracks import get_crs, measure_valid_tracks
from wakemap.plans import render_variants
from wakemap.plans.audit import reconcile_levels, write_manifest
from wakemap.plans.export_tracks import write_in_degrees, write_shards
from wakemap.plans.ingest_reports import ingest_reports
from wakemap.queries import inputs
from wakemap.sources.count_store import CountStore
from wakemap.sources.tables import read_table
from wakemap.sources.tracks import read_tracks


@pytest.fixture
def tracks(spark, odd_dir):
    return inputs.read_tracks_with_attributes(spark, odd_dir, "raw_tracks")


def test_invalid_regions_are_reported(spark, odd_dir, tracks, tmp_path):
    render_variants.render_regions(
        tracks, read_table(spark, odd_dir, "map_regions"), str(tmp_path), tile_size=8
    )
    invalid_regions = spark.read.parquet(f"{tmp_path}/invalid_regions").collect()
    assert sorted(region.region_id for region in invalid_regions) == [7, 8, 9, 10, 11]


def test_removed_segments_are_listed_with_track_id(spark, tracks, tmp_path):
    render_variants.render_cleaned(tracks, "record_id", Canvas.world(2), str(tmp_path))
    removed_df = spark.read.parquet(f"{tmp_path}/removed_segments")
    antimeridian_crossings_df = (
        removed_df.where("ground_m <= 50000").select("lon0", "lon1").distinct()
    )
    assert antimeridian_crossings_df.collect() == [(179.9, -179.9)]
    assert removed_df.where("record_id = 10000000000").count() == 2


def test_preview_lists_sampled_tracks(spark, tracks, tmp_path):
    counts_df, sample_size = render_variants.render_preview(
        tracks, "record_id", 3, Canvas.world(2), str(tmp_path)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/kept_tracks")
        .join(measure_valid_tracks(tracks), "record_id")
        .count()
        == sample_size
        > 0
    )
    assert counts_df.where("hits % 3 != 0").isEmpty()


def test_correction_patch_lists_affected_tiles(spark, tracks, tmp_path):
    patch_df = render_variants.render_corrections(
        tracks, Canvas.world(8, 16), str(tmp_path)
    )
    tiles_to_redraw = spark.read.parquet(f"{tmp_path}/tiles_to_redraw").collect()
    assert sorted(tiles_to_redraw) == sorted(
        {(8, row.gx // 16, row.gy // 16) for row in patch_df.collect()}
    )


def test_shard_extents_match_track_bounds(spark, tracks, tmp_path):
    shards = (
        write_shards(tracks, "record_id", 3, str(tmp_path)).toPandas().groupby("shard")
    )
    extents = (
        spark.read.parquet(f"{tmp_path}/extents")
        .toPandas()
        .set_index("shard")
        .sort_index()
    )
    assert extents.xmin.equals(shards.xmin.min())
    assert extents.ymax.equals(shards.ymax.max())


def test_wgs84_export_declares_crs_and_preserves_attributes(spark, odd_dir, tmp_path):
    write_in_degrees(
        inputs.read_tracks_with_attributes(spark, odd_dir, "geo_tracks"),
        f"{tmp_path}/out",
    )
    exported_df = read_tracks(spark, f"{tmp_path}/out", assumed_crs=Crs.MERCATOR)
    assert get_crs(exported_df) == Crs.WGS84
    assert set(exported_df.columns) > set(odd_tables.SCHEMAS["geo_tracks"]) - {
        "shape",
        "shape_bbox",
    }


def test_reports_are_partitioned_by_utc_day_and_rejects_keep_raw_line(
    spark, odd_dir, tmp_path
):
    _, rejected_df = ingest_reports(
        read_table(spark, odd_dir, "report_lines"), str(tmp_path)
    )
    partitions = sorted(folder.name for folder in tmp_path.glob("reports/day=*"))
    assert partitions == ["day=1500-03-01", "day=2024-02-29", "day=2025-01-31"]
    assert all(
        row.raw_line == odd_tables.report_lines()[row.line_id] and row.file_name
        for row in rejected_df.collect()
    )


def test_write_manifest_is_idempotent(spark, odd_dir, tmp_path):
    log_df, cells_df = (
        read_table(spark, odd_dir, table) for table in ("tile_log", "tile_cells")
    )
    first_manifest = write_manifest(log_df, cells_df, str(tmp_path)).toArrow()
    assert_same_table(write_manifest(log_df, cells_df, str(tmp_path)), first_manifest)


def test_reconciliation_detects_missing_counts_and_categories(spark, tmp_path):
    source_df = spark.createDataFrame(
        [(0, 0, name, 5) for name in "abc"],
        "gx long, gy long, category string, hits long",
    )
    store = CountStore(spark, str(tmp_path))
    store.write_level(
        spark.createDataFrame([(0, 0, "a", 5), (0, 0, "b", 4)], source_df.schema), 0
    )
    report_df = reconcile_levels(store, [0], source_df).select("category", "preserved")
    assert dict(report_df.collect()) == {"a": True, "b": False, "c": False}
