"""Tests for reading source tracks and for the track store built by the preprocess job."""

import json
import random
import shutil
import sqlite3
import struct
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import brute_force, odd_tables
from tests.compare import assert_same_table, run_sql
from tests.shapes import line, parse_wkb_lines, multi
from wakemap.canvas import Box
from wakemap.functions.mercator import Crs
from wakemap.operators.tracks import (
    get_crs,
    measure_valid_tracks,
    reproject_valid_tracks,
)
from wakemap.plans.export_tracks import write_vector_tiles
from wakemap.plans.preprocess import preprocess
from wakemap.queries import preprocessing, preprocessing_sql
from wakemap.session import configured
from wakemap.sources.geopackage import read_geopackage
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import read_tracks
from wakemap.streaming.runner import backfill
from wakemap.streaming.tracks import LiveTrackStore

SHORT_LINE = line([(10, 50), (11, 51)])


def write_parquet(path, columns: dict, metadata: dict | None = None) -> str:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns, metadata=metadata), path)
    return str(path)


def test_preprocess_is_idempotent_and_stores_or_quarantines_every_row(
    spark, odd_dir, tmp_path
):
    source_path = f"{odd_dir}/raw_tracks.parquet"
    rows_by_id = {row["record_id"]: row for row in odd_tables.raw_tracks()}
    first_result = (
        preprocess(spark, source_path, str(tmp_path), file_count=5).tracks().toArrow()
    )
    preprocess(spark, source_path, str(tmp_path))

    store = TrackStore(spark, str(tmp_path))
    assert_same_table(store.tracks(), first_result)
    assert get_crs(store.tracks()) == Crs.MERCATOR
    assert set(first_result.column_names) >= set(odd_tables.SCHEMAS["raw_tracks"]) - {
        "shape"
    }
    rejected = store.quarantine().collect()
    assert sorted(
        first_result["record_id"].to_pylist() + [row.record_id for row in rejected]
    ) == sorted(rows_by_id)
    assert all(
        row.reason and row.rejected_shape == rows_by_id[row.record_id]["shape"]
        for row in rejected
    )
    assert sum(row.tracks for row in store.extents().collect()) == first_result.num_rows


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_smaller_rerun_leaves_no_stale_data_in_either_overwrite_mode(
    spark, tmp_path, mode
):
    columns = {
        "id": range(40),
        "category": ["Cargo"] * 40,
        "shape": [line([(lon, 1), (lon, 2)]) for lon in range(40)],
    }
    source_path = write_parquet(tmp_path / "in.parquet", columns)
    target_path = str(tmp_path / "store")
    with configured(spark, "spark.sql.sources.partitionOverwriteMode", mode):
        for file_count, max_zoom in ((4, 1), (2, 0)):
            store = preprocess(spark, source_path, target_path, file_count=file_count)
            write_vector_tiles(
                read_tracks(spark, source_path), "id", max_zoom, str(tmp_path / "tiles")
            )
    assert sorted(row.id for row in store.tracks().collect()) == list(range(40))
    assert [
        path.name for path in (tmp_path / "tiles" / "tile_tracks").glob("zoom=*")
    ] == ["zoom=0"]


def test_folder_with_unrelated_files_is_not_overwritten(spark, odd_dir, tmp_path):
    existing_file = write_parquet(tmp_path / "rows" / "precious.parquet", {"id": [1]})
    with pytest.raises(FileExistsError, match="neither empty nor a track store"):
        preprocess(spark, f"{odd_dir}/raw_tracks.parquet", str(tmp_path))
    assert pq.read_table(existing_file).num_rows == 1


def test_store_can_be_input_to_another_store_but_not_itself(spark, odd_dir, tmp_path):
    store = preprocess(
        spark, f"{odd_dir}/raw_tracks.parquet", str(tmp_path / "a store")
    )
    with pytest.raises(ValueError, match="its own files"):
        preprocess(spark, store.path, f"{store.path}/")
    assert_same_table(
        preprocess(spark, store.path, f"{store.path} again").tracks(),
        store.tracks().toArrow(),
    )


def test_reading_store_after_failed_write_raises(spark, odd_dir, tmp_path):
    failing_df = read_tracks(spark, f"{odd_dir}/raw_tracks.parquet").selectExpr(
        "*", "int(raise_error('outage')) AS trap"
    )
    with pytest.raises(PySparkException, match="outage"):
        TrackStore(spark, str(tmp_path)).write(failing_df)
    with pytest.raises(ValueError, match="has not finished"):
        TrackStore(spark, str(tmp_path)).tracks()


def test_bbox_read_prunes_files_and_skewed_location_is_split_across_files(
    spark, tmp_path
):
    rng = random.Random(0)
    start_points = [
        (rng.uniform(-170, 170), rng.uniform(-60, 60)) for _ in range(2000)
    ] + [(100, 10)] * 1000
    columns = {
        "id": range(3000),
        "shape": [line([(lon, lat), (lon + 1, lat + 1)]) for lon, lat in start_points],
    }
    store = preprocess(
        spark,
        write_parquet(tmp_path / "in.parquet", columns),
        str(tmp_path / "store"),
        file_count=16,
    )

    nearby_df = store.tracks(near=Box(-60, 20, -40, 35).in_metres())
    expected_ids = [
        track_id
        for track_id, (lon, lat) in enumerate(start_points)
        if -61 <= lon <= -40 and 19 <= lat <= 35
    ]
    assert sorted(row.id for row in nearby_df.collect()) == expected_ids
    assert len(nearby_df.inputFiles()) <= 4
    assert max(row.tracks for row in store.extents().collect()) < 400
    assert store.tracks(near=Box(0, 80, 1, 81).in_metres()).isEmpty()


def test_missing_extents_are_recomputed(spark, odd_dir, tmp_path, caplog):
    store = preprocess(spark, f"{odd_dir}/raw_tracks.parquet", str(tmp_path))
    bbox = Box(-91, 27, -89, 30).in_metres()
    expected = store.tracks(near=bbox).toArrow()
    shutil.rmtree(tmp_path / "extents")
    assert_same_table(store.tracks(near=bbox), expected)
    assert "records no file extents" in caplog.text


def test_streaming_store_writes_geoparquet_and_applies_interrupted_batch_exactly_once(
    spark, odd_dir, tmp_path
):
    source_path = f"{odd_dir}/raw_tracks.parquet"
    bbox = Box(-91, 27, -89, 30).in_metres()
    batch_store = preprocess(spark, source_path, str(tmp_path / "batched"))
    live = LiveTrackStore(spark, str(tmp_path / "live"))
    (tmp_path / "inbox").mkdir()
    live.follow(spark.readStream.schema(live.schema).parquet(str(tmp_path / "inbox")))
    # Simulate an orphaned file from an earlier attempt at the second batch.
    (uncommitted_dir := Path(live.store.data_set, "batch-00000001")).mkdir(parents=True)
    shutil.copy(
        next(Path(batch_store.data_set).glob("*.parquet")),
        uncommitted_dir / "part-000099.parquet",
    )
    assert live.store.tracks().isEmpty()

    backfill(live, spark.read.parquet(source_path), "received_at", str(tmp_path))
    assert_same_table(live.store.tracks(), batch_store.tracks().toArrow())
    assert_same_table(
        live.store.tracks(near=bbox), batch_store.tracks(near=bbox).toArrow()
    )
    assert {row.crs for row in live.store.tracks_with_footers().collect()} == {
        "EPSG:3857"
    }
    with pytest.raises(ValueError, match="written in one batch"):
        batch_store.append_stream(read_tracks(spark, source_path))


def test_first_files_limit_does_not_open_remaining_files(spark, tmp_path):
    for track_id, name in enumerate("bac"):
        write_parquet(
            tmp_path / "in" / f"{name}.parquet",
            {"id": [track_id], "shape": [SHORT_LINE]},
        )
    (tmp_path / "in" / "d.parquet").write_text(
        "made up for the test: not Parquet at all"
    )
    store = preprocess(
        spark, str(tmp_path / "in"), str(tmp_path / "store"), first_files=2
    )
    assert sorted(row.id for row in store.tracks().collect()) == [0, 1]


@pytest.mark.parametrize(
    ("declared", "crs"),
    [
        ({"crs": {"id": {"authority": "EPSG", "code": 3857}}}, Crs.MERCATOR),
        (
            {"crs": 'PROJCRS["x", BASEGEOGCRS["y", ID["EPSG",4326]], ID["EPSG",3857]]'},
            Crs.MERCATOR,
        ),
        ({"crs": "EPSG:4326"}, Crs.WGS84),
        ({"crs": None}, Crs.NAD83),
        ({}, Crs.CRS84),
    ],
)
def test_geometry_column_and_crs_are_read_from_geoparquet_metadata(
    spark, tmp_path, declared, crs
):
    metadata = {
        "geo": json.dumps(
            {
                "primary_column": "Course",
                "columns": {"Course": {"encoding": "WKB", **declared}},
            }
        )
    }
    columns = {
        "Course": [SHORT_LINE],
        "Course_bbox": [{"xmin": 0.0}],
        "Vessel.Group": ["Cargo"],
    }
    tracks_df = read_tracks(
        spark, write_parquet(tmp_path / "in.parquet", columns, metadata)
    )
    assert (tracks_df.columns, get_crs(tracks_df)) == (
        ["geometry", "Vessel.Group"],
        crs,
    )


def test_unsupported_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="binary WKB column"):
        read_tracks(
            spark,
            write_parquet(
                tmp_path / "text.parquet", {"shape": ["LINESTRING (0 0, 1 1)"]}
            ),
        )
    with pytest.raises(ValueError, match="EPSG:28992"):
        read_tracks(
            spark,
            write_parquet(
                tmp_path / "local.parquet",
                {"shape": [SHORT_LINE]},
                odd_tables.build_geoparquet_metadata(28992),
            ),
        )


def test_geopackage_read_is_partitioned_by_row_range(spark, tmp_path):
    plain_header, envelope_header = (
        b"GP\0" + struct.pack("<Bi", flags, 4269) + bytes(size)
        for flags, size in ((1, 0), (3, 32))
    )
    rows = [
        (1, plain_header + SHORT_LINE, "Cargo", 9.5),
        (2, None, None, None),
        (40, envelope_header + multi(SHORT_LINE), "Pêche", 3),
    ]
    path = str(tmp_path / "tracks.gpkg")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript(
            """
            CREATE TABLE gpkg_spatial_ref_sys
                AS SELECT 7 AS srs_id, 'epsg' AS organization, 4269 AS organization_coordsys_id;
            CREATE TABLE gpkg_geometry_columns
                AS SELECT 'all tracks' AS table_name, 'Shape' AS column_name, 7 AS srs_id;
            CREATE TABLE "all tracks" (fid INTEGER PRIMARY KEY, Shape MULTILINESTRING, Class TEXT(20), Beam REAL)"""
        )
        connection.executemany('INSERT INTO "all tracks" VALUES (?, ?, ?, ?)', rows)

    df, geometry_column, crs = read_geopackage(spark, path, rows_per_task=10)
    assert (geometry_column, crs, df.rdd.getNumPartitions()) == (
        "Shape",
        "EPSG:4269",
        4,
    )
    assert sorted(df.collect()) == [
        (1, SHORT_LINE, "Cargo", 9.5),
        (2, None, None, None),
        (40, multi(SHORT_LINE), "Pêche", 3),
    ]
    assert sorted(
        row.fid
        for row in preprocess(spark, path, str(tmp_path / "store")).tracks().collect()
    ) == [1, 40]


def test_wgs84_round_trip_is_accurate_to_one_millimetre(spark, sample_dir):
    tracks_df = measure_valid_tracks(
        read_tracks(spark, f"{sample_dir}/geo_tracks.parquet")
    ).select("fid", "geometry")
    round_tripped = dict(
        reproject_valid_tracks(reproject_valid_tracks(tracks_df, Crs.WGS84))
        .select("fid", "geometry")
        .collect()
    )
    for fid, shape in tracks_df.collect():
        before, after = (
            [coord for part in parse_wkb_lines(s) for xy in part for coord in xy]
            for s in (shape, round_tripped[fid])
        )
        assert after == pytest.approx(before, abs=1e-3)


def test_simplification_matches_reference_douglas_peucker(spark, data_dir):
    tracks = measure_valid_tracks(
        read_tracks(spark, f"{data_dir}/geo_tracks.parquet")
    ).collect()
    expected = [
        (track.fid, line_no, vertex_no, *points[vertex_no])
        for track in tracks
        for line_no, points in enumerate(parse_wkb_lines(track.geometry))
        for vertex_no in brute_force.douglas_peucker(points, 38, 0, len(points) - 1)
    ]
    assert sorted(preprocessing.simplify_tracks(spark, data_dir).collect()) == sorted(
        expected
    )


def test_shards_are_ordered_by_quadkey_and_balanced(spark, data_dir):
    layout_df = preprocessing.balanced_spatial_layout(spark, data_dir)
    assert_same_table(
        layout_df.drop("shard"), run_sql(preprocessing_sql.TRACK_QUADKEYS, data_dir)
    )
    shards = layout_df.toPandas().sort_values(["quadkey", "record_id"]).shard
    assert shards.is_monotonic_increasing
    assert set(shards) == set(range(16))
    assert shards.value_counts().max() - shards.value_counts().min() <= 1
