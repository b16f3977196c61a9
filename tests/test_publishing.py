"""Test pyramid, image, raster and vector tile exports by reading back the output."""

import json
from collections import Counter
from dataclasses import astuple
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_pixel, run_sql
from tests.readers import (
    read_geotiff,
    read_png,
    read_vector_tile,
    read_zarr,
    read_zarr_axis,
)
from tests.shapes import WORLD_WIDTH_M, grid_to_metres, create_grid_tracks_df
from wakemap.formats import geotiff
from wakemap.operators.images import CHANNELS, build_colour_table
from wakemap.palettes import PALETTES, Palette
from wakemap.plans.audit import build_inventory
from wakemap.plans.export_rasters import export_geotiffs
from wakemap.plans.export_tracks import write_vector_tiles
from wakemap.plans.export_zarr import export_zarr
from wakemap.plans.import_counts import import_cells, import_counts
from wakemap.plans.post_process import post_process
from wakemap.queries import levels_sql, preprocessing_sql, publishing
from wakemap.sources.run_folder import RunFolder

GREY_PALETTE = Palette(("#000000", "#ffffff"), 0, 255)
COUNTS_SCHEMA = "gx long, gy long, category string, hits long"


def create_run(
    spark, folder, zoom: int, tile_size: int, rows: list, schema: str = COUNTS_SCHEMA
) -> RunFolder:
    return import_counts(
        spark.createDataFrame(rows, schema), zoom, "test rows", str(folder), tile_size
    )


def get_visible_pixels(image: np.ndarray) -> dict:
    return {
        (column, row): tuple(image[row, column])
        for row, column in np.argwhere(image[:, :, 3])
    }


def test_png_tiles_have_expected_pixel_colours(spark, data_dir):
    pyramid = run_sql(levels_sql.STORED_PYRAMID, data_dir).to_pandas()
    totals = pyramid[pyramid.zoom == 7].groupby(["gx", "gy"]).hits.sum()
    colour_index = np.minimum(
        255,
        np.floor(256 * np.log1p(totals) / np.log1p(np.percentile(totals, 98)) + 1e-9),
    ).astype(int)
    stops = [
        (10, 10, 10),
        (40, 40, 60),
        (80, 80, 120),
        (160, 160, 200),
        (255, 255, 255),
    ]
    channels = [
        np.floor(np.interp(colour_index, np.linspace(0, 255, 5), channel) + 1e-9)
        for channel in zip(*stops, strict=True)
    ]

    actual = {}
    for tile in publishing.encode_png_tiles(spark, data_dir).collect():
        image = read_png(tile.png)
        assert (image.shape, np.count_nonzero(image[:, :, 3])) == (
            (1024, 1024, 4),
            tile.pixels,
        )
        actual |= {
            (1024 * tile.tx + x, 1024 * tile.ty + y): colour
            for (x, y), colour in get_visible_pixels(image).items()
        }
    assert actual == dict(
        zip(
            totals.index,
            zip(*channels, 51 + 4 * colour_index // 5, strict=True),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "palette", [*PALETTES.values(), Palette(("#FF0000", "#00ff01"), 250, 3)]
)
def test_colour_table_matches_palette_steps(spark, palette):
    table = build_colour_table(
        spark.createDataFrame(
            [astuple(palette)], "colours array<string>, min_alpha int, max_alpha int"
        )
    )
    assert [
        bytes(row) for row in table.orderBy("colour_index").select(*CHANNELS).collect()
    ] == palette.steps()


def test_deep_pyramid_preserves_totals_and_is_overwritten_on_rerun(spark, tmp_path):
    rows = [(0, 0, "a", 2**40), (1, 1, "a", 1), (5, 4095, "", 3), (4095, 4094, "b ", 4)]
    run = create_run(spark, tmp_path, 10, 4, [(7, 7, "stale", 9)])
    post_process(spark, run.path)
    run.counts.write_level(spark.createDataFrame(rows, COUNTS_SCHEMA), 10)
    images = post_process(spark, run.path).toPandas()

    expected = Counter()
    for gx, gy, category, hits in rows:
        expected.update(
            {
                (10 - depth, gx >> depth, gy >> depth, category): hits
                for depth in range(11)
            }
        )
    assert {
        (r.zoom, r.gx, r.gy, r.category): r.hits for r in run.counts.read().collect()
    } == expected
    assert images.groupby("zoom").hits.sum().to_dict() == dict.fromkeys(
        range(11), 2**40 + 8
    )
    for image in images.itertuples():
        assert (
            read_png(Path(run.path, image.path).read_bytes())[:, :, 3].sum()
            == image.alpha_sum
        )
    assert all("/zoom=3/" in name for name in run.counts.read(3).inputFiles())


def test_coverage_renders_on_linear_scale_with_global_max(spark, tmp_path):
    run = create_run(
        spark,
        tmp_path,
        1,
        2,
        [(2, 0, 0.25), (3, 1, 0.5), (0, 3, 1.0)],
        "gx long, gy long, coverage double",
    )
    post_process(
        spark,
        run.path,
        palette=GREY_PALETTE,
        scale="global_max",
        log_scale=False,
        geotiffs=True,
    )
    assert collect_by_pixel(run.counts.read(0), "coverage") == {
        (1, 0): 0.75,
        (0, 1): 1.0,
    }
    assert get_visible_pixels(
        read_png(Path(run.path, "png/1/1/0.png").read_bytes())
    ) == {(0, 0): (64,) * 4, (1, 1): (128,) * 4}
    bands, _ = read_geotiff(Path(run.path, "tiff/tile_1_1_0.tif").read_bytes())
    assert bands["coverage"].tolist() == [[0.25, 0], [0, 0.5]]


def test_clean_levels_keeps_images_and_base_counts_and_is_idempotent(spark, tmp_path):
    run = create_run(spark, tmp_path, 2, 4, [(5, 6, "a", 7)])
    for _ in range(2):
        post_process(spark, run.path, clean_levels=True)
        assert run.counts.zooms() == [2]
        assert collect_by_pixel(run.counts.read(), "hits") == {(5, 6): 7}
        assert len(list(Path(run.path, "png").rglob("*.*"))) == 3


def test_missing_base_zoom_raises_before_overwriting_data(spark, tmp_path):
    run = create_run(spark, tmp_path, 2, 4, [(5, 6, "a", 7)])
    with pytest.raises(FileNotFoundError):
        post_process(spark, run.path, base_zoom=5, clean_levels=True)
    assert collect_by_pixel(run.counts.read(), "hits") == {(5, 6): 7}


def test_geotiff_export_georeferences_counts_and_isolates_write_failures(
    spark, tmp_path, caplog
):
    rows = [
        (300, 0, "Pêche <&>", 2**31 + 1),
        (599, 299, "", 2),
        (301, 270, "", 3),
        (0, 300, "a", 1),
    ]
    run = create_run(spark, tmp_path, 1, 300, rows)
    Path(run.path, "tiff/tile_1_0_1.tif/in the way").mkdir(parents=True)
    report = export_geotiffs(run, 1).orderBy("band").collect()

    summary = [(row.band, row.category, row.pixels, row.value_sum) for row in report]
    assert summary == [(1, "", 2, 5), (2, "Pêche <&>", 1, 2**31)]
    assert "1 tiles could not be exported" in caplog.text
    bands, tags = read_geotiff(Path(run.path, report[0].path).read_bytes())
    assert tags[33550] == pytest.approx((WORLD_WIDTH_M / 600, WORLD_WIDTH_M / 600, 0))
    assert tags[33922] == pytest.approx((0, 0, 0, *grid_to_metres(300, 0, 600), 0))
    assert tags[34735][-4:] == (3072, 0, 1, 3857)
    actual = {
        (name, row, column): band[row, column]
        for name, band in bands.items()
        for row, column in np.argwhere(band)
    }
    assert actual == {("", 299, 299): 2, ("", 270, 1): 3, ("Pêche <&>", 0, 0): 2**31}


def test_zarr_cube_matches_stored_counts(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "new_folder", lambda *_: str(tmp_path))
    chunks = publishing.export_zarr_cube(spark, data_dir).toPandas()
    stored_counts = (
        run_sql(levels_sql.STORED_PYRAMID, data_dir).to_pandas().query("zoom == 7")
    )
    (array_path,) = tmp_path.glob("*/zarr/zoom_7.zarr/counts")
    assert (
        read_zarr(array_path)
        == stored_counts.set_index(["gx", "gy", "category"]).hits.to_dict()
    )
    assert (chunks.pixels.sum(), chunks.value_sum.sum()) == (
        len(stored_counts),
        stored_counts.hits.sum(),
    )


def test_zarr_group_has_band_names_and_pixel_coordinates(spark, tmp_path):
    rows = [(i % 10, i % 7, f"class é{i}", i + 1) for i in range(1500)]
    run = create_run(spark, tmp_path, 1, 5, rows)
    export_zarr(run, 1, chunk_px=4)
    group = Path(run.path, "zarr/zoom_1.zarr")
    assert read_zarr(group / "counts") == {row[:3]: row[3] for row in rows}
    pixel_centres = [grid_to_metres(i + 0.5, i + 0.5, 10) for i in range(10)]
    np.testing.assert_allclose(
        np.column_stack([read_zarr_axis(group / axis) for axis in "xy"]), pixel_centres
    )
    consolidated = json.loads((group / ".zmetadata").read_text())["metadata"]
    assert all(
        json.loads((group / name).read_text()) == content
        for name, content in consolidated.items()
    )
    assert consolidated["spatial_ref/.zattrs"]["crs_wkt"].endswith(
        'AUTHORITY["EPSG","3857"]]'
    )


def test_rerun_with_less_traffic_clears_stale_data_from_all_outputs(spark, tmp_path):
    schema = "gx long, gy long, coverage double"
    run = create_run(spark, tmp_path, 1, 300, [(0, 0, 1.0), (599, 0, 0.5)], schema)
    post_process(spark, run.path, geotiffs=True, zarr=True)
    run.counts.write_level(spark.createDataFrame([(599, 0, 0.25)], schema), 1)
    images = post_process(spark, run.path, geotiffs=True, zarr=True)

    run_dir = Path(run.path)
    images_on_disk = {
        str(path.relative_to(run_dir)): read_png(path.read_bytes())
        for path in run_dir.rglob("*.png")
    }
    has_traffic_by_path = {
        path: bool(get_visible_pixels(image)) for path, image in images_on_disk.items()
    }
    blanked = spark.read.parquet(f"{run_dir}/png_index_blanked")
    assert has_traffic_by_path == {
        row.path: index_df is images
        for index_df in (images, blanked)
        for row in index_df.collect()
    }
    assert [
        path for path, has_traffic in has_traffic_by_path.items() if not has_traffic
    ] == ["png/1/0/0.png"]
    assert dict(build_inventory(run).select("zoom", "image_tiles").collect()) == {
        0: 1,
        1: 1,
    }
    assert not read_geotiff((run_dir / "tiff/tile_1_0_0.tif").read_bytes())[0][""].any()
    assert read_zarr(run_dir / "zarr/zoom_1.zarr/counts") == {
        (599, 0, "coverage"): 0.25
    }


def test_geotiff_export_isolates_encoding_failures_and_escapes_band_names(
    spark, tmp_path, monkeypatch
):
    def fail_on_13(indices, values, compress=geotiff.compress):
        if 13 in values:
            raise ArithmeticError("simulated fault")
        return compress(indices, values)

    monkeypatch.setattr(geotiff, "compress", fail_on_13)
    rows = [
        (0, 0, "a", 13),
        (0, 0, "b", 1),
        (4, 0, "bell\x07\r\x00", 2),
        (4, 0, "b", 3),
    ]
    run = create_run(spark, tmp_path, 1, 4, rows)
    assert {row.path for row in export_geotiffs(run, 1).collect()} == {
        "tiff/tile_1_1_0.tif"
    }
    errors = dict(
        spark.read.parquet(f"{run.path}/tiff_index").select("tx", "error").collect()
    )
    assert errors == {0: "ArithmeticError: simulated fault", 1: None}
    assert list(
        read_geotiff(Path(run.path, "tiff/tile_1_1_0.tif").read_bytes())[0]
    ) == ["b", "bell\\x07\r\\x00"]


def test_import_cells_reports_skipped_cells(spark, odd_dir, tmp_path):
    run = import_cells(
        spark, f"{odd_dir}/tile_cells.parquet", str(tmp_path), 7, other_zooms=True
    )
    skipped = dict(
        spark.read.parquet(f"{run.path}/skipped_cells")
        .groupBy("reason")
        .sum("cells")
        .collect()
    )
    no_hits_count = (
        spark.read.parquet(f"{odd_dir}/tile_cells.parquet")
        .where("coalesce(hits, 0) <= 0")
        .count()
    )
    assert skipped == {"stray_name": 14, "outside_tile": 5, "no_hits": no_hits_count}
    assert run.counts.zooms() == [0, 5, 7, 10, 14]


def read_edge_counts(path: Path) -> dict:
    """Return the track count for each edge or point in a vector tile, keyed by category and coordinates."""
    return {
        (feature["attributes"]["category"], *edge): feature["attributes"]["tracks"]
        for feature in read_vector_tile(path.read_bytes()).values()
        for coords in feature["paths"]
        for edge in (pairwise(coords) if feature["kind"] == 2 else [coords])
    }


def test_vector_tiles_merge_duplicate_edges_share_border_edges_and_keep_tiny_tracks_as_points(
    spark, tmp_path
):
    round_trip = [(510.5, 9.5), (512.5, 9.5), (510.5, 9.5)]
    polylines = [
        *[round_trip] * 600,
        [(510.5, 9.5), (511.5, 9.5)],
        [(50.1, 60.1), (50.2, 60.2)],
    ]
    tracks = create_grid_tracks_df(spark, polylines, 1024).withColumn(
        "category", F.expr("if(track_no = 0, 'Pêche', '')")
    )
    assert write_vector_tiles(tracks, "track_no", 1, str(tmp_path)).count() == 3

    assert read_edge_counts(tmp_path / "mvt/1/0/0.mvt") == {
        ("", (4084, 76), (4092, 76)): 600,
        ("", (4092, 76), (4100, 76)): 599,
        ("Pêche", (4084, 76), (4092, 76)): 1,
        ("Pêche", (4092, 76), (4100, 76)): 1,
        ("", (404, 484)): 1,
    }
    assert read_edge_counts(tmp_path / "mvt/1/1/0.mvt") == {
        ("", (-4, 76), (4, 76)): 599,
        ("Pêche", (-4, 76), (4, 76)): 1,
    }
    assert (tmp_path / "mvt/0/0/0.mvt").stat().st_size < 300


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_vector_export_writes_one_file_per_tile_and_includes_every_valid_track(
    request, spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "new_folder", lambda *_: str(tmp_path))
    input_dir = request.getfixturevalue(tables)
    tiles = publishing.export_vector_tiles(spark, input_dir).collect()
    valid_ids = set(
        run_sql(preprocessing_sql.PREPROCESS_WKB_TRACKS, input_dir)[
            "record_id"
        ].to_pylist()
    )
    tile_tracks = (
        spark.read.parquet(str(tmp_path / "tile_tracks")).drop("start_time").toPandas()
    )
    assert tile_tracks.groupby("zoom").record_id.agg(set).to_dict() == dict.fromkeys(
        range(6), valid_ids
    )
    assert len(list(tmp_path.rglob("*.mvt"))) == len(tiles)

    expected = (
        tile_tracks.assign(marks=tile_tracks.edges.clip(lower=1))
        .groupby(["zoom", "tx", "ty"])
        .marks.agg(["size", "sum"])
    )
    actual = {}
    for tile in tiles:
        path = tmp_path / f"mvt/{tile.zoom}/{tile.tx}/{tile.ty}.mvt"
        attributes = [
            feature["attributes"]
            for feature in read_vector_tile(path.read_bytes()).values()
        ]
        track_count = sum(
            {attrs["category"]: attrs["tile_tracks"] for attrs in attributes}.values()
        )
        actual[tile.zoom, tile.tx, tile.ty] = {
            "size": track_count,
            "sum": sum(read_edge_counts(path).values()),
        }
    assert actual == expected.to_dict("index") and actual[0, 0, 0]["size"] == len(
        valid_ids
    )
