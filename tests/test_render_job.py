"""Tests for the render job: settings, run folders, and resuming after a failure."""

import json
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, get_physical_plan
from wakemap.canvas import Box
from wakemap.functions.mercator import Crs
from wakemap.operators import coverage, raster
from wakemap.operators.tracks import touching
from wakemap.palettes import DEFAULT_PALETTE, PALETTES, Palette
from wakemap.plans import render as job
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.plans.preprocess import preprocess
from wakemap.settings import Settings, get_palette, get_preset_path
from wakemap.sources import tables
from wakemap.sources.count_store import CountStore
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.tracks import read_tracks

COAST_BBOX = Box(-95, 25, -70, 45)


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    return preprocess(
        spark,
        f"{odd_dir}/raw_tracks.parquet",
        str(tmp_path_factory.mktemp("store")),
        file_count=4,
    )


@pytest.fixture
def settings(store) -> Settings:
    return Settings(store.path, COAST_BBOX, zoom=6, tile_size=100, line_width=0)


def stored(run: RunFolder):
    return run.counts.read().drop("zoom", "tx", "ty")


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_arguments_override_config_file_and_are_saved_in_metadata(
    spark, store, tmp_path
):
    (tmp_path / "config.toml").write_text("""
        data.input_file = "elsewhere"
        resources.memory_target = 0.5
        [visualization]
        zoom = 5
        tile_size = 64
        line_width = 1
        category_column = "Vessel_Group"
        bbox = [0, 0, 1, 1]
    """)
    run = job.render_from_file(
        spark,
        str(tmp_path / "config.toml"),
        str(tmp_path),
        input_file=store.path,
        box=COAST_BBOX,
        zoom=0,
    )

    metadata = json.loads(Path(run.path, "metadata.json").read_text())
    viz_config = metadata["config"]["visualization"]
    assert re.fullmatch(r"\d{8}_\d{6}", metadata["timestamp"])
    assert run.path == f"{tmp_path}/run_{metadata['timestamp']}"
    assert (metadata["input_file"], viz_config["zoom"], viz_config["bbox"]) == (
        store.path,
        0,
        [-95, 25, -70, 45],
    )
    counts = run.counts.read_tile(0, 0, 0).toPandas()
    (tile,) = run.finished_tiles().collect()
    assert (tile.value_sum, tile.value_max) == (counts.hits.sum(), counts.hits.max())
    assert tile.bands == counts.category.nunique()
    assert (tile.crs, tile.xmax, tile.pixel_m) == (
        "EPSG:3857",
        pytest.approx(20037508.34),
        pytest.approx(626172.136),
    )


def test_missing_category_column_falls_back_to_uncategorised_counts(
    spark, store, settings, tmp_path, caplog
):
    run = job.render(
        spark, replace(settings, category_column="flag", line_width=1), str(tmp_path)
    )
    assert_same_table(
        stored(run), raster.rasterise_tracks(store.tracks(), settings.canvas).toArrow()
    )
    assert "no column 'flag'" in caplog.text


def test_unprojected_tracks_render_with_warning(spark, odd_dir, settings, caplog):
    unprojected = replace(settings, input_file=f"{odd_dir}/raw_tracks.parquet")
    assert_same_table(
        job.render_canvas(spark, unprojected, settings.canvas),
        job.render_canvas(spark, settings, settings.canvas).toArrow(),
    )
    assert "not Web Mercator" in caplog.text


def test_summed_coverage_has_no_seams_at_strip_boundaries(
    spark, store, settings, tmp_path
):
    run = job.render(
        spark, replace(settings, line_width=3, combine="sum", strips=3), str(tmp_path)
    )
    assert_same_table(
        stored(run),
        coverage.draw_summed_coverage(
            store.tracks(), settings.canvas, 3, "record_id"
        ).toArrow(),
    )


def test_repartitioned_long_tracks_in_large_store_are_rendered_once(
    spark, store, settings, monkeypatch
):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 1)
    monkeypatch.setattr(job, "LONG_TRACK_PX", 20)
    rendered_df = job.render_canvas(spark, settings, settings.canvas)
    assert_same_table(
        rendered_df, raster.rasterise_tracks(store.tracks(), settings.canvas).toArrow()
    )


def test_resume_after_failed_commit_matches_full_render(
    spark, store, settings, tmp_path, monkeypatch
):
    original_commit_strip = CountStore.commit_strip

    def fail_before_second_commit(self, zoom, number, note):
        if number == 1:
            raise ConnectionError("simulated outage")
        original_commit_strip(self, zoom, number, note)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CountStore, "commit_strip", fail_before_second_commit)
        job.render(spark, replace(settings, strips=2), str(tmp_path))
    (run_dir,) = map(str, tmp_path.iterdir())
    west_strip, _ = settings.canvas.strips(2)
    assert_same_table(
        stored(RunFolder(spark, run_dir)),
        raster.rasterise_tracks(store.tracks(), west_strip).toArrow(),
    )
    committed_mtimes = get_parquet_mtimes(f"{run_dir}/counts/zoom=6/strip-00000")

    run = job.resume_run(spark, run_dir)
    assert_same_table(
        stored(run), raster.rasterise_tracks(store.tracks(), settings.canvas).toArrow()
    )
    assert (
        get_parquet_mtimes(f"{run_dir}/counts/zoom=6/strip-00000") == committed_mtimes
    )
    attempts = (
        run.finished_tiles()
        .select(F.col("tx") > west_strip.last_tx, "attempt")
        .distinct()
        .collect()
    )
    assert sorted(attempts) == [(False, 1), (True, 2)]

    all_mtimes = get_parquet_mtimes(run_dir)
    assert job.resume_run(spark, run_dir).record["attempt"] == 3
    assert get_parquet_mtimes(run_dir) == all_mtimes


def test_resume_with_preset_settings_preserves_committed_strips(
    spark, store, tmp_path, monkeypatch
):
    original_write_strip = CountStore.write_strip

    def fail_after_second_write(self, pixels, zoom, number):
        result = original_write_strip(self, pixels, zoom, number)
        if number == 1:
            raise ConnectionError("simulated outage")
        return result

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CountStore, "write_strip", fail_after_second_write)
        job.render_from_file(
            spark,
            get_preset_path("category_counts"),
            str(tmp_path),
            input_file=store.path,
        )
    (run_dir,) = map(str, tmp_path.iterdir())
    committed_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(run_dir).items()
        if "strip-00001" not in str(path)
    }
    assert RunFolder(spark, run_dir).finished_tiles().count() > 0

    run = job.resume_run(spark, run_dir)
    assert committed_mtimes.items() <= get_parquet_mtimes(run_dir).items()
    preset_settings = Settings.from_config(run.record["config"])
    assert_same_table(
        stored(run),
        job.render_canvas(spark, preset_settings, preset_settings.canvas).toArrow(),
    )


def test_raw_input_is_decoded_once_and_rendered_without_python_udfs(
    spark, store, settings, odd_dir, tmp_path
):
    raw_settings = replace(settings, input_file=f"{odd_dir}/raw_tracks.parquet")
    run = job.render(spark, raw_settings, str(tmp_path))
    assert_same_table(
        stored(run), raster.rasterise_tracks(store.tracks(), settings.canvas).toArrow()
    )
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(job.render_canvas(spark, raw_settings, raw_settings.canvas)),
    )


def test_small_folder_with_mixed_crs_and_encodings_matches_preprocessed_render(
    spark, settings, odd_dir, tmp_path
):
    input_dir = tmp_path / "mixed"
    raw_df = read_tracks(spark, f"{odd_dir}/raw_tracks.parquet")
    export_geoparquet(
        touching(raw_df, Box(-75, 40, -73, 41).in_metres()),
        str(input_dir),
        Crs("EPSG:32618"),
        native=True,
    )
    for name in ("raw_tracks", "geo_tracks"):
        shutil.copy(f"{odd_dir}/{name}.parquet", input_dir)
    mixed_settings = replace(
        settings, input_file=str(input_dir), category_column="vessel_group"
    )
    store_settings = replace(
        mixed_settings,
        input_file=preprocess(spark, str(input_dir), str(tmp_path / "store")).path,
    )
    run = job.render(spark, mixed_settings, str(tmp_path))
    assert_same_table(
        stored(run),
        job.render_canvas(spark, store_settings, store_settings.canvas).toArrow(),
    )


def test_completed_run_can_be_extended_to_wider_bbox(spark, store, settings, tmp_path):
    run = job.render(spark, replace(settings, box=Box(-95, 25, -85, 45)), str(tmp_path))
    extended_run = job.resume_run(spark, run.path, box=COAST_BBOX)
    assert_same_table(
        stored(extended_run),
        raster.rasterise_tracks(store.tracks(), settings.canvas).toArrow(),
    )


def test_resume_raises_for_missing_run_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a run folder"):
        job.resume_run(spark, str(tmp_path / "absent"))


def test_runs_started_in_same_second_get_unique_folders(spark, settings, tmp_path):
    assert (
        len(
            {
                RunFolder.create(
                    spark, str(tmp_path), "input", settings.to_config()
                ).path
                for _ in range(3)
            }
        )
        == 3
    )


@pytest.mark.parametrize(
    ("changes", "is_coverage"),
    [
        ({"line_width": 0}, False),
        ({"line_width": 1}, True),
        ({"line_width": 1, "category_column": "class"}, False),
        ({"line_width": 1, "category_column": "class", "mode": "coverage"}, True),
        ({"line_width": 1, "mode": "count"}, False),
    ],
)
def test_settings_resolve_render_mode_and_round_trip_through_json(changes, is_coverage):
    render_settings = Settings(
        "input", COAST_BBOX, 3, palette=PALETTES["light"], **changes
    )
    assert render_settings.draws_coverage == is_coverage
    assert (
        Settings.from_config(json.loads(json.dumps(render_settings.to_config())))
        == render_settings
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"zoom": 21},
        {"zoom": None},
        {"tile_size": 0},
        {"line_width": -1},
        {"mode": "blur"},
        {"strips": 0},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Settings.from_config(
            {}, **{"input_file": "input", "box": COAST_BBOX, "zoom": 3, **changes}
        )


def test_get_palette_accepts_name_or_colour_list(caplog):
    assert get_palette({"style": {"colormap": "dark"}}) == PALETTES["dark"]
    colours = ["#000000", "#FF0000"]
    assert get_palette({"style": {"colormap": colours, "min_alpha": 0}}) == Palette(
        tuple(colours), 0
    )
    assert get_palette({"style": {"colormap": "sunset"}}) == DEFAULT_PALETTE
    assert "sunset" in caplog.text
    with pytest.raises(ValueError, match="two or more colours"):
        get_palette({"style": {"colormap": ["#000000", "teal"]}})
