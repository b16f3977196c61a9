"""End-to-end CLI tests that run commands in the order a user would."""

import re
from pathlib import Path

import pytest

from tests.compare import assert_same_table, run_sql
from wakemap.canvas import Canvas
from wakemap.cli import main, get_builtin_queries
from wakemap.queries.geometry_sql import EQUAL_AREA_DENSITY
from wakemap.queries.live_sql import STREAM_LIVE_LINE_COUNTS
from wakemap.settings import get_preset_path
from wakemap.streaming.lines import LiveLines


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out.strip()

    return run_command


def test_preprocess_render_and_post_process_end_to_end(run, odd_dir, tmp_path):
    store_dir = tmp_path / "tracks"
    report = run(
        "preprocess",
        "--input-file",
        f"{odd_dir}/raw_tracks.parquet",
        "--output-file",
        store_dir,
    )
    assert "20 rows quarantined" in report

    overrides = [
        "--input-file",
        store_dir,
        "--zoom",
        2,
        "--line-width",
        2,
        "--bbox",
        -74.05,
        40.65,
        -74.0,
        40.7,
    ]
    run_dir = run(
        "render",
        "--config-file",
        get_preset_path("line_counts"),
        "--output-dir",
        tmp_path,
        *overrides,
    )
    assert run("render", "--resume-dir", run_dir) == run_dir

    assert run(
        "post-process", "--run-dir", run_dir, "--cogs", "--clean-intermediate"
    ).endswith("3 images")
    output_files = {
        str(path.relative_to(run_dir))
        for ext in ("png", "tif")
        for path in Path(run_dir).rglob(f"*.{ext}")
    }
    assert output_files == {
        "png/0/0/0.png",
        "png/1/0/0.png",
        "png/2/1/1.png",
        "tiff/tile_2_1_1.tif",
    }


def test_query_prints_or_writes_results(spark, run, odd_dir, tmp_path):
    assert "geo_tracks" in run("query", "total_bounds", "--data-dir", odd_dir)
    run("query", "total_bounds", "--data-dir", odd_dir, "--output", tmp_path / "bounds")
    assert spark.read.parquet(str(tmp_path / "bounds")).count() == 2


def test_follow_ingests_files_once_and_rejects_grid_change(
    spark, run, odd_dir, tmp_path
):
    spark.read.parquet(f"{odd_dir}/position_reports.parquet").repartition(
        2
    ).write.parquet(str(tmp_path / "inbox"))
    follow_args = [
        "follow",
        "lines",
        "--inbox",
        tmp_path / "inbox",
        "--output-dir",
        tmp_path / "live",
    ]
    run(*follow_args, "--files-per-batch", 1)
    run(*follow_args)
    with pytest.raises(SystemExit, match="was started with"):
        run(*follow_args, "--zoom", 8)

    live_lines = LiveLines(spark, str(tmp_path / "live"), Canvas.world(7))
    assert len(live_lines.ledger.snapshot().entry["parts"]) == 2
    assert_same_table(live_lines.read(), run_sql(STREAM_LIVE_LINE_COUNTS, odd_dir))


def test_invalid_arguments_exit_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="not a run folder"):
        run("post-process", "--run-dir", tmp_path)
    with pytest.raises(SystemExit, match="keeps its recorded"):
        run("render", "--resume-dir", tmp_path, "--zoom", 0)
    with pytest.raises(SystemExit, match="needs --regions"):
        run("follow", "visits", "--inbox", tmp_path, "--output-dir", tmp_path)
    with pytest.raises(SystemExit, match="absent.toml"):
        run("render", "--config-file", tmp_path / "absent.toml")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        get_builtin_queries()
    )


def test_area_density_total_distance_matches_reference_sql(
    spark, run, odd_dir, tmp_path
):
    file_args = [
        "--input-file",
        f"{odd_dir}/raw_tracks.parquet",
        "--output-file",
        tmp_path / "cells",
    ]
    run("area-density", *file_args, "--crs", "EPSG:6931", "--cell-m", 50_000)
    expected_km = sum(run_sql(EQUAL_AREA_DENSITY, odd_dir)["km"].to_pylist())
    assert sum(
        cell.km for cell in spark.read.parquet(str(tmp_path / "cells")).collect()
    ) == pytest.approx(expected_km)
