"""A published map that takes deliveries stays equal to a full post-process, and redoes no more than it must."""

from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_same_table
from wakemap.cli import main
from wakemap.operators import histograms
from wakemap.plans import republish as job
from wakemap.plans.import_counts import import_counts
from wakemap.plans.post_process import IMAGE_COLUMNS, post_process
from wakemap.sources.tile_directory import TileDirectory

PIXEL_SCHEMA = "gx long, gy long, category string, hits long"
ZOOM, SIZE = 2, 64

# One hit in every sixteenth pixel of the western half: enough equal totals that a small delivery changes no scale.
UNIFORM_TRAFFIC = [
    (gx, gy, "Cargo", 1) for gx in range(0, 128, 4) for gy in range(0, 256, 4)
]
SMALL_DELIVERY = [
    (0, 0, "Cargo", 2),
    (0, 0, "Cargo", 1),
    (4, 4, "Tanker", 1),
    (250, 250, "Cargo", 1),
    (200, 0, "", 0),
]
LARGE_DELIVERY = [
    (gx, gy, "Tanker", 1 + gx % 7) for gx in range(64) for gy in range(64)
]


def create_run(spark, rows: list[tuple], output_dir: Path):
    counts_df = (
        spark.createDataFrame(rows, PIXEL_SCHEMA)
        .filter("hits > 0")
        .groupBy("gx", "gy", "category")
        .sum("hits")
    )
    return import_counts(
        counts_df.withColumnRenamed("sum(hits)", "hits"),
        ZOOM,
        "made up",
        str(output_dir),
        SIZE,
    )


def snapshot_images(run) -> dict[str, tuple[int, bytes]]:
    paths = Path(run.path).rglob("*.png")
    return {
        str(path.relative_to(run.path)): (path.stat().st_mtime_ns, path.read_bytes())
        for path in paths
    }


def collect_tile_actions(edition) -> dict[str, str]:
    return dict(edition.tiles().select("path", "action").collect())


def assert_matches_full_run(
    spark, edition, rows: list[tuple], output_dir: Path
) -> None:
    full_run = create_run(spark, rows, output_dir)
    assert_same_table(
        edition.tiles().select(*IMAGE_COLUMNS),
        post_process(spark, full_run.path).toArrow(),
    )
    assert_same_table(edition.counts(), full_run.counts.read().toArrow())
    actual, expected = (
        {path: data for path, (_, data) in snapshot_images(run).items()}
        for run in (edition.run, full_run)
    )
    assert actual == expected


def test_rewrites_only_changed_images_unless_scale_changes(
    spark, tmp_path, monkeypatch
):
    run = create_run(spark, UNIFORM_TRAFFIC, tmp_path / "a map")
    tiles_read = []
    original_read = TileDirectory.read
    job.publish(spark, run.path)
    initial_images = snapshot_images(run)

    def read_spy(self, selected_tiles_df):
        tiles_read.extend(row.path for row in selected_tiles_df.collect())
        return original_read(self, selected_tiles_df)

    with monkeypatch.context() as patch:
        patch.setattr(TileDirectory, "read", read_spy)
        first_edition = job.republish(
            spark,
            run.path,
            "small",
            spark.createDataFrame(SMALL_DELIVERY, PIXEL_SCHEMA),
        )
    changed = ["png/0/0/0.png", "png/1/0/0.png", "png/2/0/0.png"]
    new = ["png/1/1/1.png", "png/2/3/3.png"]
    expected = (
        dict.fromkeys(initial_images, "kept")
        | dict.fromkeys(changed, "changed")
        | dict.fromkeys(new, "new")
    )
    assert collect_tile_actions(first_edition) == expected
    assert sorted(tiles_read) == changed
    assert {
        path
        for path, image in snapshot_images(run).items()
        if image != initial_images.get(path)
    } == {*changed, *new}
    assert {
        row.path for row in spark.read.parquet(f"{first_edition.path}/images").collect()
    } == {*changed, *new}
    assert_matches_full_run(
        spark, first_edition, UNIFORM_TRAFFIC + SMALL_DELIVERY, tmp_path / "first"
    )

    delivery = create_run(spark, LARGE_DELIVERY, tmp_path / "delivery")
    main(["republish", "--run-dir", run.path, "--delivery-dir", delivery.path], spark)
    second_edition = job.Edition.latest(run)
    assert collect_tile_actions(second_edition) == dict.fromkeys(
        expected, "rescaled"
    ) | dict.fromkeys(changed, "changed")
    assert_matches_full_run(
        spark,
        second_edition,
        UNIFORM_TRAFFIC + SMALL_DELIVERY + LARGE_DELIVERY,
        tmp_path / "second",
    )

    current_images = snapshot_images(run)
    assert (
        job.republish(
            spark,
            run.path,
            "small",
            spark.createDataFrame(SMALL_DELIVERY, PIXEL_SCHEMA),
        ).number
        == 1
    )
    noop_edition = job.republish(
        spark, run.path, "empty", spark.createDataFrame([], PIXEL_SCHEMA)
    )
    assert set(collect_tile_actions(noop_edition).values()) == {"kept"}
    assert snapshot_images(run) == current_images
    with pytest.raises(ValueError, match="is published"):
        post_process(spark, run.path)


def test_interrupted_delivery_blocks_other_deliveries_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    run = create_run(spark, [], tmp_path / "map")
    pixels_df = spark.createDataFrame(SMALL_DELIVERY, PIXEL_SCHEMA)
    with pytest.raises(ValueError, match="has not been published"):
        job.republish(spark, run.path, "first", pixels_df)
    main(["publish", "--run-dir", run.path], spark)

    def simulate_outage(*args):
        raise ConnectionError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(job, "_finish", simulate_outage)
        job.republish(spark, run.path, "first", pixels_df)
    with pytest.raises(ValueError, match="'first' was interrupted"):
        job.republish(spark, run.path, "second", pixels_df)
    assert_matches_full_run(
        spark,
        job.republish(spark, run.path, "first", pixels_df),
        SMALL_DELIVERY,
        tmp_path / "full",
    )


def test_updated_histogram_gives_exact_percentile(spark):
    rng = np.random.default_rng(0)
    changes = [
        (zoom, *sorted(rng.integers(0, 10**12, 2).tolist()))
        for zoom in range(4)
        for _ in range(zoom**5 + 1)
    ]
    changes += [(3, 0, 5), (3, 7, 7), (4, 0, 1), (4, 0, 2)]
    pixels_df = spark.createDataFrame(changes, "zoom int, earlier long, total long")
    previous_histogram = histograms.compute_histogram(
        pixels_df.selectExpr("zoom", "earlier AS total").filter("total > 0")
    )
    updated_histogram = histograms.update_histogram(previous_histogram, pixels_df)
    assert_same_table(
        updated_histogram, histograms.compute_histogram(pixels_df).toArrow()
    )
    scales = histograms.compute_exact_quantiles(updated_histogram)
    assert scales[4] == Fraction(198, 100)
    for zoom, scale in scales.items():
        assert scale == pytest.approx(
            np.percentile([total for level, _, total in changes if level == zoom], 98),
            rel=1e-12,
        )
