"""Test exporting the pyramid as one Cloud Optimized GeoTIFF, using byte-range reads and an independent reader."""

import zlib
from itertools import pairwise
from xml.etree import ElementTree

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.readers import read_bigtiff
from tests.shapes import WORLD_WIDTH_M
from wakemap.canvas import Box
from wakemap.functions.columns import to_little_endian
from wakemap.operators.numbering import with_running_sum
from wakemap.plans.export_mosaic import export_mosaic
from wakemap.plans.import_counts import import_counts
from wakemap.plans.post_process import post_process
from wakemap.queries import publishing, publishing_sql
from wakemap.session import configured
from wakemap.sources import piece_sink
from wakemap.sources.mosaic import read_blocks

PIXEL_SCHEMA = "gx long, gy long, category string, hits long"
PIXEL_ROWS = [
    (0, 0, "b", 1),
    (2047, 2047, "b", 2**24 + 1),
    (513, 1025, "<a\x01>", 7),
    (512, 1024, "<a\x01>", 1),
]


def read_nonzero_values(data: bytes) -> dict[tuple, float]:
    """Return the non-zero pixel values keyed by (image width, band, column, row)."""
    values = {}
    for tags, _ in read_bigtiff(data):
        (width,), blocks_per_side = tags[256], -(-int(tags[256][0]) // 512)
        for block_index in np.flatnonzero(tags[325]):
            band, block_y, block_x = np.unravel_index(
                block_index, (tags[277][0], blocks_per_side, blocks_per_side)
            )
            block = np.frombuffer(
                zlib.decompress(
                    data[tags[324][block_index] :][: tags[325][block_index]]
                ),
                "<f4",
            ).reshape(512, 512)
            values |= {
                (width, band, 512 * block_x + x, 512 * block_y + y): block[y, x]
                for y, x in np.argwhere(block)
            }
    return values


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    imported_run = import_counts(
        spark.createDataFrame(PIXEL_ROWS, PIXEL_SCHEMA),
        3,
        "made up",
        str(tmp_path_factory.mktemp("a map")),
        256,
    )
    post_process(spark, imported_run.path, mosaic=True)
    return imported_run


def test_blocks_match_pyramid_and_are_contiguous_in_zoom_order(spark, data_dir):
    blocks = (
        publishing.export_cog_mosaic(spark, data_dir).toArrow().sort_by("byte_offset")
    )
    expected = run_sql(publishing_sql.MOSAIC_BLOCKS, data_dir)
    assert_same_table(blocks.select(expected.column_names), expected)
    for block, next_block in pairwise(blocks.to_pylist()):
        assert block["zoom"] <= next_block["zoom"]
        assert (
            len(block["block_bytes"])
            == block["byte_count"]
            == next_block["byte_offset"] - block["byte_offset"]
        )


def test_ifds_precede_data_and_describe_image_and_overviews(run):
    with open(f"{run.path}/mosaic.tif", "rb") as file:
        ifds = read_bigtiff(data := file.read())
    assert [(tags[254][0], tags[256][0]) for tags, _ in ifds] == [
        (0, 2048),
        (1, 1024),
        (1, 512),
        (1, 256),
    ]
    assert max(end_offset for _, end_offset in ifds) <= min(
        tags[324][tags[325] > 0].min() for tags, _ in ifds
    )
    image_tags = ifds[0][0]
    assert (
        image_tags[259][0],
        image_tags[322][0],
        image_tags[284][0],
        image_tags[34735][-1],
    ) == (8, 512, 2, 3857)
    assert [*image_tags[33550][:2], *image_tags[33922][3:5]] == [
        WORLD_WIDTH_M / 2048,
        WORLD_WIDTH_M / 2048,
        -WORLD_WIDTH_M / 2,
        WORLD_WIDTH_M / 2,
    ]
    assert [
        item.text for item in ElementTree.fromstring(image_tags[42112].tobytes()[:-1])
    ] == [r"<a\x01>", "b"]
    counts = run.counts.read().collect()
    assert read_nonzero_values(data) == {
        (256 << r.zoom, r.category == "b", r.gx, r.gy): np.float32(r.hits)
        for r in counts
    }


def test_read_blocks_filters_by_zoom_and_bounding_box(spark, run):
    (block,) = read_blocks(
        spark, f"{run.path}/mosaic.tif", [2], Box(-170, -60, -10, -5)
    ).collect()
    assert (block.zoom, block.band, block.category, block.block_x, block.block_y) == (
        2,
        1,
        "<a\x01>",
        0,
        1,
    )
    assert np.frombuffer(zlib.decompress(block.block_bytes), "<f4")[256] == 8
    with pytest.raises(ValueError, match="holds the zooms"):
        read_blocks(spark, f"{run.path}/mosaic.tif", [4])


@pytest.mark.parametrize("is_mounted", [True, False])
def test_rerun_overwrites_file_with_identical_bytes_on_any_file_system(
    run, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(piece_sink, "REGION_BYTES", 1000)
    monkeypatch.setattr(piece_sink, "allows_positioned_writes", lambda uri: is_mounted)
    (path := tmp_path / "again.tif").write_bytes(
        b"made up for the test: an earlier, longer file" * 9999
    )
    export_mosaic(run.counts, 3, str(path))
    with open(f"{run.path}/mosaic.tif", "rb") as original_file:
        assert (path.read_bytes(), list(tmp_path.iterdir())) == (
            original_file.read(),
            [path],
        )


def test_offsets_accumulate_across_partitions_and_beyond_four_gigabytes(spark):
    sizes_df = spark.range(1000).selectExpr(
        "id * 7 % 1000 AS place", "id * 7 % 1000 * 100000 AS size"
    )
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        offsets_df, total_size = with_running_sum(sizes_df, "before", "size", "place")
    encoded_offsets = dict(
        offsets_df.select("place", to_little_endian(F.col("before"), 8)).collect()
    )
    assert encoded_offsets == {
        position: (sum(range(position)) * 100_000).to_bytes(8, "little")
        for position in range(1000)
    }
    assert total_size == sum(range(1000)) * 100_000 > 2**32
