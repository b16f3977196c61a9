"""Tests for runs with one Zarr store per tile. External stores are built directly from the Zarr specification."""

import gzip
import itertools
import json
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.shapes import WORLD_WIDTH_M
from wakemap.cli import main
from wakemap.formats import blosc
from wakemap.operators.level_sums import LevelSumMismatchError
from wakemap.plans.post_process_zarr import post_process_zarr
from wakemap.queries import inputs, levels_sql, publishing_sql
from wakemap.sources.zarr_tiles import TileStores

PIXEL_COLUMNS = ["zoom", "gx", "gy", "category", "hits"]
TILE_SIZE = 32


def build_blosc_frame(content: bytes, item_size: int, block_size: int = 2048) -> bytes:
    """Build a byte-shuffled, LZ4-compressed Blosc frame, splitting each full block into byte planes."""
    blocks = []
    for block in (
        content[start : start + block_size]
        for start in range(0, len(content), block_size)
    ):
        planes = [block[byte::item_size] for byte in range(item_size)]
        splits = (
            planes
            if len(block) == block_size and item_size <= 16
            else [b"".join(planes)]
        )
        encoded_splits = (
            min(split, pa.compress(split, "lz4_raw", asbytes=True), key=len)
            for split in splits
        )
        blocks.append(
            b"".join(struct.pack("<I", len(split)) + split for split in encoded_splits)
        )
    offsets = list(itertools.accumulate(map(len, blocks), initial=16 + 4 * len(blocks)))
    header = struct.pack(
        "<4B3I", 2, 1, 1 | 1 << 5, item_size, len(content), block_size, offsets[-1]
    )
    return header + struct.pack(f"<{len(blocks)}I", *offsets[:-1]) + b"".join(blocks)


def write_external_zarr_group(
    store: Path, version: int, order: str = "C", **arrays: tuple[list[str], np.ndarray]
) -> None:
    """Write a Zarr group with its version's default codecs, padded edge chunks and no consolidated metadata."""
    entries = (
        {".zgroup": {"zarr_format": 2}}
        if version == 2
        else {"zarr.json": {"zarr_format": 3}}
    )
    for name, (dims, values) in arrays.items():
        chunks = [min(size, 20) for size in values.shape]
        padded = (
            np.pad(
                values,
                [(0, -size % chunk) for size, chunk in zip(values.shape, chunks)],
            )
            if dims
            else values
        )
        for index in np.ndindex(
            *(size // chunk for size, chunk in zip(padded.shape, chunks))
        ):
            data = padded[
                tuple(
                    slice(i * chunk, (i + 1) * chunk) for i, chunk in zip(index, chunks)
                )
            ].tobytes(order)
            if version == 2:
                entries[f"{name}/{'.'.join(map(str, index)) or 0}"] = build_blosc_frame(
                    data, values.itemsize
                )
            else:
                entries["/".join([name, "c", *map(str, index)])] = pa.compress(
                    data, "zstd", asbytes=True
                )
        base_metadata = {"zarr_format": version, "shape": values.shape}
        string_dtype = {
            "name": "fixed_length_utf32",
            "configuration": {"length_bytes": values.itemsize},
        }
        if version == 2:
            encoding = {
                "chunks": chunks,
                "dtype": values.dtype.str,
                "order": order,
                "compressor": {"id": "blosc"},
            }
            entries |= {
                f"{name}/.zarray": base_metadata | encoding,
                f"{name}/.zattrs": {"_ARRAY_DIMENSIONS": dims},
            }
        else:
            entries[f"{name}/zarr.json"] = base_metadata | {
                "data_type": (
                    string_dtype if values.dtype.kind == "U" else values.dtype.name
                ),
                "chunk_grid": {
                    "name": "regular",
                    "configuration": {"chunk_shape": chunks},
                },
                "codecs": [
                    {"name": "bytes", "configuration": {"endian": "little"}},
                    {"name": "zstd"},
                ],
                "dimension_names": dims,
            }
    for key, entry in entries.items():
        (store / key).parent.mkdir(parents=True, exist_ok=True)
        (store / key).write_bytes(
            entry if isinstance(entry, bytes) else json.dumps(entry).encode()
        )


def generate_traffic(seed: int, *bands: int) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .poisson(0.1, (1, TILE_SIZE, TILE_SIZE, *bands))
        .astype("<i4")
    )


def build_class_arrays(seed: int, *categories: str) -> dict:
    return {
        "counts": (
            ["band", "y", "x", "Class"],
            generate_traffic(seed, len(categories)),
        ),
        "Class": (["Class"], np.array(categories)),
    }


def expected_pixel_rows(
    zoom: int, tx: int, ty: int, values: np.ndarray, categories=(None,)
) -> set[tuple]:
    values = values.reshape(TILE_SIZE, TILE_SIZE, len(categories))
    indices = np.argwhere(values).tolist()
    return {
        (
            zoom,
            tx * TILE_SIZE + x,
            ty * TILE_SIZE + TILE_SIZE - 1 - y,
            categories[band],
            values[y, x, band],
        )
        for y, x, band in indices
    }


def collect_pixel_rows(df) -> set[tuple]:
    return set(map(tuple, df.select(PIXEL_COLUMNS).collect()))


def snapshot_files(directory: Path, pattern: str) -> dict[Path, tuple]:
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in directory.glob(pattern)
        if path.is_file()
    }


@pytest.fixture
def run_dir(tmp_path) -> Path:
    (tmp_path / "a run").mkdir()
    (tmp_path / "a run/metadata.json").write_text(
        json.dumps({"config": {"visualization": {"tile_size": TILE_SIZE}}})
    )
    return tmp_path / "a run"


def test_round_trip_matches_sql_pyramid_and_images(spark, odd_dir, tmp_path):
    stores = TileStores(spark, f"{tmp_path}/zarr")
    stores.write(
        stores.packed(
            inputs.read_stored_counts(spark, odd_dir).withColumn("zoom", F.lit(7))
        )
    )
    images_df = post_process_zarr(spark, str(tmp_path), 7)
    assert_same_table(images_df, run_sql(publishing_sql.POST_PROCESS_RUN, odd_dir))
    assert_same_table(
        stores.read().select(PIXEL_COLUMNS),
        run_sql(levels_sql.STORED_PYRAMID, odd_dir).select(PIXEL_COLUMNS),
    )


def test_store_is_dense_south_up_georeferenced_and_int64_only_when_needed(
    spark, tmp_path
):
    rows = [
        (1, 1024, 1023, "b", 5),
        (1, 2047, 0, "a", 2**31),
        (1, 0, 0, "a", 2**31 - 1),
    ]
    stores = TileStores(spark, str(tmp_path))
    stores.write(
        stores.packed(
            spark.createDataFrame(
                rows, "zoom int, gx long, gy long, category string, hits long"
            )
        )
    )

    int32_metadata, int64_metadata = (
        json.loads((tmp_path / f"tile_1_{x}_0.zarr/.zmetadata").read_text())["metadata"]
        for x in (0, 1)
    )
    assert [
        metadata["counts/.zarray"]["dtype"]
        for metadata in (int32_metadata, int64_metadata)
    ] == ["<i4", "<i8"]
    assert int64_metadata["counts/.zarray"]["shape"] == [1, 1024, 1024, 2]
    assert int64_metadata["counts/.zattrs"]["_ARRAY_DIMENSIONS"] == [
        "band",
        "y",
        "x",
        "vessel_group",
    ]
    chunks = {
        path.name: gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("tile_1_1_0.zarr/counts/0*")
    }
    corner_values = {
        name: np.frombuffer(data, "<i8")[[0, -1]].tolist()
        for name, data in chunks.items()
    }
    assert corner_values == {"0.0.0.1": [5, 0], "0.3.3.0": [0, 2**31]}
    transform = [
        float(number)
        for number in int64_metadata["spatial_ref/.zattrs"]["GeoTransform"].split()
    ]
    assert transform == pytest.approx(
        [0, WORLD_WIDTH_M / 2048, 0, 0, 0, WORLD_WIDTH_M / 2048]
    )
    assert "3857" in int64_metadata["spatial_ref/.zattrs"]["crs_wkt"]


def test_reads_external_v2_and_v3_stores_and_reports_invalid_stores(spark, tmp_path):
    dims = ["band", "y", "x"]
    spatial_ref = ([], np.zeros((), "<i8"))
    write_external_zarr_group(
        tmp_path / "tile_3_0_0.zarr",
        2,
        **build_class_arrays(0, "Cargo", "Pêche"),
        area=(dims, generate_traffic(9)),
    )
    write_external_zarr_group(
        tmp_path / "tile_3_1_0.zarr",
        3,
        **build_class_arrays(1, "Tanker"),
        spatial_ref=spatial_ref,
    )
    write_external_zarr_group(
        tmp_path / "tile_3_2_5.zarr",
        2,
        "F",
        spatial_ref=spatial_ref,
        unnamed=(dims, generate_traffic(2)),
    )
    write_external_zarr_group(
        tmp_path / "tile_3_3_0.zarr",
        3,
        spatial_ref=spatial_ref,
        x=(["x"], np.arange(TILE_SIZE)),
    )
    write_external_zarr_group(
        tmp_path / "tile_3_4_0.zarr", 2, counts=(["y", "x"], np.ones((3, 3)))
    )
    for name in (
        "tile_3_5_0.zarr",
        "tile_3_8_0.zarr",
        "tile_3_06_0.zarr",
        "tile_3_7_0.zarr.tmp",
    ):
        write_external_zarr_group(tmp_path / name, 2, **build_class_arrays(3, "Cargo"))
    (tmp_path / "tile_3_5_0.zarr/.zmetadata").write_text(
        "made up for the test: no JSON"
    )

    stores = TileStores(spark, str(tmp_path), TILE_SIZE)
    assert collect_pixel_rows(stores.read()) == set.union(
        expected_pixel_rows(3, 0, 0, generate_traffic(0, 2), ["Cargo", "Pêche"]),
        expected_pixel_rows(3, 1, 0, generate_traffic(1, 1), ["Tanker"]),
        expected_pixel_rows(3, 2, 5, generate_traffic(2)),
    )
    problems = [row.problem for row in stores.catalogue().orderBy("tx").collect()]
    assert problems == [
        None,
        None,
        None,
        "no_data_array",
        "no_tile_of_counts",
        "broken_metadata",
    ]


def test_zoom_and_tile_filters_prune_stores(spark, tmp_path):
    for name in ("2_0_0", "2_1_0", "3_0_0"):
        write_external_zarr_group(
            tmp_path / f"tile_{name}.zarr",
            2,
            counts=(["band", "y", "x"], generate_traffic(0)),
        )
    (tmp_path / "tile_3_0_0.zarr/counts/0.0.0").write_text(
        "made up for the test: reading this chunk fails"
    )
    stores = TileStores(spark, str(tmp_path), TILE_SIZE)
    expected_tx0, expected_tx1 = (
        expected_pixel_rows(2, tx, 0, generate_traffic(0)) for tx in (0, 1)
    )

    level_df = stores.read(2)
    assert (
        collect_pixel_rows(level_df.filter("tx > 0")) == expected_tx1
        and collect_pixel_rows(level_df) == expected_tx0 | expected_tx1
    )
    assert (
        collect_pixel_rows(level_df.filter("tx = 0").union(level_df.filter("tx = 1")))
        == expected_tx0 | expected_tx1
    )
    assert (
        collect_pixel_rows(stores.read(tiles="zoom < 3")) == expected_tx0 | expected_tx1
    )
    assert (
        collect_pixel_rows(
            spark.read.load(
                tmp_path.as_uri(), "zarr_tiles", tile_size=TILE_SIZE
            ).filter("tx IN (1, 5)")
        )
        == expected_tx1
    )
    assert level_df.rdd.getNumPartitions() == 2
    with pytest.raises(PySparkException):
        stores.read().collect()


@pytest.mark.parametrize("version", [2, 3])
def test_rerun_overwrites_only_lower_zoom_levels(spark, run_dir, version):
    zarr_dir = run_dir / "zarr"
    write_external_zarr_group(
        zarr_dir / "tile_1_1_0.zarr", version, **build_class_arrays(0, "b")
    )
    write_external_zarr_group(
        zarr_dir / "tile_1_0_0.zarr", version, x=(["x"], np.arange(TILE_SIZE))
    )
    write_external_zarr_group(
        zarr_dir / "tile_2_0_0.zarr", version, **build_class_arrays(1, "finer")
    )
    write_external_zarr_group(
        zarr_dir / "tile_0_0_0.zarr",
        version,
        **build_class_arrays(2, "outdated", "classes"),
    )
    original_files = snapshot_files(zarr_dir, "tile_[12]_*/**/*")

    main(["post-process-zarr", "--run-dir", str(run_dir), "--base-zoom", "1"], spark)
    parent_tile = np.zeros((TILE_SIZE, TILE_SIZE), int)
    parent_tile[TILE_SIZE // 2 :, TILE_SIZE // 2 :] = (
        generate_traffic(0, 1)
        .reshape(TILE_SIZE // 2, 2, TILE_SIZE // 2, 2)
        .sum(axis=(1, 3))
    )
    stores = TileStores(spark, str(zarr_dir), TILE_SIZE)
    assert collect_pixel_rows(stores.read(0)) == expected_pixel_rows(
        0, 0, 0, parent_tile, ["b"]
    )
    assert tuple(stores.catalogue(0).select("dimension", "categories").first()) == (
        "Class",
        ["b"],
    )
    assert (zarr_dir / "tile_0_0_0.zarr/.zmetadata").exists() == (version == 2)
    assert snapshot_files(zarr_dir, "tile_[12]_*/**/*") == original_files
    assert spark.read.parquet(f"{run_dir}/skipped_stores").collect() == [
        ("tile_1_0_0.zarr", "no_data_array")
    ]
    assert sorted(run_dir.rglob("*.png")) == [
        run_dir / "png/0/0/0.png",
        run_dir / "png/1/1/0.png",
    ]


def test_level_with_sum_mismatch_is_not_written_and_stale_tile_is_cleared(
    spark, run_dir, monkeypatch
):
    for name in ("2_0_0", "1_1_1"):
        write_external_zarr_group(
            run_dir / f"zarr/tile_{name}.zarr",
            2,
            counts=(["band", "y", "x"], generate_traffic(0)),
        )
    original_packed = TileStores.packed
    monkeypatch.setattr(
        TileStores,
        "packed",
        lambda self, pixels_df: original_packed(
            self, pixels_df.filter("zoom = 1 OR gx > 3")
        ),
    )
    with pytest.raises(LevelSumMismatchError, match=r"zooms \[0\]"):
        post_process_zarr(spark, str(run_dir), 2)
    totals_df = (
        TileStores(spark, f"{run_dir}/zarr", TILE_SIZE)
        .read(0, 1)
        .groupBy("zoom", "tx", "category")
        .sum("hits")
    )
    assert totals_df.collect() == [(1, 0, None, generate_traffic(0).sum())]


def test_blosc_decodes_raw_splits_partial_blocks_and_uncompressed_frames():
    content = np.random.default_rng(0).integers(0, 2**16, 1300).astype("<i4").tobytes()
    assert blosc.decompress(build_blosc_frame(content, 4)) == content
    assert (
        blosc.decompress(struct.pack("<4B3I", 2, 1, 2, 4, len(content), 0, 0) + content)
        == content
    )
    with pytest.raises(ValueError, match="bit shuffling"):
        blosc.decompress(struct.pack("<4B3I", 2, 1, 4 | 1 << 5, 4, 8, 8, 0))
