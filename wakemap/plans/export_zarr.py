"""Export one zoom level of a run for array tools, as a self-describing Zarr (version 2) group.

counts/         values by category, row and column over the whole map, northernmost row first
category/       the name of each band, in code-point order
x/, y/          the centre of each column and row, in Web-Mercator metres
spatial_ref/    the CRS and the geotransform, as attributes
.zmetadata      consolidated metadata, written last
"""

import struct
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.functions.mercator import WEB_MERCATOR_WKT, WORLD_WIDTH_M
from wakemap.operators.joins import table_join
from wakemap.operators.numbering import numbered
from wakemap.session import get_num_partitions
from wakemap.sources import files
from wakemap.sources.count_store import to_bands
from wakemap.sources.file_sink import publish_files, write_files
from wakemap.sources.run_folder import RunFolder

CHUNK_PX = 256
NAMES_PER_CHUNK = 1024
COORDINATES_PER_CHUNK = 65_536


def export_zarr(run: RunFolder, zoom: int, chunk_px: int = CHUNK_PX) -> DataFrame:
    """Write a level to ``zarr/zoom_Z.zarr`` in its run folder, and return one row per chunk of values.

    Chunks without traffic are omitted and read as 0. A rerun zeroes out chunks that no longer have traffic.
    """
    group_path = f"zarr/zoom_{zoom}.zarr"
    pixels = to_bands(run.counts.read(zoom))
    dtype = "<f8" if dict(pixels.dtypes)["value"] == "double" else "<i8"
    map_px = grid.pixels_per_side(zoom, run.counts.tile_size)
    bands, band_count = numbered(
        pixels.select("category").distinct(), "band", "category"
    )
    bands = bands.withColumn("band", F.col("band") - 1)

    path = F.format_string(
        f"{group_path}/counts/%d.%d.%d", "band", "chunk_y", "chunk_x"
    )
    chunks = (
        _encode_chunks(table_join(pixels, bands, ["category"]), chunk_px, dtype)
        .withColumn("path", path)
        .drop("band")
    )
    empty_chunk = F.lit(zlib.compress(np.zeros(chunk_px**2, dtype)))
    index = publish_files(
        chunks,
        "chunk",
        run.path,
        f"{group_path}/counts",
        empty_chunk,
        f"{group_path}_index",
    )
    write_files(
        _encode_coordinate_chunks(bands, map_px, group_path),
        "chunk",
        run.path,
        f"{group_path}_axes",
    )

    metadata = _metadata(band_count, map_px, chunk_px, dtype)
    for name, content in {
        **metadata,
        ".zmetadata": {"zarr_consolidated_format": 1, "metadata": metadata},
    }.items():
        files.write_json(run.spark, f"{run.path}/{group_path}/{name}", content)
    return index.drop("error")


def _encode_chunks(pixels: DataFrame, chunk_px: int, dtype: str) -> DataFrame:
    key_cols = ["category", "band", "chunk_x", "chunk_y"]

    def encode_chunk(rows: pa.Table) -> pa.Table:
        chunk = np.zeros((chunk_px, chunk_px), dtype)
        chunk[rows["gy"].to_numpy() % chunk_px, rows["gx"].to_numpy() % chunk_px] = (
            rows["value"].to_numpy()
        )
        summary = {"pixels": [rows.num_rows], "value_sum": [float(chunk.sum())]}
        return pa.table(
            {
                **{name: rows[name][:1] for name in key_cols},
                **summary,
                "chunk": [zlib.compress(chunk, 1)],
            }
        )

    schema = "category string, band bigint, chunk_x int, chunk_y int, pixels bigint, value_sum double, chunk binary"
    return (
        pixels.withColumns(
            {
                "chunk_x": grid.block_index("gx", chunk_px),
                "chunk_y": grid.block_index("gy", chunk_px),
            }
        )
        .repartition(get_num_partitions(pixels.sparkSession), *key_cols)
        .groupBy(*key_cols)
        .applyInArrow(encode_chunk, schema)
    )


def _encode_coordinate_chunks(
    bands: DataFrame, map_px: int, group_path: str
) -> DataFrame:
    """Return a ``path`` and encoded ``chunk`` for each chunk of the three coordinate arrays."""
    chunk_size = min(map_px, COORDINATES_PER_CHUNK)

    def encode_names(names: list[str]) -> bytes:
        encoded = [name.encode() for name in names] + [b""] * (
            NAMES_PER_CHUNK - len(names)
        )
        return struct.pack("<I", len(encoded)) + b"".join(
            struct.pack("<I", len(name)) + name for name in encoded
        )

    def compute_eastings(chunk_id: int) -> np.ndarray:
        return (
            (chunk_id * chunk_size + np.arange(chunk_size) + 0.5) / map_px - 0.5
        ) * WORLD_WIDTH_M

    def encode_axis(
        axis: str, df: DataFrame, col_name: str, encode: Callable
    ) -> DataFrame:
        def compress(values: pa.Array) -> pa.Array:
            return pa.array(
                [zlib.compress(encode(value), 1) for value in values.to_pylist()],
                pa.binary(),
            )

        return df.select(
            F.format_string(f"{group_path}/{axis}/%d", "id"),
            F.arrow_udf(compress, "binary")(col_name),
        )

    sorted_names = F.sort_array(F.collect_list(F.struct("band", "category")))[
        "category"
    ].alias("names")
    names_by_chunk = bands.groupBy(
        grid.block_index("band", NAMES_PER_CHUNK).alias("id")
    ).agg(sorted_names)
    chunk_ids = bands.sparkSession.range(-(-map_px // chunk_size))
    x_chunks = encode_axis("x", chunk_ids, "id", compute_eastings)
    y_chunks = encode_axis(
        "y", chunk_ids, "id", lambda chunk_id: -compute_eastings(chunk_id)
    )
    return (
        encode_axis("category", names_by_chunk, "names", encode_names)
        .union(x_chunks)
        .union(y_chunks)
        .toDF("path", "chunk")
    )


def _metadata(
    band_count: int, map_px: int, chunk_px: int, dtype: str
) -> dict[str, dict]:
    metadata = {".zgroup": {"zarr_format": 2}, ".zattrs": {}}

    def add_array(
        name: str,
        axes: dict[str, tuple[int, int]],
        array_dtype: str,
        attributes: dict,
        **overrides,
    ) -> None:
        layout = {
            "shape": [size for size, _ in axes.values()],
            "chunks": [chunk for _, chunk in axes.values()],
        }
        defaults = {
            "order": "C",
            "compressor": {"id": "zlib", "level": 1},
            "filters": None,
            "fill_value": None,
        }
        metadata[f"{name}/.zarray"] = {
            "zarr_format": 2,
            "dtype": array_dtype,
            **layout,
            **defaults,
            **overrides,
        }
        metadata[f"{name}/.zattrs"] = {"_ARRAY_DIMENSIONS": list(axes), **attributes}

    counts_axes = {
        "category": (band_count, 1),
        "y": (map_px, chunk_px),
        "x": (map_px, chunk_px),
    }
    add_array(
        "counts",
        counts_axes,
        dtype,
        {"grid_mapping": "spatial_ref", "coordinates": "spatial_ref"},
        fill_value=0,
    )
    add_array(
        "category",
        {"category": (band_count, NAMES_PER_CHUNK)},
        "|O",
        {},
        filters=[{"id": "vlen-utf8"}],
    )
    for axis in "xy":
        axis_attributes = {
            "standard_name": f"projection_{axis}_coordinate",
            "units": "m",
        }
        add_array(
            axis,
            {axis: (map_px, min(map_px, COORDINATES_PER_CHUNK))},
            "<f8",
            axis_attributes,
        )
    transform = " ".join(
        map(
            str,
            (
                -WORLD_WIDTH_M / 2,
                WORLD_WIDTH_M / map_px,
                0,
                WORLD_WIDTH_M / 2,
                0,
                -WORLD_WIDTH_M / map_px,
            ),
        )
    )
    add_array(
        "spatial_ref",
        {},
        "<i8",
        {"crs_wkt": WEB_MERCATOR_WKT, "GeoTransform": transform},
        fill_value=0,
    )
    return metadata
