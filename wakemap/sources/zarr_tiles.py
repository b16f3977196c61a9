"""Read and write counts as one Zarr store per tile, the layout used to exchange runs with array tools.

tile_Z_X_Y.zarr/counts/          dimensions band, y, x and category, south row first; int32 unless a count needs int64
tile_Z_X_Y.zarr/vessel_group/    categories present in the tile, in code-point order
tile_Z_X_Y.zarr/x/, y/           pixel centre coordinates, in Web-Mercator metres
tile_Z_X_Y.zarr/spatial_ref/     CRS and geotransform, stored as attributes
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakemap.formats import zarr
from wakemap.functions import grid
from wakemap.functions.columns import UNKNOWN_CATEGORY, expand_struct_once
from wakemap.functions.mercator import WEB_MERCATOR_WKT, WORLD_WIDTH_M
from wakemap.session import get_num_partitions
from wakemap.sources import files
from wakemap.sources.files import resolve_arrow_path
from wakemap.sources.zarr_group import ZarrGroup
from wakemap.sources.zarr_source import Tile, ZarrTileSource

CHUNK_PX = 256
CATEGORY_DIMENSION = "vessel_group"

_NARROW, _WIDE = np.dtype("<i4"), np.dtype("<i8")
_GRID_REFERENCE_ATTRS = ("grid_mapping", "coordinates")
_CHUNK_TYPE = pa.struct(
    {"hits": pa.int64(), "is_wide": pa.bool_(), "data": pa.binary()}
)


class TileStores:
    """A directory of per-tile Zarr stores. The constructor enables Python data source filter pushdown for the session."""

    def __init__(self, spark: SparkSession, path: str, tile_size: int = grid.TILE_SIZE):
        self.spark = spark
        self.path = path
        self.tile_size = tile_size
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(ZarrTileSource)

    def read(self, *zooms: int, tiles: Column | str = "true") -> DataFrame:
        """Read ``hits`` by tile, pixel and ``category``, opening only stores at the given zoom levels (all by default).

        ``tiles`` is an additional predicate on ``zoom``, ``tx`` and ``ty`` used to prune stores. The category is null
        for stores without categories. Stores with a ``problem`` in the ``catalogue`` are skipped.
        """
        return self._load("counts", zooms, tiles)

    def catalogue(self, *zooms: int) -> DataFrame:
        """List each store's ``name``, data ``array``, ``dtype`` and ``categories``, or its ``problem`` if invalid."""
        return self._load("stores", zooms)

    def packed(self, pixels: DataFrame) -> DataFrame:
        """Encode pixels with ``zoom`` and ``category`` as compressed chunks, each with the total ``hits`` actually encoded.

        Encoding is distributed by chunk, so even the densest tile only needs to collect compressed bytes when written.
        """
        chunk_size = min(CHUNK_PX, self.tile_size)
        row = F.col("row")
        column = F.col("column")

        @F.arrow_udf(from_arrow_type(_CHUNK_TYPE))
        def encode_chunks(chunks: pa.Array) -> pa.Array:
            return pa.array(
                [_encode_chunk(cells.values, chunk_size) for cells in chunks],
                _CHUNK_TYPE,
            )

        local_coords = {
            "row": self.tile_size - 1 - F.col("gy") % self.tile_size,
            "column": F.col("gx") % self.tile_size,
        }
        chunk_coords = {
            "chunk_y": grid.block_index(row, chunk_size),
            "chunk_x": grid.block_index(column, chunk_size),
        }
        group_keys = [*Tile._fields, "category", *chunk_coords]
        cell = F.struct(
            (row % chunk_size * chunk_size + column % chunk_size).alias("place"), "hits"
        )
        return (
            pixels.withColumns({**grid.pixel_to_tile(self.tile_size), **local_coords})
            .withColumns(chunk_coords)
            .repartition(get_num_partitions(self.spark), *group_keys)
            .groupBy(*group_keys)
            .agg(F.collect_list(cell).alias("cells"))
            .select(*group_keys, expand_struct_once(encode_chunks("cells")))
        )

    def write(
        self,
        chunks: DataFrame,
        overwrite_zooms: Iterable[int] = (),
        dimension: str = CATEGORY_DIMENSION,
    ) -> None:
        """Write chunks from ``packed`` to their tile stores. Any other stores at ``overwrite_zooms`` are emptied."""
        uri = files.get_qualified_uri(self.spark, self.path)
        tile_size = self.tile_size

        def write_store(key: tuple, rows: pa.Table) -> pa.Table:
            fs, base_dir = resolve_arrow_path(uri)
            tile = Tile(*(scalar.as_py() for scalar in key))
            tile_chunks = [row for row in rows.to_pylist() if row["data"]]
            ZarrGroup(fs, f"{base_dir}/{tile.store_name}").write(
                *_build_store_arrays(tile, tile_chunks, tile_size, dimension)
            )
            return pa.table({"chunks": [len(tile_chunks)]})

        if overwrite_zooms := tuple(overwrite_zooms):
            chunks = chunks.unionByName(
                self.catalogue(*overwrite_zooms).select(*Tile._fields),
                allowMissingColumns=True,
            )
        tiles = chunks.repartition(
            get_num_partitions(self.spark), *Tile._fields
        ).groupBy(*Tile._fields)
        tiles.applyInArrow(write_store, "chunks long").write.format("noop").mode(
            "append"
        ).save()

    def _load(
        self, table: str, zooms: tuple[int, ...], tiles: Column | str = "true"
    ) -> DataFrame:
        options = {
            "table": table,
            "tile_size": self.tile_size,
            "tasks": get_num_partitions(self.spark),
        }
        df = self.spark.read.load(
            files.get_qualified_uri(self.spark, self.path),
            ZarrTileSource.name(),
            **options,
        )
        df = df.where(tiles).where(F.col("zoom").isin(*zooms) if zooms else "true")
        # abs blocks further filter pushdown, so the DataFrame can safely be reused with different filters.
        return df.withColumns({name: F.abs(name) for name in Tile._fields})


def _encode_chunk(cells: pa.StructArray, chunk_size: int) -> dict:
    indices, hits = (field.to_numpy() for field in cells.flatten())
    chunk = np.zeros(
        chunk_size * chunk_size,
        _WIDE if hits.max() > np.iinfo(_NARROW).max else _NARROW,
    )
    chunk[indices] = hits
    return {
        "hits": int(chunk.sum(dtype=np.int64)),
        "is_wide": chunk.dtype == _WIDE,
        "data": zarr.pack(chunk),
    }


def _build_store_arrays(
    tile: Tile, chunks: list[dict], tile_size: int, dimension: str
) -> tuple[dict, dict]:
    """Build a store's array metadata and encoded chunks, omitting the category dimension if the tile has no categories."""
    chunk_size = min(CHUNK_PX, tile_size)
    dtype = _WIDE if any(chunk["is_wide"] for chunk in chunks) else _NARROW
    categories = [
        UNKNOWN_CATEGORY if chunk["category"] is None else chunk["category"]
        for chunk in chunks
    ]
    bands = {name: band for band, name in enumerate(sorted(set(categories)))}
    ndim = 4 if any(chunk["category"] is not None for chunk in chunks) else 3
    layout = (
        ("band", "y", "x", dimension),
        (1, tile_size, tile_size, len(bands)),
        (1, chunk_size, chunk_size, 1),
    )
    counts = zarr.ArrayMetadata(
        *(part[:ndim] for part in layout),
        dtype,
        dict.fromkeys(_GRID_REFERENCE_ATTRS, "spatial_ref"),
    )

    def cast_to_store_dtype(chunk: dict) -> bytes:
        if chunk["is_wide"] or dtype == _NARROW:
            return chunk["data"]
        return zarr.pack(
            counts._replace(dtype=_NARROW).unpack(chunk["data"]).astype(_WIDE)
        )

    chunk_indices = (
        (0, chunk["chunk_y"], chunk["chunk_x"], bands[name])[:ndim]
        for chunk, name in zip(chunks, categories)
    )
    arrays = {"counts": counts}
    encoded_chunks = {
        "counts": dict(zip(chunk_indices, map(cast_to_store_dtype, chunks)))
    }
    labels = (
        {dimension: (np.array(list(bands), zarr.TEXT_DTYPE), {})} if ndim == 4 else {}
    )
    for name, (values, attributes) in (
        labels | _build_georeference(tile, tile_size)
    ).items():
        arrays[name] = zarr.ArrayMetadata(
            (name,) * values.ndim, values.shape, values.shape, values.dtype, attributes
        )
        encoded_chunks[name] = {(0,) * values.ndim: zarr.pack(values)}
    return arrays, encoded_chunks


def _build_georeference(tile: Tile, size: int) -> dict[str, tuple[np.ndarray, dict]]:
    tile_m = WORLD_WIDTH_M / 2**tile.zoom
    west = tile.tx * tile_m - WORLD_WIDTH_M / 2
    south = WORLD_WIDTH_M / 2 - (tile.ty + 1) * tile_m
    pixel_m = tile_m / size
    centres = (np.arange(size) + 0.5) * pixel_m
    transform = " ".join(map(str, (west, pixel_m, 0, south, 0, pixel_m)))
    return {
        "x": (
            west + centres,
            {"standard_name": "projection_x_coordinate", "units": "m"},
        ),
        "y": (
            south + centres,
            {"standard_name": "projection_y_coordinate", "units": "m"},
        ),
        "spatial_ref": (
            np.zeros((), _WIDE),
            {"crs_wkt": WEB_MERCATOR_WKT, "GeoTransform": transform},
        ),
    }
