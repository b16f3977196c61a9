"""The ``zarr_tiles`` Spark data source: a directory with one Zarr store ``tile_{zoom}_{tx}_{ty}.zarr`` per tile.

Filters on ``zoom``, ``tx`` and ``ty`` are pushed down to prune stores by name, without opening them. The remaining
stores are distributed across partitions, and each task holds one chunk in memory at a time. The options are:

    path        URI of the directory
    table       "counts" for the positive array elements, or "stores" for one row per store
    tile_size   tile width and height in pixels
    tasks       minimum number of partitions, capped at the number of stores

Spark 4.1 reuses the partitions from the most recent filter pushdown for all scans of a loaded DataFrame. Reload the
source for each filter, or use ``TileStores``, which handles this.
"""

import operator
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wakemap.formats.zarr import ArrayMetadata
from wakemap.sources.files import resolve_arrow_path
from wakemap.sources.zarr_group import ZarrGroup

MAX_STORES_PER_TASK = 64

_STORE_NAME_PATTERN = re.compile(
    r"tile_(0|[1-9][0-9]?)_(0|[1-9][0-9]{0,8})_(0|[1-9][0-9]{0,8})\.zarr"
)
_TILE_FIELDS = dict.fromkeys(("zoom", "tx", "ty"), pa.int32())
_METADATA_FIELDS = dict.fromkeys(
    ("name", "problem", "array", "dtype", "dimension"), pa.string()
)
_TABLE_SCHEMAS = {
    "counts": pa.schema(
        {
            **_TILE_FIELDS,
            "gx": pa.int64(),
            "gy": pa.int64(),
            "category": pa.string(),
            "hits": pa.int64(),
        }
    ),
    "stores": pa.schema(
        {**_TILE_FIELDS, **_METADATA_FIELDS, "categories": pa.list_(pa.string())}
    ),
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
}


class Tile(NamedTuple):
    """The zoom level and coordinates of a map tile."""

    zoom: int
    tx: int
    ty: int

    @property
    def store_name(self) -> str:
        return f"tile_{self.zoom}_{self.tx}_{self.ty}.zarr"


class _StoreContent(NamedTuple):
    """Metadata of a store's counts array and optional category dimension. ``problem`` is set if the store is invalid."""

    problem: str | None
    name: str | None = None
    array: ArrayMetadata | None = None
    dimension: str | None = None
    categories: list[str] | None = None


class ZarrTileSource(datasource.DataSource):
    """Zarr tile source. Register with ``spark.dataSource.register``; requires ``spark.sql.python.filterPushdown.enabled``."""

    @classmethod
    def name(cls) -> str:
        return "zarr_tiles"

    def schema(self) -> StructType:
        return from_arrow_schema(_TABLE_SCHEMAS[self.options.get("table", "counts")])

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        options = self.options
        sizes = int(options.get("tile_size", 1024)), int(options.get("tasks", 1))
        return _TileReader(options["path"], options.get("table", "counts"), *sizes)


class _TileReader(datasource.DataSourceReader):
    def __init__(self, uri: str, table: str, tile_size: int, tasks: int):
        self.uri = uri
        self.table = table
        self.tile_size = tile_size
        self.tasks = tasks
        self.filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = [
            pred
            for pred in filters
            if type(pred) in _COMPARISONS and pred.attribute[0] in _TILE_FIELDS
        ]
        return [pred for pred in filters if pred not in self.filters]

    def partitions(self) -> list[datasource.InputPartition]:
        fs, base_dir = resolve_arrow_path(self.uri)
        entries = fs.get_file_info(
            pyarrow.fs.FileSelector(base_dir, allow_not_found=True)
        )
        matches = filter(
            None,
            (
                _STORE_NAME_PATTERN.fullmatch(entry.base_name)
                for entry in entries
                if not entry.is_file
            ),
        )
        tiles = sorted(
            filter(
                self._is_wanted, (Tile(*map(int, match.groups())) for match in matches)
            )
        )
        num_partitions = max(
            1, min(self.tasks, len(tiles)), -(-len(tiles) // MAX_STORES_PER_TASK)
        )
        # Assign tiles round-robin to spread a harbour's dense tiles across partitions and reduce skew.
        return [
            datasource.InputPartition(list(map(tuple, tiles[i::num_partitions])))
            for i in range(num_partitions)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        fs, base_dir = resolve_arrow_path(self.uri)
        for tile in map(Tile._make, partition.value):
            group = ZarrGroup(fs, f"{base_dir}/{tile.store_name}")
            content = _inspect_store(group, self.tile_size)
            if self.table == "stores":
                yield _build_store_row(tile, content)
            elif not content.problem:
                yield from (
                    _chunk_to_pixels(tile, content, *chunk)
                    for chunk in group.chunks(content.name, content.array)
                )

    def _is_wanted(self, tile: Tile) -> bool:
        filter_results = (
            _COMPARISONS[type(pred)](getattr(tile, pred.attribute[0]), pred.value)
            for pred in self.filters
        )
        return max(tile.tx, tile.ty) < 2 ** tile.zoom and all(filter_results)


def _inspect_store(group: ZarrGroup, tile_size: int) -> _StoreContent:
    """Find and validate the data array: ``counts`` if present, otherwise the first non-coordinate array.

    The array may have at most one category dimension besides ``y`` and ``x``.
    """
    try:
        arrays = group.arrays()
    except (KeyError, TypeError, ValueError):
        return _StoreContent("broken_metadata")
    coord_names = (
        array.attributes.get("coordinates", "").split() + [*array.dims]
        for array in arrays.values()
    )
    data_vars = sorted(
        arrays.keys() - {"spatial_ref"}.union(*coord_names),
        key=lambda name: (name != "counts", name),
    )
    if not data_vars:
        return _StoreContent("no_data_array")
    array = arrays[data_vars[0]]
    sizes = dict(zip(array.dims, array.shape))
    spatial_shape = [sizes.pop(axis, None) for axis in "yx"]
    category_dims = [
        dim
        for dim, size in sizes.items()
        if size != 1 or (dim in arrays and arrays[dim].dtype.kind in "OUS")
    ]
    if (
        spatial_shape != [tile_size] * 2
        or len(category_dims) > 1
        or array.dtype.kind not in "iuf"
    ):
        return _StoreContent("no_tile_of_counts", data_vars[0], array)
    dimension = next(
        iter(
            category_dims or [dim for dim in sizes if dim in arrays and dim != "band"]
        ),
        None,
    )
    if dimension is None:
        return _StoreContent(None, data_vars[0], array)
    labels = (
        group.labels(dimension, arrays[dimension])
        if dimension in arrays
        else map(str, range(sizes[dimension]))
    )
    return _StoreContent(None, data_vars[0], array, dimension, list(labels))


def _build_store_row(tile: Tile, content: _StoreContent) -> pa.RecordBatch:
    metadata = (
        tile.store_name,
        content.problem,
        content.name,
        content.array and content.array.dtype.name,
    )
    row = (*tile, *metadata, content.dimension, content.categories)
    return pa.record_batch([[value] for value in row], schema=_TABLE_SCHEMAS["stores"])


def _chunk_to_pixels(
    tile: Tile, content: _StoreContent, origin: np.ndarray, chunk: np.ndarray
) -> pa.RecordBatch:
    """Convert a chunk's counts of at least 1 to pixel rows, truncating to integers. Stores order rows south to north."""
    hit_indices = np.unravel_index(np.flatnonzero(chunk >= 1), chunk.shape)
    coords = {
        dim: offset + indices
        for dim, offset, indices in zip(
            content.array.dims, origin, hit_indices, strict=True
        )
    }
    tile_size = content.array.shape[content.array.dims.index("x")]
    num_rows = len(hit_indices[0])
    bands = coords.get(content.dimension, np.zeros(num_rows, int))
    columns = [
        *(np.full(num_rows, value, np.int32) for value in tile),
        tile.tx * tile_size + coords["x"],
        tile.ty * tile_size + tile_size - 1 - coords["y"],
        pa.array(content.categories or [None], pa.string()).take(bands),
        chunk[hit_indices].astype(np.int64),
    ]
    return pa.record_batch(columns, schema=_TABLE_SCHEMAS["counts"])
