"""A tile-to-file index that keeps read cost proportional to the size of the requested tiles.

Each entry has ``zoom``, ``tx``, ``ty``, a row count (``rows``) and ``files``, with paths relative to the directory root.
"""

import posixpath
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakemap.operators.joins import lookup_join
from wakemap.sources.count_store import CountStore
from wakemap.sources.tables import read_paths, write_table

TILE = ["zoom", "tx", "ty"]
ENTRY_SCHEMA = "zoom int, tx int, ty int, rows bigint, files array<string>"

# Above MAX_NAMED_TILES tiles, entire zoom levels are scanned and joined.
# Above MAX_PUSHED_TILES tiles in one zoom level, their files are read without predicate pushdown.
MAX_NAMED_TILES = 8192
MAX_PUSHED_TILES = 256


class TileDirectory(NamedTuple):
    """Index ``entries`` for the count files under ``root``, with the ``schema`` of the rows returned by ``read``."""

    root: str
    entries: DataFrame
    schema: StructType

    def read(self, selected_entries: DataFrame) -> DataFrame:
        """Read the selected entries' pixels. Only their files are opened, and Parquet skips other tiles' pages."""
        spark = selected_entries.sparkSession
        join_keys = ["tx", "ty", "file"]
        arrow_entries = (
            selected_entries.select(*TILE, "files").limit(MAX_NAMED_TILES + 1).toArrow()
        )
        if not arrow_entries.num_rows:
            return read_paths(spark, self.schema, [])
        if arrow_entries.num_rows > MAX_NAMED_TILES:
            folders = (
                selected_entries.select(F.explode("files"))
                .select(F.regexp_replace("col", "/[^/]*$", ""))
                .distinct()
            )
            df = lookup_join(
                self._scan({folder for (folder,) in folders.collect()}),
                _places(selected_entries),
                join_keys,
            )
        else:
            batches = _batch_tiles_by_zoom(arrow_entries.sort_by("zoom").to_pylist())
            scans = (
                self._scan({file for tile in batch for file in tile["files"]}).filter(
                    _build_tile_filter(batch)
                )
                for batch in batches
            )
            df = reduce(DataFrame.union, scans).join(
                F.broadcast(_places(spark.createDataFrame(arrow_entries))), join_keys
            )
        return df.select(self.schema.names)

    def _scan(self, paths: set[str]) -> DataFrame:
        file_schema = StructType(
            [field for field in self.schema if field.name != "zoom"]
        )
        df = read_paths(
            self.entries.sparkSession,
            file_schema,
            [posixpath.join(self.root, path) for path in paths],
        )
        return df.withColumn("file", _store_relative_path("_metadata.file_path"))


def build_directory_entries(
    store: CountStore, *zooms: int, prefix: str = ""
) -> DataFrame:
    """Index a store's tiles by scanning two small columns. ``prefix`` is the store's path relative to the root."""
    counts = store.read(*zooms)
    if not len(counts._jdf.inputFiles()):
        return read_paths(store.spark, ENTRY_SCHEMA, [])
    counts_by_file = counts.groupBy(*TILE, F.col("_metadata.file_path")).count()
    file = F.concat(
        F.lit(posixpath.join(prefix, "zoom=")), _store_relative_path("file_path")
    )
    return counts_by_file.groupBy(*TILE).agg(
        F.sum("count").alias("rows"), F.sort_array(F.collect_list(file)).alias("files")
    )


def write_directory(store: CountStore) -> TileDirectory:
    """Write the tile directory for all zoom levels into the store. Call again whenever a level is rewritten."""
    write_table(build_directory_entries(store), f"{store.path}/directory", replace=True)
    return read_directory(store)


def read_directory(store: CountStore) -> TileDirectory:
    """Read the tile directory written by ``write_directory``."""
    return TileDirectory(
        store.path,
        read_paths(store.spark, ENTRY_SCHEMA, [f"{store.path}/directory"]),
        store.schema,
    )


def _store_relative_path(path: str) -> Column:
    return F.substring_index(path, "zoom=", -1)


def _places(entries: DataFrame) -> DataFrame:
    """Explode entries into (tile, file) join keys. Both are needed, as a file may hold a stale copy of a selected tile."""
    return entries.select(*TILE, F.explode("files").alias("file")).withColumn(
        "file", _store_relative_path("file")
    )


def _batch_tiles_by_zoom(tiles: list[dict]) -> list[list[dict]]:
    """Batch zoom-sorted tiles into as few scans as possible, merging levels only while the filter can be pushed down."""
    batches = []
    for level_tiles in (list(group) for _, group in groupby(tiles, itemgetter("zoom"))):
        if batches and len(batches[-1]) + len(level_tiles) <= MAX_PUSHED_TILES:
            batches[-1] += level_tiles
        else:
            batches.append(level_tiles)
    return batches


def _build_tile_filter(tiles: list[dict]) -> Column:
    """Build a tile filter from equality predicates, since Parquet's page index only uses the min and max of an IN list."""
    if len(tiles) > MAX_PUSHED_TILES:
        return F.lit(True)
    return F.expr(
        " OR ".join(f"(tx = {tile['tx']} AND ty = {tile['ty']})" for tile in tiles)
    )
