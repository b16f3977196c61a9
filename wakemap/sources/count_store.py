"""The count store: sparse pixel values partitioned by zoom and clustered by tile.

    zoom=6/part-*.parquet                a level written in a single write
    zoom=7/strip-00000/part-*.parquet    a level rendered strip by strip
    zoom=7/strip-00000/_committed.json   commit marker, written last; readers skip strips without it
    _pending.json                        levels whose totals are not yet validated; readers skip these too

Empty pixels and tiles take no space, and counts are 64-bit so that sums down to zoom 0 do not overflow.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wakemap.functions import grid
from wakemap.sources import files
from wakemap.sources.tables import COMPRESSION, read_paths, write_table

STRIPE_PX = 128

_COMMIT_MARKER = "_committed.json"
_PENDING_MARKER = "_pending.json"
_CLUSTERED_METADATA = {"clustered": True}


def get_value_column(pixels: DataFrame) -> str:
    """Return the name of the value column: ``hits`` for counts, ``coverage`` for anti-aliased lines."""
    return "coverage" if "coverage" in pixels.columns else "hits"


def get_band_columns(pixels: DataFrame) -> list[str]:
    """Return the columns that identify a band: ``category`` if present, otherwise none."""
    return [name for name in pixels.columns if name == "category"]


def to_bands(pixels: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalise pixels to ``category`` and ``value``. The category defaults to the name of the value column."""
    category = (
        F.col("category")
        if "category" in pixels.columns
        else F.lit(get_value_column(pixels))
    )
    return pixels.select(
        *extra_columns,
        "gx",
        "gy",
        category.alias("category"),
        F.col(get_value_column(pixels)).alias("value"),
    )


def cluster_by_tile(
    pixels: DataFrame, tile_size: int, *leading_columns: str
) -> DataFrame:
    """Add ``tx`` and ``ty``, then rebalance and sort pixels for writing by ``leading_columns`` and tile.

    Tiles are shuffled in stripes of rows, so that a dense tile is spread across several tasks.
    """
    stripes = pixels.withColumns(
        {**grid.pixel_to_tile(tile_size), "stripe": grid.block_index("gy", STRIPE_PX)}
    )
    # Packing both tile indices into one sort key lets Spark use radix sort.
    tile_key = F.expr("shiftleft(bigint(tx), 32) + ty")
    return (
        stripes.hint("rebalance", *leading_columns, "tx", "stripe")
        .drop("stripe")
        .sortWithinPartitions(*leading_columns, tile_key)
    )


def mark_clustered(pixels: DataFrame) -> DataFrame:
    """Mark pixels as spatially clustered within each partition, so that a store writes them without a shuffle."""
    return pixels.withMetadata("gx", _CLUSTERED_METADATA)


class CountStore:
    """Pixel values addressable by zoom and tile."""

    def __init__(self, spark: SparkSession, path: str, tile_size: int = grid.TILE_SIZE):
        self.spark = spark
        self.path = path
        self.tile_size = tile_size
        self._schema: StructType | None = None

    def zooms(self) -> list[int]:
        """Return the stored zoom levels, excluding pending ones."""
        written = {
            int(name.removeprefix("zoom="))
            for name in files.list_names(self.spark, self.path, "zoom=*")
        }
        return sorted(written - self._pending())

    @property
    def schema(self) -> StructType:
        """The schema of the DataFrame returned by ``read``."""
        return self._schema or self.read().schema

    def read(self, *zooms: int, pending: bool = False) -> DataFrame:
        """Read the given levels (default: all) without listing or opening any others.

        Requested levels that are uncommitted are skipped unless ``pending`` is true.
        """
        selected_zooms = sorted(
            set(zooms or self.zooms()) - (set() if pending else self._pending())
        )
        folders = [
            folder for zoom in selected_zooms for folder in self._readable_folders(zoom)
        ]
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is None and not folders:
            raise FileNotFoundError(
                f"{self.path} holds no finished counts of zoom {zooms}"
            )
        if self._schema is None:
            self._schema = reader.parquet(*folders).schema
        return (
            reader.schema(self._schema).parquet(*folders)
            if folders
            else read_paths(self.spark, self._schema, [])
        )

    def read_tile(self, zoom: int, tx: int, ty: int) -> DataFrame:
        """Read one tile. Parquet statistics let the scan skip the others."""
        return self.read(zoom).filter((F.col("tx") == tx) & (F.col("ty") == ty))

    def write_level(self, pixels: DataFrame, zoom: int) -> None:
        """Overwrite and commit one level, leaving the others untouched."""
        write_table(
            self._arranged(pixels.drop("zoom")), self.level_folder(zoom), replace=True
        )
        self.commit_levels([zoom])

    def write_levels(self, pixels: DataFrame) -> None:
        """Overwrite the levels present in the ``zoom`` column in one job, using dynamic partition overwrite."""
        writer = self._arranged(pixels, "zoom").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy="zoom", compression=COMPRESSION
        )

    def hold_levels(self, zooms: Iterable[int]) -> None:
        """Mark levels as pending, hiding them from readers until they are committed."""
        files.replace_json_atomic(
            self.spark,
            f"{self.path}/{_PENDING_MARKER}",
            {"zooms": sorted(self._pending().union(zooms))},
        )

    def commit_levels(self, zooms: Iterable[int]) -> None:
        """Make pending levels visible to readers."""
        if (remaining := (pending := self._pending()).difference(zooms)) != pending:
            files.replace_json_atomic(
                self.spark,
                f"{self.path}/{_PENDING_MARKER}",
                {"zooms": sorted(remaining)},
            )

    def write_empty_levels(self, template: DataFrame, zooms: Iterable[int]) -> None:
        """Overwrite levels with empty data, since ``write_levels`` only replaces levels that have rows."""
        for zoom in zooms:
            self.write_level(read_paths(self.spark, template.schema, []), zoom)

    def write_strip(self, pixels: DataFrame, zoom: int, strip_index: int) -> DataFrame:
        """Write one strip of a level, overwriting any incomplete attempt, and return the written data."""
        return write_table(
            self._arranged(pixels), self._strip_folder(zoom, strip_index), replace=True
        )

    def commit_strip(self, zoom: int, strip_index: int, metadata: dict) -> None:
        """Make a written strip visible to readers, storing ``metadata`` for ``committed_strips``."""
        files.create_json_atomic(
            self.spark,
            f"{self._strip_folder(zoom, strip_index)}/{_COMMIT_MARKER}",
            metadata,
        )

    def committed_strips(self, zoom: int) -> list[dict]:
        """Return the commit metadata of a level's strips, which are committed in index order."""
        commits = []
        while files.exists(
            self.spark,
            marker := f"{self._strip_folder(zoom, len(commits))}/{_COMMIT_MARKER}",
        ):
            commits.append(files.read_json(self.spark, marker))
        return commits

    def level_folder(self, zoom: int) -> str:
        return f"{self.path}/zoom={zoom}"

    def _pending(self) -> set[int]:
        path = f"{self.path}/{_PENDING_MARKER}"
        return set(
            files.read_json(self.spark, path)["zooms"]
            if files.exists(self.spark, path)
            else ()
        )

    def _strip_folder(self, zoom: int, strip_index: int) -> str:
        return f"{self.level_folder(zoom)}/strip-{strip_index:05}"

    def _readable_folders(self, zoom: int) -> list[str]:
        if files.list_names(self.spark, self.level_folder(zoom), "strip-*"):
            return [
                self._strip_folder(zoom, strip_index)
                for strip_index in range(len(self.committed_strips(zoom)))
            ]
        return (
            [self.level_folder(zoom)]
            if files.exists(self.spark, self.level_folder(zoom))
            else []
        )

    def _arranged(self, pixels: DataFrame, *partition_columns: str) -> DataFrame:
        selected = pixels.select(
            "gx",
            "gy",
            *get_band_columns(pixels),
            get_value_column(pixels),
            *partition_columns,
        )
        if selected.schema["gx"].metadata == _CLUSTERED_METADATA:
            clustered = selected.withMetadata("gx", {}).withColumns(
                grid.pixel_to_tile(self.tile_size)
            )
        else:
            clustered = cluster_by_tile(selected, self.tile_size, *partition_columns)
        data_fields = [field for field in clustered.schema if field.name != "zoom"]
        self._schema = StructType([*data_fields, StructField("zoom", IntegerType())])
        return clustered
