"""Bucketed count tables, from which lower zoom levels are aggregated without a shuffle.

The bucket key ``quad`` is a pixel's quadtree key with the last ``MAX_DEPTH`` digits removed. Pixels with a common
ancestor up to that many levels up share the same key. Spark knows that each bucket holds whole quads, so a task
aggregates the levels of its own bucket and writes them to the same bucket of the output table.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.pyramid import MAX_DEPTH
from wakemap.session import get_num_partitions
from wakemap.sources import files
from wakemap.sources.count_store import get_band_columns, get_value_column
from wakemap.sources.tables import COMPRESSION


class BucketedCounts:
    """A folder with the ``base`` and ``levels`` tables and their metadata, so no persistent metastore is needed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_base(
        self, pixels: DataFrame, zoom: int, buckets: int | None = None
    ) -> None:
        """Sum values per pixel and band into a new ``base`` table. Later steps need no further shuffle."""
        value_column = get_value_column(pixels)
        buckets = buckets or get_num_partitions(self.spark)
        totals = pixels.groupBy("gx", "gy", *get_band_columns(pixels)).agg(
            F.sum(value_column).alias(value_column)
        )
        quad = grid.morton_code(
            grid.ancestor_index("gx", MAX_DEPTH), grid.ancestor_index("gy", MAX_DEPTH)
        )
        self._write(
            "base",
            totals.withColumn("quad", quad).repartition(buckets, "quad"),
            zoom,
            buckets,
        )

    def levels(self, zooms: Iterable[int]) -> DataFrame:
        """Sum values per ``quad``, ``zoom``, pixel and band, for zooms up to ``MAX_DEPTH`` below the base zoom."""
        base = self.read("base")
        base_zoom = self._layout("base")["zoom"]
        zooms = list(zooms)
        if not max(base_zoom - MAX_DEPTH, 0) <= min(zooms) <= max(zooms) <= base_zoom:
            raise ValueError(
                f"a bucket holds zoom {base_zoom} and {MAX_DEPTH} levels below it, not all of {zooms}"
            )
        ancestors = (
            grid.ancestor_index(axis, base_zoom - F.col("zoom")).alias(axis)
            for axis in ("gx", "gy")
        )
        grouped = base.withColumn("zoom", F.explode(F.lit(zooms))).groupBy(
            "quad", "zoom", *ancestors, *get_band_columns(base)
        )
        return grouped.agg(F.sum(get_value_column(base)).alias(get_value_column(base)))

    def write_levels(self, zooms: Iterable[int]) -> DataFrame:
        """Write the ``levels`` table in one stage and return it. Its coarsest level can be another store's base."""
        layout = self._layout("base")
        self._write(
            "levels", self.levels(zooms), layout["zoom"], layout["buckets"], "zoom"
        )
        return self.read("levels")

    def read(self, table: str) -> DataFrame:
        """Read a table with its bucket spec, so grouping or joining on keys that include ``quad`` needs no shuffle."""
        layout = self._layout(table)
        location = self._location(table).replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_name() as temp_name:
            self.spark.sql(
                f"CREATE TABLE {temp_name} ({layout['columns']}) USING parquet "
                f"CLUSTERED BY (quad) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(temp_name)

    def _write(
        self, table: str, df: DataFrame, zoom: int, buckets: int, *leading_columns: str
    ) -> None:
        if files.exists(self.spark, f"{self.path}/{table}"):
            raise FileExistsError(f"{self.path} already holds its {table}")
        writer = df.write.bucketBy(buckets, "quad").sortBy(*leading_columns, "quad")
        with self._passing_name() as temp_name:
            writer.saveAsTable(
                temp_name,
                "parquet",
                path=self._location(table),
                compression=COMPRESSION,
            )
        layout = {
            "zoom": zoom,
            "buckets": buckets,
            "columns": ", ".join(map(" ".join, df.dtypes)),
        }
        files.create_json_atomic(self.spark, f"{self.path}/{table}.json", layout)

    def _layout(self, table: str) -> dict:
        return files.read_json(self.spark, f"{self.path}/{table}.json")

    def _location(self, table: str) -> str:
        """Return the table's absolute path, as the catalogue resolves relative paths against its warehouse."""
        return unquote(files.get_qualified_uri(self.spark, f"{self.path}/{table}"))

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only buckets named tables. Dropping an external table leaves its files and existing DataFrames intact.
        """
        temp_name = f"wakemap_{uuid.uuid4().hex}"
        try:
            yield temp_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_name}")
