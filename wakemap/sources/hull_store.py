"""A track store indexed by convex hulls, which prune diagonal shipping lanes far better than bounding boxes.

hull_store.json       bucket zoom level, schema, and whether the last write completed
tracks/bucket=N/      valid Web Mercator tracks, partitioned by the tile N = ty * 2^zoom + tx of their bbox centre
hulls/                each bucket's tile, track count, convex hull and extent
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.functions.planar import Rectangle, overlaps
from wakemap.operators.hulls import compute_convex_hulls, filter_intersecting_hulls
from wakemap.operators.layout import curve_position
from wakemap.operators.tracks import touching, reproject_valid_tracks
from wakemap.sources import files
from wakemap.sources.tables import read_paths, unique_column_name, write_table

# Limits the store to 65,536 buckets, few enough to list their directories and collect their IDs to the driver.
MAX_BUCKET_ZOOM = 8
# Padding for index lookups, so rounding errors cannot prune a bucket whose track just touches the query area.
_MARGIN_M = 1e-3


class HullStore:
    """A directory of tracks partitioned into spatial buckets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._description = f"{path}/hull_store.json"

    def exists(self) -> bool:
        """Return whether the directory contains a hull store, even an incomplete one."""
        return files.exists(self.spark, self._description)

    def write(self, tracks_df: DataFrame, zoom: int = 7) -> None:
        """Overwrite the store with the valid input tracks. Skewed buckets are split across multiple tasks."""
        if not 0 <= zoom <= MAX_BUCKET_ZOOM:
            raise ValueError(
                f"the zoom of the buckets must lie in 0..{MAX_BUCKET_ZOOM}, not {zoom}"
            )
        if not self.exists() and files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} is neither empty nor a hull store")
        grid_size = grid.tiles_per_side(zoom)
        valid_df = reproject_valid_tracks(tracks_df)
        bucket_col = unique_column_name(valid_df, "bucket")
        metadata = {
            "zoom": zoom,
            "bucket_column": bucket_col,
            "schema": valid_df.schema.jsonValue(),
        }
        files.write_json(self.spark, self._description, {**metadata, "complete": False})

        tx = grid.cell_x(F.expr("(xmin + xmax) / 2"), grid_size)
        ty = grid.cell_y(F.expr("(ymin + ymax) / 2"), grid_size)
        bucketed_df = valid_df.withColumn(bucket_col, ty * grid_size + tx).hint(
            "rebalance", bucket_col
        )
        sorted_df = bucketed_df.sortWithinPartitions(bucket_col, curve_position())
        written_df = write_table(
            sorted_df, f"{self.path}/tracks", bucket_col, replace=True
        )
        hulls_df = compute_convex_hulls(written_df, bucket_col).withColumnRenamed(
            bucket_col, "bucket"
        )
        tile_cols = {
            "tx": (F.col("bucket") % grid_size).cast("int"),
            "ty": grid.block_index("bucket", grid_size),
        }
        write_table(hulls_df.withColumns(tile_cols), f"{self.path}/hulls", replace=True)
        files.write_json(self.spark, self._description, {**metadata, "complete": True})

    def hulls(self) -> DataFrame:
        """Read the convex hull index."""
        return self.spark.read.parquet(f"{self.path}/hulls")

    def tracks(self, near: Rectangle | None = None) -> DataFrame:
        """Read all tracks, or those that may intersect ``near`` (in metres), pruning buckets by convex hull."""
        metadata = files.read_json(self.spark, self._description)
        if not metadata["complete"]:
            raise ValueError(f"the job that writes {self.path} has not finished")
        schema = StructType.fromJson(metadata["schema"])
        bucket_col = metadata["bucket_column"]
        if near is None:
            return read_paths(self.spark, schema, [f"{self.path}/tracks"]).drop(
                bucket_col
            )
        padded = Rectangle(
            near.xmin - _MARGIN_M,
            near.ymin - _MARGIN_M,
            near.xmax + _MARGIN_M,
            near.ymax + _MARGIN_M,
        )
        buckets = (
            filter_intersecting_hulls(self.hulls(), padded).select("bucket").collect()
        )
        partition_paths = [
            f"{self.path}/tracks/{bucket_col}={bucket}" for (bucket,) in buckets
        ]
        return read_paths(self.spark, schema, partition_paths).filter(
            overlaps(Rectangle(), near)
        )

    def tracks_in_tile(self, zoom: int, tx: int, ty: int) -> DataFrame:
        """Return exactly the tracks that intersect a tile at any zoom level, without clipping them."""
        tile_bounds = Canvas(zoom, tx, ty, tx, ty).in_metres()
        return touching(self.tracks(tile_bounds), tile_bounds)
