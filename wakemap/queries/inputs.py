"""Table readers and bounding boxes shared by the built-in jobs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Box
from wakemap.functions.columns import label_to_category
from wakemap.functions.mercator import Crs
from wakemap.operators import pyramid
from wakemap.operators.regions import filter_valid_regions
from wakemap.operators.tracks import GEOMETRY
from wakemap.plans.preprocess import preprocess
from wakemap.sources.cells import get_valid_cells
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_table, rebalance_scan, get_table_path
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import read_tracks

ALL_WATERS = Box(-174, 11, -60, 51.5)
MAINLAND = Box(-125, 24, -66, 49)
HARBOUR = Box(-74.05, 40.65, -74.00, 40.70)

DEFAULT_CRS_BY_TABLE = {"raw_tracks": Crs.NAD83, "geo_tracks": Crs.MERCATOR}

STORED_ZOOM = 7
STORED_ZOOMS = range(STORED_ZOOM + 1)


def tracks(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a track table's geometry and the given columns; ``category`` is derived from ``vessel_group``."""
    df = read_tracks_with_attributes(spark, data_dir, table)
    return rebalance_scan(
        df.withColumn("category", label_to_category("vessel_group")).select(
            *columns, GEOMETRY
        )
    )


def read_tracks_with_attributes(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a track table with all its columns."""
    return read_tracks(
        spark, get_table_path(data_dir, table), DEFAULT_CRS_BY_TABLE[table]
    )


def build_track_store(spark: SparkSession, data_dir: str, table: str) -> TrackStore:
    """Preprocess a track table into a new track store."""
    return preprocess(
        spark,
        get_table_path(data_dir, table),
        new_folder(spark, "tracks"),
        assumed_crs=DEFAULT_CRS_BY_TABLE[table],
    )


def union_table_results(**results: DataFrame) -> DataFrame:
    """Union per-table results into one DataFrame, labelling each row with its ``table_name``."""
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``map_regions``."""
    return filter_valid_regions(read_table(spark, data_dir, "map_regions"))


def read_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid cells of ``tile_cells`` at the stored pyramid's base zoom."""
    return get_valid_cells(read_table(spark, data_dir, "tile_cells"), STORED_ZOOM)


def read_stored_counts(
    spark: SparkSession, data_dir: str, zoom: int = STORED_ZOOM
) -> DataFrame:
    """Return ``hits`` per pixel and category at one zoom level.

    Earlier runs rasterised different tracks, so cells are summed across runs.
    """
    cells = pyramid.to_ancestor_pixels(
        read_stored_cells(spark, data_dir), STORED_ZOOM - zoom
    )
    return cells.groupBy("gx", "gy", "category").agg(F.sum("hits").alias("hits"))


def read_stored_totals(
    spark: SparkSession, data_dir: str, zoom: int = STORED_ZOOM
) -> DataFrame:
    """Return the ``total`` of each occupied pixel at one zoom level."""
    return pyramid.sum_pixel_totals(
        pyramid.to_ancestor_pixels(
            read_stored_cells(spark, data_dir), STORED_ZOOM - zoom
        )
    )


def read_stored_count_levels(
    spark: SparkSession, data_dir: str, zooms: Iterable[int] = STORED_ZOOMS
) -> DataFrame:
    """Roll up ``read_stored_counts`` to each of the given zoom levels."""
    return pyramid.levels(
        read_stored_counts(spark, data_dir), STORED_ZOOM, zooms, "category"
    )


def read_stored_total_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ``read_stored_totals`` to every zoom level."""
    return pyramid.levels(
        read_stored_totals(spark, data_dir), STORED_ZOOM, STORED_ZOOMS, value="total"
    )
