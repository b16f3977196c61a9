"""Queries that ingest source tracks and maintain the track stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions.columns import label_to_category
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.operators import hulls, layout, simplify
from wakemap.operators.tracks import find_invalid_shapes, measure_valid_tracks
from wakemap.plans.export_tracks import write_in_degrees, write_shards
from wakemap.plans.merge import CurrentTracks
from wakemap.plans.preprocess import preprocess, preprocess_packages, preprocess_sources
from wakemap.queries import inputs
from wakemap.sources.deliveries import split_by_name
from wakemap.sources.hull_store import HullStore
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import clustered, read_table, get_table_path, write_table
from wakemap.sources.tracks import read_tracks

ZOOM_10_PIXEL_M = 38.0


def preprocess_wkb_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess ``raw_tracks`` (WKB in degrees) and return each stored track's extent and start point in metres."""
    store = inputs.build_track_store(spark, data_dir, "raw_tracks")
    return store.tracks().select(
        "record_id",
        "track_id",
        "vessel_group",
        "n_lines",
        "n_vertices",
        *EXTENT_COLUMNS,
        "start_x",
        "start_y",
    )


def preprocess_geoparquet_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess ``geo_tracks`` (GeoParquet already in metres) and return the stored tracks with planar lengths."""
    store = inputs.build_track_store(spark, data_dir, "geo_tracks")
    return store.tracks().selectExpr(
        "fid",
        "vessel_id",
        "vessel_group",
        "n_lines",
        "n_vertices",
        *EXTENT_COLUMNS,
        "planar_length AS planar_m",
    )


def preprocess_geopackage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the features of all GeoPackage files in ``track_packages`` and return the stored tracks."""
    store = preprocess_packages(
        spark, get_table_path(data_dir, "track_packages"), new_folder(spark, "tracks")
    )
    return store.tracks().select(
        "package_id",
        "fid",
        "source_epsg",
        "vessel_id",
        "vessel_group",
        "start_time",
        "n_lines",
        "n_vertices",
        *EXTENT_COLUMNS,
    )


def export_geoparquet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both track tables as one GeoParquet dataset in metres and return each track with its file metadata."""
    source_paths = {
        table: get_table_path(data_dir, table) for table in inputs.DEFAULT_CRS_BY_TABLE
    }
    store = preprocess_sources(
        spark, source_paths, new_folder(spark, "archive"), inputs.DEFAULT_CRS_BY_TABLE
    )
    return store.tracks_with_footers().selectExpr(
        "table_name",
        "coalesce(record_id, fid) AS row_id",
        "vessel_group",
        "if(substring(geometry, 2, 1) = X'02', 'LineString', 'MultiLineString') AS geometry_type",
        "n_vertices",
        *EXTENT_COLUMNS,
        "substring_index(file_path, '/', -1) AS path",
        "primary_column",
        "encoding",
        "int(substring_index(crs, ':', -1)) AS epsg",
        *(
            f"bbox[{index}] AS file_{column}"
            for index, column in enumerate(EXTENT_COLUMNS)
        ),
    )


def preprocess_first_files(
    spark: SparkSession, data_dir: str, max_files: int = 3
) -> DataFrame:
    """Preprocess only the first monthly files of ``raw_tracks``, as a cheap smoke test before a full run."""
    folder = new_folder(spark, "trial")
    split_by_name(
        read_table(spark, data_dir, "raw_tracks"), "source_file", f"{folder}/input"
    )
    store = preprocess(
        spark, f"{folder}/input", f"{folder}/store", first_files=max_files
    )
    return store.tracks().select(
        "record_id", "source_file", "n_vertices", *EXTENT_COLUMNS
    )


def validate_track_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each invalid geometry in both track tables, saving its bytes for inspection."""
    raw_tracks = inputs.tracks(
        spark, data_dir, "raw_tracks", "record_id"
    ).withColumnRenamed("record_id", "row_id")
    geo_tracks = inputs.tracks(spark, data_dir, "geo_tracks", "fid").withColumnRenamed(
        "fid", "row_id"
    )
    rejected = inputs.union_table_results(
        raw_tracks=find_invalid_shapes(raw_tracks),
        geo_tracks=find_invalid_shapes(geo_tracks),
    )
    written = write_table(
        clustered(rejected, ["table_name", "reason"]),
        new_folder(spark, "rejected-shapes"),
    )
    return written.select(
        "table_name", "row_id", "reason", F.length("rejected_shape").alias("n_bytes")
    )


def tracks_to_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``geo_tracks`` as lon/lat WKB for external tools and return each track's bounding box and end point."""
    tracks = inputs.read_tracks_with_attributes(spark, data_dir, "geo_tracks")
    written = write_in_degrees(tracks, new_folder(spark, "tracks-in-degrees"))
    return written.select(
        "fid", "n_vertices", "west", "south", "east", "north", "end_lon", "end_lat"
    )


def simplify_tracks(
    spark: SparkSession, data_dir: str, tolerance_m: float = ZOOM_10_PIXEL_M
) -> DataFrame:
    """Write simplified ``geo_tracks`` (default tolerance: one zoom-10 pixel) and return the retained vertices."""
    tracks = simplify.simplify_geometries(
        inputs.read_tracks_with_attributes(spark, data_dir, "geo_tracks"), tolerance_m
    )
    return simplify.explode_kept_vertices(
        write_table(tracks, new_folder(spark, "simplified-tracks")), "fid"
    )


def spatial_bucket_extents(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Bucket ``raw_tracks`` by the tile containing each bounding box centre and write an index of bucket extents."""
    extents = layout.bucket_extents(
        measure_valid_tracks(inputs.tracks(spark, data_dir, "raw_tracks")), zoom
    )
    return write_table(extents, new_folder(spark, "bucket-extents"))


def bucket_hull_index(
    spark: SparkSession, data_dir: str, zoom: int = 7, render_zoom: int = 10
) -> DataFrame:
    """Write bucketed ``geo_tracks`` with a convex hull index; count tiles intersecting each bucket's bbox and hull."""
    store = HullStore(spark, new_folder(spark, "hull-store"))
    store.write(inputs.read_tracks_with_attributes(spark, data_dir, "geo_tracks"), zoom)
    hull_index = hulls.with_tile_counts(
        store.hulls(), "bucket", Canvas.covering(inputs.ALL_WATERS, render_zoom)
    )
    return hull_index.select(
        "tx", "ty", "tracks", "hull_x", "hull_y", "box_tiles", "hull_tiles"
    )


def balanced_spatial_layout(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Write ``raw_tracks`` as equal-sized, spatially ordered shards with their extents; return each track's shard."""
    tracks = inputs.read_tracks_with_attributes(spark, data_dir, "raw_tracks")
    written = write_shards(tracks, "record_id", num_shards, new_folder(spark, "shards"))
    return written.select("record_id", "quadkey", "shard")


def upsert_track_store(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the monthly files of ``raw_tracks`` into a store and return the latest version of each track.

    The first batch is replayed at the end to simulate a duplicate scheduler run; the idempotent merge ignores it.
    """
    folder = new_folder(spark, "current-tracks")
    paths = split_by_name(
        read_table(spark, data_dir, "raw_tracks"),
        "source_file",
        f"{folder}/input",
        num_batches,
    )
    store = CurrentTracks(spark, f"{folder}/store")
    for path in [*paths, paths[0]]:
        store.merge(path, read_tracks(spark, path))
    category = label_to_category("vessel_group").alias("category")
    return store.tracks().select(
        "track_id", "record_id", "received_at", category, "n_vertices", *EXTENT_COLUMNS
    )
