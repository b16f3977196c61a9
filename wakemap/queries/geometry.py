"""Track geometry queries: vertices, segments, bounds, and spatial joins with tiles, regions and gates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Box, Canvas
from wakemap.functions import grid, mercator
from wakemap.functions.columns import label_to_category
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.operators import area_grid, gates, layout, regions, tiling, tracks
from wakemap.operators.distinct_vessels import vessels_per_tile
from wakemap.operators.flows import compute_flow_matrix
from wakemap.operators.raster import with_end_pixels
from wakemap.operators.tiles import with_georeference
from wakemap.operators.versions import VERSION_ORDER
from wakemap.queries import inputs
from wakemap.queries.inputs import ALL_WATERS, HARBOUR
from wakemap.sources.tables import read_table

TRACK_TABLES = ("raw_tracks", "geo_tracks")
MIN_LENGTH_M = 0.01
NORTHERN_EQUAL_AREA = Crs("EPSG:6931")


def track_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex of ``raw_tracks`` in both source degrees and Web Mercator metres."""
    vertices = tracks.vertices(
        inputs.tracks(spark, data_dir, "raw_tracks", "record_id"), Crs.NAD83
    )
    lon_lat_vertices = vertices.withColumnsRenamed({"x": "lon", "y": "lat"})
    return lon_lat_vertices.withColumns(
        {"x": mercator.lon_to_x("lon"), "y": mercator.lat_to_y("lat")}
    )


def track_segments(spark: SparkSession, data_dir: str, zoom: int = 10) -> DataFrame:
    """Return every segment of ``raw_tracks`` with its endpoint pixels, pixel step count and ground length."""
    segments = tracks.extract_ground_segments(
        inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    )
    return with_end_pixels(segments, grid.pixels_per_side(zoom)).select(
        "record_id",
        "line_no",
        "segment_no",
        "gx0",
        "gy0",
        "gx1",
        "gy1",
        "n_steps",
        "ground_m",
    )


def tracks_in_box(spark: SparkSession, data_dir: str, box: Box = HARBOUR) -> DataFrame:
    """Return the unclipped tracks that intersect a bounding box, skipping track store files that cannot match."""
    store = inputs.build_track_store(spark, data_dir, "raw_tracks")
    extent = box.in_metres()
    intersecting_tracks = tracks.touching(store.tracks(near=extent), extent)
    return intersecting_tracks.select(
        "record_id",
        label_to_category("vessel_group").alias("category"),
        "n_vertices",
        *EXTENT_COLUMNS,
    )


def total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent of each track table in metres and degrees, for choosing a render's bounding box."""
    bounds_by_table = {
        table: tracks.total_bounds(inputs.tracks(spark, data_dir, table))
        for table in TRACK_TABLES
    }
    return inputs.union_table_results(**bounds_by_table)


def region_extent_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each map region's candidate tracks in ``geo_tracks`` by bounding box overlap."""
    track_extents = tracks.measure_valid_tracks(
        inputs.tracks(spark, data_dir, "geo_tracks", "fid")
    ).select("fid", *EXTENT_COLUMNS)
    return regions.join_overlapping_regions(
        track_extents, inputs.regions(spark, data_dir)
    ).select("region_id", "fid", "inside")


def region_tile_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles covering each map region, with their bounds, from zoom 0 to the region's zoom."""
    region_zooms = inputs.regions(spark, data_dir).withColumn(
        "zoom", F.explode(F.sequence(F.lit(0), "zoom"))
    )
    tiles = with_georeference(regions.cover_tiles(region_zooms, "region_id"))
    return tiles.select(
        "region_id",
        "zoom",
        "tx",
        "ty",
        grid.tile_name("zoom", "tx", "ty").alias("tile_name"),
        *EXTENT_COLUMNS,
    )


def track_tile_join(spark: SparkSession, data_dir: str, zoom: int = 10) -> DataFrame:
    """Spatially join ``raw_tracks`` to tiles and count the intersecting segments per track and tile."""
    segments = tracks.segments(
        inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    )
    segment_tiles = tiling.explode_to_touched_tiles(
        segments, Canvas.covering(ALL_WATERS, zoom)
    )
    return segment_tiles.groupBy("record_id", "tx", "ty").agg(
        F.count("*").alias("segments")
    )


def track_length_by_tile(
    spark: SparkSession, data_dir: str, zoom: int = 10
) -> DataFrame:
    """Sum track length in projected metres per tile and category, a density independent of pixels and line width."""
    segments = tracks.segments(inputs.tracks(spark, data_dir, "raw_tracks", "category"))
    lengths = tiling.sum_length_by_tile(
        segments, Canvas.covering(ALL_WATERS, zoom), "category"
    )
    return lengths.filter(F.col("planar_m") >= MIN_LENGTH_M)


def equal_area_density(
    spark: SparkSession, data_dir: str, cell_m: float = 25_000
) -> DataFrame:
    """Compute kilometres sailed per square kilometre by category on an equal-area grid, comparable across latitudes."""
    raw_tracks = inputs.tracks(spark, data_dir, "raw_tracks", "category")
    return area_grid.distance_per_cell(
        raw_tracks, NORTHERN_EQUAL_AREA, cell_m, "category"
    )


def occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the covered and occupied tiles at zooms 5 to 14, to estimate the size of a render before running it."""
    segments = tracks.segments(inputs.tracks(spark, data_dir, "raw_tracks"))
    return tiling.occupancy(segments, ALL_WATERS, range(5, grid.MAX_ZOOM + 1))


def adaptive_tile_split(
    spark: SparkSession, data_dir: str, max_vertices: int = 1000
) -> DataFrame:
    """Partition the work into quadtree tiles, splitting any with more than ``max_vertices`` up to the maximum zoom."""
    vertices = tracks.vertices(
        inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    )
    return layout.build_adaptive_tiles(vertices, "record_id", max_vertices)


def region_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of map regions: trips, vessels and median duration by category."""
    columns = [
        "track_id",
        *VERSION_ORDER,
        "vessel_id",
        "category",
        "start_time",
        "end_time",
    ]
    return compute_flow_matrix(
        inputs.tracks(spark, data_dir, "raw_tracks", *columns),
        inputs.regions(spark, data_dir),
    )


def gate_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crossings in each direction, distinct tracks and distinct vessels per gate and category."""
    segments = tracks.segments(
        inputs.tracks(
            spark, data_dir, "raw_tracks", "track_id", "vessel_id", "category"
        )
    )
    return gates.count_crossings(
        segments,
        gates.filter_valid_gates(read_table(spark, data_dir, "count_gates")),
        "category",
    )


def distinct_vessels_pyramid_approx(
    spark: SparkSession, data_dir: str, max_zoom: int = 10
) -> DataFrame:
    """Estimate the distinct vessel count per tile at every zoom, across both years' track tables."""
    raw_vertices, geo_vertices = (
        tracks.vertices(inputs.tracks(spark, data_dir, table, "vessel_id"))
        for table in TRACK_TABLES
    )
    return vessels_per_tile(raw_vertices.unionByName(geo_vertices), max_zoom)
