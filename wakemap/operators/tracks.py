"""Track DataFrames and operators that measure tracks or explode them into vertices and segments.

A track DataFrame has any attribute columns plus a ``geometry`` column whose field metadata holds its CRS and encoding.
Geometries are either WKB or arrays of lines, which are processed entirely in the JVM. The metadata survives filters,
joins and Parquet round trips, so operators accept any CRS and encoding, and invalid geometries simply yield no rows.
Attributes with the same name as a measure are recomputed.
"""

from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from wakemap.canvas import Box
from wakemap.formats.geoparquet import WKB
from wakemap.functions import line_lists, mercator, shapes
from wakemap.functions.columns import expand_struct_once
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import (
    Rectangle,
    Segment,
    extent_aggregates,
    overlaps,
    segment_intersects_box,
)
from wakemap.session import get_num_partitions

GEOMETRY = "geometry"


def with_crs(tracks: DataFrame, crs: Crs, encoding: str = WKB) -> DataFrame:
    """Set the CRS and encoding metadata of the geometry column. A ``linestring`` is an array of one line."""
    return tracks.withMetadata(GEOMETRY, {"encoding": encoding, "crs": crs.value})


def get_encoding(tracks: DataFrame) -> str:
    """Return the geometry encoding: ``WKB``, ``linestring`` or ``multilinestring``."""
    return tracks.schema[GEOMETRY].metadata.get("encoding", WKB)


def is_multi(tracks: DataFrame) -> Column:
    """Return whether a valid track is a MultiLineString, even if it contains only one line."""
    if (encoding := get_encoding(tracks)) != WKB:
        return F.lit(encoding == "multilinestring")
    return F.expr(f"substring({GEOMETRY}, 2, 4) IN (X'05000000', X'00000005')")


def get_crs(tracks: DataFrame) -> Crs:
    """Return the CRS declared in the geometry column's metadata."""
    metadata = tracks.schema[GEOMETRY].metadata
    if "crs" not in metadata:
        raise ValueError(
            "the geometry column names no coordinate system; use read_tracks or with_crs"
        )
    return Crs(metadata["crs"])


def inspect_tracks(tracks: DataFrame, crs: Crs = Crs.MERCATOR) -> DataFrame:
    """Add a ``reason`` to invalid rows, and sizes, extent and endpoints (in metres by default) to valid rows."""
    return _with_inspection_fields(
        tracks, _get_geometry_module(tracks).inspect(GEOMETRY, get_crs(tracks), crs)
    )


def measure_valid_tracks(tracks: DataFrame, crs: Crs = Crs.MERCATOR) -> DataFrame:
    """Return the valid tracks with their sizes, extent and endpoints, in metres by default."""
    return inspect_tracks(tracks, crs).filter("reason IS NULL").drop("reason")


def prefilter_by_box(tracks: DataFrame, bbox: Box) -> DataFrame:
    """Keep whole tracks whose extent in degrees intersects ``bbox`` (inclusive), and invalid rows, which have no extent."""
    should_keep = F.col("reason").isNotNull() | overlaps(Rectangle(), bbox.in_degrees())
    return (
        inspect_tracks(tracks, Crs.WGS84)
        .filter(should_keep)
        .drop("reason", *shapes.MEASURES)
    )


def find_invalid_shapes(tracks: DataFrame) -> DataFrame:
    """Return the rows with invalid geometry, with their ``reason`` and ``rejected_shape``."""
    return to_rejected_rows(
        inspect_tracks(tracks).filter("reason IS NOT NULL").drop(*shapes.MEASURES)
    )


def to_rejected_rows(df: DataFrame) -> DataFrame:
    """Replace the geometry with ``rejected_shape``: its original bytes, or JSON for nested arrays."""
    serialised = (
        df.drop("rejected_shape")
        .withColumn(GEOMETRY, _to_binary(df, GEOMETRY))
        .withMetadata(GEOMETRY, {})
    )
    return serialised.withColumnRenamed(GEOMETRY, "rejected_shape")


def reproject_tracks(
    tracks: DataFrame, target_crs: Crs = Crs.MERCATOR, *, as_lists: bool = False
) -> DataFrame:
    """Reproject to ``target_crs`` and add the ``inspect_tracks`` fields. Invalid geometries move to ``rejected_shape``.

    The encoding is preserved unless ``as_lists`` decodes WKB into arrays, which operators can process without Python.
    """
    source_df = tracks.drop("rejected_shape").withColumnRenamed(
        GEOMETRY, "rejected_shape"
    )
    encoding = get_encoding(tracks)
    if encoding == WKB:
        inspection = shapes.inspect(
            "rejected_shape",
            get_crs(tracks),
            target_crs,
            rewrite=True,
            as_lists=as_lists,
        )
        encoding = "multilinestring" if as_lists else WKB
    else:
        inspection = line_lists.inspect(
            "rejected_shape", get_crs(tracks), target_crs, rewrite=True
        )
    rejected_shape = F.when(
        F.col("reason").isNotNull(), _to_binary(source_df, "rejected_shape")
    )
    return with_crs(
        _with_inspection_fields(source_df, inspection).withColumn(
            "rejected_shape", rejected_shape
        ),
        target_crs,
        encoding,
    )


def reproject_valid_tracks(
    tracks: DataFrame, target_crs: Crs = Crs.MERCATOR, *, as_lists: bool = False
) -> DataFrame:
    """Return the valid tracks with geometry and measures in ``target_crs``."""
    return (
        reproject_tracks(tracks, target_crs, as_lists=as_lists)
        .filter("reason IS NULL")
        .drop("reason", "rejected_shape")
    )


def ensure_wkb(tracks: DataFrame) -> DataFrame:
    """Return WKB input unchanged; otherwise return the valid tracks encoded as WKB."""
    if get_encoding(tracks) == WKB:
        return tracks
    valid_tracks = measure_valid_tracks(tracks, get_crs(tracks)).drop(*shapes.MEASURES)
    return with_crs(
        valid_tracks.withColumn(GEOMETRY, shapes.packed(GEOMETRY, is_multi(tracks))),
        get_crs(tracks),
    )


def vertices(tracks: DataFrame, crs: Crs = Crs.MERCATOR) -> DataFrame:
    """Return one row per vertex: the track's attributes, ``line_no``, ``vertex_no``, ``x`` and ``y``."""
    return tracks.select(
        "*",
        F.inline(_get_geometry_module(tracks).vertices(GEOMETRY, get_crs(tracks), crs)),
    ).drop(GEOMETRY)


def segments(tracks: DataFrame, crs: Crs = Crs.MERCATOR) -> DataFrame:
    """Return one row per segment: the track's attributes, ``line_no``, ``segment_no``, endpoints and ``opens_line``."""
    exploded = tracks.select(
        "*",
        F.inline(_get_geometry_module(tracks).segments(GEOMETRY, get_crs(tracks), crs)),
    )
    return exploded.drop(GEOMETRY).withColumn("opens_line", F.expr("segment_no = 0"))


def courses(tracks: DataFrame) -> DataFrame:
    """Return the valid tracks with vertices in metres as the arrays ``xs`` and ``ys``, with NaN before each line."""
    coordinates = _get_geometry_module(tracks).course(
        GEOMETRY, get_crs(tracks), Crs.MERCATOR
    )
    return (
        tracks.select("*", expand_struct_once(coordinates))
        .drop(GEOMETRY)
        .filter("size(xs) > 0")
    )


def segments_by_track(tracks: DataFrame, track_key: str) -> DataFrame:
    """Return unnumbered ``segments`` in metres, partitioned by track. Tracks are shuffled before being exploded."""
    repartitioned = courses(tracks).repartition(
        get_num_partitions(tracks.sparkSession), track_key
    )
    slice_starts = {
        "before": "xs, 1",
        "x0": "xs, 2",
        "y0": "ys, 2",
        "x1": "xs, 3",
        "y1": "ys, 3",
    }
    slices = (
        F.expr(f"slice({start}, size(xs) - 2)").alias(name)
        for name, start in slice_starts.items()
    )
    exploded = repartitioned.select("*", F.inline(F.arrays_zip(*slices))).filter(
        "NOT isnan(x0 + x1)"
    )
    return exploded.withColumn("opens_line", F.isnan("before")).drop(
        "xs", "ys", "before"
    )


def extract_ground_segments(tracks: DataFrame) -> DataFrame:
    """Return segments with endpoints in both degrees and metres, and their great-circle length ``ground_m``."""
    lon_lat_segments = segments(tracks, Crs.NAD83).withColumnsRenamed(
        {"x0": "lon0", "y0": "lat0", "x1": "lon1", "y1": "lat1"}
    )
    return lon_lat_segments.withColumns(
        {
            "x0": mercator.lon_to_x("lon0"),
            "y0": mercator.lat_to_y("lat0"),
            "x1": mercator.lon_to_x("lon1"),
            "y1": mercator.lat_to_y("lat1"),
            "ground_m": mercator.great_circle_m("lon0", "lat0", "lon1", "lat1"),
        }
    )


def touching(tracks: DataFrame, bbox: Rectangle) -> DataFrame:
    """Return the whole tracks with a segment that intersects ``bbox`` (in metres), boundary included."""
    intersects = F.exists(
        _get_geometry_module(tracks).segments(GEOMETRY, get_crs(tracks), Crs.MERCATOR),
        lambda segment: segment_intersects_box(
            Segment(*(segment[field] for field in Segment())), bbox
        ),
    )
    return tracks.filter(intersects)


def total_bounds(tracks: DataFrame) -> DataFrame:
    """Return one row with the number of valid tracks and their combined extent, in metres and degrees."""
    bounds = measure_valid_tracks(tracks).agg(
        F.count("*").alias("tracks"), *extent_aggregates()
    )
    return bounds.withColumns(
        {
            "west": mercator.x_to_lon("xmin"),
            "south": mercator.y_to_lat("ymin"),
            "east": mercator.x_to_lon("xmax"),
            "north": mercator.y_to_lat("ymax"),
        }
    )


def _get_geometry_module(tracks: DataFrame) -> ModuleType:
    return shapes if get_encoding(tracks) == WKB else line_lists


def _to_binary(df: DataFrame, col_name: str) -> Column:
    return (
        F.col(col_name)
        if isinstance(df.schema[col_name].dataType, AtomicType)
        else F.to_json(col_name)
    ).cast("binary")


def _with_inspection_fields(tracks: DataFrame, inspection: Column) -> DataFrame:
    return tracks.drop("reason", *shapes.MEASURES).select(
        "*", expand_struct_once(inspection)
    )
