"""Read input tracks from plain Parquet with WKB, GeoParquet with WKB or native coordinate lists, or GeoPackage."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from wakemap.canvas import Box
from wakemap.formats.geoparquet import WKB
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.functions.shapes import LINE, LINES
from wakemap.operators.tracks import (
    GEOMETRY,
    to_rejected_rows,
    prefilter_by_box,
    with_crs,
)
from wakemap.sources.file_sets import FileSet, discover_file_sets
from wakemap.sources.tables import quoted

SHAPE_COLUMNS = ("shape", GEOMETRY)

_COLUMN_TYPES = {WKB: "binary", "linestring": LINE, "multilinestring": LINES}
# Tolerance for rounding errors in the data provider's projection.
_COVERING_MARGIN_M = 1.0


class Delivery(NamedTuple):
    """One track DataFrame per readable file set, plus rows from rejected files with ``reason`` and ``rejected_shape``."""

    track_sets: list[DataFrame]
    rejected: list[DataFrame]


class UnreadableFilesError(ValueError):
    """Raised when file footers declare an unsupported CRS or geometry type."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def read_tracks(
    spark: SparkSession,
    path: str,
    assumed_crs: Crs = Crs.NAD83,
    max_files: int | None = None,
) -> DataFrame:
    """Like ``read_track_sets``, but return a single DataFrame. All files must declare the same metadata."""
    tracks, *other_sets = read_track_sets(spark, path, assumed_crs, max_files)
    if other_sets:
        raise ValueError(
            f"the files of {path} declare different coordinate systems or columns; preprocess them first"
        )
    return tracks


def read_track_sets(
    spark: SparkSession,
    path: str,
    assumed_crs: Crs = Crs.NAD83,
    max_files: int | None = None,
) -> list[DataFrame]:
    """Read a Parquet file or folder, or a ``.gpkg`` file, as one track DataFrame per declared CRS and encoding.

    ``assumed_crs`` applies only to files that declare no CRS. An unknown CRS or unsupported geometry type raises an error.
    For trial runs, ``max_files`` limits the read to a folder's first N files or subfolders, sorted by name.
    """
    return [
        _file_set_to_tracks(file_set, assumed_crs)
        for file_set in discover_file_sets(spark, path, max_files)
    ]


def read_delivery(
    spark: SparkSession,
    path: str,
    assumed_crs: Crs = Crs.NAD83,
    max_files: int | None = None,
    box: Box | None = None,
) -> Delivery:
    """Like ``read_track_sets``, but return rows from unreadable files as rejected, and optionally filter by ``box``.

    For files in degrees or Web Mercator with a covering column, Parquet skips row groups that fall outside the box.
    Invalid rows are kept unless their covering is also outside the box.
    """
    delivery = Delivery([], [])
    for file_set in discover_file_sets(spark, path, max_files):
        try:
            delivery.track_sets.append(_file_set_to_tracks(file_set, assumed_crs, box))
        except UnreadableFilesError as exc:
            df, metadata = file_set
            renamed_df = _with_geometry_column(
                df.drop(metadata.covering or ""),
                _find_geometry_field(df, metadata.primary_column),
            )
            delivery.rejected.append(
                to_rejected_rows(renamed_df).withColumn("reason", F.lit(exc.reason))
            )
    return delivery


def to_tracks(
    df: DataFrame,
    geometry_col: str | None = None,
    crs: Crs | None = None,
    assumed_crs: Crs = Crs.NAD83,
    encoding: str = WKB,
) -> DataFrame:
    """Rename the geometry column to ``geometry`` and set its CRS, keeping all attributes.

    Any bounding-box column added by a converter is dropped, since extents are always computed from the vertices.
    """
    geometry_field = _find_geometry_field(df, geometry_col)
    if encoding == WKB and not isinstance(geometry_field.dataType, BinaryType):
        raise ValueError(
            f"tracks need a binary WKB column {geometry_field.name}; found {df.schema.simpleString()}"
        )
    if (actual_type := geometry_field.dataType.simpleString()) != _COLUMN_TYPES.get(
        encoding
    ):
        raise UnreadableFilesError(
            "other_type",
            f"tracks are two-dimensional lines, not {encoding} of type {actual_type}",
        )
    tracks = _with_geometry_column(df, geometry_field)
    if encoding == "linestring":
        tracks = tracks.withColumn(
            GEOMETRY, F.when(F.col(GEOMETRY).isNotNull(), F.array(GEOMETRY))
        )
    return with_crs(
        tracks,
        crs or Crs(geometry_field.metadata.get("crs", assumed_crs.value)),
        encoding,
    )


def _find_geometry_field(df: DataFrame, geometry_col: str | None) -> StructField:
    fields = {field.name.lower(): field for field in df.schema}
    candidates = (geometry_col.lower(),) if geometry_col else SHAPE_COLUMNS
    if geometry_field := next(
        (fields[name] for name in candidates if name in fields), None
    ):
        return geometry_field
    raise ValueError(
        f"tracks need a binary WKB column {' or '.join(candidates)}; found {df.schema.simpleString()}"
    )


def _with_geometry_column(df: DataFrame, geometry_field: StructField) -> DataFrame:
    conflicting_columns = [] if geometry_field.name.lower() == GEOMETRY else [GEOMETRY]
    return df.drop(
        f"{geometry_field.name}_bbox", *conflicting_columns
    ).withColumnRenamed(geometry_field.name, GEOMETRY)


def _file_set_to_tracks(
    file_set: FileSet, assumed_crs: Crs, box: Box | None = None
) -> DataFrame:
    df, (geometry_col, encoding, declared_crs, covering, _) = file_set
    try:
        crs = Crs(declared_crs) if declared_crs else None
    except ValueError as exc:
        raise UnreadableFilesError("unknown_system", str(exc)) from exc
    if covering and box and crs and not (crs.projected or crs.datum.shift):
        df = df.filter(_may_intersect(F.col(quoted(covering)), box, crs))
    encoding = WKB if (encoding or WKB).upper() == WKB else encoding
    tracks = to_tracks(
        df.drop(covering) if covering else df, geometry_col, crs, assumed_crs, encoding
    )
    return prefilter_by_box(tracks, box) if box else tracks


def _may_intersect(covering: Column, box: Box, crs: Crs) -> Column:
    """Build a bounding-box filter that can be pushed down to Parquet statistics. Null bounds are treated as unbounded."""
    bounds = box.in_degrees() if crs.in_degrees else box.in_metres()
    margin = 0.0 if crs.in_degrees else _COVERING_MARGIN_M
    xmin, ymin, xmax, ymax = (covering[side] for side in EXTENT_COLUMNS)
    return (
        (xmin.isNull() | (xmin <= bounds.xmax + margin))
        & (ymin.isNull() | (ymin <= bounds.ymax + margin))
        & (xmax.isNull() | (xmax >= bounds.xmin - margin))
        & (ymax.isNull() | (ymax >= bounds.ymin - margin))
    )
