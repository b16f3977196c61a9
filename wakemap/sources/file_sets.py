"""Group a delivery's files by footer metadata, so that each is scanned once with the right schema and encoding."""

import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wakemap.formats.geoparquet import WKB, GeometryMetadata
from wakemap.sources import files
from wakemap.sources.geopackage import read_geopackage
from wakemap.sources.geoparquet import read_declaration, read_declarations
from wakemap.sources.scratch import materialise

# Up to this many footers are read on the driver, which is faster than launching tasks.
SMALL_FILE_COUNT = 16

_GROUPING_FIELDS = [name for name in GeometryMetadata._fields if name != "bbox"]


class FileSet(NamedTuple):
    """The rows of all files that declare the same geometry column, encoding, CRS and covering."""

    rows: DataFrame
    declared: GeometryMetadata


def discover_file_sets(
    spark: SparkSession, path: str, max_files: int | None = None
) -> list[FileSet]:
    """Return the file sets in a Parquet file or folder, or in a ``.gpkg`` file.

    For a trial run, ``max_files`` limits the read to a folder's first files or subfolders by name. File paths are
    collected to the driver only if there are several sets; Spark's own file index already holds the same list.
    """
    if path.lower().endswith(".gpkg"):
        df, column, crs = read_geopackage(spark, path)
        return [FileSet(df, GeometryMetadata(column, WKB, crs))]
    entries = [] if max_files is None else _list_first_entries(spark, path, max_files)
    df = (
        _reader_with_base_path(spark, path).parquet(*entries)
        if entries
        else spark.read.parquet(path)
    )
    input_files = df._jdf.inputFiles()
    if (
        len(input_files) <= SMALL_FILE_COUNT
        and len(
            distinct_metadata := {
                read_declaration(uri)._replace(bbox=None) for uri in input_files
            }
        )
        == 1
    ):
        return [FileSet(df, distinct_metadata.pop())]

    footers = materialise(
        read_declarations(spark, entries or [path]).drop("bbox"), "footers"
    )
    if (
        len(distinct_metadata := footers.select(_GROUPING_FIELDS).distinct().take(2))
        == 1
    ):
        return [FileSet(df, GeometryMetadata(*distinct_metadata[0]))]
    groups = (
        footers.groupBy(_GROUPING_FIELDS)
        .agg(F.collect_list("file_path"))
        .orderBy(_GROUPING_FIELDS)
        .collect()
    )
    paths = {
        GeometryMetadata(*metadata): list(map(_uri_to_escaped_path, uris))
        for *metadata, uris in groups
    }
    schemas = {}
    for layout in {metadata._replace(crs=None) for metadata in paths}:
        layout_paths = (
            file_path
            for metadata, group_paths in paths.items()
            if metadata._replace(crs=None) == layout
            for file_path in group_paths
        )
        schemas[layout] = (
            _reader_with_base_path(spark, path)
            .parquet(*layout_paths, mergeSchema=True)
            .schema
        )
    return [
        FileSet(
            _reader_with_base_path(spark, path)
            .schema(schemas[metadata._replace(crs=None)])
            .parquet(*group_paths),
            metadata,
        )
        for metadata, group_paths in paths.items()
    ]


def _reader_with_base_path(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a reader that still discovers partition columns when reading a subset of a folder's files."""
    return (
        spark.read.option("basePath", path) if files.exists(spark, path) else spark.read
    )


def _uri_to_escaped_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _list_first_entries(spark: SparkSession, path: str, count: int) -> list[str]:
    if count < 1:
        raise ValueError(f"a trial run needs at least one file, not {count}")
    return [f"{path}/{name}" for name in files.list_names(spark, path)[:count]]
