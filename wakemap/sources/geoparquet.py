"""GeoParquet I/O. Spark neither reads nor writes the footer metadata, so tasks handle it through Arrow."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakemap.formats import wkb
from wakemap.formats.geoparquet import (
    NATIVE_TYPES,
    WKB,
    GeometryMetadata,
    build_column_metadata,
    parse_geo_metadata,
    build_geo_metadata,
)
from wakemap.functions import shapes
from wakemap.functions.columns import expand_struct_once, make_struct
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.operators.tracks import GEOMETRY, get_crs, get_encoding, is_multi, with_crs
from wakemap.sources import files
from wakemap.sources.files import resolve_arrow_path, whole_file
from wakemap.sources.tables import COMPRESSION

EXTENTS_SCHEMA = "file string, tracks bigint, vertices bigint, xmin double, ymin double, xmax double, ymax double"
UNPACKED_GEOMETRY = "unpacked_geometry"

_DECLARATION_TYPE = pa.struct(
    dict.fromkeys(GeometryMetadata._fields, pa.string())
    | {"bbox": pa.list_(pa.float64())}
)
_EXTENT_AGGREGATIONS = {
    "tracks": "sum",
    "vertices": "sum",
    "xmin": "min",
    "ymin": "min",
    "xmax": "max",
    "ymax": "max",
}


def read_declaration(uri: str) -> GeometryMetadata:
    """Read the geometry metadata from a Parquet file's footer."""
    fs, path = resolve_arrow_path(uri)
    return parse_geo_metadata(
        (pq.read_metadata(path, filesystem=fs).metadata or {}).get(b"geo")
    )


def read_declarations(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file under ``paths``, with its ``file_path`` and ``GeometryMetadata`` fields."""

    @F.arrow_udf(from_arrow_type(_DECLARATION_TYPE))
    def read_footers(uris: pa.Array) -> pa.Array:
        return pa.array(
            [read_declaration(uri)._asdict() for uri in uris.to_pylist()],
            _DECLARATION_TYPE,
        )

    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return files_df.select("file_path", expand_struct_once(read_footers("file_path")))


def prepare_for_wkb(tracks_df: DataFrame) -> DataFrame:
    """Prepare tracks for WKB output, staging nested lists in ``UNPACKED_GEOMETRY`` for ``write_partitions`` to encode."""
    if get_encoding(tracks_df) == WKB:
        return tracks_df
    staged_df = tracks_df.withColumn(
        UNPACKED_GEOMETRY,
        make_struct(lines=F.col(GEOMETRY), is_multi=is_multi(tracks_df)),
    )
    return with_crs(
        staged_df.withColumn(GEOMETRY, F.lit(None).cast("binary")), get_crs(tracks_df)
    )


def write_partitions(
    tracks_df: DataFrame,
    folder: str,
    covering_col: str | None = None,
    stem: str = "part",
) -> DataFrame:
    """Lazily write each non-empty partition as a GeoParquet file, returning one row per file with its extent.

    The files are written when the result is evaluated. Tracks must be valid and have the measure columns; their CRS
    and encoding are preserved. If ``covering_col`` is set, a bounding box column of that name replaces the measure
    columns. Files are named by partition ID and committed with a rename, so task retries are idempotent.
    """
    encoding = get_encoding(tracks_df)
    column_metadata = build_column_metadata(encoding, get_crs(tracks_df), covering_col)
    df = (
        tracks_df.withColumn(covering_col, F.struct(*EXTENT_COLUMNS))
        if covering_col
        else tracks_df
    )
    df = df.withColumn(GEOMETRY, F.col(GEOMETRY)[0]) if encoding == "linestring" else df
    uri = files.get_qualified_uri(df.sparkSession, folder)
    input_cols = df.columns
    output_cols = df.drop(
        UNPACKED_GEOMETRY, *(shapes.MEASURES if covering_col else ())
    ).columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (
            _encode_wkb_batch(batch.rename_columns(input_cols))
            for batch in batches
            if batch.num_rows
        )
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = resolve_arrow_path(uri)
        file_name = f"{stem}-{TaskContext.get().partitionId():06}.parquet"
        batch_stats = []
        geometry_types = set()
        with (
            whole_file(fs, f"{root}/{file_name}") as stream,
            pq.ParquetWriter(
                stream,
                first_batch.select(output_cols).schema,
                compression=COMPRESSION,
                store_schema=False,
            ) as writer,
        ):
            for batch in itertools.chain([first_batch], batches):
                writer.write_batch(batch.select(output_cols))
                counts = {
                    "tracks": pa.repeat(1, batch.num_rows),
                    "vertices": batch["n_vertices"],
                }
                batch_stats.append(
                    _aggregate_extents(
                        pa.table(
                            counts | {name: batch[name] for name in EXTENT_COLUMNS}
                        )
                    )
                )
                geometry_types.update(_get_geometry_types(batch[GEOMETRY], encoding))
            file_stats = _aggregate_extents(pa.Table.from_pylist(batch_stats))
            writer.add_key_value_metadata(
                {
                    "geo": build_geo_metadata(
                        GEOMETRY,
                        column_metadata,
                        geometry_types,
                        map(file_stats.get, EXTENT_COLUMNS),
                    )
                }
            )
        yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    # Use positional names because Spark cannot pass columns with a dot in their name to Python.
    return df.toDF(*(f"column_{i}" for i in range(len(input_cols)))).mapInArrow(
        write_partition, EXTENTS_SCHEMA
    )


def _encode_wkb_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    if UNPACKED_GEOMETRY not in batch.column_names:
        return batch
    encoded = wkb.encode(wkb.from_lists(*batch[UNPACKED_GEOMETRY].flatten()))
    return batch.set_column(
        batch.column_names.index(GEOMETRY),
        GEOMETRY,
        pc.coalesce(batch[GEOMETRY], encoded),
    )


def _get_geometry_types(geometry: pa.Array, encoding: str) -> list[int]:
    if encoding != WKB:
        return [NATIVE_TYPES[encoding]]
    return [
        ord(type_byte)
        for type_byte in pc.binary_slice(geometry, 1, 2).unique().to_pylist()
    ]


def _aggregate_extents(table: pa.Table) -> dict:
    return {
        name: pc.call_function(agg, [table[name]]).as_py()
        for name, agg in _EXTENT_AGGREGATIONS.items()
    }
