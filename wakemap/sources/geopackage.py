"""Read the first feature layer of a GeoPackage, with one rowid range per task.

A GeoPackage is a SQLite file, so it must be on a file system that is mounted on every executor.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakemap.sources.tables import quoted

ROWS_PER_TASK = 50_000

# GeoPackage column types not listed here are read as strings.
_SQLITE_TO_ARROW_TYPES = {
    **dict.fromkeys(
        ("BOOLEAN", "TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER"), pa.int64()
    ),
    **dict.fromkeys(("FLOAT", "DOUBLE", "REAL"), pa.float64()),
    "BLOB": pa.binary(),
}
# Size of the header preceding the WKB, indexed by the envelope indicator in bits 1-3 of the geometry's fourth byte.
_HEADER_BYTES = [8, 40, 56, 56, 72]

_FIRST_LAYER_SQL = """
    SELECT table_name, column_name, upper(organization) || ':' || organization_coordsys_id
    FROM gpkg_geometry_columns JOIN gpkg_spatial_ref_sys USING (srs_id) ORDER BY gpkg_geometry_columns.rowid"""


def read_geopackage(
    spark: SparkSession, path: str, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, str, str]:
    """Return the first layer's rows with geometries as plain WKB, the geometry column name and the CRS code."""
    uri = f"{Path(path).resolve(strict=True).as_uri()}?immutable=1"
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        layer = conn.execute(_FIRST_LAYER_SQL).fetchone()
        if layer is None:
            raise ValueError(f"{path} has no feature layer")
        layer_name, geometry_col, crs = layer
        table = quote_identifier(layer_name)
        columns = conn.execute(
            "SELECT name, upper(type) FROM pragma_table_info(?)", [layer_name]
        ).fetchall()
        cursors = (
            conn.execute(f"SELECT coalesce({agg}(rowid), 0) FROM {table}")
            for agg in ("min", "max")
        )
        min_rowid, max_rowid = (cursor.fetchone()[0] for cursor in cursors)
    arrow_types = {
        column: _SQLITE_TO_ARROW_TYPES.get(sqlite_type, pa.string())
        for column, sqlite_type in columns
    }
    schema = pa.schema({**arrow_types, geometry_col: pa.binary()})

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as conn:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                bounds = [start, start + rows_per_task]
                if rows := conn.execute(
                    f"SELECT * FROM {table} WHERE rowid >= ? AND rowid < ?", bounds
                ).fetchall():
                    yield pa.record_batch(
                        [list(values) for values in zip(*rows, strict=True)],
                        schema=schema,
                    )

    range_starts_df = spark.range(
        min_rowid,
        max_rowid + 1,
        rows_per_task,
        (max_rowid - min_rowid) // rows_per_task + 1,
    )
    blob = F.col(quoted(geometry_col))
    df = range_starts_df.mapInArrow(read_ranges, from_arrow_schema(schema))
    return (
        df.withColumn(
            geometry_col,
            F.substr(blob, F.coalesce(get_header_size(blob), F.lit(0)) + 1),
        ),
        geometry_col,
        crs,
    )


def get_header_size(geometry: Column) -> Column:
    """Return the size in bytes of the header preceding a geometry's WKB, or null if it is missing or invalid."""
    envelope_code = F.shiftright(
        F.conv(F.hex(F.substring(geometry, 4, 1)), 16, 10).try_cast("int"), 1
    ).bitwiseAND(7)
    return F.when(
        F.substring(geometry, 1, 3) == F.lit(b"GP\0"),
        F.get(F.lit(_HEADER_BYTES), envelope_code),
    )


def quote_identifier(name: str) -> str:
    """Quote and escape a table or column name for SQLite."""
    return '"' + name.replace('"', '""') + '"'
