"""Read a table of GeoPackage files, where each row holds a ``package_id`` and one file's binary ``content``.

Tasks open the files in memory, so no shared mount is needed. Each file declares its own layer and CRS.
"""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakemap.sources.geopackage import get_header_size, quote_identifier

SUPPORTED_EPSG_CODES = (4269, 4326, 3857)
FEATURES_PER_BATCH = 2000

_ATTRIBUTES = {
    "vessel_id": int,
    "vessel_group": str,
    "start_time": str,
    "end_time": str,
}
_ATTRIBUTES |= {"length_m": float, "beam_m": float, "draft_m": float}
_FIELDS = {
    "package_id": int,
    "reason": str,
    "source_epsg": int,
    "fid": int,
    "shape": bytes,
    **_ATTRIBUTES,
}
_ARROW_TYPES = {
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    bytes: pa.binary(),
}
_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[python_type] for name, python_type in _FIELDS.items()}
)
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)Z?\z"
)

_LAYERS_SQL = """
    SELECT table_name, column_name,
        (SELECT organization_coordsys_id FROM gpkg_spatial_ref_sys AS system
         WHERE system.srs_id = layer.srs_id AND upper(organization) = 'EPSG')
    FROM gpkg_geometry_columns AS layer"""


class _InvalidPackageError(Exception):
    """Raised when a package cannot be ingested. The message is the rejection reason."""


def extract_package_features(packages_df: DataFrame) -> DataFrame:
    """Return one row per feature, with its ``package_id``, ``fid``, ``source_epsg``, attributes and WKB ``shape``.

    A package that is corrupt, does not have exactly one layer or uses an unsupported CRS produces a single row with a
    ``reason`` and a null ``fid``. A geometry with an invalid header is left unchanged and flagged as ``bad_header``.
    Missing attributes, values of the wrong type and invalid timestamps are null.
    """
    features_df = packages_df.select("package_id", "content").mapInArrow(
        _unpack_packages, from_arrow_schema(_SCHEMA)
    )
    geometry = F.col("shape")
    header_size = get_header_size(F.col("shape"))
    return features_df.withColumns(
        {
            "reason": F.when(
                geometry.isNotNull() & header_size.isNull(), "bad_header"
            ).otherwise(F.col("reason")),
            "source_epsg": F.col("source_epsg").cast("int"),
            "shape": F.substr(geometry, F.coalesce(header_size, F.lit(0)) + 1),
            "start_time": _parse_utc_timestamp("start_time"),
            "end_time": _parse_utc_timestamp("end_time"),
        }
    )


def _parse_utc_timestamp(column: str) -> Column:
    return F.concat(
        F.regexp_extract(column, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")


def _unpack_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packages = (
        pair
        for batch in batches
        for pair in zip(batch["package_id"], batch["content"], strict=True)
    )
    rows = (
        {"package_id": package_id.as_py(), **row}
        for package_id, content in packages
        for row in _read_package_rows(content.as_py())
    )
    for chunk in batched(rows, FEATURES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _SCHEMA)


def _read_package_rows(content: bytes | None) -> Iterator[dict]:
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.text_factory = lambda raw: raw.decode(errors="replace")
        try:
            epsg_code, cursor = _open_layer(conn, content)
        except _InvalidPackageError as exc:
            yield {"reason": str(exc)}
            return
        except (sqlite3.Error, UnicodeDecodeError):
            yield {"reason": "unreadable"}
            return
        columns = [name for name, *_ in cursor.description]
        for row in cursor:
            valid_fields = {
                name: value
                for name, value in zip(columns, row)
                if isinstance(value, _FIELDS[name])
            }
            yield {"source_epsg": epsg_code, **valid_fields}


def _open_layer(
    conn: sqlite3.Connection, content: bytes | None
) -> tuple[int, sqlite3.Cursor]:
    """Load and validate a GeoPackage, and return its EPSG code and a cursor over its features."""
    if not content:
        raise _InvalidPackageError("missing")
    # Reset header bytes 18 and 19, which may enable WAL mode; in-memory databases do not support it.
    conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
    (expected_size,) = conn.execute(
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    if len(content) < expected_size or conn.execute(
        "PRAGMA integrity_check"
    ).fetchall() != [("ok",)]:
        raise _InvalidPackageError("unreadable")
    layers = conn.execute(_LAYERS_SQL).fetchall()
    if len(layers) != 1:
        raise _InvalidPackageError("not_one_layer")
    ((table, geometry_col, epsg_code),) = layers
    if epsg_code not in SUPPORTED_EPSG_CODES:
        raise _InvalidPackageError("unknown_system")
    pk_flags = dict(
        conn.execute("SELECT lower(name), pk FROM pragma_table_info(?)", [table])
    )
    primary_key = next((name for name in pk_flags if pk_flags[name]), None)
    if primary_key is None or not isinstance(geometry_col, str):
        raise _InvalidPackageError("unreadable")
    attributes = "".join(
        f", {name} AS {name}" for name in _ATTRIBUTES if name in pk_flags
    )
    columns = f"layer.{quote_identifier(primary_key)} AS fid, layer.{quote_identifier(geometry_col)} AS shape{attributes}"
    return int(epsg_code), conn.execute(
        f"SELECT {columns} FROM {quote_identifier(table)} AS layer"
    )
