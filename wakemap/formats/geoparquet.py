"""Build and parse the ``geo`` metadata in the footer of a GeoParquet file (version 1.1)."""

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from typing import NamedTuple

from wakemap.formats import projjson
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import EXTENT_COLUMNS

WKB = "WKB"
# Names of the WKB geometry types used by tracks, and the WKB type code of each native encoding.
GEOMETRY_TYPES = {2: "LineString", 5: "MultiLineString"}
NATIVE_TYPES = {"linestring": 2, "multilinestring": 5}


class GeometryMetadata(NamedTuple):
    """A file's geometry metadata; all ``None`` for plain Parquet. ``covering`` names the bounding box column."""

    primary_column: str | None = None
    encoding: str | None = None
    crs: str | None = None
    covering: str | None = None
    bbox: list[float] | None = None


def build_column_metadata(encoding: str, crs: Crs, covering: str | None = None) -> dict:
    """Build the geometry column metadata shared by all files in a dataset."""
    covering_metadata = (
        {"covering": {"bbox": {bound: [covering, bound] for bound in EXTENT_COLUMNS}}}
        if covering
        else {}
    )
    return {"encoding": encoding, "crs": _to_projjson(crs), **covering_metadata}


def build_geo_metadata(
    column: str,
    shared_metadata: dict,
    wkb_types: Iterable[int],
    extent: Iterable[float],
) -> str:
    """Build a file's ``geo`` JSON from the ``build_column_metadata`` result and the file's WKB types and extent."""
    types = sorted(GEOMETRY_TYPES[wkb_type] for wkb_type in wkb_types)
    column_metadata = {**shared_metadata, "geometry_types": types, "bbox": list(extent)}
    return json.dumps(
        {
            "version": "1.1.0",
            "primary_column": column,
            "columns": {column: column_metadata},
        }
    )


def parse_geo_metadata(raw_metadata: bytes | None) -> GeometryMetadata:
    """Parse a file's ``geo`` JSON, returning empty metadata if it is absent."""
    if raw_metadata is None:
        return GeometryMetadata()
    geo = json.loads(raw_metadata)
    column_metadata = geo["columns"][geo["primary_column"]]
    crs = _parse_crs_name(column_metadata.get("crs", Crs.CRS84.value))
    covering, *_ = (
        column_metadata.get("covering", {}).get("bbox", {}).get("xmin", [None])
    )
    return GeometryMetadata(
        geo["primary_column"],
        column_metadata["encoding"],
        crs,
        covering,
        column_metadata.get("bbox"),
    )


def _to_projjson(crs: Crs) -> dict:
    """Convert a CRS to PROJJSON."""
    if crs.is_spelt_out:
        return json.loads(crs.value)
    if crs.projected:
        return projjson.build_projected_crs(
            crs.projected, int(crs.value.removeprefix("EPSG:"))
        )
    return (
        projjson.build_geographic_crs(crs.datum)
        if crs.in_degrees
        else projjson.build_web_mercator_crs()
    )


def _parse_crs_name(definition: dict | str | None) -> str | None:
    """Extract the CRS name from PROJJSON, or from the authority code or WKT used by older writers.

    In WKT, the last identifier is that of the CRS itself. A CRS with an unknown code but a supported PROJJSON
    definition is identified by that definition.
    """
    if isinstance(definition, dict):
        for name in (
            projjson.get_identifier(definition),
            json.dumps(definition, sort_keys=True),
        ):
            with suppress(ValueError):
                return Crs(name).value
        return projjson.get_identifier(definition)
    identifiers = re.findall(r"(EPSG|OGC)\W+(\w+)", definition or "")
    return ":".join(identifiers[-1]) if identifiers else definition
