"""Web Mercator (EPSG:3857) conversions and great-circle distances.

NAD83 and WGS84 coordinates are treated as equivalent because the datum shift is much smaller than a pixel.
"""

import json
import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.formats import projjson
from wakemap.functions.columns import ColumnLike, as_column
from wakemap.functions.datums import DATUMS, WGS84, Datum
from wakemap.functions.projections import ConversionStep
from wakemap.functions.systems import PROJECTED_SYSTEMS, ProjectedSystem

MAP_RADIUS_M = 6378137.0
MEAN_EARTH_RADIUS_M = 6371000.0
WORLD_WIDTH_M = 2 * math.pi * MAP_RADIUS_M
MAX_LATITUDE = 85.0511287798

# The EPSG definition of Web Mercator, as well-known text.
WEB_MERCATOR_WKT = (
    'PROJCS["WGS 84 / Pseudo-Mercator",GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],PROJECTION["Popular_Visualisation_Pseudo_Mercator"],'
    'PARAMETER["central_meridian",0],PARAMETER["false_easting",0],PARAMETER["false_northing",0],'
    'UNIT["metre",1],AXIS["Easting",EAST],AXIS["Northing",NORTH],AUTHORITY["EPSG","3857"]]'
)

_GEOGRAPHIC_CRS_CODES = ("EPSG:4269", "EPSG:4326", "OGC:CRS84")
_WEB_MERCATOR_CRS = "EPSG:3857"


@dataclass(frozen=True)
class Crs:
    """A supported CRS for tracks: Web Mercator, a code in ``DATUMS`` or ``PROJECTED_SYSTEMS``, or PROJJSON."""

    NAD83: ClassVar["Crs"]
    WGS84: ClassVar["Crs"]
    CRS84: ClassVar["Crs"]
    MERCATOR: ClassVar["Crs"]

    value: str

    def __post_init__(self):
        if not (self._system or self.value == _WEB_MERCATOR_CRS):
            raise ValueError(
                f"{self.value} is no known coordinate system, and comes without a usable definition"
            )

    @property
    def is_spelt_out(self) -> bool:
        """Whether the value is an inline PROJJSON definition rather than an authority code."""
        return self.value.startswith("{")

    @property
    def in_degrees(self) -> bool:
        return isinstance(self._system, Datum)

    @property
    def projected(self) -> ProjectedSystem | None:
        """The definition of a regional, ellipsoidal projected CRS, or None for a geographic CRS or Web Mercator."""
        return None if self.in_degrees else self._system

    @property
    def datum(self) -> Datum:
        return self.projected.datum if self.projected else self._system or WGS84

    @property
    def limits(self) -> tuple[float, float]:
        """The maximum absolute x and y of a valid vertex."""
        limit = WORLD_WIDTH_M / self.projected.unit if self.projected else 20037508.35
        return (180.0, 90.0) if self.in_degrees else (limit, limit)

    def steps_to(self, target: "Crs") -> list[ConversionStep]:
        """Return the steps that reproject to ``target``: inverse projection, datum shift, then forward projection."""
        if self == target:
            return []
        inverse = (
            self.projected.inverse()
            if self.projected
            else [_from_web_mercator] * (not self.in_degrees)
        )
        forward = (
            target.projected.forward()
            if target.projected
            else [_to_web_mercator] * (not target.in_degrees)
        )
        return inverse + self.datum.steps_to(target.datum) + forward

    @property
    def _system(self) -> ProjectedSystem | Datum | None:
        if self.is_spelt_out:
            return projjson.parse(json.loads(self.value))
        return DATUMS.get(self.value) or PROJECTED_SYSTEMS.get(self.value)


Crs.NAD83, Crs.WGS84, Crs.CRS84, Crs.MERCATOR = map(
    Crs, (*_GEOGRAPHIC_CRS_CODES, _WEB_MERCATOR_CRS)
)


def lon_to_x(lon: ColumnLike) -> Column:
    """Convert longitude to Web Mercator x in metres."""
    return F.radians(as_column(lon)) * MAP_RADIUS_M


def lat_to_y(lat: ColumnLike) -> Column:
    """Convert latitude to Web Mercator y in metres, clamping it to +/- ``MAX_LATITUDE`` first."""
    lat = as_column(lat)
    clamped_lat = (
        F.when(lat > MAX_LATITUDE, MAX_LATITUDE)
        .when(lat < -MAX_LATITUDE, -MAX_LATITUDE)
        .otherwise(lat)
    )
    return F.ln(F.tan(F.radians(clamped_lat) / 2 + math.pi / 4)) * MAP_RADIUS_M


def x_to_lon(x: ColumnLike) -> Column:
    """Convert Web Mercator x in metres to longitude."""
    return F.degrees(as_column(x) / MAP_RADIUS_M)


def y_to_lat(y: ColumnLike) -> Column:
    """Convert Web Mercator y in metres to latitude."""
    return F.degrees(F.atan(F.exp(as_column(y) / MAP_RADIUS_M)) * 2 - math.pi / 2)


def great_circle_m(
    lon0: ColumnLike, lat0: ColumnLike, lon1: ColumnLike, lat1: ColumnLike
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lon0, lat0, lon1, lat1 = map(as_column, (lon0, lat0, lon1, lat1))
    sin_half_dlat = F.sin(F.radians(lat1 - lat0) / 2)
    sin_half_dlon = F.sin(F.radians(lon1 - lon0) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat0)) * F.cos(F.radians(lat1)) * sin_half_dlon**2
    )
    return F.when(haversine >= 1, math.pi / 2).otherwise(F.asin(F.sqrt(haversine))) * (
        2 * MEAN_EARTH_RADIUS_M
    )


def project(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project degrees to Web Mercator. NumPy equivalent of ``lon_to_x`` and ``lat_to_y``."""
    clamped_lat = np.clip(lat, -MAX_LATITUDE, MAX_LATITUDE)
    return (
        np.radians(lon) * MAP_RADIUS_M,
        np.log(np.tan(np.radians(clamped_lat) / 2 + math.pi / 4)) * MAP_RADIUS_M,
    )


def unproject(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert Web Mercator coordinates to degrees. NumPy equivalent of ``x_to_lon`` and ``y_to_lat``."""
    return np.degrees(x / MAP_RADIUS_M), np.degrees(
        np.arctan(np.exp(y / MAP_RADIUS_M)) * 2 - math.pi / 2
    )


def _to_web_mercator(m, lon, lat):
    return project(lon, lat) if m is np else (lon_to_x(lon), lat_to_y(lat))


def _from_web_mercator(m, x, y):
    return unproject(x, y) if m is np else (x_to_lon(x), y_to_lat(y))
