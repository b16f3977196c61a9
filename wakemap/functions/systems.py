"""Projected coordinate systems that can be looked up by EPSG code, with parameters from the EPSG registry."""

from typing import NamedTuple

from wakemap.functions.datums import (
    AIRY,
    ED50,
    ETRS89,
    GDA94,
    GRS80,
    NAD27,
    NAD83,
    OSGB36,
    WGS84,
    Datum,
)
from wakemap.functions.projections import (
    Azimuthal,
    Conic,
    Mercator,
    PolarStereographic,
    Projection,
    ConversionStep,
    TransverseMercator,
)


class ProjectedSystem(NamedTuple):
    """A projected CRS, defined by a datum, a projection and a linear ``unit`` (metres per coordinate unit)."""

    name: str
    datum: Datum
    projection: Projection
    unit: float = 1.0

    @property
    def keeps_areas(self) -> bool:
        return isinstance(self.projection, Azimuthal) or getattr(
            self.projection, "equal_area", False
        )

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert degrees on this system's datum to projected coordinates."""
        return self.projection.forward() + _make_scale_steps(1 / self.unit)

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert projected coordinates to degrees on this system's datum."""
        return _make_scale_steps(self.unit) + self.projection.inverse()


# Base EPSG code (the zone number is added to it), datum, zones and hemisphere.
_UTM_FAMILIES = (
    (23000, ED50, range(28, 39), "N"),
    (25800, ETRS89, range(28, 38), "N"),
    (26700, NAD27, range(1, 23), "N"),
    (26900, NAD83, range(1, 24), "N"),
    (32600, WGS84, range(1, 61), "N"),
    (32700, WGS84, range(1, 61), "S"),
)
# Datum, name, equal-area flag, origin, standard parallels, false easting and false northing.
_CONIC_SYSTEMS = {
    3005: (NAD83, "BC Albers", True, 45, -126, 50, 58.5, 1_000_000, 0),
    3034: (ETRS89, "LCC Europe", False, 52, 10, 35, 65, 4_000_000, 2_800_000),
    3310: (NAD83, "California Albers", True, 0, -120, 34, 40.5, 0, -4_000_000),
    3338: (NAD83, "Alaska Albers", True, 50, -154, 55, 65, 0, 0),
    3577: (GDA94, "Australian Albers", True, 0, 132, -18, -36, 0, 0),
    3978: (NAD83, "Canada Atlas Lambert", False, 49, -95, 49, 77, 0, 0),
    5070: (NAD83, "Conus Albers", True, 23, -96, 29.5, 45.5, 0, 0),
}
_OTHER_SYSTEMS = {
    3031: (
        "Antarctic Polar Stereographic",
        WGS84,
        PolarStereographic(WGS84.ellipsoid, -71, 0),
    ),
    3035: ("LAEA Europe", ETRS89, Azimuthal(GRS80, 52, 10, 4_321_000, 3_210_000)),
    3395: ("World Mercator", WGS84, Mercator(WGS84.ellipsoid, 0)),
    3413: (
        "NSIDC Sea Ice Polar Stereographic North",
        WGS84,
        PolarStereographic(WGS84.ellipsoid, 70, -45),
    ),
    3832: ("PDC Mercator", WGS84, Mercator(WGS84.ellipsoid, 150)),
    3995: (
        "Arctic Polar Stereographic",
        WGS84,
        PolarStereographic(WGS84.ellipsoid, 71, 0),
    ),
    6931: ("NSIDC EASE-Grid 2.0 North", WGS84, Azimuthal(WGS84.ellipsoid, 90, 0)),
    6932: ("NSIDC EASE-Grid 2.0 South", WGS84, Azimuthal(WGS84.ellipsoid, -90, 0)),
    27700: (
        "British National Grid",
        OSGB36,
        TransverseMercator(AIRY, 49, -2, 0.9996012717, 400_000, -100_000),
    ),
}


def _make_scale_steps(factor: float) -> list[ConversionStep]:
    return [] if factor == 1 else [lambda m, x, y: (x * factor, y * factor)]


def _make_utm_system(datum: Datum, zone: int, hemisphere: str) -> ProjectedSystem:
    false_northing = 10_000_000 if hemisphere == "S" else 0
    projection = TransverseMercator(
        datum.ellipsoid, 0, 6 * zone - 183, 0.9996, 500_000, false_northing
    )
    return ProjectedSystem(f"UTM zone {zone}{hemisphere}", datum, projection)


PROJECTED_SYSTEMS = {
    f"EPSG:{code}": ProjectedSystem(name, datum, Conic(datum.ellipsoid, *parameters))
    for code, (datum, name, *parameters) in _CONIC_SYSTEMS.items()
} | {
    f"EPSG:{base_code + zone}": _make_utm_system(datum, zone, hemisphere)
    for base_code, datum, zones, hemisphere in _UTM_FAMILIES
    for zone in zones
}
PROJECTED_SYSTEMS |= {
    f"EPSG:{code}": ProjectedSystem(*fields) for code, fields in _OTHER_SYSTEMS.items()
}
