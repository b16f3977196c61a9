"""Geodetic datums, and the shifts that put positions from older charts where satellite receivers see them.

Read as WGS 84, a track on an older datum lies up to hundreds of metres off: many pixels in a harbour. A shift is a step
like those of ``projections``, so it runs on columns and on arrays.
"""

from typing import NamedTuple

import numpy as np

from wakemap.functions.projections import Ellipsoid, ConversionStep


class HelmertTransform(NamedTuple):
    """How Earth-centred position vectors move into WGS 84: by metres, arc seconds and parts per million."""

    x: float
    y: float
    z: float
    turn_x: float = 0.0
    turn_y: float = 0.0
    turn_z: float = 0.0
    growth: float = 0.0

    def matrix(self) -> np.ndarray:
        """The move in homogeneous coordinates."""
        a, b, c = np.radians(np.array([self.turn_x, self.turn_y, self.turn_z]) / 3600)
        matrix = np.array(
            [[1, -c, b, self.x], [c, 1, -a, self.y], [-b, a, 1, self.z], [0, 0, 0, 1]]
        )
        matrix[:3, :3] *= 1 + self.growth / 1e6
        return matrix


class Datum(NamedTuple):
    """A geodetic datum with the name and EPSG code of its system in degrees.

    One without a ``shift`` lies within about two metres of WGS 84, and is taken for it.
    """

    name: str
    code: int | None
    full_name: str
    ellipsoid: Ellipsoid
    shift: HelmertTransform | None = None

    def steps_to(self, target: "Datum") -> list[ConversionStep]:
        """From degrees on this datum to degrees on another.

        Tracks have no heights. Points are taken to lie midway between both ellipsoids, so the way back undoes the step.
        """
        if self == target or not (self.shift or target.shift):
            return []
        there, back = (
            datum.shift.matrix() if datum.shift else np.eye(4)
            for datum in (self, target)
        )
        moves = np.linalg.solve(back, there)[:3].tolist()
        old = self.ellipsoid
        new = target.ellipsoid
        offset = [row[3] for row in moves]
        axis = old.semi_major_axis
        gap_at_equator = axis * moves[0][0] - new.semi_major_axis
        gap_at_poles = old.semi_minor_axis * moves[0][0] - new.semi_minor_axis

        def along(direction, factors):
            return sum(part * factor for part, factor in zip(direction, factors))

        def shifted(m, lon, lat):
            lon = m.radians(lon)
            sine = m.sin(m.radians(lat))
            cosine = m.cos(m.radians(lat))
            up = (cosine * m.cos(lon), cosine * m.sin(lon), sine)
            to_axis = old.normal_radius(m, sine)
            height = (
                along(up, offset)
                + sine**2 * (gap_at_poles - gap_at_equator)
                + gap_at_equator
            ) / 2
            foot = to_axis * sine * -(old.eccentricity**2)
            x, y, z = (
                (to_axis - height) * along(up, row) + foot * row[2] + row[3]
                for row in moves
            )
            # The point lies on an ellipsoid of this size relative to the new one, which tilts its normal a little.
            size = m.hypot(m.hypot(x, y) / new.semi_major_axis, z / new.semi_minor_axis)
            squeeze = 1 - new.eccentricity**2 / size
            return m.degrees(m.atan2(y, x)), m.degrees(
                m.atan2(z, m.hypot(x, y) * squeeze)
            )

        return [shifted]


# Names, codes and parameters are those of the EPSG registry. Each shift is the mean for the datum's main area.
GRS80 = Ellipsoid("GRS 1980", 6378137.0, 298.257222101)
AIRY = Ellipsoid("Airy 1830", 6377563.396, 299.3249646)
BESSEL = Ellipsoid("Bessel 1841", 6377397.155, 299.1528128)
CLARKE = Ellipsoid("Clarke 1866", 6378206.4, 294.9786982)
HAYFORD = Ellipsoid("International 1924", 6378388.0, 297.0)

WGS84 = Datum(
    "WGS 84",
    4326,
    "World Geodetic System 1984",
    Ellipsoid("WGS 84", 6378137.0, 298.257223563),
)
NAD83 = Datum("NAD83", 4269, "North American Datum 1983", GRS80)
ETRS89 = Datum("ETRS89", 4258, "European Terrestrial Reference System 1989", GRS80)
GDA94 = Datum("GDA94", 4283, "Geocentric Datum of Australia 1994", GRS80)
ED50 = Datum(
    "ED50", 4230, "European Datum 1950", HAYFORD, HelmertTransform(-87, -98, -121)
)
NAD27 = Datum(
    "NAD27", 4267, "North American Datum 1927", CLARKE, HelmertTransform(-8, 160, 176)
)
OSGB36 = Datum(
    "OSGB36",
    4277,
    "Ordnance Survey of Great Britain 1936",
    AIRY,
    HelmertTransform(446.448, -125.157, 542.06, 0.15, 0.247, 0.842, -20.489),
)
_OTHER_DATUMS = (
    Datum("NAD83(HARN)", 4152, "NAD83 (High Accuracy Reference Network)", GRS80),
    Datum("NZGD2000", 4167, "New Zealand Geodetic Datum 2000", GRS80),
    Datum("Tokyo", 4301, "Tokyo", BESSEL, HelmertTransform(-146.414, 507.337, 680.507)),
    Datum("NAD83(CSRS)", 4617, "NAD83 Canadian Spatial Reference System", GRS80),
    Datum("NAD83(2011)", 6318, "NAD83 (National Spatial Reference System 2011)", GRS80),
    Datum("JGD2011", 6668, "Japanese Geodetic Datum 2011", GRS80),
    Datum("GDA2020", 7844, "Geocentric Datum of Australia 2020", GRS80),
)

DATUMS = {
    f"EPSG:{datum.code}": datum
    for datum in (WGS84, NAD83, ETRS89, GDA94, ED50, NAD27, OSGB36, *_OTHER_DATUMS)
}
DATUMS["OGC:CRS84"] = WGS84
