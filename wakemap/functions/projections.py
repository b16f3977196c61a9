"""Ellipsoidal cylindrical, conic and azimuthal projections used in port and national datasets.

A conversion is a list of steps, each mapping one coordinate pair to another. A step takes a math module ``m`` and uses
only functions common to ``numpy`` and ``pyspark.sql.functions``, so it works on arrays and columns. Spark evaluates the
steps sequentially, so no subexpression is repeated. The inverses are non-iterative: they use closed forms and series in
the third flattening (Karney, 2011 and 2023; Snyder, 1987), accurate to well under a millimetre. Coordinates outside a
projection's domain yield NaN.
"""

import math
from collections.abc import Callable, Iterable
from types import ModuleType
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import ColumnLike, as_column

NumericLike = Column | np.ndarray | float
ConversionStep = Callable[
    [ModuleType, NumericLike, NumericLike], tuple[NumericLike, NumericLike]
]

# Row j holds the coefficients of n, n^2, n^3 and n^4 in the sin(2 * j * theta) term, where n is the third flattening.
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)

# Maximum distance from the central meridian at which the transverse Mercator series are valid.
_MAX_EASTING_M = 5e6
# A longitude less than a millimetre past 180 degrees is rounding error and must not wrap around the antimeridian.
_FULL_TURN_WITH_TOLERANCE = 360 + 2e-8


class Ellipsoid(NamedTuple):
    """A reference ellipsoid. Angles are in radians unless stated otherwise."""

    name: str
    semi_major_axis: float
    inverse_flattening: float

    @property
    def semi_minor_axis(self) -> float:
        return self.semi_major_axis * (1 - 1 / self.inverse_flattening)

    @property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def eccentricity(self) -> float:
        return math.sqrt(2 * self.inverse_flattening - 1) / self.inverse_flattening

    def series(self, coeff_table: Iterable[tuple]) -> list[tuple[int, float]]:
        """Return the angle multiplier and coefficient of each series term for this ellipsoid."""
        powers = [self.third_flattening**power for power in range(1, 5)]
        return [
            (2 * term, math.sumprod(row, powers))
            for term, row in enumerate(coeff_table, start=1)
        ]

    def parallel_radius(self, lat: float) -> float:
        """Return the radius of the parallel at a latitude, in metres."""
        return (
            self.semi_major_axis
            * math.cos(lat)
            / math.sqrt(1 - (self.eccentricity * math.sin(lat)) ** 2)
        )

    def normal_radius(self, m: ModuleType, sin_lat: NumericLike) -> NumericLike:
        """Return the prime vertical radius of curvature in metres, given the sine of the latitude."""
        return self.semi_major_axis / m.sqrt(1 - (sin_lat * self.eccentricity) ** 2)

    def isometric(self, m: ModuleType, lat: NumericLike) -> NumericLike:
        """Convert geodetic latitude to isometric latitude."""
        return (
            m.asinh(m.tan(lat))
            - m.atanh(m.sin(lat) * self.eccentricity) * self.eccentricity
        )

    def belt_area(self, m: ModuleType, lat: NumericLike) -> NumericLike:
        """Return the surface area between the equator and a parallel, divided by pi."""
        e, sin_lat = self.eccentricity, m.sin(lat)
        return (sin_lat / (1 - (sin_lat * e) ** 2) + m.atanh(sin_lat * e) / e) * (
            (1 - e * e) * self.semi_major_axis**2
        )

    def degrees_from(
        self, coeff_table: Iterable[tuple], central_meridian: float
    ) -> ConversionStep:
        """Return a step converting an offset from the central meridian and an auxiliary latitude to geodetic degrees."""
        series = self.series(coeff_table)

        def to_degrees(m, dlon, aux_lat):
            # Propagate a NaN latitude to the longitude, so that clamping the latitude to the map cannot mask it.
            lon = m.degrees(dlon) + central_meridian + aux_lat * 0.0
            lat = m.degrees(
                aux_lat + sum(m.sin(aux_lat * k) * coeff for k, coeff in series)
            )
            return lon - m.rint(lon / _FULL_TURN_WITH_TOLERANCE) * 360, lat

        return to_degrees


class TransverseMercator(NamedTuple):
    """Transverse Mercator projection (Krueger series), used by UTM and many national grids. Angles are in degrees."""

    ellipsoid: Ellipsoid
    origin_lat: float
    origin_lon: float
    scale: float
    false_easting: float
    false_northing: float

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert longitude and latitude to easting and northing."""
        radius, equator_y = self._radius_and_equator()

        def to_spherical_tm(m, dlon, lat):
            isometric_lat = self.ellipsoid.isometric(m, lat)
            return m.atanh(m.sin(dlon) / m.cosh(isometric_lat)), m.atan2(
                m.sinh(isometric_lat), m.cos(dlon)
            )

        def to_metres(m, eta, xi):
            return (
                _nan_beyond_limit(m, eta * radius, _MAX_EASTING_M) + self.false_easting,
                xi * radius + equator_y,
            )

        return [
            _make_to_radians_step(self.origin_lon),
            to_spherical_tm,
            self._bent(_CONFORMAL_TO_RECTIFYING),
            to_metres,
        ]

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert easting and northing to longitude and latitude."""
        radius, equator_y = self._radius_and_equator()

        def normalise(m, x, y):
            eta = _nan_beyond_limit(m, x - self.false_easting, _MAX_EASTING_M) / radius
            return eta, _nan_beyond_limit(m, (y - equator_y) / radius, math.pi)

        def to_conformal_sphere(m, eta, xi):
            sinh_eta, cos_xi = m.sinh(eta), m.cos(xi)
            return m.atan2(sinh_eta, cos_xi), m.atan2(
                m.sin(xi), m.hypot(sinh_eta, cos_xi)
            )

        to_degrees = self.ellipsoid.degrees_from(
            _CONFORMAL_TO_GEODETIC, self.origin_lon
        )
        return [
            normalise,
            self._bent(_RECTIFYING_TO_CONFORMAL),
            to_conformal_sphere,
            to_degrees,
        ]

    def _bent(self, coeff_table: Iterable[tuple]) -> ConversionStep:
        """Return a step that applies a latitude conversion series to the complex coordinate ``xi + i * eta``.

        ``xi`` and ``eta`` are the normalised northing and easting.
        """
        series = self.ellipsoid.series(coeff_table)

        def apply_series(m, eta, xi):
            return (
                eta
                + sum(m.cos(xi * k) * m.sinh(eta * k) * coeff for k, coeff in series),
                xi
                + sum(m.sin(xi * k) * m.cosh(eta * k) * coeff for k, coeff in series),
            )

        return apply_series

    def _radius_and_equator(self) -> tuple[float, float]:
        """Return the scaled rectifying radius (metres per radian on the central meridian) and the equator's northing."""
        n = self.ellipsoid.third_flattening
        radius = (
            self.scale
            * self.ellipsoid.semi_major_axis
            / (1 + n)
            * (1 + n**2 / 4 + n**4 / 64)
        )
        conformal_lat = math.atan(
            math.sinh(self.ellipsoid.isometric(math, math.radians(self.origin_lat)))
        )
        _, rectifying_lat = self._bent(_CONFORMAL_TO_RECTIFYING)(
            math, 0.0, conformal_lat
        )
        return radius, self.false_northing - rectifying_lat * radius


class Conic(NamedTuple):
    """Albers projection if ``equal_area``, otherwise Lambert conformal conic, with two distinct standard parallels."""

    ellipsoid: Ellipsoid
    equal_area: bool
    origin_lat: float
    origin_lon: float
    first_parallel: float
    second_parallel: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert longitude and latitude to easting and northing."""
        cone_constant, apex_y, lat_to_radius, _ = self._cone()

        def to_polar(m, dlon, lat):
            return dlon * cone_constant, lat_to_radius(m, lat)

        def to_metres(m, angle, radius):
            return radius * m.sin(angle) + self.false_easting, apex_y - radius * m.cos(
                angle
            )

        return [_make_to_radians_step(self.origin_lon), to_polar, to_metres]

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert easting and northing to longitude and latitude."""
        cone_constant, apex_y, _, radius_to_aux_lat = self._cone()
        sign = math.copysign(1, cone_constant)

        def to_auxiliary_sphere(m, x, y):
            dx = (x - self.false_easting) * sign
            dy = (apex_y - y) * sign
            return _nan_beyond_limit(
                m, m.atan2(dx, dy) / cone_constant, math.pi + 1e-9
            ), radius_to_aux_lat(m, m.hypot(dx, dy))

        coeff_table = (
            _AUTHALIC_TO_GEODETIC if self.equal_area else _CONFORMAL_TO_GEODETIC
        )
        return [
            to_auxiliary_sphere,
            self.ellipsoid.degrees_from(coeff_table, self.origin_lon),
        ]

    def _cone(self) -> tuple[float, float, Callable, Callable]:
        """Return the cone constant, the northing of the apex, and two conversion functions.

        The first maps a latitude to its distance from the apex; the second maps that distance to an auxiliary latitude.
        """
        ellipsoid = self.ellipsoid
        parallels = (
            math.radians(self.first_parallel),
            math.radians(self.second_parallel),
        )
        r1, r2 = map(ellipsoid.parallel_radius, parallels)
        lat_to_q = ellipsoid.belt_area if self.equal_area else ellipsoid.isometric
        q1, q2 = (lat_to_q(math, parallel) for parallel in parallels)
        numerator = r1**2 - r2**2 if self.equal_area else math.log(r1 / r2)
        cone_constant = numerator / (q2 - q1)
        slant_height = r1 / cone_constant
        hemisphere_area = ellipsoid.belt_area(math, math.pi / 2)

        def lat_to_radius(m, lat):
            scaled_dq = (lat_to_q(m, lat) - q1) * cone_constant
            return (
                m.sqrt(r1**2 - scaled_dq) / cone_constant
                if self.equal_area
                else m.exp(-scaled_dq) * slant_height
            )

        def radius_to_aux_lat(m, radius):
            if self.equal_area:
                return m.asin(
                    ((slant_height**2 - radius**2) * cone_constant + q1)
                    / hemisphere_area
                )
            return m.atan(
                m.sinh(q1 - m.log(radius / abs(slant_height)) / cone_constant)
            )

        return (
            cone_constant,
            self.false_northing + lat_to_radius(math, math.radians(self.origin_lat)),
            lat_to_radius,
            radius_to_aux_lat,
        )


class Mercator(NamedTuple):
    """Mercator projection, used for nautical charts. Unlike Web Mercator, it is conformal on the ellipsoid."""

    ellipsoid: Ellipsoid
    origin_lon: float
    scale: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert longitude and latitude to easting and northing."""
        radius = self.ellipsoid.semi_major_axis * self.scale

        def to_metres(m, dlon, lat):
            isometric_lat = self.ellipsoid.isometric(m, lat)
            return (
                dlon * radius + self.false_easting,
                isometric_lat * radius + self.false_northing,
            )

        return [_make_to_radians_step(self.origin_lon), to_metres]

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert easting and northing to longitude and latitude."""
        radius = self.ellipsoid.semi_major_axis * self.scale

        def to_conformal_sphere(m, x, y):
            dlon = _nan_beyond_limit(
                m, (x - self.false_easting) / radius, math.pi + 1e-9
            )
            return dlon, m.atan(m.sinh((y - self.false_northing) / radius))

        return [
            to_conformal_sphere,
            self.ellipsoid.degrees_from(_CONFORMAL_TO_GEODETIC, self.origin_lon),
        ]


class PolarStereographic(NamedTuple):
    """Polar stereographic projection, used for ice charts. It is centred on the pole nearest ``true_parallel``."""

    ellipsoid: Ellipsoid
    true_parallel: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert longitude and latitude to easting and northing."""
        pole_sign, equator_radius = self._pole_and_equator()

        def to_polar(m, dlon, lat):
            return (
                dlon,
                m.exp(self.ellipsoid.isometric(m, lat) * -pole_sign) * equator_radius,
            )

        def to_metres(m, dlon, radius):
            return (
                radius * m.sin(dlon) + self.false_easting,
                radius * m.cos(dlon) * -pole_sign + self.false_northing,
            )

        return [_make_to_radians_step(self.origin_lon), to_polar, to_metres]

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert easting and northing to longitude and latitude."""
        pole_sign, equator_radius = self._pole_and_equator()

        def to_conformal_sphere(m, x, y):
            dx = x - self.false_easting
            dy = (y - self.false_northing) * -pole_sign
            return (
                m.atan2(dx, dy),
                (math.pi / 2 - m.atan(m.hypot(dx, dy) / equator_radius) * 2)
                * pole_sign,
            )

        return [
            to_conformal_sphere,
            self.ellipsoid.degrees_from(_CONFORMAL_TO_GEODETIC, self.origin_lon),
        ]

    def _pole_and_equator(self) -> tuple[float, float]:
        """Return the pole's sign (1 for north, -1 for south) and the projected distance from it to the equator."""
        ellipsoid = self.ellipsoid
        parallel = math.radians(abs(self.true_parallel))
        equator_radius = ellipsoid.parallel_radius(parallel) * math.exp(
            ellipsoid.isometric(math, parallel)
        )
        return math.copysign(1, self.true_parallel), equator_radius


class Azimuthal(NamedTuple):
    """Lambert azimuthal equal-area projection with an arbitrary origin, used for statistical grids."""

    ellipsoid: Ellipsoid
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    def forward(self) -> list[ConversionStep]:
        """Return the steps that convert longitude and latitude to easting and northing."""
        hemisphere_area, sin_origin, cos_origin, x_radius, y_radius = self._sphere()

        def to_authalic_sphere(m, dlon, lat):
            return dlon, self.ellipsoid.belt_area(m, lat) / hemisphere_area

        def to_metres(m, dlon, sin_authalic):
            cos_authalic = m.sqrt(m.abs(1 - sin_authalic * sin_authalic))
            sphere_x = cos_authalic * m.cos(dlon)
            scale = (
                (sin_authalic * sin_origin + sphere_x * cos_origin + 1) / 2
            ) ** -0.5
            x = cos_authalic * m.sin(dlon)
            y = sin_authalic * cos_origin - sphere_x * sin_origin
            return (
                x * scale * x_radius + self.false_easting,
                y * scale * y_radius + self.false_northing,
            )

        return [_make_to_radians_step(self.origin_lon), to_authalic_sphere, to_metres]

    def inverse(self) -> list[ConversionStep]:
        """Return the steps that convert easting and northing to longitude and latitude."""
        _, sin_origin, cos_origin, x_radius, y_radius = self._sphere()

        def normalise(m, x, y):
            return (x - self.false_easting) / x_radius, (
                y - self.false_northing
            ) / y_radius

        def to_authalic_sphere(m, x, y):
            up = 1 - (x * x + y * y) / 2
            east, north = (coord * m.sqrt((up + 1) / 2) for coord in (x, y))
            sphere_x = up * cos_origin - north * sin_origin
            return m.atan2(east, sphere_x), m.atan2(
                up * sin_origin + north * cos_origin, m.hypot(east, sphere_x)
            )

        return [
            normalise,
            to_authalic_sphere,
            self.ellipsoid.degrees_from(_AUTHALIC_TO_GEODETIC, self.origin_lon),
        ]

    def _sphere(self) -> tuple[float, float, float, float, float]:
        """Return a hemisphere's ``belt_area``, the sine and cosine of the origin's authalic latitude, and two radii.

        The x and y radii are scaled so that there is no shape distortion at the origin.
        """
        ellipsoid = self.ellipsoid
        origin_lat = math.radians(self.origin_lat)
        hemisphere_area = ellipsoid.belt_area(math, math.pi / 2)
        radius = math.sqrt(hemisphere_area / 2)
        sin_origin = ellipsoid.belt_area(math, origin_lat) / hemisphere_area
        cos_origin = math.sqrt(1 - sin_origin * sin_origin)
        x_radius = (
            ellipsoid.parallel_radius(origin_lat) / cos_origin if cos_origin else radius
        )
        return (
            hemisphere_area,
            sin_origin,
            cos_origin,
            x_radius,
            radius * radius / x_radius,
        )


Projection = TransverseMercator | Conic | Mercator | PolarStereographic | Azimuthal


def convert_arrays(
    x: np.ndarray, y: np.ndarray, steps: Iterable[ConversionStep]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply conversion steps to NumPy arrays inside a Spark task."""
    with np.errstate(all="ignore"):
        for step in steps:
            x, y = step(np, x, y)
    return x, y


def convert_points(points: Column, steps: Iterable[ConversionStep]) -> Column:
    """Apply conversion steps in the JVM to an array column of structs with ``x`` and ``y`` fields."""

    def make_point_converter(step: ConversionStep) -> Callable[[Column], Column]:
        return lambda point: _make_point(*step(F, point["x"], point["y"]))

    for step in steps:
        points = F.transform(points, make_point_converter(step))
    return points


def convert_point(
    x: ColumnLike, y: ColumnLike, steps: Iterable[ConversionStep]
) -> Column:
    """Apply ``convert_points`` to a single point, such as a position report."""
    return convert_points(F.array(_make_point(as_column(x), as_column(y))), steps)[0]


def _make_point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _make_to_radians_step(central_meridian: float) -> ConversionStep:
    def to_radians(m, lon, lat):
        dlon = lon - central_meridian
        return m.radians(dlon - m.rint(dlon / 360) * 360), m.radians(lat)

    return to_radians


def _nan_beyond_limit(m: ModuleType, value: NumericLike, limit: float) -> NumericLike:
    """Return ``value``, or NaN if its magnitude exceeds ``limit``. Relies on ``sqrt`` of a negative being NaN."""
    return value + m.sqrt(limit - m.abs(value)) * 0.0
