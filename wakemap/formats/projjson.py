"""Parse and build PROJJSON, the format GeoParquet uses to define a coordinate reference system (CRS).

Parsing it adds support for thousands of state and harbour grids that have no built-in definition. Unsupported
definitions are rejected rather than guessed, since a wrong guess would draw plausible lanes in the wrong place.
"""

import math

from wakemap.functions.datums import DATUMS, WGS84, Datum, HelmertTransform
from wakemap.functions.projections import (
    Azimuthal,
    Conic,
    Ellipsoid,
    Mercator,
    PolarStereographic,
    Projection,
    TransverseMercator,
)
from wakemap.functions.systems import ProjectedSystem

# Name, code and unit of each projection parameter, from the EPSG registry.
_CYLINDRICAL_PARAMETERS = {
    "origin_lat": ("Latitude of natural origin", 8801, "degree"),
    "origin_lon": ("Longitude of natural origin", 8802, "degree"),
    "scale": ("Scale factor at natural origin", 8805, "unity"),
    "false_easting": ("False easting", 8806, "metre"),
    "false_northing": ("False northing", 8807, "metre"),
}
_CONIC_PARAMETERS = {
    "origin_lat": ("Latitude of false origin", 8821, "degree"),
    "origin_lon": ("Longitude of false origin", 8822, "degree"),
    "first_parallel": ("Latitude of 1st standard parallel", 8823, "degree"),
    "second_parallel": ("Latitude of 2nd standard parallel", 8824, "degree"),
    "false_easting": ("Easting at false origin", 8826, "metre"),
    "false_northing": ("Northing at false origin", 8827, "metre"),
}
_UNSCALED_PARAMETERS = {
    key: entry for key, entry in _CYLINDRICAL_PARAMETERS.items() if key != "scale"
}
_POLAR_PARAMETERS = {
    "true_parallel": ("Latitude of standard parallel", 8832, "degree"),
    "origin_lon": ("Longitude of origin", 8833, "degree"),
    "false_easting": ("False easting", 8806, "metre"),
    "false_northing": ("False northing", 8807, "metre"),
}
# EPSG method code -> (name, projection class, fixed fields, parameter specs).
_PROJECTION_METHODS = {
    9802: (
        "Lambert Conic Conformal (2SP)",
        Conic,
        {"equal_area": False},
        _CONIC_PARAMETERS,
    ),
    9804: ("Mercator (variant A)", Mercator, {}, _CYLINDRICAL_PARAMETERS),
    9807: ("Transverse Mercator", TransverseMercator, {}, _CYLINDRICAL_PARAMETERS),
    9820: ("Lambert Azimuthal Equal Area", Azimuthal, {}, _UNSCALED_PARAMETERS),
    9822: ("Albers Equal Area", Conic, {"equal_area": True}, _CONIC_PARAMETERS),
    9829: (
        "Polar Stereographic (variant B)",
        PolarStereographic,
        {},
        _POLAR_PARAMETERS,
    ),
}
# Datum shift method code -> sign that converts its rotations to the position vector convention.
_DATUM_SHIFT_METHODS = {9603: 0, 9606: 1, 9607: -1}
_TRANSLATIONS = (8605, 8606, 8607)
_ROTATIONS = (8608, 8609, 8610)
_SCALE_DIFFERENCE = 8611
_UNIT_FACTORS = {
    "metre": 1.0,
    "unity": 1.0,
    "ppm": 1e-6,
    "degree": math.radians(1),
    "arc-second": math.radians(1 / 3600),
}


def get_identifier(definition: dict) -> str:
    """Return the ``authority:code`` identifier of a PROJJSON object."""
    identifier = definition.get("id") or definition.get("ids", [{}])[0]
    return f"{identifier.get('authority')}:{identifier.get('code')}"


def parse(definition: dict) -> ProjectedSystem | Datum:
    """Parse a projected CRS, or the datum of a geographic CRS in degrees. Raise ``ValueError`` for anything else.

    The datum must be in ``DATUMS``, unless the definition is a bound CRS with its own transformation to WGS 84.
    """
    try:
        source_crs = definition.get("source_crs", definition)
        base_crs = source_crs.get("base_crs", source_crs)
        datum = (
            DATUMS[get_identifier(base_crs)]
            if source_crs is definition
            else _parse_bound_datum(base_crs, definition)
        )
        if source_crs["type"] == "ProjectedCRS":
            return _parse_projected_crs(source_crs, datum)
        if source_crs["type"] == "GeographicCRS" and math.isclose(
            _get_axis_unit(source_crs), _UNIT_FACTORS["degree"]
        ):
            return datum
    except (ArithmeticError, AttributeError, LookupError, TypeError) as error:
        raise ValueError(
            f"the coordinate system {definition.get('name')} is not understood at {error!r}"
        ) from error
    raise ValueError(
        f"the coordinate system {definition.get('name')} is neither projected nor in degrees"
    )


def build_projected_crs(system: ProjectedSystem, code: int) -> dict:
    """Build the PROJJSON for a projected CRS in metres."""
    projection = system.projection
    method_code, name, parameter_specs = next(
        (method_code, name, parameter_specs)
        for method_code, (
            name,
            projection_cls,
            fixed_fields,
            parameter_specs,
        ) in _PROJECTION_METHODS.items()
        if isinstance(projection, projection_cls)
        and fixed_fields.items() <= projection._asdict().items()
    )
    return _build_metric_crs(
        system.name,
        code,
        system.datum,
        _build_conversion(name, method_code, parameter_specs, projection),
    )


def build_web_mercator_crs() -> dict:
    """Build the PROJJSON for Web Mercator, the map's CRS."""
    conversion = _build_conversion(
        "Popular Visualisation Pseudo Mercator", 1024, _UNSCALED_PARAMETERS, None
    )
    return _build_metric_crs("Pseudo-Mercator", 3857, WGS84, conversion)


def build_geographic_crs(datum: Datum) -> dict:
    """Build the PROJJSON for a datum's geographic CRS in degrees."""
    return {
        "type": "GeographicCRS",
        "name": datum.name,
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum.full_name,
            "ellipsoid": datum.ellipsoid._asdict(),
        },
        "coordinate_system": {
            "subtype": "ellipsoidal",
            "axis": _axes(
                "degree",
                ("Geodetic latitude", "Lat", "north"),
                ("Geodetic longitude", "Lon", "east"),
            ),
        },
        "id": _build_epsg_id(datum.code),
    }


def _parse_projected_crs(definition: dict, datum: Datum) -> ProjectedSystem:
    conversion = definition["conversion"]
    _, projection_cls, fixed_fields, parameter_specs = _PROJECTION_METHODS[
        _get_code(conversion["method"])
    ]
    values = {
        key: _get_parameter_value(conversion, code, unit)
        for key, (_, code, unit) in parameter_specs.items()
        if key in projection_cls._fields
    }
    directions = {
        axis["direction"]
        for axis in definition["coordinate_system"]["axis"]
        if "meridian" not in axis
    }
    if directions & {"west", "south"}:
        raise ValueError(
            f"the axes of {definition['name']} do not point east and north"
        )
    projection = projection_cls(datum.ellipsoid, **fixed_fields, **values)
    unit = _get_axis_unit(definition)
    if min(unit, values.get("scale", 1)) <= 0:
        raise ValueError(f"{definition['name']} has no positive scale")
    # Fail fast on degenerate conic parameters instead of later in the job.
    projection.inverse()
    return ProjectedSystem(definition["name"], datum, projection, unit)


def _parse_bound_datum(base_crs: dict, bound_crs: dict) -> Datum:
    frame = base_crs.get("datum") or base_crs["datum_ensemble"]
    transformation = bound_crs["transformation"]
    if DATUMS[get_identifier(bound_crs["target_crs"])].shift or frame.get(
        "prime_meridian", {}
    ).get("longitude"):
        raise ValueError(
            f"{base_crs['name']} is not bound to WGS 84, or does not count from Greenwich"
        )
    shift = [
        _get_parameter_value(transformation, code, "metre") for code in _TRANSLATIONS
    ]
    if sign := _DATUM_SHIFT_METHODS[_get_code(transformation["method"])]:
        shift += [
            sign * _get_parameter_value(transformation, code, "arc-second")
            for code in _ROTATIONS
        ]
        shift.append(_get_parameter_value(transformation, _SCALE_DIFFERENCE, "ppm"))
    ellipsoid_spec = frame["ellipsoid"]
    semi_major = float(ellipsoid_spec["semi_major_axis"])
    inverse_flattening = ellipsoid_spec.get("inverse_flattening") or semi_major / (
        semi_major - ellipsoid_spec["semi_minor_axis"]
    )
    ellipsoid = Ellipsoid(ellipsoid_spec["name"], semi_major, inverse_flattening)
    return Datum(
        base_crs["name"], None, frame["name"], ellipsoid, HelmertTransform(*shift)
    )


def _get_parameter_value(operation: dict, code: int, unit: str) -> float:
    """Look up an operation's parameter by EPSG code and convert it to ``unit``."""
    parameter = {_get_code(entry): entry for entry in operation["parameters"]}[code]
    return parameter["value"] * (
        _get_unit_factor(parameter["unit"]) / _UNIT_FACTORS[unit]
    )


def _get_axis_unit(definition: dict) -> float:
    (factor,) = {
        _get_unit_factor(axis["unit"])
        for axis in definition["coordinate_system"]["axis"][:2]
    }
    return factor


def _get_unit_factor(unit: str | dict) -> float:
    return _UNIT_FACTORS[unit] if isinstance(unit, str) else unit["conversion_factor"]


def _get_code(definition: dict) -> int:
    return int(definition["id"]["code"])


def _build_metric_crs(name: str, code: int, datum: Datum, conversion: dict) -> dict:
    return {
        "type": "ProjectedCRS",
        "name": f"{datum.name} / {name}",
        "base_crs": build_geographic_crs(datum),
        "conversion": {"name": name, **conversion},
        "coordinate_system": {
            "subtype": "Cartesian",
            "axis": _axes(
                "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
            ),
        },
        "id": _build_epsg_id(code),
    }


def _build_conversion(
    method: str, code: int, parameter_specs: dict, projection: Projection | None
) -> dict:
    parameters = [
        {
            "name": name,
            "value": getattr(projection, key, 0),
            "unit": unit,
            "id": _build_epsg_id(parameter_code),
        }
        for key, (name, parameter_code, unit) in parameter_specs.items()
    ]
    return {
        "method": {"name": method, "id": _build_epsg_id(code)},
        "parameters": parameters,
    }


def _build_epsg_id(code: int) -> dict:
    return {"authority": "EPSG", "code": code}


def _axes(unit: str, *axes: tuple[str, str, str]) -> list[dict]:
    return [
        {
            "name": name,
            "abbreviation": abbreviation,
            "direction": direction,
            "unit": unit,
        }
        for name, abbreviation, direction in axes
    ]
