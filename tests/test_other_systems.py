"""Tests for polar, azimuthal and Mercator projections, legacy datums, and custom CRSs defined in file metadata."""

import json
import math

import numpy as np
import pytest

from tests.shapes import line, parse_wkb_lines
from tests.test_projections import METRES_PER_US_FOOT, degrees, max_ground_error_m
from tests.test_track_store import write_parquet
from wakemap.canvas import Box
from wakemap.formats import projjson
from wakemap.functions.datums import (
    BESSEL,
    DATUMS,
    ED50,
    NAD27,
    OSGB36,
    WGS84,
    HelmertTransform,
)
from wakemap.functions.mercator import Crs, project
from wakemap.functions.projections import (
    Conic,
    Ellipsoid,
    Mercator,
    PolarStereographic,
    convert_arrays,
    convert_point,
)
from wakemap.functions.systems import PROJECTED_SYSTEMS, ProjectedSystem
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.plans.preprocess import preprocess
from wakemap.sources.tracks import to_tracks, read_delivery

# Worked examples from the EPSG guidance note on coordinate conversions, published to centimetre precision.
CONTROL_POINTS = {
    "azimuthal": (
        PROJECTED_SYSTEMS["EPSG:3035"].projection,
        (5.0, 50.0),
        (3962799.45, 2999718.85),
    ),
    "polar": (
        PolarStereographic(WGS84.ellipsoid, -71, 70, 6e6, 6e6),
        (120.0, -75.0),
        (7255380.79, 7053389.56),
    ),
    "chart": (
        Mercator(BESSEL, 110, 0.997, 3_900_000, 900_000),
        (120.0, -3.0),
        (5009726.58, 569150.82),
    ),
}
# The note's two datum shift examples as (datum, source lon/lat, WGS 84 lon/lat), published to 0.001 arcseconds.
DATUM_SHIFT_POINTS = {
    "translation": (
        ED50._replace(shift=HelmertTransform(-84.87, -96.49, -116.95)),
        (degrees(2, 7, 51.477), degrees(53, 48, 36.565)),
        (degrees(2, 7, 46.38), degrees(53, 48, 33.82)),
    ),
    "position vector": (
        WGS84._replace(
            ellipsoid=Ellipsoid("WGS 72", 6378135, 298.26),
            shift=HelmertTransform(0, 0, 4.5, 0, 0, 0.554, 0.219),
        ),
        (4.0, 55.0),
        (degrees(4, 0, 0.554), degrees(55, 0, 0.090)),
    ),
}


def convert_with_both_backends(spark, *conversions):
    yield spark.range(1).select(
        *(convert_point(*point, steps) for point, steps in conversions)
    ).first()
    yield [
        np.ravel(convert_arrays(*np.array([point]).T, steps))
        for point, steps in conversions
    ]


def build_texas_feet_crs() -> dict:
    projection = Conic(
        NAD27.ellipsoid,
        False,
        degrees(27, 50),
        -99,
        degrees(28, 23),
        degrees(30, 17),
        2_000_000,
    )
    definition = projjson.build_projected_crs(
        ProjectedSystem("Texas South Central", NAD27, projection), 32040
    )
    for entry in (
        *definition["conversion"]["parameters"][-2:],
        *definition["coordinate_system"]["axis"],
    ):
        entry["unit"] = {
            "type": "LinearUnit",
            "name": "US survey foot",
            "conversion_factor": METRES_PER_US_FOOT,
        }
    return definition


def build_geoparquet_metadata(definition: dict) -> dict[str, str]:
    columns = {"shape": {"encoding": "WKB", "crs": definition}}
    return {
        "geo": json.dumps(
            {"version": "1.1.0", "primary_column": "shape", "columns": columns}
        )
    }


@pytest.mark.parametrize("name", CONTROL_POINTS)
def test_projection_matches_control_point(spark, name):
    projection, lon_lat, xy = CONTROL_POINTS[name]
    for projected, unprojected in convert_with_both_backends(
        spark, (lon_lat, projection.forward()), (xy, projection.inverse())
    ):
        assert math.dist(projected, xy) < 0.01
        assert max_ground_error_m(unprojected, lon_lat) < 0.01


@pytest.mark.parametrize("name", DATUM_SHIFT_POINTS)
def test_datum_shift_matches_control_point(spark, name):
    datum, source, target = DATUM_SHIFT_POINTS[name]
    for forward, inverse in convert_with_both_backends(
        spark, (source, datum.steps_to(WGS84)), (target, WGS84.steps_to(datum))
    ):
        assert (
            max(
                max_ground_error_m(forward, target), max_ground_error_m(inverse, source)
            )
            < 0.03
        )


def test_every_builtin_crs_round_trips_through_projjson():
    for name, system in PROJECTED_SYSTEMS.items():
        assert (
            projjson.parse(projjson.build_projected_crs(system, 0))[1:] == system[1:]
        ), name
    assert all(
        projjson.parse(projjson.build_geographic_crs(datum)) == datum
        for datum in DATUMS.values()
    )


def test_crs_in_us_survey_feet_matches_control_point():
    steps = Crs("EPSG:4267").steps_to(Crs(json.dumps(build_texas_feet_crs())))
    assert convert_arrays(-96.0, 28.5, steps) == pytest.approx(
        (2963503.91, 254759.80), abs=0.01
    )


@pytest.mark.parametrize(("method", "sign"), [(9606, 1), (9607, -1)])
def test_parses_datum_shift_from_bound_crs(method, sign):
    units = (
        3 * ["metre"]
        + 3 * [{"conversion_factor": math.radians(1 / 3600)}]
        + [{"conversion_factor": 1e-6}]
    )
    values = np.multiply(OSGB36.shift, [1, 1, 1, sign, sign, sign, 1])
    parameters = [
        {"id": {"code": 8605 + i}, "value": values[i], "unit": units[i]}
        for i in range(7)
    ]
    bound_crs = {
        "type": "BoundCRS",
        "source_crs": projjson.build_geographic_crs(OSGB36._replace(code=0)),
        "target_crs": projjson.build_geographic_crs(WGS84),
        "transformation": {
            "method": {"id": {"code": method}},
            "parameters": parameters,
        },
    }
    assert projjson.parse(bound_crs) == OSGB36._replace(code=None)


@pytest.mark.parametrize(
    "damage",
    [
        lambda crs: crs["base_crs"]["id"].update(code=4289),
        lambda crs: crs["conversion"]["method"]["id"].update(code=9809),
        lambda crs: crs["conversion"]["parameters"].pop(),
        lambda crs: crs["conversion"]["parameters"][2].update(value=degrees(30, 17)),
        lambda crs: crs["coordinate_system"]["axis"][0].update(direction="west"),
        lambda crs: crs["coordinate_system"]["axis"][0].update(unit="metre"),
        lambda crs: crs.update(type="EngineeringCRS"),
    ],
    ids=[
        "datum",
        "method",
        "missing parameter",
        "no cone",
        "westing",
        "mixed units",
        "type",
    ],
)
def test_rejects_unsupported_crs_definition(damage):
    damage(definition := build_texas_feet_crs())
    with pytest.raises(ValueError):
        Crs(json.dumps(definition))


def test_preprocess_handles_mixed_legacy_polar_and_custom_crs(spark, tmp_path):
    gulf = [(-94.7, 29.3), (-94.2, 28.9)]
    thames = [(0.7, 51.5), (1.6, 51.7)]
    arctic = [(33.1, 69.4), (170.0, 72.0)]
    cases = {
        32040: (build_texas_feet_crs(), gulf),
        4230: (projjson.build_geographic_crs(ED50), thames),
    }
    for code, coords in ((27700, thames), (3035, thames), (3413, arctic)):
        cases[code] = (
            projjson.build_projected_crs(PROJECTED_SYSTEMS[f"EPSG:{code}"], code),
            coords,
        )
    for code, (definition, coords) in cases.items():
        wkb = line(
            np.transpose(
                convert_arrays(
                    *np.transpose(coords),
                    Crs.WGS84.steps_to(Crs(json.dumps(definition))),
                )
            )
        )
        write_parquet(
            tmp_path / f"in/{code}.parquet",
            {"code": [code], "shape": [wkb]},
            build_geoparquet_metadata(definition),
        )
    incomplete_metadata = build_geoparquet_metadata(
        build_texas_feet_crs() | {"conversion": {}}
    )
    write_parquet(
        tmp_path / "in/incomplete.parquet",
        {"code": [0], "shape": [wkb]},
        incomplete_metadata,
    )

    store = preprocess(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    stored_coords = {
        track.code: parse_wkb_lines(track.geometry)[0]
        for track in store.tracks().collect()
    }
    for code, (_, coords) in cases.items():
        assert (
            np.abs(
                stored_coords[code] - np.transpose(project(*np.transpose(coords)))
            ).max()
            < 0.01
        ), code
    assert [(row.code, row.reason) for row in store.quarantine().collect()] == [
        (0, "unknown_system")
    ]


def test_small_bbox_filter_keeps_track_with_legacy_datum_covering(spark, tmp_path):
    short_track = to_tracks(
        spark.createDataFrame(
            [(line([(139.77, 35.62), (139.7701, 35.6201)]),)], "shape binary"
        )
    )
    export_geoparquet(short_track, str(tmp_path), Crs("EPSG:4301"), native=True)
    (tracks,) = read_delivery(
        spark, str(tmp_path), box=Box(139.7699, 35.6199, 139.7702, 35.6202)
    ).track_sets
    assert tracks.count() == 1
