"""Tests for transverse Mercator and conic projections: published control points, ingestion and export."""

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import odd_tables
from tests.shapes import line, parse_wkb_lines, multi
from tests.test_track_store import write_parquet
from wakemap.functions.mercator import Crs, project
from wakemap.functions.projections import (
    Conic,
    Ellipsoid,
    TransverseMercator,
    convert_arrays,
    convert_point,
)
from wakemap.functions.systems import GRS80, PROJECTED_SYSTEMS
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.plans.preprocess import preprocess
from wakemap.sources.tracks import to_tracks, read_track_sets

AIRY = Ellipsoid("Airy 1830", 6377563.396, 299.3249646)
CLARKE = Ellipsoid("Clarke 1866", 6378206.4, 294.9786982)
METRES_PER_US_FOOT = 1200 / 3937


def degrees(whole_degrees: int, minutes: int, seconds: float = 0) -> float:
    return whole_degrees + minutes / 60 + seconds / 3600


# Worked examples as (projection, lon/lat in degrees, x/y in metres, published precision in metres).
CONTROL_POINTS = {
    "Ordnance Survey guide": (
        TransverseMercator(AIRY, 49, -2, 0.9996012717, 400_000, -100_000),
        (degrees(1, 43, 4.5177), degrees(52, 39, 27.2531)),
        (651409.903, 313177.270),
        0.002,
    ),
    "Flinders Peak, GDA manual": (
        PROJECTED_SYSTEMS["EPSG:32755"].projection,
        (degrees(144, 25, 29.5244), -degrees(37, 57, 3.7203)),
        (273741.297, 5796489.777),
        0.002,
    ),
    "UTM zone 32, PROJ": (
        PROJECTED_SYSTEMS["EPSG:25832"].projection,
        (12, 55),
        (691875.632, 6098907.825),
        0.002,
    ),
    "Albers, PROJ": (
        Conic(GRS80, True, 0, 0, 0, 2),
        (2, 1),
        (222571.609, 110653.327),
        0.002,
    ),
    "Albers, Snyder": (
        PROJECTED_SYSTEMS["EPSG:5070"].projection._replace(ellipsoid=CLARKE),
        (-75, 35),
        (1885472.7, 1535925.0),
        0.1,
    ),
    "Lambert, EPSG guidance note": (
        Conic(
            CLARKE,
            False,
            degrees(27, 50),
            -99,
            degrees(28, 23),
            degrees(30, 17),
            2_000_000 * METRES_PER_US_FOOT,
        ),
        (-96, 28.5),
        (2963503.91 * METRES_PER_US_FOOT, 254759.80 * METRES_PER_US_FOOT),
        0.005,
    ),
}


def max_ground_error_m(actual, expected) -> float:
    (lon, lat), (expected_lon, expected_lat) = actual, expected
    return 111_700 * np.max(
        np.hypot(
            (lon - expected_lon) * np.cos(np.radians(expected_lat)), lat - expected_lat
        )
    )


@pytest.mark.parametrize("name", CONTROL_POINTS)
def test_spark_and_numpy_match_control_point_forward_and_inverse(spark, name):
    projection, lon_lat, xy, tolerance = CONTROL_POINTS[name]
    conversions = [
        (tuple(map(float, lon_lat)), projection.forward()),
        (xy, projection.inverse()),
    ]
    spark_result = (
        spark.range(1)
        .select(*(convert_point(*point, steps) for point, steps in conversions))
        .first()
    )
    numpy_result = [
        np.ravel(convert_arrays(*np.array([point]).T, steps))
        for point, steps in conversions
    ]
    for projected, unprojected in (spark_result, numpy_result):
        assert math.dist(projected, xy) < tolerance
        assert max_ground_error_m(unprojected, lon_lat) < tolerance


def test_every_projected_crs_round_trips_within_a_tenth_of_a_millimetre():
    rng = np.random.default_rng(0)
    assert {
        f"EPSG:{base_code + zone}"
        for base_code in (32600, 32700)
        for zone in range(1, 61)
    } <= set(PROJECTED_SYSTEMS)
    for code, system in PROJECTED_SYSTEMS.items():
        lon = (
            system.projection.origin_lon + rng.uniform(-30, 30, 200) + 180
        ) % 360 - 180
        lon_lat = lon, rng.uniform(-80, 84, 200)
        round_tripped = convert_arrays(
            *lon_lat, Crs.WGS84.steps_to(Crs(code)) + Crs(code).steps_to(Crs.WGS84)
        )
        assert max_ground_error_m(round_tripped, lon_lat) < 1e-4, code


@pytest.mark.parametrize(
    ("code", "lon"), [("EPSG:32601", -180.0), ("EPSG:32760", 180.0)]
)
def test_round_trip_preserves_longitude_sign_at_antimeridian(code, lon):
    steps = Crs.WGS84.steps_to(Crs(code)) + Crs(code).steps_to(Crs.WGS84)
    assert convert_arrays(np.full(165, lon), np.arange(-80.0, 85), steps)[
        0
    ] == pytest.approx(lon, abs=1e-9)


def test_preprocess_uses_per_file_crs_and_quarantines_unknown_crs(spark, tmp_path):
    harbour = [(-74.02, 40.67), (-73.9, 40.5)]
    strait = [(144.6, -38.3), (144.9, -37.9)]
    coords_by_code = {
        4326: harbour,
        3857: harbour,
        5070: harbour,
        3978: harbour,
        32618: harbour,
        32755: strait,
        3577: strait,
    }
    input_dir = tmp_path / "from the ports"
    for code, coords in coords_by_code.items():
        wkb = line(
            np.transpose(
                convert_arrays(
                    *np.transpose(coords), Crs.WGS84.steps_to(Crs(f"EPSG:{code}"))
                )
            )
        )
        columns = {
            "code": [code] * 4,
            "shape": [wkb, multi(wkb, wkb), line([(0, 0), (0, 3.5e7)]), None],
        }
        write_parquet(
            input_dir / f"{code} [a].parquet",
            columns,
            odd_tables.build_geoparquet_metadata(code),
        )
    write_parquet(
        input_dir / "old.parquet",
        {"code": [28992], "shape": [wkb]},
        odd_tables.build_geoparquet_metadata(28992),
    )

    store = preprocess(spark, str(input_dir), str(tmp_path / "store"))
    tracks = store.tracks().collect()
    assert sorted(track.code for track in tracks) == sorted([*coords_by_code] * 2)
    for track in tracks:
        expected = np.transpose(project(*np.transpose(coords_by_code[track.code])))
        assert np.abs(np.array(parse_wkb_lines(track.geometry)) - expected).max() < 1e-3
    expected_rejections = [
        (code, reason)
        for code in coords_by_code
        for reason in ("bad_coordinate", "missing")
    ]
    rejected = store.quarantine().collect()
    assert sorted((row.code, row.reason) for row in rejected) == sorted(
        [*expected_rejections, (28992, "unknown_system")]
    )
    assert [row.rejected_shape for row in rejected if row.code == 28992] == [wkb]


def test_input_with_only_unknown_crs_produces_empty_store(spark, tmp_path):
    source = write_parquet(
        tmp_path / "old.parquet",
        {"shape": [line([(0, 0), (1, 1)])]},
        odd_tables.build_geoparquet_metadata(28992),
    )
    store = preprocess(spark, source, str(tmp_path / "store"))
    assert (store.tracks().count(), store.quarantine().count()) == (0, 1)


def test_export_writes_crs_metadata_and_each_track_set_scans_only_its_files(
    spark, tmp_path
):
    rows = [
        (code, line([(-74, 40), (-73, 41)]))
        for code in ("EPSG:32618", "EPSG:5070", "EPSG:4269")
    ]
    tracks = to_tracks(spark.createDataFrame(rows, "system string, shape binary"))
    assert export_geoparquet(tracks, str(tmp_path), F.col("system")).count() == 3

    parameters_by_crs = {}
    for path in tmp_path.iterdir():
        crs = json.loads(pq.read_metadata(path).metadata[b"geo"])["columns"][
            "geometry"
        ]["crs"]
        assert pq.read_table(path)["system"].to_pylist() == [
            f"EPSG:{crs['id']['code']}"
        ]
        parameters_by_crs[crs["name"]] = [
            entry["value"] for entry in crs.get("conversion", {}).get("parameters", [])
        ]
    assert parameters_by_crs == {
        "NAD83": [],
        "NAD83 / Conus Albers": [23, -96, 29.5, 45.5, 0, 0],
        "WGS 84 / UTM zone 18N": [0, -75, 0.9996, 500_000, 0],
    }
    assert [len(df.inputFiles()) for df in read_track_sets(spark, str(tmp_path))] == [
        1,
        1,
        1,
    ]
    with pytest.raises(FileExistsError):
        export_geoparquet(tracks, str(tmp_path), Crs.WGS84)


def test_export_raises_for_track_outside_crs_domain(spark, tmp_path):
    tracks = to_tracks(
        spark.createDataFrame([(line([(-74, 40), (0, 0)]),)], "shape binary")
    )
    with pytest.raises(PySparkException, match="outside the domain of EPSG:32618"):
        export_geoparquet(tracks, str(tmp_path), Crs("EPSG:32618"))
