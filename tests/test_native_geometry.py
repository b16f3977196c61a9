"""Tests for natively encoded GeoParquet: parity with WKB, JVM-only execution and bounding box pushdown."""

import json
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, get_physical_plan
from tests.shapes import parse_wkb_lines
from tests.test_batch_cost import count_rows_scanned_after
from wakemap.canvas import Box, Canvas
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.operators import raster
from wakemap.operators import tracks as operators
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.plans.preprocess import preprocess
from wakemap.sources.tracks import read_delivery, read_track_sets, read_tracks

POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})
HARBOUR_BBOX = Box(-74.05, 40.65, -74.00, 40.70).in_metres()
TRACK_OPERATORS = {
    "measures": lambda tracks: operators.reproject_valid_tracks(tracks).drop(
        "geometry"
    ),
    "vertices": operators.vertices,
    "segments": operators.segments,
    "courses": lambda tracks: operators.segments_by_track(tracks, "record_id")
    .groupBy("record_id")
    .sum("x0", "y1"),
    "touching": lambda tracks: operators.touching(tracks, HARBOUR_BBOX).drop(
        "geometry"
    ),
    "drawing": lambda tracks: raster.rasterise_tracks(
        tracks, Canvas.world(2), "record_id"
    ),
}


def write_native_geoparquet(
    path, encoding: str, columns: dict, code: int = 4326, **options
) -> str:
    column_metadata = {
        "encoding": encoding,
        "crs": {"id": {"authority": "EPSG", "code": code}},
    }
    if "bounds" in columns:
        column_metadata["covering"] = {
            "bbox": {side: ["bounds", side] for side in EXTENT_COLUMNS}
        }
    geo = {
        "version": "1.1.0",
        "primary_column": "course",
        "columns": {"course": column_metadata},
    }
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(columns, metadata={"geo": json.dumps(geo)}), path, **options
    )
    return str(path)


@pytest.fixture(scope="module")
def delivered(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("native"))
    export_geoparquet(
        read_tracks(spark, f"{odd_dir}/raw_tracks.parquet"),
        output_dir,
        Crs.NAD83,
        native=True,
    )
    return output_dir


@pytest.mark.parametrize("step", TRACK_OPERATORS)
def test_native_encoding_matches_wkb_without_python_udfs(
    spark, odd_dir, delivered, step
):
    first, second = (
        TRACK_OPERATORS[step](df.select("record_id", "geometry"))
        for df in read_track_sets(spark, delivered)
    )
    from_wkb = TRACK_OPERATORS[step](
        read_tracks(spark, f"{odd_dir}/raw_tracks.parquet").select(
            "record_id", "geometry"
        )
    )
    assert_same_table(first.union(second), from_wkb.toArrow())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(first.union(second)))


def test_track_store_from_native_input_matches_wkb(spark, odd_dir, delivered, tmp_path):
    sources = {"native": delivered, "wkb": f"{odd_dir}/raw_tracks.parquet"}
    actual, expected = (
        preprocess(spark, source, str(tmp_path / name))
        .tracks()
        .toArrow()
        .sort_by("record_id")
        for name, source in sources.items()
    )
    assert_same_table(
        actual.drop_columns("geometry"), expected.drop_columns("geometry")
    )
    for actual_wkb, expected_wkb in zip(
        actual["geometry"].to_pylist(), expected["geometry"].to_pylist(), strict=True
    ):
        assert (actual_wkb[:9], len(actual_wkb)) == (
            expected_wkb[:9],
            len(expected_wkb),
        )
        np.testing.assert_allclose(
            np.concatenate(parse_wkb_lines(actual_wkb)),
            np.concatenate(parse_wkb_lines(expected_wkb)),
            0,
            1e-7,
        )


def test_exported_files_declare_encoding_and_exact_bbox_covering(delivered):
    actual = {}
    for path in pq.ParquetDataset(delivered).files:
        column_metadata = json.loads(pq.read_metadata(path).metadata[b"geo"])[
            "columns"
        ]["geometry"]
        actual[column_metadata["encoding"]] = (
            column_metadata["geometry_types"],
            column_metadata["covering"]["bbox"]["ymax"],
        )
        for row in pq.read_table(path).to_pylist():
            lines = (
                [row["geometry"]]
                if column_metadata["encoding"] == "linestring"
                else row["geometry"]
            )
            xs, ys = (
                [point[axis] for line in lines for point in line] for axis in "xy"
            )
            assert list(row["geometry_bbox"].values()) == [
                min(xs),
                min(ys),
                max(xs),
                max(ys),
            ]
    covering = ["geometry_bbox", "ymax"]
    assert actual == {
        "linestring": (["LineString"], covering),
        "multilinestring": (["MultiLineString"], covering),
    }


def test_invalid_geometries_and_unsupported_files_are_quarantined(spark, tmp_path):
    valid_line = [(1, 1), (2, 2)]
    geometries_by_reason = {
        None: [[valid_line, valid_line]],
        "missing": [None],
        "malformed": [[valid_line, None], [[(1, 1), None]], [[(1, 1), (None, 2)]]],
        "too_short": [[], [[]], [valid_line, [(1, 1)]]],
        "bad_coordinate": [
            [[(1, 1), (math.nan, 1)]],
            [valid_line, [(1, 1), (1, 90.5)]],
            [[(1, -math.inf), (1, 1)]],
        ],
    }
    reasons, geometries = zip(
        *(
            (reason, geometry)
            for reason, cases in geometries_by_reason.items()
            for geometry in cases
        )
    )
    input_dir = tmp_path / "in"
    line_3d_type = pa.list_(pa.struct(dict.fromkeys("xyz", pa.float64())))
    for name, encoding, code, expected, geometry_array in [
        (
            "multi",
            "multilinestring",
            4326,
            reasons,
            pa.array(geometries, pa.list_(pa.list_(POINT_TYPE))),
        ),
        (
            "single",
            "linestring",
            4326,
            [None, "missing", "too_short"],
            pa.array([valid_line, None, []], pa.list_(POINT_TYPE)),
        ),
        (
            "cone",
            "linestring",
            5070,
            [None, "bad_coordinate"],
            pa.array([valid_line, [(0, 0), (0, 9e6)]], pa.list_(POINT_TYPE)),
        ),
        (
            "points",
            "multipoint",
            4326,
            ["other_type"],
            pa.array([valid_line], pa.list_(POINT_TYPE)),
        ),
        (
            "old",
            "linestring",
            28992,
            ["unknown_system"],
            pa.array([valid_line], pa.list_(POINT_TYPE)),
        ),
    ]:
        write_native_geoparquet(
            input_dir / f"{name}.parquet",
            encoding,
            {"expected": list(expected), "course": geometry_array},
            code,
        )

    store = preprocess(spark, str(input_dir), str(tmp_path / "store"))
    assert [row.expected for row in store.tracks().collect()] == [None] * 3
    rejected = store.quarantine().collect()
    assert len(rejected) == 15 and all(row.reason == row.expected for row in rejected)
    assert [
        json.loads(row.rejected_shape)[1]
        for row in rejected
        if row.reason == "other_type"
    ] == [{"x": 2, "y": 2}]
    with pytest.raises(ValueError, match="two-dimensional"):
        read_tracks(
            spark,
            write_native_geoparquet(
                tmp_path / "z.parquet",
                "linestring",
                {"course": pa.array([[]], line_3d_type)},
            ),
        )


@pytest.mark.parametrize("number_type", [pa.float64(), pa.float32()])
def test_bbox_filter_prunes_row_groups(spark, tmp_path, number_type):
    west_lons = [i / 16 - 170 for i in range(5000)]
    bounds = [None, *((west, 10, west + 1, 11) for west in west_lons[1:])]
    columns = {
        "west": west_lons,
        "course": pa.array(
            [[(0, 10), (1, 11)], *([(w, 10), (w + 1, 11)] for w in west_lons[1:])],
            pa.list_(POINT_TYPE),
        ),
        "bounds": pa.array(
            bounds, pa.struct(dict.fromkeys(EXTENT_COLUMNS, number_type))
        ),
    }
    source = write_native_geoparquet(
        tmp_path / "in.parquet", "linestring", columns, row_group_size=100
    )
    (tracks,), _ = read_delivery(spark, source, box=Box(0, 11, 5, 20))
    _, before = count_rows_scanned_after(spark, 2**62)
    actual = sorted(row.west for row in tracks.collect())
    assert actual == [west_lons[0], *(west for west in west_lons if -1 <= west <= 5)]
    assert tracks.columns == ["west", "geometry"]
    assert len(actual) <= count_rows_scanned_after(spark, before)[0] <= 300
