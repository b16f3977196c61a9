"""Test ingestion of GeoPackage tables and mixed-CRS directories, and the resulting GeoParquet output."""

import json
import sqlite3
import struct
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.compare import assert_same_table, run_sql
from tests.shapes import line, parse_wkb_lines, multi
from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.plans.preprocess import preprocess, preprocess_packages
from wakemap.queries import preprocessing
from wakemap.queries.inputs_sql import GEO_TRACKS, RAW_TRACKS
from wakemap.sources.tracks import read_tracks

SHORT_LINE = line([(1, 0), (2, 0)])
METRES_PER_DEGREE = 111319.49079327357


def add_geopackage_header(wkb: bytes, envelope_code: int = 0) -> bytes:
    return (
        b"GP\0"
        + struct.pack("<Bi", envelope_code * 2 + 1, 99)
        + bytes([0, 32, 48, 48, 64, 0][envelope_code])
        + wkb
    )


def build_geopackage(
    shapes: list,
    crs_code: int = 4326,
    organisation: str = "epsg",
    layers: int = 1,
    time: str = "soon",
) -> bytes:
    """Build a synthetic GeoPackage in memory and return its bytes."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            """
            CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id);
            CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
            CREATE TABLE "a ""b"" c" (Key INTEGER PRIMARY KEY, "the shape" BLOB, vessel_id, start_time TEXT)"""
        )
        conn.execute(
            "INSERT INTO gpkg_spatial_ref_sys VALUES (7, ?, ?)",
            [organisation, crs_code],
        )
        conn.executemany(
            "INSERT INTO gpkg_geometry_columns VALUES (?, 'the shape', 7)",
            [['a "b" c']] * layers,
        )
        conn.executemany(
            """INSERT INTO "a ""b"" c" VALUES (NULL, ?, 'x', ?)""",
            [(s, time) for s in shapes],
        )
        conn.commit()
        return conn.serialize()


def test_packages_and_features_are_stored_or_quarantined_with_reason(spark, tmp_path):
    shapes = [
        *(
            add_geopackage_header(SHORT_LINE, envelope_code)
            for envelope_code in range(6)
        ),
        SHORT_LINE,
        None,
        add_geopackage_header(SHORT_LINE[:-1]),
        b"",
    ]
    valid_package = build_geopackage(
        [add_geopackage_header(multi(SHORT_LINE, SHORT_LINE))],
        3857,
        time="2022-01-31T23:59:00.250Z",
    )
    contents = [
        build_geopackage(shapes),
        valid_package,
        build_geopackage([]),
        None,
        b"",
        valid_package[:-100],
        b"no database" * 20,
    ]
    contents += [
        build_geopackage(shapes, 28992),
        build_geopackage(shapes, organisation="NONE"),
        build_geopackage(shapes, layers=2),
    ]
    packages = [
        (package_id, "same.gpkg", content)
        for package_id, content in enumerate(contents)
    ]
    odd_tables.write_tables(tmp_path, track_packages=packages)
    store = preprocess_packages(
        spark, str(tmp_path / "track_packages.parquet"), str(tmp_path / "store")
    )

    columns = [
        "package_id",
        "fid",
        "source_epsg",
        "xmin",
        "vessel_id",
        "unix_millis(start_time)",
    ]
    actual_df = store.tracks().selectExpr(*columns)
    expected_wgs84_rows = [
        (0, fid, 4326, pytest.approx(METRES_PER_DEGREE), None, None)
        for fid in range(1, 6)
    ]
    assert sorted(map(tuple, actual_df.collect())) == [
        *expected_wgs84_rows,
        (1, 1, 3857, 1.0, None, 1643673540250),
    ]
    assert {
        (row.package_id, row.fid): row.reason for row in store.quarantine().collect()
    } == {
        **{
            (0, 6): "bad_header",
            (0, 7): "bad_header",
            (0, 8): "missing",
            (0, 9): "malformed",
            (0, 10): "bad_header",
        },
        **{
            (3, None): "missing",
            (4, None): "missing",
            (5, None): "unreadable",
            (6, None): "unreadable",
        },
        **{
            (7, None): "unknown_system",
            (8, None): "unknown_system",
            (9, None): "not_one_layer",
        },
    }


def test_sample_packages_match_direct_sqlite_reads(spark, sample_dir, tmp_path):
    features = {"raw": [], "geo": []}
    for row in pq.read_table(f"{sample_dir}/track_packages.parquet").to_pylist():
        (path := tmp_path / f"{row['package_id']}.gpkg").write_bytes(
            row["content"] or b""
        )
        with closing(sqlite3.connect(path)) as conn:
            try:
                ((table, column, crs),) = conn.execute(
                    """
                    SELECT table_name, column_name, upper(organization) || organization_coordsys_id
                    FROM gpkg_geometry_columns JOIN gpkg_spatial_ref_sys USING (srs_id)"""
                )
                query = f'SELECT rowid, "{column}", vessel_id, vessel_group, start_time FROM "{table}"'
                records = (
                    conn.execute(query).fetchall()
                    if crs in ("EPSG4269", "EPSG4326", "EPSG3857")
                    else []
                )
            except (sqlite3.Error, ValueError):
                continue
        for fid, shape, vessel_id, group, start in (
            record for record in records if (record[1] or b"")[:3] == b"GP\0"
        ):
            target_rows = features["geo" if crs == "EPSG3857" else "raw"]
            keys = {
                "record_id": len(target_rows),
                "fid": len(target_rows),
                "package_id": row["package_id"],
                "feature": fid,
            }
            start_time = start and datetime.fromisoformat(start)
            voyage = {
                "vessel_id": vessel_id,
                "vessel_group": group,
                "start_time": start_time,
            }
            wkb = shape[[8, 40, 56, 56, 72][shape[3] // 2 % 8] :]
            target_rows.append({**keys, **voyage, "epsg": int(crs[4:]), "shape": wkb})
    for name, rows in features.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}_tracks.parquet")

    columns = "package_id, feature AS fid, epsg::INT AS source_epsg, vessel_id, vessel_group, start_time, n_lines"
    selects = (
        f"SELECT {columns}, n_vertices, xmin, ymin, xmax, ymax FROM {name}_valid"
        for name in features
    )
    expected = run_sql(
        f"WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS} {' UNION ALL '.join(selects)}",
        str(tmp_path),
    )
    assert_same_table(
        preprocessing.preprocess_geopackage_tracks(spark, sample_dir), expected
    )


def test_mixed_crs_directory_is_reprojected_per_file(spark, tmp_path):
    (input_dir := tmp_path / "mixed delivery").mkdir()
    for i, metadata in enumerate(
        [
            odd_tables.build_geoparquet_metadata(3857),
            odd_tables.build_geoparquet_metadata(4326),
            None,
        ]
    ):
        pq.write_table(
            pa.table({"id": [i], "shape": [SHORT_LINE]}, metadata=metadata),
            input_dir / f"{i}.parquet",
        )
    stored_df = preprocess(spark, str(input_dir), str(tmp_path / "store")).tracks()
    assert dict(stored_df.select("id", "xmin").collect()) == pytest.approx(
        {0: 1, 1: METRES_PER_DEGREE, 2: METRES_PER_DEGREE}
    )
    with pytest.raises(ValueError, match="different coordinate systems"):
        read_tracks(spark, str(input_dir))


def test_stored_files_are_geoparquet_with_exact_bbox(spark, odd_dir, tmp_path):
    store = preprocess(
        spark, f"{odd_dir}/raw_tracks.parquet", str(tmp_path), file_count=4
    )
    paths = list(Path(store.data_set).iterdir())
    assert len(paths) == 4
    for table in (pq.ParquetFile(path).read() for path in paths):
        geo_metadata = json.loads(table.schema.metadata[b"geo"])
        column_metadata, shapes = (
            geo_metadata["columns"][geo_metadata["primary_column"]],
            table["geometry"].to_pylist(),
        )
        xs, ys = zip(
            *(
                vertex
                for shape in shapes
                for part in parse_wkb_lines(shape)
                for vertex in part
            )
        )
        assert column_metadata["bbox"] == [min(xs), min(ys), max(xs), max(ys)]
        assert column_metadata["geometry_types"] == sorted(
            {{2: "LineString", 5: "MultiLineString"}[s[1]] for s in shapes}
        )
        assert (column_metadata["encoding"], column_metadata["crs"]["id"]) == (
            "WKB",
            {"authority": "EPSG", "code": 3857},
        )


def test_archive_contains_valid_tracks_from_both_tables(spark, data_dir):
    archive = preprocessing.export_geoparquet_archive(spark, data_dir).toArrow()
    selects = (
        f"""SELECT '{name}_tracks' AS table_name, id AS row_id, vessel_group,
            if(kind = 2, 'LineString', 'MultiLineString') AS geometry_type, n_vertices, xmin, ymin, xmax, ymax
            FROM {name}_valid JOIN {name}_heads USING (id)""" for name in ("raw", "geo")
    )
    expected = run_sql(
        f"WITH RECURSIVE {RAW_TRACKS}, {GEO_TRACKS} {' UNION ALL '.join(selects)}",
        data_dir,
    )
    assert_same_table(archive.select(expected.column_names), expected)
    for _, rows in archive.to_pandas().groupby("path"):
        assert set(zip(rows.primary_column, rows.encoding, rows.epsg)) == {
            ("geometry", "WKB", 3857)
        }
        assert all(
            set(rows[f"file_{bound}"]) == {rows[bound].agg(bound[1:])}
            for bound in EXTENT_COLUMNS
        )
