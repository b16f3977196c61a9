"""Small edge-case test tables. All data is synthetic, including the corrupt geometries and text."""

import json
import math
import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.shapes import line, multi, point

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")

_VOYAGE_FIELDS = {
    "vessel_id": LONG,
    "vessel_group": TEXT,
    "start_time": TIME,
    "end_time": TIME,
}
_VESSEL_SHAPE_FIELDS = {
    "length_m": REAL,
    "beam_m": REAL,
    "draft_m": REAL,
    "shape": pa.binary(),
}
_BBOX_FIELDS = dict.fromkeys(("west", "south", "east", "north"), REAL)
_BBOX_HINT_TYPE = pa.struct(
    dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), pa.float32())
)
_CELL_FIELDS = dict.fromkeys(("cell_row", "cell_col", "hits"), INT)
_POSITION_FIELDS = dict.fromkeys(("lon", "lat", "speed_kn", "course_deg"), REAL)

SCHEMAS = {
    "raw_tracks": {
        "record_id": LONG,
        "track_id": LONG,
        **_VOYAGE_FIELDS,
        **_VESSEL_SHAPE_FIELDS,
        "source_file": TEXT,
        "received_at": TIME,
    },
    "geo_tracks": {
        "fid": LONG,
        **_VOYAGE_FIELDS,
        **_VESSEL_SHAPE_FIELDS,
        "shape_bbox": _BBOX_HINT_TYPE,
    },
    "position_reports": {
        "report_id": LONG,
        "vessel_id": LONG,
        "reported_at": TIME,
        **_POSITION_FIELDS,
        "station": TEXT,
        "received_at": TIME,
    },
    "track_packages": {"package_id": LONG, "file_name": TEXT, "content": pa.binary()},
    "report_lines": {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT},
    "vessel_registry": {
        "entry_id": LONG,
        "vessel_id": LONG,
        "valid_from": TIME,
        "vessel_group": TEXT,
    },
    "tile_cells": {
        "run_id": LONG,
        "tile_name": TEXT,
        "vessel_group": TEXT,
        **_CELL_FIELDS,
    },
    "render_runs": {"run_id": LONG, "run_dir": TEXT, "run_record": TEXT},
    "tile_log": {
        "log_id": LONG,
        "run_id": LONG,
        "tile_name": TEXT,
        "status": TEXT,
        "logged_at": TIME,
    },
    "map_regions": {"region_id": LONG, **_BBOX_FIELDS, "zoom": INT},
    "count_gates": {
        "gate_id": LONG,
        **dict.fromkeys(("lon1", "lat1", "lon2", "lat2"), REAL),
    },
    "palettes": {
        "palette": TEXT,
        "colours": pa.list_(TEXT),
        "min_alpha": INT,
        "max_alpha": INT,
    },
}

VESSEL_GROUPS = [
    "Cargo",
    "Cargo",
    "Tanker",
    "Tanker ",
    "cargo",
    None,
    "unknown",
    "",
    "Pêche",
    "Pêche",
    "～",
    "🚢",
    "<a&b>",
]
START_TIME = datetime(2025, 1, 6, tzinfo=UTC)


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write each table's rows (dicts or tuples) to a Parquet file and return the output directory."""
    for name, rows in rows_by_table.items():
        schema = pa.schema(
            SCHEMAS[name],
            metadata=build_geoparquet_metadata(3857) if name == "geo_tracks" else None,
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_geoparquet_metadata(epsg_code: int, column: str = "shape") -> dict[str, str]:
    """Build the GeoParquet metadata for a WKB column with the given EPSG code."""
    column_metadata = {
        column: {
            "encoding": "WKB",
            "crs": {"id": {"authority": "EPSG", "code": epsg_code}},
        }
    }
    return {
        "geo": json.dumps(
            {"version": "1.1.0", "primary_column": column, "columns": column_metadata}
        )
    }


def generate_table_rows() -> dict[str, list]:
    """Return the test rows keyed by table name."""
    return {
        "raw_tracks": raw_tracks(),
        "geo_tracks": geo_tracks(),
        "position_reports": position_reports(),
        "report_lines": [
            (line_id, f"file_{line_id % 2}", text)
            for line_id, text in enumerate(report_lines())
        ],
        "vessel_registry": vessel_registry(),
        "tile_cells": tile_cells(),
        "render_runs": [
            (run_id, "run", record)
            for run_id, record in enumerate(generate_run_records())
        ],
        "tile_log": tile_log(),
        "map_regions": [
            (region_id, *region) for region_id, region in enumerate(REGIONS)
        ],
        "count_gates": [(gate_id, *gate) for gate_id, gate in enumerate(GATES)],
        "palettes": PALETTES,
    }


def generate_invalid_shapes() -> list[bytes | None]:
    """Return at least one WKB value for each kind of geometry validation failure."""
    valid_wkb = line([(1, 1), (2, 2)])
    return [
        None,
        b"",
        b"\x01\x02\x00",
        valid_wkb[:5],
        valid_wkb[:-1],
        valid_wkb + b"\0",
        b"\x02" + valid_wkb[1:],
        point(1, 1),
        struct.pack("<BII", 1, 1002, 0),
        struct.pack("<BII", 1, 2, 2**32 - 1) + bytes(32),
        struct.pack(">BII", 0, 5, 2**32 - 1) + valid_wkb,
        multi(),
        multi(valid_wkb, point(1, 1)),
        multi(multi(valid_wkb)),
        multi(valid_wkb, line([(1, 1)])),
        line([]),
        line([(math.nan, 1)]),
        line([(1, 1), (math.nan, 1)]),
        multi(valid_wkb, line([(1, -math.inf), (1, 1)], ">")),
        line([(1, 1), (3e7, 1)]),
    ]


def raw_tracks() -> list[dict]:
    """Generate tracks in degrees: harbour traffic, edge cases, invalid geometries, duplicates and corrections."""
    rng = random.Random(1)
    edge_cases = [
        line([(-74.02, 40.67)] * 3),
        line([(-74.2, 40.675), (-73.8, 40.676)], ">"),
        line([(-74.1, 40.7), (-74.05, 40.7)]),
        line([(-74.06, 40.695), (-74.04, 40.72)]),
        multi(
            line([(-74.2, 40.67), (-74.1, 40.67)], ">"),
            line([(-73.9, 40.67), (-73.8, 40.67)]),
        ),
        line([(-90, 28), (-90, 29.3)]),
        line([(-90.2, 28.1), (-90, 28.2), (-90.3, 28.4)]),
        line([(179.9, 51.2), (-179.9, 51.3)]),
        line([(-61, 12), (0, 0), (-61.01, 12.01)]),
        line([(179.95, 84.9), (180, 90)]),
        line([(-180, -90), (-179.97, -85.04)]),
        line([(-75 + step * 1e-7, 38.5) for step in range(1200)]),
    ]
    shapes = [
        *edge_cases,
        *(_generate_random_walk(rng, -74.03, 40.66, 0.01) for _ in range(90)),
        *generate_invalid_shapes(),
    ]
    rows = [
        {"track_id": i % 100, **_generate_voyage(rng, 2024), "shape": shape}
        for i, shape in enumerate(shapes)
    ]
    rows += [dict(row) for row in rows[:20]] + [
        {**row, "vessel_group": "Towing"} for row in rows[15:25]
    ]
    for i, row in enumerate(rows):
        row["record_id"] = (i - 7) * 10**10
        row["source_file"] = (
            ""
            if row["shape"] is None
            else rng.choice(["001", "a=b/c", "Z", "é", "later"])
        )
        row["received_at"] = START_TIME + timedelta(days=rng.randrange(4))
    return rows


def geo_tracks() -> list[dict]:
    """Generate tracks in metres, some on or just outside the map bounds, with unreliable bounding-box hints."""
    rng = random.Random(2)
    map_edge_m = 20037508.35
    edge_cases = [
        line([(map_edge_m, map_edge_m), (map_edge_m - 900, map_edge_m - 400)]),
        line([(-map_edge_m, 0), (-map_edge_m + 2000, 0)], ">"),
        line([(-8240000, 4960000), (-8230000, 4961000), (-8240000, 4960000)]),
        line([(-8.3e6, 4.9e6), (-7.0e6, 4.0e6)]),
    ]
    random_walks = [
        _generate_random_walk(
            rng, *rng.choice([(-8240000, 4962000), (-1e7, 3.3e6)]), 900
        )
        for _ in range(50)
    ]
    bbox_hint = {"xmin": 0, "ymin": None, "xmax": 1, "ymax": 1}
    rows = [
        {
            "fid": fid,
            **_generate_voyage(rng, 2023),
            "shape": shape,
            "shape_bbox": rng.choice([None, bbox_hint]),
        }
        for fid, shape in enumerate(
            [*edge_cases, *random_walks, *random_walks[:5], *generate_invalid_shapes()]
        )
    ]
    return [
        *rows,
        {
            "fid": -1,
            "vessel_group": "Moored",
            "shape": line([(-8240100.5, 4962000.25)] * 2),
        },
    ]


def position_reports() -> list[tuple]:
    """Generate reports with gaps at and near the threshold, duplicates, conflicts, late arrivals and invalid values."""
    rng = random.Random(3)
    base_positions = [(-74.02, 40.67)] * 5 + [
        (179.9995, 52),
        (-179.9995, 52),
        (10, 89.9995),
        (-170, 89.9995),
    ]
    fixes = []
    for vessel_id, (lon, lat) in enumerate(base_positions):
        time = START_TIME
        for _ in range(120 if vessel_id < 5 else 6):
            jitter = rng.gauss(0, 0.002) if vessel_id < 5 else 0
            speed = rng.choice([0, 0.1, 0.4, 0.5, 12, 102.3, -1, None, math.nan])
            fixes.append(
                (
                    vessel_id,
                    time,
                    lon + jitter * rng.choice([0.1, 1, 12]),
                    lat + jitter / 9,
                    speed,
                )
            )
            time += timedelta(
                seconds=rng.choice(
                    [0.25, 20, 45, 60, 400, 1799, 1800, 1800.000001, 2500]
                )
            )
    fixes += [
        (20, START_TIME + timedelta(seconds=1700 * step), -74.3 + step / 100, 40.68, 5)
        for step in range(60)
    ]
    fixes += [
        (
            21,
            datetime(1969, 12, 31, 23, 50, tzinfo=UTC) + timedelta(minutes=7 * n),
            -74.05,
            40.7,
            0,
        )
        for n in range(4)
    ]
    fixes += [
        (None, START_TIME, 1, 1, 0),
        (22, None, 1, 1, 0),
        (22, START_TIME, 181, 91, 0),
        (22, START_TIME, math.nan, 1, 0),
    ]
    fixes += [(22, START_TIME, None, 1, 0), (22, START_TIME, 180, -90, 0)]
    fixes += [
        (vessel_id, time, lon + 0.01, lat, 3)
        for vessel_id, time, lon, lat, _ in fixes[:600:9]
    ]
    rng.shuffle(fixes)
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-5, 2, 2, 2, 600, 600.000001, 90000, 250000)
    ]
    rows = [
        (report_id, *fix, 360, "mast", (fix[1] or START_TIME) + rng.choice(delays))
        for report_id, fix in enumerate(fixes)
    ]
    return rows + rows[::11]


def vessel_registry() -> list[tuple]:
    """Generate registry entries effective before, between, exactly at and after report times, with ties and nulls."""
    hour = timedelta(hours=1)
    entries = [
        (0, START_TIME - 900 * hour, "Cargo"),
        (0, START_TIME + 5 * hour, "Tanker"),
        (0, START_TIME + 5 * hour, "Towing"),
    ]
    entries += [(1, START_TIME, "Pêche"), (1, START_TIME + 13.5 * hour, None)]
    entries += [(2, None, "Cargo"), (3, START_TIME + 999 * hour, "Cargo")]
    entries += [
        (20, START_TIME + timedelta(seconds=1700 * step), f"class {step}")
        for step in (3, 4, 40)
    ]
    return [
        (entry_id, *entry)
        for entry_id, entry in enumerate([*entries, (99, START_TIME, "")])
    ]


def report_lines() -> list[str | None]:
    """Generate CSV lines that are valid, have exactly one invalid field, or are structurally malformed."""
    valid_fields = [
        "5001",
        "2025-01-31T23:59:00",
        "40.5",
        "-74",
        "7.25",
        "Name",
        "Cargo",
    ]
    dates = ["2024-02-29", "2025-02-29", "2025-1-31"]
    field_variants = [
        [
            "",
            "vessel_id",
            '"vessel_id"',
            '"17"',
            "007",
            "9" * 18,
            "9" * 19,
            "-5",
            " 5",
            "５",
            "5\n",
        ],
        [
            "",
            *(f"{date}T00:00:00" for date in dates),
            *(f"2025-01-31T{time}" for time in ("24:00:00", "23:59:60")),
        ],
        ["", "90", "-90.0", "90.000001", "+1", ".5", "5.", "1e1", "NaN", "9" * 400],
        ["180", "-180.5", "-", "1d"],
        ["", '""', "-0", "fast", "102.3"],
        [
            "",
            '""',
            '""""',
            '"a, ""b"""',
            'a"b',
            '"a"b',
            '"open',
            " x ",
            "🚢\nb",
            "x" * 6000,
            '"' + '""y' * 6000 + '"',
        ],
        ["", "Cargo\r", "Cargo\r\r", '"Cargo"\r', "Cargo,", "Cargo\n"],
    ]
    lines = [
        ",".join([*valid_fields[:i], text, *valid_fields[i + 1 :]])
        for i in range(7)
        for text in field_variants[i]
    ]
    return [
        *lines,
        lines[3],
        None,
        "",
        "\r",
        " ",
        ",,,,,,",
        "vessel_id,a",
        "1,1500-03-01T00:00:00,0,0,,,",
    ]


def tile_cells() -> list[tuple]:
    """Generate clusters at tile boundaries and map corners, huge counts, other zooms and every kind of invalid cell."""
    rng = random.Random(4)
    cells = {}
    for centre_x, centre_y in [
        (38 * 1024, 49 * 1024),
        (38590, 49290),
        (2, 1),
        (131070, 131069),
        (32768, 54000),
    ]:
        for _ in range(260):
            gx, gy = (
                min(max(centre + round(rng.gauss(0, 7)), 0), 131071)
                for centre in (centre_x, centre_y)
            )
            tile_name = f"tile_7_{gx // 1024}_{gy // 1024}"
            key = (
                rng.randrange(3),
                tile_name,
                rng.choice(VESSEL_GROUPS),
                1023 - gy % 1024,
                gx % 1024,
            )
            cells[key] = rng.choice(
                [
                    1,
                    1,
                    2,
                    5,
                    5,
                    26,
                    64,
                    100,
                    0,
                    -3,
                    None,
                    2_000_000_000 if gx % 9 == 0 else 7,
                ]
            )
    invalid_names = ["tile_7_1_1.tmp", "TILE_7_1_1", "tile_7_01_1", "tile_07_1_1"]
    invalid_names += ["tile_7_128_0", "tile_15_0_0", "tile_7_1_1\n"]
    invalid_names += [
        " tile_7_1_1",
        "tile_7_-1_1",
        "tile_7_1",
        "tile_7_1_1_1",
        "",
        "tile_7_1_99999999999",
        "tile_39_1_1",
    ]
    for tile_name in [
        *invalid_names,
        "tile_0_0_0",
        "tile_5_9_12",
        "tile_10_301_385",
        "tile_14_16383_0",
    ]:
        cells[1, tile_name, "Cargo", 5, 5] = 3
    for row, column in [(-1, 0), (0, -1), (1024, 0), (0, 1024), (2**31 - 1, -(2**31))]:
        cells[0, "tile_7_3_3", "Only invalid", row, column] = 1
    cells |= {
        (2, "tile_7_9_9", None, 0, 0): 4,
        (2, "tile_7_9_9", "unknown", 0, 0): 5,
        (2, "tile_7_9_9", "", 0, 0): 8,
    }
    return [(*key, hits) for key, hits in cells.items()]


def generate_run_records() -> list[str | None]:
    """Generate JSON run records that are valid, truncated, or have trailing data or wrongly typed values."""

    def build_record(
        timestamp="20250303_172435", input_file="a.parquet", **overrides
    ) -> str:
        visualization = {
            "zoom": 7,
            "bbox": [-75, 38, -72.5, 41],
            "line_width": 0.71,
            "category_column": "c",
            **overrides,
        }
        config = {
            "data": {"input_file": "other.parquet"},
            "visualization": visualization,
        }
        return json.dumps(
            {"config": config, "timestamp": timestamp, "input_file": input_file},
            indent=1,
        )

    valid_record = build_record(batch_size=8)
    return [
        valid_record,
        build_record(zoom=0, bbox=[-180, -90, 180, 90], line_width=1, batch_size=None),
        build_record(
            "20250230_000000", 5, line_width="1", category_column=3, batch_size=2.5
        ),
        build_record(
            "2025033_172435",
            None,
            line_width=True,
            category_column=["c"],
            batch_size="9",
        ),
        build_record(
            20250303, {"a": 1}, line_width=1e-3, category_column="", batch_size=2**31
        ),
        *(build_record(zoom=zoom) for zoom in ("7", 7.0, 15, -1, None, True, 2**40)),
        *(
            build_record(bbox=bbox)
            for bbox in (
                [1, 2, 3],
                [1, 2, 3, 4, 5],
                [3, 2, 1, 4],
                ["1", 2, 3, 4],
                [None, 2, 3, 4],
                "x",
            )
        ),
        valid_record[:-1],
        valid_record + "}",
        valid_record + " x",
        f"[{valid_record}]",
        valid_record.replace('"', "'"),
        valid_record.replace("zoom", "Zoom"),
        '{"config": 5}',
        "null",
        "",
        None,
    ]


def tile_log() -> list[tuple]:
    """Generate log entries with tied timestamps, duplicates, unexpected statuses, and tiles with and without cells."""
    rng = random.Random(5)
    tile_names = [
        "tile_7_37_48",
        "tile_7_38_49",
        "tile_7_37_49",
        "tile_7_37_47",
        "TILE_7_37_48",
        "tile_0_0_0",
    ]
    statuses = ["started", "written", "written", "failed", "Written"]
    rows = [
        (
            log_id,
            rng.randrange(5),
            rng.choice(tile_names),
            rng.choice(statuses),
            START_TIME + timedelta(seconds=rng.randrange(6)),
        )
        for log_id in range(90)
    ]
    return rows + rows[::4]


REGIONS = [
    (-180, -90, 180, 90, 0),
    (-74.05, 40.65, -74.0, 40.7, 12),
    (-74.05, 40.65, -74.0, 40.7, 12),
    (-74.029, 40.672, -74.021, 40.678, 14),
    (-91, 27, -73, 41, 6),
    (170, 50, 180, 90, 3),
    (20, -40, 21, -39, 9),
    (-70, 43, -71, 42, 9),
    (-90, None, -89, 29, 9),
    (-90, 28, math.nan, 29, 9),
    (-90, 28, -89, 29, None),
    (-90, 28, -89, 29, 15),
]

GATES = [
    (-74.031, 40.6, -74.029, 40.72),
    (-74.029, 40.72, -74.031, 40.6),
    (-95, 28.3, -73, 40.6),
    (-30, -5, -29, 60),
    (1, 1, 1, 1),
    (None, 40, -74, 41),
    (-74, 40, -74, 86),
    (math.nan, 40, -74, 41),
]

PALETTES = [
    ("three", ["#000000", "#FFaa01", "#10ff80"], 51, 255),
    ("fading", ["#ffffff", "#000001"], 200, 7),
    ("defaults", ["#010203", "#a0b0c0", "#000000", "#fefdfc"], None, None),
    ("single", ["#000000"], 0, 255),
    ("unset", None, 0, 255),
    ("hole", ["#000000", None], 0, 255),
    ("newline", ["#000000", "#ffffff\n"], 0, 255),
    ("too opaque", ["#000000", "#ffffff"], 0, 256),
]


def _generate_random_walk(
    rng: random.Random, x: float, y: float, step_stddev: float
) -> bytes:
    lines = []
    for _ in range(rng.choice([1, 1, 3])):
        points = [
            (x := x + rng.gauss(0, step_stddev), y := y + rng.gauss(0, step_stddev))
            for _ in range(rng.randint(2, 25))
        ]
        lines.append(line(points, rng.choice("<>")))
    return lines[0] if len(lines) == 1 else multi(*lines, order=rng.choice("<>"))


def _generate_voyage(rng: random.Random, year: int) -> dict:
    month_end = datetime(year, rng.randint(2, 12), 1, tzinfo=UTC) - timedelta(minutes=1)
    start_time = rng.choice([month_end, month_end + timedelta(days=9), None])
    dimensions = {
        name: rng.choice([None, 0, math.nan, math.inf, 9, 30, 200])
        for name in ("length_m", "beam_m", "draft_m")
    }
    return {
        "vessel_id": rng.choice([None, 7, 7, rng.randrange(50)]),
        "vessel_group": rng.choice(VESSEL_GROUPS),
        "start_time": start_time,
        "end_time": rng.choice([month_end, None]),
        **dimensions,
    }
