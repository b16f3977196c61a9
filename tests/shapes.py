"""Test helpers for encoding and parsing WKB and converting grid coordinates to Web Mercator."""

import math
import struct

from pyspark.sql import DataFrame, SparkSession

from wakemap.functions.mercator import Crs
from wakemap.sources.tracks import to_tracks

WORLD_WIDTH_M = 2 * math.pi * 6378137


def line(points, order: str = "<") -> bytes:
    """Encode a WKB LineString in the given byte order."""
    header = struct.pack(f"{order}BII", order == "<", 2, len(points))
    return header + b"".join(struct.pack(f"{order}2d", *vertex) for vertex in points)


def multi(*members: bytes, order: str = "<") -> bytes:
    """Build a WKB MultiLineString from already encoded members."""
    return struct.pack(f"{order}BII", order == "<", 5, len(members)) + b"".join(members)


def point(x: float, y: float) -> bytes:
    """Encode a WKB Point."""
    return struct.pack("<BI2d", 1, 1, x, y)


def parse_wkb_lines(wkb: bytes) -> list[list[tuple[float, float]]]:
    """Parse WKB sequentially into lines; raise ``ValueError`` unless it is exactly one (Multi)LineString."""
    offset = 0

    def unpack_next(fmt: str):
        nonlocal offset
        if offset + struct.calcsize(fmt) > len(wkb):
            raise ValueError("bytes missing")
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, wkb, offset - struct.calcsize(fmt))

    def read_geometry(allowed_types: tuple[int, ...]) -> list:
        (order_flag,) = unpack_next("B")
        order = "<" if order_flag else ">"
        geometry_type, count = unpack_next(f"{order}II")
        if order_flag > 1 or geometry_type not in allowed_types:
            raise ValueError("bad header")
        return (
            [[unpack_next(f"{order}2d") for _ in range(count)]]
            if geometry_type == 2
            else [read_geometry((2,))[0] for _ in range(count)]
        )

    lines = read_geometry((2, 5))
    if offset != len(wkb):
        raise ValueError("bytes left over")
    return lines


def grid_to_metres(u: float, v: float, grid_size: int) -> tuple[float, float]:
    """Convert a fractional column and row to Web Mercator metres, on a grid with ``grid_size`` cells per side."""
    return (u / grid_size - 0.5) * WORLD_WIDTH_M, (0.5 - v / grid_size) * WORLD_WIDTH_M


def create_grid_tracks_df(spark: SparkSession, polylines, grid_size: int) -> DataFrame:
    """Create a tracks DataFrame, keyed by ``track_no``, from polylines in grid coordinates."""
    rows = [
        (track_no, line([grid_to_metres(u, v, grid_size) for u, v in polyline]))
        for track_no, polyline in enumerate(polylines)
    ]
    return to_tracks(
        spark.createDataFrame(rows, "track_no int, shape binary"), crs=Crs.MERCATOR
    )
