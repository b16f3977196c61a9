"""Count crossings of gates, which are straight lines drawn across shipping lanes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import shapes
from wakemap.functions.mercator import Crs
from wakemap.functions.planar import Segment, segment_extent, orientation
from wakemap.operators.joins import overlap_join
from wakemap.operators.tracks import GEOMETRY, with_crs
from wakemap.operators.tracks import segments as segments_of

JOIN_ZOOM = 7

_GATE = Segment("gate_x0", "gate_y0", "gate_x1", "gate_y1")


def filter_valid_gates(gates: DataFrame) -> DataFrame:
    """Keep gates with two distinct endpoints within the map bounds."""
    in_bounds = (
        "abs(lon1) <= 180 AND abs(lon2) <= 180 AND abs(lat1) <= 85 AND abs(lat2) <= 85"
    )
    return gates.filter(f"{in_bounds} AND (lon1 != lon2 OR lat1 != lat2)")


def find_crossings(segments: DataFrame, gates: DataFrame) -> DataFrame:
    """Return one row per segment and crossed ``gate_id``, with ``ends_left`` set if it ends left of the gate.

    Left is as seen from the gate's first endpoint. A vertex on the gate's line counts as left, so a track
    that stops on the line and then continues is counted once.
    """
    candidates = overlap_join(
        segments,
        segment_extent(Segment()),
        _project_gates(gates),
        segment_extent(_GATE),
        JOIN_ZOOM,
    )
    starts_left = orientation(_GATE, "x0", "y0") >= 0
    ends_left = orientation(_GATE, "x1", "y1") >= 0
    endpoint_sides = orientation(Segment(), _GATE.x0, _GATE.y0), orientation(
        Segment(), _GATE.x1, _GATE.y1
    )
    within_gate = (F.least(*endpoint_sides) <= 0) & (F.greatest(*endpoint_sides) >= 0)
    return (
        candidates.filter((starts_left != ends_left) & within_gate)
        .withColumn("ends_left", ends_left)
        .drop(*_GATE)
    )


def count_crossings(
    segments: DataFrame, gates: DataFrame, *group_cols: str
) -> DataFrame:
    """Count crossings in each direction, and distinct ``tracks`` and ``vessels``, by gate and ``group_cols``."""
    return (
        find_crossings(segments, gates)
        .groupBy("gate_id", *group_cols)
        .agg(
            F.count_if("ends_left").alias("to_left"),
            F.count_if(~F.col("ends_left")).alias("to_right"),
            F.count_distinct("track_id").alias("tracks"),
            F.count_distinct("vessel_id").alias("vessels"),
        )
    )


def _project_gates(gates: DataFrame) -> DataFrame:
    """Project gates as two-point tracks. Another code path could round differently and move a vertex off the gate."""
    endpoints = F.expr(
        "array(struct(lon1 AS lon, lat1 AS lat), struct(lon2 AS lon, lat2 AS lat))"
    )
    geometry = shapes.build_wkb_linestring(shapes.encode_wkb_vertices(endpoints))
    gate_segments = segments_of(
        with_crs(gates.select("gate_id", geometry.alias(GEOMETRY)), Crs.NAD83)
    )
    return gate_segments.select("gate_id", *Segment()).toDF("gate_id", *_GATE)
