"""Test that a vertex exactly on a gate line counts as being on its left side, at every latitude."""

import pytest

from tests.shapes import line
from wakemap.operators.gates import find_crossings
from wakemap.operators.tracks import segments
from wakemap.sources.tracks import to_tracks

LATITUDES = [-80 + 0.0797 * step for step in range(2000)]


@pytest.mark.parametrize(("approach", "crossings_per_gate"), [(-0.01, 2), (0.01, 0)])
def test_vertex_on_gate_line_counts_as_left_side(spark, approach, crossings_per_gate):
    eastward_gates = [
        (gate_id, 4.0, lat, 5.0, lat) for gate_id, lat in enumerate(LATITUDES)
    ]
    gates_df = spark.createDataFrame(
        eastward_gates,
        "gate_id long, lon1 double, lat1 double, lon2 double, lat2 double",
    )
    shapes = [
        (line([(4.4, lat + approach), (4.5, lat), (4.6, lat + approach)]),)
        for lat in LATITUDES
    ]
    tracks_df = to_tracks(spark.createDataFrame(shapes, "shape binary"))
    assert find_crossings(
        segments(tracks_df), gates_df
    ).count() == crossings_per_gate * len(LATITUDES)
