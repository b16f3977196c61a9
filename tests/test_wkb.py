"""Tests that the WKB codec matches a reference parser on valid and corrupted geometries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_tables import generate_invalid_shapes
from tests.shapes import line, parse_wkb_lines, multi
from wakemap.formats import wkb

byte_order_strategy = st.sampled_from("<>")
lines = st.builds(
    line,
    st.lists(
        st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=2, max_size=5
    ),
    byte_order_strategy,
)
shape_strategy = lines | st.builds(
    lambda parts, byte_order: multi(*parts, order=byte_order),
    st.lists(lines, min_size=1, max_size=4),
    byte_order_strategy,
)


@st.composite
def damaged_shapes(draw) -> bytes:
    """Simulate corruption by replacing a byte range of a valid WKB geometry with arbitrary bytes."""
    shape = draw(shape_strategy)
    start = draw(st.integers(0, len(shape)))
    return (
        shape[:start]
        + draw(st.binary(max_size=2))
        + shape[start + draw(st.sampled_from([0, 1, 2, 16, 999])) :]
    )


def expected_rejection_reason(shape: bytes | None) -> str | None:
    if shape is None:
        return "missing"
    if (
        len(shape) >= 5
        and shape[0] < 2
        and int.from_bytes(shape[1:5], "little" if shape[0] else "big") not in (2, 5)
    ):
        return "other_type"
    try:
        parsed_lines = parse_wkb_lines(shape)
    except ValueError:
        return "malformed"
    if min(map(len, parsed_lines), default=0) < 2:
        return "too_short"
    return (
        None
        if all(
            abs(x) <= 180 and abs(y) <= 90 for points in parsed_lines for x, y in points
        )
        else "bad_coordinate"
    )


def assert_decoded_correctly(batch: pa.Array) -> None:
    decoded, reasons = wkb.decode(batch, 180, 90)
    originals = batch.to_pylist()
    assert reasons.to_pylist() == [
        expected_rejection_reason(shape) for shape in originals
    ]
    round_tripped = [
        shape and parse_wkb_lines(shape) for shape in wkb.encode(decoded).to_pylist()
    ]
    assert round_tripped == [
        None if expected_rejection_reason(shape) else parse_wkb_lines(shape)
        for shape in originals
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(shape_strategy | damaged_shapes() | st.none(), max_size=6))
def test_batch_validation_and_round_trip_match_reference_parser(batch):
    assert_decoded_correctly(pa.array(batch, pa.binary()))


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_all_rejection_reasons_are_detected_in_sliced_array(kind):
    batch = pa.array(
        [line([(0, 0), (1, 1)]), *generate_invalid_shapes(), line([(2, 2), (3, 3)])],
        kind,
    )[1:]
    assert_decoded_correctly(batch)
    assert set(wkb.decode(batch, 180, 90)[1].to_pylist()) == {
        None,
        *wkb.REJECTION_REASONS,
    }


def test_little_endian_shapes_round_trip_byte_for_byte():
    linestring = line([(1.5, 2.5), (3, 4)])
    batch = pa.array(
        [linestring, multi(linestring), None, multi(linestring, linestring)]
    )
    assert wkb.encode(wkb.decode(batch, 180, 90)[0]).equals(batch)
