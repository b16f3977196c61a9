"""Column functions for shapes in GeoArrow's nested list encoding: lines of vertices with ``x`` and ``y`` fields.

These mirror the WKB functions of the same names in ``shapes``, but need no binary parsing, so they run entirely in the
JVM. An invalid shape yields null where ``shapes`` yields an empty array; both explode to zero rows.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import let, make_struct
from wakemap.functions.mercator import Crs
from wakemap.functions.projections import convert_points

_FINITE = sys.float_info.max


def inspect(shape: str, source: Crs, target: Crs, *, rewrite: bool = False) -> Column:
    """Validate a shape and return a struct of its rejection ``reason`` or its metrics.

    If ``rewrite`` is set, the struct also includes the reprojected ``geometry``.
    """

    def summarise(lines: Column, points: Column) -> Column:
        first = F.element_at(points, 1)
        last = F.element_at(points, -1)
        return make_struct(
            reason=F.when(
                lines.isNull(),
                F.coalesce(
                    _rejection_reason(F.col(shape), source), F.lit("bad_coordinate")
                ),
            ),
            n_lines=F.array_size(lines),
            n_vertices=F.array_size(points),
            xmin=F.array_min(points["x"]),
            ymin=F.array_min(points["y"]),
            xmax=F.array_max(points["x"]),
            ymax=F.array_max(points["y"]),
            start_x=first["x"],
            start_y=first["y"],
            end_x=last["x"],
            end_y=last["y"],
            planar_length=F.aggregate(
                F.flatten(F.transform(lines, _segment_lengths)),
                F.lit(0.0),
                lambda acc, x: acc + x,
            ),
            **({"geometry": lines} if rewrite else {}),
        )

    return let(
        _project_valid_lines(shape, source, target),
        lambda lines: let(F.flatten(lines), lambda points: summarise(lines, points)),
    )


def vertices(shape: str, source: Crs, target: Crs) -> Column:
    """Return an array of a shape's vertices with their line and vertex indices."""

    def index_vertices(line: Column, line_no: Column) -> Column:
        return F.transform(
            line,
            lambda point, i: make_struct(
                line_no=line_no, vertex_no=i, x=point["x"], y=point["y"]
            ),
        )

    return F.flatten(
        F.transform(_project_valid_lines(shape, source, target), index_vertices)
    )


def segments(shape: str, source: Crs, target: Crs) -> Column:
    """Return an array of a shape's segments with their line and segment indices. Segments never span two lines."""

    def split_line(line: Column, line_no: Column) -> Column:
        def make_segment(end: Column, i: Column) -> Column:
            start = line[i]
            return make_struct(
                line_no=line_no,
                segment_no=i,
                x0=start["x"],
                y0=start["y"],
                x1=end["x"],
                y1=end["y"],
            )

        return F.transform(_drop_first(line), make_segment)

    return F.flatten(
        F.transform(_project_valid_lines(shape, source, target), split_line)
    )


def course(shape: str, source: Crs, target: Crs) -> Column:
    """Flatten a shape's vertices into coordinate arrays ``xs`` and ``ys``, with a NaN separator before each line."""

    def flatten_axis(lines: Column, axis: str) -> Column:
        return F.flatten(
            F.transform(
                lines, lambda line: F.concat(F.array(F.lit(math.nan)), line[axis])
            )
        )

    return let(
        _project_valid_lines(shape, source, target),
        lambda lines: make_struct(
            xs=flatten_axis(lines, "x"), ys=flatten_axis(lines, "y")
        ),
    )


def _project_valid_lines(shape: str, source: Crs, target: Crs) -> Column:
    steps = source.steps_to(target)
    converted = (
        F.transform(shape, lambda line: convert_points(line, steps))
        if steps
        else F.col(shape)
    )
    valid_lines = F.when(_rejection_reason(F.col(shape), source).isNull(), converted)
    if not (source.projected or target.projected):
        return valid_lines
    return let(
        valid_lines,
        lambda lines: F.when(_all_within(F.flatten(lines), _FINITE, _FINITE), lines),
    )


def _rejection_reason(lines: Column, crs: Crs) -> Column:
    points = F.flatten(lines)
    return (
        F.when(lines.isNull(), "missing")
        .when(
            points.isNull()
            | F.exists(points, lambda point: (point["x"] + point["y"]).isNull()),
            "malformed",
        )
        .when(
            (F.size(lines) == 0) | F.exists(lines, lambda line: F.size(line) < 2),
            "too_short",
        )
        .when(~_all_within(points, *crs.limits), "bad_coordinate")
    )


def _all_within(points: Column, x_limit: float, y_limit: float) -> Column:
    """Check whether all points are within the limits. Spark orders NaN above all numbers, so NaN always fails."""
    return F.forall(
        points,
        lambda point: (F.abs(point["x"]) <= x_limit) & (F.abs(point["y"]) <= y_limit),
    )


def _segment_lengths(line: Column) -> Column:
    def segment_length(end: Column, i: Column) -> Column:
        return F.hypot(end["x"] - line[i]["x"], end["y"] - line[i]["y"])

    return F.transform(_drop_first(line), segment_length)


def _drop_first(line: Column) -> Column:
    return F.slice(line, 2, F.size(line) - 1)
