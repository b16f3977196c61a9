"""Planar geometry for line segments and axis-aligned rectangles."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import ColumnLike, as_column

EXTENT_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


class Rectangle(NamedTuple):
    """A rectangle whose bounds are numbers, columns or column names. Defaults to the row's extent columns."""

    xmin: ColumnLike = "xmin"
    ymin: ColumnLike = "ymin"
    xmax: ColumnLike = "xmax"
    ymax: ColumnLike = "ymax"


class Segment(NamedTuple):
    """A segment whose endpoints are numbers, columns or column names. Defaults to the row's segment columns."""

    x0: ColumnLike = "x0"
    y0: ColumnLike = "y0"
    x1: ColumnLike = "x1"
    y1: ColumnLike = "y1"


def overlaps(a: Rectangle, b: Rectangle, *, strict: bool = False) -> Column:
    """Check whether two rectangles intersect. If ``strict``, touching boundaries do not count."""
    a = _fields_to_columns(a)
    b = _fields_to_columns(b)
    if strict:
        return (
            (a.xmin < b.xmax)
            & (a.xmax > b.xmin)
            & (a.ymin < b.ymax)
            & (a.ymax > b.ymin)
        )
    return (
        (a.xmin <= b.xmax)
        & (a.xmax >= b.xmin)
        & (a.ymin <= b.ymax)
        & (a.ymax >= b.ymin)
    )


def contains(outer: Rectangle, inner: Rectangle) -> Column:
    """Check whether ``inner`` lies entirely within ``outer``, boundary included."""
    a = _fields_to_columns(outer)
    b = _fields_to_columns(inner)
    return (
        (a.xmin <= b.xmin)
        & (b.xmax <= a.xmax)
        & (a.ymin <= b.ymin)
        & (b.ymax <= a.ymax)
    )


def segment_extent(segment: Segment) -> Rectangle:
    """Return a segment's bounding box."""
    x0, y0, x1, y1 = _fields_to_columns(segment)
    return Rectangle(
        F.least(x0, x1), F.least(y0, y1), F.greatest(x0, x1), F.greatest(y0, y1)
    )


def extent_aggregates() -> list[Column]:
    """Return aggregate expressions for the combined extent of all rows in a group."""
    return [
        agg_fn(name).alias(name)
        for agg_fn, name in zip(
            (F.min, F.min, F.max, F.max), EXTENT_COLUMNS, strict=True
        )
    ]


def orientation(segment: Segment, x: ColumnLike, y: ColumnLike) -> Column:
    """Return a point's orientation: positive left of the segment's line, 0 if collinear, negative right (y up)."""
    x0, y0, x1, y1 = _fields_to_columns(segment)
    return (x1 - x0) * (as_column(y) - y0) - (y1 - y0) * (as_column(x) - x0)


def segment_intersects_box(segment: Segment, box: Rectangle) -> Column:
    """Check whether a segment intersects a box: their extents overlap and the corners straddle or touch its line."""
    orientations = [
        orientation(segment, x, y)
        for x in (box.xmin, box.xmax)
        for y in (box.ymin, box.ymax)
    ]
    return (
        overlaps(segment_extent(segment), box)
        & (F.least(*orientations) <= 0)
        & (F.greatest(*orientations) >= 0)
    )


def _fields_to_columns(shape):
    return type(shape)(*map(as_column, shape))
