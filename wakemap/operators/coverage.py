"""Rasterise anti-aliased lines of a given width as fractional pixel coverage.

A pixel whose centre is d pixels from a segment has coverage ``min(1, radius - d)``, where ``radius`` is half the
width plus half a pixel. Lines thinner than one pixel are drawn one pixel wide, with coverage scaled by their width.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.operators.ranges import explode_range, explode_short_range
from wakemap.operators.tracks import segments as segments_of
from wakemap.operators.tracks import segments_by_track

MIN_COVERAGE = 1e-6


def shading_radius_px(width: float) -> float:
    """Return the distance from the centreline within which a line shades pixels."""
    return (max(width, 1.0) + 1) / 2


def draw_coverage(
    tracks: DataFrame, canvas: Canvas, width: float, *by: str
) -> DataFrame:
    """Compute each pixel's ``coverage`` (0 to 1) from the nearest line, grouped by the ``by`` columns."""
    shaded = shade_pixels(segments_of(tracks), canvas, width)
    return _filter_visible(
        shaded.groupBy("gx", "gy", *by).agg(F.max("shade").alias("coverage"))
    )


def draw_summed_coverage(
    tracks: DataFrame, canvas: Canvas, width: float, track_key: str, *by: str
) -> DataFrame:
    """Sum ``coverage`` over tracks, counting each track once per pixel even if it crosses the pixel repeatedly."""
    per_track = compute_track_coverage(
        segments_by_track(tracks, track_key), canvas, width, track_key, *by
    )
    return _filter_visible(
        per_track.groupBy("gx", "gy", *by).agg(F.sum("coverage").alias("coverage"))
    )


def compute_track_coverage(
    segments: DataFrame, canvas: Canvas, width: float, track_key: str, *by: str
) -> DataFrame:
    """Compute ``coverage`` per track and pixel.

    With input from ``segments_by_track``, the many (track, pixel) pairs are aggregated locally without a shuffle.
    """
    shaded = shade_pixels(segments, canvas, width)
    return (
        shaded.groupBy(track_key, "gx", "gy", *by)
        .agg(F.max("shade").alias("coverage"))
        .filter("coverage > 0")
    )


def shade_pixels(segments: DataFrame, canvas: Canvas, width: float) -> DataFrame:
    """Return the ``shade`` per segment and nearby canvas pixel; it is 0 or less for a few pixels past the endpoints.

    Each segment is traversed along its major axis ``a``. At each step, only the pixels on the minor axis
    ``b`` that are within the line's shading radius are evaluated.
    """
    if not width > 0:
        raise ValueError(f"coverage needs a line width above 0, not {width}")
    radius = f"{shading_radius_px(width)!r}D"
    opacity = f"{min(float(width), 1.0)!r}D"
    lines = _orient_to_major_axis(segments, canvas).selectExpr(
        "*", f"{radius} * sqrt(1 + slope * slope) AS half_span"
    )
    a_at_b_min, a_at_b_max = (
        f"a0 + try_divide({edge} - b0, slope)"
        for edge in ("b_min - half_span", "b_max + half_span")
    )
    clipped = lines.selectExpr(
        "*",
        f"ceil(greatest(least(a0, a0 + da) - {radius}, a_min, least({a_at_b_min}, {a_at_b_max}))) AS first_a",
        f"floor(least(greatest(a0, a0 + da) + {radius}, a_max, greatest({a_at_b_min}, {a_at_b_max}))) AS last_a",
        f"least(b0, b0 + db) - {radius} <= b_max AND greatest(b0, b0 + db) + {radius} >= b_min AS in_view",
    )
    steps = explode_range(
        clipped, "a", "first_a", "if(in_view, last_a, -1)"
    ).selectExpr(
        "*",
        "greatest(ceil(b0 + slope * (a - a0) - half_span), b_min) AS first_b",
        "least(floor(b0 + slope * (a - a0) + half_span), b_max) AS last_b",
    )
    segment_fraction = (
        "coalesce(try_divide((a - a0) * da + (b - b0) * db, da * da + db * db), 0)"
    )
    return (
        explode_short_range(steps, "b", "first_b", "last_b")
        .selectExpr("*", f"least(greatest({segment_fraction}, 0), 1) AS nearest")
        .selectExpr(
            "*", "a - a0 - nearest * da AS off_a", "b - b0 - nearest * db AS off_b"
        )
        .selectExpr(
            "*",
            "if(steep, b, a) AS gx",
            "if(steep, a, b) AS gy",
            f"{opacity} * least({radius} - sqrt(off_a * off_a + off_b * off_b), 1) AS shade",
        )
    )


def _orient_to_major_axis(segments: DataFrame, canvas: Canvas) -> DataFrame:
    """Express segments and canvas bounds in pixels with integer centres, swapping the axes for steep segments."""
    left, top, right, bottom = canvas.pixel_window
    return (
        segments.withColumns(grid.segment_to_grid(canvas.map_pixels))
        .selectExpr("*", "abs(v1 - v0) > abs(u1 - u0) AS steep")
        .selectExpr(
            "*",
            "if(steep, v0, u0) - 0.5D AS a0",
            "if(steep, u0, v0) - 0.5D AS b0",
            "if(steep, v1 - v0, u1 - u0) AS da",
            "if(steep, u1 - u0, v1 - v0) AS db",
            f"if(steep, {top}, {left}) AS a_min",
            f"if(steep, {bottom}, {right}) AS a_max",
            f"if(steep, {left}, {top}) AS b_min",
            f"if(steep, {right}, {bottom}) AS b_max",
        )
        .selectExpr("*", "coalesce(try_divide(db, da), 0) AS slope")
    )


def _filter_visible(pixels: DataFrame) -> DataFrame:
    return pixels.filter(F.col("coverage") >= MIN_COVERAGE)
