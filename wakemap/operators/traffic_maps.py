"""Traffic maps beyond plain density: transits, flow directions, changes and monthly layers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import colour
from wakemap.functions.clock import utc_date
from wakemap.functions.columns import label_to_category
from wakemap.functions.mercator import WORLD_WIDTH_M
from wakemap.operators import raster
from wakemap.operators.coverage import compute_track_coverage
from wakemap.operators.scales import with_scale
from wakemap.operators.tracks import segments, segments_by_track

UNIT_MASS_WIDTH = 1 / math.sqrt(2)

_HASH_BITS = 53


def count_transits(tracks: DataFrame, canvas: Canvas) -> DataFrame:
    """Count ``hits``, distinct ``tracks`` and distinct ``vessels`` per pixel."""
    return (
        raster.rasterise_segments(segments(tracks), canvas)
        .groupBy("gx", "gy")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("track_id").alias("tracks"),
            F.count_distinct("vessel_id").alias("vessels"),
        )
    )


def count_flow_directions(tracks: DataFrame, canvas: Canvas) -> DataFrame:
    """Count hits per pixel by dominant segment direction. Line start points have no direction and are excluded."""
    heading_sql = """CASE WHEN abs(x1 - x0) >= abs(y1 - y0) THEN if(x1 > x0, 0, 1) ELSE if(y1 > y0, 2, 3) END"""
    directed_segments = segments(tracks).withColumns(
        {"opens_line": F.lit(False), "heading": F.expr(heading_sql)}
    )
    directions = ("eastbound", "westbound", "northbound", "southbound")
    counts = (
        F.count_if(F.col("heading") == code).alias(name)
        for code, name in enumerate(directions)
    )
    return (
        raster.rasterise_segments(directed_segments, canvas)
        .groupBy("gx", "gy")
        .agg(*counts)
    )


def compute_change_map(
    before: DataFrame, after: DataFrame, canvas: Canvas
) -> DataFrame:
    """Compare two sets of tracks per pixel: their hits, the ``trend``, and the ratio of their shares of total traffic."""
    old_segments, new_segments = (
        segments(tracks).select(
            "x0", "y0", "x1", "y1", "opens_line", F.lit(is_new).alias("is_new")
        )
        for tracks, is_new in ((before, False), (after, True))
    )
    pixels = (
        raster.rasterise_segments(old_segments.unionByName(new_segments), canvas)
        .groupBy("gx", "gy")
        .agg(
            F.count_if(~F.col("is_new")).alias("hits_before"),
            F.count_if("is_new").alias("hits_after"),
        )
    )
    overall_growth = pixels.agg(
        F.try_divide(F.sum("hits_after"), F.sum("hits_before"))
    ).scalar()
    trend = F.expr(
        "CASE WHEN hits_before = 0 THEN 'new' WHEN hits_after = 0 THEN 'gone' ELSE 'kept' END"
    )
    share_ratio = F.when(
        trend == "kept", F.col("hits_after") / F.col("hits_before") / overall_growth
    )
    return pixels.withColumns({"share_ratio": share_ratio, "trend": trend})


def monthly_layers(tracks: DataFrame, canvas: Canvas) -> DataFrame:
    """Count ``hits`` per UTC ``start_month`` and pixel, with a ``shade`` on a scale shared by all months."""
    month = label_to_category(F.date_format(utc_date("start_time"), "yyyy-MM"))
    counts = raster.rasterise_tracks(
        tracks.withColumn("start_month", month), canvas, "start_month"
    )
    shade = colour.log_share("hits", "robust_max")
    return with_scale(counts, "hits").select(
        "start_month", "gx", "gy", "hits", shade.alias("shade")
    )


def is_in_sample(track_key: str, fraction: float, seed: int = 0) -> Column:
    """Return whether a track is in a random ``fraction`` of tracks. Hashing makes this independent of order and retries."""
    return F.shiftrightunsigned(
        F.xxhash64(track_key, F.lit(seed)), 64 - _HASH_BITS
    ) < int(fraction * 2**_HASH_BITS)


def compute_mass_by_line_width(
    tracks: DataFrame, canvas: Canvas, track_key: str, group_col: str
) -> DataFrame:
    """Compute each group's raster mass at line widths 0, 1 and ``UNIT_MASS_WIDTH``, in total and per pixel of length."""
    track_segments = segments_by_track(tracks, track_key)
    length_px = F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")) * (
        canvas.map_pixels / WORLD_WIDTH_M
    )
    # Each step is one hit, so hits over the whole map can be counted without rasterising.
    hits = F.col("n_steps") + F.col("opens_line").cast("int")
    aliased = raster.with_end_pixels(track_segments, canvas.map_pixels).groupBy(
        group_col
    )
    antialiased = (
        compute_track_coverage(track_segments, canvas, 1, track_key, group_col)
        .groupBy(group_col)
        .agg(F.sum("coverage").alias("mass_1"))
    )
    return (
        aliased.agg(F.sum(length_px).alias("length_px"), F.sum(hits).alias("hits"))
        .join(antialiased, group_col)
        .withColumn("mass_071", F.col("mass_1") * UNIT_MASS_WIDTH)
        .selectExpr(
            "*",
            "try_divide(hits, length_px) AS hits_per_px",
            "try_divide(mass_071, length_px) AS mass_per_px",
        )
    )
