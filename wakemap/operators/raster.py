"""Rasterise lines into per-pixel hit counts.

Pixel coordinates are global, so one explode and one aggregation rasterise all tiles without seams at
tile edges. Bresenham's line algorithm (IBM Systems Journal, 1965) is used in closed form: the pixel
at step i depends only on i, so steps outside the canvas can be skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.operators.ranges import explode_range
from wakemap.operators.tracks import segments as segments_of

CANVAS_COLUMNS = ("map_pixels", "first_gx", "first_gy", "last_gx", "last_gy")


def rasterise_tracks(tracks: DataFrame, canvas: Canvas, *group_cols: str) -> DataFrame:
    """Rasterise tracks and count ``hits`` per pixel and ``group_cols``."""
    return count_hits(segments_of(tracks), canvas, *group_cols)


def count_hits(segments: DataFrame, canvas: Canvas, *group_cols: str) -> DataFrame:
    """Count segment ``hits`` per pixel and ``group_cols``. Hot pixels are partially aggregated before the shuffle."""
    return (
        rasterise_segments(segments, canvas)
        .groupBy("gx", "gy", *group_cols)
        .agg(F.count("*").alias("hits"))
    )


def count_net_hits(segments: DataFrame, canvas: Canvas, *group_cols: str) -> DataFrame:
    """Compute non-zero deltas in ``hits`` from added (``weight`` 1) and removed (``weight`` -1) segments."""
    deltas = (
        rasterise_segments(segments, canvas)
        .groupBy("gx", "gy", *group_cols)
        .agg(F.sum("weight").alias("hits"))
    )
    return deltas.filter("hits != 0")


def rasterise_segments(segments: DataFrame, canvas: Canvas) -> DataFrame:
    """Return one row per hit on the canvas, with the segment's columns and the pixel's ``gx`` and ``gy``."""
    return trace_segments(_with_canvas(segments, canvas))


def split_segments_by_block(
    segments: DataFrame, canvas: Canvas, block_size: int
) -> DataFrame:
    """Return one row per segment and block (``block_x``, ``block_y``) that it hits on the canvas.

    Blocks are ``block_size`` pixels per side. Each row covers the steps from ``first_step``, at pixel
    ``gx``, ``gy``, to ``last_step``.
    """
    clipped = _clip_to_canvas(_with_canvas(segments, canvas))
    for axis, block_col in (("gx", "block_x"), ("gy", "block_y")):
        first_block, last_block = (
            f"({_position_sql(axis, step)}) div {block_size}"
            for step in ("first_step", "last_step")
        )
        crossed_blocks = F.expr(
            f"explode(if(first_step <= last_step, sequence({first_block}, {last_block}), NULL))"
        )
        block_bounds = {
            f"first_{axis}": F.col(block_col) * block_size,
            f"last_{axis}": (F.col(block_col) + 1) * block_size - 1,
        }
        entry_step, exit_step = map(F.expr, _step_bounds_sql(axis))
        step_bounds = {
            "first_step": F.greatest("first_step", entry_step),
            "last_step": F.least("last_step", exit_step),
        }
        clipped = (
            clipped.withColumn(block_col, crossed_blocks)
            .withColumns(block_bounds)
            .withColumns(step_bounds)
        )
    return clipped.selectExpr(
        "*",
        *(f"{_position_sql(axis, 'first_step')} AS {axis}" for axis in ("gx", "gy")),
    )


def with_end_pixels(segments: DataFrame, map_pixels: int | str) -> DataFrame:
    """Add the pixel coordinates of both endpoints and ``n_steps``, the Chebyshev distance between them."""
    endpoints = {
        "gx0": grid.cell_x("x0", map_pixels),
        "gy0": grid.cell_y("y0", map_pixels),
        "gx1": grid.cell_x("x1", map_pixels),
        "gy1": grid.cell_y("y1", map_pixels),
    }
    return segments.withColumns(endpoints).selectExpr(
        "*", "greatest(abs(gx1 - gx0), abs(gy1 - gy0)) AS n_steps"
    )


def trace_segments(segments: DataFrame) -> DataFrame:
    """Rasterise segments like ``rasterise_segments``, using a per-row canvas from ``CANVAS_COLUMNS``.

    A segment hits one pixel per step, up to and including its end pixel. Its start pixel (step 0) is
    counted only if ``opens_line`` is true, since the previous segment otherwise covers it. Ties between
    two pixels are broken toward the eastern endpoint, or the northern endpoint for steep lines, so the
    rasterised path is independent of the direction of travel.
    """
    steps = explode_range(_clip_to_canvas(segments), "step", "first_step", "last_step")
    return steps.selectExpr(
        "*", *(f"{_position_sql(axis)} AS {axis}" for axis in ("gx", "gy"))
    )


def with_previous_pixel(hits: DataFrame) -> DataFrame:
    """Add the preceding pixel to each traced hit. The first hit of a line uses its own pixel."""
    return hits.selectExpr(
        "*",
        *(
            f"{_position_sql(axis, 'greatest(step - 1, 0)')} AS previous_{axis}"
            for axis in ("gx", "gy")
        ),
    )


def _with_canvas(segments: DataFrame, canvas: Canvas) -> DataFrame:
    canvas_literals = map(F.lit, (canvas.map_pixels, *canvas.pixel_window))
    return segments.withColumns(dict(zip(CANVAS_COLUMNS, canvas_literals, strict=True)))


def _clip_to_canvas(segments: DataFrame) -> DataFrame:
    """Add the columns required by ``_position_sql``, plus the ``first_step`` and ``last_step`` within the canvas."""
    oriented = with_end_pixels(segments, "map_pixels").selectExpr(
        "*",
        "n_steps - int(if(abs(gx1 - gx0) >= abs(gy1 - gy0), gx1 < gx0, gy1 > gy0)) AS bias",
        "if(gx1 < gx0, -1, 1) AS gx_sign",
        "if(gy1 < gy0, -1, 1) AS gy_sign",
    )
    (x_first, x_last), (y_first, y_last) = _step_bounds_sql("gx"), _step_bounds_sql(
        "gy"
    )
    return oriented.selectExpr(
        "*",
        f"greatest(if(opens_line, 0, 1), {x_first}, {y_first}) AS first_step",
        f"least(n_steps, {x_last}, {y_last}) AS last_step",
    )


def _position_sql(axis: str, step: str = "step") -> str:
    """Build SQL that interpolates ``axis`` at ``step``, rounded to the nearest pixel with ``bias`` breaking ties."""
    return f"{axis}0 + {axis}_sign * ((2 * {step} * abs({axis}1 - {axis}0) + bias) div (2 * greatest(n_steps, 1)))"


def _step_bounds_sql(axis: str) -> tuple[str, str]:
    """Build SQL for the first and last step where ``axis`` is within the canvas, by inverting ``_position_sql``."""
    entry_offset = f"if({axis}_sign > 0, first_{axis} - {axis}0, {axis}0 - last_{axis})"
    exit_offset = (
        f"(if({axis}_sign > 0, last_{axis} - {axis}0, {axis}0 - first_{axis}) + 1)"
    )

    def step_at_offset_sql(offset: str) -> str:
        rounded_up = (
            f"(2 * n_steps * {offset} - bias - 1) div (2 * abs({axis}1 - {axis}0)) + 1"
        )
        return f"(CASE WHEN {offset} <= 0 THEN 0 WHEN {axis}1 = {axis}0 THEN n_steps + 1 ELSE {rounded_up} END)"

    return step_at_offset_sql(entry_offset), f"{step_at_offset_sql(exit_offset)} - 1"
