"""Render job: rasterise tracks into the base zoom level of a run folder."""

import logging
import math
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Box, Canvas
from wakemap.functions import grid
from wakemap.functions.columns import label_to_category
from wakemap.functions.mercator import WORLD_WIDTH_M, Crs
from wakemap.functions.planar import Rectangle, overlaps
from wakemap.operators import block_raster, coverage, raster
from wakemap.operators.layout import curve_position
from wakemap.operators.tracks import GEOMETRY, get_crs, reproject_valid_tracks
from wakemap.settings import Settings, read_config
from wakemap.sources.count_store import mark_clustered
from wakemap.sources.hull_store import HullStore
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import quoted, rebalance_scan
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import read_track_sets

log = logging.getLogger(__name__)

LONG_TRACK_PX = 20_000
# Above this map width, segments span so many pixels that shuffling segments is cheaper than shuffling pixels.
COARSE_MAP_PX = grid.pixels_per_side(7)
VERTICES_PER_STRIP = 50_000_000
MIN_STRIPS, MAX_STRIPS = 2, 256
# Run strips concurrently so the next one uses the cores left idle while straggler tasks finish.
STRIPS_AT_ONCE = 2
TRACKS_PER_PAGE = 1000

# Returns valid, projected and measured tracks, optionally filtered to those whose extent intersects a rectangle.
TrackSource = Callable[[Rectangle | None], DataFrame]


def render_from_file(
    spark: SparkSession, settings_file: str, output_dir: str, **overrides
) -> RunFolder:
    """Render from a settings file, with optional overrides for ``Settings`` fields such as ``box`` and ``zoom``."""
    return render(
        spark,
        Settings.from_config(read_config(spark, settings_file), **overrides),
        output_dir,
    )


def render(spark: SparkSession, settings: Settings, output_dir: str) -> RunFolder:
    """Render the tiles covering the configured bounding box into a new run folder under ``output_dir``."""
    run = RunFolder.create(spark, output_dir, settings.input_file, settings.to_config())
    render_unfinished_tiles(run, settings)
    return run


def resume_run(
    spark: SparkSession, run_dir: str, *, box: Box | None = None
) -> RunFolder:
    """Resume an interrupted run with its saved settings, or extend a run to another ``box``.

    Completed tiles are skipped, and partial output is overwritten.
    """
    run = RunFolder(spark, run_dir)
    settings = Settings.from_config(run.record["config"], box=box)
    run.record_new_attempt(settings.to_config())
    render_unfinished_tiles(run, settings)
    return run


def render_canvas(
    spark: SparkSession,
    settings: Settings,
    canvas: Canvas,
    source: TrackSource | None = None,
) -> DataFrame:
    """Return the rasterised pixels of ``canvas``, reading only tracks that can affect it."""
    source = source or build_track_source(spark, settings)
    # Avoid skew: tracks that jump across the ocean share files, and each yields thousands of times the usual pixels.
    is_long = F.col("planar_length") > LONG_TRACK_PX * WORLD_WIDTH_M / canvas.map_pixels
    tracks = rebalance_scan(
        source(
            canvas.in_metres(margin_px=coverage.shading_radius_px(settings.line_width))
        ),
        is_long,
    )
    label = _resolve_category_column(tracks, settings)
    if settings.category_column and not label:
        log.warning(
            "the tracks have no column %r; drawing them as one band",
            settings.category_column,
        )
    bands = {"category": label_to_category(quoted(label))} if label else {}
    tracks = tracks.withColumns(bands).select(GEOMETRY, *bands)

    if not settings.draws_coverage:
        if canvas.map_pixels > COARSE_MAP_PX:
            return mark_clustered(block_raster.draw_counts(tracks, canvas, *bands))
        return raster.rasterise_tracks(tracks, canvas, *bands)
    if settings.combine == "max":
        return coverage.draw_coverage(tracks, canvas, settings.line_width, *bands)
    # Tracks may have no key. Materialise a surrogate key so that it is stable across task retries.
    keyed = materialise(
        tracks.withColumn("track_no", F.monotonically_increasing_id()), "keyed-tracks"
    )
    return coverage.draw_summed_coverage(
        keyed, canvas, settings.line_width, "track_no", *bands
    )


def build_track_source(spark: SparkSession, settings: Settings) -> TrackSource:
    """Return a ``TrackSource`` for the configured input.

    Input that is not a store is decoded and reprojected once, regardless of size, CRS or encoding. Tracks are sorted
    by Z-order within each partition, so that reading a strip skips most Parquet pages.
    """
    for store in (
        TrackStore(spark, settings.input_file),
        HullStore(spark, settings.input_file),
    ):
        if store.exists():
            return store.tracks
    decoded = []
    for tracks in read_track_sets(spark, settings.input_file, settings.assumed_crs):
        if (crs := get_crs(tracks)) != Crs.MERCATOR:
            log.warning(
                "%s is in %s, not Web Mercator; projecting it first",
                settings.input_file,
                crs.value,
            )
        labels = (
            [F.col(quoted(label)).cast("string").alias(label)]
            if (label := _resolve_category_column(tracks, settings))
            else []
        )
        decoded.append(
            reproject_valid_tracks(tracks.select(GEOMETRY, *labels), as_lists=True)
        )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), decoded)
    write_options = {"parquet.page.row.count.limit": str(TRACKS_PER_PAGE)}
    table = materialise(
        combined.sortWithinPartitions(curve_position()),
        "decoded-tracks",
        **write_options,
    )
    return lambda near: (
        table if near is None else table.filter(overlaps(Rectangle(), near))
    )


def render_unfinished_tiles(run: RunFolder, settings: Settings) -> None:
    """Draw all of the settings' canvas that the run has not finished, and commit it strip by strip."""
    spark, canvas = run.spark, settings.canvas
    source = build_track_source(spark, settings)
    finished = run.finished_areas(settings.zoom)
    pending = (
        canvas.strips(settings.strips)
        if settings.strips
        else _split_into_balanced_strips(source(None), canvas)
    )
    for finished_area in finished:
        pending = [
            remainder for area in pending for remainder in area.without(finished_area)
        ]

    def commit_oldest(in_flight: deque) -> None:
        future, area, index = in_flight.popleft()
        future.result()
        run.commit_area(area, index)

    with ThreadPoolExecutor(STRIPS_AT_ONCE) as pool:
        in_flight = deque()
        for index, area in enumerate(pending, start=len(finished)):
            log.info(
                "%s: drawing part %d of %d, %d tiles",
                run.path,
                index + 1,
                len(finished + pending),
                area.tiles,
            )
            write = inheritable_thread_target(spark)(run.write_area)
            in_flight.append(
                (
                    pool.submit(
                        write, area, index, render_canvas(spark, settings, area, source)
                    ),
                    area,
                    index,
                )
            )
            if len(in_flight) == STRIPS_AT_ONCE:
                commit_oldest(in_flight)
        while in_flight:
            commit_oldest(in_flight)


def _resolve_category_column(tracks: DataFrame, settings: Settings) -> str | None:
    return next(
        (
            name
            for name in tracks.columns
            if name.lower() == (settings.category_column or "").lower()
        ),
        None,
    )


def _split_into_balanced_strips(tracks: DataFrame, canvas: Canvas) -> list[Canvas]:
    """Split the canvas into strips with similar track endpoint counts, so each reads its own small set of files."""
    endpoints = tracks.filter(overlaps(Rectangle(), canvas.in_metres()))
    endpoints = endpoints.selectExpr(
        "n_vertices", "stack(2, start_x, start_y, end_x, end_y) AS (x, y)"
    )
    tiles_per_side = grid.tiles_per_side(canvas.zoom)
    tx = grid.cell_x("x", tiles_per_side)
    ty = grid.cell_y("y", tiles_per_side)
    on_canvas = tx.between(canvas.first_tx, canvas.last_tx) & ty.between(
        canvas.first_ty, canvas.last_ty
    )
    probabilities = F.expr(
        f"array({', '.join(f'{step / MAX_STRIPS}D' for step in range(MAX_STRIPS + 1))})"
    )
    quantile_exprs = (
        F.percentile_approx(F.when(on_canvas, axis), probabilities) for axis in (tx, ty)
    )
    vertex_count, tx_quantiles, ty_quantiles = endpoints.agg(
        F.sum("n_vertices") / 2, *quantile_exprs
    ).first()

    strip_count = min(
        max(math.ceil((vertex_count or 0) / VERTICES_PER_STRIP), MIN_STRIPS), MAX_STRIPS
    )
    for axis, quantiles in (("tx", tx_quantiles), ("ty", ty_quantiles)):
        if quantiles and quantiles[0] < quantiles[-1]:
            boundaries = (
                quantiles[MAX_STRIPS * strip // strip_count]
                for strip in range(1, strip_count)
            )
            return canvas.cut(
                axis, (max(boundary, quantiles[0] + 1) for boundary in boundaries)
            )
    return canvas.strips(strip_count)
