"""Deduplicate position reports into fixes, and build line segments and tracks from each vessel's fixes.

The data can be heavily skewed towards one factory-default vessel id, so no window spans all fixes of a
vessel. Windows are partitioned by vessel and time slice, and anything needed across slices is pre-aggregated.
Where a function takes ``per``, those columns are extra partition keys: each group is treated as a separate feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.functions import clock, grid, mercator, shapes
from wakemap.sources.scratch import materialise

MAX_GAP_S = 1800
SLICE_S = 4 * clock.SECONDS_PER_HOUR


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have a vessel id, a timestamp and coordinates within the valid range."""
    return reports.filter(
        "vessel_id IS NOT NULL AND reported_at IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
    )


def fixes(reports: DataFrame, *values: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicate valid reports by vessel and timestamp.

    ``lon``, ``lat`` and the ``values`` columns come from the report with the smallest ``report_id``.
    """
    first_values = (
        F.min_by(name, "report_id").alias(name) for name in ("lon", "lat", *values)
    )
    grouped = filter_valid_reports(reports).groupBy(*per, "vessel_id", "reported_at")
    return grouped.agg(F.min("report_id").alias("report_id"), *first_values)


def with_pixel(
    points: DataFrame, zoom: int, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Add the global pixel coordinates ``gx`` and ``gy``, computed from ``lon`` and ``lat``."""
    pixels_per_side = grid.pixels_per_side(zoom, tile_size)
    return points.withColumns(
        {
            "gx": grid.cell_x(mercator.lon_to_x("lon"), pixels_per_side),
            "gy": grid.cell_y(mercator.lat_to_y("lat"), pixels_per_side),
        }
    )


def with_neighbours(
    fixes: DataFrame, *values: str, per: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``previous_*`` and ``next_*`` columns for ``reported_at`` and ``values``, null if the gap exceeds ``MAX_GAP_S``.

    Fixes within ``MAX_GAP_S`` of a slice boundary are replicated to the adjacent slice, so each slice is self-contained.
    """
    slice_bounds = (
        clock.time_bucket_index("reported_at", SLICE_S, offset)
        for offset in (-MAX_GAP_S, MAX_GAP_S)
    )
    window = _slice_window(*per).orderBy("reported_at")
    has_previous = clock.within(
        F.lag("reported_at").over(window), "reported_at", MAX_GAP_S
    )
    has_next = clock.within(
        "reported_at", F.lead("reported_at").over(window), MAX_GAP_S
    )
    neighbour_cols = {
        f"{prefix}_{name}": F.when(has_neighbour, offset_func(name).over(window))
        for prefix, offset_func, has_neighbour in (
            ("previous", F.lag, has_previous),
            ("next", F.lead, has_next),
        )
        for name in ("reported_at", *values)
    }
    replicated = fixes.withColumn(
        "slice", F.explode(F.sequence(*slice_bounds))
    ).withColumns(neighbour_cols)
    return replicated.filter(
        F.col("slice") == clock.time_bucket_index("reported_at", SLICE_S)
    )


def build_line_segments(fixes: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Build segments, in metres, between each vessel's consecutive fixes. A time gap starts a new line."""
    projected = fixes.withColumns(
        {"x": mercator.lon_to_x("lon"), "y": mercator.lat_to_y("lat")}
    )
    fix_pairs = with_neighbours(projected, "x", "y", per=per).filter(
        "next_reported_at IS NOT NULL"
    )
    return fix_pairs.selectExpr(
        *per,
        "x AS x0",
        "y AS y0",
        "next_x AS x1",
        "next_y AS y1",
        "previous_reported_at IS NULL AS opens_line",
    )


def point_density(
    fixes: DataFrame, zoom: int, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Count ``fixes`` and distinct ``vessels``, and compute any extra aggregates, by pixel and ``group_cols``."""
    return (
        with_pixel(fixes, zoom)
        .groupBy("gx", "gy", *group_cols)
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vessel_id").alias("vessels"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def time_density(fixes: DataFrame, zoom: int) -> DataFrame:
    """Compute ``point_density`` plus each pixel's dwell time in seconds and mean known speed.

    A fix lasts until the vessel's next fix, or zero seconds if a gap follows. The feed encodes unknown speed as 102.3.
    """
    duration_s = (
        F.coalesce(clock.micros_between("reported_at", "next_reported_at"), F.lit(0))
        / clock.MICROS_PER_SECOND
    )
    known_speed = F.expr("if(speed_kn >= 0 AND speed_kn < 102.3D, speed_kn, NULL)")
    return point_density(
        with_neighbours(fixes),
        zoom,
        dwell_s=F.sum(duration_s),
        mean_speed_kn=F.avg(known_speed),
    )


def assemble_tracks(fixes: DataFrame) -> DataFrame:
    """Sessionise fixes into tracks, each with a WKB LineString (``shape``) in degrees and summary statistics.

    A track is two or more consecutive fixes without a gap, keyed by ``vessel_id`` and ``start_time``. Its slices
    are sorted and encoded in parallel, and only the encoded bytes are concatenated.
    """
    pieces = materialise(_build_track_pieces(fixes), "track-pieces")
    vessel_window = Window.partitionBy("vessel_id").orderBy("first_time")
    start_time = F.max(F.when(F.col("starts_track"), F.col("first_time"))).over(
        vessel_window
    )
    piece_to_track = pieces.select(
        "vessel_id", "first_time", start_time.alias("start_time")
    )
    return (
        pieces.join(piece_to_track.hint("shuffle_hash"), ["vessel_id", "first_time"])
        .groupBy("vessel_id", "start_time")
        .agg(
            *_track_statistics(),
            F.expr("listagg(vertices) WITHIN GROUP (ORDER BY first_time) AS shape"),
        )
        .filter("n_vertices > 1")
        .withColumn("shape", shapes.build_wkb_linestring(F.col("shape")))
    )


def with_registry_entry(
    fixes: DataFrame, registry: DataFrame, *values: str
) -> DataFrame:
    """As-of join fixes to the registry, adding the ``values`` columns of the entry in effect at each fix.

    Entries and fixes are unioned into one timeline per slice rather than joined pairwise. Each slice is seeded
    with the latest entry from earlier slices, forward-filled over a timeline with one row per slice.
    """
    entries = registry.filter("valid_from IS NOT NULL").select(
        "vessel_id",
        clock.time_bucket_index("valid_from", SLICE_S).alias("slice"),
        F.struct("valid_from", "entry_id", *values).alias("entry"),
    )
    sliced_fixes = fixes.withColumn(
        "slice", clock.time_bucket_index("reported_at", SLICE_S)
    )
    preceding_window = (
        Window.partitionBy("vessel_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_entries = (
        entries.unionByName(
            sliced_fixes.select("vessel_id", "slice").distinct(),
            allowMissingColumns=True,
        )
        .groupBy("vessel_id", "slice")
        .agg(F.max("entry").alias("entry"))
        .withColumn("entry", F.max("entry").over(preceding_window))
        .filter("entry IS NOT NULL")
    )
    timeline = sliced_fixes.unionByName(
        entries.unionByName(seed_entries), allowMissingColumns=True
    )
    effective_entry = F.max("entry").over(
        _slice_window().orderBy(F.coalesce("reported_at", "entry.valid_from"))
    )
    matched = timeline.withColumn("entry", effective_entry).filter(
        "reported_at IS NOT NULL"
    )
    return matched.select(*fixes.columns, *(f"entry.{name}" for name in values))


def _slice_window(*per: str) -> Window:
    return Window.partitionBy(*per, "vessel_id", "slice")


def _build_track_pieces(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes into one row per track and time slice.

    A vessel has at most one piece per ``MAX_GAP_S`` interval, plus one per slice.
    """
    starts_track = F.isnull("previous_reported_at")
    distance_m = mercator.great_circle_m("previous_lon", "previous_lat", "lon", "lat")
    return (
        with_neighbours(fixes, "lon", "lat")
        .withColumn(
            "piece",
            F.count_if(starts_track).over(_slice_window().orderBy("reported_at")),
        )
        .groupBy("vessel_id", "slice", "piece")
        .agg(
            F.min("reported_at").alias("first_time"),
            F.max("reported_at").alias("end_time"),
            F.bool_or(starts_track).alias("starts_track"),
            F.count("*").alias("n_vertices"),
            F.sum(distance_m).alias("ground_m"),
            F.min("lon").alias("west"),
            F.min("lat").alias("south"),
            F.max("lon").alias("east"),
            F.max("lat").alias("north"),
            F.expr(
                "sort_array(collect_list(struct(reported_at, struct(lon, lat) AS point))).point AS points"
            ),
        )
        .withColumn("vertices", shapes.encode_wkb_vertices(F.col("points")))
        .drop("slice", "piece", "points")
    )


def _track_statistics() -> list[Column]:
    agg_funcs = {"end_time": F.max, "n_vertices": F.sum, "ground_m": F.sum}
    agg_funcs |= {"west": F.min, "south": F.min, "east": F.max, "north": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
