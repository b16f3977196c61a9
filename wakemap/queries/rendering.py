"""Queries that rasterise tracks: end-to-end render runs and derived traffic maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.operators import coverage, pyramid, raster, traffic_maps
from wakemap.operators.bands import summarise_band_peaks, summarise_bands
from wakemap.operators.versions import VERSION_ORDER
from wakemap.plans.merge import CountArchive
from wakemap.plans.post_process import write_pyramid
from wakemap.plans.render import render, render_from_file
from wakemap.plans.render_variants import (
    render_cleaned,
    render_corrections,
    render_preview,
    render_regions,
)
from wakemap.queries import inputs
from wakemap.queries.inputs import ALL_WATERS, HARBOUR, MAINLAND, STORED_ZOOM
from wakemap.settings import Settings, get_preset_path
from wakemap.sources.cells import counts_to_cells
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import clustered, read_table, get_table_path, write_table


def render_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess ``raw_tracks`` and render hit counts per pixel and category at zoom 10 into a run folder."""
    store = inputs.build_track_store(spark, data_dir, "raw_tracks")
    folder = new_folder(spark, "render")
    run = render_from_file(
        spark, get_preset_path("category_counts"), folder, input_file=store.path
    )
    return run.counts.read().select("gx", "gy", "category", "hits")


def render_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render ``geo_tracks`` at zoom 5 with line width 0, producing integer counts suitable for analysis."""
    overrides = {
        "input_file": get_table_path(data_dir, "geo_tracks"),
        "assumed_crs": inputs.DEFAULT_CRS_BY_TABLE["geo_tracks"],
    }
    run = render_from_file(
        spark, get_preset_path("line_counts"), new_folder(spark, "render"), **overrides
    )
    return run.counts.read().select("gx", "gy", "hits")


def render_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render ``raw_tracks`` at zoom 7 with line width 1, producing anti-aliased coverage in [0, 1] for display."""
    source_path = get_table_path(data_dir, "raw_tracks")
    run = render_from_file(
        spark,
        get_preset_path("smooth_lines"),
        new_folder(spark, "render"),
        input_file=source_path,
    )
    return run.counts.read().select("gx", "gy", "coverage")


def render_region_override(
    spark: SparkSession, data_dir: str, zoom: int = 10
) -> DataFrame:
    """Render one harbour by overriding the overview preset's input, bounding box and zoom; return the tile's cells."""
    store = inputs.build_track_store(spark, data_dir, "raw_tracks")
    folder = new_folder(spark, "render")
    run = render_from_file(
        spark,
        get_preset_path("category_overview"),
        folder,
        input_file=store.path,
        box=HARBOUR,
        zoom=zoom,
    )
    return counts_to_cells(run.counts.read(zoom), zoom)


def harbour_detail_pyramid(
    spark: SparkSession, data_dir: str, zoom: int = 16
) -> DataFrame:
    """Render one harbour at berth-level detail, write its pyramid, and return totals and peaks per tile and category."""
    store = inputs.build_track_store(spark, data_dir, "raw_tracks")
    settings = Settings(store.path, HARBOUR, zoom, category_column="vessel_group")
    run = render(spark, settings, new_folder(spark, "render"))
    write_pyramid(run.counts, zoom)
    summary = summarise_band_peaks(run.counts.read(), "zoom", "category")
    return summary.select(
        "zoom",
        "tx",
        "ty",
        "category",
        "pixels",
        "hits",
        "max_hits",
        "peak_gx",
        "peak_gy",
    )


def render_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every map region at its own zoom in one job, record invalid regions, and summarise each tile."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks")
    regions = read_table(spark, data_dir, "map_regions")
    summary = summarise_bands(
        render_regions(tracks, regions, new_folder(spark, "regions")),
        "region_id",
        "zoom",
    )
    return summary.select("region_id", "zoom", "tx", "ty", "pixels", "hits", "max_hits")


def render_without_jumps(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Render worldwide hit counts, quarantining outlier segments caused by position errors."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    return render_cleaned(
        tracks, "record_id", Canvas.world(zoom), new_folder(spark, "cleaned")
    )


def coverage_fair_width(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Sum coverage over tracks at line width 0.71, which approximates distance travelled better than hit counts."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    canvas = Canvas.covering(ALL_WATERS, zoom)
    total_coverage = coverage.draw_summed_coverage(
        tracks, canvas, traffic_maps.UNIT_MASS_WIDTH, "record_id"
    )
    return total_coverage.withColumnRenamed("coverage", "density")


def coverage_by_category_pyramid(
    spark: SparkSession, data_dir: str, zoom: int = 5, line_width: float = 2
) -> DataFrame:
    """Render ``geo_tracks`` as wide anti-aliased lines per category and sum their coverage at each zoom down to 0."""
    tracks = inputs.tracks(spark, data_dir, "geo_tracks", "category")
    base_level = coverage.draw_coverage(
        tracks, Canvas.covering(MAINLAND, zoom), line_width, "category"
    )
    return pyramid.levels(
        base_level, zoom, range(zoom + 1), "category", value="coverage"
    )


def line_width_mass_report(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Return the density per pixel of track length at line widths 0, 1 and 0.71 for each ``geo_tracks`` category."""
    tracks = inputs.tracks(spark, data_dir, "geo_tracks", "fid", "category")
    return traffic_maps.compute_mass_by_line_width(
        tracks, Canvas.world(zoom), "fid", "category"
    )


def transit_counts(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Count distinct tracks, distinct vessels and raw hits per pixel."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "track_id", "vessel_id")
    return traffic_maps.count_transits(tracks, Canvas.covering(ALL_WATERS, zoom))


def flow_direction_map(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Count hits per pixel by direction of travel, to show one-way lanes and crossing traffic."""
    return traffic_maps.count_flow_directions(
        inputs.tracks(spark, data_dir, "raw_tracks"), Canvas.covering(ALL_WATERS, zoom)
    )


def year_change_map(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Compute the year-over-year traffic change from ``geo_tracks`` (last year) to ``raw_tracks`` (this year)."""
    before, after = (
        inputs.tracks(spark, data_dir, table) for table in ("geo_tracks", "raw_tracks")
    )
    return traffic_maps.compute_change_map(
        before, after, Canvas.covering(ALL_WATERS, zoom)
    )


def monthly_density(spark: SparkSession, data_dir: str, zoom: int = 5) -> DataFrame:
    """Write one density layer per month on a shared colour scale, for seasonal comparison and animation."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "start_time")
    layers = traffic_maps.monthly_layers(tracks, Canvas.covering(ALL_WATERS, zoom))
    return write_table(
        clustered(layers, ["start_month"]),
        new_folder(spark, "monthly-layers"),
        "start_month",
    )


def preview_density_sampled(
    spark: SparkSession, data_dir: str, zoom: int = 5, sample_factor: int = 10
) -> DataFrame:
    """Estimate hits per tile from a deterministic sample of ``raw_tracks`` (10% by default), for a quick preview."""
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "record_id")
    canvas = Canvas.covering(ALL_WATERS, zoom)
    counts, sample_size = render_preview(
        tracks, "record_id", sample_factor, canvas, new_folder(spark, "preview")
    )
    return summarise_bands(counts).selectExpr(
        "tx", "ty", "hits AS est_hits", f"{sample_size}L AS kept_tracks"
    )


def apply_track_corrections(
    spark: SparkSession, data_dir: str, zoom: int = 10
) -> DataFrame:
    """Return the hit count deltas between original and corrected tracks, and record the tiles to re-render."""
    tracks = inputs.tracks(
        spark, data_dir, "raw_tracks", "track_id", *VERSION_ORDER, "category"
    )
    deltas = render_corrections(
        tracks,
        Canvas.covering(ALL_WATERS, zoom),
        new_folder(spark, "corrections"),
        "category",
    )
    return deltas.selectExpr("gx", "gy", "category", "hits AS delta")


def merge_counts_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge this year's tracks into the stored counts and return the counts before and after.

    This year's batch is submitted twice to simulate a retry after a failed job; the idempotent merge counts it once.
    """
    archive = CountArchive(spark, new_folder(spark, "count-archive"))
    archive.merge("tile_cells", inputs.read_stored_counts(spark, data_dir))
    old_counts = archive.counts().withColumnRenamed("hits", "old_hits")
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "category")
    new_counts = raster.rasterise_tracks(
        tracks, Canvas.covering(ALL_WATERS, STORED_ZOOM), "category"
    )
    archive.merge("raw_tracks", new_counts)
    archive.merge("raw_tracks", new_counts)
    comparison = archive.counts().join(
        old_counts, ["gx", "gy", "category", "tx", "ty"], "left"
    )
    return comparison.selectExpr(
        "gx", "gy", "category", "coalesce(old_hits, 0) AS old_hits", "hits"
    )
