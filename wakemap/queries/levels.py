"""Zoom pyramid queries over the stored counts: levels, tiles, bands and colour scales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.columns import label_to_category
from wakemap.operators import bands, pyramid, scales
from wakemap.plans.audit import reconcile_levels
from wakemap.plans.post_process import write_pyramid
from wakemap.queries import inputs
from wakemap.queries.inputs import STORED_ZOOM, STORED_ZOOMS
from wakemap.sources.bucketed_counts import BucketedCounts
from wakemap.sources.count_store import CountStore
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_table
from wakemap.sources.tile_directory import write_directory

ZOOMS_WITH_PARENTS = STORED_ZOOMS[1:]


def pyramid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write zooms 6 to 0 of the stored counts per category as independently readable levels."""
    store = CountStore(spark, new_folder(spark, "pyramid"))
    store.write_levels(
        inputs.read_stored_count_levels(spark, data_dir, range(STORED_ZOOM))
    )
    return store.read().select("zoom", "gx", "gy", "category", "hits")


def bucketed_pyramid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``pyramid_levels`` from counts bucketed by quadtree prefix, so that no level needs a shuffle."""
    store = BucketedCounts(spark, new_folder(spark, "bucketed-pyramid"))
    store.write_base(inputs.read_stored_cells(spark, data_dir), STORED_ZOOM)
    return store.write_levels(range(STORED_ZOOM)).select(
        "zoom", "gx", "gy", "category", "hits"
    )


def checked_pyramid_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pyramid and return the observed and written sums per zoom.

    Each level is committed only if its sum matches the base level's.
    """
    store = CountStore(spark, new_folder(spark, "pyramid"))
    store.write_level(inputs.read_stored_counts(spark, data_dir), STORED_ZOOM)
    hits_by_zoom = write_pyramid(store, STORED_ZOOM)
    observed_hits = F.lit([hits_by_zoom[zoom] for zoom in STORED_ZOOMS]).cast(
        "array<long>"
    )[F.col("zoom")]
    written_totals = (
        store.read()
        .groupBy("zoom")
        .agg(F.count("*").alias("cells"), F.sum("hits").alias("hits"))
    )
    return written_totals.withColumn("observed_hits", observed_hits)


def store_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pyramid, overwrite one level, then read back each level and reconcile its sums with the input."""
    store = CountStore(spark, new_folder(spark, "pyramid"))
    store.write_levels(inputs.read_stored_count_levels(spark, data_dir))
    store.write_level(pyramid.levels(store.read(1), 1, [0], "category"), 0)
    return reconcile_levels(
        store, STORED_ZOOMS, inputs.read_stored_cells(spark, data_dir)
    )


def parent_tile_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupied pyramid tile with its parent, its quadrant in that parent and the parent's child count."""
    base_tiles = inputs.read_stored_cells(spark, data_dir).select("tx", "ty").distinct()
    tiles = (
        pyramid.explode_tile_ancestors(base_tiles, STORED_ZOOM, ZOOMS_WITH_PARENTS)
        .select("zoom", "tx", "ty")
        .distinct()
    )
    return pyramid.with_parent_tile(tiles)


def align_child_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bands of each occupied tile, zero-padded to match its siblings so that they can be merged."""
    summary = bands.summarise_bands(
        inputs.read_stored_count_levels(spark, data_dir, ZOOMS_WITH_PARENTS),
        "zoom",
        "category",
    )
    return bands.align_sibling_bands(summary)


def category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all vessel categories in band order with their row counts per table, to expose variant spellings."""
    tables = {
        "raw_rows": "raw_tracks",
        "geo_rows": "geo_tracks",
        "cell_rows": "tile_cells",
    }
    category = label_to_category("vessel_group").alias("category")
    category_dfs = {
        count_column: read_table(spark, data_dir, table).select(category)
        for count_column, table in tables.items()
    }
    return bands.category_domain(**category_dfs)


def level_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zoom's colour scale: the exact 98th percentile, which is robust to outliers, and the maximum."""
    return scales.compute_level_scales(
        inputs.read_stored_total_levels(spark, data_dir), STORED_ZOOMS
    )


def robust_max_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zoom's 98th percentile from a random sample of at most 200 tiles and a million of their pixels."""
    return scales.estimate_level_scales(
        inputs.read_stored_cells(spark, data_dir), inputs.STORED_ZOOM
    )


def stored_scales_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``robust_max_sampled`` on a written pyramid, using its tile directory to read only the sampled tiles."""
    store = CountStore(spark, new_folder(spark, "pyramid"))
    store.write_levels(inputs.read_stored_count_levels(spark, data_dir))
    return scales.estimate_stored_level_scales(write_directory(store), STORED_ZOOMS)


def level_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contrast-stretch limits and the median per zoom and category, using sketches to avoid a sort."""
    return scales.compute_stretch_limits(
        inputs.read_stored_count_levels(spark, data_dir), "zoom", "category"
    )
