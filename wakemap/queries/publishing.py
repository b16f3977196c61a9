"""Queries that produce map outputs: pixel colours, tile images, raster bands and vector tiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import colour
from wakemap.operators import bands, images, scales
from wakemap.palettes import PALETTES, RAMPS
from wakemap.plans.audit import build_inventory
from wakemap.plans.export_mosaic import export_mosaic
from wakemap.plans.export_rasters import export_geotiffs
from wakemap.plans.export_tracks import write_vector_tiles
from wakemap.plans.export_zarr import export_zarr
from wakemap.plans.import_counts import import_cells, import_counts
from wakemap.plans.make_map import make_map
from wakemap.plans.post_process import IMAGE_COLUMNS, post_process
from wakemap.plans.republish import publish, republish
from wakemap.queries import inputs
from wakemap.queries.inputs import STORED_ZOOM
from wakemap.settings import Settings, get_preset_path, read_config
from wakemap.sources.count_store import CountStore
from wakemap.sources.mosaic import read_blocks, with_block_sums
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_table, get_table_path, write_table


def raw_tracks_to_map(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Preprocess, render and post-process ``raw_tracks`` into a browsable map, and describe each of its images."""
    config = read_config(spark, get_preset_path("category_counts"))
    settings = Settings.from_config(
        config, input_file=get_table_path(data_dir, "raw_tracks"), zoom=zoom
    )
    return make_map(spark, settings, new_folder(spark, "map"))


def smooth_lines_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tiled map of anti-aliased lines, preserving fractional coverage at every zoom; return image metadata."""
    config = read_config(spark, get_preset_path("smooth_lines"))
    settings = Settings.from_config(
        config, input_file=get_table_path(data_dir, "raw_tracks")
    )
    image_metadata = make_map(spark, settings, new_folder(spark, "map"))
    return image_metadata.withColumnRenamed("hits", "coverage")


def post_process_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lower zoom levels and all tile images from the stored zoom-7 counts and return image metadata."""
    return post_process(
        spark, _import_stored_cells_run(spark, data_dir).path, STORED_ZOOM
    )


def post_process_clean_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-process the stored counts, delete the count levels below zoom 7 to free space, and return an inventory."""
    run = _import_stored_cells_run(spark, data_dir, other_zooms=True)
    post_process(spark, run.path, STORED_ZOOM, clean_levels=True)
    return build_inventory(run)


def republish_changed_tiles(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Publish a baseline without the latest runs, apply them incrementally, and return the action per run and tile."""
    cells = inputs.read_stored_cells(spark, data_dir)
    latest_run_ids = sorted(
        run
        for (run,) in cells.select("run_id")
        .distinct()
        .orderBy(F.desc("run_id"))
        .take(deliveries)
    )
    baseline = cells.filter(~F.col("run_id").isin(latest_run_ids)).groupBy(
        "gx", "gy", "category"
    )
    baseline = baseline.agg(F.sum("hits").alias("hits"))
    run = import_counts(
        baseline,
        STORED_ZOOM,
        get_table_path(data_dir, "tile_cells"),
        new_folder(spark, "map"),
    )
    reports = [
        publish(spark, run.path)
        .tiles()
        .limit(0)
        .withColumn("run_id", F.lit(0).cast("long"))
    ]
    for run_id in latest_run_ids:
        version = republish(
            spark, run.path, f"run {run_id}", cells.filter(F.col("run_id") == run_id)
        )
        reports.append(version.tiles().withColumn("run_id", F.lit(run_id)))
    return reduce(DataFrame.union, reports).select(
        "run_id", *IMAGE_COLUMNS[:3], "action", *IMAGE_COLUMNS[3:]
    )


def export_cog_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored pyramid as one Cloud Optimized GeoTIFF and return its blocks, read back by byte range."""
    folder = new_folder(spark, "mosaic")
    store = CountStore(spark, f"{folder}/counts")
    store.write_levels(inputs.read_stored_count_levels(spark, data_dir))
    export_mosaic(store, STORED_ZOOM, f"{folder}/mosaic.tif")
    return with_block_sums(read_blocks(spark, f"{folder}/mosaic.tif")).select(
        *(
            "zoom",
            "band",
            "block_x",
            "block_y",
            "category",
            "pixels",
            "value_sum",
            "left_m",
            "top_m",
        ),
        *("byte_offset", "byte_count", "block_bytes"),
    )


def export_geotiff_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored zoom-7 tile as a GeoTIFF for GIS tools, with one band per category; return band metadata."""
    return export_geotiffs(_import_stored_cells_run(spark, data_dir), STORED_ZOOM)


def export_zarr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored zoom-7 counts as a Zarr array indexed by category, row and column; return chunk metadata."""
    return export_zarr(_import_stored_cells_run(spark, data_dir), STORED_ZOOM)


def encode_png_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored zoom-7 map, in the dark palette, as a table of PNG images that a tile service can query."""
    totals = scales.with_scale(inputs.read_stored_totals(spark, data_dir))
    scaled = totals.withColumns(
        {"zoom": F.lit(STORED_ZOOM), "scale": F.col("robust_max")}
    )
    written = write_table(
        images.tile_images(scaled, PALETTES["dark"]), new_folder(spark, "tile-images")
    )
    return written.select("tx", "ty", "pixels", "png")


def dense_band_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored zoom-7 counts as dense 32 by 32 arrays per category, for array-based analysis."""
    written = write_table(
        bands.build_dense_blocks(inputs.read_stored_counts(spark, data_dir)),
        new_folder(spark, "band-blocks"),
    )
    return written.select("block_x", "block_y", "category", "band", "cell_values")


def export_vector_tiles(
    spark: SparkSession, data_dir: str, max_zoom: int = 5
) -> DataFrame:
    """Export ``raw_tracks`` as low-zoom vector tiles with a tile-to-track index and return file metadata."""
    attributes = ["track_id", "vessel_id", "category", "start_time"]
    tracks = inputs.tracks(spark, data_dir, "raw_tracks", "record_id", *attributes)
    return write_vector_tiles(
        tracks, "record_id", max_zoom, new_folder(spark, "vector-tiles")
    )


def normalise_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the stored zoom-7 totals to [0, 1] by the robust maximum (log and linear) and global maximum (log)."""
    return scales.with_scale(inputs.read_stored_totals(spark, data_dir)).select(
        "gx",
        "gy",
        "total",
        colour.log_share("total", "robust_max").alias("log_value"),
        colour.linear_share("total", "robust_max").alias("linear_value"),
        colour.log_share("total", "global_max").alias("global_value"),
    )


def colourise_with_palettes(
    spark: SparkSession, data_dir: str, zoom: int = 5
) -> DataFrame:
    """Apply each valid palette in ``palettes`` to the stored density, with lower opacity for lower traffic."""
    totals = scales.with_scale(inputs.read_stored_totals(spark, data_dir, zoom))
    indexed = totals.withColumn(
        "colour_index", colour.colour_index(colour.log_share("total", "robust_max"))
    )
    coloured = images.apply_palettes(indexed, read_table(spark, data_dir, "palettes"))
    return coloured.select("palette", "gx", "gy", "colour_index", *images.CHANNELS)


def style_ramp_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the blue, dark and light colour ramps to the stored zoom-7 totals over a fixed range of 0 to 100."""
    style_columns = {
        name: colour.ramp_colour("total", stops) for name, stops in RAMPS.items()
    }
    return inputs.read_stored_totals(spark, data_dir).withColumns(style_columns)


def _import_stored_cells_run(
    spark: SparkSession, data_dir: str, other_zooms: bool = False
) -> RunFolder:
    source_path = get_table_path(data_dir, "tile_cells")
    return import_cells(
        spark,
        source_path,
        new_folder(spark, "map"),
        STORED_ZOOM,
        other_zooms=other_zooms,
    )
