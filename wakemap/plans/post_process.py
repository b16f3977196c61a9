"""The post-process job: from a run's base zoom to a pyramid of map images and band rasters."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.formats import png
from wakemap.operators import level_sums, pyramid
from wakemap.operators.images import tile_images
from wakemap.operators.scales import with_level_scales
from wakemap.palettes import Palette
from wakemap.plans.export_mosaic import export_mosaic
from wakemap.plans.export_rasters import export_geotiffs
from wakemap.plans.export_zarr import export_zarr
from wakemap.session import disable_arrow_batch_byte_limit
from wakemap.settings import get_palette
from wakemap.sources import files
from wakemap.sources.count_store import (
    CountStore,
    mark_clustered,
    get_band_columns,
    get_value_column,
)
from wakemap.sources.file_sink import publish_files
from wakemap.sources.run_folder import RunFolder

SCALES = ("robust_max", "global_max")
IMAGE_COLUMNS = ("zoom", "tx", "ty", "path", "scale", "pixels", "hits", "alpha_sum")


def post_process(
    spark: SparkSession,
    run_dir: str,
    base_zoom: int | None = None,
    *,
    palette: Palette | None = None,
    scale: str = "robust_max",
    log_scale: bool = True,
    geotiffs: bool = False,
    zarr: bool = False,
    mosaic: bool = False,
    clean_levels: bool = False,
) -> DataFrame:
    """Build all zoom levels below the base and one image per non-empty tile; return the image table.

    Base zoom and palette default to the run's config. ``geotiffs`` and ``zarr`` also export the base zoom, and
    ``mosaic`` exports all levels. ``clean_levels`` deletes the lower count levels written by this job once their
    images exist. On a rerun, tiles that no longer have traffic are overwritten with fully transparent images.
    """
    if scale not in SCALES:
        raise ValueError(f"scale must be one of {SCALES}, not {scale!r}")
    run = RunFolder(spark, run_dir)
    run.refuse_if_published()
    config = run.record["config"]
    base_zoom = config["visualization"]["zoom"] if base_zoom is None else base_zoom

    write_pyramid(run.counts, base_zoom)
    style = {
        "palette": palette or get_palette(config),
        "scale": scale,
        "log_scale": log_scale,
    }
    images = write_images(run.counts, run.path, base_zoom, **style)
    if geotiffs:
        export_geotiffs(run, base_zoom)
    if zarr:
        export_zarr(run, base_zoom)
    if mosaic:
        export_mosaic(run.counts, base_zoom, f"{run.path}/mosaic.tif")
    if clean_levels:
        for zoom in range(base_zoom):
            files.remove_temp_folder(spark, run.counts.level_folder(zoom))
    return images


def write_pyramid(store: CountStore, base_zoom: int) -> level_sums.SumsByZoom:
    """Overwrite each level below ``base_zoom`` by aggregating the base; return each level's sum, including the base.

    The sums are collected as observed metrics during the write. A level is committed only if its sum matches its base.
    """
    sums = {}
    for zooms in batched(reversed(range(base_zoom)), pyramid.MAX_DEPTH):
        sums |= _write_validated_levels(store, zooms[0] + 1, zooms)
    return sums


def write_images(
    store: CountStore,
    output_dir: str,
    base_zoom: int,
    palette: Palette,
    *,
    scale: str = "robust_max",
    log_scale: bool = True,
) -> DataFrame:
    """Write ``png/{zoom}/{tx}/{ty}.png`` for all levels up to the base in one job, scaling each level separately."""
    counts = store.read(*range(base_zoom + 1))
    totals = with_level_scales(
        pyramid.sum_pixel_totals(counts, "zoom", value=get_value_column(counts))
    )
    scaled = totals.withColumn("scale", F.col(scale).cast("double"))
    images = tile_images(
        scaled, palette, store.tile_size, log_scale=log_scale
    ).withColumn("path", image_path())
    blank_png = F.when(
        F.col("path").rlike(r"^png/\d+/\d+/\d+\.png$"),
        F.lit(png.encode_transparent(store.tile_size)),
    )
    return publish_files(
        images, "png", output_dir, "png", blank_png, "png_index"
    ).select(*IMAGE_COLUMNS)


def image_path() -> Column:
    """Return a tile's image path, relative to the run folder."""
    return F.format_string("png/%d/%d/%d.png", "zoom", "tx", "ty")


def _write_validated_levels(
    store: CountStore, base_zoom: int, zooms: tuple[int, ...]
) -> level_sums.SumsByZoom:
    base = store.read(base_zoom)
    all_zooms = (base_zoom, *zooms)
    if base.isEmpty():
        store.write_empty_levels(base, zooms)
        return dict.fromkeys(all_zooms, 0)
    value_column = get_value_column(base)
    base, get_base_sum = level_sums.watched(base, value_column, [base_zoom])
    levels = pyramid.levels(
        base, base_zoom, zooms, *get_band_columns(base), value=value_column, packed=True
    )
    levels, get_level_sums = level_sums.watched(levels, value_column, zooms)
    store.hold_levels(zooms)
    with disable_arrow_batch_byte_limit(store.spark):
        store.write_levels(mark_clustered(levels))
    if level_sums.find_mismatched_zooms(
        sums := get_base_sum() | get_level_sums(), base_zoom
    ):
        sums = level_sums.compute_level_sums(
            store.read(*all_zooms, pending=True), value_column, all_zooms
        )
    mismatched = level_sums.find_mismatched_zooms(sums, base_zoom)
    store.commit_levels(set(zooms) - mismatched)
    if mismatched:
        raise level_sums.LevelSumMismatchError(mismatched)
    return sums
