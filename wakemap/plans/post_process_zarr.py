"""The post-process job for a run that is kept as one Zarr store per tile."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.grid import TILE_SIZE
from wakemap.operators import level_sums
from wakemap.palettes import Palette
from wakemap.plans.post_process import write_images, write_pyramid
from wakemap.settings import get_palette
from wakemap.sources import files
from wakemap.sources.count_store import CountStore
from wakemap.sources.scratch import materialise, new_folder
from wakemap.sources.tables import write_table
from wakemap.sources.zarr_tiles import CATEGORY_DIMENSION, TileStores

log = logging.getLogger(__name__)


def post_process_zarr(
    spark: SparkSession,
    run_dir: str,
    base_zoom: int,
    *,
    palette: Palette | None = None,
    scale: str = "robust_max",
    log_scale: bool = True,
) -> DataFrame:
    """Build all lower levels as Zarr stores from the base-zoom stores in ``run_dir/zarr``, and render the images.

    Returns the image table. Counts come only from base-zoom stores, each read once. Stores without readable counts
    are listed in the ``skipped_stores`` table. Tile size and palette come from the run's ``metadata.json``, if
    present. A rerun overwrites the lower levels and the images, and leaves all other stores unchanged.
    """
    if not files.exists(spark, f"{run_dir}/zarr"):
        raise FileNotFoundError(f"{run_dir} has no folder zarr")
    has_metadata = files.exists(spark, metadata_path := f"{run_dir}/metadata.json")
    config = (
        files.read_json(spark, metadata_path).get("config", {}) if has_metadata else {}
    )
    stores = TileStores(
        spark,
        f"{run_dir}/zarr",
        config.get("visualization", {}).get("tile_size", TILE_SIZE),
    )

    catalogue = materialise(stores.catalogue(base_zoom), "zarr-stores")
    write_table(
        catalogue.select("name", "problem").dropna(),
        f"{run_dir}/skipped_stores",
        replace=True,
    )
    skipped_count, dimension = catalogue.agg(
        F.count("problem"), F.min("dimension")
    ).first()
    if skipped_count:
        log.warning(
            "%d stores hold no counts that can be read; see %s/skipped_stores",
            skipped_count,
            run_dir,
        )

    levels = CountStore(spark, new_folder(spark, "zarr-levels"), stores.tile_size)
    levels.write_level(stores.read(base_zoom), base_zoom)
    files.remove_temp_folder(spark, levels.path, at_exit=True)
    if base_zoom > 0:
        base_sum = write_pyramid(levels, base_zoom)[base_zoom]
        _write_validated_levels(
            stores, levels, base_zoom, base_sum, dimension or CATEGORY_DIMENSION
        )
    return write_images(
        levels,
        run_dir,
        base_zoom,
        palette or get_palette(config),
        scale=scale,
        log_scale=log_scale,
    )


def _write_validated_levels(
    stores: TileStores,
    levels: CountStore,
    base_zoom: int,
    base_sum: int,
    dimension: str,
) -> None:
    """Stage the lower levels as Zarr chunks, and write to the run only the levels whose sum matches the base."""
    zooms, base, mismatched = range(base_zoom), {base_zoom: base_sum}, set()
    chunks = stores.packed(levels.read(*zooms))
    if base_sum:
        chunks, get_level_sums = level_sums.watched(chunks, "hits", zooms)
        chunks = materialise(chunks, "zarr-chunks")
        mismatched = level_sums.find_mismatched_zooms(
            base | get_level_sums(), base_zoom
        )
        mismatched = mismatched and level_sums.find_mismatched_zooms(
            base | level_sums.compute_level_sums(chunks, "hits", zooms), base_zoom
        )
    valid_zooms = [zoom for zoom in zooms if zoom not in mismatched]
    stores.write(chunks.filter(F.col("zoom").isin(valid_zooms)), valid_zooms, dimension)
    if mismatched:
        raise level_sums.LevelSumMismatchError(mismatched)
