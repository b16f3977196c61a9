"""Jobs that audit the contents of stores and run folders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.operators.bands import summarise_bands
from wakemap.operators.tile_log import build_manifest
from wakemap.sources import files
from wakemap.sources.cells import summarise_stored_tiles
from wakemap.sources.count_store import CountStore, get_value_column
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.tables import write_table


def write_manifest(tile_log: DataFrame, cells: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``tile_manifest`` of a tile log and a cell table. A rerun overwrites it."""
    return write_table(
        build_manifest(tile_log, summarise_stored_tiles(cells)),
        f"{output_dir}/tile_manifest",
        replace=True,
    )


def reconcile_levels(
    store: CountStore, zooms: Sequence[int], source_pixels: DataFrame
) -> DataFrame:
    """Read each level separately and report per category whether it ``preserved`` the total hits of ``source_pixels``."""
    stored_pixels = reduce(DataFrame.unionByName, map(store.read, zooms))
    actual_totals = (
        summarise_bands(stored_pixels, "zoom", "category", tile_size=store.tile_size)
        .groupBy("zoom", "category")
        .agg(
            F.count("*").alias("tiles"),
            F.sum("pixels").alias("pixels"),
            F.sum("hits").alias("hits"),
        )
    )
    expected_totals = source_pixels.groupBy("category").agg(
        F.sum("hits").alias("base_hits")
    )
    comparison = expected_totals.withColumn("zoom", F.explode(F.lit(list(zooms)))).join(
        actual_totals, ["zoom", "category"], "full"
    )
    return comparison.fillna(0).selectExpr("*", "hits = base_hits AS preserved")


def build_inventory(run: RunFolder) -> DataFrame:
    """Summarise a run folder per zoom: ``image_tiles`` that show traffic, ``count_tiles`` and their ``hits``."""
    counts = run.counts.read()
    tiles = counts.groupBy("zoom", "tx", "ty").agg(
        F.sum(get_value_column(counts)).alias("hits"), F.lit(False).alias("is_image")
    )
    if files.exists(run.spark, f"{run.path}/png"):
        pngs = run.spark.read.load(
            f"{run.path}/png",
            "binaryFile",
            pathGlobFilter="*.png",
            recursiveFileLookup=True,
        )
        existing_paths = pngs.select(F.substring_index("path", "/", -4).alias("path"))
        images = run.spark.read.parquet(f"{run.path}/png_index").join(
            existing_paths, "path", "semi"
        )
        images = images.selectExpr("zoom", "true AS is_image")
        tiles = tiles.unionByName(images, allowMissingColumns=True)
    return tiles.groupBy("zoom").agg(
        F.count_if("is_image").alias("image_tiles"),
        F.count_if(~F.col("is_image")).alias("count_tiles"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
    )
