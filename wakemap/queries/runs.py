"""Audit queries for past render runs: their settings, stored tiles and pending tiles."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.operators import tile_log, tiles
from wakemap.plans.audit import write_manifest
from wakemap.sources.cells import compute_stored_tile_statistics, summarise_stored_tiles
from wakemap.sources.run_records import catalogue
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_table


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's JSON record into typed columns and flag whether the run can be resumed from it."""
    setting_columns = ("zoom", "line_width", "category_column", "batch_size")
    runs = catalogue(read_table(spark, data_dir, "render_runs"))
    return runs.select(
        "run_id", "usable", "started_at", "input_file", *setting_columns, "cover_tiles"
    )


def tile_georeference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeference each distinct tile name in the store. Invalid names are flagged and get a null georeference."""
    tile_names = (
        read_table(spark, data_dir, "tile_cells").select("tile_name").distinct()
    )
    return tiles.with_georeference(tiles.parse_tile_names(tile_names)).drop("crs")


def tile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-empty pixel count, total hits, category count and maxima per run and stored tile."""
    return compute_stored_tile_statistics(read_table(spark, data_dir, "tile_cells"))


def tile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of which tiles each run committed, by reconciling its log with its stored cells."""
    log, cells = (
        read_table(spark, data_dir, table) for table in ("tile_log", "tile_cells")
    )
    return write_manifest(log, cells, new_folder(spark, "audit"))


def pending_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles that each usable run would still have to render if resumed."""
    runs, log, cells = (
        read_table(spark, data_dir, table)
        for table in ("render_runs", "tile_log", "tile_cells")
    )
    return tile_log.pending_tiles(
        catalogue(runs).filter("usable"),
        tile_log.build_manifest(log, summarise_stored_tiles(cells)),
    )
