"""Making a run folder of counts that no render job drew, so that they can be post-processed and exported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions.grid import TILE_SIZE
from wakemap.sources.cells import build_invalid_cell_report, get_valid_cells
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.tables import write_table


def import_counts(
    pixels: DataFrame,
    zoom: int,
    source: str,
    output_dir: str,
    tile_size: int = TILE_SIZE,
) -> RunFolder:
    """Create a run under ``output_dir`` with any pixel DataFrame, such as one from a live table, as its base level.

    ``source`` is stored in the run metadata to record where the pixels came from.
    """
    config = {"visualization": {"zoom": zoom, "tile_size": tile_size}}
    run = RunFolder.create(pixels.sparkSession, output_dir, source, config)
    run.counts.write_level(pixels, zoom)
    return run


def import_cells(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    base_zoom: int,
    *,
    other_zooms: bool = False,
) -> RunFolder:
    """Aggregate a cell table's valid cells at ``base_zoom``, or at all zooms if ``other_zooms`` is set, into a new run.

    Invalid cells are skipped, and counted by tile name and reason in the run's ``skipped_cells`` table.
    """
    cells = spark.read.parquet(source_path)
    run = import_counts(
        _sum_hits(get_valid_cells(cells, base_zoom)), base_zoom, source_path, output_dir
    )
    if other_zooms:
        other_zoom_cells = cells.filter(
            ~F.col("tile_name").startswith(f"tile_{base_zoom}_")
        )
        run.counts.write_levels(_sum_hits(get_valid_cells(other_zoom_cells)))
    write_table(build_invalid_cell_report(cells), f"{run.path}/skipped_cells")
    return run


def _sum_hits(cells: DataFrame) -> DataFrame:
    return cells.groupBy("zoom", "gx", "gy", "category").agg(
        F.sum("hits").alias("hits")
    )
