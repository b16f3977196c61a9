"""Export one zoom level of a run for GIS tools, as one GeoTIFF per tile."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.geotiff_tiles import encode_empty_geotiff, encode_geotiff_tiles
from wakemap.sources.count_store import to_bands
from wakemap.sources.file_sink import publish_files
from wakemap.sources.run_folder import RunFolder

log = logging.getLogger(__name__)


def export_geotiffs(run: RunFolder, zoom: int) -> DataFrame:
    """Write one GeoTIFF per tile of a level, and return one row per band written.

    If a tile cannot be encoded or written, its ``error`` is recorded in the run's ``tiff_index`` table and the export
    continues. A rerun zeroes out this level's files for tiles that no longer have traffic.
    """
    tile_size = run.counts.tile_size
    path = F.format_string("tiff/%s.tif", grid.tile_name(zoom, "tx", "ty"))
    rasters = encode_geotiff_tiles(
        to_bands(run.counts.read(zoom)), zoom, tile_size
    ).withColumn("path", path)
    path_pattern = rf"^tiff/tile_{zoom}_(\d+)_(\d+)\.tif$"
    tx, ty = (
        F.regexp_extract("path", path_pattern, group).try_cast("int")
        for group in (1, 2)
    )
    empty_tile = encode_empty_geotiff(zoom, tx, ty, tile_size)
    index = publish_files(
        rasters, "tiff", run.path, "tiff", empty_tile, "tiff_index", keep_going=True
    )
    if failed_count := index.filter("error IS NOT NULL").count():
        log.warning(
            "%d tiles could not be exported; see %s/tiff_index", failed_count, run.path
        )
    bands = index.filter("error IS NULL").select(
        "*", F.posexplode("bands").alias("place", "summary")
    )
    return bands.selectExpr(
        "tx",
        "ty",
        "place + 1 AS band",
        "path",
        "summary.*",
        "left_m",
        "top_m",
        "pixel_m",
    )
