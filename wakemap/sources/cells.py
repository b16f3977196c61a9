"""Cell tables: count tiles exchanged as one row per ``tile_name``, band, ``cell_row`` and ``cell_col``.

Cell rows are indexed from a tile's south edge, whereas pixel rows are indexed from the north edge of the map.
Parsing the tile name is by far the most expensive operation on a cell, so it is done per tile where possible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.functions.columns import label_to_category
from wakemap.operators.tiles import parse_tile_names, compute_tile_statistics

# Up to this zoom, a lookup table of all tile names has at most 65,536 rows and is broadcast.
MAX_LISTED_ZOOM = 8

_MAX_CELL_INDEX = grid.TILE_SIZE - 1
_HAS_HITS = "hits > 0"
_IN_TILE = f"cell_row BETWEEN 0 AND {_MAX_CELL_INDEX} AND cell_col BETWEEN 0 AND {_MAX_CELL_INDEX}"


def get_valid_cells(cells: DataFrame, zoom: int | None = None) -> DataFrame:
    """Return valid cells, optionally for one zoom, with ``zoom``, tile, pixel and ``category`` columns added."""
    filtered = _filter_valid_values(
        cells
        if zoom is None
        else cells.filter(F.col("tile_name").startswith(f"tile_{zoom}_"))
    )
    if zoom is None or zoom > MAX_LISTED_ZOOM:
        valid_cells = _filter_valid_tile_names(filtered)
    else:
        tiles = cells.sparkSession.range(4**zoom, numPartitions=1).selectExpr(
            f"{zoom} AS zoom",
            f"int(id div {2**zoom}) AS tx",
            f"int(id & {2**zoom - 1}) AS ty",
        )
        valid_cells = filtered.join(
            F.broadcast(
                tiles.withColumn("tile_name", grid.tile_name("zoom", "tx", "ty"))
            ),
            "tile_name",
        )
    return valid_cells.selectExpr(
        "*",
        f"tx * {grid.TILE_SIZE}L + cell_col AS gx",
        f"ty * {grid.TILE_SIZE}L + {_MAX_CELL_INDEX} - cell_row AS gy",
    )


def summarise_stored_tiles(cells: DataFrame) -> DataFrame:
    """Count valid ``cells`` and sum their ``hits`` per run and tile name."""
    totals = (
        _filter_valid_values(cells)
        .groupBy("run_id", "tile_name")
        .agg(F.count("*").alias("cells"), F.sum("hits").alias("hits"))
    )
    return _filter_valid_tile_names(totals).select(*totals.columns)


def compute_stored_tile_statistics(cells: DataFrame) -> DataFrame:
    """Apply ``compute_tile_statistics`` to the valid cells, grouped by run and tile name."""
    pixels = _filter_valid_values(cells).withColumnsRenamed(
        {"cell_col": "gx", "cell_row": "gy"}
    )
    statistics = compute_tile_statistics(pixels, "run_id", "tile_name")
    return _filter_valid_tile_names(statistics).select(*statistics.columns)


def build_invalid_cell_report(cells: DataFrame) -> DataFrame:
    """Count invalid ``cells`` per tile name and ``reason``."""
    invalid_reason = F.expr(
        f"if({_IN_TILE}, if({_HAS_HITS}, NULL, 'no_hits'), 'outside_tile') AS fault"
    )
    return (
        parse_tile_names(cells.groupBy("tile_name", invalid_reason).count())
        .groupBy("tile_name", F.expr("if(is_valid, fault, 'stray_name') AS reason"))
        .agg(F.sum("count").alias("cells"))
        .filter("reason IS NOT NULL")
    )


def counts_to_cells(counts: DataFrame, zoom: int) -> DataFrame:
    """Convert per-category pixel counts to a cell table."""
    tile = grid.pixel_to_tile()
    return counts.select(
        grid.tile_name(zoom, tile["tx"], tile["ty"]).alias("tile_name"),
        "category",
        F.expr(f"int({_MAX_CELL_INDEX} - gy % {grid.TILE_SIZE}) AS cell_row"),
        F.expr(f"int(gx % {grid.TILE_SIZE}) AS cell_col"),
        "hits",
    )


def _filter_valid_values(cells: DataFrame) -> DataFrame:
    return cells.filter(f"{_HAS_HITS} AND {_IN_TILE}").withColumn(
        "category", label_to_category("vessel_group")
    )


def _filter_valid_tile_names(df: DataFrame) -> DataFrame:
    return parse_tile_names(df).filter("is_valid").drop("is_valid")
