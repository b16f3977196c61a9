"""Operators on regions: bounding boxes in degrees (``west``, ``south``, ``east``, ``north``) with a target ``zoom``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid, mercator, planar
from wakemap.functions.planar import Rectangle, Segment
from wakemap.operators import raster
from wakemap.operators.joins import lookup_join, overlap_join
from wakemap.operators.quantiles import summarise_value_counts
from wakemap.operators.tiles import with_footprints
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise

JOIN_ZOOM = 6
JOIN_CELL_DEGREES = 2

_AREA = Rectangle("area_xmin", "area_ymin", "area_xmax", "area_ymax")


def is_valid_request() -> Column:
    """Check that a row's bounds are in range and correctly ordered, and that its zoom is supported."""
    valid_bounds = "-180 <= west AND west < east AND east <= 180 AND -90 <= south AND south < north AND north <= 90"
    return F.expr(
        f"coalesce({valid_bounds} AND zoom BETWEEN 0 AND {grid.MAX_ZOOM}, false)"
    )


def filter_valid_regions(regions: DataFrame) -> DataFrame:
    """Return the ``region_id``, bounding box and zoom of each valid region."""
    return regions.filter(is_valid_request()).select(
        "region_id", "west", "south", "east", "north", "zoom"
    )


def with_tile_cover(boxes: DataFrame) -> DataFrame:
    """Add the inclusive index bounds and the count of the tiles covering each bounding box at its zoom."""
    tiles_per_side = grid.tiles_per_side("zoom")
    bbox = _projected_box()
    tile_bounds = {
        "first_tx": grid.cell_x(bbox.xmin, tiles_per_side),
        "first_ty": grid.cell_y(bbox.ymax, tiles_per_side),
        "last_tx": grid.cell_x(bbox.xmax, tiles_per_side),
        "last_ty": grid.cell_y(bbox.ymin, tiles_per_side),
    }
    tile_count = F.expr("(last_tx - first_tx + 1) * (last_ty - first_ty + 1)")
    return boxes.withColumns(tile_bounds).withColumn("cover_tiles", tile_count)


def cover_tiles(boxes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per bounding box and covering tile. Large boxes are distributed across tasks by tile column."""
    tile_columns = with_tile_cover(boxes).selectExpr(
        *keep_cols,
        "zoom",
        "first_ty",
        "last_ty",
        "explode(sequence(int(first_tx), int(last_tx))) AS tx",
    )
    return tile_columns.repartition(get_num_partitions(boxes.sparkSession)).selectExpr(
        *keep_cols, "zoom", "tx", "explode(sequence(int(first_ty), int(last_ty))) AS ty"
    )


def join_overlapping_regions(tracks: DataFrame, regions: DataFrame) -> DataFrame:
    """Join measured tracks to the regions their extent strictly overlaps; ``inside`` flags full containment."""
    projected_regions = regions.withColumns(
        dict(zip(_AREA, _projected_box(), strict=True))
    )
    candidates = overlap_join(tracks, Rectangle(), projected_regions, _AREA, JOIN_ZOOM)
    overlapping = candidates.filter(planar.overlaps(Rectangle(), _AREA, strict=True))
    return overlapping.withColumn("inside", planar.contains(_AREA, Rectangle()))


def join_points_to_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Join points (``lon``, ``lat``) to each ``region_id`` whose bounding box contains them, boundary included."""

    def to_cell_index(coord_col: str) -> Column:
        return F.floor(F.col(coord_col) / JOIN_CELL_DEGREES)

    region_cells = (
        regions.select("region_id", "west", "south", "east", "north")
        .withColumn(
            "lon_cell",
            F.explode(F.sequence(to_cell_index("west"), to_cell_index("east"))),
        )
        .withColumn(
            "lat_cell",
            F.explode(F.sequence(to_cell_index("south"), to_cell_index("north"))),
        )
    )
    join_keys = {"lon_cell": to_cell_index("lon"), "lat_cell": to_cell_index("lat")}
    candidates = lookup_join(
        points.withColumns(join_keys), region_cells, list(join_keys)
    )
    matched = candidates.filter(
        "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    )
    return matched.select("region_id", *points.columns)


def rasterise_regions(
    segments: DataFrame, regions: DataFrame, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Count ``hits`` per region and pixel in one pass, over each region's tile cover at its own zoom."""
    canvases = with_tile_cover(regions).selectExpr(
        "region_id",
        "zoom",
        f"shiftleft({tile_size}L, zoom) AS map_pixels",
        f"first_tx * {tile_size} AS first_gx",
        f"first_ty * {tile_size} AS first_gy",
        f"(last_tx + 1) * {tile_size} - 1 AS last_gx",
        f"(last_ty + 1) * {tile_size} - 1 AS last_gy",
    )
    padded_bounds = (
        grid.u_to_x(F.col("first_gx") - 1, "map_pixels"),
        grid.v_to_y(F.col("last_gy") + 2, "map_pixels"),
        grid.u_to_x(F.col("last_gx") + 2, "map_pixels"),
        grid.v_to_y(F.col("first_gy") - 1, "map_pixels"),
    )
    padded_canvases = canvases.withColumns(dict(zip(_AREA, padded_bounds, strict=True)))
    candidates = overlap_join(
        segments, planar.segment_extent(Segment()), padded_canvases, _AREA, JOIN_ZOOM
    )
    return (
        raster.trace_segments(candidates)
        .groupBy("region_id", "zoom", "gx", "gy")
        .agg(F.count("*").alias("hits"))
    )


def compute_zonal_statistics(
    counts: DataFrame, zoom: int, regions: DataFrame
) -> DataFrame:
    """Compute each region's pixel count, total hits, maximum and median pixel total, and top category.

    A pixel belongs to every region containing its centre. All five statistics are derived from a frequency
    table of pixel totals and category sums per region, built in a single pass over ``counts``.
    """
    region_pixels = join_points_to_regions(
        with_footprints(counts, zoom).select(*counts.columns, "lon", "lat"), regions
    )
    pixel_key = ["region_id", "gx", "gy"]
    category_key = ["region_id", "category"]
    sums = region_pixels.groupingSets(
        [pixel_key, category_key], *pixel_key, "category"
    ).agg(F.sum("hits").alias("value"), (F.grouping("category") == 1).alias("is_pixel"))
    value_counts = materialise(
        sums.groupBy(*category_key, "is_pixel", "value").count(), "region-tally"
    )
    pixel_stats = summarise_value_counts(
        value_counts.filter("is_pixel"), 0.5, "region_id"
    ).selectExpr(
        "region_id",
        "count AS pixels",
        "sum AS hits",
        "max AS max_total",
        "quantile AS median_total",
    )
    top_category = F.min_by("category", F.struct(-F.col("value"), "category")).alias(
        "top_category"
    )
    top_categories = (
        value_counts.filter("NOT is_pixel").groupBy("region_id").agg(top_category)
    )
    report = regions.select("region_id").join(
        pixel_stats.join(top_categories, "region_id"), "region_id", "left"
    )
    return report.fillna({"pixels": 0, "hits": 0})


def _projected_box() -> Rectangle:
    return Rectangle(
        mercator.lon_to_x("west"),
        mercator.lat_to_y("south"),
        mercator.lon_to_x("east"),
        mercator.lat_to_y("north"),
    )
