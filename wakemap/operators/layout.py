"""Partition tracks spatially, so that a job on one area can skip most unrelated data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from wakemap.functions import grid
from wakemap.functions.planar import extent_aggregates
from wakemap.operators.numbering import numbered
from wakemap.operators.pyramid import sibling_window, explode_tile_ancestors
from wakemap.operators.tracks import GEOMETRY
from wakemap.sources.tables import quoted, unique_column_name


def curve_position(zoom: int = grid.MAX_ZOOM) -> Column:
    """Return the Z-order index (Morton, 1966) of the tile that contains the centre of a track's extent."""
    tiles_per_side = grid.tiles_per_side(zoom)
    return grid.morton_code(
        grid.cell_x(F.expr("(xmin + xmax) / 2"), tiles_per_side),
        grid.cell_y(F.expr("(ymin + ymax) / 2"), tiles_per_side),
    )


def partition_by_curve(
    tracks: DataFrame, position: Column, file_count: int | None = None
) -> DataFrame:
    """Range-partition and sort tracks by ``position`` for writing.

    Spark chooses the number of partitions unless ``file_count`` is given. A row hash breaks ties, so that
    a hotspot such as a busy berth is spread over several partitions.
    """
    scalar_fields = (
        field
        for field in tracks.drop(GEOMETRY).schema
        if isinstance(field.dataType, AtomicType)
    )
    tie_break = F.xxhash64(*(quoted(field.name) for field in scalar_fields))
    sort_keys = {
        unique_column_name(tracks, "curve_position"): position,
        unique_column_name(tracks, "tie_break"): tie_break,
    }
    keyed = tracks.withColumns(sort_keys)
    partitioned = (
        keyed.repartitionByRange(file_count, *sort_keys)
        if file_count
        else keyed.repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop(*sort_keys)


def aggregate_extents(tracks: DataFrame, group_col: Column | str) -> DataFrame:
    """Count ``tracks`` and ``vertices`` and compute the combined extent for each group of measured tracks."""
    return tracks.groupBy(group_col).agg(
        F.count("*").alias("tracks"),
        F.sum("n_vertices").alias("vertices"),
        *extent_aggregates(),
    )


def bucket_extents(tracks: DataFrame, zoom: int) -> DataFrame:
    """Apply ``aggregate_extents``, grouping by the ``quadkey`` of the tile containing each measured track's centre."""
    return aggregate_extents(
        tracks, grid.quadkey(curve_position(zoom), zoom).alias("quadkey")
    )


def assign_balanced_shards(
    tracks: DataFrame, track_key: str, num_shards: int
) -> DataFrame:
    """Add ``quadkey`` and ``shard`` to measured tracks, splitting the Z-order curve into shards of equal track count.

    Ties are broken by ``track_key``, so even a single hot tile can be split across shards.
    """
    keyed = tracks.withColumn("quadkey", grid.quadkey(curve_position(), grid.MAX_ZOOM))
    ranked, track_count = numbered(keyed, "shard", "quadkey", track_key)
    return ranked.withColumn(
        "shard", F.expr(f"int((shard - 1) * {num_shards} div {max(track_count, 1)})")
    )


def build_adaptive_tiles(
    vertices: DataFrame,
    track_key: str,
    max_vertices: int,
    max_zoom: int = grid.MAX_ZOOM,
) -> DataFrame:
    """Return the leaves of a quadtree that splits tiles above ``max_vertices``, with ``vertices`` and ``tracks`` counts.

    All levels are counted in one pass rather than split iteratively: a leaf is a tile within the limit whose
    parent exceeds it. Distinct track counts can be summed too, because a track's vertices in any one tile are
    contiguous in Z-order and only the first is counted.
    """
    tiles_per_side = grid.tiles_per_side(max_zoom)
    tile_cols = {
        "tx": grid.cell_x("x", tiles_per_side).cast("int"),
        "ty": grid.cell_y("y", tiles_per_side).cast("int"),
    }
    z_order_window = Window.partitionBy(track_key).orderBy(grid.morton_code("tx", "ty"))
    xor_x, xor_y = (
        F.col(axis).bitwiseXOR(F.lag(axis).over(z_order_window)) for axis in tile_cols
    )
    divergence_zoom = F.coalesce(
        max_zoom + 1 - F.length(F.bin(xor_x.bitwiseOR(xor_y))), F.lit(0)
    )
    base_counts = (
        vertices.withColumns(tile_cols)
        .groupBy(track_key, *tile_cols)
        .count()
        .withColumn("first_zoom_apart", divergence_zoom)
        .groupBy(*tile_cols, "first_zoom_apart")
        .agg(F.sum("count").alias("vertices"), F.count("*").alias("tracks"))
    )
    return (
        explode_tile_ancestors(base_counts, max_zoom, range(max_zoom + 1))
        .groupBy("zoom", *tile_cols)
        .agg(
            F.sum("vertices").alias("vertices"),
            F.expr("sum(if(zoom >= first_zoom_apart, tracks, 0)) AS tracks"),
        )
        .withColumn("parent_vertices", F.sum("vertices").over(sibling_window()))
        .filter(f"zoom = 0 OR parent_vertices > {max_vertices}")
        .filter(f"zoom = {max_zoom} OR vertices <= {max_vertices}")
        .drop("parent_vertices")
    )
