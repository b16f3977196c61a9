"""Jobs that export tracks for use in other tools."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.formats import mvt
from wakemap.functions import shapes
from wakemap.functions.mercator import Crs
from wakemap.operators.layout import (
    partition_by_curve,
    assign_balanced_shards,
    curve_position,
    aggregate_extents,
)
from wakemap.operators.tracks import (
    GEOMETRY,
    ensure_wkb,
    is_multi,
    measure_valid_tracks,
    reproject_tracks,
    reproject_valid_tracks,
    with_crs,
)
from wakemap.operators.vector_tiles import (
    LAYER,
    TILE,
    group_tracks_by_tile,
    vector_tiles,
    extract_tile_edges,
)
from wakemap.sources import files
from wakemap.sources.file_sink import publish_files
from wakemap.sources.geoparquet import (
    EXTENTS_SCHEMA,
    UNPACKED_GEOMETRY,
    prepare_for_wkb,
    write_partitions,
)
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import (
    clustered,
    read_paths,
    unique_column_name,
    write_table,
)

_DEGREE_COLUMN_NAMES = {
    "xmin": "west",
    "ymin": "south",
    "xmax": "east",
    "ymax": "north",
    "start_x": "start_lon",
    "start_y": "start_lat",
    "end_x": "end_lon",
    "end_y": "end_lat",
}


def write_in_degrees(tracks: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the valid tracks as WKB in longitude and latitude, with attributes, bounding box and endpoints."""
    wgs84_tracks = reproject_valid_tracks(ensure_wkb(tracks), Crs.WGS84)
    return write_table(
        wgs84_tracks.withColumnsRenamed(_DEGREE_COLUMN_NAMES).drop("planar_length"),
        output_dir,
    )


def export_geoparquet(
    tracks: DataFrame, output_dir: str, crs: Crs | Column, *, native: bool = False
) -> DataFrame:
    """Write the valid tracks to a new directory as GeoParquet 1.1, and return the name and extent of each file.

    ``crs`` is either a fixed CRS or a column with each track's CRS, such as its UTM zone; each file has a single CRS.
    Geometries are WKB, or coordinate arrays if ``native`` is set, in which case the two geometry types go to separate
    files. Nearby tracks share row groups, which readers can skip using the covering column ``geometry_bbox``. The job
    fails if a track lies outside the domain of its CRS.
    """
    spark = tracks.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    crs_col, multi_col, position_col = (
        unique_column_name(tracks, name) for name in ("system", "multi", "position")
    )
    partition_cols = {
        crs_col: F.lit(crs.value) if isinstance(crs, Crs) else crs,
        multi_col: is_multi(tracks) & F.lit(native),
    }
    valid_tracks = (
        measure_valid_tracks(tracks.withColumns(partition_cols))
        .withColumn(position_col, curve_position())
        .drop(*shapes.MEASURES)
    )
    valid_tracks = materialise(
        partition_by_curve(valid_tracks, F.struct(*partition_cols, position_col)),
        "exported-tracks",
        *partition_cols,
    )

    partition_values = valid_tracks.select(*partition_cols).distinct().collect()
    file_extents = [read_paths(spark, EXTENTS_SCHEMA, [])]
    if not partition_values:
        # With no tracks, write one empty file so readers can still get the schema.
        prepare_for_wkb(valid_tracks).drop(
            *partition_cols, position_col, UNPACKED_GEOMETRY
        ).write.parquet(output_dir, mode="append")
    for crs_name, is_multiline in partition_values:
        partition_df = valid_tracks.filter(
            (F.col(crs_col) == crs_name) & (F.col(multi_col) == is_multiline)
        ).drop(*partition_cols)
        reprojected = reproject_tracks(
            partition_df.sortWithinPartitions(position_col).drop(position_col),
            Crs(crs_name),
            as_lists=native,
        )
        domain_check = F.assert_true(
            F.col("reason").isNull(), f"a track lies outside the domain of {crs_name}"
        ).isNull()
        reprojected = reprojected.filter(domain_check).drop("reason", "rejected_shape")
        encoding = "multilinestring" if is_multiline else "linestring"
        encoded = (
            with_crs(reprojected, Crs(crs_name), encoding)
            if native
            else prepare_for_wkb(reprojected)
        )
        file_extents.append(
            write_partitions(
                encoded,
                output_dir,
                f"{GEOMETRY}_bbox",
                stem=f"set-{len(file_extents):03}",
            )
        )
    return materialise(reduce(DataFrame.union, file_extents), "exported-files")


def write_shards(
    tracks: DataFrame, track_key: str, num_shards: int, output_dir: str
) -> DataFrame:
    """Write and return the valid ``tracks`` in balanced, spatially ordered shards, and write their ``extents``."""
    sharded_tracks = write_table(
        assign_balanced_shards(reproject_valid_tracks(tracks), track_key, num_shards),
        f"{output_dir}/tracks",
        "shard",
    )
    write_table(aggregate_extents(sharded_tracks, "shard"), f"{output_dir}/extents")
    return sharded_tracks


def write_vector_tiles(
    tracks: DataFrame, track_key: str, max_zoom: int, output_dir: str
) -> DataFrame:
    """Write tracks with a ``category`` as one complete ``mvt/{zoom}/{tx}/{ty}.mvt`` per tile; return the tile index.

    The ``tile_tracks`` table lists the source tracks and their attributes by zoom and tile.
    """
    edges = extract_tile_edges(tracks, max_zoom, track_key)
    tile_tracks = clustered(group_tracks_by_tile(edges), TILE, track_key)
    tiles = vector_tiles(
        edges,
        write_table(tile_tracks, f"{output_dir}/tile_tracks", "zoom", replace=True),
    )
    tile_files = tiles.withColumns(
        {"path": F.format_string("mvt/%d/%d/%d.mvt", *TILE), "n_bytes": F.length("mvt")}
    )
    empty_tile = F.when(
        F.col("path").endswith(".mvt"), F.lit(mvt.encode_tile(LAYER, []))
    )
    return publish_files(
        tile_files, "mvt", output_dir, "mvt", empty_tile, "mvt_index"
    ).drop("error")
