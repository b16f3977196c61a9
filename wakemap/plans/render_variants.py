"""Render jobs that do not write a run folder: multi-region renders, cleaned maps, previews and patches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.functions import grid
from wakemap.operators import jumps, raster
from wakemap.operators.regions import (
    rasterise_regions,
    is_valid_request,
    filter_valid_regions,
)
from wakemap.operators.tracks import (
    extract_ground_segments,
    measure_valid_tracks,
    segments,
)
from wakemap.operators.traffic_maps import is_in_sample
from wakemap.operators.versions import compute_correction_delta
from wakemap.sources.count_store import cluster_by_tile
from wakemap.sources.tables import clustered, write_table


def render_regions(
    tracks: DataFrame, regions: DataFrame, target: str, tile_size: int = grid.TILE_SIZE
) -> DataFrame:
    """Write and return ``counts`` by region and tile; regions that fail validation go to ``invalid_regions``."""
    write_table(regions.filter(~is_valid_request()), f"{target}/invalid_regions")
    counts = rasterise_regions(
        segments(tracks), filter_valid_regions(regions), tile_size
    )
    return write_table(
        cluster_by_tile(counts, tile_size, "region_id"), f"{target}/counts"
    )


def render_cleaned(
    tracks: DataFrame, track_key: str, canvas: Canvas, target: str
) -> DataFrame:
    """Write position jumps to ``removed_segments``, and return the hit counts of the remaining segments."""
    jump_segments = jumps.find_jumps(extract_ground_segments(tracks), track_key)
    removed = write_table(
        clustered(jump_segments, [track_key]), f"{target}/removed_segments"
    )
    return raster.count_hits(
        jumps.split_at_jumps(segments(tracks), removed, track_key), canvas
    )


def render_preview(
    tracks: DataFrame, track_key: str, sample_factor: int, canvas: Canvas, target: str
) -> tuple[DataFrame, int]:
    """Render a random ``1 / sample_factor`` sample of the tracks. Write ``kept_tracks`` and the scaled-up ``counts``.

    Returns the counts and the number of valid sampled tracks.
    """
    sample = tracks.filter(is_in_sample(track_key, 1 / sample_factor))
    sampled_keys = write_table(
        clustered(measure_valid_tracks(sample).select(track_key), [track_key]),
        f"{target}/kept_tracks",
    )
    counts = raster.rasterise_tracks(sample, canvas).withColumn(
        "hits", F.col("hits") * sample_factor
    )
    return (
        write_table(cluster_by_tile(counts, canvas.tile_size), f"{target}/counts"),
        sampled_keys.count(),
    )


def render_corrections(
    tracks: DataFrame, canvas: Canvas, target: str, *group_columns: str
) -> DataFrame:
    """Write and return ``patch``, the delta between first and latest track versions; also write ``tiles_to_redraw``."""
    delta = compute_correction_delta(tracks, canvas, *group_columns)
    patch = write_table(cluster_by_tile(delta, canvas.tile_size), f"{target}/patch")
    write_table(
        patch.select(F.lit(canvas.zoom).alias("zoom"), "tx", "ty").distinct(),
        f"{target}/tiles_to_redraw",
    )
    return patch
