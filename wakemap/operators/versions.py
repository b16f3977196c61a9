"""Deduplicate redelivered tracks and compute the hit deltas caused by corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.canvas import Canvas
from wakemap.operators.joins import lookup_join
from wakemap.operators.raster import count_net_hits
from wakemap.operators.tracks import (
    GEOMETRY,
    get_crs,
    measure_valid_tracks,
    segments,
    with_crs,
)
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise

VERSION_ORDER = ("received_at", "record_id")


def first_per_key(df: DataFrame, keys: list[str], *order_by: Column | str) -> DataFrame:
    """Return the first row per key. Each task keeps only its top row per key before the shuffle, so skew is harmless."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def newest_versions(tracks: DataFrame) -> DataFrame:
    """Return the most recently received row per ``track_id``, breaking ties by highest ``record_id``."""
    return first_per_key(tracks, ["track_id"], *map(F.desc, VERSION_ORDER))


def compute_replacement_delta(
    added: DataFrame, removed: DataFrame, canvas: Canvas, *group_cols: str
) -> DataFrame:
    """Compute the change in ``hits`` when the ``added`` tracks replace the ``removed`` tracks."""
    additions, retractions = (
        tracks.select(GEOMETRY, *group_cols, F.lit(weight).alias("weight"))
        for tracks, weight in ((added, 1), (removed, -1))
    )
    return count_net_hits(
        segments(additions.unionByName(retractions)), canvas, *group_cols
    )


def compute_correction_delta(
    tracks: DataFrame, canvas: Canvas, *group_cols: str
) -> DataFrame:
    """Compute the change in ``hits`` between each track's first and latest valid versions.

    Only tracks delivered more than once are decoded, and only those that changed are rasterised.
    """
    redelivered_ids = materialise(
        tracks.groupBy("track_id").count().filter("count > 1").drop("count"),
        "redelivered",
    )
    payload = F.struct(GEOMETRY, *group_cols)
    version_key = F.struct(*VERSION_ORDER)
    changed_tracks = (
        measure_valid_tracks(lookup_join(tracks, redelivered_ids, ["track_id"]))
        .groupBy("track_id")
        .agg(
            F.min_by(payload, version_key).alias("published"),
            F.max_by(payload, version_key).alias("newest"),
        )
        .filter("published != newest")
        .selectExpr("stack(2, published, -1, newest, 1) AS (drawing, weight)")
        .select("drawing.*", "weight")
        .repartition(get_num_partitions(tracks.sparkSession))
    )
    return count_net_hits(
        segments(with_crs(changed_tracks, get_crs(tracks))), canvas, *group_cols
    )
