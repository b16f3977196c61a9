"""Stores that merge deliveries incrementally, without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.functions import grid, shapes
from wakemap.operators.tracks import GEOMETRY, reproject_tracks
from wakemap.operators.versions import VERSION_ORDER, newest_versions
from wakemap.sources.count_store import cluster_by_tile
from wakemap.sources.ledger import (
    Commit,
    Ledger,
    TableSpec,
    hash_partition_by,
    range_partition_by,
    merge_by_sum,
)
from wakemap.sources.tables import cached
from wakemap.sources.touched import build_key_filter

TRACK_TABLES = {
    "tracks": TableSpec(
        range_partition_by("track_id"), newest_versions, key="track_id"
    ),
    "replaced": TableSpec(hash_partition_by("record_id")),
    "quarantine": TableSpec(
        hash_partition_by("record_id"), lambda df: df.dropDuplicates(["record_id"])
    ),
}


class CurrentTracks:
    """Projected tracks upserted by ``track_id``, so a correction supersedes the earlier version."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path, **TRACK_TABLES)

    def merge(self, delivery: str, tracks: DataFrame) -> bool:
        """Upsert ``tracks`` unless the named delivery was already applied. Deliveries may arrive in any order."""
        return self.ledger.apply(
            delivery, 0, lambda commit: upsert_tracks(commit, tracks)
        )

    def tracks(self) -> DataFrame:
        """Return the latest valid version of each track."""
        snapshot = self.ledger.snapshot()
        return (
            snapshot.rows("tracks")
            .drop("replaces")
            .join(snapshot.rows("replaced"), "record_id", "anti")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid rows from all deliveries, with ``reason`` and ``rejected_shape``."""
        return self.ledger.snapshot().read("quarantine")


class CountArchive:
    """Hit counts per pixel and category, accumulated across renders."""

    def __init__(self, spark: SparkSession, path: str, tile_size: int = grid.TILE_SIZE):
        self.ledger = Ledger(spark, path, counts=define_count_table(tile_size))

    def merge(self, delivery: str, counts: DataFrame) -> bool:
        """Add ``counts`` unless the named delivery was already applied. Tiles without new hits are not rewritten."""
        return self.ledger.apply(
            delivery, 0, lambda commit: commit.add("counts", counts)
        )

    def counts(self) -> DataFrame:
        """Return a snapshot of the current counts, unaffected by later merges."""
        return self.ledger.snapshot().read("counts")


def define_count_table(tile_size: int, *leading_columns: str) -> TableSpec:
    """Define a ledger table of pixels, clustered by tile and merged by sum. Negative hits retract earlier ones."""
    return TableSpec(
        lambda pixels: cluster_by_tile(pixels, tile_size, *leading_columns),
        merge_by_sum("hits"),
    )


def upsert_tracks(commit: Commit, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a delivery's new and updated tracks to a commit; return them and the stored versions they supersede.

    Comparing versions reads only the store's key columns, pruned by the delivery's ids. Geometry reads are pruned by
    the corrected ids. Superseded versions are tombstoned in ``replaced`` rather than rewritten.
    """
    version = F.struct(*VERSION_ORDER)
    with cached(reproject_tracks(tracks)) as projected:
        commit.add(
            "quarantine",
            projected.filter("reason IS NOT NULL").drop(GEOMETRY, *shapes.MEASURES),
        )
        valid = projected.filter("reason IS NULL").drop("reason", "rejected_shape")
        existing = commit.before.rows("tracks", like=valid).filter(
            build_key_filter(valid, "track_id")
        )
        current_versions = existing.groupBy("track_id").agg(
            F.max(version).alias("replaces")
        )
        candidates = newest_versions(valid).join(current_versions, "track_id", "left")
        upserted = commit.add(
            "tracks",
            candidates.filter(F.isnull("replaces") | (version > F.col("replaces"))),
        )
    corrections = upserted.filter("replaces IS NOT NULL")
    replaced_ids = commit.add("replaced", corrections.select("replaces.record_id"))
    existing = commit.before.rows("tracks", like=upserted).filter(
        build_key_filter(corrections, "track_id")
    )
    return upserted, existing.join(replaced_ids, "record_id", "semi")
