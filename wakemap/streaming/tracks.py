"""Streaming ingestion and preprocessing of tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakemap.functions.planar import EXTENT_COLUMNS
from wakemap.operators.layout import aggregate_extents
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import to_tracks
from wakemap.streaming import schemas
from wakemap.streaming.live_table import StreamingJob


class LiveTrackStore(StreamingJob):
    """Appends each row exactly once to a track store or its quarantine. Rows are independent, so the job is stateless."""

    schema = schemas.TRACKS_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        self.store = TrackStore(spark, path)

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        return self.store.append_stream(to_tracks(stream))

    def read(self) -> DataFrame:
        """Return the stored and quarantined row counts, vertex count and extent for each ``source_file``."""
        stored = aggregate_extents(
            self.store.tracks(), "source_file"
        ).withColumnRenamed("tracks", "stored_rows")
        quarantined = (
            self.store.quarantine()
            .groupBy("source_file")
            .agg(F.count("*").alias("quarantined_rows"))
        )
        counts = ["stored_rows", "quarantined_rows", "vertices"]
        return (
            stored.join(quarantined, "source_file", "full")
            .fillna(0, counts)
            .select("source_file", *counts, *EXTENT_COLUMNS)
        )
