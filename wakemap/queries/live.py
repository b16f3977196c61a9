"""Streaming jobs backfilled from full tables, one batch at a time with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.canvas import Canvas
from wakemap.operators.tiles import compute_tile_statistics
from wakemap.queries import inputs
from wakemap.sources.scratch import new_folder
from wakemap.sources.tables import read_paths, get_table_path
from wakemap.streaming.activity import HourlyActivity
from wakemap.streaming.density import LiveDensity
from wakemap.streaming.lines import LiveLines
from wakemap.streaming.live_table import StreamingJob
from wakemap.streaming.progress import RunProgress
from wakemap.streaming.pyramid import LivePyramid
from wakemap.streaming.runner import backfill
from wakemap.streaming.tracks import LiveTrackStore
from wakemap.streaming.visits import RegionVisits

ARRIVAL_ORDER = {
    "raw_tracks": "received_at",
    "position_reports": "received_at",
    "tile_cells": "run_id",
    "tile_log": "logged_at",
}


def stream_preprocess_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``raw_tracks`` into a track store and summarise the stored and quarantined rows per source file."""
    return _run_streaming_job(
        spark,
        data_dir,
        "raw_tracks",
        LiveTrackStore(spark, new_folder(spark, "live-tracks")),
    )


def stream_density_upsert(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Stream ``raw_tracks`` into a density map, retracting the hits of superseded track versions."""
    job = LiveDensity(
        spark,
        new_folder(spark, "live-density"),
        Canvas.covering(inputs.ALL_WATERS, zoom),
    )
    return _run_streaming_job(spark, data_dir, "raw_tracks", job)


def stream_pyramid_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``tile_cells`` in run order into a pyramid that stays readable during updates; return tile statistics."""
    job = LivePyramid(spark, new_folder(spark, "live-pyramid"), inputs.STORED_ZOOM)
    tile_stats = compute_tile_statistics(
        _run_streaming_job(spark, data_dir, "tile_cells", job), "zoom", "tx", "ty"
    )
    return tile_stats.select(
        "zoom", "tx", "ty", "pixels", "hits", "max_total", "categories"
    )


def stream_hourly_tile_activity(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Stream ``position_reports`` into deduplicated counts per tile and hour, including late-arriving reports."""
    job = HourlyActivity(spark, new_folder(spark, "hourly-activity"), zoom)
    return _run_streaming_job(spark, data_dir, "position_reports", job)


def stream_region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``position_reports`` into a table of each vessel's visits to the map regions."""
    job = RegionVisits(
        spark, new_folder(spark, "region-visits"), inputs.regions(spark, data_dir)
    )
    return _run_streaming_job(spark, data_dir, "position_reports", job)


def stream_live_line_counts(
    spark: SparkSession, data_dir: str, zoom: int = 7
) -> DataFrame:
    """Stream ``position_reports`` into a line-density map, connecting each vessel's positions across micro-batches."""
    job = LiveLines(spark, new_folder(spark, "live-lines"), Canvas.world(zoom))
    return _run_streaming_job(spark, data_dir, "position_reports", job)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``tile_log`` into counts of written, failed and running tiles per run."""
    return _run_streaming_job(
        spark,
        data_dir,
        "tile_log",
        RunProgress(spark, new_folder(spark, "run-progress")),
    )


def _run_streaming_job(
    spark: SparkSession, data_dir: str, table: str, job: StreamingJob
) -> DataFrame:
    source_df = read_paths(spark, job.schema, [get_table_path(data_dir, table)])
    backfill(job, source_df, ARRIVAL_ORDER[table], new_folder(spark, "backfill"))
    return job.read()
