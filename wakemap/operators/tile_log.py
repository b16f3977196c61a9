"""Derive run status from the tile attempt log, tolerating duplicate and late-arriving entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import grid
from wakemap.operators.regions import cover_tiles
from wakemap.operators.versions import first_per_key

TILE_KEY = ["run_id", "tile_name"]
ENTRY_COLUMNS = ["log_id", *TILE_KEY, "status", "logged_at"]


def summarise_tile_status(log: DataFrame, **status_by_alias: str) -> DataFrame:
    """Return ``last_status`` per run and tile. Each keyword adds a count of distinct entries with the given status."""
    status_counts = (
        F.count_distinct(F.when(F.col("status") == status, F.col("log_id"))).alias(name)
        for name, status in status_by_alias.items()
    )
    return log.groupBy(*TILE_KEY).agg(
        F.max_by("status", F.struct("logged_at", "log_id")).alias("last_status"),
        F.max("logged_at").alias("last_logged_at"),
        *status_counts,
    )


def build_manifest(log: DataFrame, stored_tiles: DataFrame) -> DataFrame:
    """Reconcile the log with stored tiles. ``is_committed`` requires a latest status of written and at least one cell."""
    joined = (
        summarise_tile_status(log, attempts="started")
        .drop("last_logged_at")
        .join(stored_tiles, TILE_KEY, "full")
    )
    filled = joined.fillna({"attempts": 0, "cells": 0, "hits": 0})
    return filled.withColumn(
        "is_committed", F.expr("last_status <=> 'written' AND cells > 0")
    )


def pending_tiles(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the uncommitted tiles in each run's tile cover, with their ``last_status``."""
    expected_tiles = cover_tiles(runs, "run_id").withColumn(
        "tile_name", grid.tile_name("zoom", "tx", "ty")
    )
    pending = expected_tiles.join(manifest, TILE_KEY, "left").filter(
        "is_committed IS NOT TRUE"
    )
    return pending.select("run_id", "zoom", "tx", "ty", "last_status")


def run_progress(log: DataFrame) -> DataFrame:
    """Summarise each run's tile counts by status, total failures (including retried ones) and latest log timestamp."""
    status_by_alias = {
        "tiles_written": "written",
        "tiles_failed": "failed",
        "tiles_running": "started",
    }
    return (
        summarise_tile_status(log, failures="failed")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("tiles"),
            *(
                F.count_if(F.col("last_status") == status).alias(name)
                for name, status in status_by_alias.items()
            ),
            F.sum("failures").alias("failures"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
    )


def decisive_entries(log: DataFrame) -> DataFrame:
    """Compact the log to the entries ``run_progress`` needs: the latest per tile, plus all failures."""
    entries = log.select(*ENTRY_COLUMNS)
    latest_entries = first_per_key(
        entries, TILE_KEY, F.desc("logged_at"), F.desc("log_id")
    )
    return latest_entries.unionByName(entries.filter("status = 'failed'")).distinct()
