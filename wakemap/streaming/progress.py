"""Progress and failure tracking for render runs, based on the tile log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakemap.operators.tile_log import ENTRY_COLUMNS, decisive_entries, run_progress
from wakemap.operators.versions import first_per_key
from wakemap.sources.ledger import (
    Commit,
    TableSpec,
    hash_partition_by,
    range_partition_by,
)
from wakemap.sources.touched import build_key_filter
from wakemap.streaming import schemas
from wakemap.streaming.live_table import LiveTable


class RunProgress(LiveTable):
    """Maintains one progress row per run. Each batch recomputes and upserts only the runs that appear in it."""

    schema = schemas.TILE_LOG_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        runs = TableSpec(
            hash_partition_by("run_id"),
            lambda df: first_per_key(df, ["run_id"], F.desc("batch_id")),
        )
        super().__init__(
            spark,
            path,
            entries=TableSpec(
                range_partition_by("run_id", "tile_name"), decisive_entries
            ),
            runs=runs,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ENTRY_COLUMNS)

    def update(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        new_entries = commit.add("entries", decisive_entries(batch))
        affected_runs = new_entries.select("run_id").distinct()
        candidate_entries = commit.before.rows("entries", like=new_entries).filter(
            build_key_filter(new_entries, "run_id")
        )
        stored_entries = candidate_entries.join(affected_runs, "run_id", "semi")
        progress = run_progress(new_entries.unionByName(stored_entries))
        commit.add(
            "runs", progress.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        return self.ledger.snapshot().read("runs").drop("batch_id")
