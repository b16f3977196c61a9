"""Working space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakemap.session import configured, is_local
from wakemap.sources import files
from wakemap.sources.tables import write_table

log = logging.getLogger(__name__)

_TEMP_TABLE_PATHS: ContextVar[list[str]] = ContextVar("short_lived")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    folder = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/wakemap/{prefix}-{uuid.uuid4().hex}"
    )
    log.info("writing %s", folder)
    return folder


def materialise(
    df: DataFrame, prefix: str, *partition_by: str, **options: str
) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a temporary table and reading it back.

    The table is deleted when the application or the enclosing ``short_lived_tables`` block exits.
    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size
    statistics, so Spark broadcasts it only when it really is small. Upstream shuffle files are cleaned
    up immediately, so a multi-step job only needs enough disk space for its largest step.
    """
    folder = new_folder(df.sparkSession, prefix)
    with configured(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        written_df = write_table(df, folder, *partition_by, **options)
    files.remove_temp_folder(df.sparkSession, folder, at_exit=True)
    _TEMP_TABLE_PATHS.get([]).append(folder)
    return written_df


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Track the tables this thread materialises within the block and delete them on exit. Yields their paths."""
    token = _TEMP_TABLE_PATHS.set(temp_paths := [])
    try:
        yield temp_paths
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for path in temp_paths:
            files.remove_temp_folder(spark, path)


def materialise_step(
    spark: SparkSession, step: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialise the result of ``step``, then delete its intermediate tables."""
    with short_lived_tables(spark) as temp_paths:
        result_df = materialise(step(), prefix)
        result_path = temp_paths.pop()
    _TEMP_TABLE_PATHS.get([]).append(result_path)
    return result_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakemap-"))
    return sc.getCheckpointDir()
