"""Spark session defaults and helpers for configuring and inspecting a session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "wakemap",
    "spark.ui.enabled": "false",
    # A batch of geometries grows about tenfold when a task decodes it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Strips and micro-batches repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library works in any session; these defaults only improve performance."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(
        conf=conf.setMaster(master) if master else conf
    ).getOrCreate()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def disable_arrow_batch_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only: for small rows, the per-row size check dominates the cost."""
    return configured(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where local files and the core count can be relied on."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage: the configured value, but at least one per core.

    Adaptive query execution sizes stages by bytes and would coalesce such a stage into too few tasks.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = (
        spark.conf.get(setting, "1") if is_local(spark) else spark.conf.get(setting)
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))
