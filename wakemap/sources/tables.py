"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakemap.session import get_num_partitions
from wakemap.sources import files

COMPRESSION = "zstd"
SPLIT_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder containing one ``NAME.parquet`` per table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_paths(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    """Read Parquet files or folders with a known schema. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def write_table(
    frame: DataFrame,
    path: str,
    *partition_by: str,
    replace: bool = False,
    **options: str,
) -> DataFrame:
    """Write a table to a new folder and return a DataFrame that reads it back.

    Use ``replace`` only when a job reruns over a subfolder it names itself, never on a caller-supplied path. It
    overwrites all partitions, even if the session is configured for dynamic partition overwrite.
    """
    mode = "overwrite" if replace else "errorifexists"
    writer = frame.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(
        path, mode, partitionBy=list(partition_by) or None, compression=COMPRESSION
    )
    written_df = read_paths(frame.sparkSession, frame.schema, [path])
    return (
        written_df.select(*map(quoted, frame.columns)) if partition_by else written_df
    )


def clustered(
    frame: DataFrame, keys: list[str], *secondary_sort_keys: str
) -> DataFrame:
    """Cluster rows for writing, so that filters on ``keys`` can skip files and pages using their statistics.

    Rebalancing coalesces small partitions and splits skewed ones, producing evenly sized files.
    """
    return frame.hint("rebalance", *keys).sortWithinPartitions(
        *keys, *secondary_sort_keys
    )


def rebalance_scan(frame: DataFrame, is_expensive: Column | None = None) -> DataFrame:
    """Repartition a scan whose rows cost far more to process than to read.

    A scan too small to use every core is repartitioned across all cores. For larger scans, only rows
    matching ``is_expensive`` are repartitioned, in case they are concentrated in a few files.
    """
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # File names are only fetched from the JVM when there are few of them.
    input_files = frame._jdf.inputFiles()
    if (
        len(input_files) < cores
        and sum(files.get_size_bytes(spark, unquote(uri)) for uri in input_files)
        < cores * SPLIT_BYTES
    ):
        return frame.repartition(cores)
    if is_expensive is None:
        return frame
    return frame.filter(~is_expensive).unionByName(
        frame.filter(is_expensive).repartition(get_num_partitions(spark))
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes in the block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def quoted(name: str) -> str:
    """Quote a column name with backticks so that ``select`` accepts any dots or spaces in it."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(frame: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in frame.columns}
    while stem in existing_names:
        stem += "_"
    return stem
