"""Write one file per row, for map tiles that web servers and GIS tools expect at fixed paths."""

import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.sources import files
from wakemap.sources.files import resolve_arrow_path, whole_file
from wakemap.sources.tables import write_table


def write_files(
    df: DataFrame,
    content_column: str,
    folder: str,
    index_table: str,
    *,
    keep_going: bool = False,
) -> DataFrame:
    """Write each row's ``content_column`` to its ``path`` under ``folder``, and the other columns to ``index_table``.

    Tasks write to a temporary file and then rename it, so a failed or retried task leaves no partial output file.
    With ``keep_going``, a write failure is recorded in the index's ``error`` column instead of failing the job.
    An input row with an ``error`` and no content retains its error.
    """
    uri = files.get_qualified_uri(df.sparkSession, folder)

    def write_batch(paths: pa.Array, contents: pa.Array) -> pa.Array:
        filesystem, root = resolve_arrow_path(uri)
        errors = []
        for path, data in zip(paths.to_pylist(), contents, strict=True):
            try:
                if data.is_valid:
                    with whole_file(filesystem, posixpath.join(root, path)) as stream:
                        stream.write(data.as_buffer())
                errors.append(None)
            except OSError as error:
                if not keep_going:
                    raise
                errors.append(str(error))
        return pa.array(errors, pa.string())

    write_error = F.arrow_udf(write_batch, "string").asNondeterministic()(
        "path", content_column
    )
    error = F.coalesce(write_error, "error") if "error" in df.columns else write_error
    return write_table(
        df.withColumn("error", error).drop(content_column),
        f"{folder}/{index_table}",
        replace=True,
    )


def publish_files(
    df: DataFrame,
    content_column: str,
    folder: str,
    subfolder: str,
    blank_content: Column,
    index_table: str,
    *,
    keep_going: bool = False,
) -> DataFrame:
    """Publish a full refresh of ``subfolder`` using ``write_files``.

    Files left by an earlier job that are not in ``df`` would show stale data, so they are overwritten with
    ``blank_content`` and listed in the table ``{index_table}_blanked``. ``blank_content`` is an expression over
    ``path`` that evaluates to null for files that should be left unchanged.
    """
    spark = df.sparkSession
    is_rerun = files.exists(spark, f"{folder}/{subfolder}")
    written = write_files(
        df, content_column, folder, index_table, keep_going=keep_going
    )
    if is_rerun:
        listing = spark.read.load(
            f"{folder}/{subfolder}", "binaryFile", recursiveFileLookup=True
        )
        existing_paths = listing.select(
            F.concat(
                F.lit(f"{subfolder}/"), F.substring_index("path", f"/{subfolder}/", -1)
            )
        )
        stale = (
            existing_paths.toDF("path")
            .join(written, "path", "anti")
            .withColumn("blank", blank_content)
            .dropna()
        )
        write_files(
            stale, "blank", folder, f"{index_table}_blanked", keep_going=keep_going
        )
    return written
