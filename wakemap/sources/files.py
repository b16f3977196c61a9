"""Utilities for small files and directories on any file system accessible to the Spark session."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = (
        [hadoop_path]
        if fs.exists(hadoop_path)
        else [status.getPath() for status in fs.globStatus(hadoop_path) or []]
    )
    return sum(fs.getContentSummary(match).getLength() for match in matches)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a directory that match a glob, or an empty list if it is not a directory.

    Names that Spark treats as hidden are excluded.
    """
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    names = (status.getPath().getName() for status in fs.globStatus(glob_path) or [])
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_temp_folder(
    spark: SparkSession, folder: str, *, at_exit: bool = False
) -> None:
    """Delete a directory created by the calling job, either immediately or on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create or overwrite a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2))


def create_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a JSON file, failing if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    move(spark, temp_path, path)


def replace_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Replace a JSON file with an atomic rename, so a crash never leaves it partially written."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, temp_path
    ), _resolve_hadoop_path(spark, path)
    if not fs.rename(source_path, target_path):
        # Some file systems require an explicit OVERWRITE option to rename onto an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI, which resolves identically outside the JVM and on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for Python tasks, which cannot call the Hadoop API."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(
    system: pyarrow.fs.FileSystem, path: str
) -> Iterator[pyarrow.NativeFile]:
    """Yield an output stream for a task, writing to a temporary file that is renamed to ``path`` on success."""
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
    system.create_dir(parent_dir)
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
