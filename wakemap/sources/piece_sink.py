"""Write one large file from rows that each hold a binary chunk (``piece``) and its byte offset (``position``)."""

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.sources import files
from wakemap.sources.files import resolve_arrow_path, whole_file

REGION_BYTES = 64 << 20

_ZEROS_AT_ONCE = 1 << 20


def write_pieces(pieces: DataFrame, path: str, size: int) -> None:
    """Create or replace a file of ``size`` bytes with an atomic rename, zero-filling the gaps between chunks.

    On a file system mounted on the executors, tasks write their regions in parallel and retries are idempotent.
    Other file systems are append-only, so a single task streams the computed chunks in offset order.
    """
    uri = files.get_qualified_uri(pieces.sparkSession, path)
    write_fn = _write_parallel if allows_positioned_writes(uri) else _write_sequential
    write_fn(pieces.select("position", "piece"), uri, size)


def allows_positioned_writes(uri: str) -> bool:
    """Return whether the file system supports concurrent writes at different offsets of one file."""
    return isinstance(resolve_arrow_path(uri)[0], pyarrow.fs.LocalFileSystem)


def _write_parallel(pieces: DataFrame, uri: str, size: int) -> None:
    fs, path = resolve_arrow_path(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(temp_path, "r+b") as file:
            for offset, chunk in _rows(batches):
                file.seek(offset)
                file.write(chunk)
        yield from ()

    fs.create_dir(posixpath.dirname(path))
    with open(temp_path, "wb") as file:
        file.truncate(size)
    _run_writer(
        pieces.repartition(F.expr(f"position div {REGION_BYTES}")), write_partition
    )
    fs.move(temp_path, path)


def _write_sequential(pieces: DataFrame, uri: str, size: int) -> None:
    def append_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with whole_file(*resolve_arrow_path(uri)) as stream:
            for offset, chunk in itertools.chain(_rows(batches), [(size, b"")]):
                while gap := offset - stream.tell():
                    stream.write(bytes(min(gap, _ZEROS_AT_ONCE)))
                stream.write(chunk)
        yield from ()

    _run_writer(pieces.repartition(1), append_chunks)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _run_writer(pieces: DataFrame, write_fn: Callable) -> None:
    pieces.sortWithinPartitions("position").mapInArrow(
        write_fn, "unused int"
    ).write.format("noop").mode("append").save()
