"""A task-local stack of pandas DataFrames that spills to files to keep memory usage bounded."""

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

from wakemap.sources.files import resolve_arrow_path


class SpillableStack:
    """A stack that spills to compressed files under ``folder_uri`` when its in-memory size exceeds ``max_bytes``.

    Spill files are deleted as they are read. File names are unique per stack, so a retried task never collides with
    files left by a failed attempt.
    """

    def __init__(self, folder_uri: str, max_bytes: int) -> None:
        self._stem = f"{folder_uri}/{uuid.uuid4().hex}"
        self._max_bytes = max_bytes
        self._held: list[pd.DataFrame] = []
        self._held_bytes = self._files = 0

    def push(self, page: pd.DataFrame) -> None:
        """Push a DataFrame onto the stack."""
        self._held.append(page)
        self._held_bytes += page.memory_usage(deep=True).sum()
        if self._held_bytes > self._max_bytes:
            for buffered_page in self._held:
                self._write(buffered_page)
            self._held, self._held_bytes = [], 0

    def drain(self) -> Iterator[pd.DataFrame]:
        """Pop and yield all DataFrames in LIFO order."""
        self._held_bytes = 0
        while self._held:
            yield self._held.pop()
        while self._files:
            self._files -= 1
            filesystem, path = resolve_arrow_path(f"{self._stem}-{self._files}")
            with filesystem.open_input_stream(path) as stream:
                page = pa.ipc.open_stream(stream).read_pandas()
            filesystem.delete_file(path)
            yield page

    def _write(self, page: pd.DataFrame) -> None:
        filesystem, path = resolve_arrow_path(f"{self._stem}-{self._files}")
        filesystem.create_dir(path.rpartition("/")[0])
        table = pa.Table.from_pandas(page, preserve_index=False)
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with filesystem.open_output_stream(path) as stream, pa.ipc.new_stream(
            stream, table.schema, options=options
        ) as writer:
            writer.write_table(table)
        self._files += 1
