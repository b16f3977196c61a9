"""Process a task's Arrow batches in chunks, so that memory use does not grow with row size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total weight below ``limit`` when its last row is excluded."""
    chunk_ids = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def runs(keys: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the first row of each run of equal rows, and the run index of every row. Nulls compare equal."""
    is_run_start = np.zeros(len(keys), bool)
    for column in keys.columns:
        is_run_start |= (
            np.diff(column.dictionary_encode("encode").indices.to_numpy(), prepend=-1)
            != 0
        )
    return keys.filter(is_run_start), np.cumsum(is_run_start) - 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal ``keys`` is split across batches. Input batches must be non-empty."""
    pending = []
    for batch in batches:
        _, run_ids = runs(batch.select(keys))
        last_run_start = int(np.searchsorted(run_ids, run_ids[-1]))
        if last_run_start or (
            pending and not pending[0][:1].select(keys).equals(batch[:1].select(keys))
        ):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
