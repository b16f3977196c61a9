"""Remove passages that occur more than once in a corpus, using difference-cover anchors to find them.

A difference cover is a set of residues modulo a period, such that any two positions land in the set after a common
shift smaller than the period (Burkhardt and Kärkkäinen, 2003). Short anchors are hashed only at those positions.
Two identical windows therefore contain an identical anchor at the same offset, wherever each window starts.

Each repeated anchor is then extended to the windows that contain it, and only those windows are compared, using 96-bit
fingerprints. Occurrences are extended independently, so even a passage with a million copies generates no pairs.

The positions of a fingerprint are never collected into a list. A count identifies the unique fingerprints, and the gaps
between their positions in a document are the repeats. This avoids skew: any passage costs at most one row per task.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wakemap.llm.word_arrays import WordOffsets, iter_row_slices, hash_windows
from wakemap.operators.joins import lookup_join, table_join
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import unique_column_name

WINDOW_WORDS = 35

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

# Bytes of text per map-side combine batch. Each batch sends only one row per fingerprint to the shuffle.
COMBINE_BATCH_BYTES = 4 << 20

# A run of positions is packed into one integer: first + last * _RUN_PACKING_BASE.
_RUN_PACKING_BASE = 1 << 32
_FINGERPRINT_FIELDS = {"edge": pa.bool_(), "key": pa.int64(), "check": pa.int32()}
_OCCURRENCE_SCHEMA = pa.schema(
    {**_FINGERPRINT_FIELDS, "id": pa.int64(), "mark": pa.int32()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
        "kept_text": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    period: int | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``removed_spans`` (in words) and ``kept_text``.

    A word is removed if it is part of a sequence of ``window`` words that also occurs elsewhere in the input, including
    in the same document. All occurrences are removed, along with each removed word's trailing whitespace; the rest of
    the text is unchanged. Null text has no words and stays null.

    Each row is treated as a separate document with its own text, even if its integer id is null or duplicated.
    Duplicate rows count as repeats of each other.

    Anchors are ``window - period + 1`` words long. A longer period hashes fewer anchors, but shorter anchors match
    by chance more often. The period affects only performance, never the result.
    """
    period = period or max(
        (size for size in PERFECT_COVERS if 3 * size <= 2 * window), default=1
    )
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the length of the window")
    key_column = unique_column_name(docs, "key")
    runs_column = unique_column_name(docs, "runs")
    keyed = _with_text_key(docs, key_column, id_column, text_column)
    texts = (
        keyed.select(key_column, text_column)
        .toDF("id", "text")
        .where("text IS NOT NULL")
    )
    anchor_runs = materialise(
        _find_repeated_runs(_find_anchor_occurrences(texts, window, period)),
        "repeated-anchors",
    )
    candidates = table_join(texts, anchor_runs, ["id"])
    window_runs = materialise(
        _find_repeated_runs(_find_window_occurrences(candidates, window, period)),
        "repeated-windows",
    )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for rows in iter_row_slices(
            (pa.record_batch(list(batch), ["text", "runs"]) for batch in batches),
            "text",
        ):
            words = WordOffsets(rows["text"])
            text_indices, first, last = _unpack_runs(rows["runs"])
            removal_mask = _covered_word_mask(words, text_indices, first, last + window)
            yield pa.array(
                [_remove_words(words, i, removal_mask) for i in range(rows.num_rows)],
                _RESULT_TYPE,
            )

    docs_with_runs = table_join(
        keyed, window_runs.toDF(key_column, runs_column), [key_column], "left"
    )
    result = remove_passages(text_column, runs_column)
    result_columns = {name: result[name] for name in _RESULT_TYPE.names}
    result_columns["kept_text"] = F.coalesce(
        result["kept_text"].cast("string"), text_column
    )
    return docs_with_runs.withColumns(result_columns).drop(key_column, runs_column)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose differences cover every value modulo ``period``.

    Uses a perfect cover if one is available; otherwise the result has about ``2 * sqrt(period)`` residues.
    """
    step = math.isqrt(period - 1) + 1
    residues = {
        *range(step),
        *(multiple % period for multiple in range(step, period + step, step)),
    }
    return PERFECT_COVERS.get(period) or tuple(sorted(residues))


def _with_text_key(
    docs: DataFrame, key_column: str, id_column: str, text_column: str
) -> DataFrame:
    """Add a join key per text: the id if unique and non-null (cheaper to shuffle), else a hash of the id and text."""
    keyed = docs.withColumn(key_column, F.col(id_column).cast("long"))
    flag_column = unique_column_name(docs, "shared")
    duplicate_ids = (
        keyed.groupBy(key_column)
        .count()
        .where("count > 1")
        .select(key_column, F.lit(True).alias(flag_column))
    )
    is_unique = F.col(key_column).isNotNull() & F.col(flag_column).isNull()
    text_key = F.when(is_unique, F.col(key_column)).otherwise(
        F.xxhash64(key_column, text_column)
    )
    return (
        lookup_join(keyed, duplicate_ids, [key_column], "left")
        .withColumn(key_column, text_key)
        .drop(flag_column)
    )


def _find_anchor_occurrences(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return the anchor occurrences of all texts. An anchor's position is its index among the anchors of its text."""
    anchor_length = window - period + 1
    cover = np.array(difference_cover(period))
    in_cover = np.isin(np.arange(period), cover)

    def fingerprint_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, "text", COMBINE_BATCH_BYTES):
            words = WordOffsets(rows["text"])
            has_window = (words.counts >= window)[words.text_of]
            starts = np.flatnonzero(
                in_cover[words.place_of % period]
                & words.fits(anchor_length)
                & has_window
            )
            periods, residues = np.divmod(words.place_of[starts], period)
            positions = periods * len(cover) + np.searchsorted(cover, residues)
            # Skip the second hash: an anchor collision only adds a few extra windows to compare.
            keys = hash_windows(words.hashes(), starts, anchor_length)
            checksums = np.zeros(len(starts), np.int32)
            yield from _build_occurrence_batches(
                rows["id"].to_numpy()[words.text_of[starts]], positions, keys, checksums
            )

    return texts.mapInArrow(fingerprint_anchors, from_arrow_schema(_OCCURRENCE_SCHEMA))


def _find_window_occurrences(
    candidates: DataFrame, window: int, period: int
) -> DataFrame:
    """Return occurrences of windows containing a repeated anchor. A window's position is that of its first word."""
    cover = np.array(difference_cover(period))

    def to_word_index(anchor: np.ndarray) -> np.ndarray:
        return anchor // len(cover) * period + cover[anchor % len(cover)]

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, "text", COMBINE_BATCH_BYTES):
            words = WordOffsets(rows["text"])
            text_indices, first, last = _unpack_runs(rows["runs"])
            has_anchor = _covered_word_mask(
                words,
                text_indices,
                to_word_index(first) - period + 1,
                to_word_index(last) + 1,
            )
            starts, word_hashes = (
                np.flatnonzero(has_anchor & words.fits(window)),
                words.hashes(),
            )
            keys, checksums = (
                hash_windows(word_hashes, starts, window, seed) for seed in (0, 1)
            )
            ids = rows["id"].to_numpy()[words.text_of[starts]]
            yield from _build_occurrence_batches(
                ids, words.place_of[starts], keys, checksums.astype(np.int32)
            )

    return candidates.mapInArrow(
        fingerprint_windows, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )


def _build_occurrence_batches(
    ids: np.ndarray, positions: np.ndarray, keys: np.ndarray, checksums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct fingerprint in a batch, plus an ``edge`` row at each end of a run of positions.

    ``id`` and ``mark`` are set only for fingerprints that occur once in the batch. A mark encodes a non-repeated
    position as ``2 * position``, plus 1 if repeats may follow. Edge rows are sentinels just outside a contiguous run,
    and use their own id and mark as the fingerprint.
    """
    keys, marks, order = (
        keys.view(np.int64),
        (2 * positions + 1).astype(np.int32),
        np.argsort(keys),
    )
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(keys[order]) != 0) | (np.diff(checksums[order]) != 0)
    is_last = np.roll(is_first, -1)
    unique = order[is_first & is_last]
    repeated = order[is_first & ~is_last]
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(ids) != 0) | (np.diff(positions) != 1)
    is_run_end = np.roll(is_run_start, -1)

    def build_batch(is_edge: bool, **arrays: np.ndarray) -> pa.RecordBatch:
        arrays["edge"] = np.full(len(arrays["key"]), is_edge)
        columns = [
            arrays.get(field.name, pa.nulls(len(arrays["key"]), field.type))
            for field in _OCCURRENCE_SCHEMA
        ]
        return pa.record_batch(columns, schema=_OCCURRENCE_SCHEMA)

    yield build_batch(
        False,
        key=keys[unique],
        check=checksums[unique],
        id=ids[unique],
        mark=marks[unique],
    )
    yield build_batch(False, key=keys[repeated], check=checksums[repeated])
    for edge_ids, edge_marks in (
        (ids[is_run_start], marks[is_run_start] - 2),
        (ids[is_run_end], marks[is_run_end] + 1),
    ):
        yield build_batch(
            True, key=edge_ids, check=edge_marks, id=edge_ids, mark=edge_marks
        )


def _find_repeated_runs(occurrences: DataFrame) -> DataFrame:
    """Return the ``runs`` of positions with duplicate fingerprints per ``id``, computed as the gaps between marks."""
    counts = occurrences.groupBy(*_FINGERPRINT_FIELDS).agg(
        F.count("*").alias("times"),
        F.max("id").alias("id"),
        F.max("mark").alias("mark"),
    )
    marks = counts.where("edge OR (times = 1 AND id IS NOT NULL)")
    gaps = marks.withColumn(
        "previous", F.lag("mark").over(Window.partitionBy("id").orderBy("mark"))
    )
    run = (
        F.shiftright("previous", 1)
        + 1
        + (F.shiftright("mark", 1) - 1) * _RUN_PACKING_BASE
    )
    return (
        gaps.where("previous & 1 = 1 AND mark > previous + 2")
        .groupBy("id")
        .agg(F.collect_list(run).alias("runs"))
    )


def _unpack_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first position and last position of each packed run in a batch."""
    last, first = np.divmod(runs.flatten().to_numpy(), _RUN_PACKING_BASE)
    return (
        np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()),
        first,
        last,
    )


def _covered_word_mask(
    words: WordOffsets, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the given per-text spans."""
    start_counts, stop_counts = (
        np.bincount(
            words.firsts[text_indices] + np.clip(bounds, 0, words.counts[text_indices]),
            minlength=len(words.starts) + 1,
        )
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _remove_words(
    words: WordOffsets, text_index: int, removal_mask: np.ndarray
) -> tuple[int, int, list, bytes | None]:
    """Remove the masked words from one text. Unchanged text is returned as None to avoid sending it back to the JVM."""
    word_slice = slice(words.firsts[text_index], words.firsts[text_index + 1])
    is_removed = removal_mask[word_slice]
    if not is_removed.any():
        return len(is_removed), 0, [], None
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    text_start, text_end = words.offsets[text_index : text_index + 2]
    byte_ranges = list(
        pairwise(
            [
                text_start,
                *np.append(words.starts[word_slice], text_end)[boundaries],
                text_end,
            ]
        )
    )
    kept_text = b"".join(words.data[start:stop] for start, stop in byte_ranges[::2])
    return (
        len(is_removed),
        int(is_removed.sum()),
        list(map(tuple, boundaries.reshape(-1, 2).tolist())),
        kept_text,
    )
