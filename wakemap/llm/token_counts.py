"""Exact token counts, with very large documents split into overlapping chunks and encoded in parallel.

A chunk's first and last tokens may be wrong, because a split can fall inside a pre-token. Adjacent chunks are
therefore spliced within their overlap, at a boundary that is provably stable:

* Both chunks have a token boundary there, and both have enough context on either side to recognise any special token
  that would span it.
* The two characters around it cannot belong to the same pre-token, regardless of context.

The split pattern restarts at such a boundary, so the tokens between two of them match those of the full text.
"""

import json
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakemap.llm.columns import byte_count
from wakemap.llm.segments import (
    ENCODE_BATCH_BYTES,
    TokenCache,
    map_in_batches,
    split_segments,
)
from wakemap.llm.shipping import BroadcastObject
from wakemap.llm.word_arrays import iter_row_slices, iter_text_slices
from wakemap.operators.joins import lookup_join, table_join
from wakemap.session import get_num_partitions
from wakemap.sources.scratch import materialise
from wakemap.sources.tables import unique_column_name

CHUNK_BYTES = 32 << 10
OVERLAP_BYTES = 128
WIDENING_FACTOR = 8

# Matches a character that must end a pre-token: the last in a run of letters or digits, or one before whitespace.
_PRE_TOKEN_END_PATTERN = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


class OffsetEncoder:
    """A byte-level tokenizer loaded from a ``tokenizer.json`` file that also reports each token's end byte offset."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        if not _splits_by_pattern_only(config):
            raise ValueError(
                f"{path} is no plain byte-level tokenizer, so no boundary could be proven stable"
            )
        added_sizes = {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        } | added_sizes
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._margin = max(added_sizes.values(), default=0)
        self._segments = TokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids."""
        return self._segments.encode_lists(
            split_segments(texts),
            lambda uncached: map_in_batches(self._tokenise, uncached),
        )

    def token_ends(self, ids: pa.ListScalar) -> np.ndarray:
        """Return the end byte offset of each token in one text."""
        return np.cumsum(self._token_bytes[ids.values.to_numpy()])

    def stable_boundaries(
        self, chunk: bytes, end_offsets: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, preceding token count)`` for each safe splice point between ``low`` and ``high``."""
        offset = max(low, self._margin)
        search_text = chunk[
            offset : max(0, min(high, len(chunk) - self._margin))
        ].decode(errors="surrogateescape")
        char_pos = 0
        for match in _PRE_TOKEN_END_PATTERN.finditer(search_text):
            offset += len(
                search_text[char_pos : match.end()].encode(errors="surrogateescape")
            )
            char_pos = match.end()
            num_tokens = int(np.searchsorted(end_offsets, offset)) + 1
            if end_offsets[num_tokens - 1] == offset and not any(
                map(_is_escaped_byte, search_text[char_pos - 1 : char_pos + 1])
            ):
                yield offset, num_tokens

    def _tokenise(self, segments: list[bytes]) -> list[list[int]]:
        # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = [segment.decode() for segment in segments]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, or 0 if the text is null or empty.

    No special tokens, padding or truncation are applied. A special token's string inside a text counts as one token,
    and invalid UTF-8 bytes are read as U+FFFD.

    Texts that fit in one chunk are counted without a shuffle. Longer texts are chunked, and duplicates among them
    are encoded once. If an overlap has no stable boundary, the span between the nearest splice points is re-chunked
    with a larger overlap until it aligns or fits in one chunk. The count is independent of the chunk and overlap sizes.
    """
    if not 0 < overlap_bytes < chunk_bytes:
        raise ValueError("the overlap must be above 0 and shorter than a chunk")
    encoder = BroadcastObject(docs.sparkSession, OffsetEncoder(tokenizer_file))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, ENCODE_BATCH_BYTES):
            yield encoder.value.encode(texts).value_lengths().cast(pa.int64())

    docs = docs.drop("n_tokens")
    text = F.make_valid_utf8(text_column)
    is_long = byte_count(text_column) > chunk_bytes
    digest_column = unique_column_name(docs, "digest")
    long_docs = docs.filter(is_long).withColumn(
        digest_column, F.unhex(F.sha2(text_column, 256))
    )
    long_texts = materialise(
        long_docs.select(digest_column, text.cast("binary")).toDF("digest", "bytes"),
        "long-texts",
    )
    counts_df = _count_in_chunks(long_texts, encoder, chunk_bytes, overlap_bytes).toDF(
        digest_column, "n_tokens"
    )
    long_docs_with_counts = lookup_join(long_docs, counts_df, [digest_column]).drop(
        digest_column
    )
    return (
        docs.filter(~is_long)
        .withColumn("n_tokens", count(text))
        .unionByName(long_docs_with_counts)
    )


def _count_in_chunks(
    texts: DataFrame, encoder: BroadcastObject[OffsetEncoder], chunk: int, overlap: int
) -> DataFrame:
    """Count the tokens in each distinct text, keyed by ``digest``."""
    partial_counts = []
    pending_df = texts.withColumns(
        {"span_start": F.lit(0), "span_stop": F.octet_length("bytes")}
    )
    while True:
        spans = materialise(
            _splice_chunks(
                _encode_chunks(
                    _split_into_chunks(pending_df, chunk, overlap),
                    encoder,
                    chunk,
                    overlap,
                )
            ),
            "spans",
        )
        partial_counts.append(spans.filter("tokens IS NOT NULL"))
        unaligned_df = spans.filter("tokens IS NULL").drop("tokens")
        if unaligned_df.isEmpty():
            return (
                reduce(DataFrame.unionByName, partial_counts)
                .groupBy("digest")
                .agg(F.sum("tokens"))
            )
        pending_df = table_join(texts, unaligned_df, ["digest"])
        overlap *= WIDENING_FACTOR
        chunk = max(chunk, 2 * overlap)


def _split_into_chunks(spans: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Split each span every ``chunk`` bytes, extend each chunk by ``overlap``, then deduplicate and repartition."""
    last_start = f"greatest(span_start, span_stop - {overlap + 1}L)"
    starts_df = spans.withColumn(
        "start", F.expr(f"explode(sequence(span_start, {last_start}, {chunk}L))")
    )
    content = f"substring(bytes, start + 1, least({chunk + overlap}L, span_stop - start)) AS bytes"
    chunks = starts_df.selectExpr(
        "digest", "bigint(span_start)", "bigint(span_stop)", "start", content
    )
    return chunks.distinct().repartition(
        get_num_partitions(spans.sparkSession), "digest", "start"
    )


def _encode_chunks(
    chunks: DataFrame, encoder: BroadcastObject[OffsetEncoder], chunk: int, overlap: int
) -> DataFrame:
    """Count each chunk's ``tokens``, and map stable boundaries in its ``head`` and ``tail`` to preceding token counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "bytes", ENCODE_BATCH_BYTES):
            trim_offsets, contents = zip(
                *map(_trim_partial_characters, batch["bytes"].to_pylist())
            )
            batch_ids = encoder.value.encode(pa.array(contents, pa.binary()))
            heads, tails = [], []
            for start, trim_offset, content, ids in zip(
                batch["start"].to_pylist(), trim_offsets, contents, batch_ids
            ):
                end_offsets = encoder.value.token_ends(ids)
                for boundary_maps, low in (
                    (heads, -trim_offset),
                    (tails, chunk - trim_offset),
                ):
                    boundaries = encoder.value.stable_boundaries(
                        content, end_offsets, low, low + overlap
                    )
                    boundary_maps.append(
                        [
                            (start + trim_offset + offset, num_tokens)
                            for offset, num_tokens in boundaries
                        ]
                    )
            batch = batch.drop_columns("bytes").append_column(
                "tokens", batch_ids.value_lengths().cast(pa.int64())
            )
            batch = batch.append_column("head", pa.array(heads, _BOUNDARIES_TYPE))
            yield batch.append_column("tail", pa.array(tails, _BOUNDARIES_TYPE))

    key_schema = "digest binary, span_start long, span_stop long, start long"
    return chunks.mapInArrow(
        encode, f"{key_schema}, tokens long, head map<long, long>, tail map<long, long>"
    )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Return the spans between splice points with their ``tokens`` count, or null if an overlap inside did not align."""
    window = Window.partitionBy("digest", "span_start").orderBy("start")
    is_first, is_last = (
        offset_func("start").over(window).isNull() for offset_func in (F.lag, F.lead)
    )
    shared_boundaries = F.array_intersect(
        F.map_keys("tail"), F.map_keys(F.lead("head").over(window))
    )
    chunks = chunks.withColumn(
        "exit",
        F.when(is_last, F.col("span_stop")).otherwise(F.array_min(shared_boundaries)),
    )
    chunks = chunks.withColumn(
        "entry",
        F.when(is_first, F.col("span_start")).otherwise(F.lag("exit").over(window)),
    )
    tokens_before_entry = F.when(is_first, 0).otherwise(F.col("head")[F.col("entry")])
    tokens_before_exit = F.when(is_last, F.col("tokens")).otherwise(
        F.col("tail")[F.col("exit")]
    )
    spans = chunks.select(
        "digest",
        F.last("entry", True).over(window),
        "exit",
        tokens_before_exit - tokens_before_entry,
    )
    return spans.toDF("digest", "span_start", "span_stop", "tokens").filter(
        "span_stop IS NOT NULL"
    )


def _trim_partial_characters(chunk: bytes) -> tuple[int, bytes]:
    """Trim partial UTF-8 characters from both ends. Return the number of leading bytes removed and the trimmed chunk."""
    trim_offset = next(
        (index for index, byte in enumerate(chunk) if byte >> 6 != 0b10), len(chunk)
    )
    return trim_offset, chunk[trim_offset:].decode(errors="ignore").encode()


def _is_escaped_byte(character: str) -> bool:
    return 0xDC80 <= ord(character) <= 0xDCFF


def _splits_by_pattern_only(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or regex.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    return (
        is_plain_byte_level
        and config["normalizer"] is None
        and not any(is_context_sensitive)
    )
