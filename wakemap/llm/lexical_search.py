"""Exact BM25 ranking of all documents for a set of queries, using integer scores.

Each document is a sparse vector of per-term score contributions, so scoring is an inner product and ball trees can
be used for top-k search. Only query terms are used as dimensions, which keeps the bounding balls as tight as
possible. For each block of queries:

1. A single pass over the texts materialises each document's length and its term frequencies for the block's terms.
2. Two aggregations over those frequencies compute the corpus size and each term's IDF weight.
3. Each task builds size-bounded trees over its partition and searches them sequentially. Each query keeps its
   running top-k across trees and uses it to prune later ones.

Texts and vectors are never shuffled; only each task's top-k results are.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wakemap.llm.ball_tree import (
    LEAF_SIZE,
    SparseVectors,
    TopKCollector,
    build_tree,
    search_tree,
)
from wakemap.llm.columns import null_to_empty
from wakemap.llm.shipping import BroadcastObject
from wakemap.llm.word_arrays import concat_text_bytes, iter_row_slices
from wakemap.sources.scratch import materialise

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SLICE_BYTES = 4 << 20
_BYTES_PER_TERM = 8


class Bm25Params(NamedTuple):
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalisation (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln(F.lit(float(2 * num_docs + 2)) / (2 * doc_freq + 1)))

    def damping(self, doc_length: Column, num_docs: int, total_length: int) -> Column:
        """Return the term frequency, in thousandths, at which a term scores half its weight for this document length."""
        scaled = doc_length.cast("decimal(19)") * F.lit(self.b_percent * num_docs).cast(
            "decimal(18)"
        )
        return self.k1_tenths * (
            100
            - self.b_percent
            + F.call_function("div", scaled, F.lit(max(total_length, 1)))
        )


class MemoryLimits(NamedTuple):
    """Limits on bytes per query block, entries per tree and vectors per leaf. They never affect results."""

    block_bytes: int = 8 << 20
    tree_entries: int = 1 << 20
    leaf_size: int = LEAF_SIZE


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    limits: MemoryLimits = MemoryLimits(),
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents per query as query id, 1-based ``rank``, integer document id and ``score``.

    Terms are the matches of ``TERM_PATTERN`` in the full text, with A to Z lowercased; a null text has no terms.
    Query terms are deduplicated. Only positive scores are ranked, with ties broken by ascending id, so a query may
    return fewer than ``k`` rows. The result is empty if either input is empty.

    Query rows with the same id (including null) are merged into one query with the union of their terms. Every
    document row with at least one term contributes to the corpus statistics and is ranked separately, including
    duplicates. Documents with a null id are never returned. Other columns are ignored.
    """
    if (
        k < 1
        or scoring.k1_tenths < 0
        or not 0 <= scoring.b_percent <= 100
        or min(limits) < 1
    ):
        raise ValueError(
            "k and the limits must be at least 1, k1 at least 0, and b from 0 to 100 percent"
        )
    texts = docs.select(F.col(id_column).cast("long"), text_column).toDF("id", "text")
    lowercased = F.translate(
        null_to_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    query_terms = queries.select(
        query_id_column,
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)),
    )
    query_terms = materialise(
        query_terms.toDF("query", "term").distinct(), "query-terms"
    )

    hits = (
        _search_block(texts, block, k, scoring, limits)
        for block in _split_query_blocks(query_terms, limits.block_bytes)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ranked = (
        reduce(DataFrame.unionByName, hits)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return ranked.select("query", "rank", "id", "score").toDF(
        query_id_column, "rank", id_column, "score"
    )


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> dict[str, pa.Array]:
    """Return each text's ``length`` in terms, and the indices (``axes``) and ``counts`` of its in-vocabulary terms."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    is_term_byte = _IS_TERM_BYTE[data]
    follows_term_byte = np.concatenate([[False], is_term_byte])
    follows_term_byte[offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    term_offsets = np.flatnonzero(np.append(is_term_start[is_term_byte], True))
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(data[is_term_byte])]
    axes = pc.index_in(
        pa.Array.from_buffers(pa.large_binary(), len(term_offsets) - 1, buffers),
        vocabulary,
    )
    axes = axes.fill_null(-1).to_numpy()

    lengths = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    row_keys = np.arange(len(texts) + 1) << 32
    keys, counts = np.unique(
        (np.repeat(row_keys[:-1], lengths) + axes)[axes >= 0], return_counts=True
    )
    list_offsets = np.searchsorted(keys, row_keys).astype(np.int32)
    axes, counts = (
        pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
        for values in (keys & 0xFFFFFFFF, counts)
    )
    return {"length": pa.array(lengths), "axes": axes, "counts": counts}


def _split_query_blocks(query_terms: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition by query into blocks measuring at most ``max_bytes``, excluding each block's largest query."""
    query_sizes = query_terms.groupBy("query").agg(
        F.sum(F.octet_length("term") + _BYTES_PER_TERM).alias("bytes")
    )
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        block_sizes = query_sizes.groupBy(block_id).agg(
            (F.sum("bytes") - F.max("bytes")).alias("load")
        )
        largest_block_bytes = block_sizes.agg(F.max("load")).first()[0] or 0
        if largest_block_bytes <= max_bytes:
            return [query_terms.filter(block_id == i) for i in range(num_blocks)]
        num_blocks = math.ceil(1.1 * num_blocks * largest_block_bytes / max_bytes)


def _search_block(
    texts: DataFrame,
    query_terms: DataFrame,
    k: int,
    scoring: Bm25Params,
    limits: MemoryLimits,
) -> DataFrame:
    """Return the per-partition top-k ``id`` and ``score`` for each ``query`` in a block."""
    spark = texts.sparkSession
    block = query_terms.toArrow()
    terms = block["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    term_freqs = materialise(
        _count_terms(texts, BroadcastObject(spark, terms.dictionary)), "term-counts"
    )

    num_docs, total_length = term_freqs.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        term_freqs.select(F.explode("axes").alias("axis")).groupBy("axis").count()
    )
    idf_table = doc_freqs.select(
        "axis", scoring.weight(F.col("count"), num_docs).alias("weight")
    ).toArrow()
    weights = np.zeros(len(terms.dictionary), np.int64)
    weights[idf_table["axis"].to_numpy()] = idf_table["weight"].to_numpy()

    queries = (
        pa.table({"query": block["query"], "axis": terms.indices})
        .group_by("query")
        .aggregate([("axis", "list")])
    )
    damping = scoring.damping(F.col("length"), num_docs, total_length or 0).alias(
        "damping"
    )
    vectors = term_freqs.filter("id IS NOT NULL AND size(axes) > 0").select(
        "id", damping, "axes", "counts"
    )
    return _search_top_k(
        vectors,
        BroadcastObject(spark, (queries, weights)),
        query_terms.schema["query"].dataType,
        k,
        limits,
    )


def _count_terms(texts: DataFrame, vocabulary: BroadcastObject[pa.Array]) -> DataFrame:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {"id": batch["id"], **term_counts(batch["text"], vocabulary.value)}
            )

    return texts.mapInArrow(
        count_partition_terms,
        "id long, length long, axes array<int>, counts array<int>",
    ).filter("length > 0")


def _search_top_k(
    vectors: DataFrame,
    block: BroadcastObject,
    query_type: DataType,
    k: int,
    limits: MemoryLimits,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = block.value
        searches = [
            (axes.values.to_numpy(), TopKCollector(k)) for axes in queries["axis_list"]
        ]
        for batch in _split_batches(batches, limits.tree_entries):
            tree = build_tree(_to_bm25_vectors(batch, weights), limits.leaf_size)
            for axes, collector in searches:
                search_tree(tree, axes, collector)
        hits = [
            (query_index, *hit)
            for query_index, (_, collector) in enumerate(searches)
            for hit in collector.ranking()
        ]
        query_indices, ids, scores = np.array(hits, np.int64).reshape(-1, 3).T
        yield from pa.table(
            {"query": queries["query"].take(query_indices), "id": ids, "score": scores}
        ).to_batches()

    return vectors.mapInArrow(
        search_partition,
        StructType().add("query", query_type).add("id", "long").add("score", "long"),
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has fewer than ``max_entries`` vector entries, excluding its last row."""
    buffered, remaining_entries = [], max_entries
    for batch in batches:
        while batch.num_rows:
            cumulative_entries = np.cumsum(batch["axes"].value_lengths().to_numpy())
            split_index = min(
                int(np.searchsorted(cumulative_entries, remaining_entries)) + 1,
                batch.num_rows,
            )
            buffered.append(batch[:split_index])
            batch = batch[split_index:]
            remaining_entries = remaining_entries - cumulative_entries[split_index - 1]
            if remaining_entries <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_entries = [], max_entries
    if buffered:
        yield pa.concat_batches(buffered)


def _to_bm25_vectors(batch: pa.RecordBatch, weights: np.ndarray) -> SparseVectors:
    """Convert documents to sparse vectors of per-term scores: IDF weight times saturation in millionths."""
    row_indices = pc.list_parent_indices(batch["axes"]).to_numpy()
    axes = batch["axes"].flatten().to_numpy()
    counts = batch["counts"].flatten().to_numpy().astype(np.int64)
    saturation = (
        1_000_000_000
        * counts
        // (1000 * counts + batch["damping"].to_numpy()[row_indices])
    )
    return SparseVectors(
        batch["id"].to_numpy(), row_indices, axes, weights[axes] * saturation
    )
