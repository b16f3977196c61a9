"""Tests for BM25 top-k search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose
from wakemap.llm.ball_tree import SparseVectors, TopKCollector, build_tree, search_tree
from wakemap.llm.lexical_search import Bm25Params, MemoryLimits, search_documents

DOCUMENT = "doc_id long, text string"
QUERY = "item_id long, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 90
) -> Counter:
    term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := Counter(tokenize_terms(text)))
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    results = Counter()

    def bm25_score(tf: Counter, terms: set) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // total_length
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, idf in idfs.items()
        )

    for item_id in {item_id for item_id, _ in queries}:
        terms = {
            term
            for other_id, text in queries
            if other_id == item_id
            for term in tokenize_terms(text)
        }
        scores = sorted(
            (-bm25_score(doc_tf, terms & doc_tf.keys()), doc_id)
            for doc_id, doc_tf in term_freqs
            if doc_id is not None
        )
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )
    return results


def searched(
    spark, docs: list[tuple], queries: list[tuple], k: int, **options
) -> Counter:
    conflicting_columns = dict.fromkeys(
        ("id", "query", "term", "rank", "score", "length"), F.lit("theirs")
    )
    input_dfs = spark.createDataFrame(docs, DOCUMENT).coalesce(
        2
    ), spark.createDataFrame(queries, QUERY)
    result = search_documents(
        *(df.withColumns(conflicting_columns) for df in input_dfs), k, **options
    )
    return Counter(map(tuple, result.collect()))


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    rows, cols = np.nonzero(dense)
    return SparseVectors(np.arange(len(dense)), rows, cols, dense[rows, cols])


def reference_top_k(
    dense: np.ndarray, query: np.ndarray, k: int
) -> list[tuple[int, int]]:
    scores = dense[:, query].sum(axis=1).tolist()
    return [
        (row, scores[row])
        for row in sorted(range(len(dense)), key=lambda row: -scores[row])[:k]
        if scores[row]
    ]


@pytest.mark.parametrize(
    "limits",
    [MemoryLimits(), MemoryLimits(block_bytes=2500, tree_entries=300, leaf_size=2)],
)
def test_edge_case_tied_and_duplicate_rows_match_reference_across_memory_limits(
    spark, limits
):
    rng = random.Random(2)
    words = [*generate_prose(80, 0).split(), "The", "THE", "É", "é", "x86_64"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(250)),
    ]
    docs = [
        *enumerate(texts + [texts[20]] * 30),
        (20, texts[20]),
        (None, texts[21]),
        (-5, " ".join(words * 5000)),
    ]
    queries = [
        *enumerate(texts[:24]),
        (3, "the"),
        (3, "the"),
        (None, texts[30]),
        (99, "unheard-of"),
    ]
    assert searched(spark, docs, queries, 10, limits=limits) == reference_search(
        docs, queries, 10
    )


def test_custom_bm25_params_and_long_query_match_reference(spark):
    docs = [(seed, generate_prose(10 + 9 * seed, seed)) for seed in range(40)]
    queries = [(1, generate_prose(100_000, 3))]
    assert searched(
        spark, docs, queries, 3, scoring=Bm25Params(12, 75)
    ) == reference_search(docs, queries, 3, k1=12, b=75)


def test_term_in_every_document_returns_no_results(spark):
    assert (
        searched(
            spark, [(doc_id, "common") for doc_id in range(1000)], [(1, "common")], 10
        )
        == Counter()
    )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, "?")])],
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(
    spark, docs, queries
):
    assert searched(spark, docs, queries, 10) == Counter()


def test_rejects_invalid_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        search_documents(documents(spark, []), documents(spark, []), k=0)


@pytest.mark.parametrize("seed", range(10))
def test_top_k_is_exact_despite_rounding_for_large_nearly_equal_vectors(seed):
    rng = np.random.default_rng(seed)
    dense = rng.integers(2**44, 2**45, 6) + rng.integers(0, 2, (200, 6))
    tree = build_tree(to_sparse_vectors(dense), leaf_size=1)
    for n_terms in range(1, 7):
        query = rng.permutation(6)[:n_terms]
        collector = TopKCollector(5)
        search_tree(tree, query, collector)
        assert collector.ranking() == reference_top_k(dense, query, 5)


def test_bounds_prune_other_topics_despite_shared_terms():
    rng = np.random.default_rng(0)
    topics = rng.permutation(np.repeat(np.arange(16), 250))
    dense = rng.integers(0, 20, (4000, 160)) + 1000 * (
        np.arange(160) // 10 == topics[:, None]
    )
    tree = build_tree(to_sparse_vectors(dense), leaf_size=32)
    for topic in range(16):
        query = np.arange(10) + 10 * topic
        collector = TopKCollector(10)
        search_tree(tree, query, collector)
        assert collector.ranking() == reference_top_k(dense, query, 10)
        assert collector.scored < len(dense) / 5
