"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    edge_case_text_strategy,
)
from wakemap.llm import near_duplicates
from wakemap.llm.components import connected_components
from wakemap.llm.near_duplicates import find_near_duplicates
from wakemap.llm.prefix_filter import build_prefix_buckets
from wakemap.llm.shingles import (
    MinMaxHasher,
    SimilarityConfig,
    symmetric_difference_lower_bound,
    build_parity_bitmap,
    compute_shingle_sets,
)
from wakemap.llm.word_arrays import mix64


def plain_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def reference_component_labels(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(
    strategies.lists(
        edge_case_text_strategy | strategies.none(), min_size=1, max_size=4
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(shingles.tolist())
        for shingles in compute_shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    for (a, plain_a), (b, plain_b) in itertools.product(
        zip(hashed, map(plain_shingles, texts)), repeat=2
    ):
        assert len(a & b) == len(plain_a & plain_b)


@given(
    strategies.sets(strategies.integers(0, 150)),
    strategies.sets(strategies.integers(0, 150)),
)
def test_bitmap_bound_never_exceeds_symmetric_difference(a, b):
    short, long = (
        build_parity_bitmap(mix64(np.array(list(elements), np.uint64)))
        for elements in sorted((a, b), key=len)
    )
    bitmap_args = [
        value
        for bitmap in (short, long)
        for value in (int.from_bytes(bitmap, "little"), 8 * len(bitmap))
    ]
    assert symmetric_difference_lower_bound(*bitmap_args) <= len(a ^ b)


def test_signatures_are_unbiased_and_lsh_bands_find_pairs_at_threshold():
    hasher = MinMaxHasher(SimilarityConfig())
    samples = np.random.default_rng(0).integers(0, 2**64, (2000, 8), np.uint64)
    estimates = [
        np.mean(hasher.signature(union[:7]) == hasher.signature(union[1:]))
        for union in samples
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.003)
    assert np.var(estimates) < 0.75 * 0.25 / 128
    assert all(
        (hasher.buckets(union[:7]) == hasher.buckets(union[1:])).any()
        for union in samples
    )


def test_groups_match_all_pairs_reference_when_buckets_span_many_blocks(spark):
    base = generate_prose(120, 0)
    words = generate_prose(600, 1).split()
    variants = [apply_word_edits(base, 1 + seed % 4, seed) for seed in range(110)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    at_threshold = [
        " ".join(words[start:stop])
        for start, stop in ((450, 494), (450, 484), (500, 545), (500, 534))
    ]
    short_texts = ["Two Words", "two \n words", "two words more", "É", "é"]
    duplicates = [base.upper()] * 70
    long_texts = [generate_prose(9000, 2), generate_prose(8000, 2)]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *duplicates,
        *long_texts,
    ]
    random.Random(0).shuffle(texts)

    shingles = list(map(plain_shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    expected = [
        (len(shingles[i]), root, i == root)
        for i, root in enumerate(reference_component_labels(len(texts), edges))
    ]

    edge_case_df = spark.createDataFrame(
        [(None, base), (0, texts[0])], "doc_id long, text string"
    )
    docs = documents(spark, texts).union(edge_case_df)
    result = find_near_duplicates(
        docs.withColumns({"id": F.lit(1), "kept": F.lit(2)}), block_size=8
    )
    assert collect_by_doc_id(result, "n_shingles", "component_id", "kept") == [
        expected[0],
        *expected,
        (116, None, True),
    ]


def test_many_copies_of_two_similar_rows_yield_one_confirmed_pair(spark, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def spy_confirmed(*args):
        pair_counts.append(original_confirmed(*args).count())
        return original_confirmed(*args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    similar_docs = documents(
        spark, [generate_prose(100, 0), apply_word_edits(generate_prose(100, 0), 1, 1)]
    )
    result = find_near_duplicates(
        similar_docs.withColumn("copy", F.expr("explode(sequence(1, 10000))"))
    )
    assert sorted(result.groupBy("doc_id", "component_id").count().collect()) == [
        (0, 0, 10_000),
        (1, 0, 10_000),
    ]
    assert pair_counts == [1]


def test_comparisons_scale_linearly_for_templated_pages_without_losing_matches(
    spark, monkeypatch
):
    propose_pairs = near_duplicates.propose_pairs
    comparisons = []

    def spy_propose_pairs(tiles, *args):
        tile_sizes = (
            tiles.groupBy("bucket", "low_block", "high_block").count().collect()
        )
        comparisons[-1] += sum(tile["count"] ** 2 for tile in tile_sizes)
        return propose_pairs(tiles, *args)

    monkeypatch.setattr(near_duplicates, "propose_pairs", spy_propose_pairs)
    for n_pages in (600, 1200):
        texts = [
            f"{generate_prose(100, 0)} {generate_prose(40, page + 1)}"
            for page in range(n_pages)
        ]
        comparisons.append(0)
        result = find_near_duplicates(
            documents(spark, texts + [f"{text} more" for text in texts[:20]]),
            block_size=32,
        )
        assert collect_by_doc_id(result, "component_id") == [
            *range(n_pages),
            *range(20),
        ]
    assert comparisons[1] < 2.5 * comparisons[0]


def test_similar_sets_always_share_a_prefix_bucket(spark):
    rng = random.Random(3)
    shingle_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(0, 12))) for _ in range(300)
    ]
    texts = documents(spark, [" ".join(shingles) for shingles in shingle_sets]).toDF(
        "id", "text"
    )
    buckets = [set() for _ in shingle_sets]
    for bucket, doc_id in build_prefix_buckets(
        texts, SimilarityConfig(shingle_words=1)
    ).collect():
        buckets[doc_id].add(bucket)
    for (a, buckets_a), (b, buckets_b) in itertools.combinations(
        zip(shingle_sets, buckets), 2
    ):
        assert buckets_a & buckets_b or not a or 4 * len(a & b) < 3 * len(a | b)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(nodes[:80]),
        *((nodes[80], leaf) for leaf in nodes[81:190]),
        (nodes[190], nodes[191]),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), max_links=25
    )
    assert dict(result.collect()) == {
        node: reference_component_labels(200, edges)[node] for node in nodes[:192]
    }
