"""Tests for M-tree vector search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from wakemap.llm.m_tree import build_tree
from wakemap.llm.vector_search import build_index, plan_search, quantise, search_index
from wakemap.sources.scratch import materialise

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force_top_k(
    vectors: list[tuple[int, list[int]]], query_id: int, query: list[int], k: int
) -> list:
    scores = [
        (vec_id, sum(x * y for x, y in zip(query, vector)))
        for vec_id, vector in vectors
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda candidate: (-candidate[1], candidate[0]))[:k]


@pytest.mark.parametrize(
    ("width", "limit"), [(1, 1), (2, 2), (3, 50), (16, 100), (4, 2**40)]
)
def test_tree_search_returns_top_k_and_breaks_ties_by_id(width, limit):
    vectors = np.random.default_rng(width).integers(-limit, limit + 1, (700, width))
    tree = build_tree(np.arange(700), vectors, page_size=8)
    vectors_with_ids = list(enumerate(vectors.tolist()))
    for query_id, query in vectors_with_ids[:40]:
        assert tree.search(np.array(query), 5, query_id)[0] == brute_force_top_k(
            vectors_with_ids, query_id, query, 5
        )


def test_search_prunes_most_vectors_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 100, (40, 32))[rng.integers(0, 40, 8000)]
    vectors = (centres + rng.normal(0, 3, (8000, 32))).astype(int)
    tree = build_tree(np.arange(8000), vectors, page_size=32)
    assert np.mean([tree.search(query, 5)[1] for query in vectors[:50]]) < 8000 / 8


def test_search_is_exact_with_multiple_trees_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, (rng.integers(-8, 9, 3) / 4).tolist()) for vec_id in range(150)
    ]
    valid_rows += [(vec_id, [1.0, 1.0, 1.0]) for vec_id in range(150, 230)]
    valid_rows += [
        (-50, [0.0, 0.0, 0.0]),
        (300, []),
        (310, [9.0]),
        (320, [-0.125, 1.0, 2.0, 3.0]),
        valid_rows[0],
    ]
    invalid_rows = [
        (None, [9.0] * 3),
        (400, None),
        (410, [9.0, None]),
        (420, [math.nan]),
        (430, [9.0, -math.inf]),
    ]
    vectors = quantise(
        spark.createDataFrame(
            [(*row, "stale") for row in valid_rows + invalid_rows], EMBEDDING_SCHEMA
        ),
        4,
    )
    index = materialise(build_index(vectors, tree_size=40, page_size=4), "index")
    actual = search_index(
        index, vectors.filter("vec_id % 10 = 0"), 5, queries_per_task=8
    ).collect()

    quantised_rows = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, *neighbour)
        for query_id, query in sorted(dict(quantised_rows).items())
        if query_id % 10 == 0
        for rank, neighbour in enumerate(
            brute_force_top_k(quantised_rows, query_id, query, 5), 1
        )
    ]


def test_tree_visits_per_query_stay_bounded_as_clustered_data_grows_tenfold(spark):
    rng = np.random.default_rng(2)
    visits_per_query = []
    for n_clusters in (10, 100):
        centres = rng.normal(0, 100, (n_clusters, 32)).repeat(100, axis=0)
        matrix = (centres + rng.normal(0, 3, centres.shape)).astype(int)
        vectors = spark.createDataFrame(
            pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)})
        )
        index = materialise(build_index(vectors, tree_size=150), "index")
        queries = vectors.filter("vec_id % 50 = 0")
        visits_per_query.append(
            1 + plan_search(index, queries, 5)[1].count() / (2 * n_clusters)
        )
    assert max(visits_per_query) < 2.5

    scores = {
        query_id: (matrix @ matrix[query_id]).tolist()
        for query_id in range(0, len(matrix), 50)
    }
    ranked_ids = {
        query_id: sorted(
            set(range(len(matrix))) - {query_id},
            key=lambda vec_id: -query_scores[vec_id],
        )
        for query_id, query_scores in scores.items()
    }
    expected = [
        (query_id, rank, vec_id, scores[query_id][vec_id])
        for query_id in ranked_ids
        for rank, vec_id in enumerate(ranked_ids[query_id][:5], 1)
    ]
    assert sorted(search_index(index, queries, 5).collect()) == expected


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (2, [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_search_handles_fewer_than_k_vectors(spark, rows, expected):
    vectors = quantise(
        spark.range(rows).selectExpr("id AS vec_id", "array(1.0) AS embedding"), 1
    )
    assert (
        sorted(map(tuple, search_index(build_index(vectors), vectors, 5).collect()))
        == expected
    )
