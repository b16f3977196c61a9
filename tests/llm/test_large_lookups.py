"""Tests for the query plans used when lookups are too large to broadcast, forced on small inputs."""

import pytest

from tests.llm.test_token_counts import reference_token_counts
from tests.llm.texts import collect_by_doc_id, documents, generate_prose
from wakemap.llm.mixing import assign_cyclic_weights, mix_sources
from wakemap.llm.near_duplicates import drop_near_duplicates
from wakemap.llm.quality_classifier import fit_quality_model, score_quality
from wakemap.llm.queries import TOKENIZER_FILE
from wakemap.llm.segments import resolve_vocabulary_path
from wakemap.llm.token_counts import count_tokens
from wakemap.operators import joins


@pytest.fixture(autouse=True)
def without_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


def test_near_dedup_without_broadcast(spark):
    texts = [
        generate_prose(100, 0),
        generate_prose(100, 1),
        generate_prose(100, 0),
        generate_prose(95, 0),
        None,
    ]
    assert collect_by_doc_id(drop_near_duplicates(documents(spark, texts)), "text") == [
        *texts[:2],
        None,
    ]


def test_mixing_without_broadcast(spark):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "if(id < 20, 'a', NULL) AS source", "1 AS size"
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs, (3, 1)), max_passes=2)
    assert dict(mixed.groupBy("source").sum("copies").collect()) == {"a": 30, None: 10}


def test_quality_classifier_without_broadcast(spark):
    docs = documents(
        spark,
        [
            generate_prose(80, seed) if seed % 2 else generate_prose(80, seed).upper()
            for seed in range(20)
        ],
    )
    model = fit_quality_model(
        docs, spark.range(16).selectExpr("id AS doc_id", "id % 2 AS quality")
    )
    assert collect_by_doc_id(score_quality(docs, model), "predicted") == [0, 1] * 10


def test_token_counts_without_broadcast(spark):
    texts = [generate_prose(200, 0), "a" * 600]
    counts_df = count_tokens(
        documents(spark, texts),
        resolve_vocabulary_path(TOKENIZER_FILE),
        chunk_bytes=200,
        overlap_bytes=60,
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(texts)
