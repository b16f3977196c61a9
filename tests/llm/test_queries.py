"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import itertools
import shutil
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.llm.test_quality_rules import plain_statistics
from tests.llm.test_sentence_pieces import library_processor
from tests.llm.test_token_counts import reference_token_counts
from tests.llm.texts import collect_by_doc_id, words_of
from wakemap.llm import queries, queries_sql
from wakemap.llm.quality_rules import STATISTICS


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def quality(sample_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "nearest_vectors",
        "near_duplicate_groups",
        "passage_removals",
        "benchmark_matches",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample_dir)
    assert_same_table(getattr(queries, name)(spark, sample_dir), expected)


def test_bpe_digests_match_tiktoken(spark, sample_dir, docs):
    encoding, expected = build_tiktoken_encoding(), []
    for text in (doc["text"] for doc in docs):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), text)
        )
        expected.append((len(ids), *digests))
    assert (
        collect_by_doc_id(
            queries.bpe_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_piece_digests_match_sentencepiece(spark, sample_dir, docs):
    processor, expected = library_processor(), []
    for ids in processor.encode([doc["text"] for doc in docs]):
        payloads = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                len(ids),
                *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_by_doc_id(
            queries.piece_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir, docs):
    texts = [doc["text"] for doc in docs]
    expected = [
        (len(text.encode()), count, count > 512)
        for text, count in zip(texts, reference_token_counts(texts))
    ]
    assert (
        collect_by_doc_id(
            queries.document_token_counts(spark, sample_dir),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_quality_rules_reject_low_quality_and_keep_clean_documents(
    spark, sample_dir, docs, quality
):
    actual = collect_by_doc_id(
        queries.quality_verdicts(spark, sample_dir), *STATISTICS, "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == [
        plain_statistics(doc["text"]) for doc in docs
    ]
    outcomes = [
        (quality.get(doc["doc_id"]), kept)
        for doc, (*_, base_failed, kept) in zip(docs, actual)
        if not base_failed
    ]
    assert outcomes.count((1, False)) < 0.02 * outcomes.count((1, True))
    assert outcomes.count((0, True)) < 0.1 * outcomes.count((0, False))


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir, quality):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert predicted.count(label) > 0.93 * len(predicted)


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_labels = labels.withColumn(
        "quality",
        F.when(queries.is_held_out(), 1 - labels.quality).otherwise(labels.quality),
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_table(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir).toArrow(),
    )


def reference_source_targets(docs: list[dict]) -> dict[str, float]:
    """Allocate the budget by weight, cap each target at twice its source size, and redistribute the remainder."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    weights, capped_targets = dict(zip(sorted(sizes), itertools.cycle((3, 1, 2)))), {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if budget_per_weight * weight > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir, docs):
    actual = collect_by_doc_id(
        queries.source_mix(spark, sample_dir), "size", "source_size", "target", "taken"
    )
    assert [size for size, *_ in actual] == [len(words_of(doc["text"])) for doc in docs]
    for source, target in reference_source_targets(docs).items():
        sizes, source_sizes, targets, sampled_sizes = zip(
            *(row for doc, row in zip(docs, actual) if doc["source"] == source)
        )
        assert (
            set(source_sizes) == {sum(sizes)}
            and len(set(targets)) == 1
            and targets[0] == pytest.approx(target)
        )
        assert abs(sum(sampled_sizes) - targets[0]) <= max(sizes) / 2 and targets[
            0
        ] <= 2 * sum(sizes)


def test_shards_contain_every_document_exactly_once(spark, sample_dir, docs):
    actual = collect_by_doc_id(
        queries.shuffled_shards(spark, sample_dir),
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    encoded_texts = [doc["text"].encode() for doc in docs]
    assert [row[:2] for row in actual] == [
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    ]
    assert sorted(row[2:] for row in actual) == sorted(
        (i % 8, i // 8) for i in range(len(docs))
    )
