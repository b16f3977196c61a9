"""Tests for anchor-based passage deduplication against a brute-force count of every window."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    words_of,
)
from wakemap.llm.columns import normalise_whitespace
from wakemap.llm.repeated_passages import difference_cover, remove_repeated_passages


def reference_substring_dedup(
    texts: list[str | None], window: int
) -> list[tuple[int, int, str]]:
    words_per_doc = list(map(words_of, texts))
    windows_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    passage_counts = Counter(
        passage for doc_windows in windows_per_doc for passage in doc_windows
    )
    results = []
    for words, doc_windows in zip(words_per_doc, windows_per_doc):
        removed = {
            start + offset
            for start, passage in enumerate(doc_windows)
            if passage_counts[passage] > 1
            for offset in range(window)
        }
        results.append(
            (
                len(words),
                len(removed),
                " ".join(word for i, word in enumerate(words) if i not in removed),
            )
        )
    return results


def test_difference_cover_is_complete_and_small_for_every_period():
    for period in range(1, 100):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(
    ("window", "period", "partitions"),
    [(35, None, 1), (35, None, 16), (6, 5, 4), (1, None, 4)],
)
def test_detects_repeated_passages_at_every_alignment(
    spark, window, period, partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 35,
        "again " * 36,
        "tick tock " * 40,
        generate_prose(5000, 7) + "\n" + generate_prose(50, 7),
    ]
    for seed in range(21 * 21):
        passage = generate_prose(34 + seed % 4, 1000 + seed)
        for salt, prefix_length in zip((2000, 3000), divmod(seed, 21)):
            texts.append(
                f"{generate_prose(prefix_length, seed + salt)} {passage}\n{generate_prose(seed % 3, -seed - salt)}"
            )
    texts += [
        f"{generate_prose(seed % 30, 4000 + seed)} {generate_prose(60, 9)}"
        for seed in range(300)
    ]
    docs = documents(spark, texts).repartition(partitions, "doc_id")
    deduped_df = remove_repeated_passages(docs, window, period).withColumn(
        "kept", normalise_whitespace("kept_text")
    )
    assert collect_by_doc_id(
        deduped_df, "n_words", "n_removed", "kept"
    ) == reference_substring_dedup(texts, window)


def test_preserves_whitespace_in_kept_text_and_handles_edge_case_rows(spark):
    rows = [
        (0, " A\tb c d\n\nE  f\n"),
        (1, "b c d"),
        (2, None),
        (3, "x y z"),
        (3, "x y z"),
        (None, "b c d"),
    ]
    conflicting_columns = {"runs": F.lit(1), "n_words": F.lit("?")}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    assert collect_by_doc_id(
        remove_repeated_passages(docs, window=3),
        "kept_text",
        "removed_spans",
        "n_words",
        "runs",
    ) == [
        (" A\tE  f\n", [(1, 4)], 6, 1),
        ("", [(0, 3)], 3, 1),
        (None, [], 0, 1),
        ("", [(0, 3)], 3, 1),
        ("", [(0, 3)], 3, 1),
        ("", [(0, 3)], 3, 1),
    ]


def test_rows_with_duplicate_or_null_ids_only_lose_their_own_repeated_passages(spark):
    passage = generate_prose(40, 1)
    other_passage = generate_prose(36, 2)
    rows = [
        (7, f"{passage} {generate_prose(20, 3)}"),
        (7, generate_prose(70, 4)),
        (None, f"{generate_prose(9, 5)} {passage}"),
        (None, generate_prose(60, 6)),
        (None, f"{other_passage} {generate_prose(5, 7)}"),
        (8, f"{generate_prose(3, 8)} {other_passage}"),
    ]
    deduped_df = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    results = deduped_df.select(
        "text", "n_words", "n_removed", normalise_whitespace("kept_text")
    ).collect()
    results_by_text = {row.text: row[1:] for row in results}
    texts = [text for _, text in rows]
    assert [results_by_text[text] for text in texts] == reference_substring_dedup(
        texts, 35
    )
    assert [results_by_text[text][1] for text in texts] == [40, 0, 40, 0, 36, 36]


def test_detects_passage_occurring_once_per_partition_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("wakemap.operators.joins.MAX_BROADCAST_BYTES", 0)
    texts = [
        f"{generate_prose(seed, seed + 100)} {generate_prose(40, 1)} {generate_prose(40, seed + 200)}"
        for seed in range(16)
    ]
    docs = documents(spark, texts).repartitionByRange(16, "doc_id")
    deduped_df = remove_repeated_passages(docs).withColumn(
        "kept", normalise_whitespace("kept_text")
    )
    assert collect_by_doc_id(
        deduped_df, "n_words", "n_removed", "kept"
    ) == reference_substring_dedup(texts, 35)


def test_handles_many_short_repeated_spans(spark):
    rng = Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(200))) for _ in range(100)]
    docs = documents(spark, texts).repartition(4)
    deduped_df = remove_repeated_passages(docs, window=11, period=3).withColumn(
        "kept", normalise_whitespace("kept_text")
    )
    assert collect_by_doc_id(
        deduped_df, "n_words", "n_removed", "kept"
    ) == reference_substring_dedup(texts, 11)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
