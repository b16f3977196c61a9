"""Tests for text statistics against a Python reference, and for robust estimates against known distributions."""

import functools
import unicodedata
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    words_of,
)
from wakemap.llm.quality_rules import MIN_STDDEV, STATISTICS, evaluate_quality
from wakemap.llm.robust_covariance import (
    chi_square_probability,
    chi_square_quantile,
    fit_groups,
)

RIDGE_MATRIX = np.eye(5) * MIN_STDDEV**2


def plain_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def reference_features(text: str) -> list[float]:
    words = words_of(text)
    distinct_lines = {line for line in text.split("\n") if words_of(line)}
    n_non_letters = sum(
        unicodedata.category(char)[0] not in "LM" for char in "".join(words)
    )
    log_words, log_chars, log_distinct = np.log(
        [len(words), len("".join(words)), len(set(words))]
    )
    return [
        log_words,
        log_chars - log_words,
        np.log(n_non_letters + 1) - log_words,
        log_distinct / log_words,
        log_words - np.log(len(distinct_lines)),
    ]


def mahalanobis(
    points: np.ndarray, centre: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(axis=1)
    )


def reference_robust_estimate(points: np.ndarray, prior: tuple) -> tuple:
    """Run MCD concentration steps on exactly sorted distances, starting from the prior and from the quartiles."""
    weight = len(points) / (len(points) + 10)
    consistency_factor = 0.75 / chi_square_probability(chi_square_quantile(0.75, 5), 7)

    def shrink_to_prior(centre: np.ndarray, covariance: np.ndarray) -> tuple:
        return (
            weight * centre + (1 - weight) * prior[0],
            weight * covariance + (1 - weight) * prior[1] + RIDGE_MATRIX,
        )

    q1, median, q3 = np.percentile(points, [25, 50, 75], axis=0)
    candidates = []
    for estimate in (prior, shrink_to_prior(median, np.diag((q3 - q1) / 1.349) ** 2)):
        for _ in range(20):
            subset = points[
                np.argsort(mahalanobis(points, *estimate))[
                    : max(len(points) * 3 // 4, 1)
                ]
            ]
            subset_covariance = (
                (subset - subset.mean(axis=0)).T
                @ (subset - subset.mean(axis=0))
                / len(subset)
            )
            candidates.append(
                estimate := shrink_to_prior(
                    subset.mean(axis=0), consistency_factor * subset_covariance
                )
            )
    return min(candidates, key=lambda candidate: np.linalg.det(candidate[1]))


def test_distances_match_reference_estimate_per_language_and_source(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    passing_docs = [
        doc for doc in docs.to_pylist() if not plain_statistics(doc["text"])[-1]
    ]
    rows = [
        ((doc["lang"], doc["source"]), tuple(reference_features(doc["text"])))
        for doc in passing_docs
    ]

    @functools.cache
    def fit_group(group: tuple) -> tuple:
        points = np.array(
            [
                features
                for group_key, features in set(rows)
                if group_key[: len(group)] == group
            ]
        )
        sample_estimate = (
            points.mean(axis=0),
            np.cov(points.T, bias=True) + RIDGE_MATRIX,
        )
        return reference_robust_estimate(
            points, fit_group(group[:-1]) if group else sample_estimate
        )

    expected = np.concatenate(
        [
            mahalanobis(np.array([features]), *fit_group(group_key))
            for group_key, features in rows
        ]
    )
    result_df = evaluate_quality(spark.createDataFrame(docs)).filter("NOT base_failed")
    distances, kept = np.transpose(collect_by_doc_id(result_df, "distance", "kept"))
    assert np.median(np.abs(distances / expected - 1)) < 0.02
    far_from_threshold = np.abs(expected - 8) > 1
    assert far_from_threshold.mean() > 0.98 and np.array_equal(
        kept[far_from_threshold], expected[far_from_threshold] <= 8
    )


def test_distances_are_stable_with_one_extra_document_and_unchanged_by_duplicates(
    spark,
):
    tabular_texts = [
        generate_prose(80 + seed, seed).replace(" ", "| ") for seed in range(50)
    ]
    rows = [
        (1000 + seed, generate_prose(80 + seed, seed), "news") for seed in range(500)
    ]
    rows += [
        (i, tabular_texts[i], source)
        for source, size in (("49", 49), ("50", 50), ("copies", 50))
        for i in range(size)
    ]
    docs = spark.createDataFrame(
        rows + [rows[-1]] * 300, "number long, text string, source string"
    )
    docs_with_ids = docs.withColumn("doc_id", F.concat_ws(" ", "source", "number"))
    results = {
        row.doc_id: row for row in evaluate_quality(docs_with_ids, ["source"]).collect()
    }
    for i in range(49):
        assert results[f"49 {i}"].kept and results[f"50 {i}"].kept
        assert results[f"49 {i}"].distance == pytest.approx(
            results[f"50 {i}"].distance, rel=0.1
        )
        assert results[f"copies {i}"].distance == pytest.approx(
            results[f"50 {i}"].distance
        )


def test_edge_case_and_long_texts_have_exact_statistics_and_small_sample_has_no_outliers(
    spark,
):
    half_repeated = (
        f"{generate_prose(25, 1)} {generate_prose(50, 2)} {generate_prose(25, 1)}"
    )
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b a b a",
        "x\nx\n \n \nx\r\nx\ny",
        half_repeated,
        f"{half_repeated} a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_prose(49, 3),
        generate_prose(50, 3),
        generate_prose(50, 3),
        generate_prose(60_000, 4) + generate_prose(99, 4),
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["lang", "source", "kept", "path", "id"], F.lit(None))
    )
    expected = [
        (*stats, not stats[-1], stats[-1]) for stats in map(plain_statistics, texts)
    ]
    assert (
        collect_by_doc_id(
            evaluate_quality(docs),
            *STATISTICS,
            "base_failed",
            "kept",
            F.isnull("distance"),
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), group_columns=()).collect() == []


def test_outliers_are_detected_per_group(spark):
    def prose_text(seed: int) -> str:
        return generate_prose(80 + seed, seed)

    def tabular_text(seed: int) -> str:
        return prose_text(seed).replace(" ", "| ")

    rows = [(prose_text(seed), "en", "news", True) for seed in range(200)]
    rows += [(tabular_text(seed), "en", "news", False) for seed in range(20)]
    rows += [(tabular_text(seed), None, None, True) for seed in range(60)]
    rows += [
        (prose_text(0), None, None, False),
        (prose_text(1), "en", "tiny", True),
        (tabular_text(1), "en", "tiny", False),
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row[:3]) for doc_id, row in enumerate(rows)],
        ["doc_id", "text", "lang", "source"],
    )
    result_df = evaluate_quality(docs)
    assert collect_by_doc_id(result_df, "kept") == [row[3] for row in rows]


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -2], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([7, -6], 0.2, (1000, 2))])
    rows = [
        (name, *point)
        for name, points in (("clean", clean), ("dirty", contaminated))
        for point in points.tolist()
    ]
    points_df = spark.createDataFrame(
        [*rows, *[("constant", 1.0, 1.0)] * 9], ["group", "u", "v"]
    ).cache()
    estimates = {
        row.group: row
        for row in fit_groups(points_df, {"u": 0.01, "v": 0.01}, 0.75).collect()
    }
    points_df.unpersist()

    def get_covariance(group: str) -> np.ndarray:
        (top_left,), bottom_row = estimates[group].factor
        return (
            np.array([[top_left, 0], bottom_row])
            @ np.array([[top_left, 0], bottom_row]).T
        )

    np.testing.assert_allclose(get_covariance("clean"), covariance, atol=0.12)
    np.testing.assert_allclose(estimates["dirty"].centre, [3, -2], atol=0.1)
    np.testing.assert_allclose(
        get_covariance("dirty") / get_covariance("dirty")[0, 0], covariance, atol=0.1
    )
    np.testing.assert_allclose(get_covariance("constant"), np.eye(2) * 1e-4, atol=1e-12)


@pytest.mark.parametrize(
    ("probability", "degrees", "quantile"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 5, 20.515)],
)
def test_chi_square_quantiles_match_published_values(probability, degrees, quantile):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        quantile, abs=1e-3
    )
