"""Tests for the quadratic discriminant (QDA) quality classifier against a NumPy reference and on edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from wakemap.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_extracts_expected_features_from_short_text():
    (features,) = extract_text_features(pa.array(["Ab 1! Ab 1! Ab\n#."]))
    ratios = np.array([3 / 6, 1 / 6, 3 / 17, 2 / 17, 1 / 17, 2 / 17, 1 / 17, 1 / 17])
    np.testing.assert_allclose(
        features, [np.log(7), np.log(3), *np.sqrt(ratios)], atol=1e-3
    )


def test_features_are_independent_of_batching():
    unbatched = np.vstack(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS
        ]
    )
    np.testing.assert_array_equal(
        extract_text_features(pa.array(EDGE_CASE_TEXTS)), unbatched
    )
    assert not unbatched[0].any()


def test_scores_match_reference_qda_with_shrinkage(spark):
    # Synthetic low-quality texts: all-caps prose, and prose with injected symbols.
    low_quality = [
        (
            generate_prose(30 + seed, seed).upper()
            if seed % 2
            else generate_prose(40, seed).replace(",", "#")
        )
        for seed in range(60)
    ]
    texts = [
        *low_quality,
        *(generate_prose(30 + seed, seed) for seed in range(60, 200)),
        *EDGE_CASE_TEXTS,
        generate_prose(60_000, 0),
    ]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(200)] + [
        (0, 0),
        (200, None),
        (201, 7),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("stale"), "label": F.lit(1), "quality": F.lit(1)}
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), pooling=0, shrinkage=0.25
    )

    features = extract_text_features(pa.array(texts))
    log_densities = []
    for class_features in (features[:60], features[60:200]):
        covariance = np.cov(class_features.T, bias=True)
        covariance = (
            0.75 * covariance
            + 0.25 * np.diag(np.diag(covariance))
            + 1e-4 * np.eye(len(FEATURES))
        )
        centred = features - class_features.mean(axis=0)
        squared_distances = np.sum(
            centred * np.linalg.solve(covariance, centred.T).T, axis=1
        )
        log_densities.append(
            np.log(len(class_features) + 1)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    scores, predicted = zip(
        *collect_by_doc_id(score_quality(docs, model), "score", "predicted")
    )
    np.testing.assert_allclose(scores, expected, atol=1e-6)
    assert list(predicted) == (expected >= 0.5).tolist()


def test_duplicate_documents_count_per_row_and_conflicting_labels_count_for_both_classes(
    spark,
):
    docs = documents(spark, [generate_prose(60, 0)] * 2)
    docs = docs.union(docs.filter("doc_id = 1"))
    model = fit_quality_model(
        docs, spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], LABEL_SCHEMA)
    )
    assert collect_by_doc_id(score_quality(docs, model), "score") == pytest.approx(
        [(3 + 1) / (4 + 2)] * 3
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1), (4, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_by_doc_id(score_quality(docs, model), "score") == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
    assert set(collect_by_doc_id(score_quality(docs, model), "predicted")) == {
        int(score >= 0.5)
    }
    assert score_quality(docs.limit(0), model).collect() == []
