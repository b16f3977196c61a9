"""A quality classifier over text statistics: regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian with its own covariance. This suits quality classification, where good documents
are similar to each other and bad ones deviate from them in many directions.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.llm.word_arrays import WordOffsets, iter_text_slices, hash_windows
from wakemap.operators.joins import is_broadcastable
from wakemap.sources.scratch import materialise

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "symbols": "#*$%&|<>",
    "line_breaks": "\n",
}
FEATURES = (
    "length",
    "word_length",
    "repeated_words",
    "repeated_triples",
    *CHARACTER_CLASSES,
)

# Added to every variance to keep the covariance positive definite for a single-document class or a constant feature.
_MIN_VARIANCE = 1e-4


class ClassDensity(NamedTuple):
    """The prior-weighted Gaussian density of one class. The covariance is factorised once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("rf,wf->rw", features - self.mean, self.inverse_cholesky)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


class QualityModel(NamedTuple):
    """The class densities for label 0 (bad) and label 1 (good)."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    label_column: str = "quality",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> QualityModel:
    """Fit the classifier on all documents labelled 0 or 1. Other labels and null ids are ignored.

    Labels are deduplicated, but documents are not. An id with both labels is a training example for both classes.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward its diagonal by
    ``shrinkage``. Spark aggregates the moments, so only two small matrices are collected. If either class is empty,
    every text gets the same score: the smoothed proportion of label 1, or 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be from 0 to 1")
    labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "label"
    )
    labels = materialise(labels.filter("label IN (0, 1)").distinct(), "labels")
    texts = docs.select(id_column, text_column).toDF("id", "text")
    # Broadcast a small label table to filter texts at the scan. Otherwise, only features are shuffled, never texts.
    if is_broadcastable(labels):
        labels = F.broadcast(labels)
        texts = texts.join(labels, "id", "left_semi")

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(list(extract_text_features(texts)))
            for texts in iter_text_slices(batches)
        )

    examples = texts.select("id", extract_features("text").alias("features")).join(
        labels, "id"
    )
    terms = ["1D", *(f"features[{index}]" for index in range(len(FEATURES)))]
    upper = np.triu_indices(len(terms))
    sums = (F.expr(f"sum({terms[i]} * {terms[j]})") for i, j in zip(*upper))
    moments = np.zeros((2, len(terms), len(terms)))
    for label, *triangle in examples.groupBy("label").agg(*sums).collect():
        moments[int(label)][upper] = moments[int(label)].T[upper] = triangle
    return model_from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the document's full text. Null text is scored as an empty string, with all features 0.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probability(extract_text_features(texts)))
            for texts in iter_text_slices(batches)
        )

    return docs.withColumn("score", score(text_column)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using logs of sizes and square roots of ratios to improve normality.

    Values are rounded to multiples of a power of two, so their sums are exact and independent of summation order.
    """
    words = WordOffsets(texts)
    word_count = np.maximum(words.counts, 1)
    byte_count = np.maximum(np.diff(words.offsets), 1)
    word_bytes = np.bincount(words.text_of, words.stops - words.starts, len(texts))
    ratios = [
        *(_count_repeated_ngrams(words, (1, 3)) / word_count),
        *(_count_character_classes(words) / byte_count),
    ]
    features = np.column_stack(
        [np.log1p(words.counts), np.log1p(word_bytes / word_count), *np.sqrt(ratios)]
    )
    return np.rint(features * 1024) / 1024


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from per-class moment matrices: the summed outer products of the rows ``[1, *features]``."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        moments = np.stack([moments.sum(axis=0)] * 2)
    n_rows = np.maximum(moments[:, 0, 0], 1)
    means = moments[:, 0, 1:] / n_rows[:, None]
    covariances = (
        moments[:, 1:, 1:] / n_rows[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=n_rows)
    densities = []
    for prior, mean, covariance in zip(priors, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended
            + np.diag(shrinkage * np.diag(blended) + _MIN_VARIANCE)
        )
        densities.append(
            ClassDensity(
                mean,
                np.linalg.inv(factor),
                np.log(prior) - np.log(np.diag(factor)).sum(),
            )
        )
    return QualityModel(*densities)


def _count_repeated_ngrams(words: WordOffsets, lengths: tuple[int, ...]) -> np.ndarray:
    """Count the word n-grams that duplicate an earlier one, per n-gram length and text."""
    word_hashes, counts = words.hashes(), []
    for length in lengths:
        starts = np.flatnonzero(words.fits(length))
        keys = np.sort(
            words.text_of[starts].view(np.uint64) << 40
            | hash_windows(word_hashes, starts, length) >> 24
        )
        counts.append(
            np.bincount(
                (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64),
                minlength=len(words.counts),
            )
        )
    return np.array(counts)


def _count_character_classes(words: WordOffsets) -> np.ndarray:
    """Count the characters in each of the ``CHARACTER_CLASSES``, per class and text."""
    byte_to_class = np.full(256, -1, np.int8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[words.data]
    class_positions = (
        np.flatnonzero(classes == class_id)
        for class_id in range(len(CHARACTER_CLASSES))
    )
    return np.diff(
        [np.searchsorted(positions, words.offsets) for positions in class_positions]
    )
