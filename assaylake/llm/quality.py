"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989) on document-level features.

High-quality text clusters tightly in feature space, while low-quality text deviates in many directions. This calls
for per-class covariances rather than a linear decision boundary. The features use no word lists, so they work for
any language with whitespace-delimited words.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from assaylake.llm.arrays import logistic
from assaylake.llm.documents import sample_labelled_texts, sanitize_text
from assaylake.llm.workers import prepare_executors

_SENTENCE_MARKS = b".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS,
    string.punctuation.encode().translate(None, _SENTENCE_MARKS),
)
_SHORT_WORD_LENGTH = 3

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_word_pairs",
)


def statistics(text: bytes) -> np.ndarray:
    """Compute the ``STATISTICS`` features of a UTF-8 text.

    Sizes get a log transform and ratios an arcsine square root transform to make them approximately normal.
    """
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_bytes = max(int(lengths.sum()), 1)
    n_bigrams = max(len(words) - 1, 0)
    sizes = [n_words, n_bytes / n_words, n_words / (text.count(b"\n") + 1)]
    ratios = [
        *(
            (len(text) - len(text.translate(None, char_class))) / n_bytes
            for char_class in _CHARACTER_CLASSES
        ),
        np.count_nonzero(lengths <= _SHORT_WORD_LENGTH) / n_words,
        len(set(words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_bigrams - len(set(zip(words, words[1:])))) / n_words,
    ]
    return np.concatenate([np.log(sizes), np.arcsin(np.sqrt(ratios))])


def _batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.reshape(
        list(map(statistics, texts.cast(pa.binary()).to_pylist())),
        (-1, len(STATISTICS)),
    )


@dataclass(frozen=True)
class GaussianClass:
    """Example count, feature mean and feature covariance of one class."""

    examples: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def _cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each feature vector, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            np.linalg.solve(self._cholesky, (features - self.mean).T)
        ).sum(axis=0)
        return (
            np.log(self.examples)
            - np.log(np.diag(self._cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """Binary classifier for labels 0 and 1. With no fitted classes, every text passes with a score of 1."""

    classes: Sequence[GaussianClass] = ()

    @classmethod
    def regularised(
        cls, classes: Sequence[GaussianClass], pooling: float, shrinkage: float
    ) -> Discriminant:
        """Shrink each covariance towards the pooled one by ``pooling``, then the pooled diagonal by ``shrinkage``."""
        pooled = np.average(
            [c.covariance for c in classes],
            axis=0,
            weights=[c.examples for c in classes],
        )
        # The epsilon prevents a zero-variance feature from making the matrix singular.
        diagonal = np.diag(np.diag(pooled) + 1e-4)

        def shrink_covariance(covariance: np.ndarray) -> np.ndarray:
            return (1 - shrinkage) * (
                (1 - pooling) * covariance + pooling * pooled
            ) + shrinkage * diagonal

        return cls(
            [
                GaussianClass(c.examples, c.mean, shrink_covariance(c.covariance))
                for c in classes
            ]
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        if not self.classes:
            return pa.array(np.ones(len(texts)))
        features, (low_quality, high_quality) = _batch_statistics(texts), self.classes
        return pa.array(
            logistic(
                high_quality.log_density(features) - low_quality.log_density(features)
            )
        )


def quality(docs: DataFrame, model: Discriminant) -> Column:
    """Return a column with each document's probability of label 1, computed from its full ``text`` only.

    Null or empty text is scored as a single one-byte word in no character class. Identical texts get the same score.
    """
    prepare_executors(docs.sparkSession)
    return arrow_udf(model.scores, "double")(sanitize_text(docs["text"]))


def fit_discriminant(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 200_000,
    pooling: float = 0.7,
    shrinkage: float = 0.2,
) -> Discriminant:
    """Fit the discriminant on a sample of at most ``max_examples`` labelled documents.

    Moments are aggregated on the executors, and only their sums are collected to the driver. ``shrinkage`` must be
    positive. If either label has no examples, the model scores every text as 1.
    """
    prepare_executors(docs.sparkSession)
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    moment_sums = (
        examples.mapInArrow(_sum_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
        .collect()
    )
    dim = len(STATISTICS) + 1
    moments = np.reshape([moment for _, moment in sorted(moment_sums)], (-1, dim, dim))
    classes = [
        _class_from_moments(class_moments)
        for class_moments in moments
        if class_moments[0, 0]
    ]
    return (
        Discriminant.regularised(classes, pooling, shrinkage)
        if len(classes) == 2
        else Discriminant()
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of ``[1, *features]`` for each batch and label."""
    for batch in batches:
        features = np.insert(_batch_statistics(batch["text"]), 0, 1, axis=1)
        features_by_label = (
            features[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        moments = np.ravel([x.T @ x for x in features_by_label])
        yield pa.record_batch(
            [np.arange(len(moments)), moments], names=["cell", "moment"]
        )


def _class_from_moments(moments: np.ndarray) -> GaussianClass:
    n_examples = moments[0, 0]
    mean = moments[0, 1:] / n_examples
    return GaussianClass(
        int(n_examples), mean, moments[1:, 1:] / n_examples - np.outer(mean, mean)
    )
