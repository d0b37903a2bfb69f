"""A text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over 12 language-independent features. Good text forms a tight cluster
surrounded by poor text, so the classes need a quadratic rather than a linear decision boundary.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.arrays import to_list_array, sizes_to_segment_ids
from cartpulse.llm.frames import select_binary_labels, make_text_udf, select_texts
from cartpulse.llm.texts import concat_utf8, shingles, to_sorted_sets, split_words
from cartpulse.operators.joins import lookup_join

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "line_breaks",
    "short_words",
    "symbol_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
)

# Smooth with a pseudocount of plain words so that one symbol cannot dominate a very short text.
_PRIOR_WORDS, _PRIOR_WORD_LENGTH = 4, 5

_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _LINE_BREAK, _UNCOUNTED = _KINDS = range(7)


def _classify_byte(byte: int) -> int:
    """Return the character class of a UTF-8 byte. A non-ASCII character counts as one letter."""
    if byte > 127:
        return _LETTER if byte >= 0xC0 else _UNCOUNTED
    character = bytes([byte])
    checks = {
        _LETTER: character.islower(),
        _CAPITAL: character.isupper(),
        _DIGIT: character.isdigit(),
        _STOP: character in b".,",
        _LINE_BREAK: character == b"\n",
        _UNCOUNTED: character.isspace(),
    }
    return next(
        (byte_class for byte_class, matches in checks.items() if matches), _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text: logarithms of sizes and square roots of ratios.

    Both transforms bring the features closer to a normal distribution.
    """
    data, offsets = concat_utf8(texts, b" ")
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    bin_ids = sizes_to_segment_ids(np.diff(offsets)) * len(_KINDS) + byte_classes
    class_counts = (
        np.bincount(bin_ids, minlength=len(texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    char_counts = (
        class_counts[:_LINE_BREAK].sum(axis=0) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    )

    words = split_words(texts)
    hashes = words.hashes()
    text_ids = sizes_to_segment_ids(words.counts)
    word_counts = words.counts + _PRIOR_WORDS

    def word_ratio(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=len(texts)) / word_counts

    def repetition_ratio(width: int) -> np.ndarray:
        ngrams, sizes = shingles(hashes, words.counts, width)
        return (
            sizes - to_sorted_sets(ngrams, sizes).value_lengths().to_numpy()
        ) / word_counts

    ratios = [
        *class_counts[[_CAPITAL, _DIGIT, _STOP, _SYMBOL]] / char_counts,
        class_counts[_LINE_BREAK] / (class_counts[_LINE_BREAK] + word_counts),
        word_ratio(
            text_ids[
                (words.ends - words.starts <= 3)
                & (byte_classes[words.starts] <= _CAPITAL)
            ]
        ),
        word_ratio(text_ids[byte_classes[words.ends - 1] == _SYMBOL]),
        word_ratio(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        repetition_ratio(1),
        repetition_ratio(3),
    ]
    return np.column_stack(
        [np.log(word_counts), np.log(char_counts / word_counts), *np.sqrt(ratios)]
    )


class Gaussian(NamedTuple):
    """A class-conditional Gaussian.

    `whitening` is the precomputed inverse of the covariance's Cholesky factor.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian from a class's mean, covariance and prior probability."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant, using the Mahalanobis distance."""
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return self.log_weight - (whitened**2).sum(axis=1) / 2


class QualityModel(NamedTuple):
    """A fitted quadratic discriminant with one Gaussian per quality class."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. Null is treated as empty."""
        return make_text_udf(
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
        )(text)


def fit_discriminant(moments: np.ndarray, pooling: float, ridge: float) -> QualityModel:
    """Fit the model from each class's sum of outer products of (1, features).

    Each class covariance is shrunk by `pooling` towards the pooled within-class covariance, and
    then by `ridge` towards the feature variances over all documents.
    """
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian.of(zero_mean, identity, prior) for prior in priors)
        )

    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = map(np.array, zip(*map(mean_and_covariance, moments)))
    pooled = np.average(covariances, axis=0, weights=counts)
    # The floor gives a feature that was constant in training the same variance in both classes.
    ridge_target = np.diag(
        mean_and_covariance(moments.sum(axis=0))[1].diagonal() + 1e-4
    )
    shrunk = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * ridge_target
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.03
) -> QualityModel:
    """Fit a model on all documents that `labels` (doc_id, quality) marks as 1 (good) or 0 (poor).

    Moments are aggregated in Spark, so only two small matrices are collected. Null ids and other
    label values are ignored, duplicate labels count once, and conflicting labels count for both
    classes. If either class is empty, every text scores the smoothed prior of the good class, which
    is 0.5 when there are no labelled documents.
    """

    def compute_design_matrix(texts: pa.Array) -> pa.Array:
        matrix = np.column_stack([np.ones(len(texts)), compute_text_statistics(texts)])
        return to_list_array(matrix.ravel(), np.full(len(texts), matrix.shape[1]))

    features = select_texts(docs).select(
        "doc_id",
        make_text_udf(compute_design_matrix, "array<double>")("text").alias("x"),
    )
    labelled = lookup_join(
        features, select_binary_labels(labels, "quality"), ["doc_id"], "inner"
    )
    size = len(STATISTICS) + 1
    products = (
        f"sum(x[{i}] * x[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    moments, (rows, columns) = np.zeros((2, size, size)), np.triu_indices(size)
    for label, *sums in labelled.groupBy("label").agg(*map(F.expr, products)).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return fit_discriminant(moments, pooling, ridge)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all columns.

    Each row is scored on its text alone, regardless of its id or any duplicates.
    """
    return docs.filter(model.score("text") >= threshold)
