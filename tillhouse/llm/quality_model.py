"""A quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is a Gaussian with its own covariance, which suits this task because low-quality
documents vary much more than high-quality ones. The covariances are shrunk towards the pooled
covariance and towards the identity (Friedman, "Regularized discriminant analysis", 1989).
"""

import math
import operator
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_row_udf
from tillhouse.llm.corpus import project, text_bytes
from tillhouse.llm.quality_rules import SYMBOLS

# Character classes whose fractions of a text's bytes are used as features.
_CHAR_CLASSES = (ascii_uppercase, digits, SYMBOLS, "!?", ".", ",;:")
_CHAR_CLASS_LOOKUP = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    dtype=int,
)
# Additive smoothing applied before the log-odds, so that a ratio of 0 stays close to small ratios.
_RATIO_SMOOTHING = 0.02
_MIN_VARIANCE = 1e-6


def compute_text_statistics(data: bytes) -> list[float]:
    """Return log sizes and log-odds of ratios, which are closer to Gaussian than the raw values.

    The sizes are word count, bytes per word and words per line. The ratios are the fractions of
    bytes in six character classes; of distinct words, the most frequent word and consecutive
    duplicate words; and of text in duplicate lines and in lines without terminal punctuation.
    """
    words = data.split()
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    line_bytes = sum(map(len, lines))
    char_class_counts = _CHAR_CLASS_LOOKUP @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    sizes = (len(words), len(data) / n_words, len(words) / max(len(lines), 1))
    ratios = (
        *(char_class_counts / max(len(data), 1)).tolist(),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (line_bytes - sum(map(len, set(lines)))) / max(line_bytes, 1),
        sum(len(line) for line in lines if line[-1] not in b".!?") / max(line_bytes, 1),
    )
    odds = (
        (ratio + _RATIO_SMOOTHING) / (1 - ratio + _RATIO_SMOOTHING) for ratio in ratios
    )
    return [*map(math.log1p, sizes), *map(math.log, odds)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the feature vector of each full text. Null text is treated as empty."""
    return docs.withColumn(
        "statistics",
        make_row_udf(compute_text_statistics, "array<double>")(text_bytes()),
    )


@dataclass(frozen=True, eq=False)
class Gaussian:
    """A class density weighted by its prior. The covariance is factorised once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        log_scale = math.log(prior) - np.log(cholesky.diagonal()).sum()
        return cls(mean, np.linalg.inv(cholesky), log_scale)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The smoothed prior of label 1, and the Gaussians for labels 0 and 1 if both were observed."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(features), self.prior)
        log_density_bad, log_density_good = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(-np.logaddexp(0, log_density_bad - log_density_good))


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.05
) -> QualityModel:
    """Fit on all ``with_statistics`` rows whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by
    ``shrinkage`` towards the overall variances (the identity in standardised units). This keeps it
    invertible with few rows or constant features.

    Other label values, null labels and null ids are ignored. Duplicate labels count once, and
    conflicting labels count for both classes. If either class is missing, the model predicts its
    prior for every text, which is 0.5 with no labels. Only per-class sums of products are collected
    to the driver.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    moments = _compute_class_moments(doc_features, labels)
    bad_count, good_count = (
        moments[label][0, 0] if label in moments else 0 for label in (0, 1)
    )
    prior = (good_count + 1) / (bad_count + good_count + 2)
    if len(moments) < 2:
        return QualityModel(prior)

    (bad_mean, bad_cov), (good_mean, good_cov) = (
        _mean_and_covariance(moments[label]) for label in (0, 1)
    )
    pooled_cov = (bad_count * bad_cov + good_count * good_cov) / (
        bad_count + good_count
    )
    _, overall_cov = _mean_and_covariance(moments[0] + moments[1])
    shrinkage_target = np.diag(np.maximum(overall_cov.diagonal(), _MIN_VARIANCE))

    def build_regularised_gaussian(
        mean: np.ndarray, class_cov: np.ndarray, class_prior: float
    ) -> Gaussian:
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        return Gaussian.of(
            mean,
            (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target,
            class_prior,
        )

    return QualityModel(
        prior,
        (
            build_regularised_gaussian(bad_mean, bad_cov, 1 - prior),
            build_regularised_gaussian(good_mean, good_cov, prior),
        ),
    )


def score_quality(doc_features: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to the output of ``with_statistics``.

    Null and empty texts are also scored, and identical texts get identical scores. See the package
    docstring for other edge cases.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        features = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        return pa.array(model.probability(features))

    return doc_features.withColumn("score", predict_probability("statistics"))


def _compute_class_moments(
    doc_features: DataFrame, labels: DataFrame
) -> dict[int, np.ndarray]:
    """Sum the outer products of the vectors ``[1, *statistics]`` for each label."""
    valid_labels = project(
        labels, doc_id=F.col("doc_id"), label=F.col("quality").cast("double")
    )
    valid_labels = valid_labels.where("label IN (0, 1)").distinct()
    terms = [
        F.lit(1.0),
        *(F.col("statistics")[i] for i in range(len(compute_text_statistics(b"")))),
    ]
    # Decimal sums are exact, so the model doesn't depend on row order.
    products = [
        (a * b).cast("decimal(18,12)")
        for a, b in combinations_with_replacement(terms, 2)
    ]
    sums = (
        doc_features.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .select("label", F.posexplode(F.array(*products)).alias("nth", "product"))
        .groupBy("label", "nth")
        .agg(F.sum("product"))
    )
    rows, columns = np.triu_indices(len(terms))
    moments = {}
    for label, i, total in sums.collect():
        matrix = moments.setdefault(int(label), np.zeros((len(terms), len(terms))))
        matrix[rows[i], columns[i]] = matrix[columns[i], rows[i]] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalised_moments = moments / moments[0, 0]
    mean = normalised_moments[0, 1:]
    return mean, normalised_moments[1:, 1:] - np.outer(mean, mean)
