"""Licence notice detection with a paragraph classifier.

A multinomial logistic regression on binary word unigram and bigram features predicts each
paragraph's licence family, or ``unknown``. Families are trained on augmented templates, and
``unknown`` on hard negatives and paragraphs sampled from the corpus. The temperature and the
``unknown`` logit offset are calibrated on held-out examples (Guo et al., "On calibration of modern
neural networks", 2017). A prediction is confirmed only if it matches a template of that family.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, cycle, islice, pairwise, product
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_row_udf
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    expand_struct_once,
    restore_passthrough_columns,
    text_bytes,
)
from tillhouse.llm.licence_templates import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
    UNSEEN_NAME,
)
from tillhouse.llm.sampling import balanced_sample

UNKNOWN = "unknown"
Features = frozenset[int]

# Split at blank lines and after sentence-ending lines, so wrapped lines stay in one paragraph.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_EXCERPT_WORDS = 10
_MAX_NOISE_WORDS = 40
# Oversample hard negatives by this factor relative to one family, because they are more diverse.
_HARD_NEGATIVE_WEIGHT = 3
_FINDING_SCHEMA = (
    "struct<start: long, stop: long, family: string, probability: double, similarity: double, "
    "confirmed: boolean>"
)


def find_paragraph_spans(data: bytes) -> list[tuple[int, int]]:
    """Return the half-open byte ranges of the non-blank paragraphs."""
    boundaries = [
        offset
        for separator in _PARAGRAPH_BREAK.finditer(data)
        for offset in separator.span()
    ]
    spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(data)])
    return [(start, stop) for start, stop in spans if data[start:stop].strip()]


class Vocabulary:
    """Indexes the unigrams and bigrams in ``templates``, notice boilerplate and hard negatives."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.numbers: dict[bytes | tuple[bytes, bytes], int] = {}
        for text in chain(
            *templates.values(), NOTICE_PREFIXES, NOTICE_SUFFIXES, HARD_NEGATIVES
        ):
            words = _words(text.encode())
            for ngram in chain(words, pairwise(words)):
                if UNSEEN_NAME.encode() not in ngram:
                    self.numbers.setdefault(ngram, len(self.numbers))
        self._known = frozenset(self.numbers)
        self._template_pairs = {
            family: [
                {self.numbers[bigram] for bigram in pairwise(_words(t.encode()))}
                for t in texts
            ]
            for family, texts in templates.items()
        }
        if not templates or not all(
            bigram_sets and all(bigram_sets)
            for bigram_sets in self._template_pairs.values()
        ):
            raise ValueError("Every family needs templates, each of at least two words")

    def features(self, words: list[bytes]) -> Features:
        known_ngrams = self._known.intersection(chain(words, pairwise(words)))
        return frozenset(map(self.numbers.get, known_ngrams))

    def similarity(self, features: Features, family: str) -> float:
        """Return the highest fraction of any ``family`` template's bigrams found in ``features``."""
        return max(
            len(bigrams & features) / len(bigrams)
            for bigrams in self._template_pairs[family]
        )


@dataclass(frozen=True, eq=False)
class LicenceModel:
    """A linear classifier with ``weights`` of shape (n-grams, classes). Class 0 is ``unknown``."""

    vocabulary: Vocabulary
    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, examples: Sequence[Features]) -> np.ndarray:
        weight_sums = [
            self.weights[sorted(features)].sum(axis=0) for features in examples
        ]
        return np.reshape(weight_sums, (len(examples), len(self.classes))) + self.bias

    def scan(
        self, data: bytes, min_probability: float, min_similarity: float
    ) -> tuple[int, list]:
        """Return the paragraph count and a finding for each paragraph not labelled ``unknown``."""
        spans = find_paragraph_spans(data)
        examples = [
            self.vocabulary.features(_words(data[start:stop])) for start, stop in spans
        ]
        probabilities = np.exp(_log_softmax(self.logits(examples)))
        findings = []
        for index in np.flatnonzero(probabilities.argmax(axis=1)):
            family = self.classes[probabilities[index].argmax()]
            probability = round(float(probabilities[index].max()), 6)
            similarity = self.vocabulary.similarity(examples[index], family)
            confirmed = probability >= min_probability and similarity >= min_similarity
            findings.append((*spans[index], family, probability, similarity, confirmed))
        return len(spans), findings


def fit_licence_model(
    docs: DataFrame,
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_size: int = 2000,
    examples_per_family: int = 400,
    seed: int = 0,
) -> LicenceModel:
    """Train on ``templates`` and on one paragraph from each of at most ``sample_size`` documents.

    Sampled paragraphs that fully match a template are dropped, and the rest are labelled
    ``unknown``. Only their in-vocabulary n-grams are collected to the driver. If ``docs`` is empty,
    ``unknown`` is trained on hard negatives alone. 20% of the examples are held out for calibration.
    """
    vocabulary = Vocabulary(templates)
    classes = (UNKNOWN, *templates)
    background = [
        features
        for features in _sample_paragraphs(docs, vocabulary, sample_size, seed)
        if all(vocabulary.similarity(features, family) < 1 for family in templates)
    ] or [frozenset()]
    rng = random.Random(seed)
    examples = [(0, features) for features in background]
    examples += _generate_augmented_examples(
        vocabulary, templates, background, examples_per_family, rng
    )
    rng.shuffle(examples)
    calibration_set = examples[: len(examples) // 5]
    training_set = examples[len(examples) // 5 :]
    weights, bias = _fit_logistic_regression(
        docs.sparkSession, training_set, len(vocabulary.numbers), len(classes)
    )
    return _calibrate_model(
        LicenceModel(vocabulary, classes, weights, bias), calibration_set
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Classify all paragraphs; add ``n_paragraphs``, ``findings``, ``licences`` and ``licence``.

    Each paragraph classified as a licence family produces a finding with its UTF-8 byte range,
    ``family``, ``probability`` and ``similarity`` to the family's closest template. The finding is
    ``confirmed`` if both scores meet their thresholds. ``licences`` lists the confirmed families,
    sorted by name. ``licence`` is the family of the most probable confirmed finding (the earliest
    on ties), or ``unknown`` if there is none.

    Null, empty and blank texts have no paragraphs. Requires no shuffle. See the package docstring
    for other edge cases.
    """
    scan_udf = make_row_udf(
        lambda data: model.scan(data, min_probability, min_similarity),
        f"n_paragraphs long, findings array<{_FINDING_SCHEMA}>",
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    best_position = F.array_position(
        confirmed["probability"], F.array_max(confirmed["probability"])
    )
    return restore_passthrough_columns(
        with_passthrough_columns(docs, data=text_bytes()).select(
            "*", expand_struct_once(scan_udf("data"))
        ),
        docs,
        "n_paragraphs",
        "findings",
        licences=F.sort_array(F.array_distinct(confirmed["family"])),
        licence=F.coalesce(
            F.get(confirmed["family"], best_position.cast("int") - 1), F.lit(UNKNOWN)
        ),
    )


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALISATION_TABLE).replace(b"licenc", b"licens").split()


def _sample_paragraphs(
    docs: DataFrame, vocabulary: Vocabulary, sample_size: int, seed: int
) -> list[Features]:
    def sample_paragraph_features(data: bytes) -> list[int]:
        spans = find_paragraph_spans(data) or [(0, 0)]
        start, stop = spans[crc32(data) % len(spans)]
        return list(vocabulary.features(_words(data[start:stop])))

    sample = balanced_sample(docs, F.lit(UNKNOWN), sample_size, seed)
    features_df = sample.select(
        *DOC_KEY_COLUMNS,
        make_row_udf(sample_paragraph_features, "array<int>")(text_bytes()),
    )
    return [frozenset(features) for *_, features in sorted(features_df.collect())]


def _generate_augmented_examples(
    vocabulary: Vocabulary,
    templates: Mapping[str, Sequence[str]],
    background: Sequence[Features],
    examples_per_family: int,
    rng: random.Random,
) -> Iterator[tuple[int, Features]]:
    """Yield labelled templates and hard negatives, augmented with random prefixes and suffixes.

    About half also get background features and noise words, so that the model doesn't rely on a
    single word such as "free".
    """
    unigram_ids = [
        index for ngram, index in vocabulary.numbers.items() if isinstance(ngram, bytes)
    ]
    for label, texts in enumerate([(*HARD_NEGATIVES, ""), *templates.values()]):
        variants = [
            words for text in texts for words in _with_excerpts(_words(text.encode()))
        ]
        rng.shuffle(variants)
        for words in islice(
            cycle(variants),
            examples_per_family * (1 if label else _HARD_NEGATIVE_WEIGHT),
        ):
            prefix, suffix = (
                _words(rng.choice(phrases).encode())
                for phrases in (NOTICE_PREFIXES, NOTICE_SUFFIXES)
            )
            features = vocabulary.features([*prefix, *words, *suffix])
            if rng.random() < 0.5:
                noise_ids = rng.sample(unigram_ids, rng.randrange(_MAX_NOISE_WORDS))
                features = features.union(rng.choice(background), noise_ids)
            yield label, features


def _with_excerpts(words: list[bytes]) -> list[list[bytes]]:
    """Return the passage plus sliding-window excerpts, so that partial notices are recognised."""
    starts = range(0, len(words) - _EXCERPT_WORDS, 2)
    return [words, *(words[start : start + _EXCERPT_WORDS] for start in starts)]


def _fit_logistic_regression(
    spark: SparkSession,
    examples: list[tuple[int, Features]],
    n_features: int,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (
            float(label),
            Vectors.sparse(n_features, sorted(features), [1.0] * len(features)),
        )
        for label, features in examples
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    # The training set is bounded, so use one partition to keep the sums and the model deterministic.
    training_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    ).fit(training_df.withMetadata("label", label_metadata))
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()


def _calibrate_model(
    model: LicenceModel, examples: list[tuple[int, Features]]
) -> LicenceModel:
    """Calibrate the model by grid-searching the temperature and ``unknown`` offset on ``examples``."""
    labels, features = zip(*examples)
    logits = model.logits(features)
    unknown_mask = np.eye(len(model.classes))[0]
    # Smooth the labels as in Platt scaling, so that the optimum stays finite for a perfect fit.
    smoothing = 1 / (np.bincount(labels)[list(labels), None] + 2)
    targets = (1 - smoothing) * np.eye(len(model.classes))[
        list(labels)
    ] + smoothing / len(model.classes)

    def loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        return -(
            targets * _log_softmax(logits / temperature + offset * unknown_mask)
        ).sum()

    temperature, offset = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss
    )
    bias = model.bias / temperature + offset * unknown_mask
    return LicenceModel(
        model.vocabulary, model.classes, model.weights / temperature, bias
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
