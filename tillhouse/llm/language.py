"""Language identification with string kernels.

The blended-spectrum presence kernel counts the byte n-grams, up to a maximum length, that two texts
share, normalised so that a text's self-similarity is 1 (Ionescu, Popescu and Cahill, "Can
characters reveal your native language?", 2014). Each text is represented by its kernel values
against a small set of landmark texts (Williams and Seeger, "Using the Nyström method to speed up
kernel machines", 2001) and classified with one-vs-rest ridge regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_sliced_udf, run_start_mask
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    expand_struct_once,
    restore_passthrough_columns,
    sanitised_text,
)
from tillhouse.llm.sampling import balanced_sample

UNDETERMINED = "und"
_BYTES_PER_BATCH = 1 << 18
_TEXTS_PER_BATCH = 128
_NGRAMS_PER_BATCH = 1 << 14


def extract_byte_ngrams(text: str, max_ngram: int) -> np.ndarray:
    """Return the distinct UTF-8 byte n-grams of the lower-cased text as sorted integers.

    Each n-gram is padded to eight bytes with 0xFF, which never occurs in UTF-8, so none collide.
    """
    data = text.lower().encode()
    byte_windows = np.ndarray(len(data), ">u8", data + b"\xff" * 8, strides=1)
    pad_masks = np.array(
        [2 ** (64 - 8 * n) - 1 for n in range(1, max_ngram + 1)], dtype=np.uint64
    )
    ngrams = np.empty(0, dtype=np.uint64)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        longest_ngrams = _deduplicate_sorted(
            byte_windows[start : start + _BYTES_PER_BATCH] | pad_masks[-1]
        )
        ngrams = _deduplicate_sorted(
            np.append(ngrams, pad_masks[:, None] | longest_ngrams)
        )
    return ngrams


@dataclass(frozen=True, eq=False)
class KernelMap:
    """Maps texts to linear combinations of their kernel values against the landmarks.

    The kernel is a dot product of normalised presence vectors, so a batch of texts needs only one
    matrix product: its presence matrix times ``matrix``, which has one row per landmark n-gram in
    ``ngrams``.
    """

    max_ngram: int
    ngrams: np.ndarray
    matrix: np.ndarray

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        starts = range(0, len(texts), _TEXTS_PER_BATCH)
        return np.vstack(
            [self._product(texts[start : start + _TEXTS_PER_BATCH]) for start in starts]
        )

    def _product(self, texts: Sequence[str]) -> np.ndarray:
        text_ngrams = [extract_byte_ngrams(text, self.max_ngram) for text in texts]
        ngram_counts = np.array([len(ngrams) for ngrams in text_ngrams])
        batch_ngrams = np.concatenate(text_ngrams)
        columns = np.searchsorted(self.ngrams[:-1], batch_ngrams)
        is_known = self.ngrams[columns] == batch_ngrams
        rows = np.repeat(np.arange(len(texts)), ngram_counts)[is_known]
        columns = columns[is_known]

        # Allocate columns only for the n-grams that occur in this batch.
        is_used = np.bincount(columns) > 0
        used_indices = np.flatnonzero(is_used)
        presence = np.zeros((len(texts), len(used_indices)), dtype=bool)
        presence[rows, (np.cumsum(is_used) - 1)[columns]] = True
        dtype = np.result_type(self.matrix, np.float32)
        product = np.zeros((len(texts), self.matrix.shape[1]))
        for start in range(0, len(used_indices), _NGRAMS_PER_BATCH):
            chunk = slice(start, start + _NGRAMS_PER_BATCH)
            weights = self.matrix[used_indices[chunk]].astype(dtype)
            product += presence[:, chunk].astype(dtype) @ weights
        return product / np.sqrt(np.maximum(ngram_counts, 1))[:, None]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier with one ``regression`` output per entry in ``languages``."""

    languages: tuple[str, ...] = ()
    regression: KernelMap | None = None

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        if self.regression is None:
            return [(UNDETERMINED, 0.0)] * len(texts)
        # Round off floating-point noise, since summation order depends on the rest of the batch.
        outputs = self.regression(texts).round(9)
        best_indices = outputs.argmax(axis=1)
        scores = outputs.max(axis=1).clip(0, 1)
        return [
            (
                (self.languages[index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, index, score in zip(texts, best_indices, scores)
        ]


def fit_language_model(
    docs: DataFrame,
    *,
    max_ngram: int = 4,
    landmarks: int = 256,
    landmark_chars: int = 4096,
    ridge: float = 0.01,
    sample_size: int = 8000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a ``lang`` classifier on a language-balanced sample of up to ``sample_size`` full texts.

    Rows with no ``lang`` or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model always predicts ``und``. The ``landmarks`` are selected round-robin across
    languages, preferring texts of at most ``landmark_chars`` characters. Longer landmarks are
    cropped to that length to bound the model size.
    """
    if not 1 <= max_ngram <= 8 or landmarks < 1 or ridge <= 0:
        raise ValueError(
            "max_ngram must be from 1 to 8, and landmarks and ridge positive"
        )
    docs_with_letters = docs.where(sanitised_text().rlike(r"\p{L}"))
    sample = balanced_sample(
        docs_with_letters, F.col("lang").cast("string"), sample_size, seed
    )
    landmark_ngrams = [
        extract_byte_ngrams(text, max_ngram)
        for text in _select_landmarks(sample, landmarks, landmark_chars)
    ]
    if not landmark_ngrams:
        return LanguageModel()

    ngrams = _deduplicate_sorted(np.concatenate(landmark_ngrams))
    ngram_indices = [
        np.searchsorted(ngrams, text_ngrams) for text_ngrams in landmark_ngrams
    ]
    presence = np.zeros((len(ngrams), len(landmark_ngrams)), dtype=bool)
    for landmark, rows in enumerate(ngram_indices):
        presence[rows, landmark] = True
    scale = 1 / np.sqrt(presence.sum(axis=0))
    landmark_kernel = np.outer(scale, scale) * [
        presence[rows].sum(axis=0) for rows in ngram_indices
    ]

    labels, overlaps = _compute_sample_kernels(
        sample, KernelMap(max_ngram, ngrams, presence)
    )
    languages = sorted(set(labels))
    targets = np.array(labels, dtype=object)[:, None] == np.array(
        languages, dtype=object
    )
    dual_coefficients = _fit_nystrom_ridge(
        landmark_kernel, overlaps * scale, targets, ridge
    )

    # Precompute per-n-gram weights to avoid applying the landmark coefficients in every batch.
    weights = np.zeros((len(ngrams), len(languages)))
    for rows, coefficients in zip(ngram_indices, dual_coefficients * scale[:, None]):
        weights[rows] += coefficients
    return LanguageModel(tuple(languages), KernelMap(max_ngram, ngrams, weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the regression output clipped to [0, 1].

    Reads only the text and requires no shuffle. Texts that are null, empty or contain no letters
    get ``und`` with score 0. Ties go to the first language by name. See the package docstring for
    other edge cases.
    """
    predict_udf = make_sliced_udf(
        lambda texts: model.predict(texts.to_pylist()), "lang_pred string, score double"
    )
    predictions = with_passthrough_columns(docs, whole=sanitised_text()).select(
        "*", expand_struct_once(predict_udf("whole"))
    )
    return restore_passthrough_columns(predictions, docs, "lang_pred", "score")


def _select_landmarks(sample: DataFrame, count: int, max_chars: int) -> list[str]:
    excess_chars = F.greatest(F.length("text") - max_chars, F.lit(0))
    rank_in_label = F.row_number().over(
        Window.partitionBy("label").orderBy("excess", "priority", *DOC_KEY_COLUMNS)
    )
    candidates = sample.select(
        *DOC_KEY_COLUMNS, "label", "priority", excess_chars.alias("excess")
    )
    selected = (
        candidates.withColumn("turn", rank_in_label)
        .orderBy("turn", "label")
        .limit(count)
    )
    middle_passage = F.substr(
        "text", (excess_chars / 2).cast("int") + 1, F.lit(max_chars)
    )
    passages = sample.join(F.broadcast(selected), DOC_KEY_COLUMNS, "left_semi").select(
        middle_passage
    )
    return sorted(passage for (passage,) in passages.collect())


def _compute_sample_kernels(
    sample: DataFrame, kernel_map: KernelMap
) -> tuple[list[str], np.ndarray]:
    """Apply ``kernel_map`` to the sample on the executors and collect the labels and kernel rows."""
    kernel_udf = make_sliced_udf(
        lambda texts: list(kernel_map(texts.to_pylist())), "array<double>"
    )
    table = sample.select(
        *DOC_KEY_COLUMNS, "label", kernel_udf("text").alias("row")
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    kernel_values = table["row"].combine_chunks().flatten().to_numpy()
    return table["label"].to_pylist(), kernel_values.reshape(len(table), -1)


def _fit_nystrom_ridge(
    landmark_kernel: np.ndarray,
    sample_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit a ridge regression on whitened kernel features and return the landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = sample_kernel @ whitening
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(gram, features.T @ targets)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
