import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES, collect_by_doc_id, documents, generate_text
from tests.support.compare import rows
from tillhouse.llm import queries
from tillhouse.llm.language import (
    fit_language_model,
    identify_languages,
    extract_byte_ngrams,
)
from tillhouse.llm.sampling import balanced_sample

TRAINING_ROWS = [
    (i, generate_text(30, i, lang), lang)
    for i, lang in enumerate(sorted(SYLLABLES) * 8)
]


def ngrams(text):
    data = text.lower().encode()
    return {
        data[pos : pos + n] for n in range(1, 5) for pos in range(len(data) - n + 1)
    }


def reference_kernel_matrix(left_texts, right_texts):
    left = list(map(ngrams, left_texts))
    right = list(map(ngrams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, "1 2 3", "digits"),
        (91, None, "none"),
        (92, "unlabelled", None),
    ]
    return fit_language_model(
        documents(spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *invalid_rows])
    )


def test_extracts_distinct_ngrams_from_full_text():
    for text in ("", "a", "\0\0", "Abab É", "ab" * 200_000 + "xyz"):
        assert len(extract_byte_ngrams(text, 4)) == len(ngrams(text))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    _, texts, labels = zip(*TRAINING_ROWS)
    targets = np.array(labels)[:, None] == np.array(model.languages)
    dual_coefs = np.linalg.solve(
        reference_kernel_matrix(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    unseen = [generate_text(12, "new", lang) for lang in SYLLABLES]
    assert model.languages == ("de", "el", "en")
    assert model.regression(unseen) == pytest.approx(
        reference_kernel_matrix(unseen, texts) @ dual_coefs
    )


def test_texts_without_letters_are_undetermined(spark, model):
    digit_prefixed_text = "1 " * 200_000 + generate_text(20, 1, "el")
    texts = [
        None,
        "",
        "12 ² !",
        generate_text(20, "new", "de").upper(),
        digit_prefixed_text,
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, [*texts, "語"]), model),
        "lang_pred",
        "score",
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:5]] == ["de", "el"]
    assert predictions[5][0] in model.languages and predictions[5][1] < 0.1


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some text", None)])
    assert collect_by_doc_id(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    langs = ["en"] * 2000 + ["de"] * 300 + ["el"] * 3
    docs = documents(spark, [(i, f"text {i}", lang) for i, lang in enumerate(langs)])
    sample_df = balanced_sample(docs, F.col("lang"), 200, seed=0)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert sum(counts.values()) == 200 and counts["el"] == 3 and 75 < counts["de"] < 125
    assert rows(
        balanced_sample(docs.repartition(5), F.col("lang"), 200, seed=0)
    ) == rows(sample_df)


def test_predicts_held_out_languages_without_label_leakage(spark, snapshots, tmp_path):
    docs = queries.read_documents(spark, snapshots["medium"])
    masked_df = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.language_id(spark, str(tmp_path))
    assert rows(predictions_df) == rows(queries.language_id(spark, snapshots["medium"]))
    held_out_df = predictions_df.where("held_out").join(docs, "doc_id")
    assert held_out_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.97
