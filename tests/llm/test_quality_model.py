import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import queries
from tillhouse.llm.quality_model import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
    with_statistics,
)

# Synthetic positive examples, followed by shorter texts for the negative class.
TEXTS = [generate_text(40 + i, i) for i in range(30)] + [
    generate_text(25 + i, -i) for i in range(20)
]
LABELS = [(i, int(i < 30)) for i in range(50)]


def fit_and_score(spark, texts, labels, **options):
    features_df = with_statistics(documents(spark, texts))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return collect_by_doc_id(
        score_quality(features_df, fit_quality_model(features_df, labels, **options)),
        "score",
    )


def test_scores_match_reference_gaussian_posterior(spark):
    features = np.array([compute_text_statistics(text.encode()) for text in TEXTS])
    class_samples = [features[30:], features[:30]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 50
    )
    densities = []
    for samples in class_samples:
        covariance = 0.5 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov)
        covariance += 0.5 * np.diag(np.maximum(features.var(axis=0), 1e-6))
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(covariance) ** 0.5
        )

    ignored_labels = [LABELS[0], (1, None), (2, 7), (None, 0), (999, 0)]
    scores = fit_and_score(
        spark, TEXTS, LABELS + ignored_labels, pooling=0.3, shrinkage=0.5
    )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_scores_any_text_with_one_example_per_class(spark):
    texts = [generate_text(50, 1), "### $$$ " * 20, None, "", generate_text(100_000, 2)]
    good, bad, null, empty, long = fit_and_score(spark, texts, [(0, 1), (1, 0)])
    assert (
        good > 0.9 > 0.1 > bad and null == empty and 0 <= empty <= 1 and 0 <= long <= 1
    )


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.5), ([(0, 1)], 2 / 3), ([(0, 0), (0, 1)], 0.5)]
)
def test_uninformative_labels_yield_prior(spark, labels, prior):
    assert fit_and_score(spark, ["a", "a"], labels) == pytest.approx([prior] * 2)


def test_predicts_held_out_quality_without_label_leakage(spark, snapshots, tmp_path):
    labels_df = spark.read.parquet(f"{snapshots['medium']}/labels.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = queries.read_documents(spark, snapshots["medium"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores_df = queries.quality_scores(spark, str(tmp_path))
    assert_same_rows(
        scores_df, rows(queries.quality_scores(spark, snapshots["medium"]))
    )
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(F.expr("avg(int(quality = predicted))")).first()[0] > 0.95
