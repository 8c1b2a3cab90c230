"""Contract tests for all operators: nulls, duplicates, passthrough columns and empty input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support.compare import rows
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.licences import fit_licence_model, scan_licences
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.mixing import MixConfig, mix_documents
from tillhouse.llm.pieces import encode_documents
from tillhouse.llm.quality_model import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.runtime import run_in_parallel

EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, generate_text(60, 1), "en", None),
    (1, "", None, "web"),
    (2, " \n\t\n", "en", "web"),
    (3, generate_text(60, 2), "en", "web"),
    (3, generate_text(60, 2), "en", "web"),
    (3, generate_text(60, 3, "de"), "de", "books"),
    (2**63 - 1, generate_text(60, 1), "en", ""),
    (-(2**63), generate_text(150_000, 4), "en", "web"),
]
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "digest",
        "data",
        "whole",
        "lines",
        "hash",
        "count",
        "size",
        "copies",
        "label",
    ),
    *(
        "removed",
        "spans",
        "rare",
        "packed",
        "result",
        "keeper",
        "name",
        "_input0",
        "a.b",
        "c d",
    ),
)


def fit_and_score_quality(docs):
    features_df = with_statistics(docs)
    labels_df = docs.sparkSession.createDataFrame(
        [(1, 0), (3, 1)], "doc_id long, quality int"
    )
    return score_quality(features_df, fit_quality_model(features_df, labels_df))


OPERATORS = {
    "licence": lambda docs: scan_licences(
        docs, fit_licence_model(docs, examples_per_family=40)
    ),
    "base_failed": apply_quality_rules,
    "kept_bytes": remove_repeated_passages,
    "lang_pred": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "group_size": find_exact_duplicates,
    "fingerprint": find_near_duplicates,
    "score": fit_and_score_quality,
    "removed_lines": remove_duplicate_lines,
    "ids": lambda docs: encode_documents(
        docs, queries.load_piece_model(docs.sparkSession)
    ),
    "shard": lambda docs: mix_documents(docs, MixConfig(F.col("source_size"))),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_edge_case_rows_and_columns_and_handles_empty_input(
    spark, result
):
    # These bytes are intentionally invalid UTF-8.
    corrupt_df = documents(spark, [(4, "")]).withColumn(
        "text", F.lit(b"a\xff\xc3").cast("string")
    )
    docs = documents(spark, EDGE_CASE_ROWS).union(corrupt_df).coalesce(2)
    docs = docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, result.upper())}
    )
    operator = OPERATORS[result]
    actual_df, empty_df = run_in_parallel(
        spark, lambda: operator(docs), lambda: operator(docs.limit(0))
    )

    expected_df = docs.where(F.col("text").rlike(r"\S")) if result == "shard" else docs
    passthrough_cols = [
        "doc_id",
        "lang",
        "source",
        *(f"`{name}`" for name in CONFLICTING_COLUMNS),
    ]
    actual_rows = rows(actual_df.select(*passthrough_cols, F.isnotnull(result)))
    assert actual_rows == rows(expected_df.select(*passthrough_cols, F.lit(True)))
    assert [name for name in actual_df.columns if name.lower() == result] == [result]
    assert empty_df.collect() == [] and empty_df.dtypes == actual_df.dtypes
