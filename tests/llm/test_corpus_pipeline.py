import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.llm.test_odd_input import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.support.compare import rows
from tillhouse.runtime import run_in_parallel

STAGES = dict(corpus_pipeline.STAGES)
# Document IDs that each stage retains from EDGE_CASE_ROWS.
EXPECTED_DOC_IDS = {
    "quality_rules": [None, -(2**63), 3, 2**63 - 1],
    "line_dedup": [None, -(2**63), 1, 2, 3, 2**63 - 1],
    "simhash_near_dedup": [-(2**63), 1, 3, 2**63 - 1],
    "source_mixing": [None, -(2**63), 3, 2**63 - 1],
    "sentencepiece": [None, -(2**63), 1, 2, 3, 2**63 - 1],
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    extra_cols = (
        *CONFLICTING_COLUMNS,
        "kept",
        "n_words",
        "removed_lines",
        "shard",
        "fingerprint",
    )
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {column: F.lit(column) for column in extra_cols}
    )
    result_df, empty_df = run_in_parallel(
        spark,
        lambda: STAGES[name](spark, docs, ""),
        lambda: STAGES[name](spark, docs.limit(0), ""),
    )
    retained_df = result_df.select(
        "doc_id", *(f"`{column}`" for column in extra_cols)
    ).distinct()
    assert rows(retained_df) == [
        (doc_id, *extra_cols) for doc_id in EXPECTED_DOC_IDS[name]
    ]
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize("name", ["line_dedup", "simhash_near_dedup"])
def test_dedup_prefers_max_id_over_null_id(spark, name):
    texts = [generate_text(60, seed) for seed in range(20)]
    max_id = 2**63 - 1
    docs = documents(
        spark, [(doc_id, text) for text in texts for doc_id in (None, max_id)]
    )
    deduped_df = STAGES[name](spark, docs, "").select("doc_id", "text")
    assert rows(deduped_df) == [(max_id, text) for text in sorted(texts)]


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    first = generate_text(300, 1)
    second = generate_text(100, 2)
    footer = generate_text(12, 3)
    texts = [
        f"Home | Shop | Help\n{first}",
        f"{second}\n{footer}",
        f"{second}\n{footer} more",
        first.upper(),
        "spam$$$ " * 50,
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_texts = {0: first, 1: f"{second}\n{footer}"}
    assert set(expected_texts.items()) <= {(row.doc_id, row.decoded) for row in result}
    assert sum(len(row.decoded.split()) for row in result) == pytest.approx(
        1.5 * 412, rel=0.01
    )
    for row in result:
        assert row.decoded in expected_texts[row.doc_id] and row.n_chars == len(
            row.decoded
        )
        assert row.ids[-1] == 2 and row.n_tokens == len(row.ids)
