"""Build a cleaned, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and update ``n_chars`` when the text changes. The first stage
drops null and empty texts, the third collapses duplicate rows, and empty input yields empty output.
Extra columns pass through unchanged, regardless of name, until the last stage adds its own.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    with_passthrough_columns,
    restore_passthrough_columns,
)
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.pieces import encode_documents
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.workspace import Workspace
from tillhouse.runtime import new_scratch_dir


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _apply_text_operator(docs, lambda df: apply_quality_rules(df).where("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines and drop documents left with no words as a result."""
    keep_condition = (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _apply_text_operator(
        docs, lambda df: remove_duplicate_lines(df).where(keep_condition)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_BIT_DISTANCE
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source reaches its target share of words."""
    return _apply_text_operator(
        docs, lambda df: mix_documents(df, queries.build_training_mix()), "source"
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with EOS-terminated token ``ids``, ``decoded`` text and ``n_tokens``."""
    encoded_df = encode_documents(
        docs, queries.load_piece_model(spark), add_eos=True, with_decoded=True
    )
    return encoded_df.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", resample_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materialising each stage's output as Parquet.

    Outputs are written to the shared directory. Only the final output is retained, and the returned
    DataFrame reads from it.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    output_path = new_scratch_dir(spark)
    with Workspace() as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply ``operator`` and return the resulting rows and text with the schema of ``docs``."""
    result_df = operator(
        with_passthrough_columns(
            docs, **{name: F.col(name) for name in ("doc_id", "text", *input_cols)}
        )
    )
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return restore_passthrough_columns(result_df, docs, "text", **length_cols)
