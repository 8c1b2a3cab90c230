"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` and, for the quality classifier, ``labels.parquet``. Every
query reads its whole table and returns one row per document. Large outputs are returned as digests
so that runs can be compared. Where a query is expressible in SQL, a constant holds the DuckDB
equivalent.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_bytes, sanitised_text
from tillhouse.llm.exact_dedup import find_exact_duplicates, lower_ascii
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.licences import fit_licence_model, scan_licences
from tillhouse.llm.line_dedup import remove_duplicate_lines
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.pieces import PieceModel, encode_documents
from tillhouse.llm.quality_model import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.repeats import remove_repeated_passages
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.runtime import materialise

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
REPEAT_BYTES = 200
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def build_training_mix() -> MixConfig:
    """Weight sources 3, 1, 2, ... in name order, targeting 150% of the corpus within two epochs."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return MixConfig(
        F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)],
        volume=1.5,
        max_epochs=2,
    )


def load_piece_model(spark: SparkSession, model_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from ``model_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    model_dir = model_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return PieceModel.load(spark, f"{model_dir}/{PIECE_MODEL_FILE}")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document, with all findings as JSON."""
    docs = read_documents(spark, data_dir)
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        "licence",
        F.array_join("licences", ",").alias("licences"),
        "n_paragraphs",
        F.to_json("findings").alias("findings"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and shard assignment in the training mix."""
    return plan_mix(read_documents(spark, data_dir), build_training_mix()).select(
        *("doc_id", "size", "source_size", "target", "taken"),
        *("source", "shard", "quota", "block_words"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarise each document's removed and kept bytes."""
    n_bytes = F.length(text_bytes()).cast("long")
    docs = read_documents(spark, data_dir).withColumn("n_bytes", n_bytes)
    return remove_repeated_passages(docs, window=REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest id in each group as kept."""
    digest = F.sha2(lower_ascii(sanitised_text()), 256)
    docs = read_documents(spark, data_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, normalise=lower_ascii, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component (Hamming distance <= 3)."""
    components = find_near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_BIT_DISTANCE,
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training split."""
    docs = read_documents(spark, data_dir)
    doc_features = materialise(with_statistics(docs).select("doc_id", "statistics"))
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_held_out()
    )
    return score_quality(
        doc_features, fit_quality_model(doc_features, train_labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without lines that differ from an earlier line by at most one word."""
    return remove_duplicate_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids (with EOS) and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, load_piece_model(spark), add_eos=True, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
