"""Exact deduplication: group documents by a 128-bit content hash, then verify byte by byte."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    project,
    restore_passthrough_columns,
    row_key,
    sanitised_text,
)
from tillhouse.llm.workspace import Workspace


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group texts that match after ``normalise`` and add ``keep_id``, ``group_size`` and ``kept``.

    ``keep`` selects whether each group keeps the row with the smallest or largest id. A null id is
    kept only if the group has no other id. Null text is treated as empty. Rows with the same id and
    text each count towards the group size and get the same result. See the package docstring for
    other edge cases.

    Texts that share a hash are regrouped by their bytes, so hash collisions never merge them. Both
    aggregations reduce large duplicate groups before the shuffle. No Python runs on executors.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = normalise(F.col("text")).cast("binary").alias("content")
    id_order = F.col("id") if keep == "smallest" else F.bitwise_not("id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("last"), id_order.alias("id"), "digest", "doc_id"
    )
    texts = project(
        docs, **row_key(), doc_id=F.col("doc_id").cast("long"), text=sanitised_text()
    )

    with Workspace() as workspace:
        doc_hashes = workspace.store(
            texts.select(*DOC_KEY_COLUMNS, content_hash(content).alias("hash"))
        )
        duplicate_hashes = workspace.store(
            doc_hashes.groupBy("hash").count().where("count > 1")
        )
        candidates = workspace.store(
            doc_hashes.join(duplicate_hashes, "hash", "left_semi").distinct()
        )
        # Avoid broadcasting the candidates, which grow with the corpus, and avoid sorting the texts.
        candidate_texts = texts.join(candidates.hint("shuffle_hash"), DOC_KEY_COLUMNS)
        members = workspace.store(
            candidate_texts.select(
                *DOC_KEY_COLUMNS, "hash", content, sort_key.alias("preference")
            )
        )
        groups = workspace.store(
            members.groupBy("hash", "content").agg(
                F.min("preference").alias("keeper"), F.count("*").alias("members")
            )
        )
        dedup_results = workspace.keep(
            members.join(groups, ["hash", "content"])
            .selectExpr(
                *DOC_KEY_COLUMNS,
                "keeper.doc_id AS keeper",
                "members",
                "preference = keeper AS stays",
            )
            .distinct()
        )

    annotated_docs = with_passthrough_columns(
        docs, **row_key(), own_id=F.col("doc_id")
    ).join(dedup_results, DOC_KEY_COLUMNS, "left")
    return restore_passthrough_columns(
        annotated_docs,
        docs,
        keep_id=F.coalesce("keeper", "own_id"),
        group_size=F.coalesce("members", F.lit(1)),
        kept=F.coalesce("stays", F.lit(True)),
    )
