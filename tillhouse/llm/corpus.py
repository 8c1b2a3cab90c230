"""Column helpers for corpus text, word counts, document keys and passthrough columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ["id", "digest"]
_MAX_ID = 2**63 - 1


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_bytes() -> Column:
    """Return ``sanitised_text`` cast to binary."""
    return sanitised_text().cast("binary")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key(*extra_columns: Column) -> dict[str, Column]:
    """Return expressions for ``DOC_KEY_COLUMNS``, which are never null and sort documents by id.

    This is the join key between results and documents. It includes a hash of the text and any
    ``extra_columns``, so rows with null or duplicate ids don't receive each other's results. A null
    id maps to the maximum ``id``, where the sign of the hash breaks the tie so that it sorts last.
    """
    doc_id = F.col("doc_id").cast("long")
    row_hash = F.xxhash64(F.isnull(doc_id), sanitised_text(), *extra_columns)
    digest = (
        F.when(F.isnull(doc_id), row_hash.bitwiseAND(_MAX_ID))
        .when(doc_id == _MAX_ID, row_hash.bitwiseOR(~_MAX_ID))
        .otherwise(row_hash)
    )
    return {"id": F.coalesce(doc_id, F.lit(_MAX_ID)), "digest": digest}


def project(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the given ``columns``, aliased to their keyword names."""
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def with_passthrough_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns``, followed by the columns of ``docs`` renamed to avoid name collisions."""
    passthrough_names = map(_passthrough_column_name, range(len(docs.columns)))
    return docs.select(*columns.values(), "*").toDF(*columns, *passthrough_names)


def restore_passthrough_columns(
    working_df: DataFrame, docs: DataFrame, *names: str, **derived: Column
) -> DataFrame:
    """Restore the ``docs`` columns renamed by ``with_passthrough_columns`` and add the results.

    The result columns are ``names`` from ``working_df`` plus the ``derived`` expressions. Each
    replaces the input column of the same name, or is appended after the input columns.
    """
    results = {name: F.col(name) for name in names} | derived
    results = {name: column.alias(name) for name, column in results.items()}
    restored_columns = [
        results.pop(name.lower(), F.col(_passthrough_column_name(position)).alias(name))
        for position, name in enumerate(docs.columns)
    ]
    return working_df.select(*restored_columns, *results.values())


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it once even if later filters reference them."""
    return F.inline(F.array(struct_col))


def _passthrough_column_name(position: int) -> str:
    return f"_input{position}"
