"""Prefilter a large table before a shuffle using a bounded-size Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 40 MB as a hash table when every word is populated.
FILTER_WORDS = 2**20
_HASH_BIT_OFFSETS = (32, 40, 48)


def bloom_filter_by_hash(
    df: DataFrame, lookup_df: DataFrame, hash_col: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Filter ``df`` to rows whose 64-bit hash in ``hash_col`` may be present in ``lookup_df``.

    ``df`` is not shuffled, and at most ``num_words`` words are broadcast regardless of the size of
    ``lookup_df``. There are no false negatives, but the false positive rate rises as the filter
    fills up, so callers must follow up with an exact match.
    """
    word_sql = f"pmod(`{hash_col}`, {num_words})"
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(`{hash_col}`, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    bloom_df = lookup_df.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({bits_sql}) AS _bits")
    )
    might_contain = F.expr(f"_word = {word_sql} AND (({bits_sql}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def bloom_filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_filter_by_hash`` to a hash of the ``keys`` columns.

    Rows with the same key are either all kept or all dropped.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(lookup_df.schema[name].dataType) for name in keys)
    )
    hashed_dfs = (
        side_df.withColumn("_key_hash", key_hash) for side_df in (df, lookup_df)
    )
    return bloom_filter_by_hash(*hashed_dfs, "_key_hash").drop("_key_hash")
