"""Helpers for mitigating data skew caused by hot keys.

Adaptive query execution splits skewed joins, and partial aggregation reduces hot keys before the
shuffle. Neither helps with windows, bucketed files, or joins against the output of an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialise_with_count, materialise_with_metrics

HOT_KEY_MIN_ROWS = 20_000
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialise a flat DataFrame for joining to a larger, possibly skewed table.

    Its size is measured while materialising, and it is broadcast if within ``MAX_BROADCAST_BYTES``.
    Otherwise each side gets its own shuffle, which lets Spark split skewed partitions. A hint
    forces that sort-merge join, because Spark estimates the size of exploded rows from their input
    and might broadcast them instead.
    """
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(df.columns)))
    materialised, metrics = materialise_with_metrics(
        df, size=F.zeroifnull(F.sum(row_bytes))
    )
    return (
        F.broadcast(materialised)
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialised.hint("merge")
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame | None:
    """Return the hot keys in ``df``, or None if there are none.

    A key is hot if it has at least ``min_rows`` rows and at least ``1 / MAX_HOT_KEYS`` of all rows.
    This limits the result to ``MAX_HOT_KEYS`` keys, so it is returned with a broadcast hint.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("size"))
    relative_threshold = key_counts.agg(F.sum("size") / MAX_HOT_KEYS).scalar()
    hot_keys, hot_key_count = materialise_with_count(
        key_counts.where(
            F.col("size") >= F.greatest(relative_threshold, F.lit(min_rows))
        ).select(*keys)
    )
    return F.broadcast(hot_keys) if hot_key_count else None
