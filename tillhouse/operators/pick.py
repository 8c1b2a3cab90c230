"""Row selection operators: first or last row per key, and top N."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    """Return each key's ``value_cols`` from its row with the lowest ``order_by``, including nulls.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before
    the shuffle.
    """
    return _pick_per_key(F.min_by, df, keys, value_cols, order_by)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    """Like ``first_per_key``, but use the row with the highest ``order_by``."""
    return _pick_per_key(F.max_by, df, keys, value_cols, order_by)


def _pick_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    selected_row = agg_func(F.struct(*value_cols), order_by).alias("chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")


def top_n(df: DataFrame, measure_col: str, label_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure_col``, in descending order."""
    return df.orderBy(*_ranking_order(measure_col, label_col)).limit(n)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], measure_col: str, label_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their one-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so hot keys stay cheap.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_ranking_order(measure_col, label_col))
    )
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _ranking_order(measure_col: str, label_col: str) -> list[Column]:
    """Order by measure descending, with nulls first so they get noticed; break ties by label."""
    return [F.desc_nulls_first(measure_col), F.asc_nulls_last(label_col)]
