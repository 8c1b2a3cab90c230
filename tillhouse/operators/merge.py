"""Operators for merging a source batch into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target.

    The target keys are never broadcast. They look small in Parquet, but grow with every batch, and
    each batch would have to collect all of them again.
    """
    return source_df.join(
        target_df.select(*keys).hint("merge"), list(keys), "left_anti"
    )


def find_new_keys(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct source keys that are not in the target.

    Uses an aggregation so that each task shuffles a key at most once. Spark would push an
    anti-join below ``distinct`` and shuffle a key for every source row.
    """
    source_keys_df = source_df.select(*keys, F.lit(False).alias("_stored"))
    grouped = source_keys_df.union(target_df.select(*keys, F.lit(True))).groupBy(*keys)
    return (
        grouped.agg(F.bool_or("_stored").alias("_stored"))
        .where("NOT _stored")
        .select(*keys)
    )


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows plus the source rows whose key is not already present."""
    return target_df.unionByName(
        find_new_rows(source_df, target_df, keys).select(*target_df.columns)
    )


def build_key_range_filters(batch_df: DataFrame, *columns: str) -> dict[str, Column]:
    """Build a range predicate for each column from the batch's minimum and maximum values.

    Target rows outside the range can't match the batch. If the column increases over time, Parquet
    statistics prune nearly all of a large table, whose keys would otherwise be shuffled on every
    load.
    """
    ranges = batch_df.agg(
        *(F.struct(F.min(name), F.max(name)) for name in columns)
    ).first()
    return {name: F.col(name).between(*bounds) for name, bounds in zip(columns, ranges)}


def filter_to_batch_range(
    target_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter the target to the batch's range of ``column``; see ``build_key_range_filters``."""
    return target_df.where(build_key_range_filters(batch_df, column)[column])


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target merged with the source, inserting new keys and updating existing ones.

    The ``action`` column marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    values = F.struct(*(name for name in target_df.columns if name not in keys))
    joined_df = target_df.select(*keys, values.alias("old")).join(
        source_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.select(
        *keys, F.coalesce("new", "old").alias("row"), action.alias("action")
    )
    return merged_df.select(*keys, "row.*", "action")
