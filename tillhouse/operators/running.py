"""Running aggregates and row numbers over window partitions too large for a single task.

A window function processes each partition in one task. To distribute the work, rows are split into
blocks: one window runs within each block, and a second over the per-block aggregates gives each
block's offset. If there can be too many blocks, they are recursively grouped into coarser ones.
Blocks are derived from row values, so results don't depend on partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialise


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: ``fold`` aggregates ``value`` and ``merge`` combines partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    initial: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over all preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, lambda left, right: left + right, initial=0)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over all preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over all preceding rows; null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    blocks: Sequence[Column],
    keys: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the preceding rows with the same key.

    ``blocks`` lists expressions from coarsest to finest, each non-decreasing with ``order``.
    If it is empty, each key is processed as a single window partition.
    """
    if not blocks:
        direction = F.desc if descending else F.asc
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                name: F.coalesce(
                    agg.fold(agg.value).over(preceding_window), F.lit(agg.initial)
                )
                for name, agg in aggregates.items()
            }
        )

    levels = {f"_level{depth}": block for depth, block in enumerate(blocks)}
    *coarser_levels, finest_level = levels
    block_keys = [*keys, *(block.alias(name) for name, block in levels.items())]
    block_aggregates = rows.groupBy(*block_keys).agg(
        *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    )
    block_offsets = with_running_aggregates(
        block_aggregates,
        {name: replace(agg, value=F.col(name)) for name, agg in aggregates.items()},
        order=[finest_level],
        blocks=[F.col(name) for name in coarser_levels],
        keys=keys,
        descending=descending,
    ).select(
        F.struct(*keys, *levels).alias("_block"), F.struct(*aggregates).alias("_before")
    )
    # A sort-merge join on this struct reuses the window's shuffle and sort, and is null-safe.
    blocked = rows.withColumn("_block", F.struct(*block_keys))
    within_block = with_running_aggregates(
        blocked,
        aggregates,
        order=order,
        blocks=(),
        keys=["_block"],
        descending=descending,
    )
    merged_columns = {
        name: agg.merge(F.col(f"_before.{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined = within_block.join(block_offsets.hint("merge"), "_block")
    return joined.withColumns(merged_columns).drop("_block", "_before")


def with_range_blocks(
    rows: DataFrame, output_column: str, order: Sequence[str]
) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the partition id as a block number.

    Spark samples the range boundaries, so the result is materialised to keep them fixed.
    """
    return materialise(
        rows.repartitionByRange(*order).withColumn(
            output_column, F.spark_partition_id()
        )
    )


def rank_rows(rows: DataFrame, output_column: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based row number as ``output_column``, ascending by the ``order`` columns."""
    blocked = with_range_blocks(rows, "_range", order)
    aggregates = {output_column: sum_before(F.lit(1))}
    return with_running_aggregates(
        blocked, aggregates, order=order, blocks=[F.col("_range")]
    ).drop("_range")
