"""Roll back an incorrectly loaded batch, as if it had never been loaded.

The batch's items and audit rows are deleted. Each customer, product or order it inserted is
reassigned to the earliest later batch containing the same key and takes that batch's values, or is
deleted if there is no such batch. This requires the sales of this batch and all later ones, which
are archived by ``reversible`` loads.

Every step is derived from the archived sales, so an interrupted rollback can simply be rerun.
Plain Parquet doesn't support row-level deletes, so each affected table is rewritten.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.grain import Grain
from tillhouse.jobs.layouts import refresh_lookup_layouts
from tillhouse.jobs.rebuild import rebuild_tables
from tillhouse.jobs.star import rebuild_star
from tillhouse.operators.bloom import bloom_filter_by_keys
from tillhouse.operators.merge import find_new_rows
from tillhouse.plans.normalised import extract_table_rows
from tillhouse.runtime import map_in_parallel, materialise, union_all
from tillhouse.tables import (
    ADDED_KEYS,
    BATCH_LOG,
    CLEAN,
    ITEM_ORIGINS,
    QUARANTINE,
    REJECTED,
    RETIRED_ITEMS,
    RETURN_ARCHIVE,
    RETURNS,
    SALE_ARCHIVE,
    UNPLACED_ITEMS,
    Table,
)
from tillhouse.warehouse import Warehouse


def roll_back_batch(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Roll back a completed batch, refresh the star schema and lookups, and log the rollback.

    Returns the ``table_name`` and ``row_key`` of each row the batch inserted, with the ``action``
    taken: ``deleted``, ``changed`` or ``kept``. Other items keep their keys. The batch's id and
    keys stay reserved, so corrected lines need a new id. Raises ``ValueError`` before any write
    unless this batch and all later ones are complete and were loaded as ``reversible``.
    """
    spark = warehouse.spark
    grain = Grain.of(warehouse)
    entry, later_batches = _read_entry_and_later_batches(warehouse, batch_id)
    is_target_batch = F.col("batch_id") == batch_id
    in_key_range = (
        F.col("transaction_id")
        .between(entry.first_key, entry.last_key)
        .eqNullSafe(True)
    )
    sales = grain.placed(warehouse.read(SALE_ARCHIVE))
    batch_sales = sales.where(is_target_batch)
    later_sales = sales.join(later_batches, "batch_id")
    added_keys = warehouse.read(ADDED_KEYS).where(is_target_batch)

    def get_added_keys(table: Table) -> DataFrame:
        return added_keys.where(F.col("table_name") == table.name)

    def join_added_keys(
        table: Table, df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.withColumn("row_key", _row_key(table)).join(
            get_added_keys(table), "row_key", how
        )

    def prefilter_lines(table: Table, lines: DataFrame) -> DataFrame:
        keyed_lines = lines.withColumn("row_key", _row_key(table))
        return bloom_filter_by_keys(keyed_lines, get_added_keys(table), ["row_key"])

    def find_replacements(table: Table) -> DataFrame:
        candidates = extract_table_rows(
            table, prefilter_lines(table, later_sales), ["batch_id"], "first_key"
        )
        return materialise(join_added_keys(table, candidates))

    replacements = map_in_parallel(spark, find_replacements, grain.tables[:-1])
    record_added_keys(warehouse, replacements)
    # Publish child tables first so that an interruption can't break referential integrity.
    rows_by_table = {grain.items: warehouse.read(grain.items).where(~in_key_range)}
    for table, replacement_rows in reversed(replacements.items()):
        unaffected_rows = join_added_keys(table, warehouse.read(table), "left_anti")
        rows_by_table[table] = table.conform(unaffected_rows).union(
            table.conform(replacement_rows)
        )
    # The rollback must be allowed to restore constraint violations that predate the batch.
    waived_checks = [
        check.name
        for table in rows_by_table
        for check in (*table.rules, *table.foreign_keys)
    ]
    rebuild_tables(warehouse, rows_by_table, waived=waived_checks)

    keep_filters = dict.fromkeys(
        (REJECTED, RETURN_ARCHIVE, QUARANTINE, ITEM_ORIGINS), ~is_target_batch
    )
    keep_filters |= dict.fromkeys(
        (CLEAN, RETURNS, UNPLACED_ITEMS, RETIRED_ITEMS), ~in_key_range
    )

    def delete_batch_rows(table: Table) -> None:
        # Audit rows of unknown origin have a null batch id and are retained.
        warehouse.replace(
            table, warehouse.read(table).where(F.nvl(keep_filters[table], F.lit(True)))
        )

    map_in_parallel(spark, delete_batch_rows, filter(warehouse.holds, keep_filters))
    rebuild_star(warehouse)
    refresh_lookup_layouts(warehouse)
    batch_log = warehouse.read(BATCH_LOG)
    rollback_entry = (
        batch_log.where(is_target_batch)
        .where("state = 'done'")
        .withColumn("state", F.lit("withdrawn"))
    )
    warehouse.append(
        BATCH_LOG, find_new_rows(rollback_entry, batch_log, BATCH_LOG.key).coalesce(1)
    )

    items = extract_table_rows(grain.items, batch_sales)
    diffs = [
        _diff_table_rows(
            table,
            join_added_keys(
                table, extract_table_rows(table, prefilter_lines(table, batch_sales))
            ),
            replacement_rows,
        )
        for table, replacement_rows in replacements.items()
    ]
    return union_all([*diffs, _diff_table_rows(grain.items, items, items.limit(0))])


def record_added_keys(
    warehouse: Warehouse, new_rows: Mapping[Table, DataFrame]
) -> None:
    """Record the keys of new customers, products and orders under each row's ``batch_id``."""
    keys = union_all(
        df.select(F.lit(table.name).alias("table_name"), _row_key(table), "batch_id")
        for table, df in new_rows.items()
        if "transaction_id" not in table.key
    )
    warehouse.append(
        ADDED_KEYS, find_new_rows(keys, warehouse.read(ADDED_KEYS), keys.columns)
    )


def _read_entry_and_later_batches(
    warehouse: Warehouse, batch_id: str
) -> tuple[Row, DataFrame]:
    """Return the batch's log entry and each later active batch's ``batch_id`` and ``first_key``."""
    batches = (
        warehouse.read(BATCH_LOG)
        .groupBy("batch_id", "first_key", "last_key", "new_order_items")
        .agg(
            *(
                F.bool_or(F.col("state") == state).alias(state)
                for state in ("done", "withdrawn")
            )
        )
    )
    is_target_batch = F.col("batch_id") == batch_id
    if (entry := batches.where(is_target_batch).first()) is None:
        raise ValueError(f"There is no batch {batch_id}")
    is_later_batch = (F.col("first_key") > entry.first_key) & ~F.col("withdrawn")
    archived = (
        warehouse.read(SALE_ARCHIVE)
        .selectExpr("batch_id", "true AS archived")
        .distinct()
    )
    affected_batches = batches.where(is_target_batch | is_later_batch).join(
        archived, "batch_id", "left"
    )
    if blocking_batch := affected_batches.where(
        "NOT done OR archived IS NULL AND new_order_items > 0"
    ).first():
        raise ValueError(
            f"Batch {blocking_batch.batch_id} is unfinished or wasn't loaded as reversible"
        )
    return entry, materialise(
        batches.where(is_later_batch).select("batch_id", "first_key")
    )


def _diff_table_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = (
        table.conform(df).select(_row_key(table), F.struct(*table.columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    action = "CASE WHEN new IS NULL THEN 'deleted' WHEN new = old THEN 'kept' ELSE 'changed' END"
    return old.join(new, "row_key", "left").selectExpr(
        f"'{table.name}' AS table_name", "row_key", f"{action} AS action"
    )


def _row_key(table: Table) -> Column:
    return F.concat_ws(" ", *(F.col(name).cast("string") for name in table.key)).alias(
        "row_key"
    )
