"""Load clean lines into the normalised tables. Loads insert missing keys and never update rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.grain import Grain
from tillhouse.jobs.layouts import extend_lookups
from tillhouse.operators.bloom import bloom_filter_by_keys
from tillhouse.operators.constraints import count_violations, raise_on_violations
from tillhouse.operators.merge import (
    find_new_keys,
    find_new_rows,
    build_key_range_filters,
    upsert,
)
from tillhouse.plans.normalised import extract_table_rows, extract_products
from tillhouse.runtime import map_in_parallel, materialise, materialise_with_count
from tillhouse.tables import (
    CLEAN,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
    Table,
)
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Append parent tables first, so foreign keys stay valid if the job fails between appends.
_APPEND_ORDER = (
    (CUSTOMERS, PRODUCTS),
    (ORDERS, TIMED_ORDERS),
    (ORDER_ITEMS, TIMED_ORDER_ITEMS),
)
MONOTONIC_KEYS = frozenset({"invoiceno", "transaction_id"})


class NewRows(NamedTuple):
    """Rows pending insertion into a table. The DataFrame is cheap to re-read."""

    rows: DataFrame
    row_count: int


class KeyStats(NamedTuple):
    """A batch's item count, and two rows holding the min and max of its monotonic keys."""

    item_count: int
    bounds: DataFrame


@dataclass(frozen=True)
class LoadSummary:
    """Result of a load. ``status`` is ``success``, or ``no_op`` if every key already existed."""

    status: str
    source_table: str
    schema_ready: bool
    total_inserted: int
    rows_inserted: Mapping[str, int]


def normalise(warehouse: Warehouse) -> LoadSummary:
    """Load the clean table into customers, products, orders and order items.

    Raises ``IntegrityError`` without changing any table if a new row violates a key or check
    constraint, or falls outside all date ranges of a migrated warehouse. Rerunning after an
    interruption inserts exactly the rows that are still missing.
    """
    grain = Grain.of(warehouse)
    warehouse.create(*grain.tables)
    lines = grain.placed(warehouse.read(CLEAN))
    if grain.ranges is not None:
        raise_on_violations(
            {"unplaceable_lines": lines.where("range_name IS NULL").count()}
        )
    validated_rows = prepare_validated_rows(warehouse, lines, grain.tables)
    append_new_rows(warehouse, validated_rows)
    extend_lookups(warehouse, lines)
    insert_counts = {
        table.name: new_rows.row_count for table, new_rows in validated_rows.items()
    }
    total = sum(insert_counts.values())
    summary = LoadSummary(
        "success" if total else "no_op", str(CLEAN), True, total, insert_counts
    )
    log.info("%s", summary)
    return summary


def prepare_validated_rows(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Sequence[Table],
    extra_columns: Sequence[str] = (),
    batch_order: str | None = None,
    key_stats: KeyStats | None = None,
) -> dict[Table, NewRows]:
    """Return the validated rows to insert into each table from the persisted table ``lines``.

    Foreign keys may reference existing or new rows. Raises ``IntegrityError`` on any violation.
    Passing ``key_stats`` avoids two scans of ``lines``.
    """
    spark = warehouse.spark
    existing_dfs = read_candidate_matches(
        warehouse, key_stats.bounds if key_stats else lines, tables
    )

    def find_inserts(table: Table) -> NewRows:
        source_lines = lines
        if table in (CUSTOMERS, PRODUCTS) and not existing_dfs[table].isEmpty():
            # These keys recur in every batch; prefilter to avoid sorting and shuffling known ones.
            new_keys = find_new_keys(lines, existing_dfs[table], table.key)
            source_lines = bloom_filter_by_keys(lines, new_keys, table.key)
        candidates = extract_table_rows(table, source_lines, extra_columns, batch_order)
        if table in _APPEND_ORDER[-1] and existing_dfs[table].isEmpty():
            # Common case for the largest table: every line is new, so skip materialisation.
            return NewRows(
                candidates, key_stats.item_count if key_stats else candidates.count()
            )
        return NewRows(
            *materialise_with_count(
                find_new_rows(candidates, existing_dfs[table], table.key)
            )
        )

    inserts = map_in_parallel(spark, find_inserts, tables)
    insert_dfs = {
        table: new_rows.rows
        for table, new_rows in inserts.items()
        if new_rows.row_count
    }
    raise_on_violations(count_violations(insert_dfs, existing_dfs))
    return inserts


def append_new_rows(warehouse: Warehouse, checked: Mapping[Table, NewRows]) -> None:
    """Append the result of ``prepare_validated_rows`` to the target tables."""
    for tables in _APPEND_ORDER:
        map_in_parallel(
            warehouse.spark,
            lambda table: warehouse.append(table, checked[table].rows),
            (
                table
                for table in tables
                if table in checked and checked[table].row_count
            ),
        )


def read_candidate_matches(
    warehouse: Warehouse, lines: DataFrame, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """For each table, return a superset of the existing rows whose keys appear in ``lines``."""
    monotonic_keys = sorted(
        MONOTONIC_KEYS.intersection(table.key[0] for table in tables)
    )
    range_filters = (
        build_key_range_filters(lines, *monotonic_keys) if monotonic_keys else {}
    )
    return {
        table: warehouse.read(table).where(range_filters.get(table.key[0], "true"))
        for table in tables
    }


def load_table(warehouse: Warehouse, table: Table, lines: DataFrame) -> int:
    """Insert rows with new, non-null keys into one table without validation; return the count."""
    candidates = (
        extract_products(lines)
        if table is PRODUCTS
        else extract_table_rows(table, lines)
    )
    existing_rows = read_candidate_matches(warehouse, lines, [table])[table]
    new_rows = find_new_rows(
        candidates.dropna(subset=table.key), existing_rows, table.key
    )
    insert_count = warehouse.append(table, new_rows)
    log.info("Added %d rows to %s", insert_count, table)
    return insert_count


def refresh_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert products with their latest description and price, which regular loads never update.

    Returns the merged product table with each row's ``action``.
    """
    merged = materialise(
        upsert(warehouse.read(PRODUCTS), extract_products(lines), PRODUCTS.key)
    )
    warehouse.replace(PRODUCTS, merged)
    return merged
