"""Migrate a warehouse's orders to date range partitions, and roll those partitions forward."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ranges import DateRange, validate_no_overlaps
from tillhouse.grain import Grain, read_ranges, save_ranges
from tillhouse.jobs.layouts import refresh_lookup_layouts
from tillhouse.jobs.ranged_orders import FULL_LOAD_CHECKS
from tillhouse.jobs.rebuild import rebuild_tables
from tillhouse.jobs.star import rebuild_star
from tillhouse.jobs.withdrawal import record_added_keys
from tillhouse.operators.merge import find_new_rows
from tillhouse.plans.normalised import extract_table_rows
from tillhouse.runtime import materialise
from tillhouse.tables import (
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    QUANTITY_NOT_ZERO,
    QUARANTINE,
    RETIRED_ITEMS,
    RETIRED_ORDERS,
    RETIRED_RANGES,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
    UNPLACED_ITEMS,
    UNPLACED_ORDERS,
    Table,
)
from tillhouse.warehouse import Warehouse

# Orders are inserted before their items and archived after them, to keep referential integrity.
_UNPLACED_TABLES = {TIMED_ORDERS: UNPLACED_ORDERS, TIMED_ORDER_ITEMS: UNPLACED_ITEMS}
_RETIRED_TABLES = {TIMED_ORDER_ITEMS: RETIRED_ITEMS, TIMED_ORDERS: RETIRED_ORDERS}


def store_by_range(warehouse: Warehouse, ranges: Sequence[DateRange]) -> None:
    """Migrate a warehouse from one order per invoice to orders partitioned by ``ranges``.

    Orders outside all ranges go to ``unplaced_orders``. Their items, and any orphaned items,
    go to ``unplaced_items``. The cutover happens last, so an interrupted job can be retried.
    """
    if Grain.of(warehouse).ranges is not None:
        raise ValueError("This warehouse stores its orders by range already")
    if not ranges:
        raise ValueError("Orders need at least one range")
    orders = Grain(ranges).placed(warehouse.read(ORDERS))
    items = materialise(warehouse.read(ORDER_ITEMS).join(orders, "invoiceno", "left"))
    table_dfs = {TIMED_ORDERS: orders, TIMED_ORDER_ITEMS: items}
    in_range_dfs = {
        table: df.dropna(subset="range_name") for table, df in table_dfs.items()
    }
    rebuild_tables(
        warehouse, in_range_dfs, waived=(*FULL_LOAD_CHECKS, QUANTITY_NOT_ZERO.name)
    )
    for table, df in table_dfs.items():
        warehouse.replace(_UNPLACED_TABLES[table], df.where("range_name IS NULL"))
    save_ranges(warehouse, ranges)


def roll_ranges(
    warehouse: Warehouse,
    opening: Sequence[DateRange] = (),
    retiring: Collection[str] = (),
) -> None:
    """Add the range partitions in ``opening`` and archive those named in ``retiring``.

    New ranges are backfilled with matching unplaced orders, their items, and sales quarantined
    as out of range. Retired ranges move to ``retired_orders`` and ``retired_items``. No other
    partition is rewritten. Any existing star schema and lookup layouts are then rebuilt. Rerunning
    with the same arguments completes an interrupted run and changes nothing after a finished one.
    """
    if (active_ranges := Grain.of(warehouse).ranges) is None:
        raise ValueError("This warehouse doesn't store its orders by range")
    already_retired = read_ranges(warehouse, RETIRED_RANGES)
    all_ranges = list(dict.fromkeys([*already_retired, *active_ranges, *opening]))
    validate_no_overlaps(all_ranges)
    names = {r.name for r in all_ranges}
    if len(names) < len(all_ranges) or not names.issuperset(retiring):
        raise ValueError(
            f"Only new names can be opened, and only these retired: {sorted(names)}"
        )

    retired_ranges = [
        r for r in all_ranges if r in already_retired or r.name in retiring
    ]
    save_ranges(warehouse, retired_ranges, RETIRED_RANGES)
    save_ranges(warehouse, [r for r in all_ranges if r not in retired_ranges])
    backfill_grain = Grain([r for r in opening if r not in retired_ranges])
    _load_unplaced_orders(warehouse, backfill_grain)
    _reprocess_quarantined_sales(warehouse, backfill_grain)
    for date_range in retired_ranges:
        for table, archive_table in _RETIRED_TABLES.items():
            warehouse.move_partition(table, date_range.name, archive_table)
    if warehouse.holds(FACT_SALES):
        rebuild_star(warehouse)
    refresh_lookup_layouts(warehouse)


def _load_unplaced_orders(warehouse: Warehouse, backfill_grain: Grain) -> None:
    for table, unplaced_table in _UNPLACED_TABLES.items():
        if warehouse.holds(unplaced_table):
            candidates = backfill_grain.placed(warehouse.read(unplaced_table))
            warehouse.append(
                table,
                _exclude_loaded_rows(warehouse, backfill_grain, table, candidates),
            )
            warehouse.replace(unplaced_table, candidates.where("range_name IS NULL"))


def _reprocess_quarantined_sales(warehouse: Warehouse, backfill_grain: Grain) -> None:
    if not warehouse.holds(QUARANTINE):
        return
    lines = backfill_grain.placed(warehouse.read(QUARANTINE))
    is_now_in_range = F.expr("fault = 'out_of_range' AND range_name IS NOT NULL")
    for table in _UNPLACED_TABLES:
        candidates = extract_table_rows(
            table, lines.where(is_now_in_range), ["batch_id"]
        )
        new_rows = materialise(
            _exclude_loaded_rows(warehouse, backfill_grain, table, candidates)
        )
        if table is TIMED_ORDERS:
            record_added_keys(warehouse, {table: new_rows})
        warehouse.append(table, new_rows)
    warehouse.replace(QUARANTINE, lines.where(~is_now_in_range))


def _exclude_loaded_rows(
    warehouse: Warehouse, backfill_grain: Grain, table: Table, candidates: DataFrame
) -> DataFrame:
    partition_filter = F.col("range_name").isin([r.name for r in backfill_grain.ranges])
    return find_new_rows(
        candidates.where(partition_filter),
        warehouse.read(table).where(partition_filter),
        table.key,
    )
