"""Build the star schema and the tables derived from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.grain import Grain, read_at_invoice_grain
from tillhouse.jobs.normalise import read_candidate_matches
from tillhouse.jobs.rebuild import rebuild_tables
from tillhouse.jobs.reporting import ReportOutcome, run_reports
from tillhouse.operators.merge import (
    find_new_keys,
    find_new_rows,
    build_key_range_filters,
    filter_to_batch_range,
)
from tillhouse.plans.products import build_product_history
from tillhouse.plans.reports import rollup_by_period
from tillhouse.plans.sketches import merge_sketches, reach_sketches
from tillhouse.plans.star import (
    build_date_dimension,
    build_order_facts,
    build_sales_facts,
    wide_sales,
)
from tillhouse.runtime import (
    map_in_parallel,
    materialise,
    materialise_with_count,
    union_all,
    prefer_shuffled_hash_join,
)
from tillhouse.tables import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_HISTORY,
    PRODUCTS,
    REACH_SKETCHES,
    REVENUE_ROLLUP,
    WAITING_ITEMS,
    WIDE_SALES,
    Table,
)
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class StarSummary:
    """Row counts of the star schema tables and the outcome of each report."""

    status: str
    dimension_tables: dict[str, int]
    fact_table_rows: int
    reports: dict[str, ReportOutcome]


def rebuild_star(warehouse: Warehouse) -> dict[Table, int]:
    """Rebuild the three dimensions and the fact table, and return their row counts."""
    grain = Grain.of(warehouse)
    items, orders, products = warehouse.read_all(grain.items, grain.orders, PRODUCTS)
    rows_by_table = {
        DIM_CUSTOMER: warehouse.read(CUSTOMERS),
        DIM_PRODUCT: products,
        DIM_DATE: build_date_dimension(orders),
        FACT_SALES: build_sales_facts(items, orders, products, grain.orders.key),
    }
    with prefer_shuffled_hash_join(warehouse.spark):
        return rebuild_tables(warehouse, rows_by_table)


def rebuild_and_report(warehouse: Warehouse) -> StarSummary:
    """Rebuild the star schema and run the standard reports. Failed reports don't fail the job."""
    return report_on_star(warehouse, rebuild_star(warehouse))


def report_on_star(
    warehouse: Warehouse, row_counts: dict[Table, int] | None = None
) -> StarSummary:
    """Run the standard reports on the current star schema, computing row counts if not given."""
    row_counts = row_counts or map_in_parallel(
        warehouse.spark,
        lambda table: warehouse.read(table).count(),
        (*DIMENSIONS, FACT_SALES),
    )
    dimension_counts = {table.name: row_counts[table] for table in DIMENSIONS}
    reports = run_reports(warehouse, together=True)
    return StarSummary("success", dimension_counts, row_counts[FACT_SALES], reports)


def extend_star(warehouse: Warehouse, lines: DataFrame) -> None:
    """Incrementally update the star schema after loading ``lines``, matching a full rebuild.

    Only stored rows are read, so a rejected load adds nothing and reruns are idempotent. Pending
    items get a fact row once their order and product arrive. If the star schema doesn't exist yet,
    it is built in full. Existing rows are never updated, so rebuild after ``refresh_products``.
    Only the minimum and maximum keys of ``lines`` are used.
    """
    fact_version = warehouse.versions(FACT_SALES).current()
    if not fact_version:
        rebuild_star(warehouse)
        return
    grain = Grain.of(warehouse)
    is_recent = build_key_range_filters(lines, "transaction_id")["transaction_id"]
    items = _find_items_without_facts(warehouse, grain, is_recent, fact_version)
    orders = filter_to_batch_range(warehouse.read(grain.orders), items, "invoiceno")
    customers, products = warehouse.read_all(CUSTOMERS, PRODUCTS)
    with prefer_shuffled_hash_join(warehouse.spark):
        joined = build_sales_facts(
            items, orders, products, grain.orders.key, keep_waiting=True
        )
        joined = materialise(joined)
    facts = joined.where("NOT waiting")
    # The load has checked its own keys, so only an older item can share its key with a fact.
    pending = find_new_rows(
        joined.where("waiting"), _exclude_recent_rows(facts, is_recent), FACT_SALES.key
    )
    if grain.ranges is None:
        pending = pending.withColumn("invoicedate", F.lit(None))
    dimension_rows = {
        DIM_CUSTOMER: customers,
        DIM_PRODUCT: products,
        DIM_DATE: build_date_dimension(orders),
    }

    def append_dimension_rows(table: Table) -> None:
        incoming = dimension_rows[table]
        existing = warehouse.read(table)
        if table is DIM_DATE:
            # The date determines every column, and an anti-join would shuffle one date per order.
            warehouse.append(
                table, find_new_keys(incoming, existing, list(table.columns))
            )
        else:
            warehouse.append(table, find_new_rows(incoming, existing, table.key))

    # Write facts last: until then, a restart finds the same items and repeats every step.
    map_in_parallel(warehouse.spark, append_dimension_rows, dimension_rows)
    warehouse.replace(
        WAITING_ITEMS, pending.withColumn("fact_version", F.lit(fact_version))
    )
    warehouse.append(FACT_SALES, facts)


def append_missing_facts(warehouse: Warehouse, lines: DataFrame) -> int:
    """Append missing fact rows for the stored items whose keys appear in ``lines``.

    Lines that aren't loaded yet, or whose load was rejected, add nothing.
    """
    grain = Grain.of(warehouse)
    key_columns = FACT_SALES.key
    existing = read_candidate_matches(warehouse, lines, (grain.items, FACT_SALES))
    loaded_items = existing[grain.items].join(lines, list(key_columns), "left_semi")
    items = materialise(find_new_rows(loaded_items, existing[FACT_SALES], key_columns))
    orders = filter_to_batch_range(warehouse.read(grain.orders), items, "invoiceno")
    facts = build_sales_facts(items, orders, warehouse.read(PRODUCTS), grain.orders.key)
    return warehouse.append(FACT_SALES, facts)


def rebuild_wide_sales(warehouse: Warehouse) -> int:
    """Rebuild the denormalised sales table for tools that don't support joins."""
    tables = read_at_invoice_grain(warehouse, ORDER_ITEMS, ORDERS, PRODUCTS, CUSTOMERS)
    return warehouse.replace(WIDE_SALES, wide_sales(*tables))


def rebuild_rollup(warehouse: Warehouse) -> int:
    """Rebuild the revenue rollup by period and country."""
    order_facts = build_order_facts(
        *read_at_invoice_grain(warehouse, ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    rollup = rollup_by_period(order_facts, warehouse.read(CUSTOMERS))
    return warehouse.replace(REVENUE_ROLLUP, rollup)


def rebuild_product_history(warehouse: Warehouse, lines: DataFrame) -> int:
    """Rebuild the product description and price history from the clean ``lines``."""
    return warehouse.replace(PRODUCT_HISTORY, build_product_history(lines))


def merge_reach_sketches(warehouse: Warehouse, lines: DataFrame) -> int:
    """Merge a batch of clean lines into the stored sketches. Each batch must be added only once."""
    sketches = warehouse.read(REACH_SKETCHES).unionByName(reach_sketches(lines))
    return warehouse.replace(REACH_SKETCHES, merge_sketches(sketches))


def _find_items_without_facts(
    warehouse: Warehouse, grain: Grain, is_recent: Column, fact_version: int
) -> DataFrame:
    """Return all items that have no fact row, usually just the recent and pending ones.

    Row counts from the Parquet footers show whether that set is complete. If it isn't, for example
    after a load that skipped the star schema, all older items are compared with the fact table.
    """
    items, facts, pending = warehouse.read_all(grain.items, FACT_SALES, WAITING_ITEMS)
    recent_items = items.where(is_recent)
    recent_facts = facts.where(is_recent)
    # Recent items only have facts after a restart, so the shuffle can usually be skipped.
    if recent_facts.count():
        recent_items = find_new_rows(recent_items, recent_facts, FACT_SALES.key)
    pending = _exclude_recent_rows(pending, is_recent).where(
        F.col("fact_version") == fact_version
    )
    candidates, candidate_count = materialise_with_count(
        union_all([recent_items, pending])
    )
    if candidate_count == items.count() - facts.count():
        return candidates
    older_items = materialise(
        find_new_rows(_exclude_recent_rows(items, is_recent), facts, FACT_SALES.key)
    )
    return union_all([candidates.where(is_recent), older_items])


def _exclude_recent_rows(df: DataFrame, is_recent: Column) -> DataFrame:
    """Filter out recent rows. ``is_recent`` is null for null keys and after a load with no sales."""
    return df.where(~is_recent.eqNullSafe(True))
