"""Denormalised or re-sorted table copies optimised for lookups and joins, and their queries.

Parquet has no indexes. It relies on partition pruning and on min/max statistics to skip row
groups and pages, so a lookup is cheap when its rows are clustered together.
Every sort order ends with the table's key, so a hot value can spread across several files.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_revenue, money_sum
from tillhouse.functions.dates import month_start
from tillhouse.functions.ranges import ORDER_RANGES, DateRange
from tillhouse.grain import Grain, read_at_invoice_grain, read_ranges, save_ranges
from tillhouse.operators.merge import (
    find_new_rows,
    build_key_range_filters,
    filter_to_batch_range,
)
from tillhouse.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, prepare_join_side
from tillhouse.runtime import run_in_parallel, map_in_parallel, materialise
from tillhouse.tables import (
    ITEMS_BY_INVOICE,
    LAYOUT_RANGES,
    LAYOUT_SETTINGS,
    ORDER_ITEMS,
    ORDERS,
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_RANGE,
    PRICE,
    PRODUCTS,
    PRODUCTS_BY_CODE,
    Table,
)
from tillhouse.warehouse import UncommittedVersion, Warehouse

log = logging.getLogger(__name__)

_ITEMS_PER_BUCKET = 20_000_000
_MAX_BUCKETS = 100_000
_MAX_LISTED_INVOICES = 200
_SORT_ORDERS = {
    ORDERS_BY_CUSTOMER: ("month_start", "customerid", "invoicedate", "invoiceno"),
    ORDERS_BY_RANGE: ("range_name", "invoicedate", "invoiceno"),
    ITEMS_BY_INVOICE: ("invoiceno", "stockcode", "transaction_id"),
    PRODUCTS_BY_CODE: ("stockcode",),
}


def compact(warehouse: Warehouse, table: Table) -> int:
    """Compact the small files left by appends into fewer large files, sorted by key."""
    key = table.key or table.line_key or table.columns
    sort_columns = [table.partition_by, *key] if table.partition_by else list(key)
    return warehouse.replace(
        table, _repartition_and_sort(warehouse.read(table), sort_columns)
    )


def build_lookup_layouts(warehouse: Warehouse) -> None:
    """Build all lookup layouts. Subsequent loads append to them incrementally."""
    map_in_parallel(
        warehouse.spark, lambda job: job(warehouse), _get_layout_jobs().values()
    )


def refresh_lookup_layouts(warehouse: Warehouse) -> None:
    """Rebuild the existing lookup layouts after source rows were updated or deleted."""
    jobs = (job for table, job in _get_layout_jobs().items() if warehouse.holds(table))
    map_in_parallel(warehouse.spark, lambda job: job(warehouse), jobs)


def extend_lookups(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the rows just loaded from ``lines`` to the existing lookup layouts.

    Only stored rows missing from a layout are added, so this is idempotent and rewrites no files.
    """
    if not any(map(warehouse.holds, _get_layout_jobs())):
        return
    range_filters = build_key_range_filters(
        lines, "invoiceno", "transaction_id", "stockcode"
    )
    tables = (ORDERS, ORDER_ITEMS, PRODUCTS)
    source_dfs = dict(zip(tables, read_at_invoice_grain(warehouse, *tables)))
    source_tables = {
        ORDERS_BY_CUSTOMER: ORDERS,
        ORDERS_BY_RANGE: ORDERS,
        ITEMS_BY_INVOICE: ORDER_ITEMS,
        PRODUCTS_BY_CODE: PRODUCTS,
    }
    layout = InvoiceLayout.find(warehouse)
    if layout:
        source_tables |= {layout.orders: ORDERS, layout.items: ORDER_ITEMS}

    def append_missing_rows(target: Table) -> None:
        source = source_tables[target]
        in_range = range_filters[source.key[0]]
        new_rows = find_new_rows(
            source_dfs[source].where(in_range),
            warehouse.read(target).where(in_range),
            source.key,
        )
        if target in _SORT_ORDERS:
            warehouse.append(
                target, _apply_layout(warehouse, target, materialise(new_rows))
            )
        elif source is ORDERS:
            warehouse.append(target, new_rows.repartition(layout.buckets, "invoiceno"))
        else:
            new_rows = materialise(new_rows)
            skewed_invoices = _find_skewed_invoices(new_rows, warehouse.read(target))
            warehouse.append(
                target,
                _partition_priced_items(
                    new_rows, source_dfs[PRODUCTS], layout, skewed_invoices
                ),
            )

    map_in_parallel(
        warehouse.spark, append_missing_rows, filter(warehouse.holds, source_tables)
    )


def build_orders_by_customer(warehouse: Warehouse) -> int:
    """Write all orders partitioned by month and sorted by customer and date."""
    return _write_layout(warehouse, ORDERS_BY_CUSTOMER, ORDERS)


def get_customer_orders(warehouse: Warehouse, customer_id: int) -> DataFrame:
    """Return a customer's orders, reading about one row group per month of the customer layout."""
    orders = _read_required_layout(warehouse, ORDERS_BY_CUSTOMER)
    return orders.where(F.col("customerid") == customer_id).select(
        "invoiceno", "invoicedate"
    )


def get_customer_order_lines(warehouse: Warehouse, customer_id: int) -> DataFrame:
    """Return a customer's orders left-joined to their items.

    The orders are fetched first so their invoice numbers can be pushed down to the invoice layout
    scan: as an IN list for up to ``_MAX_LISTED_INVOICES`` invoices, otherwise as a min/max range.
    """
    orders = materialise(get_customer_orders(warehouse, customer_id))
    invoice_numbers = [
        order.invoiceno for order in orders.take(_MAX_LISTED_INVOICES + 1)
    ]
    items = _read_required_layout(warehouse, ITEMS_BY_INVOICE)
    if len(invoice_numbers) <= _MAX_LISTED_INVOICES:
        items = items.where(F.col("invoiceno").isin(invoice_numbers))
    else:
        invoice_keys = prepare_join_side(orders.select("invoiceno"))
        items = filter_to_batch_range(items, orders, "invoiceno").join(
            invoice_keys, "invoiceno", "left_semi"
        )
    order_lines = orders.join(items, "invoiceno", "left")
    return order_lines.select(
        "invoiceno", "invoicedate", "transaction_id", "stockcode", "quantity"
    )


def get_period_orders_from_customer_layout(
    warehouse: Warehouse, period: DateRange
) -> DataFrame:
    """Return the orders in ``period``, pruning the customer layout's month partitions."""
    month_filter = F.col("month_start").between(
        period.start.date().replace(day=1), period.end.date()
    )
    orders = _read_required_layout(warehouse, ORDERS_BY_CUSTOMER)
    return orders.where(month_filter & period.contains("invoicedate")).drop(
        "month_start"
    )


def build_items_by_invoice(warehouse: Warehouse) -> int:
    """Write all items sorted by invoice and product."""
    return _write_layout(warehouse, ITEMS_BY_INVOICE, ORDER_ITEMS)


def get_invoice_product_items(
    warehouse: Warehouse, invoice_no: str, stock_code: str
) -> DataFrame:
    """Return the items for one product on one invoice from the invoice layout."""
    predicate = (F.col("invoiceno") == invoice_no) & (F.col("stockcode") == stock_code)
    return (
        _read_required_layout(warehouse, ITEMS_BY_INVOICE)
        .where(predicate)
        .select("transaction_id", "quantity")
    )


def build_products_by_code(warehouse: Warehouse) -> int:
    """Write all products sorted by stock code."""
    return _write_layout(warehouse, PRODUCTS_BY_CODE, PRODUCTS)


def get_product_by_code(warehouse: Warehouse, stock_code: str) -> DataFrame:
    """Return the product with this stock code, if any, from the stock code layout."""
    return _read_required_layout(warehouse, PRODUCTS_BY_CODE).where(
        F.col("stockcode") == stock_code
    )


def build_orders_by_range(
    warehouse: Warehouse, ranges: Sequence[DateRange] = ()
) -> int:
    """Write orders partitioned by date range and return the number skipped for matching no range.

    Defaults to the warehouse's own ranges if it has been migrated, otherwise to ``ORDER_RANGES``.
    """
    save_ranges(
        warehouse, ranges or Grain.of(warehouse).ranges or ORDER_RANGES, LAYOUT_RANGES
    )
    written_count, total_count = run_in_parallel(
        warehouse.spark,
        lambda: _write_layout(warehouse, ORDERS_BY_RANGE, ORDERS),
        read_at_invoice_grain(warehouse, ORDERS)[0].count,
    )
    if written_count < total_count:
        log.warning(
            "%d orders are undated or fit no range", total_count - written_count
        )
    return total_count - written_count


def get_period_orders_from_range_layout(
    warehouse: Warehouse, period: DateRange
) -> DataFrame:
    """Return the orders in ``period``, reading only the range partitions that overlap it."""
    ranges = read_ranges(warehouse, LAYOUT_RANGES)
    partition_filter = F.col("range_name").isin(
        [r.name for r in ranges if r.overlaps(period)]
    )
    return _read_required_layout(warehouse, ORDERS_BY_RANGE).where(
        partition_filter & period.contains("invoicedate")
    )


@dataclass(frozen=True)
class InvoiceLayout:
    """Orders and items bucketed identically by invoice number, so they join without a shuffle.

    The bucket count is part of the table names, so files can't be read with the wrong count.
    """

    buckets: int

    @classmethod
    def find(cls, warehouse: Warehouse) -> "InvoiceLayout | None":
        """Return the layout most recently written to the warehouse by any session, or None."""
        settings = warehouse.read(LAYOUT_SETTINGS).first()
        return settings and cls(settings.buckets)

    @property
    def orders(self) -> Table:
        return self._table("orders", ORDERS.columns)

    @property
    def items(self) -> Table:
        columns = {
            **ORDER_ITEMS.columns,
            "unitprice": PRICE,
            "giant_invoice": "boolean",
        }
        return self._table("items", columns, partition_by="giant_invoice")

    def _table(self, name: str, columns: dict[str, str], **options) -> Table:
        name = f"{name}_in_{self.buckets}_buckets"
        return Table(
            "lookup", name, columns, bucket_by=("invoiceno", self.buckets), **options
        )


def build_bucketed_invoice_layout(
    warehouse: Warehouse,
    buckets: int | None = None,
    giant_lines: int = HOT_KEY_MIN_ROWS,
) -> InvoiceLayout:
    """Write orders and items bucketed by invoice; the default bucket count scales with the items.

    The product price is denormalised onto items, since joining it later would lose the bucketing.
    Items of skewed invoices go to a separate partition that is written and read by many tasks.
    """
    orders, items, products = read_at_invoice_grain(
        warehouse, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    layout = InvoiceLayout(buckets or _choose_bucket_count(items))
    settings = warehouse.spark.range(
        layout.buckets, layout.buckets + 1, numPartitions=1
    )

    def write_uncommitted_items() -> UncommittedVersion:
        skewed_invoices = find_hot_keys(items, ["invoiceno"], giant_lines)
        return warehouse.draft(
            layout.items,
            _partition_priced_items(items, products, layout, skewed_invoices),
        )

    versions = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.draft(
            layout.orders, orders.repartition(layout.buckets, "invoiceno")
        ),
        write_uncommitted_items,
        lambda: warehouse.draft(LAYOUT_SETTINGS, settings.toDF("buckets")),
    )
    warehouse.publish(*versions)
    return layout


def compute_invoice_totals(
    warehouse: Warehouse, layout: InvoiceLayout | None = None
) -> DataFrame:
    """Return every order with its line count, product count, units and revenue.

    Uses the stored layout by default. Non-skewed invoices are aggregated and joined within their
    bucket, without a shuffle.
    """
    if not (layout := layout or InvoiceLayout.find(warehouse)):
        raise ValueError("Orders and items haven't been laid out for joins")
    orders, items = warehouse.read_all(layout.orders, layout.items)
    order_totals = orders.join(
        _aggregate_by_invoice(items.where("NOT giant_invoice")), "invoiceno", "left"
    )
    skewed_items = items.where("giant_invoice")
    if not skewed_items.isEmpty():
        # Without repartitioning, each skewed invoice would be aggregated by a single task.
        repartitioned = skewed_items.repartition("transaction_id")
        skewed_totals = _aggregate_by_invoice(repartitioned).toDF(
            "invoiceno", "giant_totals"
        )
        order_totals = order_totals.join(skewed_totals, "invoiceno", "left").withColumn(
            "totals", F.coalesce("totals", "giant_totals")
        )
    return order_totals.select(*ORDERS.columns, "totals.*").fillna(
        0, ["line_count", "product_count"]
    )


def _partition_priced_items(
    items: DataFrame,
    products: DataFrame,
    layout: InvoiceLayout,
    skewed_invoices: DataFrame | None,
) -> DataFrame:
    """Join prices to items and repartition for writing. Null invoice numbers count as one key."""
    priced_items = items.join(
        products.select("stockcode", "unitprice"), "stockcode", "left"
    )
    regular_items = priced_items.withColumn("giant_invoice", F.lit(False))
    if skewed_invoices is None:
        return regular_items.repartition(layout.buckets, "invoiceno")

    skewed_invoices = skewed_invoices.toDF("giant")
    is_skewed = F.expr("invoiceno <=> giant")
    bucketed_items = regular_items.join(skewed_invoices, is_skewed, "anti").repartition(
        layout.buckets, "invoiceno"
    )
    skewed_items = _repartition_and_sort(
        priced_items.join(skewed_invoices, is_skewed, "semi"),
        ["invoiceno", "transaction_id"],
    )
    return bucketed_items.unionByName(
        skewed_items.withColumn("giant_invoice", F.lit(True))
    )


def _find_skewed_invoices(new_items: DataFrame, existing_items: DataFrame) -> DataFrame:
    """Return the invoices that belong in the skew partition. Existing ones keep their partition."""
    skewed_invoices = (
        existing_items.where("giant_invoice").select("invoiceno").distinct()
    )
    if (hot_keys := find_hot_keys(new_items, ["invoiceno"])) is not None:
        is_hot_key = F.expr("invoiceno <=> large")
        existing_keys = existing_items.join(
            hot_keys.toDF("large"), is_hot_key, "left_semi"
        ).select("invoiceno")
        skewed_invoices = skewed_invoices.union(hot_keys.subtract(existing_keys))
    return prepare_join_side(skewed_invoices)


def _aggregate_by_invoice(items: DataFrame) -> DataFrame:
    totals = F.struct(
        F.count("*").alias("line_count"),
        F.count_distinct("stockcode").alias("product_count"),
        F.sum("quantity").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )
    return items.groupBy("invoiceno").agg(totals.alias("totals"))


def _choose_bucket_count(items: DataFrame) -> int:
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    return min(max(parallelism, items.count() // _ITEMS_PER_BUCKET), _MAX_BUCKETS)


def _get_layout_jobs() -> dict[Table, Callable[[Warehouse], object]]:
    """Return each layout's build job, keyed by a table whose existence shows it has run."""
    return {
        ORDERS_BY_CUSTOMER: build_orders_by_customer,
        ORDERS_BY_RANGE: build_orders_by_range,
        ITEMS_BY_INVOICE: build_items_by_invoice,
        PRODUCTS_BY_CODE: build_products_by_code,
        LAYOUT_SETTINGS: build_bucketed_invoice_layout,
    }


def _write_layout(warehouse: Warehouse, target: Table, source: Table) -> int:
    return warehouse.replace(
        target,
        _apply_layout(warehouse, target, *read_at_invoice_grain(warehouse, source)),
    )


def _apply_layout(warehouse: Warehouse, target: Table, df: DataFrame) -> DataFrame:
    """Partition and sort ``df`` to match the ``target`` layout."""
    if target is ORDERS_BY_CUSTOMER:
        df = df.withColumn("month_start", month_start("invoicedate"))
    elif target is ORDERS_BY_RANGE:
        df = (
            Grain(read_ranges(warehouse, LAYOUT_RANGES))
            .placed(df)
            .dropna(subset="range_name")
        )
    return _repartition_and_sort(df, _SORT_ORDERS[target])


def _read_required_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a layout table, raising if it is missing so lookups don't silently return no rows."""
    if not warehouse.holds(table):
        raise ValueError(f"{table} hasn't been laid out")
    return warehouse.read(table)


def _repartition_and_sort(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
