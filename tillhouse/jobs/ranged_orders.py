"""Orders keyed by invoice and timestamp, and partitioned by date range."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ranges import ORDER_RANGES, DateRange, range_name
from tillhouse.jobs.rebuild import rebuild_tables
from tillhouse.operators.constraints import raise_on_violations
from tillhouse.plans.normalised import extract_timed_items, extract_timed_orders
from tillhouse.runtime import materialise_with_metrics
from tillhouse.tables import TIMED_ORDER_ITEMS, TIMED_ORDERS
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Checks that assume the lines were validated and their customers and products already loaded.
FULL_LOAD_CHECKS = (
    "invoiceno_fits",
    "stockcode_fits",
    "order_customer",
    "item_product",
)


def reload_ranged_orders(
    warehouse: Warehouse,
    lines: DataFrame,
    ranges: Sequence[DateRange] = ORDER_RANGES,
    *,
    strict: bool = False,
    waived: Collection[str] = FULL_LOAD_CHECKS,
) -> DataFrame:
    """Overwrite the timed order and item tables from ``lines`` and return all orders.

    There is no default partition. An order with no invoice number or outside all ``ranges`` is
    returned with a null ``range_name``, and neither it nor its items are written. In ``strict``
    mode it raises ``IntegrityError`` instead, leaving both tables unchanged. In either mode, so
    does any key violation, or any check or foreign key violation that isn't ``waived``.
    """
    orders, metrics = materialise_with_metrics(
        extract_timed_orders(lines).withColumn("range_name", _order_range_name(ranges)),
        unplaceable_orders=F.count_if(F.isnull("range_name")),
    )
    if strict:
        raise_on_violations(metrics)
    if metrics["unplaceable_orders"]:
        log.warning(
            "%d orders have no invoice number or fit no range",
            metrics["unplaceable_orders"],
        )
    items = extract_timed_items(lines).withColumn(
        "range_name", _order_range_name(ranges)
    )
    table_dfs = {TIMED_ORDERS: orders, TIMED_ORDER_ITEMS: items}
    in_range_dfs = {
        table: df.dropna(subset="range_name") for table, df in table_dfs.items()
    }
    rebuild_tables(warehouse, in_range_dfs, waived)
    return orders.select(*TIMED_ORDERS.columns, "item_count")


def _order_range_name(ranges: Sequence[DateRange]) -> Column:
    return F.when(F.isnotnull("invoiceno"), range_name("invoicedate", ranges))
