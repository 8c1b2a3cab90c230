"""The grain of a warehouse's orders: one row per invoice, or one per invoice and timestamp.

A migration selects the latter and persists its date ranges in the warehouse. Later loads and
rebuilds infer the grain from those ranges, so they all use the same pair of tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import load_failure_reason
from tillhouse.functions.ranges import DateRange, range_name, validate_no_overlaps
from tillhouse.operators.pick import first_per_key
from tillhouse.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORED_RANGES,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
    Table,
)
from tillhouse.warehouse import TableStore, Warehouse


@dataclass(frozen=True)
class Grain:
    """Order grain: per invoice and timestamp within ``ranges``, or per invoice if that is None."""

    ranges: Sequence[DateRange] | None = None

    @classmethod
    def of(cls, store: TableStore) -> "Grain":
        return cls(read_ranges(store) if store.holds(STORED_RANGES) else None)

    @property
    def orders(self) -> Table:
        return ORDERS if self.ranges is None else TIMED_ORDERS

    @property
    def items(self) -> Table:
        return ORDER_ITEMS if self.ranges is None else TIMED_ORDER_ITEMS

    @property
    def tables(self) -> tuple[Table, ...]:
        """The four target tables that a load appends to."""
        return CUSTOMERS, PRODUCTS, self.orders, self.items

    def placed(self, lines: DataFrame) -> DataFrame:
        """Add the ``range_name`` of each line's order, or null if no range matches."""
        return lines.withColumn(
            "range_name", range_name("invoicedate", self.ranges or ())
        )

    def fault(self) -> Column:
        """Return why a sale can't be loaded as an order item, or null if it can.

        The reason is a ``load_failure_reason`` value, ``undated`` or ``out_of_range``.
        """
        if self.ranges is None:
            return load_failure_reason()
        is_out_of_range = F.isnull(range_name("invoicedate", self.ranges))
        date_error = F.when(F.isnull("invoicedate"), "undated").when(
            is_out_of_range, "out_of_range"
        )
        return F.coalesce(load_failure_reason(), date_error)


def save_ranges(
    warehouse: Warehouse, ranges: Sequence[DateRange], table: Table = STORED_RANGES
) -> None:
    """Persist ``ranges`` for later sessions, by default as the ranges that partition orders."""
    validate_no_overlaps(ranges)
    columns = {
        name: [getattr(date_range, name) for date_range in ranges]
        for name in table.columns
    }
    ranges_df = warehouse.spark.createDataFrame(pa.table(columns), table.schema)
    warehouse.replace(table, ranges_df.coalesce(1))


def read_ranges(store: TableStore, table: Table = STORED_RANGES) -> list[DateRange]:
    return [DateRange(*row) for row in store.read(table).collect()]


def read_at_invoice_grain(store: TableStore, *tables: Table) -> list[DataFrame]:
    """Read tables like ``read_all``, with ``ORDERS`` and ``ORDER_ITEMS`` from either stored grain.

    An invoice stored under several timestamps is deduplicated to its earliest order.
    """
    is_timestamp_grain = store.holds(STORED_RANGES)

    def read_table(table: Table) -> DataFrame:
        if is_timestamp_grain and table is ORDER_ITEMS:
            return store.read(TIMED_ORDER_ITEMS).select(*table.columns)
        if is_timestamp_grain and table is ORDERS:
            value_columns = ["invoicedate", "customerid"]
            return first_per_key(
                store.read(TIMED_ORDERS), table.key, value_columns, "invoicedate"
            )
        return store.read(table)

    return list(map(read_table, tables))
