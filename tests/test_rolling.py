"""Tests for adding and retiring the date-range partitions of the order tables."""

from datetime import datetime

import pytest

from tests.support.compare import rows
from tests.support.samples import staged_lines
from tests.support.stops import inject_failure_after
from tillhouse.functions.ranges import DateRange
from tillhouse.grain import Grain
from tillhouse.jobs.batches import load_batch
from tillhouse.jobs.rolling import roll_ranges, store_by_range
from tillhouse.tables import (
    QUARANTINE,
    RETIRED_ITEMS,
    RETIRED_ORDERS,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
    UNPLACED_ITEMS,
    UNPLACED_ORDERS,
)

JAN, FEB, MAR = (
    DateRange(f"2011/{month}", datetime(2011, month, 1), datetime(2011, month + 1, 1))
    for month in (1, 2, 3)
)


def sales(spark, **months):
    overrides = (
        {"invoiceno": n, "invoicedate": f"2011-0{m}-01 00:00:00"}
        for n, m in months.items()
    )
    return staged_lines(spark, *overrides)


def test_roll_ranges_recovers_from_failure_without_rewriting_other_partitions(
    spark, open_warehouse
):
    def read_invoices(table):
        return "".join(
            invoice for (invoice,) in rows(warehouse.read(table).select("invoiceno"))
        )

    def list_february_files():
        items_df = warehouse.read(TIMED_ORDER_ITEMS).where(FEB.contains("invoicedate"))
        return rows(items_df.select("_metadata.file_path"))

    warehouse = open_warehouse()
    load_batch(warehouse, sales(spark, a=1, b=2, c=3, d=4), "per invoice")
    store_by_range(warehouse, [JAN, FEB])
    load_batch(warehouse, sales(spark, e=3, f=4), "by range")
    files_before = list_february_files()
    with pytest.raises(ValueError, match="overlap"):
        roll_ranges(warehouse, [DateRange("winter", FEB.start, MAR.end)])
    with inject_failure_after(warehouse, "append", TIMED_ORDER_ITEMS):
        roll_ranges(warehouse, [MAR], [JAN.name])

    for warehouse in (open_warehouse(), open_warehouse()):
        roll_ranges(warehouse, [MAR], [JAN.name])
        assert Grain.of(warehouse).ranges == [FEB, MAR]
        assert read_invoices(TIMED_ORDERS) == read_invoices(TIMED_ORDER_ITEMS) == "bce"
        assert read_invoices(RETIRED_ORDERS) == read_invoices(RETIRED_ITEMS) == "a"
        assert read_invoices(UNPLACED_ORDERS) == read_invoices(UNPLACED_ITEMS) == "d"
        assert read_invoices(QUARANTINE) == "f"
        assert list_february_files() == files_before
