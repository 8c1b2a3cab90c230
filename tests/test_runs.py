"""End-to-end pipeline tests, from a hand-written ledger file to the reports."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import rows
from tests.support.files import HEADER
from tests.support.samples import LEDGER_CSV, clean_lines, staged_lines
from tests.support.stops import inject_failure_after
from tillhouse.functions.dates import ALL_DATE_PARSERS
from tillhouse.jobs.archive import reload_archive
from tillhouse.jobs.ranged_orders import reload_ranged_orders
from tillhouse.jobs.runs import run_full_extract, migrate, run_from_files
from tillhouse.jobs.staging import stage_files
from tillhouse.jobs.star import rebuild_and_report
from tillhouse.operators.constraints import IntegrityError
from tillhouse.queries.reports import top_products_by_revenue
from tillhouse.tables import (
    CLEAN,
    FACT_SALES,
    NORMALISED,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    REFUSED_ARCHIVE_LINES,
    REJECTED,
    RETURNS,
    STAGED,
    TIMED_ORDERS,
)


@pytest.fixture
def ledger_folder(landing):
    (landing / "ledger.csv").write_text(LEDGER_CSV)
    return str(landing)


def report(run, name):
    return [tuple(row) for row in run.star.reports[name].delivered().collect()]


def keys(warehouse, table):
    return [key for key, *_ in rows(warehouse.read(table))]


def test_scheduled_run(warehouse, ledger_folder):
    run = run_from_files(warehouse, ledger_folder, "first")

    assert run.status == "success"
    assert (run.staging.row_count, run.load.rejected, run.star.fact_table_rows) == (
        13,
        2,
        7,
    )
    assert keys(warehouse, CLEAN) == [5000, 5001, 5002, 5006, 5007, 5008, 5009]
    assert keys(warehouse, RETURNS) == [5003, 5010]
    assert run.star.dimension_tables == {
        "dim_customer": 3,
        "dim_product": 5,
        "dim_date": 4,
    }
    assert report(run, "top_countries_by_revenue") == [
        ("United Kingdom", Decimal("42.18"), 1),
        ("Germany", Decimal("29.63"), 1),
        ("France", Decimal("15.00"), 2),
    ]
    assert report(run, "top_products_by_revenue") == [
        ("CREAM HEART HOLDER", 22, Decimal("64.90")),
        (None, 5, Decimal("10.00")),
        ('7" FRAME, RED', 2, Decimal("6.78")),
        ("MUG", 5, Decimal("5.13")),
    ]
    assert report(run, "monthly_revenue_trend") == [
        (2010, 12, Decimal("42.18")),
        (2011, 1, Decimal("5.00")),
        (2011, 6, Decimal("29.63")),
        (2011, 12, Decimal("10.00")),
    ]


def test_retry_after_failure_loads_no_duplicates(open_warehouse, ledger_folder):
    failing_warehouse = open_warehouse()
    with inject_failure_after(failing_warehouse, "append", ORDERS):
        run_from_files(failing_warehouse, ledger_folder, "first")
    warehouse = open_warehouse()
    assert run_from_files(warehouse, ledger_folder, "first").star.fact_table_rows == 7
    assert [df.count() for df in warehouse.read_all(*NORMALISED, REJECTED)] == [
        3,
        5,
        4,
        7,
        2,
    ]


def test_run_ends_after_cleaning_when_nothing_is_staged(warehouse, landing):
    (landing / "ledger.csv").write_text(HEADER)
    run = run_from_files(warehouse, str(landing), "first")
    assert (run.status, run.star) == ("no_data", None)
    assert not any(map(warehouse.holds, (CLEAN, FACT_SALES, *NORMALISED)))


def test_full_extract_is_idempotent(warehouse, ledger_folder):
    for _ in range(2):
        summary = run_full_extract(warehouse, ledger_folder).cleaning
        assert (summary.valid_transactions, summary.returns, summary.dropped) == (
            7,
            2,
            2,
        )
        assert keys(warehouse, RETURNS) == [1003, 1010]
        assert warehouse.read(REJECTED).count() == 2


def test_migration_uses_line_level_timestamps(warehouse, ledger_folder):
    stage_files(warehouse, ledger_folder)
    run = migrate(warehouse)
    assert rows(warehouse.read(TIMED_ORDERS).groupBy("range_name").count()) == [
        ("orders_2010_12", 1),
        ("orders_2011_h1", 2),
        ("orders_2011_h2", 2),
    ]
    assert report(run, "monthly_revenue_trend")[2:4] == [
        (2011, 6, Decimal("0.13")),
        (2011, 7, Decimal("29.50")),
    ]


def test_migration_quarantines_invalid_rows_unless_strict(spark, warehouse):
    invalid_rows = (
        {"invoiceno": None},
        {"invoicedate": None},
        {"invoicedate": str(datetime(2012, 1, 1))},
    )
    warehouse.replace(STAGED, staged_lines(spark, {}, *invalid_rows))
    with pytest.raises(IntegrityError) as exc_info:
        migrate(warehouse, strict=True)
    assert exc_info.value.violations == {
        "null_invoice": 1,
        "out_of_range": 1,
        "undated": 1,
    }
    assert not warehouse.holds(PRODUCTS)

    assert migrate(warehouse).star.fact_table_rows == 1
    assert rows(warehouse.read(QUARANTINE).select("transaction_id", "fault")) == [
        (1001, "null_invoice"),
        (1002, "undated"),
        (1003, "out_of_range"),
    ]


def test_run_after_migration_preserves_star_schema_history(
    spark, open_warehouse, ledger_folder, landing
):
    stage_files(open_warehouse(), ledger_folder)
    history = report(migrate(open_warehouse()), "monthly_revenue_trend")
    new_lines = "700001,20002,MUG,8,8/1/2011 9:00,9.0,12001,France\n700002,NEW,,1,,1.0,12003,Spain"
    (landing / "ledger.csv").write_text(f"{HEADER}\n{new_lines}")

    warehouse = open_warehouse()
    run = run_from_files(warehouse, ledger_folder, "daily")
    assert report(run, "monthly_revenue_trend") == sorted(
        [*history, (2011, 8, Decimal(10))]
    )
    assert (run.load.first_key, run.load.new_order_items, run.load.new_products) == (
        1010,
        1,
        1,
    )
    assert rows(warehouse.read(QUARANTINE).select("invoiceno", "fault")) == [
        ("700002", "undated")
    ]
    assert rebuild_and_report(open_warehouse()).fact_table_rows == 8
    assert ("MUG", 13, Decimal("15.13")) in rows(
        top_products_by_revenue(spark, warehouse.root)
    )
    with pytest.raises(ValueError, match="replace what loads have stored"):
        migrate(warehouse)


def test_migration_parses_configured_date_formats(spark, warehouse):
    raw_dates = [
        "2/3/2011 4:05",
        "2011-02-03",
        "2011-02-03 10:00",
        "2011-02-03T11:00:07",
        "2011-02-30",
    ]
    warehouse.replace(
        STAGED, staged_lines(spark, *({"invoicedate": text} for text in raw_dates))
    )
    migrate(warehouse, date_forms=ALL_DATE_PARSERS)
    actual = rows(warehouse.read(TIMED_ORDERS).select("invoicedate"))
    assert actual == [
        (datetime(2011, 2, 3, *time),) for time in ((), (4, 5), (10,), (11, 0, 7))
    ]


def test_full_reload_validates_lengths_and_foreign_keys_of_partitioned_tables(
    spark, warehouse
):
    with pytest.raises(IntegrityError) as exc_info:
        reload_ranged_orders(
            warehouse, clean_lines(spark, {"stockcode": "K" * 51}), waived=()
        )
    assert list(exc_info.value.violations) == [
        "timed_order_items.item_product",
        "timed_order_items.stockcode_fits",
        "timed_orders.order_customer",
    ]


def test_archive_reload_rejects_sales_with_unknown_customers(warehouse, ledger_folder):
    with pytest.raises(IntegrityError, match="unknown_customer"):
        reload_archive(warehouse, ledger_folder, strict=True)
    assert not warehouse.holds(TIMED_ORDERS)
    reload_archive(warehouse, ledger_folder)
    assert warehouse.read(REFUSED_ARCHIVE_LINES).count() == 7


def test_large_numbers_are_preserved_unless_they_overflow_column_type(
    open_warehouse, landing
):
    lines = ["1,A,,1,,1.5,1e14,Aland", "2,B,,1,,1e14,7,Aland", "3,C,,1,,2.5,7,Aland"]
    (landing / "ledger.csv").write_text("\n".join([HEADER, *lines]))
    extract_warehouse = open_warehouse("extracted")
    load_warehouse = open_warehouse("loaded")
    run_full_extract(extract_warehouse, str(landing))
    clean_df = extract_warehouse.read(CLEAN).select(
        "transaction_id", "unitprice", "customerid"
    )
    assert rows(clean_df) == [(1000, 1.5, 10**14), (1001, 1e14, 7), (1002, 2.5, 7)]
    assert (
        run_from_files(load_warehouse, str(landing), "first").star.fact_table_rows == 3
    )
    assert [price for *_, price in rows(load_warehouse.read(PRODUCTS))] == [
        1.5,
        None,
        2.5,
    ]
