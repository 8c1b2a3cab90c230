"""Test writes, idempotency and failure handling in the cleaning, normalisation and rebuild jobs."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import rows
from tests.support.samples import clean_lines, create_table_df, staged_lines
from tests.support.snapshots import write_snapshot
from tillhouse.functions.ranges import DateRange
from tillhouse.jobs.normalise import load_table, normalise, refresh_products
from tillhouse.jobs.ranged_orders import reload_ranged_orders
from tillhouse.jobs.star import append_missing_facts, rebuild_star
from tillhouse.jobs.transform import transform
from tillhouse.operators.constraints import IntegrityError
from tillhouse.queries.cleaning import split_sales_and_returns
from tillhouse.tables import (
    CLEAN,
    DIM_PRODUCT,
    FACT_SALES,
    FILE_COLUMNS,
    NORMALISED,
    PRODUCTS,
    REJECTED,
    RETURNS,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
)


def test_repeated_runs_continue_key_sequence_and_append_rejects(spark, warehouse):
    batch = staged_lines(
        spark, {"customerid": None, "invoicedate": "pending"}, {"quantity": 0}, {}
    )
    first = transform(warehouse, batch)
    second = transform(warehouse, batch)
    assert (first.max_clean_key, second.max_clean_key) == (5001, 5003)
    assert (second.valid_transactions, second.dropped, second.rejected) == (1, 1, 1)
    assert rows(warehouse.read(REJECTED).select("invoicedate")) == [("pending",)] * 2


def test_invalid_date_fails_strict_run_without_writing(spark, warehouse):
    batch = staged_lines(
        spark, {"customerid": None}, {"invoicedate": "2011-02-30 10:00:00"}
    )
    assert transform(warehouse, batch).status == "failed"
    assert not any(map(warehouse.holds, (CLEAN, RETURNS, REJECTED)))


def test_transform_accepts_source_column_names_and_skips_empty_audit(spark, warehouse):
    batch = staged_lines(spark, {}).toDF("src_ord", "load_date", *FILE_COLUMNS)
    assert transform(warehouse, batch).valid_transactions == 1
    assert not warehouse.holds(REJECTED)


def test_empty_batch_does_not_return_previous_batch_sales(spark, tmp_path):
    snapshot = write_snapshot(tmp_path, {CLEAN: rows(clean_lines(spark, {}))})
    assert rows(split_sales_and_returns(spark, snapshot)) == []


def test_error_lists_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="customerid, unitprice"):
        transform(warehouse, staged_lines(spark, {}).drop("unitprice", "customerid"))


def test_normalise_is_insert_only_and_idempotent(spark, warehouse):
    warehouse.replace(CLEAN, clean_lines(spark, {}))
    assert normalise(warehouse).total_inserted == 4
    later_lines = clean_lines(
        spark, {"quantity": 9}, {"unitprice": 9.99, "country": "L" * 101}
    )
    warehouse.replace(CLEAN, later_lines)
    assert normalise(warehouse).rows_inserted == {
        "customers": 0,
        "products": 0,
        "orders": 0,
        "order_items": 1,
    }
    assert rows(warehouse.read(PRODUCTS)) == [("A", "MUG", Decimal(2))]
    assert normalise(warehouse).status == "no_op"


@pytest.mark.parametrize(
    ("fault", "problems"),
    [
        ({"invoiceno": None}, ["orders.null_key"]),
        (
            {"invoiceno": "9" * 51},
            ["order_items.invoiceno_fits", "orders.invoiceno_fits"],
        ),
        (
            {"stockcode": "K" * 51},
            ["order_items.stockcode_fits", "products.stockcode_fits"],
        ),
        ({"customerid": 8, "country": "L" * 101}, ["customers.country_fits"]),
        ({"quantity": -1}, ["order_items.quantity_not_negative"]),
        ({"unitprice": -0.00001}, ["products.price_not_negative"]),
        ({"unitprice": float("nan")}, ["products.price_fits"]),
    ],
)
def test_constraint_violation_leaves_all_tables_empty(
    spark, warehouse, fault, problems
):
    warehouse.replace(CLEAN, clean_lines(spark, {}, fault))
    with pytest.raises(IntegrityError) as exc_info:
        normalise(warehouse)
    assert list(exc_info.value.violations) == problems
    assert all(table.isEmpty() for table in warehouse.read_all(*NORMALISED))


@pytest.mark.parametrize("table", NORMALISED, ids=str)
def test_load_table_is_idempotent(spark, warehouse, table):
    lines = clean_lines(spark, {})
    assert [load_table(warehouse, table, lines) for _ in range(2)] == [1, 0]


def test_refresh_products_is_idempotent(spark, warehouse):
    warehouse.append(
        PRODUCTS,
        create_table_df(spark, PRODUCTS, [("A", "OLD", None), ("B", None, None)]),
    )
    lines = clean_lines(spark, {"description": None}, {"stockcode": "C"})
    actions = [
        [row[-1] for row in rows(refresh_products(warehouse, lines))] for _ in range(2)
    ]
    assert actions == [["updated", "unchanged", "inserted"], ["unchanged"] * 3]
    assert rows(warehouse.read(PRODUCTS))[0] == ("A", None, Decimal(2))


def test_ranged_reload_skips_invalid_rows_and_strict_mode_aborts(spark, warehouse):
    spring = [DateRange("spring", datetime(2011, 3, 1, 10), datetime(2011, 6, 1))]
    lines = clean_lines(
        spark, {}, {"quantity": 0}, {"invoicedate": datetime(2011, 6, 1)}
    )
    orders = reload_ranged_orders(warehouse, lines, spring)
    assert rows(orders.select("range_name", "item_count")) == [(None, 1), ("spring", 1)]
    with pytest.raises(IntegrityError, match="unplaceable_orders"):
        reload_ranged_orders(
            warehouse, lines.where("transaction_id = 3"), spring, strict=True
        )
    assert rows(warehouse.read(TIMED_ORDERS).select("range_name")) == [("spring",)]
    assert rows(warehouse.read(TIMED_ORDER_ITEMS).select("transaction_id")) == [(1,)]


def test_ranges_must_not_overlap(spark, warehouse):
    ranges = [
        DateRange(name, datetime(2011, 1, 1), datetime(2011, 2, 1)) for name in "ab"
    ]
    with pytest.raises(ValueError, match="overlap"):
        reload_ranged_orders(warehouse, clean_lines(spark, {}), ranges)


@pytest.fixture
def star_of_one_sale(spark, warehouse):
    warehouse.replace(CLEAN, clean_lines(spark, {}))
    normalise(warehouse)
    rebuild_star(warehouse)
    return warehouse


def test_join_fan_out_fails_rebuild_and_preserves_existing_star(star_of_one_sale):
    warehouse = star_of_one_sale
    warehouse.append(PRODUCTS, warehouse.read(PRODUCTS))
    with pytest.raises(IntegrityError) as exc_info:
        rebuild_star(warehouse)
    assert exc_info.value.violations == {
        "dim_product.repeated": 2,
        "fact_sales.repeated": 2,
    }
    assert [table.count() for table in warehouse.read_all(DIM_PRODUCT, FACT_SALES)] == [
        1,
        1,
    ]


def test_incremental_fact_load_matches_full_rebuild(spark, star_of_one_sale):
    warehouse = star_of_one_sale
    lines = clean_lines(
        spark, {}, {"unitprice": 9.0}, {"invoiceno": "101", "stockcode": "B"}
    )
    assert append_missing_facts(warehouse, lines) == 0
    warehouse.replace(CLEAN, lines)
    normalise(warehouse)
    assert [append_missing_facts(warehouse, lines) for _ in range(2)] == [2, 0]
    incremental_facts = rows(warehouse.read(FACT_SALES))
    rebuild_star(warehouse)
    assert incremental_facts == rows(warehouse.read(FACT_SALES))
