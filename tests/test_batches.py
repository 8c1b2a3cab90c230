"""Tests that logged loads produce the same tables regardless of batching, failures or replays."""

from datetime import date
from decimal import Decimal
from operator import attrgetter

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.samples import staged_lines
from tests.support.stops import inject_failure_after
from tillhouse.jobs.batch_log import OUTCOME_COLUMNS, read_finished_batches
from tillhouse.jobs.batches import LoadOptions, load_batch, load_deliveries
from tillhouse.jobs.uploads import load_uploads
from tillhouse.operators.constraints import IntegrityError
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import (
    ALL_TABLES,
    BATCH_LOG,
    CLEAN,
    NORMALISED,
    ORDER_ITEMS,
    PRODUCTS,
    QUARANTINE,
    REFUSED_UPLOADS,
    REJECTED,
    RETURN_ARCHIVE,
    RETURNS,
    STAGED,
)

OUTPUT_TABLES = (*NORMALISED, REJECTED, RETURN_ARCHIVE, QUARANTINE)


@pytest.fixture
def one_of_each(spark):
    return staged_lines(
        spark, {"customerid": None}, {}, {"invoiceno": None}, {"quantity": -1}
    )


def count_table_rows(warehouse, tables=OUTPUT_TABLES):
    return [df.count() for df in warehouse.read_all(*tables)]


def test_backfill_matches_daily_incremental_loads(spark, snapshots, open_warehouse):
    staged_df = Snapshot(spark, snapshots["awkward"]).read(STAGED)
    backfilled = open_warehouse("at once")
    incremental = open_warehouse("day by day")
    batch_log_df = load_deliveries(backfilled, staged_df)
    for (load_date,) in rows(staged_df.select("load_date").distinct()):
        load_batch(
            incremental, staged_df.where(f"load_date = '{load_date}'"), str(load_date)
        )

    assert rows(batch_log_df) == rows(read_finished_batches(incremental))
    for table in OUTPUT_TABLES:
        assert_same_rows(backfilled.read(table), rows(incremental.read(table)))


@pytest.mark.parametrize(
    "last_write", [BATCH_LOG, REJECTED, PRODUCTS, ORDER_ITEMS], ids=str
)
def test_restart_completes_interrupted_load(open_warehouse, one_of_each, last_write):
    failing_warehouse = open_warehouse()
    with inject_failure_after(failing_warehouse, "append", last_write):
        load_batch(failing_warehouse, one_of_each, "a/b c")
    warehouse = open_warehouse()
    result = load_batch(warehouse, one_of_each, "a/b c")
    assert (result.status, result.first_key, result.last_key) == ("success", 5000, 5002)
    assert attrgetter(*OUTCOME_COLUMNS)(result) == (1, 1, 1, 1, 1)
    assert count_table_rows(warehouse) == [1] * len(OUTPUT_TABLES)


def test_replay_is_idempotent_and_next_batch_continues_key_sequence(
    warehouse, one_of_each
):
    results = [
        load_batch(warehouse, one_of_each, batch_id) for batch_id in ("a", "a", "b")
    ]
    get_outcome = attrgetter("status", "first_key", "new_order_items", "quarantined")
    assert list(map(get_outcome, results)) == [
        ("success", 5000, 1, 1),
        ("no_op", 5000, 0, 0),
        ("success", 5003, 1, 1),
    ]


def test_backfill_skips_completed_days_and_reuses_keys_of_interrupted_days(
    spark, warehouse
):
    def make_daily_lines(*days):
        overrides = (
            {"src_ord": n, "load_date": date(2011, 3, n), "quantity": n} for n in days
        )
        return staged_lines(spark, *overrides)

    load_deliveries(warehouse, make_daily_lines(2))
    with inject_failure_after(warehouse, "append", BATCH_LOG):
        load_deliveries(warehouse, make_daily_lines(2, 3))
    assert load_deliveries(warehouse, make_daily_lines(1, 2, 3, 4)).count() == 4
    items_df = warehouse.read(ORDER_ITEMS).select("transaction_id", "quantity")
    assert rows(items_df) == [(5000, 2), (5001, 3), (5002, 1), (5003, 4)]


def test_interrupted_batch_cannot_resume_with_different_input(
    spark, warehouse, one_of_each
):
    with inject_failure_after(warehouse, "append", BATCH_LOG):
        load_batch(warehouse, staged_lines(spark, {}), "a")
    with pytest.raises(ValueError, match="other lines"):
        load_batch(warehouse, one_of_each, "a")


def test_strict_load_writes_nothing_on_invalid_sale(warehouse, one_of_each):
    with pytest.raises(IntegrityError, match="faulty_sales"):
        load_batch(warehouse, one_of_each, "a", LoadOptions(strict=True))
    assert not any(map(warehouse.holds, ALL_TABLES))


def test_clean_table_contains_all_sales_for_edge_case_batches(spark, warehouse):
    def load_and_summarise(batch_id, df, **options):
        result = load_batch(
            warehouse, df, batch_id, LoadOptions(keep_clean=True, **options)
        )
        keys = (
            [key for key, *_ in rows(table)]
            for table in warehouse.read_all(CLEAN, RETURNS)
        )
        return *keys, result.quarantined, result.new_orders, result.new_order_items

    nulls = dict.fromkeys(("stockcode", "description", "invoicedate", "country"))
    staged_df = staged_lines(
        spark, {}, {}, nulls, {"invoiceno": None}, {"quantity": -1}, {"quantity": 0}
    )
    assert load_and_summarise("odd", staged_df) == (
        [5000, 5001, 5002, 5003],
        [5004],
        1,
        1,
        3,
    )
    assert load_and_summarise("no sale", staged_df.where("quantity <= 0")) == (
        [],
        [5006],
        0,
        0,
        0,
    )
    assert load_and_summarise("empty", staged_df.limit(0)) == ([], [5006], 0, 0, 0)
    sale_df = staged_df.where("src_ord = 0")
    bigint_df = sale_df.withColumn("quantity", sale_df.quantity.cast("bigint"))
    assert load_and_summarise("other types", bigint_df) == ([5008], [], 0, 0, 1)
    assert load_and_summarise("archived", sale_df, reversible=True) == (
        [5009],
        [],
        0,
        0,
        1,
    )
    assert load_and_summarise(
        "rejected", staged_lines(spark, {"customerid": None})
    ) == ([], [], 0, 0, 0)


def test_batch_without_customers_has_no_keys(spark, warehouse):
    result = load_batch(warehouse, staged_lines(spark, {"customerid": None}), "a")
    assert (result.status, result.rejected, result.first_key, result.last_key) == (
        "no_op",
        1,
        None,
        None,
    )


def test_uploads_load_atomically_and_in_order(spark, warehouse):
    staged_df = staged_lines(
        spark,
        {"stockcode": "ONLY REFUSED", "invoiceno": "101", "customerid": 8},
        {"invoicedate": "pending"},
        {"unitprice": 3.0, "invoicedate": "3/1/2011 9:00"},
        {"customerid": None, "invoicedate": "pending"},
        {"unitprice": 4.0},
    )
    uploads_df = staged_df.selectExpr(
        "src_ord AS line_id", "src_ord DIV 2 AS upload_id", "*"
    )
    for _ in range(2):
        results_df = load_uploads(
            warehouse, uploads_df.drop("src_ord", "load_date"), "uploads"
        )
        assert [status for _, status, *_ in rows(results_df)] == [
            "refused",
            "success",
            "success",
        ]
        assert count_table_rows(warehouse, NORMALISED) == [1, 1, 1, 2]
        assert rows(warehouse.read(PRODUCTS)) == [("A", "MUG", Decimal(3))]
        assert (
            rows(warehouse.read(REFUSED_UPLOADS).select("reason"))
            == [("bad_date",)] * 2
        )
