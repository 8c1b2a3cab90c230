"""Tests for incremental star schema updates and batch rollback."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest

from tests.support.compare import rows
from tests.support.samples import create_table_df, staged_lines
from tests.support.stops import inject_failure_after
from tillhouse.grain import Grain
from tillhouse.jobs.batches import LoadOptions, load_batch
from tillhouse.jobs.runs import migrate, run_from_staging
from tillhouse.jobs.star import rebuild_star
from tillhouse.jobs.withdrawal import roll_back_batch
from tillhouse.operators.constraints import IntegrityError
from tillhouse.tables import (
    BATCH_LOG,
    DIMENSIONS,
    FACT_SALES,
    NORMALISED,
    ORDER_ITEMS,
    REJECTED,
    RETURN_ARCHIVE,
    SALE_ARCHIVE,
    STAGED,
    WAITING_ITEMS,
)

EXTEND_STAR_OPTIONS = LoadOptions(extend_star=True)
REVERSIBLE_OPTIONS = LoadOptions(reversible=True)


def collect_table_rows(warehouse, tables=(*DIMENSIONS, FACT_SALES)):
    return [rows(warehouse.read(table)) for table in tables]


def test_incremental_star_matches_rebuild_after_failures_and_mixed_loads(
    spark, warehouse
):
    def make_daily_batch(day, *overrides):
        sale = {"invoiceno": str(day), "invoicedate": f"2011-03-0{day} 10:00:00"}
        return staged_lines(spark, sale | {"customerid": day}, *overrides)

    # These orphaned items get fact rows only once their orders and products arrive.
    warehouse.append(
        ORDER_ITEMS,
        create_table_df(spark, ORDER_ITEMS, [(1, "2", "A", 5), (2, "1", "B", 5)]),
    )
    rebuild_star(warehouse)
    for day, failure_point in (
        (1, ("append", FACT_SALES)),
        (2, ("replace", WAITING_ITEMS)),
    ):
        with inject_failure_after(warehouse, *failure_point):
            load_batch(
                warehouse, make_daily_batch(day), f"day {day}", EXTEND_STAR_OPTIONS
            )
        load_batch(warehouse, make_daily_batch(day), f"day {day}", EXTEND_STAR_OPTIONS)
    rows_before = collect_table_rows(warehouse)
    files_before = warehouse.read(FACT_SALES).inputFiles()
    with pytest.raises(IntegrityError):
        load_batch(
            warehouse,
            make_daily_batch(9, {"invoiceno": None}),
            "bad",
            replace(EXTEND_STAR_OPTIONS, strict=True),
        )
    assert collect_table_rows(warehouse) == rows_before and len(rows_before[-1]) == 3

    load_batch(warehouse, make_daily_batch(3), "leaves the star alone")
    warehouse.replace(STAGED, make_daily_batch(4, {"stockcode": "B"}))
    assert (
        run_from_staging(warehouse, "day 4", EXTEND_STAR_OPTIONS).star.fact_table_rows
        == 7
    )
    assert set(files_before) < set(warehouse.read(FACT_SALES).inputFiles())
    incremental_rows = collect_table_rows(warehouse)
    rebuild_star(warehouse)
    assert collect_table_rows(warehouse) == incremental_rows


def test_items_with_null_or_duplicate_keys_stay_pending_until_key_has_fact_row(
    spark, warehouse
):
    def load_and_count_keys(batch_id, *overrides):
        load_batch(
            warehouse, staged_lines(spark, *overrides), batch_id, EXTEND_STAR_OPTIONS
        )
        dfs = warehouse.read_all(FACT_SALES, WAITING_ITEMS)
        return [Counter(row.transaction_id for row in df.collect()) for df in dfs]

    # Synthetic bad rows: a duplicate key, a null key, a null invoice and a null stock code.
    duplicates = [(1, "100", "A", 5), (1, "101", "A", 5)]
    nulls = [(None, "9", "A", 5), (2, None, "A", 5), (3, "100", None, 5)]
    warehouse.append(
        ORDER_ITEMS, create_table_df(spark, ORDER_ITEMS, duplicates + nulls)
    )
    rebuild_star(warehouse)
    assert load_and_count_keys("no sale", {"quantity": -1}) == [
        Counter(),
        Counter([1, 1, None, 2, 3]),
    ]
    pending = Counter([None, 2, 3, 6])
    null_fields = {"invoicedate": None, "description": None}
    assert load_and_count_keys("first", null_fields, {"stockcode": None}) == [
        Counter([1, 5]),
        pending,
    ]
    assert load_and_count_keys("second", {"invoiceno": "101"}) == [
        Counter([1, 5, 7]),
        pending,
    ]


def test_rollback_restores_migrated_warehouse_after_incremental_load(spark, warehouse):
    warehouse.replace(STAGED, staged_lines(spark, {}))
    migrate(warehouse)
    tables = (*Grain.of(warehouse).tables, *DIMENSIONS, FACT_SALES)
    migrated_rows = collect_table_rows(warehouse, tables)
    batch_df = staged_lines(
        spark, {}, {"invoicedate": "2011-09-01 10:00:00", "customerid": 8}
    )
    load_batch(
        warehouse, batch_df, "later", replace(EXTEND_STAR_OPTIONS, reversible=True)
    )
    assert [
        len(table_rows) for table_rows in collect_table_rows(warehouse, tables)
    ] == [2, 1, 2, 3, 2, 1, 2, 3]
    roll_back_batch(warehouse, "later")
    assert collect_table_rows(warehouse, tables) == migrated_rows


def test_rollback_resumes_after_failure_and_reassigns_shared_rows_to_next_batch(
    spark, warehouse
):
    bad_rows = (
        {"unitprice": 99.0},
        {"invoiceno": "101"},
        {"customerid": None},
        {"quantity": -1},
    )
    load_batch(
        warehouse,
        staged_lines(spark, *bad_rows, {"unitprice": 99.0}),
        "wrong",
        REVERSIBLE_OPTIONS,
    )
    load_batch(warehouse, staged_lines(spark, {}), "right", REVERSIBLE_OPTIONS)
    with inject_failure_after(warehouse, "replace", REJECTED):
        roll_back_batch(warehouse, "wrong")

    assert rows(
        roll_back_batch(warehouse, "wrong").where("table_name <> 'order_items'")
    ) == [
        ("customers", "7", "kept"),
        ("orders", "100", "kept"),
        ("orders", "101", "deleted"),
        ("products", "A", "changed"),
    ]
    assert collect_table_rows(warehouse, (*NORMALISED, REJECTED, RETURN_ARCHIVE)) == [
        [(7, "Aland")],
        [("A", "MUG", 2)],
        [("100", datetime(2011, 3, 1, 10), 7)],
        [(5004, "100", "A", 1)],
        [],
        [],
    ]
    assert rows(warehouse.read(FACT_SALES).select("transaction_id", "revenue")) == [
        (5004, 2)
    ]
    roll_back_batch(warehouse, "right")
    assert not any(collect_table_rows(warehouse, NORMALISED))
    assert warehouse.read(BATCH_LOG).where("state = 'withdrawn'").count() == 2


def test_rollback_rejects_non_reversible_or_unknown_batch(spark, warehouse):
    load_batch(warehouse, staged_lines(spark, {}), "plain")
    for batch_id, expected_error in (("plain", "reversible"), ("other", "no batch")):
        with pytest.raises(ValueError, match=expected_error):
            roll_back_batch(warehouse, batch_id)
    assert warehouse.read(ORDER_ITEMS).count() == 1


@pytest.mark.parametrize("step", ["extend_lookups", "log_done"])
def test_sales_are_archived_exactly_once_after_rejection_and_failure(
    spark, open_warehouse, step
):
    other_rows = (
        {"quantity": -1},
        {"customerid": None},
        {"invoiceno": None},
        {"unitprice": 0.0},
    )
    lines_df = staged_lines(spark, {}, *other_rows)
    batch_id = "007"
    warehouse = open_warehouse()
    with pytest.raises(IntegrityError):
        load_batch(
            warehouse, lines_df, batch_id, replace(REVERSIBLE_OPTIONS, strict=True)
        )
    assert not warehouse.holds(SALE_ARCHIVE)
    with patch(f"tillhouse.jobs.batches.{step}", side_effect=KeyError), pytest.raises(
        KeyError
    ):
        load_batch(warehouse, lines_df, batch_id, REVERSIBLE_OPTIONS)

    warehouse = open_warehouse()
    load_batch(warehouse, lines_df, batch_id, REVERSIBLE_OPTIONS)
    load_batch(warehouse, lines_df, "a/b=c 100%", REVERSIBLE_OPTIONS)
    sale = ("100", "A", "MUG", 1, datetime(2011, 3, 1, 10), 2.0, 7, "Aland")
    expected = [(5000, *sale, batch_id), (5004, *sale, "a/b=c 100%")]
    assert rows(warehouse.read(SALE_ARCHIVE)) == expected
