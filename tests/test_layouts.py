"""Test that storage layouts limit the data scanned by lookups and shuffled by joins."""

import re
from datetime import datetime

import pytest

from tests.support.compare import (
    NO_BROADCAST_CONF,
    SKEW_JOIN_CONF,
    assert_same_rows,
    executed_plan,
    rows,
    run_duckdb,
    override_spark_conf,
)
from tests.support.samples import create_table_df, staged_lines
from tillhouse.functions.ranges import DateRange
from tillhouse.jobs import layouts
from tillhouse.jobs.batches import load_batch
from tillhouse.jobs.normalise import read_candidate_matches
from tillhouse.plans.star import build_sales_facts
from tillhouse.queries import lookups
from tillhouse.queries.common import read_order_facts
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import (
    CLEAN,
    ITEM_ORIGINS,
    ITEMS_BY_INVOICE,
    NORMALISED,
    ORDER_ITEMS,
    ORDERS,
    ORDERS_BY_CUSTOMER,
)

JULY = DateRange("july", datetime(2011, 7, 1), datetime(2011, 7, 20))


@pytest.fixture
def stored(spark, snapshots):
    return Snapshot(spark, snapshots["medium"]).sandbox(CLEAN, *NORMALISED)


def get_scanned_partitions(df):
    """Return the number of partitions a simple file scan reads after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def test_period_lookup_prunes_range_and_month_partitions(stored):
    out_of_range = "invoicedate IS NULL OR invoicedate < '2010-12-01' OR invoicedate >= '2012-01-01'"
    assert (
        layouts.build_orders_by_range(stored)
        == stored.read(ORDERS).where(out_of_range).count()
    )
    layouts.build_orders_by_customer(stored)
    expected = rows(stored.read(ORDERS).where(JULY.contains("invoicedate")))
    for lookup in (
        layouts.get_period_orders_from_range_layout,
        layouts.get_period_orders_from_customer_layout,
    ):
        assert rows(lookup(stored, JULY).select(*ORDERS.columns)) == expected != []
        assert get_scanned_partitions(lookup(stored, JULY)) == 1
    before_trading = DateRange("before", datetime(2009, 1, 1), datetime(2010, 12, 1))
    assert (
        rows(layouts.get_period_orders_from_range_layout(stored, before_trading)) == []
    )


def test_loads_update_layouts_across_sessions(spark, open_warehouse, tmp_path):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("warehouse/**/*.parquet")
        }

    warehouse = open_warehouse()
    load_batch(
        warehouse,
        staged_lines(spark, {}, {"invoiceno": "101", "customerid": 8}),
        "first",
    )
    with pytest.raises(ValueError, match="laid out"):
        layouts.get_customer_order_lines(warehouse, 7)
    layouts.build_lookup_layouts(warehouse)
    before = get_file_mtimes()
    second_batch = staged_lines(
        spark, {"stockcode": "B"}, {"invoiceno": "102", "quantity": 3}
    )
    load_batch(open_warehouse(), second_batch, "second")
    after = get_file_mtimes()
    reader = open_warehouse()

    assert rows(layouts.get_customer_order_lines(reader, 7).drop("invoicedate")) == [
        ("100", 5000, "A", 1),
        ("100", 5002, "B", 1),
        ("102", 5003, "A", 3),
    ]
    assert rows(layouts.get_customer_order_lines(reader, 9)) == []
    totals = layouts.compute_invoice_totals(reader).select(
        "invoiceno", "line_count", "revenue"
    )
    assert rows(totals) == [("100", 2, 4), ("101", 1, 2), ("102", 1, 6)]
    assert layouts.get_product_by_code(reader, "B").count() == 1
    march = DateRange("march", datetime(2011, 3, 1), datetime(2011, 4, 1))
    assert layouts.get_period_orders_from_range_layout(reader, march).count() == 3
    assert before.items() < after.items() == get_file_mtimes().items()


def test_sandboxes_do_not_leak_catalog_databases(spark, snapshots):
    before = spark.catalog.listDatabases()
    for query in (lookups.orders_by_customer, lookups.invoice_totals):
        assert query(spark, snapshots["small"]).count() > 0
    assert spark.catalog.listDatabases() == before


def test_point_lookups_push_down_filters_to_sorted_files(stored):
    layouts.build_orders_by_customer(stored)
    layouts.build_items_by_invoice(stored)
    with override_spark_conf(
        stored.spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = executed_plan(layouts.get_customer_orders(stored, 17850))
        assert "EqualTo(customerid,17850)" in plan
        plan = executed_plan(
            layouts.get_invoice_product_items(stored, "536365", "85123A")
        )
    assert "EqualTo(invoiceno,536365), EqualTo(stockcode,85123A)" in plan
    for table, column in (
        (ORDERS_BY_CUSTOMER, "customerid"),
        (ITEMS_BY_INVOICE, "invoiceno"),
    ):
        positions = stored.read(table).select(
            "_metadata.file_path", "_metadata.row_index", column
        )
        in_file_order = rows(positions.dropna())
        assert in_file_order == sorted(in_file_order, key=lambda row: (row[0], row[2]))


def test_bucketed_orders_and_items_are_aggregated_without_a_shuffle(stored):
    layout = layouts.build_bucketed_invoice_layout(stored, buckets=5)
    with override_spark_conf(stored.spark, NO_BROADCAST_CONF):
        plan = executed_plan(layouts.compute_invoice_totals(stored, layout))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_isolating_skewed_invoices_preserves_totals(spark, snapshots, name):
    warehouse = Snapshot(spark, snapshots[name]).sandbox(*NORMALISED)
    layout = layouts.build_bucketed_invoice_layout(warehouse, buckets=2, giant_lines=8)
    bucketed_items = warehouse.read(layout.items)
    assert rows(bucketed_items.select("giant_invoice").distinct()) == [
        (False,),
        (True,),
    ]
    assert bucketed_items.count() == warehouse.read(ORDER_ITEMS).count()
    expected = run_duckdb(snapshots[name], lookups.INVOICE_TOTALS_SQL).fetchall()
    assert_same_rows(layouts.compute_invoice_totals(warehouse, layout), expected)


def test_null_invoice_numbers_do_not_skew_buckets(spark, warehouse):
    items = [(key, None if key < 10 else str(key), "A", 1) for key in range(30)]
    warehouse.append(ORDER_ITEMS, create_table_df(spark, ORDER_ITEMS, items))
    layout = layouts.build_bucketed_invoice_layout(warehouse, buckets=2, giant_lines=10)
    item_counts = warehouse.read(layout.items).groupBy("giant_invoice").count()
    assert rows(item_counts) == [(False, 20), (True, 10)]


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    origins = [(key, "file", -key, "ab"[key % 2]) for key in range(6)]
    for start in (0, 2, 4):
        warehouse.append(
            ITEM_ORIGINS,
            create_table_df(spark, ITEM_ORIGINS, origins[start : start + 2]),
        )
    assert len(warehouse.read(ITEM_ORIGINS).inputFiles()) == 6
    assert layouts.compact(warehouse, ITEM_ORIGINS) == 6
    assert len(warehouse.read(ITEM_ORIGINS).inputFiles()) == 2
    assert rows(warehouse.read(ITEM_ORIGINS)) == origins


def test_load_pushes_down_batch_key_range_to_target_table(stored):
    items = read_candidate_matches(stored, stored.read(CLEAN), [ORDER_ITEMS])[
        ORDER_ITEMS
    ]
    assert "GreaterThanOrEqual(transaction_id" in executed_plan(items)


def test_order_facts_prune_description_and_transaction_id_columns(stored):
    columns_read = " ".join(
        re.findall(r"ReadSchema: (\S+)", executed_plan(read_order_facts(stored)))
    )
    assert "quantity" in columns_read
    assert "description" not in columns_read and "transaction_id" not in columns_read


def test_both_fact_joins_split_skewed_partitions(spark):
    items = spark.range(0, 60_000, 1, 12).selectExpr(
        "xxhash64(id) AS transaction_id",
        "string(if(id % 3 = 0, 0, id % 5000)) AS invoiceno",
        "string(if(id % 3 = 1, 0, id % 4999)) AS stockcode",
        "1 AS quantity",
    )
    orders = spark.range(5000).selectExpr(
        "string(id) AS invoiceno", "localtimestamp() AS invoicedate", "id AS customerid"
    )
    products = spark.range(5000).selectExpr(
        "string(id) AS stockcode", "1.0 AS unitprice"
    )
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        assert (
            executed_plan(build_sales_facts(items, orders, products)).count("skew=true")
            == 2
        )
