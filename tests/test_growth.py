"""Scalability tests that check how much data jobs sort, shuffle and collect."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import compare, tasks
from tests.support.compare import rows
from tests.support.files import HEADER
from tests.support.samples import SALE, create_table_df
from tests.support.stops import inject_failure_after
from tillhouse import tables
from tillhouse.jobs.batches import LoadOptions, load_batch
from tillhouse.jobs.keys import get_next_key
from tillhouse.jobs.runs import migrate
from tillhouse.jobs.star import extend_star, rebuild_star
from tillhouse.jobs.transform import transform
from tillhouse.jobs.withdrawal import roll_back_batch
from tillhouse.operators.bloom import bloom_filter_by_hash
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.merge import find_new_keys, find_new_rows
from tillhouse.operators.numbering import RowIndex
from tillhouse.plans.profiling import repeated_lines
from tillhouse.runtime import override_conf
from tillhouse.streaming.deliveries import read_deliveries
from tillhouse.streaming.landed import ingest_landed_files
from tillhouse.streaming.lines import deduplicate_stream, route_to_folders


@pytest.fixture
def watch(spark, tmp_path):
    return lambda: tasks.capture_task_metrics(spark, tmp_path)


@pytest.fixture
def staged(spark):
    """4,000 synthetic lines on 10 invoices: 1,000 with no customer, 1,000 returns, 2,000 sales."""
    overrides = {
        "src_ord": F.col("id"),
        "invoiceno": F.expr("id DIV 400"),
        "description": F.expr("sha2(string(id), 512)"),
        "customerid": F.expr("if(id % 4 = 0, NULL, 7)"),
        "quantity": F.expr("if(id % 4 = 1, -1, 1)"),
    }
    defaults = {name: F.lit(value) for name, value in SALE.items()}
    return tables.STAGED.conform(spark.range(4000).withColumns(defaults | overrides))


def test_stream_does_not_launch_one_task_per_landed_file(warehouse, landing, watch):
    for i in range(300):
        (landing / f"{i}.csv").write_text(HEADER)
    with watch() as metrics:
        ingest_landed_files(warehouse, str(landing))
    assert warehouse.read(tables.LOADED_FILES).count() == 300
    assert 0 < len(metrics) < 150


def test_existing_keys_are_not_broadcast(spark):
    new_rows = find_new_rows(
        spark.range(5), spark.range(1000).where(F.col("id") != 3), ["id"]
    )
    assert rows(new_rows) == [(3,)]
    assert "Broadcast" not in compare.executed_plan(new_rows)


@pytest.mark.parametrize(
    "before", [{}, {"tillhouse.test": "own"}], ids=["unset", "set"]
)
def test_conf_is_restored_when_last_overlapping_override_exits(spark, before):
    first, second = (override_conf(spark, "tillhouse.test", "held") for _ in range(2))
    with compare.override_spark_conf(spark, before):
        first.__enter__()
        with pytest.raises(KeyError), second:
            first.__exit__(None, None, None)
            assert spark.conf.get("tillhouse.test") == "held"
            raise KeyError
        assert spark.conf.get("tillhouse.test", None) == before.get("tillhouse.test")


def test_row_numbering_preserves_partitions_over_wide_position_range(spark):
    lines = spark.range(0, 40_000_000, 64, 5)
    numbered = RowIndex(lines, "id").number(lines, "number")
    numbered_in_place = "number * 64 = id AND spark_partition_id() = id DIV 8000000"
    assert numbered.where(numbered_in_place).count() == 625_000


def test_restart_does_not_shuffle_full_rows_already_audited(
    spark, warehouse, staged, watch
):
    with inject_failure_after(warehouse, "append", tables.ORDERS):
        load_batch(warehouse, staged, "day")
    with compare.override_spark_conf(
        spark, compare.NO_BROADCAST_CONF
    ), watch() as metrics:
        load_batch(warehouse, staged, "day")
    stored = warehouse.read_all(
        tables.REJECTED, tables.RETURN_ARCHIVE, tables.ORDER_ITEMS
    )
    assert [table.count() for table in stored] == [1000, 1000, 2000]
    assert (
        sum(tasks.get_metric_values(metrics, "shuffle.write.bytesWritten")) < 2000 * 64
    )


def test_routing_uses_no_execution_memory(spark, staged, landing, tmp_path, watch):
    staged.write.parquet(str(landing), mode="append")
    deliveries = read_deliveries(spark, str(landing))
    with watch() as metrics:
        routed = route_to_folders(
            deliveries, f"{tmp_path}/lines", f"{tmp_path}/checkpoint"
        )
    expected = [("clean", 2000), ("rejected", 1000), ("returns", 1000)]
    assert rows(routed.groupBy("destination").count()) == expected
    assert max(tasks.get_metric_values(metrics, "peakExecutionMemory")) == 0


def test_sales_and_returns_are_split_without_a_sort(warehouse, staged, watch):
    with watch() as metrics:
        transform(warehouse, staged.dropna(subset="customerid"))
    stored = warehouse.read_all(tables.CLEAN, tables.RETURNS)
    assert [table.count() for table in stored] == [2000, 1000]
    assert tasks.count_rows_written_after_sort(metrics) == 0


def test_rejected_lines_are_audited_without_a_sort(warehouse, staged, watch):
    with watch() as metrics:
        summary = transform(warehouse, staged)
    assert (summary.audit_rows, summary.total_processed) == (1000, 3000)
    assert tasks.count_rows_written_after_sort(metrics) == 0


def test_deduplication_task_input_does_not_grow_with_file_count(
    spark, staged, tmp_path, watch
):
    def measure_max_task_records(num_files):
        run_dir = tmp_path / str(num_files)
        lines = staged.where(F.col("src_ord") < 50 * num_files)
        lines.write.option("maxRecordsPerFile", 50).parquet(f"{run_dir}/in")
        deliveries = read_deliveries(spark, f"{run_dir}/in")
        with watch() as metrics:
            distinct = deduplicate_stream(
                deliveries, f"{run_dir}/lines", f"{run_dir}/checkpoint"
            )
        assert distinct.count() == 50 * num_files
        return max(tasks.get_metric_values(metrics, "input.recordsRead"))

    assert measure_max_task_records(80) == measure_max_task_records(20) > 0


def test_unique_lines_skip_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, staged, watch, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.skew.MAX_BROADCAST_BYTES", 0)
    duplicates = staged.where("src_ord < 100").withColumn(
        "src_ord", F.col("src_ord") + 4000
    )
    with compare.override_spark_conf(
        spark, compare.NO_BROADCAST_CONF
    ), watch() as metrics:
        actual = rows(
            repeated_lines(staged.union(duplicates)).drop("invoiceno", "stockcode")
        )
    assert actual == [(first, first + 4000, 2, 1) for first in range(100)]
    assert (
        sum(tasks.get_metric_values(metrics, "shuffle.write.bytesWritten")) < 4000 * 64
    )


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1000, 1100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    hashed = spark.range(10_000).withColumn("hash", F.xxhash64("id"))
    candidates = bloom_filter_by_hash(hashed, hashed.where("id < 1000"), "hash", words)
    assert candidates.where("id < 1000").count() == 1000 and candidates.count() <= most


def test_migration_writes_items_and_facts_without_a_sort(
    spark, warehouse, staged, watch
):
    warehouse.replace(tables.STAGED, staged)
    with compare.override_spark_conf(
        spark, compare.NO_BROADCAST_CONF
    ), watch() as metrics:
        assert migrate(warehouse).star.fact_table_rows == 2000
    assert tasks.count_rows_written_after_sort(metrics) == 0


def test_rollback_writes_lines_and_facts_without_a_sort(
    spark, warehouse, staged, watch
):
    for name, batch_filter in (
        ("wrong", "src_ord < 2000"),
        ("later", "src_ord >= 2000"),
    ):
        load_batch(
            warehouse, staged.where(batch_filter), name, LoadOptions(reversible=True)
        )
    with compare.override_spark_conf(
        spark, compare.NO_BROADCAST_CONF
    ), watch() as metrics:
        roll_back_batch(warehouse, "wrong")
    remaining = warehouse.read_all(
        tables.REJECTED, tables.RETURN_ARCHIVE, tables.FACT_SALES
    )
    assert [table.count() for table in remaining] == [500, 500, 1000]
    parents = warehouse.read_all(tables.CUSTOMERS, tables.PRODUCTS, tables.ORDERS)
    assert (
        tasks.count_rows_written_after_sort(metrics)
        <= sum(table.count() for table in parents)
        == 7
    )


def test_find_new_keys_deduplicates_before_shuffle(spark):
    lines = spark.range(0, 10_000, 1, 2).selectExpr("id % 5 AS id")
    new_keys = find_new_keys(lines, spark.range(1, 9), ["id"])
    assert rows(new_keys) == [(0,)]
    assert compare.count_shuffled_rows(new_keys) == 2 * 5 + 8


@pytest.fixture
def catalogue(staged):
    """2,000 synthetic sales, each with a distinct product and a description of 64 random bytes."""
    sales = staged.where("customerid IS NOT NULL AND quantity > 0")
    return sales.withColumn("stockcode", F.col("src_ord").cast("string"))


def test_load_does_not_shuffle_existing_product_descriptions(
    warehouse, catalogue, watch
):
    load_batch(warehouse, catalogue.where("src_ord > 2"), "earlier")
    with watch() as metrics:
        summary = load_batch(warehouse, catalogue, "later")
    assert (summary.new_products, summary.new_order_items) == (1, 2000)
    assert (
        sum(tasks.get_metric_values(metrics, "shuffle.write.bytesWritten")) < 2000 * 64
    )


def test_rollback_does_not_shuffle_sales_of_unaffected_products(
    warehouse, catalogue, watch
):
    for name, lines in (
        ("wrong", catalogue.where("src_ord = 2")),
        ("later", catalogue),
    ):
        load_batch(warehouse, lines, name, LoadOptions(reversible=True))
    with watch() as metrics:
        outcome = rows(
            roll_back_batch(warehouse, "wrong").where("table_name = 'products'")
        )
    assert outcome == [("products", "2", "kept")]
    assert warehouse.read(tables.FACT_SALES).count() == 2000
    assert (
        sum(tasks.get_metric_values(metrics, "shuffle.write.bytesWritten")) < 2000 * 64
    )


def test_reversible_load_archives_sales_without_rewriting_them(
    open_warehouse, staged, watch
):
    def measure_records_written(warehouse, options):
        with watch() as metrics:
            load_batch(warehouse, staged, "day", options)
        return sum(tasks.get_metric_values(metrics, "output.recordsWritten"))

    baseline = open_warehouse("plain")
    reversible = open_warehouse("reversible")
    extra = measure_records_written(
        reversible, LoadOptions(reversible=True)
    ) - measure_records_written(baseline, LoadOptions())
    assert reversible.read(tables.SALE_ARCHIVE).count() == 2000
    assert extra == reversible.read(tables.ADDED_KEYS).count() == 12


def test_largest_tables_use_zstd_compression(warehouse, staged):
    load_batch(warehouse, staged, "day", LoadOptions(reversible=True, extend_star=True))
    for table in (
        tables.REJECTED,
        tables.SALE_ARCHIVE,
        tables.ORDER_ITEMS,
        tables.FACT_SALES,
    ):
        file = warehouse.read(table).select(F.input_file_name()).first()[0]
        assert (
            pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
            == "ZSTD"
        )


def test_extend_star_does_not_shuffle_items_or_orders(spark, warehouse, staged, watch):
    rebuild_star(warehouse)
    load_batch(
        warehouse, staged.withColumn("invoiceno", F.expr("string(src_ord)")), "day"
    )
    with watch() as metrics:
        extend_star(warehouse, warehouse.read(tables.ORDER_ITEMS))
    stored = warehouse.read_all(tables.ORDERS, tables.FACT_SALES, tables.DIM_DATE)
    assert [table.count() for table in stored] == [2000, 2000, 1]
    assert sum(tasks.get_metric_values(metrics, "shuffle.write.recordsWritten")) < 200


def test_load_writes_clean_sales_once_and_rereads_only_sales(warehouse, staged, watch):
    warehouse.replace(tables.STAGED, staged)
    with watch() as metrics:
        load_batch(
            warehouse,
            warehouse.read(tables.STAGED),
            "day",
            LoadOptions(keep_clean=True),
        )
    stored = warehouse.read_all(tables.CLEAN, tables.RETURNS, tables.ORDER_ITEMS)
    assert [table.count() for table in stored] == [2000, 1000, 2000]
    # Expected writes: the working copy, rejected lines, returns (two tables) and order items.
    assert (
        sum(tasks.get_metric_values(metrics, "output.recordsWritten"))
        < 3000 + 1000 + 2 * 1000 + 2000 + 100
    )
    # Expected scans: staged lines (3), sales (8) and returns (2).
    assert (
        sum(tasks.get_metric_values(metrics, "input.recordsRead"))
        < 3 * 4000 + 8 * 2000 + 2 * 1000 + 100
    )


def test_valid_items_pass_key_and_check_constraints_in_one_scan(
    spark, warehouse, watch
):
    def get_violations(*waived):
        items = {tables.ORDER_ITEMS: warehouse.read(tables.ORDER_ITEMS)}
        return count_violations(items, waived=("item_order", "item_product", *waived))

    def append_items(*items):
        warehouse.append(
            tables.ORDER_ITEMS, create_table_df(spark, tables.ORDER_ITEMS, items)
        )

    assert get_violations() == {}
    append_items((1, "100", "A", 1), (2, None, None, None))
    with watch() as metrics:
        assert get_violations() == {}
    # Inject check constraint violations with valid keys, then a duplicate key and a null key.
    append_items((3, "9" * 51, "A", -1), (4, "100", "A", -1))
    length_violations = {"order_items.invoiceno_fits": 1}
    assert get_violations() == length_violations | {
        "order_items.quantity_not_negative": 2
    }
    append_items((4, "100", "A", 1), (None, "100", "A", 1))
    key_violations = {"order_items.repeated": 2, "order_items.null_key": 1}
    assert get_violations("quantity_not_negative") == length_violations | key_violations
    assert sum(tasks.get_metric_values(metrics, "input.recordsRead")) == 2


def test_next_key_without_log_reads_only_items_above_clean_keys(
    spark, warehouse, staged, watch
):
    transform(warehouse, staged, first_key=0)
    warehouse.append(tables.ORDER_ITEMS, warehouse.read(tables.CLEAN))
    with watch() as metrics:
        assert get_next_key(warehouse) == 3000
    invalid_items = [(None, None, None, None), (7000, "1", "A", 1), (7000, "1", "A", 1)]
    warehouse.append(
        tables.ORDER_ITEMS, create_table_df(spark, tables.ORDER_ITEMS, invalid_items)
    )
    assert get_next_key(warehouse) == 7001
    warehouse.replace(tables.CLEAN, warehouse.read(tables.CLEAN).limit(0))
    assert get_next_key(warehouse) == 7001
    assert sum(tasks.get_metric_values(metrics, "input.recordsRead")) == 2000


def test_overwritten_audit_table_is_counted_without_a_rescan(warehouse, staged, watch):
    warehouse.replace(tables.STAGED, staged)
    with watch() as metrics:
        assert transform(warehouse, replace_rejected=True).audit_rows == 1000
    valid_lines = staged.dropna(subset="customerid")
    assert transform(warehouse, valid_lines, replace_rejected=True).audit_rows == 0
    assert sum(tasks.get_metric_values(metrics, "input.recordsRead")) == 3 * 4000
