"""Streaming queries that process all available staged deliveries and landed files, then stop."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import with_source_id
from tillhouse.runtime import new_scratch_dir, union_all
from tillhouse.sources.snapshot import LANDED_CSV, Snapshot
from tillhouse.streaming.deliveries import read_deliveries
from tillhouse.streaming.landed import get_items_with_lineage, ingest_landed_files
from tillhouse.streaming.lines import deduplicate_stream, route_to_folders
from tillhouse.streaming.tables import (
    refresh_daily_revenue,
    refresh_latest_products,
    ingest_deliveries,
)
from tillhouse.tables import (
    CUSTOMERS,
    DAILY_REVENUE,
    ITEM_ORIGINS,
    LATEST_PRODUCTS,
    NORMALISED,
    ORDERS,
    PRODUCTS,
    STAGED,
)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries into the warehouse and return the inserted keys (``src_ord`` for items)."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(*NORMALISED)
    ingest_deliveries(warehouse, _read_delivery_stream(snapshot))
    parent_keys = (
        warehouse.read_own(table).selectExpr(
            f"'{table.name}' AS table_name", f"string({table.key[0]}) AS row_key"
        )
        for table in (CUSTOMERS, PRODUCTS, ORDERS)
    )
    item_keys = warehouse.read(ITEM_ORIGINS).selectExpr(
        "'order_items' AS table_name", "string(src_ord) AS row_key", "transaction_id"
    )
    return union_all([*parent_keys, item_keys])


def stream_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed CSV files into the warehouse and return new items with source file and row."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(*NORMALISED)
    ingest_landed_files(warehouse, snapshot.unpack(LANDED_CSV))
    return with_source_id(get_items_with_lineage(warehouse))


def stream_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each streamed line to its destination directory and return the written lines."""
    scratch_dir = new_scratch_dir(spark)
    deliveries = _read_delivery_stream(Snapshot(spark, data_dir))
    routed = route_to_folders(
        deliveries, f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint"
    )
    return routed.select(
        "src_ord", "destination", "load_date", "invoiceno", "stockcode", "quantity"
    )


STREAM_ROUTE_LINES_SQL = f"""
    SELECT src_ord,
           CASE WHEN customerid IS NULL THEN 'rejected' WHEN {sql.IS_SALE} THEN 'clean'
                WHEN quantity < 0 THEN 'returns' ELSE 'dropped' END AS destination,
           load_date, invoiceno, stockcode, quantity
    FROM {sql.with_sanitised_numbers("staged_lines")}"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return sales and revenue by invoice date and customer country."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(CUSTOMERS, PRODUCTS)
    refresh_daily_revenue(warehouse, _read_delivery_stream(snapshot))
    return warehouse.read(DAILY_REVENUE).drop("exact_revenue", "last_batch")


STREAM_DAILY_REVENUE_SQL = f"""
    WITH {sql.STAGED_LINES},
    sales AS (
        SELECT invoicedate::DATE AS date_id, customerid, stockcode, quantity
        FROM typed WHERE {sql.IS_SALE} AND invoicedate IS NOT NULL)
    SELECT date_id, country, count(*) AS line_count, count(*) - count(unitprice) AS unpriced_lines,
           {sql.round_to_cents(f"coalesce(sum({sql.amount('quantity', 'unitprice')}), 0)")} AS revenue
    FROM sales
    LEFT JOIN oltp_customers USING (customerid)
    LEFT JOIN oltp_products USING (stockcode)
    GROUP BY date_id, country"""


def stream_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the latest description and price for each product."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    refresh_latest_products(warehouse, _read_delivery_stream(snapshot))
    return warehouse.read(LATEST_PRODUCTS)


STREAM_LATEST_PRODUCTS_SQL = f"""
    WITH {sql.STAGED_LINES}
    SELECT stockcode, src_ord, invoicedate, description, {sql.price("unitprice")} AS unitprice
    FROM typed WHERE {sql.IS_SALE} AND stockcode IS NOT NULL QUALIFY {sql.is_latest_per_product("src_ord")}"""


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed lines into an output directory and return the written lines."""
    scratch_dir = new_scratch_dir(spark)
    deliveries = _read_delivery_stream(Snapshot(spark, data_dir))
    return deduplicate_stream(
        deliveries, f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint"
    )


STREAM_DISTINCT_LINES_SQL = f"""
    SELECT DISTINCT {sql.INVOICE_COLUMNS} FROM {sql.with_sanitised_numbers("staged_lines")}"""


def _read_delivery_stream(snapshot: Snapshot) -> DataFrame:
    # A file stream source needs a directory or a glob. Use a glob, as the table may be a single file.
    parent_dir, _, name = snapshot.path(STAGED).rpartition("/")
    return read_deliveries(snapshot.spark, f"{parent_dir}/{{{name}}}")
