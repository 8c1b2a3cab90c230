"""Lookups and joins served from query-optimised copies of the tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.ranges import DateRange
from tillhouse.jobs import layouts
from tillhouse.jobs.normalise import load_table
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import FACT_SOURCES
from tillhouse.runtime import run_in_parallel, map_in_parallel, materialise
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CLEAN, ORDER_ITEMS, ORDERS, PRODUCTS

EARLY_SUMMER = DateRange("early_summer", datetime(2011, 6, 1), datetime(2011, 8, 1))
LATE_AUTUMN = DateRange("late_autumn", datetime(2011, 10, 15), datetime(2011, 12, 1))


def orders_by_customer(
    spark: SparkSession, data_dir: str, customerid: int = 17850
) -> DataFrame:
    """Build the orders layout by month and customer, and return one customer's orders."""
    warehouse = Snapshot(spark, data_dir).sandbox(ORDERS)
    layouts.build_orders_by_customer(warehouse)
    return layouts.get_customer_orders(warehouse, customerid)


ORDERS_BY_CUSTOMER_SQL = (
    "SELECT invoiceno, invoicedate FROM oltp_orders WHERE customerid = 17850"
)


def orders_by_date(
    spark: SparkSession, data_dir: str, period: DateRange = LATE_AUTUMN
) -> DataFrame:
    """Build the orders layout by month and customer, and query ``period``, pruning other months."""
    warehouse = Snapshot(spark, data_dir).sandbox(ORDERS)
    layouts.build_orders_by_customer(warehouse)
    return layouts.get_period_orders_from_customer_layout(warehouse, period)


ORDERS_BY_DATE_SQL = """
    SELECT * FROM oltp_orders WHERE invoicedate >= '2011-10-15' AND invoicedate < '2011-12-01'"""


def product_by_code(
    spark: SparkSession, data_dir: str, stockcode: str = "85123A"
) -> DataFrame:
    """Build the products layout by stock code and look up one product."""
    warehouse = Snapshot(spark, data_dir).sandbox(PRODUCTS)
    layouts.build_products_by_code(warehouse)
    return layouts.get_product_by_code(warehouse, stockcode)


PRODUCT_BY_CODE_SQL = "SELECT * FROM oltp_products WHERE stockcode = '85123A'"


def items_by_invoice_product(
    spark: SparkSession,
    data_dir: str,
    invoiceno: str = "536365",
    stockcode: str = "85123A",
) -> DataFrame:
    """Build the items layout by invoice and product, and return the lines matching both keys."""
    warehouse = Snapshot(spark, data_dir).sandbox(ORDER_ITEMS)
    layouts.build_items_by_invoice(warehouse)
    return layouts.get_invoice_product_items(warehouse, invoiceno, stockcode)


ITEMS_BY_INVOICE_PRODUCT_SQL = """
    SELECT transaction_id, quantity FROM oltp_order_items
    WHERE invoiceno = '536365' AND stockcode = '85123A'"""


def orders_in_period(
    spark: SparkSession, data_dir: str, period: DateRange = EARLY_SUMMER
) -> DataFrame:
    """Partition orders by date range and query ``period``, reading only overlapping partitions."""
    warehouse = Snapshot(spark, data_dir).sandbox(ORDERS)
    layouts.build_orders_by_range(warehouse)
    return layouts.get_period_orders_from_range_layout(warehouse, period)


ORDERS_IN_PERIOD_SQL = """
    SELECT *, if(invoicedate < '2011-07-01', 'orders_2011_h1', 'orders_2011_h2') AS range_name
    FROM oltp_orders WHERE invoicedate >= '2011-06-01' AND invoicedate < '2011-08-01'"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order totals from copies of orders and items bucketed by invoice number."""
    warehouse = Snapshot(spark, data_dir).sandbox(*FACT_SOURCES)
    try:
        layout = layouts.build_bucketed_invoice_layout(warehouse)
        return materialise(layouts.compute_invoice_totals(warehouse, layout))
    finally:
        warehouse.unregister()


INVOICE_TOTALS_SQL = f"""
    SELECT invoiceno, invoicedate, customerid, count(transaction_id) AS line_count,
           count(DISTINCT stockcode) AS product_count, sum(quantity)::BIGINT AS units,
           {sql.round_to_cents(f"sum({sql.amount('quantity', 'unitprice')})")} AS revenue
    FROM oltp_orders
    LEFT JOIN oltp_order_items USING (invoiceno)
    LEFT JOIN oltp_products USING (stockcode)
    GROUP BY invoiceno, invoicedate, customerid"""


def live_lookup_job(
    spark: SparkSession, data_dir: str, customerid: int = 17850
) -> DataFrame:
    """Build order and item layouts, append the clean batch, and return one customer's lines."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN, ORDERS, ORDER_ITEMS)
    run_in_parallel(
        spark,
        lambda: layouts.build_orders_by_customer(warehouse),
        lambda: layouts.build_items_by_invoice(warehouse),
    )
    lines = warehouse.read(CLEAN)
    map_in_parallel(
        spark, lambda table: load_table(warehouse, table, lines), (ORDERS, ORDER_ITEMS)
    )
    layouts.extend_lookups(warehouse, lines)
    return layouts.get_customer_order_lines(warehouse, customerid)


LIVE_LOOKUP_JOB_SQL = f"""
    WITH {sql.BATCH_ORDERS},
    loaded_items AS (
        SELECT * FROM oltp_order_items UNION ALL
        SELECT transaction_id, invoiceno, stockcode, quantity
        FROM clean_lines ANTI JOIN oltp_order_items USING (transaction_id))
    SELECT invoiceno, invoicedate, transaction_id, stockcode, quantity
    FROM loaded_orders LEFT JOIN loaded_items USING (invoiceno) WHERE customerid = 17850"""
