"""Queries that load the clean batch into the normalised tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.normalise import load_table, normalise, refresh_products
from tillhouse.jobs.ranged_orders import reload_ranged_orders
from tillhouse.operators.constraints import IntegrityError
from tillhouse.queries import sql_fragments as sql
from tillhouse.runtime import union_all
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import (
    CLEAN,
    CUSTOMERS,
    NORMALISED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TIMED_ORDER_ITEMS,
    Table,
)

log = logging.getLogger(__name__)


def normalise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean batch into all four tables or none.

    Returns the inserted and total row counts for each table.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN, *NORMALISED)
    try:
        summary = normalise(warehouse)
        status, rows_inserted = summary.status, summary.rows_inserted
    except IntegrityError as error:
        log.error("%s", error)
        status, rows_inserted = "failed", {}
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(status).alias("status"),
            F.lit(rows_inserted.get(table.name, 0))
            .cast("bigint")
            .alias("rows_inserted"),
            F.count("*").alias("total_rows"),
        )
        for table in NORMALISED
    )


_INCOMING_CUSTOMERS = f"""
    offered_customers AS (
        SELECT customerid, country FROM clean_lines QUALIFY {sql.is_first("customerid")})"""

NORMALISE_JOB_SQL = f"""
    WITH {_INCOMING_CUSTOMERS}, {sql.BATCH_ORDERS},
    newest AS (
        SELECT * FROM clean_lines WHERE stockcode IS NOT NULL
        QUALIFY {sql.is_latest_per_product("transaction_id")}),
    new_rows AS (
        SELECT 'customers' AS table_name, length(country) > 100 AS faulty
        FROM offered_customers ANTI JOIN oltp_customers USING (customerid)
        UNION ALL
        SELECT 'products',
               length(stockcode) > 50 OR unitprice < 0 OR {sql.null_if_invalid("unitprice")} IS NULL
        FROM newest ANTI JOIN oltp_products USING (stockcode)
        UNION ALL
        SELECT 'orders', invoiceno IS NULL OR length(invoiceno) > 50
        FROM offered_orders ANTI JOIN oltp_orders USING (invoiceno)
        UNION ALL
        SELECT 'order_items', length(invoiceno) > 50 OR length(stockcode) > 50 OR quantity < 0
        FROM clean_lines ANTI JOIN oltp_order_items USING (transaction_id)),
    outcome AS (
        SELECT CASE WHEN bool_or(faulty) THEN 'failed' WHEN count(*) = 0 THEN 'no_op'
                    ELSE 'success' END AS status
        FROM new_rows),
    stored(table_name, stored_rows) AS (
        SELECT 'customers', count(*) FROM oltp_customers
        UNION ALL SELECT 'products', count(*) FROM oltp_products
        UNION ALL SELECT 'orders', count(*) FROM oltp_orders
        UNION ALL SELECT 'order_items', count(*) FROM oltp_order_items),
    added AS (
        SELECT table_name, count(*) AS added_rows FROM new_rows
        WHERE (SELECT status FROM outcome) = 'success' GROUP BY table_name)
    SELECT table_name, (SELECT status FROM outcome) AS status,
           coalesce(added_rows, 0) AS rows_inserted,
           stored_rows + coalesce(added_rows, 0) AS total_rows
    FROM stored LEFT JOIN added USING (table_name)"""


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new customers with their first country, and return the customer table."""
    return _load_and_flag_inserts(spark, data_dir, CUSTOMERS)


LOAD_CUSTOMERS_SQL = f"""
    WITH {_INCOMING_CUSTOMERS}
    SELECT *, false AS inserted FROM oltp_customers
    UNION ALL
    SELECT *, true FROM offered_customers ANTI JOIN oltp_customers USING (customerid)"""


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new products using their latest sale, and return the product table."""
    return _load_and_flag_inserts(spark, data_dir, PRODUCTS)


LOAD_PRODUCTS_SQL = f"WITH {sql.BATCH_PRODUCTS} SELECT * FROM loaded_products"


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new invoices using their first line, and return the order table."""
    return _load_and_flag_inserts(spark, data_dir, ORDERS)


LOAD_ORDERS_SQL = f"WITH {sql.BATCH_ORDERS} SELECT * FROM loaded_orders"


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's lines whose keys don't exist yet, and return the order item table."""
    return _load_and_flag_inserts(spark, data_dir, ORDER_ITEMS)


LOAD_ORDER_ITEMS_SQL = """
    SELECT *, false AS inserted FROM oltp_order_items
    UNION ALL
    SELECT transaction_id, invoiceno, stockcode, quantity, true
    FROM clean_lines ANTI JOIN oltp_order_items USING (transaction_id)"""


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's products, and return the product table with the action for each row."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN, PRODUCTS)
    return refresh_products(warehouse, warehouse.read(CLEAN))


UPSERT_PRODUCTS_SQL = f"""
    WITH {sql.BATCH_PRODUCTS}
    SELECT offer.*,
           CASE WHEN kept.stockcode IS NULL THEN 'inserted'
                WHEN kept.description IS DISTINCT FROM offer.description
                  OR kept.unitprice IS DISTINCT FROM offer.unitprice THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM offered_products offer LEFT JOIN oltp_products kept ON offer.stockcode = kept.stockcode
    UNION ALL
    SELECT *, 'unchanged' FROM oltp_products ANTI JOIN offered_products USING (stockcode)"""


def partition_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch's orders, keyed by invoice and timestamp, into date range partitions.

    Invalid orders are returned with a null ``range_name``.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN)
    return reload_ranged_orders(warehouse, warehouse.read(CLEAN))


PARTITION_ORDERS_JOB_SQL = """
    SELECT invoiceno, invoicedate, arg_min(customerid, transaction_id) AS customerid,
           CASE WHEN invoiceno IS NULL OR invoicedate < '2010-12-01' THEN NULL
                WHEN invoicedate < '2011-01-01' THEN 'orders_2010_12'
                WHEN invoicedate < '2011-07-01' THEN 'orders_2011_h1'
                WHEN invoicedate < '2012-01-01' THEN 'orders_2011_h2' END AS range_name,
           count(*) FILTER (quantity <> 0) AS item_count
    FROM clean_lines GROUP BY invoiceno, invoicedate"""


def timed_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of the range-partitioned orders, each with its order's timestamp."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN)
    reload_ranged_orders(warehouse, warehouse.read(CLEAN))
    return warehouse.read(TIMED_ORDER_ITEMS).drop("range_name")


TIMED_ORDER_ITEMS_SQL = """
    SELECT transaction_id, invoiceno, invoicedate, stockcode, quantity FROM clean_lines
    WHERE quantity <> 0 AND invoiceno IS NOT NULL
      AND invoicedate >= '2010-12-01' AND invoicedate < '2012-01-01'"""


def _load_and_flag_inserts(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(table)
    load_table(warehouse, table, snapshot.read(CLEAN))
    dfs_by_flag = {False: snapshot.read(table), True: warehouse.read_own(table)}
    return union_all(
        df.withColumn("inserted", F.lit(is_new)) for is_new, df in dfs_by_flag.items()
    )
