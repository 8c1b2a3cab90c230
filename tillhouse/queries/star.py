"""Queries for the star schema and the denormalised wide sales table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.batches import LoadOptions, load_batch
from tillhouse.jobs.normalise import load_table, read_candidate_matches
from tillhouse.jobs.rebuild import rebuild_tables
from tillhouse.jobs.star import (
    append_missing_facts,
    rebuild_and_report,
    rebuild_star,
    rebuild_wide_sales,
)
from tillhouse.operators.merge import find_new_rows, insert_if_absent
from tillhouse.plans.normalised import (
    extract_products,
    extract_timed_items,
    extract_timed_orders,
)
from tillhouse.plans.star import build_date_dimension, build_sales_facts
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import FACT_SOURCES, split_by_load_date, create_summary_df
from tillhouse.runtime import run_in_parallel, map_in_parallel, materialise
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import (
    CLEAN,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    NORMALISED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAGED,
    TIMED_ORDERS,
    WIDE_SALES,
    Table,
)

BATCH_START_DATES = (date(2011, 7, 1), date(2011, 12, 1))
_FACT_COLUMNS = (
    "transaction_id, invoiceno, date_id, customerid, stockcode, quantity, revenue"
)


def star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, run the reports and return row counts per table and report."""
    result = rebuild_and_report(Snapshot(spark, data_dir).sandbox(*NORMALISED))
    counts = [
        *(
            (name, "dimension", row_count)
            for name, row_count in result.dimension_tables.items()
        ),
        (FACT_SALES.name, "fact", result.fact_table_rows),
        *(
            (name, "report", report.row_count)
            for name, report in result.reports.items()
        ),
    ]
    return create_summary_df(
        spark, "name string, kind string, row_count bigint", counts
    )


STAR_JOB_SQL = f"""
    WITH {sql.FACTS}
    SELECT 'dim_customer' AS name, 'dimension' AS kind, count(*) AS row_count FROM oltp_customers
    UNION ALL SELECT 'dim_product', 'dimension', count(*) FROM oltp_products
    UNION ALL SELECT 'dim_date', 'dimension', count(DISTINCT invoicedate::DATE) FROM oltp_orders
    UNION ALL SELECT 'fact_sales', 'fact', count(*) FROM facts
    UNION ALL SELECT 'top_countries_by_revenue', 'report', least(count(*), 5)
              FROM (SELECT DISTINCT country FROM country_facts)
    UNION ALL SELECT 'top_products_by_revenue', 'report', least(count(*), 5)
              FROM (SELECT DISTINCT description FROM facts)
    UNION ALL SELECT 'monthly_revenue_trend', 'report', count(DISTINCT date_trunc('month', date_id))
              FROM facts"""


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the customer dimension, including customers with no sales."""
    snapshot = Snapshot(spark, data_dir)
    return _rebuild_table(snapshot, DIM_CUSTOMER, snapshot.read(CUSTOMERS))


DIM_CUSTOMER_SQL = "SELECT customerid, country FROM oltp_customers"


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the product dimension, including products with no sales."""
    snapshot = Snapshot(spark, data_dir)
    return _rebuild_table(snapshot, DIM_PRODUCT, snapshot.read(PRODUCTS))


DIM_PRODUCT_SQL = "SELECT stockcode, description, unitprice FROM oltp_products"


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the date dimension, with one row per distinct order date."""
    snapshot = Snapshot(spark, data_dir)
    return _rebuild_table(
        snapshot, DIM_DATE, build_date_dimension(snapshot.read(ORDERS))
    )


DIM_DATE_SQL = f"""
    SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month,
           quarter(date_id)::INT AS quarter, {sql.WEEKDAY} AS day_of_week
    FROM (SELECT DISTINCT invoicedate::DATE AS date_id FROM oltp_orders)
    WHERE date_id IS NOT NULL"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the fact table: order items with order date, customer and revenue."""
    snapshot = Snapshot(spark, data_dir)
    return _rebuild_table(
        snapshot, FACT_SALES, build_sales_facts(*snapshot.read_all(*FACT_SOURCES))
    )


FACT_SALES_SQL = f"WITH {sql.FACTS} SELECT {_FACT_COLUMNS} FROM facts"


def fact_sales_timestamp_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean batch's facts from orders at timestamp grain, preserving each line's date."""
    snapshot = Snapshot(spark, data_dir)
    lines = snapshot.read(CLEAN)
    products = insert_if_absent(
        snapshot.read(PRODUCTS), extract_products(lines), PRODUCTS.key
    )
    orders = materialise(extract_timed_orders(lines))
    facts = build_sales_facts(
        extract_timed_items(lines), orders, products, TIMED_ORDERS.key
    )
    return _rebuild_table(snapshot, FACT_SALES, facts)


FACT_SALES_TIMESTAMP_GRAIN_SQL = f"""
    WITH {sql.BATCH_PRODUCTS},
    lines AS (
        SELECT transaction_id, invoiceno, invoicedate::DATE AS date_id, stockcode, quantity,
               first(customerid) OVER (PARTITION BY invoiceno, invoicedate ORDER BY transaction_id)
                   AS customerid
        FROM clean_lines WHERE invoiceno IS NOT NULL AND invoicedate IS NOT NULL)
    SELECT {_FACT_COLUMNS}
    FROM (SELECT *, {sql.amount("quantity", "unitprice")} AS revenue
          FROM lines JOIN loaded_products USING (stockcode) WHERE quantity <> 0)"""


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean batch without validation and return the facts appended for its new lines."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN, *FACT_SOURCES)
    lines = warehouse.read(CLEAN)
    existing_items = read_candidate_matches(warehouse, lines, [ORDER_ITEMS])[
        ORDER_ITEMS
    ]
    new_keys = materialise(
        find_new_rows(lines.select(*ORDER_ITEMS.key), existing_items, ORDER_ITEMS.key)
    )
    map_in_parallel(
        spark, lambda table: load_table(warehouse, table, lines), FACT_SOURCES
    )
    append_missing_facts(warehouse, new_keys)
    return warehouse.read(FACT_SALES)


APPEND_NEW_FACTS_SQL = f"""
    WITH {sql.BATCH_PRODUCTS}, {sql.BATCH_ORDERS},
    new_items AS (
        SELECT transaction_id, invoiceno, stockcode, quantity
        FROM clean_lines ANTI JOIN oltp_order_items USING (transaction_id))
    SELECT {_FACT_COLUMNS}
    FROM (SELECT *, invoicedate::DATE AS date_id, {sql.amount("quantity", "unitprice")} AS revenue
          FROM new_items
          JOIN loaded_orders USING (invoiceno)
          JOIN loaded_products USING (stockcode))"""


def incremental_star_job(
    spark: SparkSession, data_dir: str, start_dates: Sequence[date] = BATCH_START_DATES
) -> DataFrame:
    """Build the star schema, load staged lines incrementally and return totals after each batch.

    Batch 0 is the initial build from the existing tables. Each load date in ``start_dates`` starts
    a new batch.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, *NORMALISED)

    def compute_totals() -> tuple:
        fact_agg = warehouse.read(FACT_SALES).agg(
            F.count("*"), F.zeroifnull(F.sum("revenue"))
        )
        count_actions = (
            dimension.count for dimension in warehouse.read_all(*DIMENSIONS)
        )
        *dimension_counts, fact_totals = run_in_parallel(
            spark, *count_actions, fact_agg.first
        )
        return *dimension_counts, *fact_totals

    rebuild_star(warehouse)
    batch_totals = [(0, *compute_totals())]
    for batch_id, lines in enumerate(
        split_by_load_date(warehouse.read(STAGED), start_dates), start=1
    ):
        load_batch(warehouse, lines, str(batch_id), LoadOptions(extend_star=True))
        batch_totals.append((batch_id, *compute_totals()))
    columns = "batch int, customers bigint, products bigint, dates bigint, facts bigint"
    return create_summary_df(spark, f"{columns}, revenue decimal(38,4)", batch_totals)


INCREMENTAL_STAR_JOB_SQL = f"""
    WITH {sql.STAGED_LINES},
    sales AS (
        SELECT *, 1 + (load_date >= '2011-07-01')::INT + (load_date >= '2011-12-01')::INT AS since
        FROM typed WHERE {sql.IS_LOADABLE}),
    all_customers AS (
        SELECT customerid, 0 AS since FROM oltp_customers UNION ALL
        SELECT customerid, since FROM sales),
    all_products AS (
        SELECT stockcode, unitprice, 0 AS since FROM oltp_products UNION ALL
        SELECT stockcode, {sql.price("unitprice")}, since
        FROM sales ANTI JOIN oltp_products USING (stockcode) WHERE stockcode IS NOT NULL
        QUALIFY {sql.is_first("stockcode", "since, invoicedate DESC NULLS FIRST, src_ord DESC")}),
    all_orders AS (
        SELECT invoiceno, invoicedate, 0 AS since FROM oltp_orders UNION ALL
        SELECT invoiceno, invoicedate, since FROM sales ANTI JOIN oltp_orders USING (invoiceno)
        QUALIFY {sql.is_first("invoiceno", "since, src_ord")}),
    all_items AS (
        SELECT invoiceno, stockcode, quantity, 0 AS since FROM oltp_order_items UNION ALL
        SELECT invoiceno, stockcode, quantity, since FROM sales),
    all_facts AS (
        SELECT greatest(i.since, o.since, p.since) AS since,
               {sql.amount("quantity", "unitprice")} AS exact
        FROM all_items i JOIN all_orders o USING (invoiceno) JOIN all_products p USING (stockcode))
    SELECT batch,
           (SELECT count(DISTINCT customerid) FROM all_customers WHERE since <= batch) AS customers,
           (SELECT count(*) FROM all_products WHERE since <= batch) AS products,
           (SELECT count(DISTINCT invoicedate::DATE) FROM all_orders WHERE since <= batch) AS dates,
           (SELECT count(*) FROM all_facts WHERE since <= batch) AS facts,
           (SELECT coalesce(sum(exact), 0) FROM all_facts WHERE since <= batch) AS revenue
    FROM (VALUES (0), (1), (2), (3)) batches(batch)"""


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the wide sales table, excluding facts with no date or matching customer."""
    warehouse = Snapshot(spark, data_dir).sandbox(*NORMALISED)
    rebuild_wide_sales(warehouse)
    return warehouse.read(WIDE_SALES)


STAR_WIDE_EXPORT_SQL = f"""
    WITH {sql.FACTS}
    SELECT transaction_id, invoiceno, date_id, year(date_id)::INT AS year,
           quarter(date_id)::INT AS quarter, month(date_id)::INT AS month,
           {sql.WEEKDAY} AS day_of_week, customerid, country, stockcode, description, unitprice,
           quantity, revenue
    FROM country_facts WHERE date_id IS NOT NULL"""


def _rebuild_table(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    warehouse = snapshot.sandbox()
    rebuild_tables(warehouse, {table: df})
    return warehouse.read(table)
