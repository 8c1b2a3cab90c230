"""Data quality checks for rows that loads and reports silently drop, misattribute or duplicate."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import load_risks
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import FACT_SOURCES, with_source_id
from tillhouse.sources.files import list_files
from tillhouse.sources.snapshot import LANDED_CSV, LANDED_WORKBOOKS, Snapshot
from tillhouse.tables import CLEAN, CUSTOMERS, ORDER_ITEMS, REJECTED, STAGED


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines that have a customer but are neither sales nor returns, with the reason."""
    return load_risks.find_dropped_lines(Snapshot(spark, data_dir).read(STAGED))


DROPPED_LINES_SQL = f"""
    SELECT src_ord,
           CASE WHEN coalesce(quantity, 0) = 0 THEN if(quantity = 0, 'zero', 'no') || '_quantity'
                WHEN unitprice < 0 THEN 'negative_price'
                ELSE if(unitprice = 0, 'zero', 'no') || '_price' END AS reason,
           load_date, {sql.INVOICE_COLUMNS}
    FROM {sql.with_sanitised_numbers("staged_lines")}
    WHERE customerid IS NOT NULL AND ({sql.IS_SALE} OR quantity < 0) IS NOT TRUE"""


def rejected_audit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lines that reports omit for a missing customer ID, with and without duplicates."""
    return load_risks.summarise_missing_customer_lines(
        Snapshot(spark, data_dir).read(REJECTED)
    )


REJECTED_AUDIT_REVIEW_SQL = f"""
    WITH lines AS (
        SELECT *, coalesce({sql.amount("quantity", sql.price("unitprice"))}, 0) AS exact,
               {sql.is_first(sql.INVOICE_COLUMNS, "quantity")} AS is_first
        FROM {sql.with_sanitised_numbers("rejected_lines")})
    SELECT date_trunc('month', {sql.parse_iso_timestamp("invoicedate")})::DATE AS month_start, country,
           CASE WHEN quantity > 0 AND unitprice > 0 THEN 'sale'
                WHEN quantity < 0 THEN 'return' ELSE 'other' END AS kind,
           count(*) AS line_count, count(*) FILTER (is_first) AS distinct_lines,
           {sql.round_to_cents("sum(exact)")} AS amount,
           {sql.round_to_cents("sum(exact) FILTER (is_first)")} AS distinct_amount
    FROM lines GROUP BY ALL"""


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines whose key already exists with different values, and return both versions."""
    return load_risks.find_key_collisions(
        *Snapshot(spark, data_dir).read_all(CLEAN, ORDER_ITEMS)
    )


KEY_COLLISIONS_SQL = """
    SELECT line.*, item.invoiceno AS stored_invoiceno, item.stockcode AS stored_stockcode,
           item.quantity AS stored_quantity
    FROM (SELECT transaction_id, invoiceno, stockcode, quantity FROM clean_lines
          EXCEPT SELECT * FROM oltp_order_items) line
    JOIN oltp_order_items item USING (transaction_id)"""


def resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged invoices that are already loaded, and count sales that duplicate stored items."""
    return load_risks.find_resent_invoices(
        *Snapshot(spark, data_dir).read_all(STAGED, ORDER_ITEMS)
    )


RESENT_INVOICES_SQL = f"""
    WITH sales AS (
        SELECT invoiceno, stockcode, quantity FROM {sql.with_sanitised_numbers("staged_lines")}
        WHERE {sql.IS_SALE}),
    items AS (SELECT invoiceno, stockcode, quantity FROM oltp_order_items),
    repeats AS (SELECT * FROM sales INTERSECT ALL SELECT * FROM items)
    SELECT invoiceno, s.n AS staged_lines, i.n AS stored_lines, coalesce(r.n, 0) AS repeated_lines
    FROM (SELECT invoiceno, count(*) AS n FROM sales GROUP BY ALL) s
    JOIN (SELECT invoiceno, count(*) AS n FROM items GROUP BY ALL) i USING (invoiceno)
    LEFT JOIN (SELECT invoiceno, count(*) AS n FROM repeats GROUP BY ALL) r USING (invoiceno)"""


def items_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned order items that are excluded from the fact table, with the reason for each."""
    return load_risks.find_items_without_facts(
        *Snapshot(spark, data_dir).read_all(*FACT_SOURCES)
    )


ITEMS_WITHOUT_FACTS_SQL = f"""
    WITH {sql.FACTS}
    SELECT *, CASE WHEN invoiceno IS NULL THEN 'no_invoice'
                   WHEN invoiceno NOT IN (SELECT invoiceno FROM oltp_orders) THEN 'unknown_order'
                   ELSE if(stockcode IS NULL, 'no_code', 'unknown_product') END AS reason
    FROM oltp_order_items ANTI JOIN facts USING (transaction_id)"""


def country_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clean sales attributed to the customer's first country instead of the invoice's."""
    clean, customers = Snapshot(spark, data_dir).read_all(CLEAN, CUSTOMERS)
    return load_risks.find_country_mismatches(clean, customers)


COUNTRY_DRIFT_SQL = f"""
    WITH sales AS (
        SELECT line.customerid, line.country AS invoiced_country,
               {sql.amount("quantity", sql.price("unitprice"))} AS amount,
               if(known.customerid IS NOT NULL, known.country, first_value(line.country) OVER w)
                   AS reported_country
        FROM clean_lines line LEFT JOIN oltp_customers known ON line.customerid = known.customerid
        WINDOW w AS (PARTITION BY line.customerid ORDER BY transaction_id))
    SELECT reported_country, invoiced_country, count(DISTINCT customerid) AS customer_count,
           count(*) AS line_count, {sql.round_to_cents("sum(amount)")} AS invoiced_revenue
    FROM sales WHERE reported_country IS DISTINCT FROM invoiced_country GROUP BY ALL"""


def stale_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources in the landing directory whose CSV no longer matches their workbook."""
    landing_dir = Snapshot(spark, data_dir).unpack(LANDED_CSV, LANDED_WORKBOOKS)
    return with_source_id(
        load_risks.find_stale_csv_files(list_files(spark, landing_dir))
    )
