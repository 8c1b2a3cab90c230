"""Data quality queries: profiling, reconciliation, duplicate detection and integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import integrity, profiling
from tillhouse.queries import sql_fragments as sql
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import (
    CLEAN,
    NORMALISED,
    RAW_COLUMNS,
    REJECTED,
    RETURNS,
    STAGED,
    UPLOADS,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and missing counts of each staged invoice column."""
    return profiling.profile_columns(
        Snapshot(spark, data_dir).read(STAGED).select(*RAW_COLUMNS)
    )


COLUMN_PROFILE_SQL = f"""
    SELECT *, row_count - non_null AS missing
    FROM (
        SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity', 'invoicedate',
                       'unitprice', 'customerid', 'country']) AS column_name,
               unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS position,
               unnest(['string', 'string', 'string', 'int', 'string', 'double', 'double', 'string'])
                   AS data_type,
               count(*) AS row_count,
               unnest([count(invoiceno), count(stockcode), count(description), count(quantity),
                       count(invoicedate), count({sql.nan_to_null("unitprice")}),
                       count({sql.nan_to_null("customerid")}), count(country)]) AS non_null
        FROM staged_lines)"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and, where applicable, its maximum ``transaction_id``."""
    snapshot = Snapshot(spark, data_dir)
    tables = (STAGED, REJECTED, CLEAN, RETURNS, *NORMALISED)
    return profiling.count_table_rows(
        {table.flat_name: snapshot.read(table) for table in tables}
    )


TABLE_COUNTS_SQL = """
    SELECT 'clean_lines' AS table_name, count(*) AS row_count,
           max(transaction_id) AS max_transaction_id FROM clean_lines
    UNION ALL SELECT 'return_lines', count(*), max(transaction_id) FROM return_lines
    UNION ALL SELECT 'oltp_order_items', count(*), max(transaction_id) FROM oltp_order_items
    UNION ALL SELECT 'staged_lines', count(*), NULL FROM staged_lines
    UNION ALL SELECT 'rejected_lines', count(*), NULL FROM rejected_lines
    UNION ALL SELECT 'oltp_customers', count(*), NULL FROM oltp_customers
    UNION ALL SELECT 'oltp_products', count(*), NULL FROM oltp_products
    UNION ALL SELECT 'oltp_orders', count(*), NULL FROM oltp_orders"""


def reconcile_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load date's line counts by destination, and count late-arriving lines."""
    return profiling.reconcile_deliveries(Snapshot(spark, data_dir).read(STAGED))


RECONCILE_DAILY_LINES_SQL = f"""
    WITH {sql.STAGED_LINES}
    SELECT load_date, count(*) AS staged, count(*) - count(customerid) AS rejected,
           count(*) FILTER ({sql.IS_SALE}) AS clean,
           count(customerid) FILTER (quantity < 0) AS "returns",
           count(customerid) FILTER (({sql.IS_SALE} OR quantity < 0) IS NOT TRUE) AS dropped,
           count(*) FILTER (load_date - invoicedate::DATE >= 2) AS late
    FROM typed GROUP BY load_date"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate staged lines, with the number of distinct load dates in each."""
    return profiling.repeated_lines(Snapshot(spark, data_dir).read(STAGED))


DUPLICATE_LINES_SQL = f"""
    SELECT min(src_ord) AS first_src_ord, max(src_ord) AS last_src_ord, invoiceno, stockcode,
           count(*) AS copies, count(DISTINCT load_date) AS load_days
    FROM {sql.with_sanitised_numbers("staged_lines")}
    GROUP BY {sql.INVOICE_COLUMNS} HAVING count(*) > 1"""


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that duplicate an earlier upload and would double-count sales if loaded."""
    return profiling.find_duplicate_uploads(Snapshot(spark, data_dir).read(UPLOADS))


DUPLICATE_UPLOADS_SQL = f"""
    WITH contents AS (
        SELECT upload_id, count(*) AS line_count,
               list_sort(list(struct_pack({sql.INVOICE_COLUMNS}))) AS content
        FROM {sql.with_sanitised_numbers("upload_lines")} GROUP BY upload_id)
    SELECT upload_id, min(upload_id) OVER (PARTITION BY content) AS original_upload_id, line_count
    FROM contents QUALIFY upload_id > original_upload_id"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and conflicting primary keys in the clean batch.

    A load rejects null keys and resolves conflicts by deduplicating.
    """
    return integrity.find_conflicting_keys(Snapshot(spark, data_dir).read(CLEAN))


CHECK_PRIMARY_KEYS_SQL = """
    WITH order_rows AS (SELECT DISTINCT invoiceno, invoicedate, customerid FROM clean_lines),
    offered(table_name, key_text, key_time, has_null) AS (
        SELECT 'orders_by_timestamp', invoiceno, invoicedate,
               invoiceno IS NULL OR invoicedate IS NULL FROM order_rows
        UNION ALL SELECT 'orders', invoiceno, NULL, invoiceno IS NULL FROM order_rows
        UNION ALL SELECT 'customers', customerid::VARCHAR, NULL, customerid IS NULL
                  FROM (SELECT DISTINCT customerid, country FROM clean_lines)
        UNION ALL SELECT 'products', stockcode, NULL, stockcode IS NULL
                  FROM (SELECT DISTINCT stockcode, description, unitprice FROM clean_lines))
    SELECT table_name, key_text, key_time, if(has_null, 'null_key', 'repeated') AS problem,
           count(*) AS row_count
    FROM offered GROUP BY table_name, key_text, key_time, has_null
    HAVING has_null OR count(*) > 1"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the normalised tables, returns and reloaded lines."""
    snapshot = Snapshot(spark, data_dir)
    normalised_dfs = {table: snapshot.read(table) for table in NORMALISED}
    return integrity.find_orphaned_keys(
        normalised_dfs, *snapshot.read_all(CLEAN, RETURNS)
    )


CHECK_FOREIGN_KEYS_SQL = """
    WITH orphans(rule, key_text, key_time) AS (
        SELECT 'line_order_time', invoiceno, invoicedate
        FROM (SELECT * FROM clean_lines SEMI JOIN oltp_order_items USING (transaction_id))
        ANTI JOIN oltp_orders USING (invoiceno, invoicedate) WHERE invoicedate IS NOT NULL
        UNION ALL SELECT 'order_customer', customerid::VARCHAR, NULL
                  FROM oltp_orders ANTI JOIN oltp_customers USING (customerid)
        UNION ALL SELECT 'item_order', invoiceno, NULL
                  FROM oltp_order_items ANTI JOIN oltp_orders USING (invoiceno)
        UNION ALL SELECT 'item_product', stockcode, NULL
                  FROM oltp_order_items ANTI JOIN oltp_products USING (stockcode)
        UNION ALL SELECT 'return_customer', customerid::VARCHAR, NULL
                  FROM return_lines ANTI JOIN oltp_customers USING (customerid)
        UNION ALL SELECT 'return_product', stockcode, NULL
                  FROM return_lines ANTI JOIN oltp_products USING (stockcode))
    SELECT *, count(*) AS child_rows FROM orphans WHERE key_text IS NOT NULL GROUP BY ALL"""


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged lines with a negative price or a non-positive quantity."""
    return integrity.find_value_rule_violations(Snapshot(spark, data_dir).read(STAGED))


CHECK_VALUE_RULES_SQL = """
    SELECT src_ord, 'price_not_negative' AS rule, invoiceno, stockcode, unitprice AS bad_value
    FROM staged_lines WHERE unitprice < 0
    UNION ALL
    SELECT src_ord, if(quantity = 0, 'quantity_not_zero', 'quantity_not_negative'), invoiceno,
           stockcode, quantity
    FROM staged_lines WHERE quantity <= 0"""


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded values that exceed a column's length limit or overflow a 32-bit integer."""
    return integrity.find_column_limit_violations(
        Snapshot(spark, data_dir).read(UPLOADS)
    )


CHECK_COLUMN_LIMITS_SQL = f"""
    SELECT line_id, column_name, upload_id, 'too_long' AS problem, length(text)::INT AS char_count
    FROM upload_lines UNPIVOT (text FOR column_name IN (invoiceno, stockcode, country))
    WHERE length(text) > if(column_name = 'country', 100, 50)
    UNION ALL
    SELECT line_id, 'quantity', upload_id, 'out_of_range', NULL FROM upload_lines
    WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL
    SELECT line_id, 'customerid', upload_id, 'out_of_range', NULL FROM upload_lines
    WHERE trunc({sql.nan_to_null("customerid")}) NOT BETWEEN -2147483648 AND 2147483647"""
