"""Batch loads tracked in the load log: backfills, failure recovery, uploads and rollbacks."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.batches import LoadOptions, load_batch, load_deliveries
from tillhouse.jobs.uploads import load_uploads
from tillhouse.jobs.withdrawal import roll_back_batch
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import split_by_load_date, create_summary_df
from tillhouse.runtime import run_in_parallel, new_scratch_dir
from tillhouse.sources.snapshot import Sandbox, Snapshot
from tillhouse.tables import (
    ITEM_ORIGINS,
    NORMALISED,
    ORDER_ITEMS,
    REJECTED,
    STAGED,
    UPLOADS,
    Table,
)

SECOND_BATCH_FROM = date(2011, 2, 1)
_LAST_STORED_KEY = "(SELECT coalesce(max(transaction_id), 4999) FROM oltp_order_items)"


def daily_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all staged deliveries as if loaded daily, and return each day's load log entry."""
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, *NORMALISED)
    return load_deliveries(warehouse, warehouse.read(STAGED)).selectExpr(
        "date(batch_id) AS load_date",
        "status",
        "staged",
        "rejected",
        "first_key",
        "last_key",
        "new_customers",
        "new_products",
        "new_orders",
        "new_order_items AS new_items",
    )


def _new_keys_per_day_sql(key: str, target_table: str) -> str:
    return f"""(
        SELECT load_date, count(*) AS added
        FROM (SELECT min(load_date) AS load_date FROM loaded ANTI JOIN {target_table} USING ({key})
              WHERE {key} IS NOT NULL GROUP BY {key})
        GROUP BY load_date)"""


DAILY_BACKFILL_JOB_SQL = f"""
    WITH {sql.STAGED_LINES},
    loaded AS (SELECT * FROM typed WHERE {sql.IS_LOADABLE}),
    deliveries AS (
        SELECT load_date, count(*) AS staged, count(customerid) AS keyed,
               count(*) FILTER ({sql.IS_LOADABLE}) AS new_items,
               ({_LAST_STORED_KEY} + sum(count(customerid)) OVER (ORDER BY load_date))::BIGINT
                   AS reached
        FROM typed GROUP BY load_date)
    SELECT load_date, if(new_items = 0, 'no_op', 'success') AS status, staged,
           staged - keyed AS rejected,
           if(keyed > 0, reached - keyed + 1, NULL) AS first_key,
           if(keyed > 0, reached, NULL) AS last_key,
           coalesce(c.added, 0) AS new_customers, coalesce(p.added, 0) AS new_products,
           coalesce(o.added, 0) AS new_orders, new_items
    FROM deliveries
    LEFT JOIN {_new_keys_per_day_sql("customerid", "oltp_customers")} c USING (load_date)
    LEFT JOIN {_new_keys_per_day_sql("stockcode", "oltp_products")} p USING (load_date)
    LEFT JOIN {_new_keys_per_day_sql("invoiceno", "oltp_orders")} o USING (load_date)"""


class _SimulatedFailure(Exception):
    """Failure injected into a load to test recovery."""


class _FailBeforeItemsWarehouse(Sandbox):
    def append(self, table: Table, df: DataFrame) -> int:
        if table is ORDER_ITEMS:
            raise _SimulatedFailure
        return super().append(table, df)


def restart_and_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail a load just before it writes order items, restart it, then replay it.

    Each attempt reopens the warehouse, so attempts share state only through the tables.
    """
    snapshot = Snapshot(spark, data_dir)
    root = new_scratch_dir(spark)
    batch_id = "drill"
    staged = snapshot.read(STAGED)
    inherited_tables = (REJECTED, *NORMALISED)
    with suppress(_SimulatedFailure):
        load_batch(
            _FailBeforeItemsWarehouse(snapshot, inherited_tables, root),
            staged,
            batch_id,
        )

    def run_attempt(name: str) -> tuple:
        warehouse = Sandbox(snapshot, inherited_tables, root)
        initial_item_count = warehouse.read(ORDER_ITEMS).count()
        result = load_batch(warehouse, staged, batch_id)
        items, audit = warehouse.read_all(ORDER_ITEMS, REJECTED)
        item_count, audit_count = run_in_parallel(spark, items.count, audit.count)
        items_added = item_count - initial_item_count
        status = "success" if items_added else "no_op"
        return (
            name,
            status,
            result.first_key,
            result.last_key,
            items_added,
            item_count,
            audit_count,
        )

    return create_summary_df(
        spark,
        """attempt string, status string, first_key bigint, last_key bigint, items_added bigint,
           item_rows bigint, audit_rows bigint""",
        [run_attempt("restart"), run_attempt("replay")],
    )


RESTART_AND_REPLAY_JOB_SQL = f"""
    WITH {sql.STAGED_LINES},
    batch AS (
        SELECT unnest(['restart', 'replay']) AS attempt, count(customerid) AS keyed,
               count(*) - count(customerid) AS rejects,
               count(*) FILTER ({sql.IS_LOADABLE}) AS new_items
        FROM staged)
    SELECT attempt, if(attempt = 'restart' AND new_items > 0, 'success', 'no_op') AS status,
           if(keyed > 0, {_LAST_STORED_KEY} + 1, NULL) AS first_key,
           if(keyed > 0, {_LAST_STORED_KEY} + keyed, NULL) AS last_key,
           if(attempt = 'restart', new_items, 0) AS items_added,
           (SELECT count(*) FROM oltp_order_items) + new_items AS item_rows,
           (SELECT count(*) FROM rejected_lines) + rejects AS audit_rows
    FROM batch"""


def validated_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid uploads into an empty warehouse, and return each upload's validation result."""
    snapshot = Snapshot(spark, data_dir)
    return load_uploads(snapshot.sandbox(), snapshot.read(UPLOADS), batch_id="uploads")


VALIDATED_UPLOAD_LOAD_SQL = f"""
    WITH lines AS (
        SELECT * REPLACE ({sql.nan_to_null("unitprice")} AS unitprice,
                          {sql.nan_to_null("customerid")} AS customerid)
        FROM upload_lines),
    judged AS (
        SELECT upload_id, count(*) AS line_count, count(*) FILTER ({sql.IS_SALE}) AS sales,
               CASE WHEN bool_or(customerid IS NOT NULL AND invoicedate IS NOT NULL
                                 AND {sql.parse_iso_timestamp("invoicedate")} IS NULL
                                 AND {sql.parse_us_timestamp("invoicedate")} IS NULL) THEN 'bad_date'
                    WHEN bool_or({sql.IS_SALE} AND invoiceno IS NULL) THEN 'null_invoice'
                    WHEN bool_or({sql.IS_SALE} AND {sql.EXCEEDS_MAX_LENGTH}) THEN 'too_long'
                    WHEN bool_or({sql.IS_SALE} AND (
                             quantity > 2147483647 OR unitprice >= 1e14
                             OR trunc(customerid) NOT BETWEEN -2147483648 AND 2147483647))
                         THEN 'out_of_range' END AS reason
        FROM lines GROUP BY upload_id)
    SELECT upload_id,
           CASE WHEN reason IS NOT NULL THEN 'refused' WHEN sales = 0 THEN 'no_op'
                ELSE 'success' END AS status,
           reason, line_count, if(reason IS NULL, sales, 0) AS items_loaded
    FROM judged"""


def withdraw_batch_job(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_BATCH_FROM
) -> DataFrame:
    """Load the deliveries as two batches split at ``cutoff_date``, then roll back the first.

    Returns the rollback action for each row that the first batch inserted. Order items are
    identified by ``src_ord``.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, *NORMALISED)
    bad_batch, later_batch = split_by_load_date(warehouse.read(STAGED), [cutoff_date])
    bad_load = load_batch(
        warehouse, bad_batch, "wrong", LoadOptions(reversible=True, keep_origins=True)
    )
    item_lineage = warehouse.read(ITEM_ORIGINS).selectExpr(
        f"'{ORDER_ITEMS.name}' AS table_name",
        "string(transaction_id) AS row_key",
        "src_ord",
    )
    load_batch(warehouse, later_batch, "later", LoadOptions(reversible=True))
    if bad_load.status == "no_data":
        return create_summary_df(
            spark, "table_name string, row_key string, action string", []
        )
    return (
        roll_back_batch(warehouse, bad_load.batch_id)
        .join(item_lineage, ["table_name", "row_key"], "left")
        .selectExpr(
            "table_name", "coalesce(string(src_ord), row_key) AS row_key", "action"
        )
    )


def _withdrawal_outcome_sql(
    table: str, key: str, value_columns: str, order_by: str
) -> str:
    candidates = f"""(SELECT {key}, later, row({value_columns}) AS own FROM sales WHERE {key} IS NOT NULL
                  QUALIFY {sql.is_first(f"later, {key}", order_by)})"""
    return f"""
        SELECT '{table}', {key}::VARCHAR,
               CASE WHEN count(*) = 1 THEN 'deleted'
                    WHEN count(DISTINCT own) = 1 THEN 'kept' ELSE 'changed' END
        FROM {candidates} ANTI JOIN oltp_{table} USING ({key})
        GROUP BY {key} HAVING NOT bool_and(later)"""


_PRODUCT_VALUES = f"description, {sql.price('unitprice')}"
_NEWEST_FIRST = "invoicedate DESC NULLS FIRST, src_ord DESC"
WITHDRAW_BATCH_JOB_SQL = f"""
    WITH {sql.STAGED_LINES},
    sales AS (SELECT *, load_date >= '2011-02-01' AS later FROM typed WHERE {sql.IS_LOADABLE})
    SELECT 'order_items' AS table_name, src_ord::VARCHAR AS row_key, 'deleted' AS action
    FROM sales WHERE NOT later
    UNION ALL {_withdrawal_outcome_sql("customers", "customerid", "country", "src_ord")}
    UNION ALL {_withdrawal_outcome_sql("products", "stockcode", _PRODUCT_VALUES, _NEWEST_FIRST)}
    UNION ALL {_withdrawal_outcome_sql("orders", "invoiceno", "invoicedate, customerid", "src_ord")}"""
