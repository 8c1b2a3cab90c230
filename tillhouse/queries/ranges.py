"""Partition rollover for range-partitioned orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.ranges import ORDER_RANGES
from tillhouse.jobs.rolling import roll_ranges, store_by_range
from tillhouse.runtime import union_all
from tillhouse.sources.snapshot import Snapshot


def roll_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders into all but the latest range, then add that range and retire the oldest.

    Returns a summary of each range after the rollover, with unassigned rows under ``unplaced``.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(tables.ORDERS, tables.ORDER_ITEMS)
    *initial_ranges, latest_range = ORDER_RANGES
    store_by_range(warehouse, initial_ranges)
    roll_ranges(warehouse, opening=[latest_range], retiring=[initial_ranges[0].name])

    order_dfs = warehouse.read_all(
        tables.TIMED_ORDERS, tables.RETIRED_ORDERS, tables.UNPLACED_ORDERS
    )
    item_tables = (
        tables.TIMED_ORDER_ITEMS,
        tables.RETIRED_ITEMS,
        tables.UNPLACED_ITEMS,
    )
    live_ranges, retired_ranges = warehouse.read_all(
        tables.STORED_RANGES, tables.RETIRED_RANGES
    )
    summary_inputs = [
        live_ranges.selectExpr("name AS range_name", "'live' AS state"),
        retired_ranges.selectExpr("name AS range_name", "'retired' AS state"),
        spark.sql("SELECT 'waiting' AS state"),
        union_all(order_dfs).selectExpr(
            "range_name", "invoicedate", "true AS is_order"
        ),
        union_all(warehouse.read_all(*item_tables)).select(
            "range_name", "transaction_id", "quantity"
        ),
    ]
    return (
        union_all(summary_inputs)
        .groupBy(F.coalesce("range_name", F.lit("unplaced")).alias("range_name"))
        .agg(
            F.max("state").alias("state"),
            F.count("is_order").alias("order_count"),
            F.count("transaction_id").alias("item_count"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            F.min("invoicedate").alias("first_order"),
            F.max("invoicedate").alias("last_order"),
        )
    )


ROLL_RANGES_JOB_SQL = """
    WITH orders AS (
        SELECT *, CASE WHEN invoicedate < '2010-12-01' THEN 'unplaced'
                       WHEN invoicedate < '2011-01-01' THEN 'orders_2010_12'
                       WHEN invoicedate < '2011-07-01' THEN 'orders_2011_h1'
                       WHEN invoicedate < '2012-01-01' THEN 'orders_2011_h2'
                       ELSE 'unplaced' END AS home
        FROM oltp_orders),
    items AS (
        SELECT quantity, coalesce(home, 'unplaced') AS home
        FROM oltp_order_items LEFT JOIN orders USING (invoiceno))
    SELECT range_name, state,
           (SELECT count(*) FROM orders WHERE home = range_name) AS order_count,
           (SELECT count(*) FROM items WHERE home = range_name) AS item_count,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM items WHERE home = range_name) AS units,
           (SELECT min(invoicedate) FROM orders WHERE home = range_name) AS first_order,
           (SELECT max(invoicedate) FROM orders WHERE home = range_name) AS last_order
    FROM (VALUES ('orders_2010_12', 'retired'), ('orders_2011_h1', 'live'),
                 ('orders_2011_h2', 'live'), ('unplaced', 'waiting')) states(range_name, state)"""
