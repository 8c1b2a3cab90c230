"""Queries comparing returns with sales from the same clean batch."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.returns import (
    compute_net_revenue,
    compute_return_rates,
    join_returns_to_sales,
)
from tillhouse.queries import sql_fragments as sql
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CLEAN, RETURNS

_SALES_AND_RETURNS = """
    lines AS (SELECT *, false AS is_return FROM clean_lines
              UNION ALL SELECT *, true FROM return_lines)"""


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, refunded and net amounts by month and country."""
    return compute_net_revenue(*Snapshot(spark, data_dir).read_all(CLEAN, RETURNS))


NET_REVENUE_AFTER_RETURNS_SQL = f"""
    WITH {_SALES_AND_RETURNS},
    valued AS (SELECT *, {sql.amount("quantity", sql.price("unitprice"))} AS amount FROM lines)
    SELECT date_trunc('month', invoicedate)::DATE AS month_start, country,
           {sql.round_to_cents("coalesce(sum(amount) FILTER (NOT is_return), 0)")} AS gross,
           {sql.round_to_cents("coalesce(-sum(amount) FILTER (is_return), 0)")} AS refunded,
           (gross - refunded)::DECIMAL(37,2) AS net
    FROM valued GROUP BY month_start, country"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate as units returned divided by units sold."""
    return compute_return_rates(*Snapshot(spark, data_dir).read_all(CLEAN, RETURNS))


PRODUCT_RETURN_RATES_SQL = f"""
    WITH {_SALES_AND_RETURNS}
    SELECT stockcode, coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
           coalesce(-sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
           count(DISTINCT customerid) FILTER (is_return) AS returning_customers,
           units_returned / nullif(units_sold, 0) AS return_rate
    FROM lines WHERE stockcode IS NOT NULL GROUP BY stockcode"""


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its likely original sale with an as-of join on customer and product."""
    return join_returns_to_sales(*Snapshot(spark, data_dir).read_all(CLEAN, RETURNS))


MATCH_RETURNS_TO_SALES_SQL = f"""
    SELECT r.transaction_id AS return_id, s.transaction_id AS sale_id,
           s.invoiceno AS sale_invoiceno,
           (r.invoicedate::DATE - s.invoicedate::DATE)::INT AS days_to_return,
           -r.quantity::BIGINT > s.quantity AS exceeds_sale
    FROM return_lines r LEFT JOIN clean_lines s
      ON r.customerid = s.customerid AND r.stockcode = s.stockcode
     AND s.invoicedate <= r.invoicedate
    QUALIFY {sql.is_first("r.transaction_id", "s.invoicedate DESC, s.transaction_id DESC")}"""
