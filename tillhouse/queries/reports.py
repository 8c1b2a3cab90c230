"""Revenue reports over the warehouse tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import money_sum
from tillhouse.jobs.reporting import (
    STANDARD_REPORTS,
    ReportOutcome,
    run_reports,
    run_sql,
)
from tillhouse.jobs.star import rebuild_rollup, rebuild_star
from tillhouse.plans import reports
from tillhouse.plans.star import build_date_dimension, build_product_facts
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import (
    FACT_SOURCES,
    read_order_facts,
    read_product_facts,
    create_summary_df,
)
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CUSTOMERS, MONEY, NORMALISED, ORDERS, REVENUE_ROLLUP

_TOTAL = sql.round_to_cents("sum(revenue)")


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue, with order counts."""
    snapshot = Snapshot(spark, data_dir)
    return reports.top_countries(
        read_order_facts(snapshot).join(snapshot.read(CUSTOMERS), "customerid")
    )


TOP_COUNTRIES_BY_REVENUE_SQL = f"""
    WITH {sql.FACTS}
    SELECT country, {_TOTAL} AS total_revenue, count(DISTINCT invoiceno) AS total_orders
    FROM country_facts GROUP BY country
    ORDER BY total_revenue DESC NULLS FIRST, country NULLS LAST LIMIT 5"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product descriptions by revenue, with units sold."""
    return reports.top_products(read_product_facts(Snapshot(spark, data_dir)))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
    WITH {sql.FACTS}
    SELECT description, sum(quantity)::BIGINT AS total_units_sold, {_TOTAL} AS total_revenue
    FROM facts GROUP BY description
    ORDER BY total_revenue DESC NULLS FIRST, description NULLS LAST LIMIT 5"""


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    return reports.monthly_trend(read_order_facts(Snapshot(spark, data_dir)))


MONTHLY_REVENUE_TREND_SQL = f"""
    WITH {sql.FACTS}
    SELECT year(date_id)::INT AS year, month(date_id)::INT AS month, {_TOTAL} AS monthly_revenue
    FROM facts WHERE date_id IS NOT NULL GROUP BY ALL ORDER BY year, month"""


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, run the reports and return the outcome of each.

    An intentionally failing report runs alongside the standard reports.
    """
    warehouse = Snapshot(spark, data_dir).sandbox(*NORMALISED)
    rebuild_star(warehouse)
    first_report, *other_reports = STANDARD_REPORTS.items()
    failing_report = "broken_report", lambda _: spark.table(
        f"{warehouse.prefix}olap.no_such_table"
    )
    outcomes = run_reports(
        warehouse, dict([first_report, failing_report, *other_reports])
    )
    return create_summary_df(
        spark,
        f"report string, status string, row_count bigint, reported_revenue {MONEY}, error string",
        [
            (
                name,
                outcome.status,
                outcome.row_count,
                _sum_report_revenue(outcome),
                outcome.error,
            )
            for name, outcome in outcomes.items()
        ],
    )


def _sum_report_revenue(outcome: ReportOutcome) -> Decimal | None:
    if outcome.rows is None:
        return None
    (revenue_column,) = (
        name for name in outcome.rows.columns if name.endswith("_revenue")
    )
    return outcome.rows.agg(money_sum(revenue_column)).first()[0]


_LAPSED_CUSTOMERS = """
    WITH activity AS (
        SELECT customerid, count(*) AS order_count, max(invoicedate) AS last_order
        FROM oltp_orders
        WHERE invoicedate >= :active_from AND invoicedate < :silent_until
        GROUP BY customerid)
    SELECT customerid, country, order_count, last_order
    FROM activity JOIN oltp_customers USING (customerid)
    WHERE last_order < :silent_from"""


def warehouse_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised SQL query for customers who ordered in H1 2011 but not in H2."""
    query_params = {
        "active_from": date(2011, 1, 1),
        "silent_from": date(2011, 7, 1),
        "silent_until": date(2012, 1, 1),
    }
    return run_sql(
        Snapshot(spark, data_dir), _LAPSED_CUSTOMERS, query_params, (CUSTOMERS, ORDERS)
    )


WAREHOUSE_SQL_QUERY_SQL = """
    SELECT customerid, country, count(*) AS order_count, max(invoicedate) AS last_order
    FROM oltp_customers JOIN oltp_orders USING (customerid)
    ANTI JOIN (SELECT customerid FROM oltp_orders
               WHERE invoicedate >= '2011-07-01' AND invoicedate < '2012-01-01') USING (customerid)
    WHERE invoicedate >= '2011-01-01' AND invoicedate < '2011-07-01'
    GROUP BY customerid, country"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the rollup of revenue, orders and customers by period and country."""
    warehouse = Snapshot(spark, data_dir).sandbox(*NORMALISED)
    rebuild_rollup(warehouse)
    return warehouse.read(REVENUE_ROLLUP)


REVENUE_ROLLUP_SQL = f"""
    WITH {sql.FACTS},
    in_periods AS (
        SELECT *, unnest([strftime(date_id, '%Y-%m'), strftime(date_id, '%Y-Q') || quarter(date_id),
                          strftime(date_id, '%Y'), 'all']) AS period
        FROM country_facts WHERE date_id IS NOT NULL)
    SELECT period, grouping(country) = 1 AS all_countries, country, {_TOTAL} AS revenue,
           count(DISTINCT invoiceno) AS order_count, count(DISTINCT customerid) AS customer_count
    FROM in_periods GROUP BY period, ROLLUP (country)"""


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading days, orders and revenue by quarter and weekday."""
    snapshot = Snapshot(spark, data_dir)
    return reports.revenue_by_weekday(
        read_order_facts(snapshot), build_date_dimension(snapshot.read(ORDERS))
    )


WEEKDAY_REVENUE_SQL = f"""
    WITH {sql.FACTS}
    SELECT year(date_id)::INT AS year, quarter(date_id)::INT AS quarter,
           {sql.WEEKDAY} AS day_of_week, count(DISTINCT date_id) AS trading_days,
           count(DISTINCT invoiceno) AS order_count, {_TOTAL} AS revenue
    FROM facts WHERE date_id IS NOT NULL GROUP BY ALL"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product descriptions by revenue for each country."""
    snapshot = Snapshot(spark, data_dir)
    items, orders, products, customers = snapshot.read_all(*FACT_SOURCES, CUSTOMERS)
    facts = build_product_facts(
        items, orders.join(customers, "customerid"), products, by=["country"]
    )
    return reports.top_products_by_country(facts)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
    WITH {sql.FACTS},
    totals AS (
        SELECT country, description, sum(quantity)::BIGINT AS total_units_sold,
               {_TOTAL} AS total_revenue
        FROM country_facts GROUP BY country, description)
    SELECT country,
           row_number() OVER (PARTITION BY country
               ORDER BY total_revenue DESC NULLS FIRST, description NULLS LAST)::INT AS place,
           description, total_units_sold, total_revenue
    FROM totals QUALIFY place <= 5"""


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's monthly revenue, month-over-month growth and running total."""
    snapshot = Snapshot(spark, data_dir)
    return reports.monthly_growth(read_order_facts(snapshot), snapshot.read(CUSTOMERS))


COUNTRY_MONTHLY_GROWTH_SQL = f"""
    WITH {sql.FACTS},
    monthly AS (
        SELECT country, date_trunc('month', date_id)::DATE AS month_start, {_TOTAL} AS total
        FROM country_facts WHERE date_id IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL)
    SELECT m.country, m.month_start, m.total AS revenue, earlier.total AS previous_revenue,
           m.total::DOUBLE / nullif(earlier.total, 0)::DOUBLE AS growth_factor,
           sum(m.total) OVER (PARTITION BY m.country ORDER BY m.month_start)::DECIMAL(37,2)
               AS running_revenue
    FROM monthly m LEFT JOIN monthly earlier
      ON m.country IS NOT DISTINCT FROM earlier.country
     AND m.month_start = earlier.month_start + INTERVAL 1 MONTH"""
