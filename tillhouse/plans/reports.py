"""Revenue reports.

The inputs are facts aggregated by order or by product, which ``plans.star`` derives from either the
fact table or the normalised tables. Country comes from the customer record, not the invoice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum, safe_divide, round_to_cents
from tillhouse.functions.dates import month_label, month_start
from tillhouse.operators.pick import top_n, top_n_per_key
from tillhouse.tables import REVENUE_ROLLUP

TOP_COUNT = 5


def top_countries(invoices: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top ``n`` countries by revenue, given one row per country and invoice."""
    totals = invoices.groupBy("country").agg(
        money_sum("revenue").alias("total_revenue"), F.count("*").alias("total_orders")
    )
    return top_n(totals, "total_revenue", "country", n)


def top_products(product_facts: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top ``n`` products by revenue, combining stock codes that share a description."""
    totals = product_facts.groupBy("description").agg(*_units_and_revenue_aggs())
    return top_n(totals, "total_revenue", "description", n)


def top_products_by_country(product_facts: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return ``top_products`` for each country, given facts aggregated by product and country."""
    totals = product_facts.groupBy("country", "description").agg(
        *_units_and_revenue_aggs()
    )
    ranked = top_n_per_key(totals, ["country"], "total_revenue", "description", n)
    return ranked.select(
        "country", "place", "description", "total_units_sold", "total_revenue"
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Return the fact count and revenue for each month with sales, in chronological order.

    Facts with a null date are excluded. The date dimension covers every fact date, so the join to
    it is redundant and is skipped.
    """
    return (
        facts.dropna(subset="date_id")
        .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(
            F.count("*").alias("fact_rows"),
            money_sum("revenue").alias("monthly_revenue"),
        )
        .orderBy("year", "month")
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return the revenue for each month with sales, in chronological order."""
    return monthly_totals(facts).drop("fact_rows")


def revenue_by_weekday(order_facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate trading days, orders and revenue by quarter and weekday."""
    daily = order_facts.groupBy("date_id").agg(*_orders_and_revenue_aggs())
    return (
        daily.join(date_dim, "date_id")
        .groupBy("year", "quarter", "day_of_week")
        .agg(
            F.count("*").alias("trading_days"),
            F.sum("order_count").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def monthly_growth(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each country's revenue growth over the previous calendar month and running total."""
    monthly = (
        order_facts.dropna(subset=["date_id", "revenue"])
        .join(customers, "customerid")
        .groupBy("country", month_start("date_id").alias("month_start"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    window = Window.partitionBy("country").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_revenue = F.when(is_consecutive_month, F.lag("revenue").over(window))
    return monthly.withColumns(
        {
            "previous_revenue": previous_revenue,
            "growth_factor": safe_divide("revenue", previous_revenue),
            "running_revenue": round_to_cents(F.sum("revenue").over(window)),
        }
    )


def rollup_by_period(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up revenue, orders and distinct customers by month, quarter, year and overall.

    Each period has one row per country and a total row for all countries. Facts are pre-aggregated
    by customer and month before being exploded into periods. Each customer has one country, so
    counting the per-customer rows gives an exact distinct count in both grouping sets.
    """
    month = month_start("date_id").alias("month_start")
    by_customer_month = order_facts.dropna(subset="date_id").groupBy(
        "customerid", month
    )
    year = F.year("month_start")
    periods = F.array(
        month_label(year, F.month("month_start")),
        F.format_string("%04d-Q%d", year, F.quarter("month_start")),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    per_customer = (
        by_customer_month.agg(*_orders_and_revenue_aggs())
        .join(customers, "customerid")
        .withColumn("period", F.explode(periods))
        .groupBy("customerid", "country", "period")
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )
    grouped = per_customer.groupingSets(
        [["period", "country"], ["period"]], "period", "country"
    )
    return grouped.agg(
        (F.grouping("country") == 1).alias("all_countries"),
        money_sum("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
        F.count("*").alias("customer_count"),
    ).select(*REVENUE_ROLLUP.columns)


def _units_and_revenue_aggs() -> list[Column]:
    return [
        F.sum("quantity").alias("total_units_sold"),
        money_sum("revenue").alias("total_revenue"),
    ]


def _orders_and_revenue_aggs() -> list[Column]:
    return [F.count("*").alias("order_count"), F.sum("revenue").alias("revenue")]
