"""Reconcile returns with sales. The fact table excludes returns, so its revenue is gross."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, round_to_cents, to_price
from tillhouse.functions.dates import date_of, month_start
from tillhouse.operators.asof import join_as_of
from tillhouse.runtime import union_all


def compute_net_revenue(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute gross, refunded and net amounts by month and country, using each line's price."""
    amount = F.col("quantity") * to_price("unitprice")
    month = month_start("invoicedate").alias("month_start")
    amounts = union_all(
        [
            sales.select(month, "country", amount.alias("sold")),
            returns.select(month, "country", (-amount).alias("returned")),
        ]
    )
    gross, refunded = (
        round_to_cents(F.zeroifnull(F.sum(name))) for name in ("sold", "returned")
    )
    return amounts.groupBy("month_start", "country").agg(
        gross.alias("gross"),
        refunded.alias("refunded"),
        round_to_cents(gross - refunded).alias("net"),
    )


def compute_return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute units sold and returned, customers with returns, and return rate per product."""
    sold = sales.groupBy("stockcode").agg(F.sum("quantity").alias("units_sold"))
    returned = returns.groupBy("stockcode").agg(
        (-F.sum("quantity")).alias("units_returned"),
        F.count_distinct("customerid").alias("returning_customers"),
    )
    per_product = (
        sold.join(returned, "stockcode", "full").dropna(subset="stockcode").fillna(0)
    )
    return per_product.withColumn(
        "return_rate", safe_divide("units_returned", "units_sold")
    )


def join_returns_to_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the product at or before it."""
    matched = join_as_of(
        returns,
        sales,
        keys=["customerid", "stockcode"],
        time="invoicedate",
        values=["transaction_id", "invoiceno", "quantity"],
    )
    return matched.select(
        F.col("transaction_id").alias("return_id"),
        F.col("match.transaction_id").alias("sale_id"),
        F.col("match.invoiceno").alias("sale_invoiceno"),
        F.datediff(date_of("invoicedate"), date_of("match.invoicedate")).alias(
            "days_to_return"
        ),
        (-F.col("quantity").cast("bigint") > F.col("match.quantity")).alias(
            "exceeds_sale"
        ),
    )
