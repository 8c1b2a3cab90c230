"""Star schema facts and dimensions, derived from the normalised tables.

A fact is an order item with a matching order and product. Its revenue is its quantity times the
price in the product table, not the price on the invoice. Returns are excluded.

Orders, products and customers all grow with the business, so none of them has a broadcast hint.
Spark broadcasts a join side that it measures as small enough; otherwise it shuffles and splits
skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_revenue
from tillhouse.functions.dates import calendar_attributes, date_of
from tillhouse.operators.skew import prepare_join_side
from tillhouse.tables import FACT_SALES, ORDERS, WIDE_SALES


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct order date."""
    dates = orders.select(date_of("invoicedate").alias("date_id")).dropna().distinct()
    return dates.withColumns(calendar_attributes("date_id"))


def build_sales_facts(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    order_key: Sequence[str] = ORDERS.key,
    *,
    keep_waiting: bool = False,
) -> DataFrame:
    """Build one fact row per order item.

    ``order_key`` is the join key to ``orders``: the invoice number, optionally with the timestamp.
    If ``keep_waiting`` is set, items with no matching order or product are also returned, flagged
    by a ``waiting`` column, and every row retains all ``order_key`` columns.
    """
    orders, order_key = _select_order_dimension_keys(orders, order_key), list(order_key)
    if not keep_waiting:
        return _with_revenue(items.join(orders, order_key), products).select(
            *FACT_SALES.columns
        )
    with_orders = items.join(
        orders.withColumn("_has_order", F.lit(True)), order_key, "left"
    )
    enriched = _with_revenue(
        with_orders, products.withColumn("_has_product", F.lit(True)), "left"
    )
    is_unmatched = F.isnull("_has_order") | F.isnull("_has_product")
    extra_key_columns = (name for name in order_key if name not in FACT_SALES.columns)
    return enriched.select(
        *FACT_SALES.columns, *extra_key_columns, is_unmatched.alias("waiting")
    )


def build_order_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build order-level facts, aggregating first so that only totals are joined to ``orders``."""
    totals = (
        _with_revenue(items, products)
        .groupBy("invoiceno")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return totals.join(_select_order_dimension_keys(orders), "invoiceno")


def build_product_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build facts aggregated by product and the ``orders`` columns listed in ``by``.

    Each product has a single price, so quantities are summed first and multiplied by it once.
    """
    with_orders = items.join(orders.select("invoiceno", *by), "invoiceno")
    units = with_orders.groupBy("stockcode", *by).agg(
        F.sum("quantity").alias("quantity")
    )
    return _with_revenue(units, products)


def aggregate_by_country_invoice(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate a fact table's revenue by country and invoice.

    When the order key includes the timestamp, one invoice can belong to several customers.
    """
    revenue = F.sum("revenue").alias("revenue")
    per_customer = facts.groupBy("invoiceno", "customerid").agg(revenue)
    return (
        per_customer.join(customers, "customerid")
        .groupBy("country", "invoiceno")
        .agg(revenue)
    )


def aggregate_by_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ``build_product_facts`` result from a fact table and the product dimension."""
    aggs = (F.sum(measure).alias(measure) for measure in ("quantity", "revenue"))
    return facts.groupBy("stockcode").agg(*aggs).join(products, "stockcode")


def wide_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Denormalise the facts with the attributes of all three dimensions.

    Customers and dates are joined to the orders first, so the much larger item table is shuffled
    at most twice.
    """
    date_dim = prepare_join_side(build_date_dimension(orders))
    wide_orders = (
        _select_order_dimension_keys(orders)
        .join(customers, "customerid")
        .join(date_dim, "date_id")
    )
    return _with_revenue(items.join(wide_orders, "invoiceno"), products).select(
        *WIDE_SALES.columns
    )


def _select_order_dimension_keys(
    orders: DataFrame, key: Sequence[str] = ORDERS.key
) -> DataFrame:
    return orders.select(*key, date_of("invoicedate").alias("date_id"), "customerid")


def _with_revenue(df: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(products, "stockcode", how).withColumn("revenue", line_revenue())
