"""Extract the rows for each normalised table from a batch of clean lines.

Lines can conflict on a customer's country, an invoice's date or a product's price. Customers and
orders are deduplicated to their first line and products to their latest, so the result never
depends on partitioning. ``carry`` lists additional columns to keep from the selected line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import to_price
from tillhouse.functions.lines import recency
from tillhouse.operators.pick import first_per_key, last_per_key
from tillhouse.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TIMED_ORDER_ITEMS,
    TIMED_ORDERS,
    Table,
)


def extract_customers(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer, with the country from their first line."""
    customer_lines = lines.dropna(subset="customerid")
    return first_per_key(
        customer_lines, CUSTOMERS.key, ["country", *carry], "transaction_id"
    )


def get_latest_product_sales(
    lines: DataFrame, carry: Sequence[str] = (), batch_order: str | None = None
) -> DataFrame:
    """Return the description and raw price from the latest line for each stock code.

    If the lines span multiple batches, ``batch_order`` names the integer column that orders them.
    Only the earliest batch containing a code is then used, as if they were loaded sequentially.
    """
    sort_key = recency()
    if batch_order:
        sort_key = F.struct(
            F.bitwise_not(batch_order).alias("earliest_batch"), sort_key.alias("newest")
        )
    product_lines = lines.dropna(subset="stockcode")
    return last_per_key(
        product_lines, PRODUCTS.key, ["description", "unitprice", *carry], sort_key
    )


def extract_products(lines: DataFrame) -> DataFrame:
    """Return one row per product from its latest line, in the product table's schema."""
    return get_latest_product_sales(lines).withColumn(
        "unitprice", to_price("unitprice")
    )


def extract_orders(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one order per invoice number. Missing numbers yield a null key, which fails a load."""
    return first_per_key(
        lines, ORDERS.key, ["invoicedate", "customerid", *carry], "transaction_id"
    )


def extract_timed_orders(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one order per invoice number and timestamp, with its ``item_count``."""
    return lines.groupBy(*TIMED_ORDERS.key).agg(
        *(
            F.min_by(name, "transaction_id").alias(name)
            for name in ("customerid", *carry)
        ),
        F.count_if(F.col("quantity") != 0).alias("item_count"),
    )


def extract_items(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one item per line. The line price is dropped, as revenue uses the product price."""
    return lines.select(*ORDER_ITEMS.columns, *carry)


def extract_timed_items(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one item per line with a non-zero quantity, including its order key's timestamp."""
    return extract_items(lines, ["invoicedate", *carry]).where("quantity <> 0")


def extract_table_rows(
    table: Table,
    lines: DataFrame,
    carry: Sequence[str] = (),
    batch_order: str | None = None,
) -> DataFrame:
    """Extract a normalised table's rows from ``lines``, keeping raw prices for validation.

    The timed tables include only lines with a non-null ``range_name``.
    """
    if extractor := {
        TIMED_ORDERS: extract_timed_orders,
        TIMED_ORDER_ITEMS: extract_timed_items,
    }.get(table):
        return extractor(lines.dropna(subset="range_name"), ["range_name", *carry])
    if table is PRODUCTS:
        return get_latest_product_sales(lines, carry, batch_order)
    return {
        CUSTOMERS: extract_customers,
        ORDERS: extract_orders,
        ORDER_ITEMS: extract_items,
    }[table](lines, carry)
