"""Checks for data that loads and reports silently drop, misattribute or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum, to_price
from tillhouse.functions.dates import month_start, parse_timestamp
from tillhouse.functions.lines import has_destination
from tillhouse.operators.merge import insert_if_absent, filter_to_batch_range
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.cleaning import normalise_for_comparison, route_lines
from tillhouse.plans.normalised import extract_customers
from tillhouse.runtime import union_all
from tillhouse.sources.csv_files import scan_csv_files
from tillhouse.sources.files import Listing
from tillhouse.sources.records import extract_invoice_lines
from tillhouse.sources.workbooks import scan_workbooks
from tillhouse.tables import CUSTOMERS, ORDER_ITEMS, RAW_COLUMNS


def find_dropped_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines that cleaning discards, each with the first matching ``reason``."""
    reason = F.expr(
        """CASE WHEN quantity IS NULL THEN 'no_quantity' WHEN quantity = 0 THEN 'zero_quantity'
                WHEN unitprice IS NULL THEN 'no_price' WHEN unitprice = 0 THEN 'zero_price'
                ELSE 'negative_price' END"""
    )
    dropped = route_lines(staged).where(has_destination("dropped"))
    return dropped.select("src_ord", reason.alias("reason"), "load_date", *RAW_COLUMNS)


def summarise_missing_customer_lines(rejected: DataFrame) -> DataFrame:
    """Count and total rejected lines by month, country and ``kind`` (sale, return or other).

    Reruns append duplicate lines, so each metric is also reported after deduplication.
    """
    kind_sql = """CASE WHEN quantity > 0 AND unitprice > 0 THEN 'sale'
                   WHEN quantity < 0 THEN 'return' ELSE 'other' END"""
    price = F.zeroifnull(to_price("unitprice"))
    return (
        normalise_for_comparison(rejected)
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.zeroifnull("quantity") * price).alias("total"),
        )
        .withColumn("invoiced", parse_timestamp("invoicedate"))
        .withColumns({"month_start": month_start("invoiced"), "kind": F.expr(kind_sql)})
        .groupBy("month_start", "country", "kind")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            money_sum("total").alias("amount"),
            money_sum(F.zeroifnull("quantity") * price).alias("distinct_amount"),
        )
    )


def find_key_collisions(clean_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return the clean lines that a load skips because their key belongs to a different item."""
    key, *value_columns = ORDER_ITEMS.columns
    stored_items = filter_to_batch_range(items, clean_lines, key).select(
        key, *(F.col(name).alias(f"stored_{name}") for name in value_columns)
    )
    values_match = " AND ".join(f"{name} <=> stored_{name}" for name in value_columns)
    return (
        clean_lines.select(key, *value_columns)
        .join(stored_items, key)
        .where(f"NOT ({values_match})")
    )


def find_resent_invoices(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Return staged invoices that already have stored items; a load would append all their sales.

    ``repeated_lines`` counts the sales that match a stored item one-to-one on product and quantity.
    If every sale matches, the invoice was most likely sent twice. Invoice numbers present on both
    sides are found first, so that only their lines are compared.
    """
    sales = route_lines(staged).where(has_destination("clean"))
    stored_items = filter_to_batch_range(items, sales, "invoiceno")
    staged_invoices, stored_invoices = (
        df.select("invoiceno").distinct() for df in (sales, stored_items)
    )
    common_invoices = prepare_join_side(
        staged_invoices.join(stored_invoices, "invoiceno")
    )
    filtered_dfs = (
        df.join(common_invoices, "invoiceno", "left_semi")
        for df in (sales, stored_items)
    )
    comparison = _compare_multisets(
        *filtered_dfs, "invoiceno", ["stockcode", "quantity"]
    )
    return comparison.toDF(
        "invoiceno", "staged_lines", "stored_lines", "repeated_lines"
    )


def find_items_without_facts(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return stored items excluded from all revenue figures, with the first matching ``reason``."""
    reason = F.expr("""CASE WHEN invoiceno IS NULL THEN 'no_invoice'
                WHEN ordered IS NULL THEN 'unknown_order'
                WHEN stockcode IS NULL THEN 'no_code'
                WHEN listed IS NULL THEN 'unknown_product' END""")
    return (
        items.join(
            orders.selectExpr("invoiceno", "true AS ordered"), "invoiceno", "left"
        )
        .join(products.selectExpr("stockcode", "true AS listed"), "stockcode", "left")
        .select(*ORDER_ITEMS.columns, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def find_country_mismatches(clean_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise the batch's sales whose reported country will differ from the invoiced country.

    A customer keeps the country that was loaded first, even after moving. The result has one row
    per pair of countries, with revenue calculated from the invoiced prices.
    """
    merged_customers = insert_if_absent(
        customers, extract_customers(clean_lines), CUSTOMERS.key
    )
    customer_sales = clean_lines.groupBy(
        "customerid", F.col("country").alias("invoiced_country")
    ).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("quantity") * to_price("unitprice")).alias("amount"),
    )
    return (
        customer_sales.join(merged_customers, "customerid")
        .where("country IS DISTINCT FROM invoiced_country")
        .groupBy(F.col("country").alias("reported_country"), "invoiced_country")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("lines").alias("line_count"),
            money_sum("amount").alias("invoiced_revenue"),
        )
    )


def find_stale_csv_files(listing: Listing) -> DataFrame:
    """Return the sources whose CSV file, which extraction prefers, differs from their workbook.

    Only sources with both files are scanned, and they are reported only if both are readable. Row
    and column order are ignored.
    """
    paired_files = listing.where("paired")
    csv_scan = scan_csv_files(paired_files)
    workbook_scan = scan_workbooks(paired_files)
    readable_csv, readable_workbooks = (
        scan.files.where("problem IS NULL").select("source")
        for scan in (csv_scan, workbook_scan)
    )
    comparison = _compare_multisets(
        extract_invoice_lines(csv_scan.records),
        extract_invoice_lines(workbook_scan.records),
        "source",
        [*RAW_COLUMNS],
    )
    return (
        comparison.toDF("source", "csv_lines", "workbook_lines", "shared_lines")
        .where("shared_lines < greatest(csv_lines, workbook_lines)")
        .join(readable_csv.join(readable_workbooks, "source"), "source")
    )


def _compare_multisets(
    left: DataFrame, right: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Count rows per key on each side and in their multiset intersection on ``value_columns``."""
    combined = union_all(
        df.select(key, *value_columns, F.lit(1).alias(side))
        for side, df in (("left", left), ("right", right))
    )
    counts = combined.groupBy(key, *value_columns).agg(
        *(F.count(s).alias(s) for s in ("left", "right"))
    )
    return counts.groupBy(key).agg(
        F.sum("left"), F.sum("right"), F.sum(F.least("left", "right"))
    )
