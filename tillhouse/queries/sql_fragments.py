"""DuckDB SQL fragments shared across queries."""

INVOICE_COLUMNS = "invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country"
IS_SALE = "customerid IS NOT NULL AND quantity > 0 AND unitprice > 0"
EXCEEDS_MAX_LENGTH = (
    "(length(invoiceno) > 50 OR length(stockcode) > 50 OR length(country) > 100)"
)
IS_LOADABLE = (
    f"{IS_SALE} AND invoiceno IS NOT NULL AND {EXCEEDS_MAX_LENGTH} IS NOT TRUE"
)


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def null_if_invalid(expr: str) -> str:
    """Return SQL that nulls out values that are non-finite or out of range for a price or ID."""
    return f"CASE WHEN isfinite({expr}) AND abs({expr}) < 1e14 THEN {expr} END"


def price(expr: str) -> str:
    """Return SQL that casts a double to a decimal price, rounding from its shortest string form."""
    return f"({null_if_invalid(expr)})::VARCHAR::DECIMAL(18,4)"


def amount(quantity: str, unit_price: str) -> str:
    """Return SQL that multiplies quantity by unit price using exact decimal arithmetic."""
    return f"({quantity}::DECIMAL(19,0) * {unit_price})::DECIMAL(29,4)"


def round_to_cents(expr: str) -> str:
    """Return SQL that rounds a decimal amount to cents."""
    return f"round({expr}, 2)::DECIMAL(37,2)"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                      AND {expr} NOT LIKE '0000%'
                     THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def parse_us_timestamp(expr: str) -> str:
    """Return SQL that parses an ``M/d/yyyy H:mm`` timestamp, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                      AND {expr} NOT LIKE '%/0000 %'
                     THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""


def is_latest_per_product(tiebreaker: str) -> str:
    """Return a QUALIFY predicate that keeps the latest row per stock code."""
    return f"""row_number() OVER (
        PARTITION BY stockcode ORDER BY invoicedate DESC NULLS FIRST, {tiebreaker} DESC) = 1"""


def is_first(partition_by: str, order_by: str = "transaction_id") -> str:
    """Return a QUALIFY predicate that keeps the first row in each window partition."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def with_sanitised_numbers(table: str) -> str:
    """Return a subquery over raw lines that replaces invalid prices and customer IDs with null."""
    return f"""(SELECT * REPLACE ({null_if_invalid("unitprice")} AS unitprice,
                                  {null_if_invalid("customerid")} AS customerid) FROM {table})"""


# CTEs for the staged lines with sanitised numeric columns, before and after type casting.
STAGED_LINES = f"""
    staged AS {with_sanitised_numbers("staged_lines")},
    typed AS (
        SELECT * REPLACE ({parse_iso_timestamp("invoicedate")} AS invoicedate,
                          trunc(customerid)::BIGINT AS customerid)
        FROM staged)"""

# CTEs for the clean batch's deduplicated products and the product table after inserting new ones.
BATCH_PRODUCTS = f"""
    offered_products AS (
        SELECT stockcode, description, {price("unitprice")} AS unitprice
        FROM clean_lines WHERE stockcode IS NOT NULL QUALIFY {is_latest_per_product("transaction_id")}),
    loaded_products AS (
        SELECT *, false AS inserted FROM oltp_products
        UNION ALL
        SELECT *, true FROM offered_products ANTI JOIN oltp_products USING (stockcode))"""

# CTEs for the clean batch's deduplicated orders and the order table after inserting new ones.
BATCH_ORDERS = f"""
    offered_orders AS (
        SELECT invoiceno, invoicedate, customerid FROM clean_lines QUALIFY {is_first("invoiceno")}),
    loaded_orders AS (
        SELECT *, false AS inserted FROM oltp_orders
        UNION ALL
        SELECT *, true FROM offered_orders ANTI JOIN oltp_orders USING (invoiceno)
        WHERE invoiceno IS NOT NULL)"""

# CTEs for the sales facts from the normalised tables and those facts inner-joined to customers.
FACTS = f"""
    facts AS (
        SELECT *, invoicedate::DATE AS date_id, {amount("quantity", "unitprice")} AS revenue
        FROM oltp_order_items
        JOIN oltp_orders USING (invoiceno)
        JOIN oltp_products USING (stockcode)),
    country_facts AS (SELECT * FROM facts JOIN oltp_customers USING (customerid))"""

WEEKDAY = "rpad(dayname(date_id), 9, ' ')"
