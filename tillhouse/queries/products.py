"""Product queries: history, conflicts, duplicates, ranking and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.star import rebuild_product_history
from tillhouse.plans import baskets, products
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import read_product_facts
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CLEAN, ORDER_ITEMS, PRODUCT_HISTORY, PRODUCTS


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of descriptions and prices in the clean batch."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN)
    rebuild_product_history(warehouse, warehouse.read(CLEAN))
    return warehouse.read(PRODUCT_HISTORY)


PRODUCT_HISTORY_SQL = f"""
    WITH moments AS (
        SELECT stockcode, invoicedate, description, {sql.price("unitprice")} AS unitprice
        FROM clean_lines WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL
        QUALIFY {sql.is_first("stockcode, invoicedate", "transaction_id DESC")}),
    changes AS (
        SELECT * FROM moments WINDOW w AS (PARTITION BY stockcode ORDER BY invoicedate)
        QUALIFY row_number() OVER w = 1
             OR description IS DISTINCT FROM lag(description) OVER w
             OR unitprice IS DISTINCT FROM lag(unitprice) OVER w)
    SELECT stockcode, row_number() OVER in_time AS version, description, unitprice,
           invoicedate AS valid_from, lead(invoicedate) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY stockcode ORDER BY invoicedate)"""


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock codes with conflicting descriptions.

    Includes the most frequent description and the latest one, which a load would select.
    """
    return products.find_conflicting_descriptions(Snapshot(spark, data_dir).read(CLEAN))


DESCRIPTION_CONFLICTS_SQL = f"""
    WITH {sql.BATCH_PRODUCTS},
    codes AS (
        SELECT stockcode, count(*) AS line_count, count(DISTINCT description) AS variants
        FROM clean_lines GROUP BY stockcode HAVING variants > 1),
    common AS (
        SELECT stockcode, description AS commonest, count(*) AS commonest_lines
        FROM clean_lines WHERE description IS NOT NULL GROUP BY stockcode, description
        QUALIFY {sql.is_first("stockcode", "count(*) DESC, description")})
    SELECT stockcode, line_count, variants, commonest, commonest_lines, description AS newest
    FROM codes JOIN common USING (stockcode) JOIN offered_products USING (stockcode)"""


def repricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue at the product table price with its invoiced revenue."""
    return products.compute_repricing_gaps(
        *Snapshot(spark, data_dir).read_all(CLEAN, PRODUCTS)
    )


REPRICING_GAP_SQL = f"""
    WITH {sql.BATCH_PRODUCTS},
    valued AS (
        SELECT stockcode, p.unitprice AS product_price, quantity,
               {sql.amount("quantity", sql.price("line.unitprice"))} AS invoiced,
               {sql.amount("quantity", "p.unitprice")} AS repriced
        FROM clean_lines line JOIN loaded_products p USING (stockcode))
    SELECT stockcode, product_price, sum(quantity)::BIGINT AS units,
           {sql.round_to_cents("sum(invoiced)")} AS invoiced_revenue,
           {sql.round_to_cents("sum(repriced)")} AS warehouse_revenue,
           (warehouse_revenue - invoiced_revenue)::DECIMAL(37,2) AS gap
    FROM valued GROUP BY stockcode, product_price"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(read_product_facts(Snapshot(spark, data_dir)))


PRODUCT_ABC_CLASSES_SQL = f"""
    WITH {sql.FACTS},
    totals AS (
        SELECT stockcode, {sql.round_to_cents("sum(revenue)")} AS revenue FROM facts GROUP BY stockcode),
    ranked AS (
        SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS reached,
               sum(revenue) OVER () AS total
        FROM totals WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, stockcode))
    SELECT stockcode, revenue, place, reached::DOUBLE / total::DOUBLE AS cumulative_share,
           CASE WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
                WHEN (reached - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate products as connected components of stock codes sharing a description."""
    return products.group_duplicate_products(Snapshot(spark, data_dir).read(CLEAN))


PRODUCT_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE named AS (
        SELECT DISTINCT stockcode,
               trim(regexp_replace(translate(description, 'abcdefghijklmnopqrstuvwxyz',
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +', ' ', 'g'), ' ') AS name
        FROM clean_lines WHERE stockcode IS NOT NULL),
    links AS (
        SELECT DISTINCT a.stockcode AS here, b.stockcode AS there
        FROM named a JOIN named b USING (name) WHERE name <> ''),
    reach(stockcode, here) AS (
        SELECT DISTINCT stockcode, stockcode FROM named
        UNION
        SELECT stockcode, there FROM reach JOIN links USING (here))
    SELECT stockcode, min(here) AS group_code, count(*) AS group_size
    FROM reach GROUP BY stockcode"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least three invoices, with their lift."""
    return baskets.find_product_pairs(Snapshot(spark, data_dir).read(ORDER_ITEMS))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY stockcode) AS baskets
        FROM (SELECT DISTINCT invoiceno, stockcode FROM oltp_order_items
              WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL))
    SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b,
           count(*)::DOUBLE * (SELECT count(DISTINCT invoiceno) FROM members)
               / a.baskets / b.baskets AS lift
    FROM members a JOIN members b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
    GROUP BY a.stockcode, b.stockcode, a.baskets, b.baskets HAVING count(*) >= 3"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that appear on at least 20 invoices with at least 0.5% support."""
    return baskets.find_frequent_itemsets(Snapshot(spark, data_dir).read(ORDER_ITEMS))
