"""End-to-end pipeline runs, from files or staged lines to the star schema and its reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum
from tillhouse.functions.dates import month_label
from tillhouse.jobs.archive import reload_archive
from tillhouse.jobs.runs import (
    run_full_extract,
    migrate,
    run_from_files,
    run_from_staging,
)
from tillhouse.jobs.star import rebuild_and_report
from tillhouse.plans.reports import monthly_totals
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.cleaning import read_sales_and_returns
from tillhouse.queries.common import (
    split_by_load_date,
    create_summary_df,
    with_source_id,
)
from tillhouse.runtime import union_all
from tillhouse.sources.snapshot import (
    ARCHIVED_CSV,
    LANDED_CSV,
    LANDED_WORKBOOKS,
    Sandbox,
    Snapshot,
)
from tillhouse.tables import CUSTOMERS, FACT_SALES, NORMALISED, PRODUCTS, STAGED

MIGRATION_DAY = date(2011, 11, 15)


def workbook_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sales and returns from the workbooks in a one-off run, with keys starting at 1000."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    run_full_extract(warehouse, snapshot.unpack(LANDED_WORKBOOKS))
    return read_sales_and_returns(warehouse)


def files_to_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed files into an empty warehouse as one batch; return row counts per stage."""
    snapshot = Snapshot(spark, data_dir)
    landing_dir = snapshot.unpack(LANDED_CSV, LANDED_WORKBOOKS)
    result = run_from_files(snapshot.sandbox(), landing_dir, batch_id="landed")
    counts = {
        "staged": result.staging.row_count,
        "rejected": result.load.rejected,
        "returns": result.load.returns,
        "clean": result.load.clean,
        "customers": result.load.new_customers,
        "products": result.load.new_products,
        "orders": result.load.new_orders,
        "order_items": result.load.new_order_items,
        "fact_sales": result.star.fact_table_rows if result.star else 0,
    }
    return create_summary_df(
        spark, "name string, row_count bigint", list(counts.items())
    )


def staging_to_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch into the warehouse; return the union of the three refreshed reports."""
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, *NORMALISED)
    # An empty batch skips the star schema rebuild, but a snapshot has none yet, so build it here.
    star_result = run_from_staging(
        warehouse, batch_id="staged"
    ).star or rebuild_and_report(warehouse)
    countries, products, months = (
        outcome.delivered() for outcome in star_result.reports.values()
    )
    months = months.withColumn("label", month_label("year", "month"))
    report_dfs = (
        countries.selectExpr("'country'", "country", "total_revenue", "total_orders"),
        products.selectExpr(
            "'product'", "description", "total_revenue", "total_units_sold"
        ),
        months.selectExpr("'month'", "label", "monthly_revenue", "bigint(NULL)"),
    )
    return union_all(
        df.toDF("report", "label", "revenue", "volume") for df in report_dfs
    )


_LOADABLE_SALES = f"""
    {sql.STAGED_LINES},
    sales AS (SELECT * FROM typed WHERE {sql.IS_LOADABLE}),
    sold_products AS (
        SELECT stockcode, description, {sql.price("unitprice")} AS unitprice
        FROM sales QUALIFY {sql.is_latest_per_product("src_ord")})"""

STAGING_TO_REPORTS_JOB_SQL = f"""
    WITH {_LOADABLE_SALES},
    all_customers AS (
        SELECT * FROM oltp_customers UNION ALL
        SELECT customerid, country FROM sales ANTI JOIN oltp_customers USING (customerid)
        QUALIFY {sql.is_first("customerid", "src_ord")}),
    all_products AS (
        SELECT * FROM oltp_products UNION ALL
        SELECT * FROM sold_products ANTI JOIN oltp_products USING (stockcode)),
    all_orders AS (
        SELECT * FROM oltp_orders UNION ALL
        SELECT invoiceno, invoicedate, customerid FROM sales ANTI JOIN oltp_orders USING (invoiceno)
        QUALIFY {sql.is_first("invoiceno", "src_ord")}),
    all_items AS (
        SELECT invoiceno, stockcode, quantity FROM oltp_order_items UNION ALL
        SELECT invoiceno, stockcode, quantity FROM sales),
    facts AS (
        SELECT *, {sql.amount("quantity", "unitprice")} AS exact
        FROM all_items JOIN all_orders USING (invoiceno) JOIN all_products USING (stockcode))
    (SELECT 'country' AS report, country AS label, {sql.round_to_cents("sum(exact)")} AS revenue,
            count(DISTINCT invoiceno) AS volume
     FROM facts JOIN all_customers USING (customerid) GROUP BY country
     ORDER BY revenue DESC NULLS FIRST, label NULLS LAST LIMIT 5)
    UNION ALL
    (SELECT 'product', description, {sql.round_to_cents("sum(exact)")} AS revenue, sum(quantity)::BIGINT
     FROM facts GROUP BY description
     ORDER BY revenue DESC NULLS FIRST, description NULLS LAST LIMIT 5)
    UNION ALL
    (SELECT 'month', strftime(invoicedate, '%Y-%m') AS label, {sql.round_to_cents("sum(exact)")}, NULL
     FROM facts WHERE invoicedate IS NOT NULL GROUP BY label)"""


def first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staged lines into an empty warehouse; return monthly fact row counts and revenue."""
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED)
    migrate(warehouse)
    return monthly_totals(warehouse.read(FACT_SALES))


FIRST_LOAD_JOB_SQL = f"""
    WITH {_LOADABLE_SALES}
    SELECT year(invoicedate)::INT AS year, month(invoicedate)::INT AS month, count(*) AS fact_rows,
           {sql.round_to_cents(f"sum({sql.amount('quantity', 'sold_products.unitprice')})")}
               AS monthly_revenue
    FROM sales JOIN sold_products USING (stockcode)
    WHERE invoicedate >= '2010-12-01' AND invoicedate < '2012-01-01'
    GROUP BY ALL"""


def migrate_and_load_job(
    spark: SparkSession, data_dir: str, cutoff_date: date = MIGRATION_DAY
) -> DataFrame:
    """Migrate lines with a load date before ``cutoff_date``, then load the rest incrementally.

    The incremental load is a scheduled run against the reopened warehouse. Returns each month's
    fact row count per load and total revenue.
    """
    snapshot = Snapshot(spark, data_dir)
    historical_lines, incremental_lines = split_by_load_date(
        snapshot.read(STAGED), [cutoff_date]
    )
    initial_warehouse = snapshot.sandbox()
    initial_warehouse.replace(STAGED, historical_lines)
    migrate(initial_warehouse)

    warehouse = Sandbox(snapshot, (), initial_warehouse.root)
    warehouse.replace(STAGED, incremental_lines)
    load_result = run_from_staging(warehouse, batch_id="later").load
    is_incremental = (F.col("transaction_id") >= load_result.first_key).eqNullSafe(True)
    month_keys = F.year("date_id").alias("year"), F.month("date_id").alias("month")
    return (
        warehouse.read(FACT_SALES)
        .groupBy(*month_keys)
        .agg(
            F.count_if(~is_incremental).alias("migrated_facts"),
            F.count_if(is_incremental).alias("later_facts"),
            money_sum("revenue").alias("monthly_revenue"),
        )
    )


MIGRATE_THEN_LOAD_JOB_SQL = f"""
    WITH {sql.STAGED_LINES},
    sales AS (SELECT *, load_date >= '2011-11-15' AS later FROM typed WHERE {sql.IS_LOADABLE}),
    prices AS (
        SELECT stockcode, {sql.price("unitprice")} AS price FROM sales
        QUALIFY {sql.is_first("stockcode", "later, invoicedate DESC NULLS FIRST, src_ord DESC")})
    SELECT year(invoicedate)::INT AS year, month(invoicedate)::INT AS month,
           count(*) FILTER (NOT later) AS migrated_facts, count(*) FILTER (later) AS later_facts,
           {sql.round_to_cents(f"sum({sql.amount('quantity', 'price')})")} AS monthly_revenue
    FROM sales JOIN prices USING (stockcode)
    WHERE invoicedate >= '2010-12-01' AND invoicedate < '2012-01-01'
    GROUP BY ALL"""


def archive_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload range-partitioned orders from the archived CSV files.

    Returns each sale's rejection reason or assigned range.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(CUSTOMERS, PRODUCTS)
    return with_source_id(reload_archive(warehouse, snapshot.unpack(ARCHIVED_CSV)))
