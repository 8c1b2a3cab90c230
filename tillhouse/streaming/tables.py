"""Streaming jobs that incrementally update warehouse tables.

Each micro-batch runs as a batch job, so adaptive query execution can handle skewed join keys, and
the target table serves as the stream's state. Spark may replay a micro-batch after a restart, so
every batch handler is idempotent. Checkpoints are stored in the warehouse.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import line_revenue, round_to_cents, to_price
from tillhouse.functions.dates import ISO_DATE_PARSERS, DateParser, date_of
from tillhouse.functions.lines import recency
from tillhouse.jobs.batches import LENIENT_OPTIONS, LoadOptions, load_batch
from tillhouse.operators.pick import last_per_key
from tillhouse.plans.cleaning import extract_sales
from tillhouse.streaming.deliveries import process_micro_batches
from tillhouse.tables import CUSTOMERS, DAILY_REVENUE, LATEST_PRODUCTS, PRODUCTS
from tillhouse.warehouse import Warehouse


def ingest_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, options: LoadOptions = LENIENT_OPTIONS
) -> None:
    """Load incoming lines into the normalised tables, with one logged batch per micro-batch.

    Line keys depend on arrival order, so each item's source file and ``src_ord`` are recorded.
    """
    handler = partial(load_batch, options=replace(options, keep_origins=True))
    process_micro_batches(warehouse, deliveries, handler, "load")


def refresh_daily_revenue(
    warehouse: Warehouse,
    deliveries: DataFrame,
    date_forms: Sequence[DateParser] = ISO_DATE_PARSERS,
) -> None:
    """Update revenue per invoice day and customer country, including arbitrarily late data."""
    sales = extract_sales(deliveries, date_forms)
    process_micro_batches(warehouse, sales, add_daily_revenue, DAILY_REVENUE.name)


def refresh_latest_products(
    warehouse: Warehouse,
    deliveries: DataFrame,
    date_forms: Sequence[DateParser] = ISO_DATE_PARSERS,
) -> None:
    """Update each product's latest description and price, even if sales arrive out of order."""
    sales = extract_sales(deliveries, date_forms)
    process_micro_batches(warehouse, sales, merge_latest_products, LATEST_PRODUCTS.name)


def add_daily_revenue(warehouse: Warehouse, sales: DataFrame, batch_id: str) -> None:
    """Add a batch's sales to the daily totals, using the stored product prices.

    Every row stores its unrounded sums and the id of the last batch applied. Both are committed
    atomically, so a replayed batch can be detected and skipped.
    """
    existing_df = warehouse.read(DAILY_REVENUE)
    if not existing_df.where(F.col("last_batch") == batch_id).isEmpty():
        return
    incoming_df = (
        sales.select(
            date_of("invoicedate").alias("date_id"),
            "customerid",
            "stockcode",
            "quantity",
        )
        .dropna(subset="date_id")
        .join(warehouse.read(CUSTOMERS), "customerid", "left")
        .join(warehouse.read(PRODUCTS), "stockcode", "left")
        .select(
            "date_id",
            "country",
            F.lit(1).alias("line_count"),
            F.isnull("unitprice").cast("int").alias("unpriced_lines"),
            line_revenue().alias("exact_revenue"),
        )
    )
    sum_columns = ("line_count", "unpriced_lines", "exact_revenue")
    totals_df = (
        existing_df.select(*incoming_df.columns)
        .unionByName(incoming_df)
        .groupBy("date_id", "country")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns))
        .withColumns(
            {"revenue": round_to_cents("exact_revenue"), "last_batch": F.lit(batch_id)}
        )
    )
    warehouse.replace(DAILY_REVENUE, totals_df)


def merge_latest_products(
    warehouse: Warehouse, sales: DataFrame, batch_id: str
) -> None:
    """Upsert the latest sale for each product. This is idempotent, so ``batch_id`` is unused."""
    key_column, *value_columns = LATEST_PRODUCTS.columns
    incoming_df = sales.dropna(subset=key_column).withColumn(
        "unitprice", to_price("unitprice")
    )
    combined_df = warehouse.read(LATEST_PRODUCTS).unionByName(
        LATEST_PRODUCTS.conform(incoming_df)
    )
    warehouse.replace(
        LATEST_PRODUCTS,
        last_per_key(combined_df, [key_column], value_columns, recency("src_ord")),
    )
