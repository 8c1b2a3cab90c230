"""Approximate aggregations using bounded-size sketches, for when exact ones shuffle too much."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%, in at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the error in a product's count below 0.04% of the month's lines.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0025


def reach_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and mergeable invoice and customer HLL sketches by country and month."""
    # HLL sketches ignore the empty string, which is a valid invoice number, so count hashes.
    invoice_hash = F.when(F.isnotnull("invoiceno"), F.xxhash64("invoiceno"))
    return (
        lines.dropna(subset="invoicedate")
        .groupBy("country", month_start("invoicedate").alias("period"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(invoice_hash, HLL_PRECISION).alias("order_sketch"),
            F.hll_sketch_agg("customerid", HLL_PRECISION).alias("customer_sketch"),
        )
        .withColumn("period", month_label(F.year("period"), F.month("period")))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the rows of ``reach_sketches`` that have the same country and period."""
    return sketches.groupBy("country", "period").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_union_agg(name).alias(name)
            for name in ("order_sketch", "customer_sketch")
        ),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per country, by month and overall (period ``all``)."""
    overall = merge_sketches(sketches.withColumn("period", F.lit("all")))
    return sketches.unionByName(overall).select(
        "country",
        "period",
        "line_count",
        F.hll_sketch_estimate("order_sketch").alias("approx_orders"),
        F.hll_sketch_estimate("customer_sketch").alias("approx_customers"),
    )


def estimate_order_value_quantiles(
    order_facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count orders and estimate order value ``QUANTILES`` per country, excluding null revenue."""
    order_value = F.col("revenue").cast("double")
    estimates = F.percentile_approx(
        order_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        order_facts.dropna(subset="revenue")
        .join(customers, "customerid")
        .groupBy("country")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_best_sellers(
    lines: DataFrame, min_share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return the products estimated to account for at least ``min_share`` of a month's lines."""
    monthly = (
        lines.dropna(subset=["stockcode", "invoicedate"])
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(
            F.count("*").alias("month_lines"),
            _heavy_hitters("stockcode").alias("tracked"),
        )
    )
    return (
        monthly.select("*", F.inline("tracked").alias("stockcode", "approx_lines"))
        .where(F.col("approx_lines") >= min_share * F.col("month_lines"))
        .select("month_start", "stockcode", "month_lines", "approx_lines")
    )


def _heavy_hitters(column: str) -> Column:
    return F.expr(f"approx_top_k({column}, {TRACKED_PRODUCTS}, {TRACKED_PRODUCTS})")
