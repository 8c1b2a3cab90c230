"""Product analytics: description and price history, duplicate detection and ABC classification."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    line_revenue,
    money_sum,
    safe_divide,
    round_to_cents,
    to_price,
)
from tillhouse.functions.dates import hour_bucket
from tillhouse.functions.lines import recency
from tillhouse.operators.components import connected_components
from tillhouse.operators.pick import last_per_key
from tillhouse.operators.running import (
    with_running_aggregates,
    max_before,
    min_before,
    sum_before,
    with_range_blocks,
)
from tillhouse.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, prepare_join_side
from tillhouse.runtime import materialise
from tillhouse.tables import PRODUCT_HISTORY

# A product qualifies for a class if higher-ranked products earn under this percentage of revenue.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def build_product_history(
    lines: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of descriptions and prices, with contiguous validity intervals.

    Each product is a single window partition, except for hot keys with at least
    ``hot_key_min_rows`` lines, which are processed in hourly blocks.
    """
    valid_lines = lines.dropna(subset=["stockcode", "invoicedate"])
    hot_keys = find_hot_keys(valid_lines, ["stockcode"], hot_key_min_rows)
    if hot_keys is None:
        return _versions(valid_lines, blocks=[])
    regular_history = _versions(
        valid_lines.join(hot_keys, "stockcode", "left_anti"), blocks=[]
    )
    hot_key_history = _versions(
        valid_lines.join(hot_keys, "stockcode", "left_semi"),
        [hour_bucket("valid_from")],
    )
    return regular_history.unionByName(hot_key_history)


def _versions(lines: DataFrame, blocks: Sequence[Column]) -> DataFrame:
    """Detect description and price changes, then assign each a ``version`` and ``valid_to``."""

    def aggregate_over_time(
        df: DataFrame, descending: bool = False, **aggregates
    ) -> DataFrame:
        # Block aggregation reads its input twice; materialise to avoid doubling scans at each step.
        df = materialise(df) if blocks else df
        window_args = {"keys": ["stockcode"], "order": ["valid_from"], "blocks": blocks}
        return with_running_aggregates(
            df, aggregates, **window_args, descending=descending
        )

    attributes = F.struct("description", to_price("unitprice").alias("unitprice"))
    snapshots = last_per_key(
        lines,
        ["stockcode", "invoicedate"],
        ["description", "unitprice"],
        "transaction_id",
    ).select(
        "stockcode",
        F.col("invoicedate").alias("valid_from"),
        attributes.alias("values"),
    )
    changes = (
        aggregate_over_time(
            snapshots, previous=max_before(F.struct("valid_from", "values"))
        )
        .where(~F.col("previous.values").eqNullSafe(F.col("values")))
        .select("stockcode", "valid_from", "values.*")
    )
    versioned = aggregate_over_time(changes, version=sum_before(F.lit(1)))
    intervals = aggregate_over_time(
        versioned, descending=True, valid_to=min_before(F.col("valid_from"))
    )
    return intervals.withColumn("version", F.col("version") + 1).select(
        *PRODUCT_HISTORY.columns
    )


def find_conflicting_descriptions(lines: DataFrame) -> DataFrame:
    """Return stock codes that have multiple descriptions, with the most frequent and the latest."""
    variants = (
        lines.dropna(subset="stockcode")
        .groupBy("stockcode", "description")
        .agg(F.count("*").alias("lines"), F.max(recency()).alias("recency"))
    )
    frequency_order = F.when(
        F.isnotnull("description"), F.struct(-F.col("lines"), "description", "lines")
    )
    per_code = variants.groupBy("stockcode").agg(
        F.sum("lines").alias("line_count"),
        F.count("description").alias("variants"),
        F.min(frequency_order)["description"].alias("commonest"),
        F.min(frequency_order)["lines"].alias("commonest_lines"),
        F.max_by("description", "recency").alias("newest"),
    )
    return per_code.where("variants > 1")


def compute_repricing_gaps(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's revenue at the product table's price with its invoiced revenue.

    Products missing from the table fall back to their latest price, as they would in a load.
    """
    product_sales = (
        lines.dropna(subset="stockcode")
        .withColumn("unitprice", to_price("unitprice"))
        .groupBy("stockcode")
        .agg(
            F.sum("quantity").alias("units"),
            money_sum(line_revenue()).alias("invoiced_revenue"),
            F.max_by("unitprice", recency()).alias("newest_price"),
        )
    )
    stored_prices = products.select(
        "stockcode", "unitprice", F.lit(True).alias("is_stored")
    )
    price = F.when(F.col("is_stored"), F.col("unitprice")).otherwise(
        F.col("newest_price")
    )
    warehouse_revenue = round_to_cents(F.col("units") * price)
    return product_sales.join(stored_prices, "stockcode", "left").select(
        "stockcode",
        price.alias("product_price"),
        "units",
        "invoiced_revenue",
        warehouse_revenue.alias("warehouse_revenue"),
        round_to_cents(warehouse_revenue - F.col("invoiced_revenue")).alias("gap"),
    )


def assign_abc_classes(product_facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = (
        product_facts.select("stockcode", round_to_cents("revenue").alias("revenue"))
        .where("revenue > 0")
        .withColumn("shortfall", -F.col("revenue"))
    )
    sort_columns = ["shortfall", "stockcode"]
    blocked = with_range_blocks(product_revenue, "block", sort_columns)
    ranked = with_running_aggregates(
        blocked,
        {
            "places_above": sum_before(F.lit(1)),
            "revenue_above": sum_before(F.col("revenue")),
        },
        order=sort_columns,
        blocks=[F.col("block")],
    ).withColumn("total", blocked.agg(F.sum("revenue")).scalar())
    classes = (
        F.when(F.col("revenue_above") * 100 < F.col("total") * percentage, name)
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "stockcode",
        "revenue",
        (F.col("places_above") + 1).alias("place"),
        safe_divide(F.col("revenue_above") + F.col("revenue"), "total").alias(
            "cumulative_share"
        ),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def group_duplicate_products(lines: DataFrame) -> DataFrame:
    """Return each stock code with its duplicate group's lowest code and size.

    Codes are duplicates if they share a description (ignoring case and extra spaces), directly or
    transitively. The graph is bipartite, linking codes to descriptions rather than to each other,
    so the edge count is linear in the number of codes that share a description.
    """
    code_descriptions = materialise(
        lines.dropna(subset="stockcode").select("stockcode", "description").distinct()
    )
    upper_description = F.translate("description", ascii_lowercase, ascii_uppercase)
    normalised_description = F.trim(F.regexp_replace(upper_description, " +", " "))
    code_node = F.concat(F.lit("code "), "stockcode")
    edges = code_descriptions.where(F.trim("description") != "").select(
        code_node.alias("a"),
        F.concat(F.lit("name "), normalised_description).alias("b"),
    )
    codes = code_descriptions.select("stockcode", code_node.alias("node")).distinct()
    members = materialise(
        codes.join(connected_components(edges), "node", "left").select(
            "stockcode", F.coalesce("component", "node").alias("component")
        )
    )
    groups = prepare_join_side(
        members.groupBy("component").agg(
            F.min("stockcode").alias("group_code"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, "component").drop("component")
