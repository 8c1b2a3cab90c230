"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import (
    materialise,
    materialise_with_count,
    get_shuffle_partitions,
)


def find_product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    Products in fewer baskets cannot be part of a frequent pair, so they are pruned first.
    """
    basket_items, basket_count = _build_baskets(items)
    frequent_products = _find_frequent_products(basket_items, min_baskets)
    candidates = materialise(basket_items.join(frequent_products, "item", "left_semi"))
    pairs = find_frequent_pairs(candidates, min_baskets).toDF(
        "stockcode_a", "stockcode_b", "baskets_both"
    )
    lift = (
        F.col("baskets_both")
        * float(basket_count)
        / F.col("baskets_a")
        / F.col("baskets_b")
    )
    return (
        pairs.join(frequent_products.toDF("stockcode_a", "baskets_a"), "stockcode_a")
        .join(frequent_products.toDF("stockcode_b", "baskets_b"), "stockcode_b")
        .select(*pairs.columns, "baskets_a", "baskets_b", lift.alias("lift"))
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int = 20, min_support: Fraction = Fraction("0.005")
) -> DataFrame:
    """Return all itemsets, of any size, that meet both ``min_baskets`` and ``min_support``.

    Infrequent products are pruned before grouping by basket, so even a very large invoice is
    reduced to the few products that can appear in a frequent itemset.
    """
    basket_items, basket_count = _build_baskets(items)
    min_count = max(min_baskets, math.ceil(min_support * basket_count), 1)
    baskets, retained_count = materialise_with_count(
        basket_items.join(
            _find_frequent_products(basket_items, min_count), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    # FPGrowth takes a fraction and rounds the count up; subtracting 0.5 gives exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(retained_count, min_count),
        numPartitions=get_shuffle_partitions(items.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("stockcodes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        safe_divide("freq", F.lit(basket_count)).alias("support"),
    )


def _build_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct ``(basket, item)`` rows and the number of baskets."""
    basket_items = materialise(
        items.selectExpr("invoiceno AS basket", "stockcode AS item").dropna().distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def _find_frequent_products(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each ``item`` found in at least ``min_baskets`` baskets, with its basket ``count``."""
    return prepare_join_side(
        basket_items.groupBy("item").count().where(F.col("count") >= min_baskets)
    )
