"""Exact item co-occurrence counts that avoid a full self-join of very large baskets.

Pair generation is quadratic in basket size, so one basket containing most items would dominate the
cost. Three optimisations prevent this without dropping any frequent pair:

* Each item has a bitmask of the largest baskets that contain it. A pair's count in those baskets is
  the popcount of the AND of its two masks, so it can be computed without enumerating their pairs.
* Pairs that occur only in masked baskets must still be generated. Such a pair is frequent only if
  it occurs in ``min_baskets - 1`` baskets larger than its smallest one, so an item is paired in a
  masked basket only if it is in that many larger ones. This is the similarity join prefix filter.
* The remaining candidates in a large basket are split into tiles and distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import materialise, get_shuffle_partitions

TILE_SIZE = 500
_MASK_BITS = 63


def find_frequent_pairs(
    basket_items_df: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``shared`` basket count is at least ``min_baskets``.

    ``basket_items_df`` must have distinct ``(basket, item)`` rows and is scanned several times.
    """
    candidates_df = _prepare_pair_candidates(basket_items_df, min_baskets, tile_size)
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    item_tile = F.pmod(F.hash("item"), "tiles")
    # The self-join multiplies rows, so pin the partition count to stop AQE coalescing small inputs.
    num_partitions = get_shuffle_partitions(basket_items_df.sparkSession)
    left_df, right_df = (
        candidates_df.withColumn("tile", tile)
        .repartition(num_partitions, "basket", "tile")
        .alias(side)
        for side, tile in (("a", all_tiles), ("b", item_tile))
    )
    shared_count = F.expr(
        "count_if(a.basket_bit = 0) + bit_count(max(a.mask & b.mask))"
    )
    return (
        left_df.join(right_df, ["basket", "tile"])
        .where("a.item < b.item")
        .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg(shared_count.alias("shared"))
        .where(F.col("shared") >= min_baskets)
    )


def _prepare_pair_candidates(
    basket_items_df: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Apply the prefix filter and add each item's ``mask`` and each basket's bit and ``tiles``."""
    large_baskets_df = materialise(
        basket_items_df.groupBy("basket").count().where(F.col("count") > tile_size)
    )
    top_baskets = large_baskets_df.orderBy(F.desc("count"), "basket").take(_MASK_BITS)
    if not top_baskets:
        return basket_items_df.selectExpr(
            "*", "0L AS basket_bit", "0L AS mask", "1 AS tiles"
        )

    bit_by_basket = F.map_from_arrays(
        F.lit([row.basket for row in top_baskets]),
        F.lit([1 << rank for rank in range(len(top_baskets))]),
    )
    basket_bit = F.zeroifnull(F.try_element_at(bit_by_basket, "basket")).cast("bigint")
    tagged_df = basket_items_df.withColumn("basket_bit", basket_bit)
    item_masks_df = prepare_join_side(
        tagged_df.where("basket_bit > 0")
        .groupBy("item")
        .agg(F.bit_or("basket_bit").alias("mask"))
    )
    larger_basket_count = F.expr("bit_count(mask & (basket_bit - 1))")
    tile_counts_df = large_baskets_df.select(
        "basket", F.ceil(F.col("count") / tile_size).cast("int").alias("tiles")
    )
    return materialise(
        tagged_df.join(item_masks_df, "item", "left")
        .where((F.col("basket_bit") == 0) | (larger_basket_count >= min_baskets - 1))
        .join(tile_counts_df, "basket", "left")
        .fillna({"mask": 0, "tiles": 1})
    )
