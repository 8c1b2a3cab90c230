"""Test the generic operators against pure Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import compare
from tests.support.compare import assert_same_rows, rows
from tests.support.samples import create_table_df
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.numbering import (
    MAX_BROADCAST_WORDS,
    RowIndex,
    find_invalid_bitmap_words,
)
from tillhouse.operators.pick import top_n
from tillhouse.operators.running import (
    with_running_aggregates,
    max_before,
    rank_rows,
    sum_before,
)
from tillhouse.operators.skew import find_hot_keys, prepare_join_side
from tillhouse.tables import CUSTOMERS, PRODUCTS, TIMED_ORDER_ITEMS, TIMED_ORDERS

ANY_BIGINT = st.integers(-(2**63), 2**63 - 1)
BLOCK_EDGES = [0, 2**6, 2**24, 2**44]
NEAR_BLOCK_EDGES = st.builds(
    int.__add__, st.sampled_from(BLOCK_EDGES), st.integers(-3, 3)
)


@pytest.mark.parametrize(
    "words", [MAX_BROADCAST_WORDS, 0], ids=["broadcast", "shuffled"]
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    orders=st.lists(ANY_BIGINT | NEAR_BLOCK_EDGES, unique=True),
    partitions=st.integers(1, 4),
)
def test_row_numbers_are_consecutive_for_any_sort_keys(
    spark, words, orders, partitions
):
    lines = spark.createDataFrame(list(zip(orders)), "position bigint").repartition(
        partitions
    )
    numbered = RowIndex(lines, "position").number(lines, "number", words)
    assert rows(numbered.select("number", "position")) == list(
        enumerate(sorted(orders))
    )


def test_row_numbering_preserves_partitions_and_is_stable_under_filters(spark):
    lines = spark.range(0, 3000, 3, 5).selectExpr("id", "id % 2 AS batch")
    numbered = RowIndex(lines, "id", keys=["batch"]).number(lines, "number")
    assert numbered.rdd.getNumPartitions() == 5
    assert rows(numbered.where("id > 2990")) == [
        (2991, 1, 498),
        (2994, 0, 499),
        (2997, 1, 499),
    ]


@pytest.mark.parametrize("values", [[1, 2, 1], [-1, -1], [1, None], [None]], ids=str)
def test_row_numbering_rejects_nulls_and_duplicates(spark, values):
    lines = spark.createDataFrame(list(zip(values)), "position bigint")
    assert not find_invalid_bitmap_words(lines, "position").isEmpty()
    assert find_invalid_bitmap_words(lines.dropna().distinct(), "position").isEmpty()
    with pytest.raises(ValueError, match="nulls or repeats"):
        RowIndex(lines, "position").number(lines, "number")


@pytest.mark.parametrize(
    "words", [MAX_BROADCAST_WORDS, 0], ids=["broadcast", "shuffled"]
)
def test_sections_may_reuse_positions_and_excluded_rows_are_counted_not_numbered(
    spark, words
):
    positions = [(file, position) for file in "ab" for position in (0, 1, 70, 2**50)]
    lines = spark.createDataFrame(positions, "file string, position bigint")
    row_filter = F.col("position") != 1
    conditions = {"all": F.lit(True)}
    index = RowIndex(
        lines, "position", sections=["file"], only=row_filter, conditions=conditions
    )
    included = [row for row in positions if row[1] != 1]
    assert rows(index.number(lines, "number", words)) == [
        (*p, n) for n, p in enumerate(included)
    ]
    assert index.totals["all"] == 8


def test_ranks_follow_global_order_across_range_partitions(spark):
    words = spark.range(500).selectExpr("string(id * 7919 % 500) AS word")
    with compare.override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = rank_rows(words, "rank", ["word"]).select("rank", "word")
        assert rows(ranked) == list(enumerate(sorted(map(str, range(500)))))


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_aggregates_match_reference(spark, descending):
    rng = random.Random(3)
    data = [
        (rng.choice(["a", "b", None]), position, rng.choice([None, 1, 5, -2, position]))
        for position in range(300)
    ]
    expected = []
    for key, position, value in data:
        preceding_rows = data[position + 1 :] if descending else data[:position]
        prior_values = [
            row[2] for row in preceding_rows if row[0] == key and row[2] is not None
        ]
        expected.append(
            (key, position, value, sum(prior_values), max(prior_values, default=None))
        )
    totals = with_running_aggregates(
        spark.createDataFrame(data, "key string, at int, value int"),
        {"total": sum_before(F.col("value")), "peak": max_before(F.col("value"))},
        keys=["key"],
        order=["at"],
        blocks=[F.shiftright("at", 6), F.shiftright("at", 2)],
        descending=descending,
    )
    assert_same_rows(totals, expected)


def test_as_of_join_matches_reference(spark):
    rng = random.Random(5)
    times = [
        None,
        *(datetime(2011, 12, 29) + timedelta(minutes=25 * step) for step in range(150)),
    ]
    left, right = (
        [
            (row_id, rng.choice(["hot"] * 6 + ["cold", None, name]), rng.choice(times))
            for row_id in range(200)
        ]
        for name in ("left", "right")
    )

    def find_latest_match(key, time):
        same_key = [
            (ts, row_id) for row_id, right_key, ts in right if key and right_key == key
        ]
        candidates = [
            (ts, row_id) for ts, row_id in same_key if ts and time and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    schema = "number int, key string, at timestamp_ntz"
    sides = (spark.createDataFrame(side, schema) for side in (left, right))
    joined = join_as_of(*sides, keys=["key"], time="at", values=["number"])
    expected = [(row_id, find_latest_match(key, time)) for row_id, key, time in left]
    assert_same_rows(joined.select("number", "match.number"), expected)


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_connected_components_of_long_chains_stars_and_cycles(spark, edges_per_batch):
    nodes = random.Random(7).sample(range(1000), 460)
    chain = nodes[:300]
    star = nodes[300:450]
    cycle = nodes[450:458]
    pair = nodes[458:]
    star_edges = [(star[0], leaf) for leaf in star]
    edges = [*pairwise(chain), *star_edges, *pairwise(cycle * 2), tuple(pair)]
    with compare.override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    groups = components.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    expected = sorted(map(sorted, (chain, star, cycle, pair)))
    assert sorted(group for _, group in rows(groups)) == expected


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 2), (3, 2), (3, 9), (3, 500)]
)
def test_pair_counts_are_exact_with_any_number_of_large_baskets(
    spark, min_baskets, tile_size
):
    rng = random.Random(11)
    sizes = [rng.randint(1, 7) for _ in range(120)] + [30, 35, 40, 40, 45]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (str(i), item) for i, basket in enumerate(baskets) for item in basket
    ]
    basket_items = spark.createDataFrame(basket_items, "basket string, item int")
    pairs = find_frequent_pairs(basket_items, min_baskets, tile_size)
    assert_same_rows(
        pairs, [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    )


def test_large_baskets_do_not_cause_pair_explosion(spark):
    # Generating every pair in these baskets would produce 10 billion rows.
    large_baskets = spark.range(100_000).selectExpr(
        "explode(array('giant', 'twin')) AS basket", "id AS item"
    )
    basket_items = large_baskets.union(spark.range(3).selectExpr("'small'", "id"))
    assert rows(find_frequent_pairs(basket_items, min_baskets=3)) == [
        (0, 1, 3),
        (0, 2, 3),
        (1, 2, 3),
    ]


def test_hot_keys(spark):
    keys = spark.range(300).selectExpr("if(id < 100, -1, id) AS key")
    assert rows(find_hot_keys(keys, ["key"], min_rows=100)) == [(-1,)]
    assert find_hot_keys(keys, ["key"], min_rows=101) is None


@pytest.mark.parametrize(
    ("text_bytes", "strategy"), [(1, "Broadcast"), (40_000, "skew=true")]
)
def test_join_side_byte_size_selects_broadcast_or_skew_join(
    spark, text_bytes, strategy
):
    lines = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) key", "hash(id)"
    )
    totals = (
        lines.groupBy("key")
        .count()
        .withColumn("text", F.repeat(F.lit("x"), text_bytes))
    )
    with compare.override_spark_conf(spark, compare.SKEW_JOIN_CONF):
        assert strategy in compare.executed_plan(
            lines.join(prepare_join_side(totals).drop("text"), "key")
        )


def test_top_n_sorts_null_measures_first_and_null_labels_last(spark):
    totals = [(None, 5), ("b", 5), ("a", 5), ("z", None), ("y", 1)]
    top_rows = top_n(
        spark.createDataFrame(totals, "label string, total int"), "total", "label", 4
    )
    assert [row.label for row in top_rows.collect()] == ["z", "a", "b", None]


def test_counts_violations_with_composite_keys(spark):
    noon = datetime(2011, 1, 1, 12)
    night = datetime(2011, 1, 1, 23)
    orders = create_table_df(
        spark, TIMED_ORDERS, [("1", noon), ("1", noon), ("2", noon), ("2", None)]
    )
    items = [(1, "1", noon, "A", 0), (2, "1", night, "A", None), (3, "9", None, "A", 1)]
    items += [(3, "2", noon, "B", 1), (None, "2", noon, None, 1)]
    contents = {
        TIMED_ORDERS: orders,
        TIMED_ORDER_ITEMS: create_table_df(spark, TIMED_ORDER_ITEMS, items),
    }
    stored = {
        CUSTOMERS: create_table_df(spark, CUSTOMERS, []),
        PRODUCTS: create_table_df(spark, PRODUCTS, [("A",)]),
    }
    assert count_violations(contents, stored) == {
        "timed_orders.repeated": 2,
        "timed_orders.null_key": 1,
        "timed_order_items.repeated": 2,
        "timed_order_items.null_key": 1,
        "timed_order_items.quantity_not_zero": 1,
        "timed_order_items.item_order_time": 1,
        "timed_order_items.item_product": 1,
    }
