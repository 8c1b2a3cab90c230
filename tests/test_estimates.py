"""Test sketch error bounds and compare frequent itemset mining with a reference search."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.support.compare import assert_same_rows, rows, run_duckdb
from tillhouse.jobs.star import merge_reach_sketches
from tillhouse.plans.baskets import find_frequent_itemsets
from tillhouse.plans.sketches import estimate_order_value_quantiles, estimate_reach
from tillhouse.queries import estimates
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.products import frequent_baskets
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CLEAN, ORDER_ITEMS, REACH_SKETCHES


@pytest.fixture(scope="module")
def all_snapshots(spark, snapshots, tmp_path_factory):
    """Return the standard snapshots plus one whose key cardinality far exceeds sketch capacity."""
    snapshot_dir = tmp_path_factory.mktemp("many keys")
    spark.range(0, 300_000, 1, 4).selectExpr(
        "string(id DIV 2) AS invoiceno",
        "string(if(id % 3 = 0, floor(pow(1000, pmod(hash(id), 9973) / 9973)), -id)) AS stockcode",
        "make_timestamp_ntz(2011, 1 + int(id % 2), 1, 0, 0, 0) AS invoicedate",
        "id % 50021 AS customerid",
        "if(id % 5 = 0, NULL, 'Aland') AS country",
    ).write.parquet(f"{snapshot_dir}/clean_lines.parquet")
    return snapshots | {"many keys": str(snapshot_dir)}


@pytest.mark.parametrize("name", ["medium", "awkward", "empty", "many keys"])
def test_reach_is_within_five_percent(spark, all_snapshots, name):
    exact = run_duckdb(
        all_snapshots[name],
        """SELECT country, period, count(*), count(DISTINCT invoiceno), count(DISTINCT customerid)
           FROM (SELECT *, unnest([strftime(invoicedate, '%Y-%m'), 'all']) AS period
                 FROM clean_lines WHERE invoicedate IS NOT NULL) GROUP BY ALL""",
    ).fetchall()
    actual = rows(estimates.approx_country_reach(spark, all_snapshots[name]))
    assert len(actual) == len(exact)
    assert {row[:3]: row[3:] for row in actual} == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_merged_batch_sketches_match_full_computation(spark, snapshots, warehouse):
    lines = Snapshot(spark, snapshots["awkward"]).read(CLEAN)
    for batch_filter in ("quantity > 2", "quantity <= 2"):
        merge_reach_sketches(warehouse, lines.where(batch_filter))
    expected = estimates.approx_country_reach(spark, snapshots["awkward"])
    assert rows(estimate_reach(warehouse.read(REACH_SKETCHES))) == rows(expected)


@pytest.mark.parametrize("name", ["medium", "awkward", "empty", "many keys"])
def test_best_seller_estimates_are_within_error_bounds(spark, all_snapshots, name):
    exact = run_duckdb(
        all_snapshots[name],
        """SELECT month, stockcode, sum(count(*)) OVER (PARTITION BY month), count(*)
           FROM (SELECT date_trunc('month', invoicedate)::DATE AS month, stockcode FROM clean_lines)
           WHERE month IS NOT NULL AND stockcode IS NOT NULL GROUP BY month, stockcode""",
    ).fetchall()
    best_sellers = estimates.approx_best_sellers(spark, all_snapshots[name])
    actual = {row[:3]: row[3] for row in rows(best_sellers)}
    for month, code, month_total, count in exact:
        estimate = actual.pop((month, code, month_total), None)
        if estimate is None:
            assert count < 0.003 * month_total
        else:
            assert (
                count >= 0.002 * month_total
                and abs(estimate - count) <= 0.001 * month_total
            )
    assert not actual


def assert_quantiles_within_rank_error(actual, values_by_country):
    assert sorted((row[0] or "", row[1]) for row in actual) == sorted(
        (country or "", len(values)) for country, values in values_by_country.items()
    )
    for country, count, *quantiles in actual:
        values, tolerance = sorted(values_by_country[country]), 1 + 0.002 * count
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            first = bisect_left(values, value) + 1
            last = bisect_right(values, value)
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


@pytest.mark.parametrize("name", ["medium", "awkward", "empty"])
def test_order_value_quantiles_are_within_rank_error(spark, snapshots, name):
    statement = f"""WITH {sql.FACTS} SELECT country, sum(revenue) FROM country_facts
                    WHERE revenue IS NOT NULL GROUP BY country, invoiceno"""
    values = defaultdict(list)
    for country, value in run_duckdb(snapshots[name], statement).fetchall():
        values[country].append(float(value))
    quantiles = estimates.approx_order_value_quantiles(spark, snapshots[name])
    assert_quantiles_within_rank_error(rows(quantiles), values)


def test_quantiles_are_within_rank_error_across_many_partitions(spark):
    orders = spark.range(0, 400_000, 1, 40).selectExpr(
        "1L AS customerid", "id * 7919 % 400000 AS revenue"
    )
    customers = spark.sql("SELECT 1L AS customerid, 'Aland' AS country")
    assert_quantiles_within_rank_error(
        rows(estimate_order_value_quantiles(orders, customers)),
        {"Aland": range(400_000)},
    )


def reference_frequent_itemsets(snapshot, min_baskets, min_support):
    statement = """SELECT invoiceno, stockcode FROM oltp_order_items
                   WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL"""
    baskets_by_code = defaultdict(set)
    for invoice, code in run_duckdb(snapshot, statement).fetchall():
        baskets_by_code[code].add(invoice)
    all_baskets = set().union(*baskets_by_code.values())

    def extend_itemset(codes, baskets, candidates):
        for index, code in enumerate(candidates):
            shared = baskets & baskets_by_code[code]
            if len(shared) >= max(min_baskets, min_support * len(all_baskets)):
                yield [*codes, code], len(codes) + 1, len(shared), len(shared) / len(
                    all_baskets
                )
                yield from extend_itemset(
                    [*codes, code], shared, candidates[index + 1 :]
                )

    return list(extend_itemset([], all_baskets, sorted(baskets_by_code)))


@pytest.mark.parametrize("name", ["medium", "awkward", "empty"])
def test_frequent_baskets_match_reference(spark, snapshots, name):
    expected = reference_frequent_itemsets(snapshots[name], 20, Fraction("0.005"))
    assert_same_rows(frequent_baskets(spark, snapshots[name]), expected)


def test_support_threshold_counts_baskets_of_only_rare_products(spark, snapshots):
    items = Snapshot(spark, snapshots["awkward"]).read(ORDER_ITEMS)
    expected = reference_frequent_itemsets(snapshots["awkward"], 1, Fraction(1, 15))
    assert any(size > 2 for _, size, *_ in expected)
    assert_same_rows(find_frequent_itemsets(items, 1, Fraction(1, 15)), expected)
