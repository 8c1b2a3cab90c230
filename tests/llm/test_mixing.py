import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from tests.llm.support import documents
from tests.support.compare import (
    NO_COALESCE_CONF,
    executed_plan,
    rows,
    override_spark_conf,
)
from tillhouse.llm import queries
from tillhouse.llm.apportionment import allocate_sainte_lague
from tillhouse.llm.mixing import MixConfig, mix_documents, plan_mix

MIX = MixConfig(
    {"hot": 1, "small": 3, None: 1},
    volume=1,
    max_epochs=2.5,
    shards=8,
    min_shard_words=500,
)


def reference_sainte_lague(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(range(len(votes)), key=lambda i: Fraction(votes[i], 2 * seats[i] + 1))
        ] += 1
    return seats


def reference_capped_shares(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        over_cap = {
            source: cap
            for source, cap in caps.items()
            if scale * uncapped[source] > cap
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def totals(plan, column):
    totals_by_source = Counter()
    for row in plan:
        totals_by_source[row.source] += row[column]
    return totals_by_source


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    sources = ["hot"] * 300 + ["small"] * 20 + [None] * 150 + ["unlisted"] * 10
    texts = (
        " ".join(f"{i}w{pos}" for pos in range(rng.randrange(80)))
        for i in range(len(sources))
    )
    return documents(
        spark, [(i, text, "en", sources[i]) for i, text in enumerate(texts)]
    )


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng = random.Random(2)
    elections = [([53, 24, 23], 7), ([5, 5, 5], 4), ([0, 0], 3), ([9, 1], 0)]
    for _ in range(200):
        n_parties = rng.randint(1, 12)
        votes = [
            rng.choice([0, 1, 3, 15, rng.randrange(999)]) for _ in range(n_parties)
        ]
        elections.append((votes, rng.randrange(150)))
    party_rows = [
        (i, *party, total_seats)
        for i, (votes, total_seats) in enumerate(elections)
        for party in enumerate(votes)
    ]
    votes_df = spark.createDataFrame(
        party_rows, "n int, party int, votes long, house long"
    )
    allocated_df = allocate_sainte_lague(
        votes_df, "seats", party="party", votes="votes", house="house", within=["n"]
    )
    actual = [row[-1] for row in rows(allocated_df)]
    assert actual[:6] == [3, 2, 2, 2, 1, 1]
    assert actual == [
        seats for election in elections for seats in reference_sainte_lague(*election)
    ]


def test_sources_reach_capped_targets_in_whole_blocks(corpus):
    plan = plan_mix(corpus, MIX).collect()
    sizes = totals(plan, "size")
    targets = reference_capped_shares(sizes, MIX.weights, sizes.total(), 2.5) | {
        "unlisted": 0
    }
    assert targets["small"] == 2.5 * sizes["small"]
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert totals(plan, "taken") == pytest.approx(targets, rel=0.01)
    for shard in range(8):
        shard_rows = [row for row in plan if (row.source, row.shard) == ("hot", shard)]
        assert (
            sum(row.taken for row in shard_rows)
            == shard_rows[0].quota * shard_rows[0].block_words
        )


def test_plan_depends_on_seed_but_not_partitioning(corpus):
    plan = rows(plan_mix(corpus, MIX))
    assert rows(plan_mix(corpus.repartition(7), MIX)) == plan
    assert rows(plan_mix(corpus, replace(MIX, seed=1))) != plan


def test_mixed_word_counts_match_plan(corpus):
    docs_with_duplicates = corpus.union(corpus.limit(50))
    mixed_df = mix_documents(docs_with_duplicates, MIX)
    assert not any(
        node in executed_plan(mixed_df) for node in ("Python", "Arrow", "Cartesian")
    )
    original_texts = dict(corpus.select("doc_id", "text").collect())
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert row.text in original_texts[row.doc_id]
        actual_counts[row.doc_id] += len(row.text.split())
    for row in plan_mix(docs_with_duplicates, MIX).collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_skewed_source_is_spread_across_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'one two three' AS text",
        "if(id % 3 = 0, 'hot', 'small') AS source",
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        plan_df = plan_mix(docs, replace(MIX, shards=64))
        assignments = plan_df.selectExpr(
            "spark_partition_id() AS task", "source", "taken"
        ).collect()
    assert (
        max(Counter(row.task for row in assignments if row.source == "hot").values())
        < 2000
    )


def test_corpus_without_words_yields_empty_mix(spark):
    docs = documents(spark, [None, "", " \n"])
    plan_df = plan_mix(docs, queries.build_training_mix())
    assert (
        rows(plan_df.select("size", "source_size", "target", "taken"))
        == [(0, 0, 0.0, 0)] * 3
    )


def test_query_assigns_source_weights_round_robin(spark, snapshots):
    plan = queries.source_mix(spark, snapshots["medium"]).collect()
    sizes = totals(plan, "size")
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_capped_shares(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert totals(plan, "taken") == pytest.approx(targets, rel=0.01)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
