import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support.compare import rows
from tillhouse.llm import queries, simhash
from tillhouse.llm.workspace import Workspace

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_component_labels(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(component) for component in components]


def brute_force_clusters(fingerprints, radius):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = (
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) & ALL_BITS).bit_count() <= radius
    )
    return connected_component_labels(len(fingerprints), edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_hamming_radius_at_every_depth(radius):
    fixed_bits = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_bits >> bit & 1])
        > radius
    ):
        masks = simhash.build_covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        for flipped_bits in map(sum, combinations(free_bits, radius)):
            assert any(mask & flipped_bits == 0 for mask in masks)
        fixed_bits = min(masks, key=lambda mask: (mask & ALL_BITS).bit_count())


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a\x0bB", "É x y z", "a b " * 40_000]
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) & ALL_BITS == reference_fingerprint(
        text
    )


@pytest.mark.parametrize("max_bucket", [8, 1024])
def test_components_match_brute_force_with_skewed_buckets(spark, max_bucket):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample(range(40, 64), rng.randint(3, 6)) for _ in range(900))
    unsigned = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    values = np.array(sorted(unsigned), dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    with Workspace() as workspace:
        edges = (
            simhash.link_fingerprints(workspace, df, 3, max_bucket).distinct().collect()
        )
    indexed_edges = [(values.index(a), values.index(b)) for a, b in edges]
    assert connected_component_labels(
        len(values), indexed_edges
    ) == brute_force_clusters(values, 3)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(3000, 1)
    other_text = generate_text(100, 2)
    input_rows = [
        (7, text),
        (7, text),
        (8, f"{text} more"),
        (None, text.upper()),
        (7, other_text),
    ]
    docs_df = documents(spark, [*input_rows, (3, None), (4, " "), (2, "")])
    clusters_df = simhash.find_near_duplicates(docs_df).select(
        "doc_id", "component_id", "kept"
    )
    assert rows(clusters_df) == [
        (None, 7, False),
        (2, 2, True),
        (3, 2, False),
        (4, 2, False),
        *[(7, 7, True)] * 3,
        (8, 7, False),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df).select("doc_id", "text")
    assert rows(deduplicated_df) == sorted([(2, ""), (7, text), (7, other_text)])


def test_near_duplicates_query_matches_brute_force(spark, snapshots):
    texts = collect_by_doc_id(
        queries.read_documents(spark, snapshots["medium"]), "text"
    )
    fingerprints = list(map(reference_fingerprint, texts))
    expected = zip(
        (f"{value:016x}" for value in fingerprints),
        brute_force_clusters(fingerprints, 3),
    )
    result_df = queries.near_duplicates(spark, snapshots["medium"])
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == list(expected)
