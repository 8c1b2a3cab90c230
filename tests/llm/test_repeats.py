import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tillhouse.llm import anchors, bwt, queries
from tillhouse.llm.repeats import remove_repeated_passages

SHARDS = st.lists(
    st.text("ab", min_size=1, max_size=14).map(str.encode), min_size=1, max_size=5
)


def brute_force_remove_repeats(texts, window):
    """Yield the removed spans and retained bytes of each text by counting every byte window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), dtype=bool)
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                repeat_mask[pos : pos + window] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, texts, window, **options):
    deduped_df = remove_repeated_passages(
        documents(spark, texts), window=window, **options
    )
    assert collect_by_doc_id(deduped_df, "removed_spans", "kept_bytes") == list(
        brute_force_remove_repeats(texts, window)
    )


@settings(deadline=None, max_examples=300)
@given(SHARDS, st.integers(1, 20))
def test_bwt_merge_returns_rank_and_lcp_of_all_rotations(shards, limit):
    lengths = np.array([len(shard) for shard in shards])
    transformed, row_by_pos = bwt.transform(
        np.frombuffer(b"".join(shards), np.uint8), lengths
    )
    merged = bwt.merge(transformed, bwt.compute_lf_mapping(transformed, lengths), limit)

    prefixes = [
        (shard * 21)[pos : pos + limit] for shard in shards for pos in range(len(shard))
    ]
    sorted_prefixes = sorted(prefixes)
    assert merged.place[row_by_pos].tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]
    assert merged.common.tolist() == [
        0,
        *map(len, map(os.path.commonprefix, pairwise(sorted_prefixes))),
    ]


def test_bwt_matches_known_example():
    transformed, _ = bwt.transform(np.frombuffer(b"banana", np.uint8), np.array([6]))
    assert transformed.tobytes() == b"nnbaaa"


@settings(deadline=None)
@given(
    st.text("abc", max_size=150).map(str.encode), st.integers(1, 12), st.integers(0, 12)
)
def test_each_window_is_in_one_chunk_and_equal_windows_share_anchor(
    data, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    anchor_by_window = {}
    starts = []
    for chunks in anchors.cut(data, window, anchor_bytes):
        for start, size, anchor, _ in zip(*chunks):
            for pos in range(start, start + size - window + 1):
                assert (
                    anchor_by_window.setdefault(data[pos : pos + window], anchor)
                    == anchor
                )
                starts.append(pos)
    assert starts == list(range(len(data) - window + 1))


def test_removes_expected_spans_from_known_examples(spark):
    texts = ["xabcdy", "abcd", "ab", "cd", "zzzzz", "yyyy", "1234é", "1234è", None, ""]
    deduped_df = remove_repeated_passages(documents(spark, texts), window=4)
    assert collect_by_doc_id(deduped_df, "removed_spans", "kept_text") == [
        ([(1, 5)], "xy"),
        ([(0, 4)], ""),
        ([], "ab"),
        ([], "cd"),
        ([(0, 5)], ""),
        ([], "yyyy"),
        ([(0, 5)], "�"),
        ([(0, 5)], "�"),
        ([], ""),
        ([], ""),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(1, 1000), (13, 100_000), (16, 150)]
)
def test_random_texts_match_brute_force(spark, window, bucket_bytes):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_brute_force(spark, [*texts, "c"], window, bucket_bytes=bucket_bytes)


def test_frequent_passage_is_rechunked_without_missing_matches(spark):
    passage = generate_text(60, "shared")
    short_passage = generate_text(60, "short")[:199]
    texts = [
        f"{generate_text(50, i)}{passage}{i}{short_passage}{i}{generate_text(50, -i)}"
        for i in range(60)
    ]
    long_text = generate_text(30_000, "long")
    texts += [
        long_text,
        long_text[65_400:65_700],
        "word " * 20_000,
        *[generate_text(90, "copy")] * 40,
    ]
    assert_matches_brute_force(spark, texts, 200, bucket_bytes=4000)


def test_duplicate_rows_count_as_repeated_passages(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz"), (None, "123456")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=4)
    assert sorted(row.kept_text for row in deduped_df.collect()) == [
        "",
        "",
        "123456",
        "uvwxyz",
    ]


def test_query_matches_brute_force(spark, snapshots):
    texts = collect_by_doc_id(queries.read_documents(spark, snapshots["small"]), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    result_df = queries.repeated_passages(spark, snapshots["small"])
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
