import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support.compare import rows
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import remove_duplicate_lines, is_within_edit_distance


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def brute_force_line_dedup(texts, max_edits, min_words):
    """Yield each text with exact and near duplicates of any earlier line removed."""

    def is_duplicate(a, b):
        is_comparable = (
            min(len(a), len(b)) >= min_words and abs(len(a) - len(b)) <= max_edits
        )
        is_candidate = is_comparable and len(set(a) - set(b)) <= max_edits
        return a == b or (is_candidate and edit_distance(a, b) <= max_edits)

    seen_lines = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = line.encode().split()
            if not words or not any(is_duplicate(words, other) for other in seen_lines):
                retained_lines.append(line)
            seen_lines.append(words)
        yield "\n".join(retained_lines)


@given(st.text("abc", max_size=8), st.text("abc", max_size=8), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_removes_exact_and_near_duplicate_lines(spark):
    texts = [
        "a b c d\n\nshort one\n",
        "a b x d\n\nshort two\n a  b c d\r",
        "a b c d e\nb a c d\nshort one",
        "a b c",
        "a b x y",
        None,
        "",
    ]
    deduped_df = remove_duplicate_lines(documents(spark, texts), min_words=4)
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "removed_lines") == [
        (texts[0], 4, []),
        ("\nshort two", 4, [0, 3]),
        ("b a c d", 3, [0, 2]),
        ("a b c", 1, []),
        ("", 1, [0]),
        (None, 0, []),
        ("", 0, []),
    ]


@pytest.mark.parametrize(
    ("max_edits", "alphabet"), [(0, "ab"), (1, "abc"), (2, "abcd"), (3, "abcdef")]
)
def test_random_lines_match_brute_force(spark, max_edits, alphabet):
    rng = random.Random(max_edits)
    texts = [
        "\n".join(
            " ".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(8)
        )
        for _ in range(60)
    ]
    deduped_df = remove_duplicate_lines(
        documents(spark, texts), max_edits=max_edits, min_words=4
    )
    assert collect_by_doc_id(deduped_df, "text") == list(
        brute_force_line_dedup(texts, max_edits, 4)
    )


def test_deduplicates_large_cluster_and_compares_long_lines_in_full(spark):
    long_line = generate_text(20_000, "long")
    texts = [f"This page was viewed {i} times since it was made" for i in range(3000)]
    texts += [f"{long_line} a b", f"{long_line} a c", f"{long_line} x y"]
    deduped_texts = collect_by_doc_id(
        remove_duplicate_lines(documents(spark, texts)), "text"
    )
    assert deduped_texts == [texts[0], *[""] * 2999, texts[-3], "", texts[-1]]


def test_duplicate_rows_keep_their_lines_and_null_ids_rank_last(spark):
    docs = documents(spark, [(None, "one\ntwo"), (5, "one"), (5, "one"), (5, "three")])
    deduped_df = remove_duplicate_lines(docs).select("doc_id", "text")
    assert rows(deduped_df) == [(None, "two"), (5, "one"), (5, "one"), (5, "three")]


def test_query_matches_brute_force(spark, snapshots):
    texts = collect_by_doc_id(queries.read_documents(spark, snapshots["small"]), "text")
    deduped_df = queries.deduplicated_lines(spark, snapshots["small"])
    assert collect_by_doc_id(deduped_df, "text") == list(
        brute_force_line_dedup(texts, 1, 8)
    )
