"""Exact and near-duplicate line removal using word-level edit distance.

Two lines are within ``k`` edits only if deleting at most ``k`` words from each yields the same
variant. Each line's deletion variants are hashed and used as join keys, and candidate pairs are
then verified by edit distance (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007). Three optimisations keep the join small without losing matches:

* Exact duplicates are grouped by a 128-bit hash, and only the first occurrence enters the join.
* ``k`` edits leave at least one of a line's ``k + 1`` segments intact. A line that shares no segment
  with another has no near-duplicate, so no variants are generated for it.
* Each variant records its deletion positions (gaps). Deletions at the same gap in both lines count
  as one substitution, so the gaps determine which lines sharing a variant are within the bound.
  Each line is therefore paired with only the earliest of those, avoiding an all-pairs join.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.batches import make_row_udf, mix64, split_record_batches
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    expand_struct_once,
    project,
    restore_passthrough_columns,
    row_key,
    text_bytes,
    sanitised_text,
)
from tillhouse.llm.workspace import Workspace

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_LINE_SIGNATURES_SCHEMA = (
    "array<struct<line_no: int, hash: binary, segments: array<long>>>"
)
_VARIANTS_PER_BATCH = 100_000


def remove_duplicate_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, ordered by document id and position.

    Lines are compared as word sequences. They match if they are equal, or if both have at least
    ``min_words`` words and differ by at most ``max_edits`` insertions, deletions and substitutions.
    The earlier line may itself be removed. A line of ``n`` words generates about ``n ** max_edits``
    variants, so keep ``max_edits`` low.

    Adds ``n_lines`` and ``removed_lines``, the zero-based indices of the removed lines. Blank lines
    are always kept. Null text stays null and, like empty text, has no lines. Rows with the same id
    and text count as one document and are not deduplicated against each other. See the package
    docstring for other edge cases.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    signatures_udf = make_row_udf(
        partial(_compute_line_signatures, max_edits, min_words), _LINE_SIGNATURES_SCHEMA
    )
    with Workspace() as workspace:
        signatures = project(docs, **row_key(), lines=signatures_udf(text_bytes()))
        lines = workspace.store(
            signatures.select(*DOC_KEY_COLUMNS, F.inline_outer("lines")).dropna(
                subset="hash"
            )
        )
        distinct_lines = workspace.store(
            lines.groupBy("hash")
            .agg(
                F.min(F.struct(*_LINE_KEY_COLUMNS, "segments")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("hash", "copies", "first.*")
        )
        first_occurrences = distinct_lines.where("copies > 1").select(
            "hash", F.struct(*_LINE_KEY_COLUMNS).alias("first")
        )
        exact_duplicates = lines.join(first_occurrences, "hash").where(
            F.struct(*_LINE_KEY_COLUMNS) != F.col("first")
        )
        near_duplicates = _find_near_duplicate_lines(
            workspace, _find_candidate_lines(workspace, docs, distinct_lines), max_edits
        )
        removed_by_doc = workspace.keep(
            exact_duplicates.select(*_LINE_KEY_COLUMNS)
            .union(near_duplicates)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
        )

    texts = with_passthrough_columns(
        docs, **row_key(), whole=F.when(F.isnotnull("text"), sanitised_text())
    )
    lines_struct = F.struct(
        F.split("whole", "\n").alias("lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return restore_passthrough_columns(
        texts.join(removed_by_doc.hint("merge"), DOC_KEY_COLUMNS, "left").select(
            "*", expand_struct_once(lines_struct)
        ),
        docs,
        text=F.array_join(
            F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
        ),
        n_lines=F.when(F.col("whole") != "", F.array_size("lines")).otherwise(0),
        removed_lines=F.col("removed_lines"),
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _find_candidate_lines(
    workspace: Workspace, docs: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return distinct lines that share a segment, with their ``data`` and an ordered ``line`` id."""
    segments = distinct_lines.select(
        *_LINE_KEY_COLUMNS, F.explode("segments").alias("segment")
    )
    shared_segments = workspace.store(
        segments.groupBy("segment").count().where("count > 1")
    )
    candidates_by_doc = (
        segments.join(shared_segments, "segment", "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("wanted"))
    )

    def extract_line(line_no: Column) -> Column:
        data = F.col("lines")[line_no].cast("binary")
        return F.struct(line_no.alias("line_no"), data.alias("data"))

    candidates = workspace.store(
        project(docs, **row_key(), text=sanitised_text())
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(workspace.store(candidates_by_doc).hint("merge"), DOC_KEY_COLUMNS)
        .select(
            *DOC_KEY_COLUMNS,
            "wanted",
            expand_struct_once(F.struct(F.split("text", "\n").alias("lines"))),
        )
        .select(*DOC_KEY_COLUMNS, F.inline(F.transform("wanted", extract_line)))
    )
    sorted_candidates = candidates.orderBy(*_LINE_KEY_COLUMNS)
    return workspace.store(
        sorted_candidates.withColumn("line", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(
    workspace: Workspace, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the line keys of ``candidates`` within ``max_edits`` of an earlier candidate."""
    variants = workspace.store(
        candidates.select("line", "data").mapInArrow(
            partial(_emit_variants, max_edits),
            "line long, variant long, gaps array<int>",
        )
    )
    variant_groups = variants.groupBy("variant").agg(
        (F.min("line") < F.max("line")).alias("several")
    )
    shared_variants = workspace.store(variant_groups.where("several"))

    # Each alignment treats a subset of a variant's gaps as substitutions and the rest as deletions.
    gap_subsets = F.transform(
        F.sequence(F.lit(0), F.expr("shiftleft(1, size(gaps)) - 1")),
        lambda bitmask: F.filter(
            "gaps", lambda _, index: F.bit_get(bitmask, index) == 1
        ),
    )
    alignments = workspace.store(
        variants.join(shared_variants, "variant", "left_semi")
        .withColumn("substituted", F.explode(gap_subsets))
        .select(
            "line",
            F.xxhash64("variant", "substituted").alias("reading"),
            (F.size("gaps") - F.size("substituted")).alias("deletions"),
            (max_edits - F.size("gaps")).alias("spare"),
        )
    )
    earliest_lines = alignments.groupBy("reading", "deletions").agg(
        F.min("line").alias("earlier")
    )
    candidate_pairs = (
        alignments.withColumn("deletions", F.explode(F.sequence(F.lit(0), "spare")))
        .join(workspace.store(earliest_lines), ["reading", "deletions"])
        .where("earlier < line")
        .select("line", "earlier")
        .distinct()
    )
    verify_udf = make_row_udf(
        lambda a, b: is_within_edit_distance(a.split(), b.split(), max_edits), "boolean"
    )
    return (
        candidate_pairs.join(
            candidates.selectExpr("line AS earlier", "data AS earlier_data"), "earlier"
        )
        .join(candidates, "line")
        .where(verify_udf("data", "earlier_data"))
        .select(*_LINE_KEY_COLUMNS)
    )


def _compute_line_signatures(
    max_edits: int, min_words: int, data: bytes
) -> list[tuple]:
    """Return the line number, hash and segment keys of each non-blank line."""
    return [
        (
            line_no,
            xxh3_128_digest(b" ".join(words)),
            _segment_keys(words, max_edits, min_words) if max_edits else [],
        )
        for line_no, line in enumerate(data.split(b"\n"))
        if (words := line.split())
    ]


def _segment_keys(words: list[bytes], max_edits: int, min_words: int) -> list[int]:
    """Hash the line's segments and any span that could match a segment of a shorter line.

    For at least one intact segment, the number of edits on each side is at most the number of
    segments on that side (Li et al., "Pass-Join", 2011). This bounds the shifts to consider.
    """
    keys, n_segments = set(), max_edits + 1
    for length in range(max(len(words) - max_edits, min_words), len(words) + 1):
        length_diff = len(words) - length
        for index in range(n_segments):
            start = length * index // n_segments
            stop = length * (index + 1) // n_segments
            segments_after = max_edits - index
            for shift in range(
                max(-index, length_diff - segments_after),
                min(index, length_diff + segments_after) + 1,
            ):
                segment = b" ".join(words[start + shift : stop + shift])
                keys.add(xxh3_64_intdigest(segment, length * n_segments + index) >> 1)
    return sorted(keys)


def _emit_variants(max_edits: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in split_record_batches(batches, "data"):
        for n_deletions in range(max_edits + 1):
            buffer, n_rows = [], 0
            for line_id, data in zip(
                batch["line"].to_pylist(), batch["data"].to_pylist()
            ):
                for hashes, gaps in _hash_deletion_variants(data.split(), n_deletions):
                    buffer.append((np.full(len(hashes), line_id), hashes, gaps))
                    if (n_rows := n_rows + len(hashes)) >= _VARIANTS_PER_BATCH:
                        yield _build_variant_batch(buffer)
                        buffer, n_rows = [], 0
            if buffer:
                yield _build_variant_batch(buffer)


def _build_variant_batch(
    chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    line_ids, hashes, gaps = map(np.concatenate, zip(*chunks))
    gap_lists = pa.ListArray.from_arrays(
        np.arange(len(gaps) + 1) * gaps.shape[1], gaps.ravel()
    )
    return pa.record_batch(
        {"line": line_ids, "variant": hashes.view(np.int64), "gaps": gap_lists}
    )


def _hash_deletion_variants(
    words: list[bytes], n_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gaps of all variants with ``n_deletions`` words deleted.

    Variants are never materialised. Each hash is a sum of one term per word and its new position.
    Words between two deletions shift equally, so their sum is a difference of two prefix sums.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    positions = np.arange(len(words), dtype=np.uint64)
    prefix_sums = np.zeros((n_deletions + 1, len(words) + 1), dtype=np.uint64)
    for shift in range(n_deletions + 1):
        terms = mix64(mix64(word_hashes ^ mix64(positions - np.uint64(shift))))
        np.cumsum(terms, out=prefix_sums[shift, 1:])

    shifts = np.arange(n_deletions + 1, dtype=np.int32)
    deletion_sets = combinations(range(len(words)), n_deletions)
    while batch := [
        (-1, *deleted, len(words))
        for deleted in islice(deletion_sets, _VARIANTS_PER_BATCH)
    ]:
        boundaries = np.array(batch, dtype=np.int32)
        span_sums = (
            prefix_sums[shifts, boundaries[:, 1:]]
            - prefix_sums[shifts, boundaries[:, :-1] + 1]
        )
        yield span_sums.sum(axis=1), boundaries[:, 1:-1] - shifts[:-1]
