"""Substring deduplication by merging sharded Burrows-Wheeler transforms (BWTs).

A *window* is a fixed-length byte substring of a document. Suffixes that start with the same window
form an interval of the corpus's suffix order. That order is too large for a single task, so it is
built in buckets that never split an interval:

1. Texts are split into pieces so that identical windows fall in pieces with the same anchor (see
   ``anchors``). An anchor that occurs only once in the corpus cannot be part of a repeat. Pieces
   are deduplicated by anchor and 64-bit hash, keeping a count of their copies.
2. Each task computes the BWT of its pieces for each bucket of anchors, producing one shard.
3. The BWTs are shuffled by bucket and merged by interleave refinement (see ``bwt``). This yields
   common prefix lengths, which identify the intervals with more than one occurrence.

A skewed anchor, one with too many distinct pieces for a bucket, comes from a very common passage.
Its pieces are processed recursively with longer anchors, up to the full window length, so no
repeats are missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import anchors, bwt
from tillhouse.llm.batches import make_row_udf, run_start_mask, split_record_batches
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    expand_struct_once,
    project,
    restore_passthrough_columns,
    row_key,
    text_bytes,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.runtime import get_shuffle_partitions

_PIECE_KEY = ["anchor", "piece"]
_CUT_PIECES_SCHEMA = "id long, digest long, copies long, start long, size long, anchor long, sightings long"
_EXTRACTED_PIECES_SCHEMA = (
    "anchor long, piece long, copies long, size long, data binary"
)
_SHARD_MEMBER_TYPE = (
    "struct<anchor: long, piece: long, copies: long, size: long, separator_row: long>"
)
_SHARD_SCHEMA = f"bucket long, transformed binary, members array<{_SHARD_MEMBER_TYPE}>"
_REPEATS_SCHEMA = "anchor long, piece long, first long, windows long"
_REMOVAL_RESULT_TYPE = (
    "struct<removed_spans: array<struct<start: long, stop: long>>, kept_bytes: binary>"
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 200, bucket_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges as half-open UTF-8 byte offsets;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, in which partially removed characters
    become U+FFFD. All occurrences are removed, even if they overlap or are in the same document.
    Substrings are matched against the original input and never span documents.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each
    other. See the package docstring for other edge cases. ``bucket_bytes`` is the target size of
    one merge and the most that one anchor contributes to it; it does not affect the result.
    """
    if window < 1 or bucket_bytes < 1:
        raise ValueError("window and bucket_bytes must be at least 1")
    anchor_lengths = sorted(
        {max(1, window * sixteenths // 16) for sixteenths in (4, 12, 15, 16)}
    )
    texts = project(docs, **row_key(), copies=F.lit(1).cast("long"), data=text_bytes())
    with Workspace() as workspace:
        repeats = _RepeatFinder(workspace, window, bucket_bytes).repeated_windows(
            texts, anchor_lengths
        )
        span = F.array("first", F.col("first") + F.col("windows") + window - 1)
        spans_by_doc = workspace.keep(
            repeats.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set(span).alias("spans"))
        )

    cleaned = (
        with_passthrough_columns(docs, **row_key(), data=text_bytes())
        .join(spans_by_doc, DOC_KEY_COLUMNS, "left")
        .select(
            "*",
            expand_struct_once(
                make_row_udf(_remove_spans, _REMOVAL_RESULT_TYPE)("data", "spans")
            ),
        )
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return restore_passthrough_columns(
        cleaned, docs, "removed_spans", "kept_bytes", kept_text=kept_text
    )


@dataclass(frozen=True)
class _RepeatFinder:
    work: Workspace
    window: int
    bucket_bytes: int

    def repeated_windows(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return runs of repeated windows, each with byte offset ``first`` and count ``windows``.

        ``texts`` holds the key columns, the occurrence count ``copies`` and the bytes in ``data``.
        """
        anchor_bytes, *remaining_lengths = anchor_lengths
        candidates = self._pieces_with_shared_anchor(texts, anchor_bytes)
        pieces = self._distinct_pieces(texts, candidates)
        sizes_by_anchor = pieces.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = self.work.store(
            sizes_by_anchor.where(F.col("size") > self.bucket_bytes)
        )
        if remaining_lengths and not skewed_anchors.isEmpty():
            skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").select(
                *_PIECE_KEY, "copies", "data"
            )
            skewed_repeats = self.repeated_windows(
                skewed_pieces.toDF(*texts.columns), remaining_lengths
            )
            repeats = self._merge(
                pieces.join(skewed_anchors, "anchor", "left_anti")
            ).union(skewed_repeats)
        else:
            repeats = self._merge(pieces)
        occurrences = candidates.join(self.work.store(repeats), _PIECE_KEY)
        return occurrences.selectExpr(
            *DOC_KEY_COLUMNS, "start + first AS first", "windows"
        )

    def _pieces_with_shared_anchor(
        self, texts: DataFrame, anchor_bytes: int
    ) -> DataFrame:
        """Locate the pieces whose anchor occurs more than once, without shuffling any text."""
        split_into_pieces = partial(_cut_pieces, self.window, anchor_bytes)
        pieces = self.work.store(
            texts.mapInArrow(split_into_pieces, f"{_CUT_PIECES_SCHEMA}, piece long")
        )
        anchor_counts = pieces.groupBy("anchor").agg(
            F.expr("sum(sightings * copies) AS seen")
        )
        shared_anchors = self.work.store(
            anchor_counts.where("seen > 1").select("anchor")
        )
        return self.work.store(
            pieces.drop("sightings").join(shared_anchors, "anchor", "left_semi")
        )

    def _distinct_pieces(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Deduplicate pieces, summing their copies and reading bytes from the first occurrence."""
        distinct_pieces = candidates.groupBy(*_PIECE_KEY, "size").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("at"),
        )
        pieces_by_doc = distinct_pieces.groupBy("at.id", "at.digest").agg(
            F.collect_list(F.struct(*_PIECE_KEY, "copies", "size", "at.start")).alias(
                "wanted"
            )
        )
        source_texts = (
            texts.dropDuplicates(DOC_KEY_COLUMNS)
            .join(pieces_by_doc, DOC_KEY_COLUMNS)
            .select("data", "wanted")
        )
        return self.work.store(
            source_texts.mapInArrow(_extract_pieces, _EXTRACTED_PIECES_SCHEMA)
        )

    def _merge(self, pieces: DataFrame) -> DataFrame:
        """Find the repeated windows in ``pieces`` by merging the BWT shards of each bucket."""
        n_partitions = get_shuffle_partitions(pieces.sparkSession)
        total_bytes = pieces.agg(F.zeroifnull(F.sum("size"))).first()[0]
        bucket = F.pmod(
            F.xxhash64("anchor"),
            F.lit(max(n_partitions, total_bytes // self.bucket_bytes)),
        )
        window = self.window
        return (
            pieces.withColumn("bucket", bucket)
            .sortWithinPartitions("bucket")
            .mapInArrow(_build_bwt_shards, _SHARD_SCHEMA)
            .repartition(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda shards: _find_repeats_in_bucket(shards, window), _REPEATS_SCHEMA
            )
        )


def _cut_pieces(window: int, anchor_bytes: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in split_record_batches(batches, "data"):
        row_indices, piece_groups, hashes = [], [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for pieces in anchors.cut(data, window, anchor_bytes):
                spans = zip(pieces.start.tolist(), pieces.size.tolist())
                hashes += [
                    xxh3_64_intdigest(data[start : start + size])
                    for start, size in spans
                ]
                row_indices += [row_index] * len(pieces.start)
                piece_groups.append(pieces)
        if piece_groups:
            source_rows = batch.drop_columns("data").take(row_indices)
            yield pa.record_batch(
                dict(zip(source_rows.column_names, source_rows.columns))
                | dict(
                    zip(
                        anchors.AnchorSegments._fields,
                        map(np.concatenate, zip(*piece_groups)),
                    )
                )
                | {"piece": np.array(hashes, dtype=np.uint64).view(np.int64)}
            )


def _extract_pieces(batches) -> Iterator[pa.RecordBatch]:
    for batch in split_record_batches(batches, "data"):
        texts = batch["data"].to_pylist()
        row_indices = np.repeat(
            np.arange(len(texts)), batch["wanted"].value_lengths()
        ).tolist()
        pieces = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        spans = zip(
            row_indices, pieces["start"].to_pylist(), pieces["size"].to_pylist()
        )
        data = pa.array(
            [texts[row_index][start : start + size] for row_index, start, size in spans]
        )
        yield pieces.drop_columns("start").append_column("data", data)


def _build_bwt_shards(batches) -> Iterator[pa.RecordBatch]:
    """Build one BWT shard for each run of consecutive pieces in the same bucket."""
    for batch in split_record_batches(batches, "data", limit=1 << 17):
        text = bwt.SEPARATOR.join([*batch["data"].to_pylist(), b""])
        piece_ends = np.cumsum(batch["size"].to_numpy() + 1)
        run_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))
        member_offsets = np.append(run_starts, len(batch))
        shard_offsets = np.append(0, piece_ends)[member_offsets]
        transformed, row_by_position = bwt.transform(
            np.frombuffer(text, np.uint8), np.diff(shard_offsets)
        )
        members = batch.drop_columns(["data", "bucket"])
        separator_rows = row_by_position[piece_ends - 1] - np.repeat(
            shard_offsets[:-1], np.diff(member_offsets)
        )
        members = members.append_column("separator_row", pa.array(separator_rows))
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(run_starts),
                "transformed": [
                    shard.tobytes()
                    for shard in np.split(transformed, shard_offsets[1:-1])
                ],
                "members": pa.ListArray.from_arrays(
                    member_offsets, members.to_struct_array()
                ),
            }
        )


def _find_repeats_in_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's BWT shards and return the runs of windows that occur more than once."""
    shard_bwts = shards["transformed"].to_pylist()
    transformed = np.frombuffer(b"".join(shard_bwts), np.uint8)
    shard_lengths = np.array([len(shard) for shard in shard_bwts])
    lf_mapping = bwt.compute_lf_mapping(transformed, shard_lengths)
    merged = bwt.merge(transformed, lf_mapping, window)
    interval_by_row = np.cumsum(merged.common < window)[merged.place]

    members_by_shard = shards["members"].combine_chunks()
    members = pa.Table.from_struct_array(members_by_shard.flatten())
    shard_offsets = np.repeat(
        np.cumsum(shard_lengths) - shard_lengths, members_by_shard.value_lengths()
    )
    sizes = members["size"].to_numpy()
    bwt_rows = bwt.locate_byte_rows(
        lf_mapping, shard_offsets + members["separator_row"].to_numpy(), sizes
    )
    window_counts = sizes - window + 1
    member_indices = np.repeat(np.arange(len(sizes)), window_counts)
    window_starts = (
        np.arange(len(member_indices))
        - (np.cumsum(window_counts) - window_counts)[member_indices]
    )
    interval_ids = interval_by_row[
        bwt_rows[(np.cumsum(sizes) - sizes)[member_indices] + window_starts]
    ]
    is_repeated = (
        np.bincount(interval_ids, members["copies"].to_numpy()[member_indices])[
            interval_ids
        ]
        > 1
    )

    run_starts = np.flatnonzero(
        run_start_mask(is_repeated) | run_start_mask(member_indices)
    )
    runs = (
        members.select(_PIECE_KEY)
        .take(member_indices[run_starts])
        .append_column("first", [window_starts[run_starts]])
    )
    return runs.append_column(
        "windows", [np.diff(run_starts, append=len(member_indices))]
    ).filter(is_repeated[run_starts])


def _remove_spans(
    data: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent ``spans``, and return them with the bytes outside them."""
    merged_spans, kept_parts, cursor = [], [], 0
    for start, stop in sorted(spans or ()):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_parts.append(data[cursor:start])
        cursor = max(cursor, stop)
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*kept_parts, data[cursor:]])
