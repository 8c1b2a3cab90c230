"""Compute Burrows-Wheeler transforms (BWTs) of text shards and merge them by interleave refinement.

A shard is a cyclic string of segments, each followed by ``SEPARATOR``. Its *rows* are its rotations
in sorted order, and its BWT is the byte preceding each row. All functions take multiple
concatenated shards and index rows and positions globally across them.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), it skips
resolved blocks, and the pass that separates two rows gives their longest common prefix (LCP).
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import run_start_mask

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"


class Interleave(NamedTuple):
    """The merged order of the shards' rows when compared on a bounded-length prefix.

    place: for each row, the merged start position of the block of rows with the same prefix.
    common: for each merged position, the LCP length with the previous position.
    """

    place: np.ndarray
    common: np.ndarray


def transform(
    text: np.ndarray, shard_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of each shard and the row index of each text position."""
    shard_ends = np.cumsum(shard_lengths)
    preceding_bytes = np.roll(text, 1)
    preceding_bytes[shard_ends - shard_lengths] = text[shard_ends - 1]
    row_by_position = _rank_rotations(text, shard_lengths)
    bwt = np.empty_like(text)
    bwt[row_by_position] = preceding_bytes
    return bwt, row_by_position


def compute_lf_mapping(bwt: np.ndarray, shard_lengths: np.ndarray) -> np.ndarray:
    """Map each row to the row of the same shard that starts one byte earlier (the LF mapping)."""
    shard_ids = np.repeat(
        np.arange(len(shard_lengths), dtype=np.min_scalar_type(len(shard_lengths))),
        shard_lengths,
    )
    lf_mapping = np.empty(len(bwt), dtype=np.int64)
    lf_mapping[np.lexsort((bwt, shard_ids))] = np.arange(len(bwt))
    return lf_mapping


def merge(bwt: np.ndarray, lf_mapping: np.ndarray, max_depth: int) -> Interleave:
    """Interleave all shards' rows by their first ``max_depth`` bytes, without comparing suffixes.

    Rows with the same prefix so far form a block. Each pass stably sorts rows by their BWT byte,
    which orders their LF-mapped rows on one more byte. Only rows that moved to a new block in the
    previous pass can split another block, so only those are sorted.
    """
    counts = np.bincount(bwt, minlength=256)
    bucket_starts = np.cumsum(counts) - counts
    block_start = np.empty(len(bwt), dtype=np.int64)
    block_start[lf_mapping] = bucket_starts[bwt]
    block_end = np.zeros(len(bwt), dtype=np.int64)
    block_end[bucket_starts[counts > 0]] = (bucket_starts + counts)[counts > 0]
    lcp = np.where(block_end > 0, 0, max_depth)

    moved_rows = lf_mapping[np.argsort(bwt, kind="stable")]
    new_starts = block_start[moved_rows]
    for depth in range(1, max_depth):
        if not len(moved_rows):
            break
        order = np.argsort(bwt[moved_rows], kind="stable")
        rows = lf_mapping[moved_rows[order]]
        blocks = block_start[rows]
        # Split these rows off into sub-blocks at the end of their current block.
        is_block_start = run_start_mask(blocks)
        subblock_offsets = np.flatnonzero(
            is_block_start | run_start_mask(new_starts[order])
        )
        sizes = np.diff(subblock_offsets, append=len(rows))
        parent_block = blocks[subblock_offsets]
        is_first = is_block_start[subblock_offsets]
        next_block_offsets = np.append(subblock_offsets[is_first], len(rows))[
            np.cumsum(is_first)
        ]
        target = block_end[parent_block] - (next_block_offsets - subblock_offsets)
        block_end[parent_block[is_first]] = target[is_first]
        block_end[target] = target + sizes

        is_split = target != parent_block
        lcp[target[is_split]] = depth
        moved_rows = rows[np.repeat(is_split, sizes)]
        new_starts = np.repeat(target[is_split], sizes[is_split])
        block_start[moved_rows] = new_starts
    return Interleave(block_start, lcp)


def locate_byte_rows(
    lf_mapping: np.ndarray, separator_rows: np.ndarray, segment_sizes: np.ndarray
) -> np.ndarray:
    """Return the row of each segment byte by following the LF mapping back from its separator."""
    row_by_position = np.empty(segment_sizes.sum(), dtype=np.int64)
    longest_first = np.argsort(-segment_sizes)
    rows = separator_rows[longest_first]
    ends = np.cumsum(segment_sizes)[longest_first]
    active_counts = len(segment_sizes) - np.cumsum(np.bincount(segment_sizes))[:-1]
    for step, num_active in enumerate(active_counts, start=1):
        rows = lf_mapping[rows[:num_active]]
        row_by_position[ends[:num_active] - step] = rows
    return row_by_position


def _rank_rotations(text: np.ndarray, shard_lengths: np.ndarray) -> np.ndarray:
    """Rank each shard's rotations by prefix doubling, re-sorting only those that are still tied."""
    shard_ids = np.repeat(np.arange(len(shard_lengths)), shard_lengths)
    start = (np.cumsum(shard_lengths) - shard_lengths)[shard_ids]
    length = shard_lengths[shard_ids]

    def advance_cyclically(positions, distance):
        return (
            start[positions]
            + (positions - start[positions] + distance) % length[positions]
        )

    tied_positions = free_rows = np.arange(len(text))
    rank = np.empty(len(text), dtype=np.int64)
    depth = 5
    keys = shard_ids
    symbols = text
    next_positions = advance_cyclically(tied_positions, 1)
    for _ in range(depth):
        keys = keys << 8 | symbols
        symbols = symbols[next_positions]
    while len(tied_positions):
        order = np.argsort(keys)
        tied_positions = tied_positions[order]
        is_run_start = run_start_mask(keys[order])
        if depth >= shard_lengths.max():
            is_run_start[:] = True
        rank[tied_positions] = free_rows[is_run_start][np.cumsum(is_run_start) - 1]
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_positions = tied_positions[is_tied]
        free_rows = free_rows[is_tied]
        keys = (
            rank[tied_positions] << 32 | rank[advance_cyclically(tied_positions, depth)]
        )
        depth *= 2
    return rank
