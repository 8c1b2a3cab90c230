"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` also
defines a mask that selects the positions whose vector has an odd dot product with ``v``. For any
``radius`` positions, some ``v`` is orthogonal to all of their vectors, so two fingerprints that
differ only in those positions are equal under that mask and hash to the same bucket (Pagh,
"Locality-sensitive hashing without false negatives", 2016).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import make_row_udf
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    project,
    restore_passthrough_columns,
    row_key,
    text_bytes,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.components import connected_components
from tillhouse.runtime import union_all

_BITS = 64
_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of ``data`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, and shingles are not deduplicated. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words has fingerprint 0.
    """
    words = data.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED))
    bit_counts = np.zeros(_BITS, dtype=np.int64)
    total = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total).tobytes(), "little", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed covering LSH masks that all include the bits of ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    # Unit vectors come first, so that every mask gains a bit even if few positions are left.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [1 << bit for bit in range(_BITS - 1)] + [-(1 << _BITS - 1)]
    free_bits = [bit for bit in free_bits if not bit & base_mask]
    return [
        base_mask
        | sum(
            bit for bit, u in zip(free_bits, cycle(vectors)) if (u & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3, max_bucket: int = 1024
) -> DataFrame:
    """Group near-duplicate documents, adding ``fingerprint``, ``component_id`` and ``kept``.

    Two documents are linked if the Hamming distance between their fingerprints is at most
    ``radius``. ``component_id`` is the smallest document ID in the connected component, and that
    document is flagged as ``kept``. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. See the package docstring for other edge cases.

    Fingerprints are deduplicated before the search. ``max_bucket`` limits the bucket size for
    pairwise comparison and does not affect the result.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket)
    labelled_df = with_passthrough_columns(docs, **row_key()).join(
        groups_df, DOC_KEY_COLUMNS
    )
    return restore_passthrough_columns(
        labelled_df, docs, "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3, max_bucket: int = 1024
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` group, even if that row is duplicated."""
    canonical_df = _assign_duplicate_groups(
        docs, shingle_words, radius, max_bucket
    ).where("kept")
    deduplicated_df = with_passthrough_columns(docs, **row_key()).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return restore_passthrough_columns(
        deduplicated_df.join(canonical_df, DOC_KEY_COLUMNS, "left_semi"), docs
    )


def link_fingerprints(
    workspace: Workspace, fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within Hamming ``radius``.

    The edges form the same connected components as the full set of matching pairs.

    Oversized buckets are split recursively using covering masks over the bits that can still
    differ. Each split halves those bits, and a bucket with ``n`` of them has at most ``2 ** n``
    members.
    """
    if max_bucket < 2**radius:
        raise ValueError("max_bucket must be at least 2 ** radius")
    bucket_dfs, pending_df, masks = (
        [],
        fingerprints_df.withColumn("mask", _long_literal(0)),
        [0],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                map_arg
                for mask in masks
                for map_arg in (
                    _long_literal(mask),
                    F.array(*map(_long_literal, build_covering_masks(radius, mask))),
                )
            )
        )
        lsh_df = pending_df.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        lsh_df = lsh_df.withColumn(
            "bucket", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes_df = lsh_df.groupBy("mask", "bucket").count()
        oversized_df = workspace.store(
            bucket_sizes_df.where(F.col("count") > max_bucket)
        )
        masks = [
            row["mask"] for row in oversized_df.select("mask").distinct().collect()
        ]
        if masks:
            overflow_df = lsh_df.join(oversized_df, ["mask", "bucket"], "left_semi")
            pending_df = workspace.store(
                overflow_df.select("fingerprint", "mask").distinct()
            )
            lsh_df = lsh_df.join(oversized_df, ["mask", "bucket"], "left_anti")
        bucket_dfs.append(lsh_df.select("bucket", "fingerprint"))
    partitioned_df = (
        union_all(bucket_dfs).repartition("bucket").sortWithinPartitions("bucket")
    )
    return partitioned_df.mapInArrow(
        partial(_emit_spanning_edges, radius), "a long, b long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingle_words must be at least 1, and radius at least 0")
    fingerprint_col = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes())
    with Workspace() as workspace:
        hashed_df = workspace.store(
            project(
                docs,
                **row_key(),
                doc_id=F.col("doc_id").cast("long"),
                fingerprint=fingerprint_col,
            )
        )
        fingerprints_df = workspace.store(hashed_df.select("fingerprint").distinct())
        edges_df = workspace.store(
            link_fingerprints(workspace, fingerprints_df, radius, max_bucket)
        )
        components_df = workspace.store(
            connected_components(edges_df).toDF("fingerprint", "component")
        )
        members_df = workspace.store(
            hashed_df.join(components_df, "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint"))
            .distinct()
        )
        member_key = F.struct(*DOC_KEY_COLUMNS, "doc_id")
        canonical_df = workspace.store(
            members_df.groupBy("component").agg(F.min(member_key).alias("leader"))
        )
        return workspace.keep(
            members_df.join(canonical_df, "component").select(
                *DOC_KEY_COLUMNS,
                "fingerprint",
                F.col("leader.doc_id").alias("component_id"),
                (member_key == F.col("leader")).alias("kept"),
            )
        )


def _emit_spanning_edges(radius: int, batches) -> Iterator[pa.RecordBatch]:
    """Run union-find per bucket and emit one edge from each non-root fingerprint to its root."""
    for buckets, fingerprints in _iter_complete_buckets(batches):
        bits = fingerprints.view(np.uint64)
        root = np.arange(len(bits))
        left = np.arange(len(bits))
        for offset in count(1):
            left = left[left + offset < len(bits)]
            left = left[buckets[left] == buckets[left + offset]]
            if not len(left):
                break
            matched = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            while (root[matched] != root[matched + offset]).any():
                low, high = np.sort([root[matched], root[matched + offset]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
        is_leaf = root != np.arange(len(root))
        yield pa.record_batch(
            {"a": fingerprints[is_leaf], "b": fingerprints[root[is_leaf]]}
        )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted batches into ``(2, n)`` arrays, buffering each bucket until it is complete."""
    buffered = np.empty((2, 0), dtype=np.int64)
    for batch in filter(len, batches):
        combined = np.hstack(
            [buffered, [column.to_numpy() for column in batch.columns]]
        )
        complete, buffered = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        yield complete
    yield buffered


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
