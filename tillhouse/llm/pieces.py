"""SentencePiece encoding using a lookup table of distinct chunks, plus decoding.

A *chunk* is a word with its leading whitespace markers, or a newline. If no piece in the model
spans a chunk boundary, a text's token ids are the concatenated ids of its chunks. Each distinct
chunk in the corpus is therefore tokenized once, and its ids are joined back to every occurrence.

The most frequent chunks account for nearly all occurrences and would skew the join. A bounded
number of them are broadcast, and texts are shuffled as packed references into that broadcast
table. The remaining chunks use a shuffle join.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import make_sliced_udf, split_record_batches
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    project,
    restore_passthrough_columns,
    row_key,
    sanitised_text,
)
from tillhouse.llm.workspace import Workspace

_MARKER = "▁"
_MAX_BROADCAST_CHUNK_BYTES = 32
# Below this many occurrences, a shuffle join is cheaper than broadcasting the chunk.
_MIN_BROADCAST_USES = 4
_TEXT_BATCH_BYTES = 8 << 20
_PACKED_BATCH_BYTES = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class PieceModel:
    """A chunk-compatible SentencePiece model. Serialised with tasks, so they need no model file."""

    processor: SentencePieceProcessor

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model from any Spark-readable path and validate it for chunk-wise encoding."""
        content = spark.read.format("binaryFile").load(path).first()["content"]
        processor = SentencePieceProcessor(model_proto=bytes(content))
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(re.search(f"[^{_MARKER}]{_MARKER}|\n", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across white space")
        probe = (
            "  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)]))
            + "  "
        )
        if processor.normalize(probe) != f" {probe}".replace(" ", _MARKER):
            raise ValueError(
                f"{path} must put a marker before a text and leave the rest as it is"
            )
        if not processor.is_byte(processor.encode("\n")[-1]):
            raise ValueError(f"{path} must fall back to bytes for unknown characters")
        return cls(processor)

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        id_lists = (
            row.values.to_numpy().tolist() if row.is_valid else [] for row in ids
        )
        texts = [
            self.processor.decode(row_ids) if row_ids else "" for row_ids in id_lists
        ]
        return pa.array(texts, pa.string(), mask=ids.is_null())


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
    with_decoded: bool = False,
    broadcast_chunks: int = 1 << 20,
) -> DataFrame:
    """Add ``ids``, exactly as the sentencepiece library encodes each text without sampling.

    ``with_decoded`` also adds ``decoded``, equivalent to calling ``decode`` on the ids but without
    another transfer to Python. Null and empty texts get only the ids requested by ``add_bos`` and
    ``add_eos``. A text without whitespace is a single chunk, regardless of length. See the package
    docstring for other edge cases.

    At most ``broadcast_chunks`` chunks of up to 32 bytes are broadcast. This limit does not affect
    the result.
    """
    normalised_text = F.replace(sanitised_text(), F.lit(_MARKER), F.lit(" "))
    prefixed_bytes = F.coalesce(
        F.concat(F.lit(" "), F.nullif(normalised_text, F.lit(""))), F.lit("")
    ).cast("binary")
    texts = project(docs, **row_key(), data=prefixed_bytes)
    with Workspace() as workspace:
        chunk_table = workspace.store(
            texts.select("data")
            .mapInArrow(_count_chunks, "chunk binary, uses long")
            .groupBy("chunk")
            .agg(F.sum("uses").alias("uses"))
            .withColumn(
                "ids",
                make_sliced_udf(partial(_tokenize_chunks, model), "array<int>")(
                    "chunk"
                ),
            )
        )
        is_frequent = _build_frequent_chunk_filter(chunk_table, broadcast_chunks)
        frequent = _broadcast_frequent_chunks(chunk_table.where(is_frequent))
        rare_positions = texts.mapInArrow(
            partial(_find_rare_chunk_positions, frequent),
            "id long, digest long, position long, chunk binary",
        )
        # Materialise the join to free its shuffle files before the aggregation writes its own.
        joined = rare_positions.join(chunk_table.where(~is_frequent), "chunk")
        ids_by_position = workspace.store(
            joined.select(*DOC_KEY_COLUMNS, "position", "ids")
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids_by_doc = workspace.keep(
            ids_by_position.groupBy(*DOC_KEY_COLUMNS).agg(ordered_ids.alias("rare"))
        )

    pack_udf = make_sliced_udf(
        partial(_pack_references, frequent), "binary", _TEXT_BATCH_BYTES
    )
    bos_eos_ids = [
        [model.processor.bos_id()] * add_bos,
        [model.processor.eos_id()] * add_eos,
    ]
    assemble_udf = make_sliced_udf(
        partial(
            _assemble_token_ids, frequent, bos_eos_ids, model if with_decoded else None
        ),
        "struct<ids: array<int>, decoded: string>",
        _PACKED_BATCH_BYTES,
    )
    # A broadcast join would put packing and assembly in one stage, with two Python workers per task.
    encoded = (
        with_passthrough_columns(docs, **row_key(), packed=pack_udf(prefixed_bytes))
        .join(rare_ids_by_doc.hint("merge"), DOC_KEY_COLUMNS, "left")
        .withColumn("result", assemble_udf("packed", "rare"))
        .select("*", "result.*")
    )
    return restore_passthrough_columns(
        encoded, docs, *(["ids", "decoded"] if with_decoded else ["ids"])
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token id arrays with sentencepiece. Nulls stay null; empty arrays give empty text."""

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model.decode_lists(id_lists)

    return decode_udf(ids)


def _build_frequent_chunk_filter(table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short chunks."""
    is_short = F.octet_length("chunk") <= _MAX_BROADCAST_CHUNK_BYTES
    is_eligible = is_short & (F.col("uses") >= _MIN_BROADCAST_USES)
    # Eight histogram bins per doubling, so 64-bit counts need at most 512 bins.
    frequency_bin = F.floor(F.log2("uses") * 8)
    histogram = sorted(
        table.where(is_eligible).groupBy(frequency_bin).count().collect(), reverse=True
    )
    n_bins = np.searchsorted(
        np.cumsum([n_chunks for _, n_chunks in histogram]), limit, side="right"
    )
    return is_eligible & frequency_bin.isin(
        [bin_id for bin_id, _ in histogram[:n_bins]]
    )


class _CompressedArrowTable:
    """A wrapper that pickles an Arrow table in compressed form and unpickles as the table itself."""

    def __init__(self, table: pa.Table):
        sink = pa.BufferOutputStream()
        feather.write_feather(
            table, sink, compression="zstd", chunksize=max(len(table), 1)
        )
        self._content = sink.getvalue()

    def __reduce__(self):
        return feather.read_table, (self._content,)


def _broadcast_frequent_chunks(frequent: DataFrame) -> Broadcast:
    """Broadcast the chunks and their token ids as an Arrow table, most frequent first."""
    sorted_chunks = frequent.toArrow().sort_by([("uses", "descending")])
    table = pa.table(
        {
            "chunk": sorted_chunks["chunk"],
            "ids": sorted_chunks["ids"].cast(_TOKEN_IDS_TYPE),
        }
    ).combine_chunks()
    return frequent.sparkSession.sparkContext.broadcast(_CompressedArrowTable(table))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all ``texts``, and each text's offsets into it."""
    data = b"".join(texts.to_pylist())
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    is_boundary = np.append(byte_values == ord(" "), True)
    is_boundary[1:] &= byte_values != ord(" ")
    newlines = np.flatnonzero(byte_values == ord("\n"))
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return chunks, np.searchsorted(offsets, text_offsets.astype(np.int32))


def _count_chunks(batches) -> Iterator[pa.RecordBatch]:
    for batch in split_record_batches(batches, "data", _TEXT_BATCH_BYTES):
        chunks, _ = _split_into_chunks(batch["data"])
        yield pa.record_batch(chunks.value_counts().flatten(), names=["chunk", "uses"])


def _tokenize_chunks(model: PieceModel, chunks: pa.Array) -> list[list[int]]:
    """Tokenize each chunk, using a leading newline to absorb SentencePiece's dummy prefix."""
    prefix_length = len(model.processor.encode("\n"))
    prefixed_chunks = [f"\n{chunk.decode()}" for chunk in chunks.to_pylist()]
    return [
        ids[prefix_length:]
        for ids in model.processor.encode(prefixed_chunks, num_threads=1)
    ]


def _lookup_chunk_references(frequent: pa.Table, chunks: pa.Array) -> np.ndarray:
    """Return each chunk's 1-based row index in ``frequent``, or 0 for a rare chunk."""
    encoded = chunks.dictionary_encode()
    # Probe the smaller set to avoid building a hash table of the larger one for every batch.
    codes = (
        pc.index_in(frequent["chunk"], value_set=encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    matched_rows = np.flatnonzero(codes >= 0)
    references_by_code = np.zeros(len(encoded.dictionary), dtype="<u4")
    references_by_code[codes[matched_rows]] = matched_rows + 1
    return references_by_code[encoded.indices.to_numpy()]


def _find_rare_chunk_positions(
    frequent: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_record_batches(batches, "data", _TEXT_BATCH_BYTES):
        chunks, offsets = _split_into_chunks(batch["data"])
        rare_indices = np.flatnonzero(
            _lookup_chunk_references(frequent.value, chunks) == 0
        )
        row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
        positions = batch.select(DOC_KEY_COLUMNS).take(row_indices)
        positions = positions.append_column(
            "position", pa.array(rare_indices - offsets[row_indices])
        )
        yield positions.append_column("chunk", chunks.take(rare_indices))


def _pack_references(frequent: Broadcast, texts: pa.Array) -> list[bytes]:
    """Compress each text's chunk references, byte-shuffling them first for better compression."""
    chunks, offsets = _split_into_chunks(texts)
    reference_bytes = (
        _lookup_chunk_references(frequent.value, chunks).view(np.uint8).reshape(-1, 4)
    )
    return [
        zlib.compress(text_refs.T.tobytes(), 1)
        for text_refs in np.split(reference_bytes, offsets[1:-1])
    ]


def _unpack_references(packed: bytes) -> np.ndarray:
    reference_bytes = np.frombuffer(zlib.decompress(packed), np.uint8)
    return np.frombuffer(reference_bytes.reshape(4, -1).T.tobytes(), "<u4")


def _assemble_token_ids(
    frequent: Broadcast,
    frame: list[list[int]],
    decoder: PieceModel | None,
    packed: pa.Array,
    rare: pa.ListArray,
) -> pa.StructArray:
    """Resolve chunk references to token ids, reading rare chunks' ids from ``rare`` in order."""
    frequent_ids = frequent.value["ids"]
    rare_ids = rare.flatten().cast(_TOKEN_IDS_TYPE)
    lookup = pa.concat_arrays(
        [*frequent_ids.chunks, rare_ids, pa.array(frame, _TOKEN_IDS_TYPE)]
    )
    bos_ref = [len(lookup) - 1]
    eos_ref = [len(lookup)]
    references = map(_unpack_references, packed.to_pylist())
    refs_by_text = [
        np.concatenate([bos_ref, text_refs, eos_ref]) for text_refs in references
    ]
    indices = np.concatenate(refs_by_text) - 1
    indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))

    ids_by_chunk = lookup.take(indices)
    text_offsets = np.cumsum([0, *map(len, refs_by_text)])
    ids = pa.ListArray.from_arrays(
        ids_by_chunk.offsets.take(text_offsets), ids_by_chunk.values
    )
    decoded = decoder.decode_lists(ids) if decoder else pa.nulls(len(ids), pa.string())
    return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
