import hashlib
import random

import pytest

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.pieces import PieceModel, decode, encode_documents

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [None, "", " ", "a  b", " a", "a   ", "a\n\n b\r\n", "a▁b ▁"]
EDGE_CASE_TEXTS += ["ﬁ Ａ🦊", "<s> <0x0A>", "\0\t"]


@pytest.fixture(scope="module")
def model(spark):
    return queries.load_piece_model(spark)


@pytest.mark.parametrize("broadcast_chunks", [0, 40, 1 << 20])
def test_encoding_and_decoding_match_sentencepiece(spark, model, broadcast_chunks):
    rng = random.Random(4)
    parts = [" ", " " * 17, "\n", "\r", "▁", "the", "ing", "é", "語", "🦊", ";", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_text(50_000, 1), "x" * 100_000]
    encoded_df = encode_documents(
        documents(spark, texts),
        model,
        with_decoded=True,
        broadcast_chunks=broadcast_chunks,
    )
    expected_ids = [model.processor.encode(text or "") for text in texts]
    expected_texts = [(text or "").replace("▁", " ") for text in texts]
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == list(
        zip(expected_ids, expected_texts)
    )


def test_bos_and_eos_are_added_on_encode_and_dropped_on_decode(spark, model):
    encoded_df = encode_documents(
        documents(spark, ["a", None]), model, add_bos=True, add_eos=True
    )
    assert collect_by_doc_id(encoded_df, "ids") == [
        [1, *model.processor.encode("a"), 2],
        [1, 2],
    ]
    token_rows = [*enumerate(collect_by_doc_id(encoded_df, "ids")), (2, []), (3, None)]
    tokens_df = spark.createDataFrame(token_rows, "doc_id long, ids array<int>")
    assert collect_by_doc_id(tokens_df, decode("ids", model)) == ["a", "", "", None]


def test_rejects_model_with_pieces_spanning_whitespace(spark, model, tmp_path):
    # Build an invalid model by overwriting one piece with another of the same length.
    model_proto = model.processor.serialized_model_proto()
    (tmp_path / "crossing.model").write_bytes(
        model_proto.replace("▁which".encode(), "wh▁ich".encode())
    )
    with pytest.raises(ValueError, match="across white space"):
        PieceModel.load(spark, str(tmp_path / "crossing.model"))


def test_query_digests_match_sentencepiece(spark, snapshots, model):
    def compute_expected_row(text):
        ids = model.processor.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), model.processor.decode(ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    texts = collect_by_doc_id(queries.read_documents(spark, snapshots["small"]), "text")
    result_df = queries.piece_round_trip(spark, snapshots["small"])
    assert collect_by_doc_id(
        result_df, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == list(map(compute_expected_row, texts))
