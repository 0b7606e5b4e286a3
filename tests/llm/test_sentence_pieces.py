import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from loglathe.llm import chunks
from loglathe.llm.chunks import resolve_tokenizer_path
from loglathe.llm.jobs import SENTENCE_PIECE_FILE, run_sentence_pieces
from loglathe.llm.sentence_pieces import decode, encode
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

FRAGMENTS = [
    *"aeinst Z9.,-=é日я\n\t\r\x00\u00a0\U000e0041\N{GRINNING FACE}",
    *("  ", " " * 19, "the", "ing", "....", "====", "<s>", "<0x41>", "международный"),
]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCE_PIECE_FILE)


def write_tiny_model(path, scores, model_type=1, piece_type=1):
    """Write a small synthetic SentencePiece model without byte fallback and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, type_id):
        payload = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, type_id])
        )
        return encode_field(1, payload)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*item, piece_type) for item in scores.items()),
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    path.write_bytes(b"".join(pieces) + specs)
    return str(path)


def assert_ids_match_library(spark, rows, path):
    processor = SentencePieceProcessor(model_file=path)
    encoded_df = encode(make_docs_df(spark, rows), path).select(
        "doc_id", "token_ids", "n_tokens"
    )
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(encoded_df), [(*row, len(row[1])) for row in expected]
    )


def test_bpe_token_ids_match_sentencepiece(spark, model_path, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_REMEMBERED_CHUNKS", 500)
    rng = random.Random(3)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(900)]
    assert_ids_match_library(spark, rows + make_edge_case_rows(), model_path)


@pytest.mark.parametrize("model_type", [1, 2])
def test_tiny_model_token_ids_match_sentencepiece(spark, tmp_path, model_type):
    rng = random.Random(model_type)
    pieces = [
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(70)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    path = write_tiny_model(tmp_path / "tiny.model", scores, model_type)
    rows = [(doc_id, "".join(rng.sample("abc xé" * 2, 9))) for doc_id in range(500)]
    assert_ids_match_library(spark, rows, path)


def test_job_token_ids_match_sentencepiece(spark, small_dir, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    documents = read_table_rows(small_dir, "documents")
    expected = [
        (doc_id, processor.encode(text), True) for doc_id, text, *_ in documents
    ]
    assert_same_rows(
        collect_rows(run_sentence_pieces(spark, small_dir).drop("n_tokens")), expected
    )


def test_round_trip_restores_text_and_preserves_extra_columns(spark, model_path):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 999] + [
        (1, "  two  "),
        (2, "a▁b"),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows), "token_ids")
    decoded_df = decode(encode(docs_df, model_path).drop("text"), model_path)
    expected = [
        (doc_id, (text or "").replace("▁", " "), doc_id != 2) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(decoded_df.select("doc_id", "text", "lossless")), expected
    )
    assert_clashing_columns_kept(decoded_df)


def test_decode_handles_null_special_and_invalid_token_ids(spark, model_path):
    token_id_lists = [None, [], [1, 2], [0], [-1, None, 10**6], [3 + 0xFF]]
    decoded_df = decode(
        create_small_df(spark, zip(token_id_lists), "token_ids array<int>"), model_path
    )
    assert [text for _, text in collect_rows(decoded_df)] == [
        "",
        "",
        "",
        " ⁇ ",
        " ⁇ " * 3,
        "\ufffd",
    ]


def test_handles_empty_input(spark, model_path):
    assert (
        collect_rows(decode(encode(make_docs_df(spark, []), model_path), model_path))
        == []
    )


@pytest.mark.parametrize("kinds", [{"model_type": 3}, {"piece_type": 4}])
def test_rejects_unsupported_model_and_piece_types(spark, tmp_path, kinds):
    with pytest.raises(ValueError):
        encode(
            make_docs_df(spark, []),
            write_tiny_model(tmp_path / "m", {"a": -1}, **kinds),
        )
