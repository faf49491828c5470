"""Tests for encoding and decoding against the SentencePiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from epilake.llm.piece_lattice import build_suffix_array
from epilake.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from epilake.llm.tokenizer_files import read_tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tests.rows import make_df, collect_tuples

EDGE_CASE_TEXT = st.text(" \n\taeht=-*.1é▁日😀\x00", max_size=60) | st.text(max_size=30)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(None, DEFAULT_MODEL))


def unigram_model(scores):
    """Build a serialised unigram model from synthetic piece scores, without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + b"\x18" + piece_type
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    normal_pieces = (
        encode_piece(text, score, b"\x01") for text, score in scores.items()
    )
    return encode_piece("<unk>", 0, b"\x02") + b"".join(normal_pieces)


@given(st.lists(st.integers(0, 3) | st.integers(0, 0x10FFFF), min_size=1, max_size=200))
def test_suffix_array_is_sorted_to_requested_depth(text):
    suffix_array = build_suffix_array(np.array(text), depth=16).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert [text[start : start + 16] for start in suffix_array] == sorted(
        text[start : start + 16] for start in suffix_array
    )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    codec, library, medium_dir
):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].combine_chunks()
    ids = codec.encode(texts)
    assert ids.to_pylist() == library.encode(texts.to_pylist())
    assert codec.decode(ids).equals(texts)


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=8))
def test_encoding_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "the", "日本"])
def test_merge_tie_breaking_in_long_runs_matches_sentencepiece(codec, library, unit):
    texts = [unit * count for count in (*range(40), 3001)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999), max_size=9), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, id_lists):
    with_special_tokens = [[1, *ids, 0, 2] for ids in id_lists]
    assert codec.decode(pa.array(with_special_tokens)).to_pylist() == library.decode(
        with_special_tokens
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(200)}
    model = unigram_model(
        {piece: -rng.randint(1, 4000) / 256 for piece in sorted(pieces)}
    )
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("aaabbbccc  xé", k=rng.randrange(50))) for _ in range(500)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_edge_case_rows_preserve_columns_and_round_trip(codec, odd_docs, no_docs):
    encoded_df = encode_documents(odd_docs, codec)
    assert encoded_df.columns == [*odd_docs.columns, "ids"]
    decoded_df = decode_documents(encoded_df.drop("text"), codec).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_tuples(decoded_df),
        [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert encode_documents(no_docs, codec, verify=True).collect() == []


def test_verification_flags_round_trip_failures(spark, codec):
    docs = documents(spark, make_document_rows(["a b", "a▁b", None]))
    verified_df = encode_documents(docs, codec, verify=True).select(
        "doc_id", "round_trip"
    )
    assert dict(collect_tuples(verified_df)) == {0: True, 1: False, 2: True}


def test_decoding_handles_null_empty_and_out_of_range_ids(spark, codec):
    ids_df = make_df(spark, "ids array<long>", [(None,), ([],), ([None, -1, 2**40],)])
    assert [row.text for row in decode_documents(ids_df, codec).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]
