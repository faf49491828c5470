"""Tests for sequence packing against a naive best-fit reference, and for Parquet round trips."""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.llm.best_fit import best_fit_decreasing
from epilake.llm.byte_bpe import DEFAULT_RANKS, PATTERN, ByteBpe
from epilake.llm.packing import Packer
from epilake.llm.tokenizer_files import read_tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, random_text
from tests.rows import make_df, collect_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library():
    entries = map(bytes.split, read_tokenizer_file(None, DEFAULT_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=80))
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(np.array(sizes), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("  \n\t'sa1.é  　\x1c😀", max_size=30), min_size=1, max_size=6))
def test_per_word_encoding_matches_tiktoken_on_full_texts(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode, texts)
    )


@pytest.mark.parametrize("unit", [" ", "\n", "a"])
def test_run_of_over_a_million_characters_round_trips(tokenizer, unit):
    text = f"start{unit * 1_200_000}end"
    assert tokenizer.decode(tokenizer.encode(pa.array([text]))[0].as_py()) == text


def test_single_pool_matches_hand_computed_packing(spark):
    packer = Packer(ByteBpe({bytes([byte]): byte for byte in range(256)}), length=6)
    docs = make_df(
        spark, "doc_id long, text string", list(enumerate(["a", "bbb", "cccccccc", ""]))
    )
    packed = packer.pack(docs.coalesce(1)).toArrow().combine_chunks()
    decoded = [
        "".join("." if token == 256 else chr(token) for token in row)
        for row in packer.matrix(packed["input_ids"].chunk(0))
    ]
    assert decoded == ["cccccc", "bbb.a.", "cc...."]
    assert packed["cu_seqlens"].to_pylist() == [[0, 6], [0, 4, 6], [0, 3, 4]]
    positions = packer.matrix(packed["position_ids"].chunk(0)).tolist()
    assert positions == [[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 0, 1], [0, 1, 2, 0, 0, 0]]
    segment_keys = [
        [(s["doc_id"], s["part"]) for s in row]
        for row in packed["segments"].to_pylist()
    ]
    assert segment_keys == [[(2, 0)], [(1, 0), (0, 0)], [(2, 1), (3, 0)]]


def test_written_sequences_have_little_padding_and_preserve_all_tokens(
    spark, tmp_path, tokenizer, library
):
    texts = [random_text(n, n * n % 211) for n in range(900)]
    packer = Packer(tokenizer, length=256, pool_bytes=80_000)
    path = str(tmp_path / "packed")
    stored_df = packer.write(documents(spark, make_document_rows(texts)), path)
    assert sorted(collect_tuples(packer.unpack(stored_df))) == list(enumerate(texts))

    table = pq.read_table(path)
    matrix = packer.matrix(table["input_ids"].combine_chunks())
    n_tokens = sum(offsets[-1] for offsets in table["cu_seqlens"].to_pylist())
    assert n_tokens == sum(len(library.encode(text)) + 1 for text in texts)
    assert matrix.dtype == np.uint16 and n_tokens / matrix.size > 0.96
    assert len(set(table["pool"].to_pylist())) > 3


def test_large_vocabulary_uses_uint32_ids(spark):
    packer = Packer(
        ByteBpe({bytes([byte]): 70_000 + byte for byte in range(256)}), length=4
    )
    packed_df = packer.pack(documents(spark, make_document_rows(["héllo wörld"])))
    assert packer.dtype == np.uint32 and collect_tuples(packer.unpack(packed_df)) == [
        (0, "héllo wörld")
    ]


def test_edge_case_rows_round_trip(tmp_path, tokenizer, odd_docs, no_docs):
    packer = Packer(tokenizer)
    expected = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows(collect_tuples(packer.unpack(packer.pack(odd_docs))), expected)
    assert packer.write(no_docs, str(tmp_path / "packed")).collect() == []
