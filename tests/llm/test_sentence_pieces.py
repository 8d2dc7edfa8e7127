"""Tests for encoding and decoding against the sentencepiece library run on whole texts."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import make_documents_df, make_edge_case_rows, stored
from tests.support import assert_rows, values
from tillhouse.llm import sentence_pieces
from tillhouse.llm.queries import SENTENCEPIECE_MODEL, piece_round_trips
from tillhouse.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
    merge_by_agenda,
)
from tillhouse.llm.tables import get_tokenizer_path
from tillhouse.llm.word_cache import ID_LISTS


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(Path(model_path).read_bytes())


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert merge_by_agenda("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_by_agenda("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert merge_by_agenda("abcd", {"ab": 1, "cd": 2, "bc": 3, "abcd": 4}) == ["abcd"]
    assert merge_by_agenda("", {}) == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("  ▁▁\nthe=-aé漢") | st.text(" ", min_size=14), max_size=4
    )
)
def test_encode_matches_library(library, codec, texts):
    expected = [library.encode(text) for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31999) | st.just(28705)
    )
)
def test_decode_matches_library(library, codec, ids):
    assert codec.decode(pa.array([ids], ID_LISTS)).to_pylist() == [library.decode(ids)]


def test_encode_raises_on_mismatch_with_library(model_path, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_by_agenda", lambda word, costs: list(word)
    )
    with pytest.raises(ValueError, match="other ids"):
        PieceCodec(Path(model_path).read_bytes()).encode(pa.array(["the"]))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_documents_round_trip(spark, library, model_path, rows):
    encoded_df = encode_documents(make_documents_df(spark, rows), model_path)
    tokenized = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        {"doc_id": n, "ids": ids, "text": library.decode(ids)} for n, ids in tokenized
    ]
    assert_rows(encoded_df, expected)
    assert_rows(decode_documents(encoded_df, model_path), expected)


def test_decode_skips_null_ids(spark, model_path):
    encoded_df = spark.sql(
        "VALUES (1, NULL), (2, array(272, NULL, 272)) AS encoded(doc_id, ids)"
    )
    assert values(decode_documents(encoded_df, model_path), "text") == ["", "the the"]


def test_sample_document_digests_match_library(spark, library, sample_dir):
    def add_digests(row):
        ids = library.encode(row["text"])
        return row | {
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }

    assert_rows(
        piece_round_trips(spark, sample_dir),
        [add_digests(row) for row in stored(sample_dir)],
    )
