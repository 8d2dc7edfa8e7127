"""Test tokenization against the tokenizers library and check sequence packing invariants."""

import math
import struct
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, make_edge_case_rows, stored
from tests.support import assert_rows, collect_rows
from tillhouse.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from tillhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from tillhouse.llm.tables import get_tokenizer_path
from tillhouse.llm.word_cache import ID_LISTS, WordCache


def reference_pieces(rows, capacity, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            id_bytes = struct.pack(f"<{len(piece_ids)}I", *piece_ids)
            metadata = {
                "doc_id": doc_id,
                "piece": piece_index,
                "start": start,
                "length": len(piece_ids),
            }
            yield metadata | {"ids": id_bytes, "ids_crc32": crc32(id_bytes)}


def collect_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for row in sorted(collect_rows(packed_df), key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            piece["length"] for piece in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


def test_best_two_fit_swaps_smallest_item_for_pair_to_save_a_bin():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [[lengths[item] for item in items] for items in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 4, 2]]
    with pytest.raises(ValueError, match="between 1 and 10"):
        list(best_two_fit([11], 10))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_closed_bins_cannot_be_improved_by_insertion_or_pair_swap(lengths):
    unpacked = set(range(len(lengths)))
    for items in best_two_fit(lengths, 30):
        assert len(set(items) & unpacked) == len(items)
        unpacked -= set(items)
        sizes, remaining_sizes = [lengths[n] for n in items], [
            lengths[n] for n in unpacked
        ]
        free_space = 30 - sum(sizes)
        assert 0 <= free_space < min(remaining_sizes, default=31)
        gains = [a + b - min(sizes) for a, b in combinations(remaining_sizes, 2)]
        assert len(items) == 1 or not any(0 < gain <= free_space for gain in gains)
    assert not unpacked


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_packs_edge_case_documents_without_losing_tokens(spark, rows):
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        get_tokenizer_path(PACKING_TOKENIZER),
        capacity=500,
    )
    assert_rows(
        packed_df, list(reference_pieces(rows, 500)), ignore=["sequence_id", "offset"]
    )
    expected = [
        {"sequence_id": sequence_id, "ids": b"".join(piece["ids"] for piece in pieces)}
        for sequence_id, pieces in collect_sequences(packed_df, 500).items()
    ]
    assert_rows(assemble_sequences(packed_df).select("sequence_id", "ids"), expected)


def test_duplicate_rows_spread_across_pools_with_disjoint_sequence_ids(spark):
    pieces_df = spark.range(1000).selectExpr(
        "7L AS doc_id", "0 AS piece", "5L AS length", "0 AS pool"
    )
    sequences = collect_sequences(
        pack_pieces(pieces_df, capacity=10, pool_size=100), 10
    )
    assert sum(map(len, sequences.values())) == 1000 and len(sequences) <= 505
    assert {sequence_id % 10 for sequence_id in sequences} == set(range(10))


def test_sample_document_packing_is_near_optimal(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    expected = list(
        reference_pieces([(r["doc_id"], r["text"]) for r in stored(sample_dir)], 4096)
    )
    assert_rows(packed_df, expected, ignore=["sequence_id", "offset"])
    min_sequences = math.ceil(sum(piece["length"] for piece in expected) / 4096)
    assert len(collect_sequences(packed_df, 4096)) <= min_sequences + 1


def test_whitespace_preserving_tokenizer_matches_full_text_encoding(spark):
    tokenizer_name = "byte_bpe_50k.json"
    pieces_df = tokenize_and_split(
        make_documents_df(spark, make_edge_case_rows()),
        get_tokenizer_path(tokenizer_name),
        capacity=500,
    )
    assert_rows(
        pieces_df, list(reference_pieces(make_edge_case_rows(), 500, tokenizer_name))
    )


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([list(w.encode()) for w in words], ID_LISTS), 200
    )
    for start in range(0, 300, 20):
        words = [str(n) for n in (1, *range(start, start + 40), 1)]
        (ids,) = cache.encode(pa.array(words), np.array([0, len(words)])).to_pylist()
        assert bytes(ids).decode() == "".join(words)
