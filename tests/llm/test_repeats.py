"""Tests for repeated-span removal against a brute-force count of every byte window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
)
from tests.support import assert_rows
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.queries import repeated_bytes
from tillhouse.llm.repeats import cut_repeated_spans, remove_repeats
from tillhouse.llm.suffix_sort import iter_anchor_runs, find_tied_suffixes

small_alphabet_bytes = st.text("ab\0", max_size=60).map(str.encode)


def reference_cut_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[n : n + window] for t in texts for n in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        retained = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        stats = {
            "n_bytes": len(text),
            "n_removed": sum(repeat_mask),
            "n_spans": len(spans),
        }
        content = {"kept": retained, "kept_sha256": sha256(retained).hexdigest()}
        yield stats | content | {"doc_id": doc_id, "spans": spans}


def assert_repeats_removed(spark, rows, window, **options):
    result_df = cut_repeated_spans(make_documents_df(spark, rows), window, **options)
    assert_rows(
        result_df.select("doc.doc_id", "spans", "kept"),
        list(reference_cut_repeats(rows, window)),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_tied_suffixes_match_duplicate_windows(text, depth):
    text += text[3:]
    windows = [text[n : n + depth] for n in range(len(text) - depth + 1)]
    starts = np.arange(len(windows))
    tied = find_tied_suffixes(
        np.frombuffer(text, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert tied.tolist() == [windows.count(window) > 1 for window in windows]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 40))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    covered, anchors = [], {}
    for runs in iter_anchor_runs(np.frombuffer(data, np.uint8), offsets, window):
        for row, start, count, anchor_offset, anchor in zip(*runs):
            for step in range(count):
                covered.append((row, start + step - offsets[row]))
                anchor_key = anchor, anchor_offset - step
                assert (
                    anchors.setdefault(data[start + step :][:window], anchor_key)
                    == anchor_key
                )
    assert covered == [
        (row, n) for row, t in enumerate(texts) for n in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_documents_match_reference(spark, rows):
    assert_repeats_removed(spark, rows, 200)


def test_threshold_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    a, b, c, d = (random.Random(n).randbytes(100).hex() for n in range(4))
    texts = [
        f"<{a}>",
        f"[{a}]",
        f"<{b[1:]}>",
        f"[{b[1:]}]",
        c[:90],
        c[90:],
        c,
        f"{d}-{d}",
    ]
    texts += ["z" * 201, "y" * 200]
    rows = list(enumerate(texts))
    removed = [row["n_removed"] for row in reference_cut_repeats(rows, 200)]
    assert removed == [200, 200, 0, 0, 0, 0, 0, 400, 201, 0]
    assert_repeats_removed(spark, rows, 200)


def test_splitting_skewed_buckets_finds_all_repeats(spark):
    passage, phrase = prose(1000, 30), prose(1001, 5)
    texts = (
        f"{prose(n, 9)} {phrase} {prose(n + 500, 9)} {passage[n % 7 :]}"
        for n in range(150)
    )
    rows = [(n, f"{text} {n}") for n, text in enumerate(texts)]
    assert_repeats_removed(
        spark, rows + [(n, passage) for n in range(200, 280)], 64, bucket_segments=2
    )


def test_documents_with_duplicate_ids_are_processed_independently(spark):
    texts = [f"{prose(n, 20)} {prose(1000 + n // 2, 20)}" for n in range(200)]
    assert_repeats_removed(
        spark, [(None if n % 3 else 7, text) for n, text in enumerate(texts)], 64
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = prose(1, 60)
    rows = [(1, f"one é{shared}é two"), (2, f"three ũ{shared}è four"), (3, shared)]
    rows += [(None, None), (5, " ")]
    expected = [(1, "one  two"), (2, "three  four"), (None, None), (5, " ")]
    assert_rows(
        remove_repeats(make_documents_df(spark, rows)),
        make_documents_table(expected).to_pylist(),
    )


def test_sample_documents_match_reference(spark, tiny_dir):
    expected = list(
        reference_cut_repeats(
            [(row["doc_id"], row["text"]) for row in stored(tiny_dir)], 200
        )
    )
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_rows(repeated_bytes(spark, tiny_dir), expected)
