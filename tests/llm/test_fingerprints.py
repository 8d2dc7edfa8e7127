"""Test multiset fingerprints against a pure-Python reference implementation."""

from hashlib import sha256, shake_128

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_rows, collect_rows, values
from tillhouse.llm.fingerprints import (
    amend,
    combine_fingerprints,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tillhouse.llm.ordering import with_neighbours
from tillhouse.llm.queries import edit_fingerprints
from tillhouse.llm.runtime import prepare_session


def reference_fingerprint(text):
    lanes = [0] * 512
    for paragraph in filter(None, (text or "").split("\n")):
        digest = shake_128(paragraph.encode()).digest(1024)
        for lane in range(512):
            value = int.from_bytes(digest[2 * lane : 2 * lane + 2])
            lanes[lane] += value if lane < 384 else (1 if value & 2 else -1)
    return b"".join((value % 65536).to_bytes(2) for value in lanes)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_fingerprint_is_sum_of_paragraph_hashes(spark, rows):
    expected = [
        {"doc_id": doc_id, "fingerprint": reference_fingerprint(text)}
        for doc_id, text in rows
    ]
    assert_rows(fingerprint_documents(make_documents_df(spark, rows)), expected)


def test_fingerprint_ignores_order_but_reflects_duplicates_and_edits(spark):
    def fingerprint_literal(text):
        return fingerprint(F.lit(text))

    null_text = F.lit(None).cast("string")
    reordered_similarity, duplicated_similarity, edit_matches, empty_matches = (
        prepare_session(spark)
        .range(1)
        .select(
            likeness(
                fingerprint_literal("a\nb\nc"), fingerprint_literal("c\n\na\nb\n")
            ),
            likeness(fingerprint_literal("a\nb"), fingerprint_literal("a\na\nb\nb")),
            amend(fingerprint_literal("a\nb\nb"), F.lit("b"), F.lit("c\nd"))
            == fingerprint_literal("d\na\nc\nb"),
            amend(fingerprint_literal("a"), F.lit("a"), null_text)
            == fingerprint(null_text),
        )
        .first()
    )
    assert (
        reordered_similarity == 1
        and duplicated_similarity < 1
        and edit_matches
        and empty_matches
    )


def test_combined_fingerprints_match_concatenated_text(spark):
    rows = [(n % 3 or None, prose(n)) for n in range(40)]
    expected = [
        {
            "doc_id": key,
            "fingerprint": reference_fingerprint(
                "\n".join(t for n, t in rows if n == key)
            ),
        }
        for key in (None, 1, 2)
    ]
    fingerprints_df = fingerprint_documents(make_documents_df(spark, rows))
    assert_rows(combine_fingerprints(fingerprints_df, "doc_id"), expected)


@pytest.mark.parametrize("size", [0, 1, 200])
def test_incremental_edits_match_reference_and_preserve_similarity(
    spark, tiny_dir, tmp_path, size
):
    rows = [
        (7 * n, row["text"] if n != 5 else None)
        for n, row in enumerate(stored(tiny_dir))
    ]
    rows = sorted(rows)[:size]
    corpus_dir = write_corpus(tmp_path, documents=make_documents_table(rows[::-1]))
    actual = collect_rows(edit_fingerprints(spark, corpus_dir))
    actual.sort(key=lambda row: row["doc_id"])
    for row, (doc_id, text), (_, next_text) in zip(
        actual, rows, rows[1:] + rows[:1], strict=True
    ):
        text, edit_length = text or "", len(text or "") // 4
        edited = text[: len(text) - edit_length] + (next_text or "")[:edit_length]
        assert (row["doc_id"], row["n_chars"]) == (doc_id, len(text))
        assert row["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert bytes.fromhex(row["fingerprint"]) == reference_fingerprint(text)
        assert bytes.fromhex(row["edited_fingerprint"]) == reference_fingerprint(edited)
    if size > 1:
        assert sum(row["near_edited"] for row in actual) / size > 0.5
        assert sum(row["near_next"] for row in actual) / size < 0.1


def test_finds_neighbours_across_range_boundaries(spark):
    keys = sorted(n * n // 50 for n in range(3000))
    keys_df = spark.range(3000).selectExpr("id * id DIV 50 AS key")
    result_df = with_neighbours(keys_df, keys_df, F.col("key"), [-2, 1])
    padded = [None, None, *keys, None]
    expected = [(key, str([padded[n], padded[n + 3]])) for n, key in enumerate(keys)]
    actual = [
        (key, str(neighbours))
        for key, neighbours in values(result_df, "key", "neighbours")
    ]
    assert sorted(actual) == sorted(expected)
