"""Test quality rules against reference counts and a Kneser-Ney model. Low-quality text is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
)
from tests.support import assert_rows, collect_rows, values
from tillhouse.llm import ngram_model
from tillhouse.llm.quality import drop_low_quality, evaluate_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.llm.text_statistics import compute_text_statistics


def reference_text_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def extract_ngrams(text, order):
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [data[n : n + order] for n in range(len(data) - order + 1)]


def reference_log_perplexities(texts, order):
    distinct_texts = {text or "" for text in texts}
    counts = {
        order: Counter(
            ngram for text in distinct_texts for ngram in extract_ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == 0xFE else 1

    probabilities = {b"": 1 / 256}
    for n in range(1, order + 1):
        t = Counter(counts[n].values())
        try:
            discounts = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
        except ZeroDivisionError:
            discounts = [0, 0, 0]
        if not all(0 < discounts[k - 1] < k for k in (1, 2, 3)):
            discounts = [0.5, 1, 1.5]
        context_totals = Counter()
        backoff_mass = defaultdict(float)
        for ngram, count in counts[n].items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3) - 1]
        for ngram, count in counts[n].items():
            mass = (
                count
                - discounts[min(count, 3) - 1]
                + backoff_mass[ngram[:-1]] * probabilities[ngram[1:]]
            )
            probabilities[ngram] = mass / context_totals[ngram[:-1]]

    return [
        -sum(math.log(probabilities[ngram]) for ngram in extract_ngrams(text, order))
        / (len(re.findall("[A-Za-z0-9\x80-\U0010ffff]+", text or "")) + 1)
        for text in texts
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("aaé#  \n\n\x0b\x1c ", max_size=40), min_size=1, max_size=5))
def test_text_statistics_match_reference(texts):
    for name, actual in compute_text_statistics(
        pa.array(["skipped", *texts])[1:]
    ).items():
        assert actual.tolist() == [
            reference_text_statistics(text)[name] for text in texts
        ]


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(ngram_model, "TOKENS_AT_ONCE", 7)
    texts = ["", "abcdefghijklmnopqrstuvwxyz", "", "é"]
    actual = [[] for _ in texts]
    batch = pa.record_batch({"text": texts, "lang_key": [1] * 4})
    for _, rows, ngrams, offsets in ngram_model._iter_ngrams(batch, 4):
        for row in rows:
            actual[row] += [
                int(ngram).to_bytes(4)
                for ngram in ngrams[offsets[row] : offsets[row + 1]]
            ]
    assert actual == [extract_ngrams(text, 4) for text in texts]


@pytest.mark.parametrize("broadcast_entries", [10**7, 0])
def test_edge_case_perplexity_matches_reference_with_and_without_broadcast(
    spark, broadcast_entries
):
    rows = [(*row, "xx") for row in make_edge_case_rows()] + [
        (20, "few words", None),
        (21, prose(1), "yy"),
    ]
    expected = []
    for lang in ("xx", "yy", None):
        lang_rows = [row for row in rows if row[2] == lang]
        for (doc_id, text, _), log_perplexity in zip(
            lang_rows, reference_log_perplexities([r[1] for r in lang_rows], 5)
        ):
            stats = reference_text_statistics(text)
            # Each byte's score sums ten weights, each with a rounding error of up to half a unit.
            bytes_per_word = len(extract_ngrams(text, 5)) / (stats["n_words"] + 1)
            tolerance = 5 / ngram_model.WEIGHT_SCALE * bytes_per_word
            expected.append(((str(doc_id), *stats.values()), log_perplexity, tolerance))

    scored_rows = collect_rows(
        evaluate_quality(
            make_documents_df(spark, rows), broadcast_entries=broadcast_entries
        )
    )
    stats = list(reference_text_statistics(""))
    actual = [
        ((str(r["doc_id"]), *map(r.get, stats)), r["log_perplexity"])
        for r in scored_rows
    ]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == (
            expected_row[0],
            pytest.approx(expected_row[1], abs=expected_row[2]),
        )
    assert all(row["kept"] is False for row in scored_rows if row["base_failed"])


def test_drops_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(1)
    clean = [(n, prose(n), "xx") for n in range(150)]
    clean += [(n, prose(n).upper()[::-1], None) for n in range(150, 300)]
    clean += [(None, prose(300), "xx"), clean[0]]
    low_quality = [
        (400, " ".join(f"{rng.getrandbits(32):x}" for _ in range(80)), "xx"),
        (401, " ".join(rng.choices(SYLLABLES, k=60)), "xx"),
        (402, prose(402), None),
        (0, None, "xx"),
    ]
    assert not any(
        reference_text_statistics(text)["base_failed"] for _, text, _ in low_quality[:3]
    )
    assert_rows(
        drop_low_quality(make_documents_df(spark, low_quality + clean)),
        make_documents_table(clean).to_pylist(),
    )


def test_heavily_duplicated_text_does_not_change_scores_or_thresholds(spark):
    rng = random.Random(2)
    clean, low_quality, duplicates = [], [], []
    for lang, ids in ("large", range(600)), ("small", range(1000, 1060)):
        clean += [(n, prose(n - ids[0]), lang) for n in ids[:-2]]
        # Synthetic low-quality text: prose with symbols after every word.
        for n in ids[-2:]:
            words = (
                f"{w} {''.join(rng.choices('#*$%&|<>', k=3))}" for w in prose(n).split()
            )
            low_quality.append((n, " ".join(words), lang))
        duplicates += [(n + 2000 if n % 2 else ids[0], prose(0), lang) for n in ids]
    assert not any(
        reference_text_statistics(text)["base_failed"] for _, text, _ in low_quality
    )

    baseline_df = evaluate_quality(make_documents_df(spark, clean + low_quality))
    with_duplicates_df = evaluate_quality(
        make_documents_df(spark, clean + low_quality + duplicates)
    )
    assert values(with_duplicates_df.filter("NOT kept"), "doc_id") == [
        row[0] for row in low_quality
    ]
    assert values(with_duplicates_df.filter("kept"), "doc_id") == sorted(
        row[0] for row in clean + duplicates
    )
    columns = "lang", "text_key", "log_perplexity", "lowest", "highest"
    assert set(values(with_duplicates_df, *columns)) == set(
        values(baseline_df, *columns)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_keeps_high_quality_samples_and_drops_most_low_quality_ones(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = [
        row | reference_text_statistics(row["text"]) for row in stored(sample_dir)
    ]
    assert_rows(verdicts_df.select("doc_id", *reference_text_statistics("")), expected)
    kept_by_doc_id = dict(
        values(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row for row in stored(sample_dir, "labels") if row["doc_id"] in kept_by_doc_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.5 * len(low_quality_kept)
