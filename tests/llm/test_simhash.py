"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
)
from tests.support import assert_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups):
        component_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }


@pytest.mark.parametrize("distance, cell_size", [(2, 256), (2, 8), (3, 40), (0, 256)])
def test_finds_each_hamming_pair_once_even_in_skewed_cells(spark, distance, cell_size):
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    fingerprints = {rng.getrandbits(64) for _ in range(50)} | {
        base ^ mask for mask in range(64)
    }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(300)
    }
    signed = sorted(bits - 2**64 * (bits >> 63) for bits in fingerprints)
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    actual = sorted(
        map(tuple, find_hamming_pairs(df, distance, 4, cell_size).collect())
    )
    pairs = combinations(signed, 2)
    assert actual == [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (100, 500),
        (9, 9),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint")
    )
    expected = dict.fromkeys(chain, -30) | dict.fromkeys([*range(100, 400), 500], 100)
    assert_rows(
        components_df, [{"node": node, "root": root} for node, root in expected.items()]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_documents_match_reference(spark, rows):
    result_df = find_near_duplicates(make_documents_df(spark, rows)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
    assert_rows(result_df, list(reference_duplicate_groups(rows)))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = prose(1, 5000)
    unique_rows = [
        (1, None),
        (3, long_text),
        (5, prose(5)),
        (5, prose(6)),
        (None, prose(7)),
    ]
    duplicates = [
        (2, ""),
        (4, f"{long_text.replace('b', 'B')} more"),
        (None, long_text),
        (5, prose(5)),
    ]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, duplicates + unique_rows)),
        make_documents_table(unique_rows).to_pylist(),
    )


def test_sample_documents_match_reference(spark, sample_dir):
    expected = list(
        reference_duplicate_groups(
            [(row["doc_id"], row["text"]) for row in stored(sample_dir)]
        )
    )
    assert len({row["component_id"] for row in expected}) < len(expected)
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)
