"""Tests that resharding preserves rows, balances shard sizes and minimizes data movement."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.flows import min_cost_flow, plan_transfers
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.resharding import document_size, reshard


def write_source_shards(base_dir, shards):
    (base_dir / "old shards").mkdir()
    for shard_id, rows in enumerate(shards):
        pq.write_table(
            make_documents_table(rows),
            base_dir / "old shards" / f"part-{shard_id}.parquet",
        )
    return str(base_dir / "old shards")


def shard_sizes(sharded_df):
    sizes, slots = Counter(), defaultdict(list)
    for row in collect_rows(sharded_df):
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


def read_document_sizes(spark, layout):
    return layout.read(spark).select(
        "shard", "slot", document_size("doc.text").alias("size")
    )


def test_min_cost_flow_reroutes_cheapest_path_to_maximize_flow():
    costs = {"sa": 1, "sb": 5, "ab": 1, "at": 5, "bt": 1}
    flow = min_cost_flow(
        {tuple(edge): (1, cost) for edge, cost in costs.items()}, "s", "t"
    )
    assert {"".join(edge) for edge in +flow} == {"sa", "sb", "at", "bt"}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)), st.lists(st.integers(0, 90), min_size=1))
def test_transfers_minimize_moved_and_cross_zone_bytes(sizes, capacities):
    if sum(sizes) > sum(capacities):
        with pytest.raises(ValueError, match="do not fit"):
            plan_transfers(dict(enumerate(sizes)), capacities)
        return
    plan = plan_transfers(dict(enumerate(sizes)), capacities, lambda shard: shard % 2)
    moves = [
        (src, dst, size)
        for src in plan
        for dst, size in plan[src].items()
        if dst != src
    ]
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert [quotas.total() for quotas in plan.values()] == sizes
    assert sum(plan.values(), Counter()) <= capacity_by_shard
    assert (
        sum(size for *_, size in moves)
        == (Counter(dict(enumerate(sizes))) - capacity_by_shard).total()
    )
    overflow = sum(
        max(sum(sizes[zone::2]) - sum(capacities[zone::2]), 0) for zone in (0, 1)
    )
    assert sum(size for src, dst, size in moves if (src - dst) % 2) == overflow


def test_only_oversized_shard_is_rewritten(spark, tmp_path):
    id_ranges = range(100), range(100, 200), range(200, 800)
    source_path = write_source_shards(
        tmp_path, [[(n, f"{n:99d}") for n in ids] for ids in id_ranges]
    )
    layout = reshard(
        spark, source_path, [10_000, 20_000, 30_000, 20_000], str(tmp_path / "new")
    )
    assert [file.shard for file in layout.files if not file.rewritten] == [0, 1]
    assert shard_sizes(read_document_sizes(spark, layout)) == [
        10_000,
        20_000,
        30_000,
        20_000,
    ]
    assert layout.moved_bytes == 30_000


def test_duplicate_texts_do_not_skew_shard_sizes(spark, tmp_path):
    source_path = write_source_shards(
        tmp_path, [[(n, prose(n if n % 3 else 0, 20)) for n in range(1500)]]
    )
    sizes = shard_sizes(
        read_document_sizes(
            spark, reshard(spark, source_path, 8, str(tmp_path / "new"))
        )
    )
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_preserves_all_rows_and_columns(spark, tmp_path, rows):
    source_path = write_source_shards(tmp_path, [rows[:4], rows[4:9], [], rows[9:]])
    layout = reshard(spark, source_path, 2, str(tmp_path / "new"))
    assert_rows(
        layout.read(spark).select("doc.*"), make_documents_table(rows).to_pylist()
    )
    assert {file.shard for file in layout.files} <= {0, 1}


def test_sample_documents_are_balanced_across_eight_shards(spark, sample_dir, tmp_path):
    sharded_df = balanced_shards(spark, sample_dir)
    texts = {row["doc_id"]: row["text"].encode() for row in stored(sample_dir)}
    expected = [
        {"doc_id": n, "size": len(t) + 1, "text_crc32": crc32(t)}
        for n, t in texts.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = shard_sizes(sharded_df)
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert (
        balanced_shards(
            spark, write_corpus(tmp_path, documents=make_documents_table([]))
        ).count()
        == 0
    )
