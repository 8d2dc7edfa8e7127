"""Cluster near-duplicate documents by SimHash, using pigeonhole blocking to find candidate pairs.

If two fingerprints differ in at most d bits, those bits fall in at most d blocks, and all other
blocks are equal (Manku, Jain and Das Sarma, 2007). For each choice of d free blocks, fingerprints
are self-joined on the remaining blocks, and the candidate pairs are verified by Hamming distance.

Fingerprints are deduplicated first. A bucket (`cell`) that is still oversized is not joined; its
free bits are split into blocks again. This bounds the work per fingerprint without missing pairs.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from tillhouse.llm.components import connected_components
from tillhouse.llm.runtime import join_to_documents, save_step, text_key, select_texts
from tillhouse.session import materialize_with_metrics

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
ALL_BITS = (1 << 64) - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `component_id` and `is_first` for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and `is_first` flags that document, with ties broken by
    the smallest `text_key`. Null ids sort last. Texts without words, including nulls, have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    """
    fingerprints = save_step(
        select_texts(docs).select(
            "doc_id",
            "text_key",
            _compute_fingerprints("text", F.lit(shingle_words)).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    deduped = save_step(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_hamming_pairs(deduped, max_distance))
    members = deduped.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical_by_root = members.groupBy("root").agg(F.min("first").alias("leader"))
    canonical_by_node = components.join(canonical_by_root, "root").selectExpr(
        "node AS fingerprint", "leader"
    )
    clusters = deduped.join(canonical_by_node, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return fingerprints.join(save_step(clusters), "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the canonical row of each `find_near_duplicates` cluster, with all of its columns.

    If several rows share its id and text, only one is kept.
    """
    canonical = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    key_counts = canonical.groupBy("doc_id", "text_key").count()
    key_counts, metrics = materialize_with_metrics(
        save_step, key_counts, repeated="count_if(count > 1)"
    )
    result = join_to_documents(docs, key_counts, "inner")
    if metrics["repeated"]:
        window_spec = Window.partitionBy("doc.doc_id", text_key("doc.text")).orderBy(
            F.to_json("doc")
        )
        ranked = result.filter("count > 1").withColumn(
            "count", F.row_number().over(window_spec)
        )
        result = result.unionByName(ranked).filter("count = 1")
    return result.select("doc.*")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    equal_blocks: int = 4,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return each pair `low` < `high` of distinct `fingerprint` values within `max_distance`, once.

    Bits are split into `max_distance + equal_blocks` blocks. The defaults give 15 tables with keys
    of over 42 bits, which keeps random collisions rare among many billions of fingerprints. Buckets
    with more than `max_bucket_size` members are never self-joined.
    """
    max_bucket_size = max(max_bucket_size, 1 << max_distance)
    pending = fingerprints.select("fingerprint", F.lit(0).alias("table"))
    tables_to_split = {0: (ALL_BITS, [])}
    pair_dfs = []
    while tables_to_split:
        tables, child_ids = [], {}
        for parent_id, masks in tables_to_split.items():
            subtables = _subdivide(*masks, max_distance, equal_blocks)
            child_ids[parent_id] = list(
                range(len(tables), len(tables) + len(subtables))
            )
            tables += subtables
        free_masks = _typed_literal(
            [_to_signed_int64(mask) for mask, _ in tables], "array<bigint>"
        )
        prior_masks = _typed_literal(
            [[*map(_to_signed_int64, masks)] for _, masks in tables],
            "array<array<bigint>>",
        )
        subtables = _typed_literal(child_ids, "map<string, array<int>>")[
            F.col("table").cast("string")
        ]

        bucketed = pending.select(
            "fingerprint", F.explode(subtables).alias("table")
        ).withColumn(
            "cell",
            F.col("fingerprint").bitwiseAND(F.bitwise_not(free_masks[F.col("table")])),
        )
        bucket_sizes = bucketed.groupBy("table", "cell").count().filter("count > 1")
        candidates = save_step(
            bucketed.join(save_step(bucket_sizes), ["table", "cell"])
        )
        is_oversized = F.col("count") > max_bucket_size
        pair_dfs.append(
            _verify_candidate_pairs(
                candidates.filter(~is_oversized), prior_masks, max_distance
            )
        )
        pending = candidates.filter(is_oversized)
        # The table count depends only on the parameters, and a few levels exhaust all bits.
        tables_to_split = {
            i: tables[i]
            for (i,) in sorted(pending.select("table").distinct().collect())
        }
    return reduce(DataFrame.union, pair_dfs)


def _subdivide(
    free_mask: int, prior_masks: list[int], max_distance: int, equal_blocks: int
) -> list[tuple[int, list[int]]]:
    """Split a table, returning each subtable's free-bit mask and the masks of preceding tables."""
    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    num_blocks = min(max_distance + equal_blocks, len(bits))
    boundaries = [i * len(bits) // num_blocks for i in range(num_blocks + 1)]
    blocks = [sum(bits[start:end]) for start, end in pairwise(boundaries)]
    masks = [
        sum(free_blocks)
        for free_blocks in combinations(blocks, min(max_distance, num_blocks))
    ]
    return [(mask, prior_masks + masks[:i]) for i, mask in enumerate(masks)]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _typed_literal(value: list | dict, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _verify_candidate_pairs(
    candidates: DataFrame, prior_masks: Column, max_distance: int
) -> DataFrame:
    """Return each bucket's pairs within `max_distance`, except those an earlier table also finds."""
    low, high = (
        candidates.selectExpr("table", "cell", f"fingerprint AS {alias}")
        for alias in ("low", "high")
    )
    diff_bits = F.expr("low ^ high")
    is_new = F.forall(
        prior_masks[F.col("table")],
        lambda mask: diff_bits.bitwiseAND(mask) != diff_bits,
    )
    return (
        low.join(high, ["table", "cell"])
        .filter(
            F.expr(f"low < high AND bit_count(low ^ high) <= {max_distance}") & is_new
        )
        .select("low", "high")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting the bits set in over half the XXH64 shingle hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


@F.arrow_udf(LongType())
def _compute_fingerprints(texts: pa.Array, shingle_words: pa.Array) -> pa.Array:
    fingerprints = map(
        simhash, texts.cast(pa.binary()).to_pylist(), shingle_words.to_pylist()
    )
    return pa.array(fingerprints, pa.int64())
