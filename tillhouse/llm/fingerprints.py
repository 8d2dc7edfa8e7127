"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

A paragraph is a non-empty line, without normalization. SHAKE-128 hashes it to 512 16-bit lanes, and
a fingerprint is the lane-wise sum of these vectors modulo 2**16 (Bellare and Micciancio, 1997).
Fingerprints therefore depend on paragraph counts but not order, and an incremental update only
needs to hash the deleted and inserted paragraphs.

In the last 128 lanes each paragraph contributes +1 or -1. These lanes form a random projection of
the multiset, which `likeness` uses to estimate the similarity of two different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tillhouse.llm.arrays import flatten_utf8
from tillhouse.llm.runtime import prepare_session, select_texts

LANES = 512
SIGN_LANES = 128
PARAGRAPH_BATCH_SIZE = 4096


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a 1,024-byte `fingerprint` for each row.

    Text with no paragraphs, including null or empty text, has an all-zero fingerprint. Duplicate
    rows are preserved. Long documents are hashed in batches of `PARAGRAPH_BATCH_SIZE` lines.
    """
    return select_texts(docs).select("doc_id", fingerprint("text").alias("fingerprint"))


def combine_fingerprints(fingerprints: DataFrame, group_col: str) -> DataFrame:
    """Return the combined `fingerprint` for each value of `group_col`, including null.

    Equal results mean two sources or shards contain the same paragraphs, regardless of document
    boundaries. Each batch is pre-aggregated map-side, so skewed groups are not a bottleneck.
    """
    prepare_session(fingerprints.sparkSession)
    keyed_df = fingerprints.select(F.col(group_col).alias("owner"), "fingerprint")
    schema = (
        f"owner {keyed_df.schema['owner'].dataType.simpleString()}, lanes array<int>"
    )
    lane_sums = (
        keyed_df.mapInArrow(_sum_batches, schema)
        .selectExpr("owner", "posexplode(lanes) AS (lane, total)")
        .groupBy("owner", "lane")
        .agg(F.expr("lpad(hex(sum(total) % 65536), 4, '0') AS digits"))
    )
    sorted_hex_lanes = "sort_array(collect_list(struct(lane, digits))).digits"
    fingerprint_col = F.expr(f"unhex(array_join({sorted_hex_lanes}, ''))")
    return (
        lane_sums.groupBy("owner").agg(fingerprint_col).toDF(group_col, "fingerprint")
    )


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each value in a text column."""
    return _to_bytes(_hash_texts(texts))


@F.arrow_udf(BinaryType())
def amend(fingerprints: pa.Array, deleted: pa.Array, inserted: pa.Array) -> pa.Array:
    """Update a fingerprint column by subtracting `deleted` paragraphs and adding `inserted` ones.

    The rest of the document is not needed. A null fingerprint is treated as zero.
    """
    return _to_bytes(
        _to_lanes(fingerprints) - _hash_texts(deleted) + _hash_texts(inserted)
    )


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Score the similarity of two fingerprint columns, from 0 (unrelated) to 1 (only if equal).

    Estimates the cosine similarity of the paragraph counts, with a standard error of at most 0.09.
    """
    left_lanes = _to_lanes(left)
    right_lanes = _to_lanes(right)
    a, b = (
        lanes[:, -SIGN_LANES:].astype(np.int16).astype(float)
        for lanes in (left_lanes, right_lanes)
    )
    cosine = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)).clip(min=1)
    is_equal = (left_lanes == right_lanes).all(1)
    return pa.array(np.where(is_equal, 1.0, cosine.clip(0, 1 - 1 / LANES)))


def _hash_texts(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), np.uint16)
    for doc_sum, text in zip(sums, texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        lines = text.split(b"\n")
        for start in range(0, len(lines), PARAGRAPH_BATCH_SIZE):
            paragraphs = filter(None, lines[start : start + PARAGRAPH_BATCH_SIZE])
            digests = b"".join(
                [shake_128(paragraph).digest(2 * LANES) for paragraph in paragraphs]
            )
            vectors = np.frombuffer(digests, ">u2").reshape(-1, LANES).astype(np.uint16)
            vectors[:, -SIGN_LANES:] = (vectors[:, -SIGN_LANES:] & 2) - 1
            doc_sum += vectors.sum(0, np.uint16)
    return sums


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["owner"].dictionary_encode(null_encoding="encode")
        sums = np.zeros((len(groups.dictionary), LANES), np.uint16)
        np.add.at(sums, groups.indices.to_numpy(), _to_lanes(batch["fingerprint"]))
        lanes = pa.array(list(sums.astype(np.int32)), pa.list_(pa.int32()))
        yield pa.record_batch({"owner": groups.dictionary, "lanes": lanes})


def _to_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = flatten_utf8(fingerprints.fill_null(bytes(2 * LANES)))
    return data.view(">u2").reshape(len(fingerprints), LANES).astype(np.uint16)


def _to_bytes(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes.astype(">u2")], pa.binary())
