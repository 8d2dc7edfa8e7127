"""Find and remove every repeated byte window in a corpus using a distributed suffix sort.

Suffixes are MSD radix sorted, to a depth of one window length:

1. The first digit is the window's anchor (see `iter_anchor_runs`). Spark counts the anchors, and
   suffixes with a unique anchor are pruned without shuffling any text.
2. The remaining suffixes are bucketed by anchor. Consecutive suffixes are shuffled as one text
   segment, and each task deduplicates its segments before the shuffle.
3. A bucket that is too large for one task is split by a further digit, and the resulting segments
   are deduplicated again. A second split leaves single windows, so no bucket stays oversized.
4. Within a task, `find_tied_suffixes` sorts each bucket by the raw bytes.

Hashes are only used for bucketing. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tillhouse.llm.arrays import (
    chunk_batches,
    flatten_utf8,
    parent_indices,
    local_indices,
    run_start_mask,
)
from tillhouse.llm.runtime import (
    join_to_documents,
    save_and_count,
    save_step,
    select_texts,
    text_or_empty,
)
from tillhouse.llm.suffix_sort import iter_anchor_runs, find_tied_suffixes

WINDOW_BYTES = 200
BUCKET_SEGMENTS = 2048
SEGMENT_CACHE_SIZE = 1 << 16

# A match covers `windows` consecutive windows starting at byte offset `start`.
MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_key", "start", "windows"], pa.int64())
)
MATCH_DDL = "doc_id bigint, text_key bigint, start bigint, windows bigint"
# A null `content` marks a segment that is already a confirmed duplicate.
SEGMENT_SCHEMA = pa.schema(
    [
        *MATCH_SCHEMA,
        ("bucket", pa.int64()),
        ("anchor_at", pa.int64()),
        ("content", pa.binary()),
    ]
)
SEGMENT_DDL = f"{MATCH_DDL}, bucket bigint, anchor_at bigint, content binary"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return `doc_id`, `text_key` and `spans` for each document that contains repeated bytes.

    A byte is repeated if it lies in a `window` of UTF-8 bytes that also occurs at another position,
    in the same document or another. `spans` lists the maximal runs of such bytes in order, each
    with a `start` and exclusive `end`. No task sorts a bucket of over `bucket_segments` segments.
    """
    segments = save_step(_candidate_segments(select_texts(docs), window))
    match_dfs = [segments.filter("content IS NULL")]
    pending = segments.filter("content IS NOT NULL")
    sortable_dfs = []
    for band_width in (math.isqrt(window), 1):
        bucket_sizes = pending.groupBy("bucket").count()
        skewed_buckets, num_skewed = save_and_count(
            bucket_sizes.filter(F.col("count") > bucket_segments)
        )
        if not num_skewed:
            break
        sortable_dfs.append(pending.join(skewed_buckets, "bucket", "left_anti"))
        skewed_segments = pending.join(skewed_buckets, "bucket", "left_semi")
        subsegments = save_step(_split_buckets(skewed_segments, window, band_width))
        metadata = F.struct(
            *(name for name in subsegments.columns if name != "content")
        )
        deduped = subsegments.groupBy("content").agg(
            F.count("*").alias("n"), F.min(metadata).alias("one")
        )
        deduped = save_step(deduped)
        match_dfs.append(
            subsegments.join(deduped.filter("n > 1"), "content", "left_semi")
        )
        pending = deduped.select("one.*", "content")
    match_dfs.append(
        _find_repeats_in_buckets(
            reduce(DataFrame.unionByName, sortable_dfs, pending), window
        )
    )
    matches = reduce(
        DataFrame.union, (df.select(MATCH_SCHEMA.names) for df in match_dfs)
    )
    return save_step(_merge_spans(matches, window))


def cut_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return each row as a `doc` struct, with its repeated `spans` and remaining bytes in `kept`.

    All occurrences are removed, including the first, so duplicate rows lose their entire text. A
    text that is null, empty or shorter than a window has no spans.
    """
    annotated = _with_spans(docs, find_repeated_spans(docs, window, bucket_segments))
    return annotated.withColumn(
        "kept", _remove_spans_as_bytes(text_or_empty("doc.text"), "spans")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated spans from `text`, leaving all other columns unchanged.

    Characters partially covered by a span are also removed. Texts without spans, including nulls,
    are unchanged. A document is dropped if removing its spans leaves nothing but whitespace.
    """
    annotated = _with_spans(docs, find_repeated_spans(docs, window))
    cleaned = annotated.withColumn("rest", _remove_spans_as_text("doc.text", "spans"))
    filtered = cleaned.filter(r"size(spans) = 0 OR rest RLIKE r'\S'")
    updated_doc = F.col("doc").withField("text", F.col("rest")).alias("doc")
    return filtered.select(updated_doc).select("doc.*")


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return join_to_documents(docs, spans, "left").selectExpr(
        "doc", "coalesce(spans, array()) AS spans"
    )


def _candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus."""
    # Group anchors by both id and text, since neither is guaranteed to be unique.
    texts = texts.withColumn("owner", F.xxhash64("doc_id", "text_key"))
    anchors = save_step(
        texts.select("owner", "text").mapInArrow(
            partial(_list_anchors, window=window),
            "owner bigint, anchor bigint, runs bigint",
        )
    )
    repeated_anchors = (
        anchors.groupBy("anchor").agg(F.sum("runs").alias("runs")).filter("runs > 1")
    )
    anchors_by_doc = save_step(
        anchors.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("owner")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    candidates = texts.join(anchors_by_doc, "owner")
    return candidates.mapInArrow(partial(_extract_segments, window=window), SEGMENT_DDL)


def _split_buckets(segments: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split segments into bands by anchor offset, and rebucket on the bytes a band's windows share.

    Identical windows have the same anchor offset, so they still land in the same bucket.
    """
    min_offset_sql = "(anchor_at - windows + 1)"
    banded = segments.withColumn(
        "low",
        F.expr(
            f"explode(sequence({min_offset_sql} DIV {band_width} * {band_width}, anchor_at, {band_width}))"
        ),
    ).withColumns(
        {
            "first": F.expr(f"greatest(anchor_at - low - {band_width - 1}, 0)"),
            "last": F.expr("least(anchor_at - low, windows - 1)"),
            "core": F.expr(
                f"substring(content, int(anchor_at - low) + 1, {window - band_width + 1})"
            ),
        }
    )
    return banded.selectExpr(
        "doc_id",
        "text_key",
        "start + first AS start",
        "last - first + 1 AS windows",
        "xxhash64(bucket, low, core) AS bucket",
        "anchor_at - first AS anchor_at",
        f"substring(content, int(first) + 1, int(last - first) + {window}) AS content",
    )


def _find_repeats_in_buckets(segments: DataFrame, window: int) -> DataFrame:
    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        partial(_find_duplicate_windows, window=window), MATCH_DDL
    )


def _merge_spans(matches: DataFrame, window: int) -> DataFrame:
    """Merge overlapping and adjacent windows into maximal spans."""
    doc_keys = ["doc_id", "text_key"]
    end = F.expr(f"start + max(windows) + {window - 1} AS end")
    spans = matches.groupBy(*doc_keys, "start").agg(end)
    window_spec = Window.partitionBy(*doc_keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*doc_keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*doc_keys)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _list_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        for runs in iter_anchor_runs(*flatten_utf8(batch["text"]), window):
            # Run-length encode: text with a short period yields the same anchor many times in a row.
            run_starts = np.flatnonzero(
                run_start_mask(runs.anchor) | run_start_mask(runs.row)
            )
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(runs.row[run_starts]),
                    "anchor": runs.anchor[run_starts],
                    "runs": np.diff(run_starts, append=len(runs.row)),
                }
            )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # Maps each segment to its first location, or to None once that is also emitted as a duplicate.
    first_seen: dict[bytes, tuple | None] = {}
    for batch in chunk_batches(batches):
        data, offsets = flatten_utf8(batch["text"])
        anchors = np.sort(batch["anchors"].flatten().to_numpy())
        doc_keys = list(zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()))
        for runs in iter_anchor_runs(data, offsets, window):
            if len(first_seen) > SEGMENT_CACHE_SIZE:
                first_seen.clear()
            is_candidate = (
                anchors[np.searchsorted(anchors, runs.anchor) % len(anchors)]
                == runs.anchor
            )
            columns = (
                column[is_candidate].tolist() for column in (*runs, offsets[runs.row])
            )
            rows = []
            for row, start, num_windows, anchor_at, anchor, text_start in zip(*columns):
                location = (*doc_keys[row], start - text_start, num_windows)
                content = data[start : start + num_windows + window - 1].tobytes()
                if content in first_seen:
                    rows += [
                        (*loc, None, None, None)
                        for loc in (first_seen[content], location)
                        if loc
                    ]
                    first_seen[content] = None
                else:
                    rows.append((*location, anchor, anchor_at, content))
                    first_seen[content] = location
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=SEGMENT_SCHEMA)


def _find_duplicate_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches):
        data, offsets = flatten_utf8(segments["content"])
        window_counts = segments["windows"].to_numpy()
        segment_idx = parent_indices(window_counts)
        window_idx = local_indices(window_counts)
        bucket_idx = np.cumsum(run_start_mask(segments["bucket"].to_numpy()))
        groups = (bucket_idx * window + segments["anchor_at"].to_numpy())[
            segment_idx
        ] - window_idx
        tied = np.flatnonzero(
            find_tied_suffixes(data, offsets[segment_idx] + window_idx, groups, window)
        )

        run_starts = np.flatnonzero(
            run_start_mask(tied - np.arange(len(tied)))
            | run_start_mask(segment_idx[tied])
        )
        source = segments.select(MATCH_SCHEMA.names).take(segment_idx[tied[run_starts]])
        start = source["start"].to_numpy() + window_idx[tied[run_starts]]
        run_lengths = np.diff(run_starts, append=len(tied))
        yield pa.record_batch(
            [source["doc_id"], source["text_key"], start, run_lengths],
            schema=MATCH_SCHEMA,
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into small batches, without splitting any bucket."""
    remainder = []
    for batch in batches:
        for start in range(0, len(batch), BUCKET_SEGMENTS):
            rows = pa.concat_batches([*remainder, batch.slice(start, BUCKET_SEGMENTS)])
            last_bucket_start = np.flatnonzero(
                run_start_mask(rows["bucket"].to_numpy())
            )[-1]
            remainder = [rows.slice(last_bucket_start)]
            if last_bucket_start:
                yield rows.slice(0, last_bucket_start)
    yield from remainder


def _slice_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


@F.arrow_udf(BinaryType())
def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    fragments = map(
        _slice_outside_spans, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
    )
    return pa.array(map(b"".join, fragments), pa.binary())


@F.arrow_udf(StringType())
def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes | None, text_spans: list[dict]) -> str | None:
        if text is None:
            return None
        return "".join(
            fragment.decode(errors="ignore")
            for fragment in _slice_outside_spans(text, text_spans)
        )

    return pa.array(
        map(remove_spans, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()),
        pa.string(),
    )
