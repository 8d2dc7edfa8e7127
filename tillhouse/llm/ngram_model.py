"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) for each language of a corpus.

Tokens are UTF-8 bytes, so no vocabulary is needed, any script works, and an n-gram fits in one
integer whose context and suffix are extracted with a shift and a mask. Spark counts and smooths all
n-grams without pruning. The model is stored as arrays of sorted 64-bit hashes with one weight each.

A context's weight is the logarithm of its backoff. An n-gram's weight is its log-probability gain
over the backoff estimate. A token's log-probability is thus a sum over the matching hashes, and
since weights are fixed-point integers, the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    chunk_batches,
    sliding_uint64,
    flatten_utf8,
    factorize,
    segment_sums,
)
from tillhouse.llm.runtime import save_and_count, save_step

# Two bytes that UTF-8 never uses mark the start and the end of a text.
BEGIN, END = 0xFE, 0xFF
WEIGHT_SCALE = 1 << 23
UNIFORM_WEIGHT = round(-math.log(256) * WEIGHT_SCALE)
NGRAM, CONTEXT = 0, 1
# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = "array(0.5D, 1.0D, 1.5D)"

TOKENS_AT_ONCE = 1 << 21
ENTRIES_PER_ARRAY = 1 << 14
MAX_BROADCAST_ENTRIES = 1 << 23
GROUP_BYTES = 32 << 20

# The seed of Spark's `xxhash64`, and the five primes of XXH64.
SPARK_SEED = 42
PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@dataclass(frozen=True)
class NgramWeightTable:
    """In-memory lookup table for the full model, or the subset needed by a group of texts."""

    order: int
    hashes: np.ndarray
    weights: np.ndarray

    def surprise(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each `text`'s negative log-likelihood, including END, under its language's model."""
        totals = np.zeros(len(batch), np.int64)
        for lang_key, row_indices, ngrams, offsets in _iter_ngrams(batch, self.order):
            totals[row_indices] += segment_sums(
                self._log_probabilities(lang_key, ngrams), offsets
            )
        return -totals / WEIGHT_SCALE

    def _log_probabilities(self, lang_key: int, ngrams: np.ndarray) -> np.ndarray:
        log_probs = UNIFORM_WEIGHT
        for codes, hashes in reversed(
            list(_suffix_hashes(lang_key, ngrams, self.order))
        ):
            log_probs = (log_probs + sum(map(self._look_up, hashes)))[codes]
        return log_probs

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int32)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.weights[indices], 0)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `arrays` has a row of sorted `hashes` and `weights` per hash range `part`."""

    order: int
    arrays: DataFrame
    entries: int

    def apply(
        self,
        texts: DataFrame,
        score_fn: Callable[[pa.RecordBatch, NgramWeightTable], pa.RecordBatch],
        schema: str,
        broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Call `score_fn` on each batch of texts, with a weight table that covers the batch.

        A model of up to `broadcast_entries` (12 bytes each) is broadcast. A larger one stays
        distributed, and each bucket of texts fetches its weights by a join. Results are identical.
        """
        if self.entries > broadcast_entries:
            return self._apply_in_groups(texts, score_fn, schema)
        broadcast_table = texts.sparkSession.sparkContext.broadcast(self._whole())
        pa.default_memory_pool().release_unused()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                score_fn(batch, broadcast_table.value)
                for batch in chunk_batches(batches)
            )

        return texts.mapInArrow(score_partition, schema)

    def _whole(self) -> NgramWeightTable:
        parts = self.arrays.toArrow()
        hashes = np.empty(self.entries, np.int64)
        weights = np.empty(self.entries, np.int32)
        start = 0
        for row in np.argsort(parts["part"].to_numpy()):
            end = start + len(parts["hashes"][row])
            hashes[start:end] = parts["hashes"][row].values
            weights[start:end] = parts["weights"][row].values
            start = end
        return NgramWeightTable(self.order, hashes, weights)

    def _apply_in_groups(
        self, texts: DataFrame, score_fn: Callable, schema: str
    ) -> DataFrame:
        order = self.order

        def collect_lookup_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hashes = np.zeros(0, np.int64)
            for batch in chunk_batches(batches):
                for lang_key, _, ngrams, _ in _iter_ngrams(batch, order):
                    levels = _suffix_hashes(lang_key, ngrams, order)
                    new_hashes = [part for _, parts in levels for part in parts]
                    _, hashes = factorize(np.concatenate([hashes, *new_hashes]))
            yield pa.record_batch(
                {"lot": pa.repeat(batch["lot"][0], len(hashes)), "hash": hashes}
            )

        def score_group(group: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("hash")
            weight_table = NgramWeightTable(
                order, entries["hash"].to_numpy(), entries["weight"].to_numpy()
            )
            scores = [
                score_fn(batch, weight_table)
                for batch in chunk_batches(group.to_batches())
            ]
            return pa.Table.from_batches(scores).append_column("count", group["count"])

        total_bytes = texts.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
        bucket = F.pmod(
            F.xxhash64("doc_id", "text_key"), F.lit(total_bytes // GROUP_BYTES + 1)
        )
        # Duplicate rows would all hash to one bucket and skew it, so count them and score them once.
        bucketed = texts.groupBy(*texts.columns).count().withColumn("lot", bucket)
        weights = self.arrays.selectExpr(
            "inline(arrays_zip(hashes, weights)) AS (hash, weight)"
        )
        lookup_keys = bucketed.groupBy("lot").applyInArrow(
            collect_lookup_keys, "lot bigint, hash bigint"
        )
        bucket_weights = lookup_keys.join(weights, "hash")
        cogrouped = bucketed.groupBy("lot").cogroup(bucket_weights.groupBy("lot"))
        scored = cogrouped.applyInArrow(score_group, f"{schema}, count bigint")
        return scored.withColumn("count", F.expr("explode(sequence(1, count))")).drop(
            "count"
        )


def language_key(lang: Column | str = "lang") -> Column:
    """Return the hash seed for a language. A null language is treated as a separate language."""
    return F.xxhash64(lang)


def train_model(texts: DataFrame, order: int = 5) -> NgramModel:
    """Train an n-gram model of order 1 to 7 on `text`, separately for each `lang_key`."""
    if not 1 <= order <= 7:
        raise ValueError("The order must be between 1 and 7")
    counts, num_ngrams = save_and_count(_adjusted_counts(texts, order))
    entries = _interpolate_weights(save_step(_apply_discounts(counts)), order)
    prefix_bits = max((num_ngrams // ENTRIES_PER_ARRAY).bit_length(), 10)
    arrays = save_step(
        entries.groupBy(F.shiftright("hash", 64 - prefix_bits).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("hash", "weight"))).alias("entries"))
        .selectExpr("part", "entries.hash AS hashes", "entries.weight AS weights")
    )
    return NgramModel(
        order, arrays, arrays.agg(F.sum(F.size("weights"))).first()[0] or 0
    )


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney adjusted `count` of each `ngram` of each length `n`.

    Highest-order n-grams and those that start a text use their raw count. All others use their
    continuation count: the number of distinct preceding tokens.
    """
    raw_counts = (
        texts.select("lang_key", "text")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang_key bigint, ngram bigint, seen bigint",
        )
        .groupBy("lang_key", "ngram")
        .agg(F.sum("seen").alias("seen"))
    )
    left_extensions = (
        raw_counts.withColumn("n", F.explode(F.lit(list(range(1, order + 1)))))
        .groupBy(
            "lang_key", "n", F.expr(f"{_ngram_suffix('least(n + 1, 7)')} AS ngram")
        )
        .agg(F.sum("seen").alias("seen"))
    )
    starts_text = f"shiftright(ngram, 8 * (n - 1)) = {BEGIN}"
    return (
        left_extensions.groupBy(
            "lang_key", "n", F.expr(f"{_ngram_suffix('n')} AS ngram")
        )
        .agg(F.sum("seen").alias("seen"), F.count("*").alias("after"))
        .selectExpr(
            "lang_key",
            "n",
            "ngram",
            f"if(n = {order} OR {starts_text}, seen, after) AS count",
        )
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's `backoff` weight."""
    counts_of_counts = F.array(
        *(F.count_if(F.col("count") == k).cast("double") for k in (1, 2, 3, 4))
    )
    estimates = """transform(
        sequence(1, 3), k -> k - try_divide((k + 1) * t[0] * t[k], (t[0] + 2 * t[1]) * t[k - 1]))"""
    is_valid = "forall(sequence(1, 3), k -> d[k - 1] > 0 AND d[k - 1] < k)"
    discounts = (
        counts.groupBy("lang_key", "n")
        .agg(counts_of_counts.alias("t"))
        .withColumn("d", F.expr(estimates))
        .selectExpr(
            "lang_key", "n", f"if({is_valid}, d, {FALLBACK_DISCOUNTS}) AS discounts"
        )
    )
    # Window partitions stay small because a context has at most 256 n-grams.
    context_window = Window.partitionBy("lang_key", "n", F.shiftright("ngram", 8))
    discount = F.expr("discounts[cast(least(count, 3) AS int) - 1]")
    total = F.sum("count").over(context_window)
    frequencies = (
        F.count_if(F.least("count", F.lit(3)) == k + 1).over(context_window)
        for k in range(3)
    )
    backoff_mass = sum(
        F.col("discounts")[k] * freq for k, freq in enumerate(frequencies)
    )
    return counts.join(save_step(discounts), ["lang_key", "n"]).select(
        "lang_key",
        "n",
        "ngram",
        ((F.col("count") - discount) / total).alias("own"),
        (backoff_mass / total).alias("backoff"),
        (F.col("ngram") == F.min("ngram").over(context_window)).alias("leads_context"),
    )


def _interpolate_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Compute the `hash` and `weight` of every n-gram and context, interpolating from unigrams up."""
    levels = [discounted.filter("n = 1").withColumn("lower", F.lit(1 / 256))]
    for n in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "lang_key", "ngram AS suffix", "own + backoff * lower AS lower"
        )
        level = discounted.filter(F.col("n") == n).withColumn(
            "suffix", F.expr(_ngram_suffix(n - 1))
        )
        levels.append(level.join(lower_order, ["lang_key", "suffix"]).drop("suffix"))

    def build_entry_exprs(tokens_expr: str, kind: int, log_expr: str) -> list[str]:
        return [
            f"xxhash64(lang_key, shiftleft(bigint(2 * n + {kind}), 56) | {tokens_expr}) AS hash",
            f"int(rint({log_expr} * {WEIGHT_SCALE})) AS weight",
        ]

    ngrams = reduce(DataFrame.unionByName, levels)
    return ngrams.selectExpr(
        build_entry_exprs("ngram", NGRAM, "log1p(own / (backoff * lower))")
    ).union(
        discounted.filter("leads_context").selectExpr(
            build_entry_exprs("shiftright(ngram, 8)", CONTEXT, "ln(backoff)")
        )
    )


def _ngram_suffix(num_tokens: int | str) -> str:
    return f"(ngram & (shiftleft(1L, 8 * ({num_tokens})) - 1))"


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts across batches in a bounded buffer to shuffle fewer rows."""
    pending: dict[int, list[pa.StructArray]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            lang_key, partial_counts = pending.popitem()
            values, counts = pa.concat_arrays(partial_counts).flatten()
            codes, ngrams = factorize(values.to_numpy().view(np.int64))
            totals = np.bincount(codes, counts.to_numpy()).astype(np.int64)
            lang_keys = np.full(len(ngrams), lang_key)
            yield pa.record_batch(
                {"lang_key": lang_keys, "ngram": ngrams, "seen": totals}
            )

    num_pending = 0
    for batch in chunk_batches(batches):
        for lang_key, _, ngrams, _ in _iter_ngrams(batch, order):
            pending[lang_key].append(pc.value_counts(ngrams))
            num_pending += len(pending[lang_key][-1])
            if num_pending > TOKENS_AT_ONCE:
                num_pending = 0
                yield from flush()
    yield from flush()


def _iter_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each token, in bounded chunks of one language each.

    Each item holds the language key, its row indices, the n-grams and the row offsets in the chunk.
    """
    lang_keys = batch["lang_key"].to_numpy()
    for lang_key in np.unique(lang_keys):
        row_indices = np.flatnonzero(lang_keys == lang_key)
        texts = batch["text"].take(row_indices).cast(pa.binary())
        padding = bytes([BEGIN] * (order - 1))
        data, offsets = flatten_utf8(
            pc.binary_join_element_wise(padding, texts, bytes([END]), b"")
        )
        offsets = offsets - len(padding) * np.arange(len(offsets))
        for start in range(0, len(data) - len(padding), TOKENS_AT_ONCE):
            chunk = data[start : start + TOKENS_AT_ONCE + len(padding)]
            is_token = chunk[len(padding) :] != BEGIN
            ngrams = sliding_uint64(chunk)[: len(is_token)][is_token] >> (
                64 - 8 * order
            )
            yield lang_key, row_indices, ngrams, offsets.clip(0, len(ngrams))
            offsets = offsets - len(ngrams)


def _suffix_hashes(
    lang_key: int, ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the hashes of the distinct suffixes and their contexts, from the highest order down.

    Each level includes codes that map every n-gram of the previous level to its index in this one.
    """
    seed = _xxhash64(np.array([lang_key]).view(np.uint64), SPARK_SEED).view(np.uint64)
    for n in range(order, 0, -1):
        codes, ngrams = factorize(ngrams if n == order else ngrams & ((1 << 8 * n) - 1))
        tagged = ngrams | (2 * n + NGRAM) << 56, ngrams >> 8 | (2 * n + CONTEXT) << 56
        yield codes, [_xxhash64(values, seed) for values in tagged]


def _xxhash64(values: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Compute XXH64 of each eight-byte value, matching Spark's `xxhash64` for a long."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    initial = seed + PRIMES[4] + 8
    state = (
        rotate_left(initial ^ rotate_left(values * PRIMES[1], 31) * PRIMES[0], 27)
        * PRIMES[0]
        + PRIMES[3]
    )
    state = (state ^ state >> 33) * PRIMES[1]
    state = (state ^ state >> 29) * PRIMES[2]
    return (state ^ state >> 32).view(np.int64)
