"""Filter out documents that are too short, too repetitive, or perplexity outliers in their language.

Gibberish and text in another language have high perplexity. Keyword-stuffed or templated text has
low perplexity. The model and the bounds are both fitted on the documents being evaluated. Texts are
deduplicated per language first, since a large group of duplicates would skew the bounds.

Perplexity is per word (a run of letters), not per byte. A model of the whole corpus also learns its
noise, and per byte, runs of predictable symbols would dilute the loss that they add.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ngram_model import (
    MAX_BROADCAST_ENTRIES,
    NgramWeightTable,
    language_key,
    train_model,
)
from tillhouse.llm.runtime import join_to_documents, save_step, select_texts
from tillhouse.llm.text_statistics import (
    STATISTICS,
    count_letter_runs,
    compute_text_statistics,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Quartiles come from a histogram of log-perplexities rounded to this many decimals.
HISTOGRAM_DECIMALS = 3


def evaluate_quality(
    docs: DataFrame,
    order: int = 5,
    iqr_multipliers: tuple[float, float] = (5.0, 5.0),
    min_ratio: float = 4.0,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Evaluate the quality of each document. Requires `lang` in addition to the id and text.

    Output columns are `doc_id`, the counts from `compute_text_statistics`, `base_failed` (fewer than
    50 words, or over half of them repeated), `kept`, `lang`, `log_perplexity`, `lowest`, `highest`
    and `text_key`. A row is kept if it passes the base rules and is within the inclusive perplexity
    bounds. See `compute_perplexity_bounds` for `iqr_multipliers` and `min_ratio`.

    A null or empty text has zero counts and fails. A null language is treated as its own language.
    Duplicates count once in training but are all evaluated. Long texts are scored in full, in chunks.
    """
    language = F.col("lang").cast("string")
    texts = select_texts(
        docs, language.alias("lang"), language_key(language).alias("lang_key")
    )
    stats_ddl = ", ".join(f"{name} bigint" for name in STATISTICS)
    schema = f"doc_id bigint, text_key bigint, lang string, {stats_ddl}, log_perplexity double"
    model = train_model(_deduplicate_texts(texts), order)
    scored = model.apply(texts, _score_batch, schema, broadcast_entries)
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored = save_step(scored.withColumn("base_failed", F.expr(failed_expr)))

    passed = scored.filter("NOT base_failed").select(
        "lang", "text_key", "log_perplexity"
    )
    bounds = save_step(
        compute_perplexity_bounds(passed.distinct(), iqr_multipliers, min_ratio)
    )
    bounds = bounds.withColumnRenamed("lang", "band_lang")
    return scored.join(bounds, F.expr("lang <=> band_lang"), "left").selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "NOT base_failed AND log_perplexity BETWEEN lowest AND highest AS kept",
        "lang",
        "log_perplexity",
        "lowest",
        "highest",
        "text_key",
    )


def compute_perplexity_bounds(
    scored: DataFrame, iqr_multipliers: tuple[float, float], min_ratio: float
) -> DataFrame:
    """Compute the `lowest` and `highest` acceptable `log_perplexity` for each `lang`.

    The bounds are Tukey fences: `iqr_multipliers` times the interquartile range below Q1 and above
    Q3, and at least a factor of `min_ratio` from the median perplexity. Unlike fixed percentiles,
    they reject only outliers, so a clean corpus loses almost nothing.
    """
    histogram_bin = F.round("log_perplexity", HISTOGRAM_DECIMALS).alias("level")
    quartiles = (
        scored.groupBy("lang", histogram_bin)
        .count()
        .groupBy("lang")
        .agg(
            F.percentile("level", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles")
        )
    )
    q1, median, q3 = (F.col("quartiles")[n] for n in range(3))
    lower_margin, upper_margin = (
        multiplier * (q3 - q1) for multiplier in iqr_multipliers
    )
    return quartiles.select(
        "lang",
        F.least(q1 - lower_margin, median - math.log(min_ratio)).alias("lowest"),
        F.greatest(q3 + upper_margin, median + math.log(min_ratio)).alias("highest"),
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all of their columns.

    If the same id and text appear under several languages, all are dropped when any one fails.
    """
    rejected = (
        evaluate_quality(docs, **options)
        .filter("NOT kept")
        .select("doc_id", "text_key")
    )
    return join_to_documents(docs, rejected.distinct(), "left_anti").select("doc.*")


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate `text` per `lang_key`. Only texts with a duplicate key are compared in full."""
    key_cols = ["lang_key", "text_key"]
    duplicate_keys = save_step(
        texts.groupBy(key_cols).count().filter("count > 1").select(key_cols)
    )
    unique_texts, duplicate_texts = (
        texts.join(duplicate_keys, key_cols, how).select("lang_key", "text")
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(duplicate_texts.distinct())


def _score_batch(batch: pa.RecordBatch, model: NgramWeightTable) -> pa.RecordBatch:
    key_cols = {name: batch[name] for name in ("doc_id", "text_key", "lang")}
    stats = compute_text_statistics(batch["text"])
    log_perplexity = model.surprise(batch) / (count_letter_runs(batch["text"]) + 1)
    return pa.record_batch(key_cols | stats | {"log_perplexity": log_perplexity})
