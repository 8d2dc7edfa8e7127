"""Classify documents as toxic by how much better a toxic dictionary compresses them.

Each sliding window of a text is compressed with two zstandard dictionaries. A window's compression
gain is the number of bytes saved by the toxic dictionary. Logistic calibration maps the count and
fraction of windows that reach each gain threshold to the probability that the document is toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import prepare_session, select_texts, text_or_empty
from tillhouse.llm.toxic_dictionaries import (
    MIN_MATCH,
    normalize_texts,
    train_dictionaries,
)

# Keep windows short: a word repeated within a window is back-referenced and adds no further gain.
WINDOW_BYTES = 128
WINDOW_OVERLAP = 16
# Zstandard cannot match a window's trailing bytes, and its first match has extra overhead.
WINDOW_PADDING = bytes(16)
GAIN_THRESHOLDS = np.array([2, 3, 4, 6])
RIDGE_PENALTY = 0.1
# Fetch the sample in this many partitions, so only its normalized form is ever fully in memory.
SAMPLE_PARTS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic dictionaries (a few kilobytes each) and calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    coefficients: tuple[float, ...]

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = _extract_features(normalize_texts(texts), self.dictionaries)
                yield pa.array(_logistic(features @ self.coefficients))

        return predict_toxicity(text_or_empty(text_col))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in `labels_df` (`doc_id`, `toxic`).

    Whole texts are sampled by a hash of the id, up to `sample_rows` and `sample_bytes` per class.
    The model is calibrated to the toxic rate across all valid labels. Other label values are
    ignored, and identical texts are deduplicated. If either class has no texts, every document
    scores approximately the toxic rate. If there are no labels, every score is near 0.
    """
    labels_df = labels_df.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", "toxic"
    )
    label_counts = Counter(dict(labels_df.groupBy("toxic").count().collect()))
    nontoxic, toxic = _sample_training_texts(
        select_texts(docs_df), labels_df, sample_rows, sample_bytes
    )
    dictionaries = train_dictionaries(nontoxic, toxic)
    features = _extract_features([*nontoxic, *toxic], dictionaries)
    if nontoxic and toxic:
        is_toxic = np.arange(len(features)) >= len(nontoxic)
        weights = np.where(
            is_toxic, label_counts[1] / len(toxic), label_counts[0] / len(nontoxic)
        )
        coefficients = _calibrate(features, is_toxic, weights / weights.mean())
    else:
        coefficients = np.zeros(features.shape[1])
        coefficients[0] = np.log((label_counts[1] + 0.01) / (label_counts[0] + 1))
    return ToxicityModel(dictionaries, tuple(coefficients.tolist()))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row. Scores depend only on the text."""
    return select_texts(docs_df).select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns and duplicates."""
    prepare_session(docs_df.sparkSession)
    return docs_df.filter(model.score() < threshold)


def _sample_training_texts(
    texts_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list[bytes]]:
    """Sample non-toxic and toxic texts. Collect sizes first, then only texts within the limits."""
    hashed_df = labels_df.withColumn("draw", F.xxhash64("doc_id"))
    nontoxic_df, toxic_df = (
        hashed_df.filter(F.col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    sizes_df = (
        texts_df.join(F.broadcast(nontoxic_df.union(toxic_df)), "doc_id")
        .groupBy("toxic", "text_key", F.octet_length("text"))
        .agg(F.min("draw").alias("draw"))
        .orderBy("draw", "text_key", "toxic")
    )
    sampled_keys = ([], [])
    remaining_bytes = [max_bytes, max_bytes]
    for label, key, size, _ in sizes_df.take(2 * max_rows):
        if size <= remaining_bytes[label] and len(sampled_keys[label]) < max_rows:
            remaining_bytes[label] -= size
            sampled_keys[label].append(key)

    keys_table = pa.table(
        {"text_key": pa.array([*sampled_keys[0], *sampled_keys[1]], pa.int64())}
    )
    keys_df = F.broadcast(texts_df.sparkSession.createDataFrame(keys_table))
    sample_df = (
        texts_df.drop("doc_id").join(keys_df, "text_key", "left_semi").distinct()
    )
    rows = sample_df.coalesce(SAMPLE_PARTS).toLocalIterator()
    text_by_key = {key: normalize_texts(pa.array([text]))[0] for key, text in rows}
    return [text_by_key[key] for key in sampled_keys[0]], [
        text_by_key[key] for key in sampled_keys[1]
    ]


def _extract_features(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Build a feature matrix with one row per text.

    The features are an intercept, the log window count, and the log count and fraction of windows
    that reach each gain threshold.
    """
    compress_nontoxic, compress_toxic = (
        _create_compressor(content).compress for content in dictionaries
    )
    n_windows = np.zeros((len(texts), 1))
    n_hits = np.zeros((len(texts), len(GAIN_THRESHOLDS)))
    for i, text in enumerate(texts):
        starts = range(
            0, max(len(text) - WINDOW_OVERLAP, 1), WINDOW_BYTES - WINDOW_OVERLAP
        )
        windows = (
            text[start : start + WINDOW_BYTES] + WINDOW_PADDING for start in starts
        )
        gains = np.array(
            [
                len(compress_nontoxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )
        n_windows[i], n_hits[i] = len(gains), (gains[:, None] >= GAIN_THRESHOLDS).sum(0)
    return np.hstack(
        [
            np.ones_like(n_windows),
            np.log(n_windows),
            np.log1p(n_hits),
            n_hits / n_windows,
        ]
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # This strategy and target length disable literal compression, so only matches affect the size.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=MIN_MATCH,
        window_log=17,
        hash_log=17,
        chain_log=10,
        search_log=1,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a small ridge penalty using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    ridge = RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(60):
        predicted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (is_toxic - predicted)) - ridge @ coefficients
        )
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + ridge
        coefficients += np.linalg.solve(hessian, gradient) / 2
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
