"""Train the contents of two zstandard dictionaries, one on toxic and one on non-toxic texts.

Zstandard's built-in trainer selects the most frequent segments in its samples. Both classes share
the same common words, so dictionaries trained that way differ mostly by noise. Segment selection
here is contrastive instead: a segment must be frequent in one class and rare in the other.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The separator is wide enough that even a short word produces a match worth encoding.
WORD_SEPARATOR = b"   "
MIN_MATCH = 7
STEM_BYTES = MIN_MATCH - len(WORD_SEPARATOR)
# Bytes at the very start or end of a dictionary cannot be matched.
PADDING = b"\1" * 8
MAX_SEGMENT_BYTES = 32
MAX_SEGMENTS = 1024
# Minimum ratio of a segment's frequency in toxic text to its frequency in non-toxic text.
MIN_CONTRAST = 12
# Minimum additional coverage a segment must provide, as a fraction of the toxic texts.
MIN_COVERAGE = 0.003
HARD_NEGATIVES_PER_MATCH = 2

PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, strip ASCII punctuation and delimit words with `WORD_SEPARATOR`."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    tokenized = (text.translate(PUNCTUATION_TO_SPACE).split() for text in lowercased)
    return [WORD_SEPARATOR.join([b"", *words, b""]) for words in tokenized]


def train_dictionaries(
    nontoxic_texts: Sequence[bytes], toxic_texts: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Build the non-toxic and toxic dictionary contents from the output of `normalize_texts`.

    The non-toxic dictionary contains hard negatives: non-toxic words that partially match a toxic
    segment. The toxic dictionary contains the same words at the same offsets, so they compress
    equally well with either, followed by the toxic segments.
    """
    nontoxic_freqs = _document_frequencies(nontoxic_texts)
    toxic_freqs = _document_frequencies(toxic_texts)
    segments = _select_covering_segments(
        toxic_texts, _rank_discriminative_segments(nontoxic_freqs, toxic_freqs)
    )
    shared_content = b"\2".join(
        [PADDING, *_find_hard_negatives(nontoxic_freqs, segments), b""]
    )
    # Among identical prefixes, zstandard matches the last one aligned to a multiple of three bytes.
    # Put the toxic segments last, with the best at the end, and repeat them at all three alignments.
    segment_block = b"\1".join([*reversed(segments), b""])
    toxic_content = (segment_block + b"\1" * ((1 - len(segment_block)) % 3)) * 3
    return (
        shared_content + b"\1" * len(toxic_content) + PADDING,
        shared_content + toxic_content + PADDING,
    )


def _document_frequencies(texts: Sequence[bytes]) -> Counter[bytes]:
    counts = Counter()
    for text in texts:
        counts.update(dict.fromkeys(text.split()).keys())
    return counts


def _word_prefixes(word: bytes) -> list[bytes]:
    """Return the prefixes long enough to match, plus the whole word with both separators."""
    padded = WORD_SEPARATOR + word
    prefixes = [
        padded[:end]
        for end in range(MIN_MATCH, min(len(padded), MAX_SEGMENT_BYTES) + 1)
    ]
    return prefixes + [padded + WORD_SEPARATOR] * (len(padded) <= MAX_SEGMENT_BYTES)


def _rank_discriminative_segments(
    nontoxic_freqs: Counter[bytes], toxic_freqs: Counter[bytes]
) -> list[bytes]:
    """Rank segments significantly overrepresented in toxic text by descending likelihood ratio."""
    if not nontoxic_freqs or not toxic_freqs:
        return []
    total = nontoxic_freqs.total() + toxic_freqs.total()
    toxic_prior = toxic_freqs.total() / total
    # Raise the threshold with corpus size, since more words produce more false positives.
    min_log_ratio = 0.8 * math.log(total)
    scored_segments = []
    for segment, n_toxic, n_nontoxic in _segment_counts(nontoxic_freqs, toxic_freqs):
        if n_toxic > 2 and n_toxic / toxic_prior >= MIN_CONTRAST * n_nontoxic / (
            1 - toxic_prior
        ):
            class_stats = (n_toxic, toxic_prior), (n_nontoxic, 1 - toxic_prior)
            log_ratio = sum(
                n * math.log(n / (n_toxic + n_nontoxic) / p)
                for n, p in class_stats
                if n
            )
            if log_ratio >= min_log_ratio:
                scored_segments.append((log_ratio, segment))
    return [segment for _, segment in sorted(scored_segments, reverse=True)]


def _segment_counts(
    nontoxic_freqs: Counter[bytes], toxic_freqs: Counter[bytes]
) -> Iterator[tuple[bytes, int, int]]:
    """Yield (segment, toxic count, non-toxic count), one stem at a time to limit memory use."""
    for _, words in groupby(
        sorted([*toxic_freqs, *nontoxic_freqs]), lambda word: word[:STEM_BYTES]
    ):
        counts = defaultdict(lambda: [0, 0])
        for word in set(words):
            n_toxic = toxic_freqs[word]
            n_nontoxic = nontoxic_freqs[word]
            for segment in _word_prefixes(word):
                counts[segment][0] += n_toxic
                counts[segment][1] += n_nontoxic
        yield from (
            (segment, *class_counts) for segment, class_counts in counts.items()
        )


def _select_covering_segments(
    toxic_texts: Sequence[bytes], candidates: list[bytes]
) -> list[bytes]:
    """Greedily select segments, halving a text's weight each time a selected segment covers it.

    The downweighting skips non-toxic words from a toxic text that has many near-duplicates.
    """
    inverted_index = {segment: set() for segment in candidates}
    stems = {
        segment[len(WORD_SEPARATOR) : MIN_MATCH].rstrip() for segment in candidates
    }
    for text_id, text in enumerate(toxic_texts):
        for word in set(text.split()):
            if word[:STEM_BYTES] in stems:
                for segment in filter(
                    inverted_index.__contains__, _word_prefixes(word)
                ):
                    inverted_index[segment].add(text_id)

    selected, weights = [], np.ones(len(toxic_texts))
    for segment in candidates:
        text_ids = sorted(inverted_index[segment])
        overlaps = any(
            segment.startswith(other) or other.startswith(segment) for other in selected
        )
        if not overlaps and weights[text_ids].sum() >= MIN_COVERAGE * len(toxic_texts):
            selected.append(segment)
            weights[text_ids] /= 2
    return selected[:MAX_SEGMENTS]


def _find_hard_negatives(
    nontoxic_freqs: Counter[bytes], segments: list[bytes]
) -> list[bytes]:
    """Return the most frequent non-toxic words that only partially match a toxic segment."""

    def extract_ngrams(text: bytes) -> set[bytes]:
        return {
            text[start : start + MIN_MATCH]
            for start in range(len(text) - MIN_MATCH + 1)
        }

    quotas = Counter(
        {
            ngram: HARD_NEGATIVES_PER_MATCH
            for segment in segments
            for ngram in extract_ngrams(segment)
        }
    )
    hard_negatives = []
    toxic_prefixes = tuple(segments)
    for word, _ in nontoxic_freqs.most_common():
        padded = WORD_SEPARATOR + word + WORD_SEPARATOR
        if len(word) <= MAX_SEGMENT_BYTES and not padded.startswith(toxic_prefixes):
            if shared_ngrams := quotas.keys() & extract_ngrams(padded):
                hard_negatives.append(padded)
                quotas -= Counter(shared_ngrams)
    return hard_negatives
