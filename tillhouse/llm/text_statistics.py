"""Compute word, symbol and repetition counts for each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_utf8, factorize, run_start_mask

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following statistics for each text, splitting words on ASCII whitespace:

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a repeated word trigram.
    """

    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    words, word_rows = _drop_blank_parts(pc.ascii_split_whitespace(texts))
    lines, line_rows = _drop_blank_parts(pc.split_pattern(texts, "\n"))
    _, distinct_lines = factorize(line_rows * len(lines) + _dictionary_encode(lines))
    data, offsets = flatten_utf8(texts)
    return {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[data]), offsets)),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(distinct_lines // max(len(lines), 1)),
        "n_repeat_words": count_per_text(
            word_rows[_in_repeated_trigram(_dictionary_encode(words), word_rows)]
        ),
    }


def count_letter_runs(texts: pa.Array) -> np.ndarray:
    """Count runs of letters, digits or non-ASCII characters per text, as a stricter word count."""
    data, offsets = flatten_utf8(texts)
    is_letter = IS_LETTER[data]
    is_run_start = run_start_mask(is_letter)
    is_run_start[offsets[offsets < len(data)]] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_run_start & is_letter), offsets))


def _drop_blank_parts(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank parts and the row index of each part's source text."""
    values = parts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(values, ""), pc.ascii_is_space(values))
    return (
        values.filter(is_non_blank),
        pc.list_parent_indices(parts).filter(is_non_blank).to_numpy(),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_trigram(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag words in trigrams that repeat within their text, pruning unique n-grams at each step."""
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = row_indices[starts]
    for offset in range(3):
        ngram_ids, _ = factorize(
            ngram_ids.astype(np.int64) * len(word_ids) + word_ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered
