"""Encode each distinct word once, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LISTS = pa.list_(pa.int32())
CAPACITY_BYTES = 48 << 20


class WordCache:
    """A cache of token ids by word for one Python worker, backed by two Arrow arrays.

    When full, it evicts the newest half of its entries, since frequent words tend to appear first.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = CAPACITY_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given a flat word array and the texts' offsets into it."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        misses = unique_words.filter(cache_idx < 0)
        if len(misses):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(misses.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_idx)
