"""Encode and decode text with a SentencePiece BPE model.

The encoder keeps a priority queue of adjacent symbol pairs that form a piece, and merges the
highest-scoring pair (leftmost on ties) until none remain. The sentencepiece library loads the
model and normalizes the text. It is also used to validate every encoded word, batch by batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import chunk_batches, flatten_utf8
from tillhouse.llm.runtime import prepare_session, select_texts
from tillhouse.llm.word_cache import ID_LISTS, WordCache

SPACE_MARK = "▁"
# A protobuf fragment that, when appended to a model, disables the normalizer's `add_dummy_prefix`
# and `remove_extra_whitespaces`.
KEEP_SPACES = bytes.fromhex("1a04 1800 2000")
# Python decodes each invalid byte to a lone surrogate; SentencePiece uses one U+FFFD per byte.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`, without BOS or EOS tokens.

    With `round_trip`, `decoded` holds the text decoded from the ids. A null or empty text has no
    ids, and duplicate rows are preserved. A model that this encoder cannot reproduce, such as a
    unigram model, fails the job rather than producing ids that differ from the library's.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for batch in chunk_batches(batches):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return (
        select_texts(docs).select("doc_id", "text").mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `text` decoded from `ids`. Null ids are skipped; a null list is empty."""
    model = prepare_session(encoded.sparkSession).sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model.value).decode(ids)

    ids = F.expr("coalesce(array_compact(cast(ids AS array<int>)), array())")
    return encoded.select("doc_id", decode(ids).alias("text"))


def merge_by_agenda(word: str, costs: dict[str, float]) -> list[str]:
    """Split a word into BPE pieces in O(n log n) time. `costs` maps pieces to negated scores."""
    symbols = list(word)
    length = len(word)
    get_cost = costs.get
    # Each symbol is stored at the index of its first character; its other indices hold "".
    prev_start = list(range(-1, length))
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(length - 1)
        if (cost := get_cost(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if not symbols[start] or len(symbols[middle]) != end - middle:
            continue
        merged = symbols[start] = word[start:end]
        symbols[middle], prev_start[end] = "", start
        if (
            start
            and (cost := get_cost(symbols[prev_start[start]] + merged)) is not None
        ):
            heappush(heap, (cost, prev_start[start], start, end))
        if end < length and (cost := get_cost(merged + symbols[end])) is not None:
            heappush(heap, (cost, start, end, end + len(symbols[end])))
    return list(filter(None, symbols))


class PieceCodec:
    """Encode and decode Arrow arrays with a single SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        self._surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = processor.decode([piece_id]).encode()
            else:
                surface = piece.replace(SPACE_MARK, " ").encode()
                self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
            self._surfaces.append(surface)
        self._surface_array = pa.array(self._surfaces, pa.large_binary())
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._words_apart = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids
        )
        self._cache = WordCache(self._encode_words)
        # Words are already normalized, so validation must not add or remove spaces again.
        self._checker = SentencePieceProcessor(model_proto=model + KEEP_SPACES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data, text_offsets = flatten_utf8(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_apart:
            # No piece can span the start of a run of space marks, so merges stay within words.
            byte0, byte1, byte2 = SPACE_MARK.encode()
            mark_offsets = np.flatnonzero(data == byte0)
            mark_offsets = mark_offsets[
                (data[mark_offsets + 1] == byte1) & (data[mark_offsets + 2] == byte2)
            ]
            is_boundary[mark_offsets[np.diff(mark_offsets, prepend=-4) != 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return self._cache.encode(words, np.searchsorted(word_offsets, text_offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array([self._decode_text(row.values) for row in ids], pa.string())

    def _decode_text(self, ids: pa.Array) -> str:
        data, offsets = flatten_utf8(self._surface_array.take(ids))
        if not len(data):
            return ""
        # Control pieces have no text, but byte pieces do not combine across them.
        runs = np.split(data, offsets[1:][offsets[1:] == offsets[:-1]])
        text = "".join(map(_decode_bytes, runs))
        first_piece = self._library.id_to_piece(
            ids[np.searchsorted(offsets, 1) - 1].as_py()
        )
        return (
            text[1:]
            if self._adds_space and first_piece.startswith(SPACE_MARK)
            else text
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = list(map(self._encode_word, words))
        if ids != self._checker.encode(words, num_threads=1):
            raise ValueError(
                "The sentencepiece library gives other ids; is this a BPE model?"
            )
        return pa.array(ids, ID_LISTS)

    def _encode_word(self, word: str) -> list[int]:
        ids, vocab = [], self._ids
        for piece in merge_by_agenda(word, self._costs):
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids


def _decode_bytes(data: np.ndarray) -> str:
    try:
        return data.tobytes().decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub(
            "�", data.tobytes().decode(errors="surrogateescape")
        )


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)
