"""Split tokenized documents into pieces and bin-pack them into training sequences by best-two-fit.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that
fit. It then replaces the shortest of them with two unpacked pieces if that leaves less free space.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    chunk_batches,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from tillhouse.llm.runtime import prepare_session, save_and_count, select_texts
from tillhouse.llm.word_cache import ID_LISTS, WordCache

SEQUENCE_TOKENS = 4096
WORDS_PER_CALL = 512
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Split documents with `tokenize_and_split` and assign them to sequences with `pack_pieces`."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_id), capacity
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `capacity` tokens.

    Output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text gives one piece of just `eos_id`,
    and duplicate rows give duplicate pieces. Any `tokenizers` file is supported. Tokenizers that
    split on whitespace and discard it are fastest, as each distinct word is encoded only once.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(broadcast_definition.value)
        for batch in chunk_batches(batches):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row = parent_indices(piece_counts)
            piece = local_indices(piece_counts)
            length = np.minimum(token_counts[row] - piece * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(length)),
                pa.py_buffer(ids),
            ]
            id_bytes = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": id_bytes.cast(pa.binary()),
                }
            )

    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, PIECES_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_size: int = 8192
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Pieces need `doc_id`, `piece` and a `length` from 1 to `capacity`. They are hash-partitioned into
    pools of about `pool_size`, each packed independently. That costs about one partially filled
    sequence per pool. Ties in length are broken by `doc_id` and `piece`.
    """
    prepare_session(pieces.sparkSession)
    saved, num_pieces = save_and_count(pieces.drop("sequence_id", "offset"))
    num_pools = max(math.ceil(num_pieces / pool_size), 1)
    # Salt the hash with the file row index so that even exact duplicates spread across pools.
    salted_hash = F.xxhash64(
        "doc_id", "piece", saved.metadataColumn("_metadata").row_index
    )
    pooled = saved.select(
        F.pmod(salted_hash, F.lit(num_pools)).alias("pool"), F.struct("*").alias("row")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["row"])
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = rows["length"].to_numpy()
        sequence_id, offset = np.zeros((2, len(rows)), np.int64)
        for bin_index, row_indices in enumerate(
            best_two_fit(lengths.tolist(), capacity)
        ):
            sequence_id[row_indices] = bin_index * num_pools
            offset[row_indices] = lengths_to_offsets(lengths[row_indices])[:-1]
        sequence_id += pool["pool"][0].as_py()
        return rows.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    new_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, StructType([*saved.schema, *new_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins, yielding each bin as a list of indices into `lengths`."""
    if not all(1 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    unpacked = _UnpackedItems(capacity)
    for item in reversed(range(len(lengths))):
        unpacked.put(item, lengths[item])
    while unpacked.longest(capacity):
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        # Never swap out a bin's only item: as the longest left, it would just start the next bin.
        while free_space and len(items) > 1:
            shortest = lengths[items[-1]]
            pair = unpacked.tightest_pair(shortest + 1, shortest + free_space)
            if not pair:
                break
            unpacked.put(items.pop(), shortest)
            items += map(unpacked.take, pair)
            free_space -= sum(pair) - shortest
        yield items


class _UnpackedItems:
    """Items indexed by length, with the available lengths tracked in a bitset and its reverse."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._lengths = self._mirrored = 0

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return (self._lengths % (2 << limit) >> 1).bit_length()

    def tightest_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the range, longer first."""
        for total in range(max_total, min_total - 1, -1):
            pair_mask = self._lengths & self._mirrored >> (self._capacity - total)
            # Break ties with the most balanced pair, which saves short items for filling gaps.
            half = (total - (len(self._items[total // 2]) < 2)) // 2
            if shorter := (pair_mask % (2 << half) >> 1).bit_length():
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._lengths ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids, cached across tasks per Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
        )
        return pa.array((encoding.ids for encoding in encodings), ID_LISTS)

    def encode_cached(texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        return cache.encode(words.values, words.offsets.to_numpy())

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    cache = WordCache(encode_words)
    return encode_cached if _splits_on_whitespace(tokenizer) else encode_uncached


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on whitespace and discards it before applying merges."""
    probe = " Two  words,\tthen\n\n3 more "
    raw = tokenizer.encode(probe, add_special_tokens=False)
    pretokenized = tokenizer.encode(
        probe.split(), is_pretokenized=True, add_special_tokens=False
    )
    return raw.ids == pretokenized.ids and len(set(raw.word_ids)) >= len(probe.split())
