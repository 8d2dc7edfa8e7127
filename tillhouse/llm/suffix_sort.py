"""NumPy routines for finding repeated windows: anchor (minimizer) selection and radix sorting."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sliding_uint64, run_start_mask

MAX_ANCHOR_LENGTH = 32
WINDOW_BATCH_SIZE = 1 << 16
# The low bits of a packed hash store its position, so ties resolve to the leftmost one.
POSITION_BITS = 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share one anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def anchor_length(window: int) -> int:
    """Return the anchor length, a power of two that is at most half the window size."""
    return min(MAX_ANCHOR_LENGTH, 1 << max(window.bit_length() - 2, 0))


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs covering every window of every text, in batches of bounded size.

    A window's anchor is its minimizer: the fixed-length substring with the smallest hash. It
    depends only on the window's content, so identical windows have the same anchor at the same
    offset. `start` is a run's position in `data`, and `anchor_at` is the anchor's offset from it.
    """
    if not 1 <= window <= (1 << POSITION_BITS) - WINDOW_BATCH_SIZE:
        raise ValueError(f"A window of {window} bytes is not supported")
    length = anchor_length(window)
    position_mask = np.uint64((1 << POSITION_BITS) - 1)
    for base in range(0, len(data) - window + 1, WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[base : base + WINDOW_BATCH_SIZE + window - 1], length
        )
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed, window - length + 1)

        is_run_start = run_start_mask(minimizers)
        first, last = np.searchsorted(offsets, [base, base + len(is_run_start)])
        is_run_start[offsets[first:last] - base] = True
        start = np.flatnonzero(is_run_start)
        row = np.searchsorted(offsets, base + start, "right") - 1
        end = np.minimum(
            np.append(start[1:], len(is_run_start)),
            offsets[row + 1] - window + 1 - base,
        )
        anchor_pos = (minimizers[start] & position_mask).astype(np.int64)
        runs = (
            row,
            base + start,
            end - start,
            anchor_pos - start,
            hashes[anchor_pos].view(np.int64),
        )
        yield AnchorRuns(*(column[end > start] for column in runs))


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of suffixes that share their first `depth` bytes with another in their group.

    Each MSD radix sort pass orders the groups by the next eight-byte digit and splits them where
    it differs. Singleton groups are unique and are dropped. Sorting stops at `depth`, so the
    remaining groups are exactly the repeated windows.
    """
    digits = sliding_uint64(data)
    order = np.argsort(groups, kind="stable")
    order, is_group_start = _drop_singletons(order, run_start_mask(groups[order]))
    positions = starts[order]
    for offset in range(0, depth, 8):
        digit = digits[offset:][positions]
        if offset + 8 > depth:
            digit >>= 8 * (offset + 8 - depth)
        mismatch_idx = np.flatnonzero(run_start_mask(digit) & ~is_group_start)
        if len(mismatch_idx):
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatch_idx]] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            sorted_idx = unsorted_idx[
                np.lexsort((digit[unsorted_idx], group_ids[unsorted_idx]))
            ]
            order[unsorted_idx] = order[sorted_idx]
            is_group_start[unsorted_idx] |= run_start_mask(digit[sorted_idx])
            order, is_group_start = _drop_singletons(order, is_group_start)
            positions = starts[order]
    is_tied = np.zeros(len(starts), bool)
    is_tied[order] = True
    return is_tied


def _drop_singletons(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return order[keep_mask], is_group_start[keep_mask]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashed_length = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - hashed_length + 1] >> (
        64 - 8 * hashed_length
    )
    while True:
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
        if hashed_length == length:
            return hashes * HASH_MULTIPLIER
        hashes = hashes[:-hashed_length] * HASH_MULTIPLIER + hashes[hashed_length:]
        hashed_length *= 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
