"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs.

Symbols are bytes or wider unsigned integers, ordered lexicographically by their in-memory bytes.
"""

from __future__ import annotations

from collections import deque

import numpy as np

from offerlens.llm.arrays import run_start_mask

# Two ranks and a position are packed into a single 63-bit sort key.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1
INITIAL_DEPTH = 7
STEPS_PER_LANE = 64


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling, following Larsson and Sadakane, "Faster Suffix Sorting" (2007). A suffix's
    rank is the start index of its group. Each pass sorts only the groups that still contain ties,
    by the rank of the suffix that follows their common prefix.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} symbols.")
    keys, sorted_depth = _initial_sort_keys(data)
    order = suffixes = np.argsort(keys)
    keys = keys[order]
    unsorted_indices = np.arange(size, dtype=np.int32)
    # Ranks are 1-based so that the end of the shard (rank 0) sorts first.
    rank = np.zeros(size + depth, np.int32)

    while sorted_depth < depth:
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(unsorted_indices * is_group_start) + 1
        rank[suffixes] = group_ranks
        tied_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied_indices):
            break
        unsorted_indices = unsorted_indices[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = (
            group_ranks[tied_indices].astype(np.int64) << POSITION_BITS
            | rank[sorted_depth:][suffixes]
        )
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        order[unsorted_indices] = suffixes = keys & MAX_SHARD_BYTES
        keys >>= POSITION_BITS
        sorted_depth *= 2
    return order


def _initial_sort_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return integer sort keys for the suffixes' leading symbols, and the symbol count per key."""
    if data.itemsize > 1:
        return data.view(f">u{data.itemsize}"), 1
    size = len(data)
    symbols = np.pad(data.astype(np.int16) + 1, (0, INITIAL_DEPTH))
    keys = np.zeros(size, np.int64)
    for offset in range(INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[offset : offset + size]
    return keys, INITIAL_DEPTH


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``depth``.

    Follows Kasai et al. (2001): in text order, the LCP shrinks by at most one symbol from one suffix
    to the next, so each comparison resumes from that length. For vectorization, the text is split
    into lanes that advance in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    padded_size = -(-len(data) // STEPS_PER_LANE) * STEPS_PER_LANE
    padded = np.pad(data, (0, padded_size - size + 8))
    uint64_view = np.ndarray(padded_size + 1, "<u8", padded, strides=data.itemsize)
    rank = np.full(padded_size + 2, -1, np.int32)
    predecessor = np.full(padded_size, size)
    rank[order], predecessor[order[1:]] = np.arange(size), order[:-1]

    positions = np.arange(0, padded_size, STEPS_PER_LANE)
    lcp = np.zeros_like(positions)
    lcp_by_step = np.empty((STEPS_PER_LANE, len(positions)), np.int32)
    for step, pred_positions in enumerate(
        predecessor.reshape(-1, STEPS_PER_LANE).T.copy()
    ):
        max_lcp = (size - np.maximum(positions, pred_positions)).clip(0, depth)
        active_lanes = np.flatnonzero(lcp < max_lcp)
        while len(active_lanes):
            n_matched = lcp[active_lanes]
            diff_bits = (
                uint64_view[positions[active_lanes] + n_matched]
                ^ uint64_view[pred_positions[active_lanes] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) // (
                8 * data.itemsize
            )
            lcp[active_lanes] = n_matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (n_matched < max_lcp[active_lanes])
            ]
        lcp_by_step[step] = lcp = np.minimum(lcp, max_lcp)
        positions += 1
        # Suffixes tied at the sorted depth may have successors in reverse order; if so, reset the LCP.
        lcp = np.maximum(lcp - 1, 0) * (rank[pred_positions + 1] < rank[positions])
    return lcp_by_step.T.ravel()[order]


def merge_sorted_runs(
    keys: np.ndarray, suffixes: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries in ``keys[suffixes]`` that occur in more than one run.

    Each run must be sorted and have unique keys. Runs are merged pairwise, by binary searching the
    larger run for the keys of the smaller one.
    """
    is_duplicate = np.zeros(len(suffixes), bool)
    queue = deque(np.split(np.arange(len(suffixes)), run_offsets[1:-1]))
    while len(queue) > 1:
        smaller, larger = sorted((queue.popleft(), queue.popleft()), key=len)
        smaller_keys = keys[suffixes[smaller]]
        larger_keys = keys[suffixes[larger]]
        positions = larger_keys.searchsorted(smaller_keys)
        is_match = larger_keys.take(positions, mode="clip") == smaller_keys
        is_duplicate[smaller[is_match]] = is_duplicate[larger[positions[is_match]]] = (
            True
        )
        queue.append(np.insert(larger, positions[~is_match], smaller[~is_match]))
    return is_duplicate
