"""Suffix array construction by induced sorting (SA-IS), and permuted LCP arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termlens.llm.arrays import sizes_to_offsets, concat_ranges, find_run_starts

_PENDING = -1
# Below this many slots, a plain loop is faster than vectorized operations.
_MIN_BATCH_SIZE = 96
_COMPARISON_BATCH_SIZE = 1 << 21
_MAX_COMPARISON_WIDTH = 1 << 12


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array for an array of small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type (smaller than the next) if its run of equal symbols precedes a larger one.
    run_starts = find_run_starts(text)
    is_s_type = np.repeat(
        np.diff(text[run_starts], append=1) > 0, np.diff(run_starts, append=len(text))
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(
        text,
        is_s_type,
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions),
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    ranks = _rank_lms_substrings(
        text,
        sorted_lms,
        (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_indices],
    )
    if ranks[-1] + 1 < len(ranks):
        reduced_text = np.empty_like(ranks)
        reduced_text[lms_indices] = ranks
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so that equal ones share a rank."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left_positions = concat_ranges(starts[same_length], lengths[same_length])
    right_positions = left_positions + np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    is_new_rank = np.ones(len(starts), bool)
    mismatches = text[left_positions] != text[right_positions]
    is_new_rank[same_length + 1] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(lengths[same_length])[:-1]
    )
    return np.cumsum(is_new_rank, dtype=np.int32) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from that of the leftmost S-type (LMS) suffixes."""
    lms_suffixes = lms_suffixes.astype(np.int32)
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    n_s_type = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    n_lms = np.bincount(text[lms_suffixes], minlength=len(bucket_sizes))

    # Unused slots hold 0: that suffix has no predecessor, so it induces nothing.
    suffix_array = np.zeros(len(text), np.int32)
    suffix_array[concat_ranges(bucket_ends - bucket_sizes, bucket_sizes - n_s_type)] = (
        _PENDING
    )
    suffix_array[concat_ranges(bucket_ends - n_lms, n_lms)] = lms_suffixes
    prev_symbols = np.full(len(text), -1, np.int32)
    prev_symbols[1:] = np.where(is_s_type, -1, text)[:-1]
    _induce_pass(suffix_array, prev_symbols, bucket_ends - bucket_sizes)

    suffix_array[concat_ranges(bucket_ends - n_s_type, n_s_type)[1:]] = _PENDING
    prev_symbols[1:] = np.where(is_s_type, text, -1)[:-1]
    reversed_array = suffix_array[::-1].copy()
    _induce_pass(reversed_array, prev_symbols, len(text) - bucket_ends)
    return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffix_array` and, for each suffix `p`, insert `p - 1` at the head of its bucket.

    `prev_symbols[p]` is the symbol at `p - 1`, or -1 if this pass does not place that suffix. All
    slots up to the next pending one are final, so they are processed as one batch.
    """
    suffix_view = memoryview(suffix_array)
    symbol_view = memoryview(prev_symbols)
    head_view = memoryview(bucket_heads)
    cursor, batch_size = 0, _MIN_BATCH_SIZE
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + 4 * batch_size]
        batch = batch[: (batch == _PENDING).argmax() or None]
        batch_size = max(len(batch), _MIN_BATCH_SIZE)
        if len(batch) < _MIN_BATCH_SIZE:
            for suffix in suffix_view[cursor : cursor + batch_size]:
                if (symbol := symbol_view[suffix]) >= 0:
                    slot = head_view[symbol]
                    suffix_view[slot], head_view[symbol] = suffix - 1, slot + 1
        else:
            buckets = prev_symbols.take(batch)
            inducing_indices = (buckets >= 0).nonzero()[0]
            sort_keys = (
                buckets[inducing_indices].astype(np.int64) << 32 | inducing_indices
            )
            sort_keys.sort()
            buckets = sort_keys >> 32
            positions = np.arange(len(sort_keys))
            target_slots = (
                bucket_heads[buckets] + positions - buckets.searchsorted(buckets)
            )
            suffix_array[target_slots] = batch[sort_keys & 0xFFFFFFFF] - 1
            bucket_heads[buckets] = target_slots + 1
        cursor += batch_size


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in `suffix_array` and their LCP length, in text order.

    The predecessor of the smallest suffix is the empty suffix. Where both suffixes are preceded by
    the same symbol, the LCP is reducible: it is one less than at the previous text position. Only
    irreducible values are computed by direct comparison.
    """
    n = len(symbols)
    predecessors = np.empty(n, np.int32)
    predecessors[suffix_array] = np.append(n, suffix_array[:-1])[:n]
    padded = np.append(
        symbols.astype(np.int32), np.full(_MAX_COMPARISON_WIDTH, -1, np.int32)
    )
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        padded[predecessors[:-1]] == symbols[:-1]
    )

    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible.copy()
    shifts = predecessors[irreducible] - irreducible
    active, width = np.arange(len(irreducible)), 4
    while len(active):
        width = max(
            4,
            min(
                2 * width, _COMPARISON_BATCH_SIZE // len(active), _MAX_COMPARISON_WIDTH
            ),
        )
        windows = sliding_window_view(padded, width)
        positions = match_ends[active]
        mismatches = windows[positions] != windows[positions + shifts[active]]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        match_ends[active] += np.where(is_full_match, width, first_mismatch)
        active = active[is_full_match]
    return predecessors, np.repeat(
        match_ends, np.diff(irreducible, append=n)
    ) - np.arange(n)
