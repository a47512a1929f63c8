"""Minimizer anchors, which co-partition equal byte windows without a hash key per window.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends
only on the window's bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from termlens.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
)


class Segments(NamedTuple):
    """Runs of windows that share an anchor. Run `i` has the windows starting in `[starts[i], ends[i])`.

    `recurs` flags anchors that may occur twice in a run, so the run may contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _extend_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Combine sliding-window aggregates of size `width` into aggregates of size `target_width`."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> np.uint64(29)
    combined ^= left
    combined *= GOLDEN_GAMMA
    combined += right
    return combined


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Segments:
    """Group all windows of the texts `data[offsets[t]:offsets[t+1]]` into bounded-length segments."""
    width = min(anchor, 8)
    n_candidates = window - anchor + 1
    packed_bytes = sliding_uint64(data) << np.uint64(64 - 8 * width)
    hashes = _extend_windows(
        packed_bytes * GOLDEN_GAMMA, width, anchor, _combine_hashes
    )
    half = (n_candidates + 1) // 2
    half_minima = _extend_windows(hashes, 1, half, np.minimum)
    minima = _extend_windows(half_minima, half, n_candidates, np.minimum)

    # A window's minimum is also the minimum of the half window to its left or to its right.
    eligible = np.union1d(
        np.flatnonzero(hashes[: len(half_minima)] == half_minima),
        np.flatnonzero(hashes[half - 1 :] == half_minima) + half - 1,
    )
    eligible = eligible[np.argsort(hashes[eligible], kind="stable")]
    is_repeat = (np.diff(hashes[eligible]) == 0) & (np.diff(eligible) < n_candidates)

    text_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([find_run_starts(minima), offsets, text_ends])
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    # Only periodic text keeps the same anchor for more than `n_candidates` windows.
    n_segments = -(-np.diff(boundaries) // n_candidates) * (
        boundaries[:-1] < text_ends[text_indices]
    )
    run_indices = sizes_to_row_indices(n_segments)
    starts = boundaries[run_indices] + concat_ranges(0, n_segments) * n_candidates
    ends = np.minimum(starts + n_candidates, boundaries[run_indices + 1])
    anchors = minima[starts]
    recurs = np.isin(anchors, hashes[eligible[1:][is_repeat]])
    return Segments(
        text_indices[run_indices], starts, ends, anchors.view(np.int64), recurs
    )
