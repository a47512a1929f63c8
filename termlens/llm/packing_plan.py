"""Sequence packing plans computed from a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The plan's size depends on the window, not on the corpus size.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes to keep the least-squares problem small.
_LENGTH_CLASSES = 256
_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A sequence layout used `repeats` times. `runs` holds its (chunk length, count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def size(self) -> int:
        """The number of tokens in one sequence with this layout."""
        return sum(length * count for length, count in self.runs)


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[Pattern]:
    """Return patterns that together hold exactly `histogram[n]` chunks of each length `n`.

    The window size is the histogram's last index. Least squares chooses a repeat count for each
    combination of up to `depth` lengths that fills the window. Chunks left over after rounding are
    packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    class_width = -(-window // _LENGTH_CLASSES)
    n_classes = window // class_width
    # Class 0 is empty and represents an unused position in a combination.
    demand = np.append(
        0,
        remaining[1 : n_classes * class_width + 1].reshape(-1, class_width).sum(axis=1),
    )
    combinations = np.array(list(_iter_integer_partitions(n_classes, depth, n_classes)))
    # Weight residuals by length, since short leftover chunks are easy to place.
    counts = solve_repeat_counts(
        combinations, demand, np.arange(n_classes + 1) / n_classes
    )

    patterns: list[Pattern] = []
    for idx in np.argsort(-counts, kind="stable")[: np.count_nonzero(np.rint(counts))]:
        length_ranges = [
            range(c * class_width, (c - 1) * class_width, -1)
            for c in combinations[idx].tolist()
            if c
        ]
        patterns += _fill_combination(length_ranges, round(counts[idx]), remaining)
    return _pack_greedily(patterns, remaining)


def compute_padding_ratio(patterns: Sequence[Pattern], window: int) -> float:
    """Return the plan's padding ratio, excluding the one partial window that any plan may need."""
    padding = sum((window - pattern.size) * pattern.repeats for pattern in patterns)
    return max(padding - window, 0) / (
        window * sum(pattern.repeats for pattern in patterns) or 1
    )


def _iter_integer_partitions(
    total: int, n_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of `total` into `n_parts` non-increasing integers in [0, `max_part`]."""
    if n_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // n_parts) - 1, -1):
        yield from (
            (first, *rest)
            for rest in _iter_integer_partitions(total - first, n_parts - 1, first)
        )


def solve_repeat_counts(
    combinations: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return non-negative combination counts that fit `demand` with minimum weighted squared error.

    Uses the Lawson-Hanson active-set method. The solution has at most one nonzero count per length
    class, so rounding it introduces little error.
    """
    target = demand * weights
    selected, counts, residual = np.zeros(0, int), np.zeros(0), target

    def build_design_matrix(indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(indices), len(demand)))
        np.add.at(matrix, (np.arange(len(indices))[:, None], combinations[indices]), 1)
        return matrix * weights

    while True:
        gradient = (residual * weights)[combinations].sum(axis=1)
        if gradient.max() <= _TOLERANCE * target.sum():
            break
        selected, counts = np.append(selected, gradient.argmax()), np.append(counts, 0)
        while True:
            matrix = build_design_matrix(selected)
            optimum = np.linalg.solve(matrix @ matrix.T, matrix @ target)
            if (optimum >= 0).all():
                break
            # Step towards the unconstrained optimum until a count hits 0, then drop that variable.
            infeasible = np.flatnonzero(optimum < 0)
            step_sizes = counts[infeasible] / (counts[infeasible] - optimum[infeasible])
            counts = np.maximum(counts + step_sizes.min() * (optimum - counts), 0)
            selected, counts = (
                np.delete(array, infeasible[step_sizes.argmin()])
                for array in (selected, counts)
            )
        counts, prev_residual, residual = optimum, residual, target - optimum @ matrix
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(selected, counts, len(combinations))


def _fill_combination(
    length_ranges: Sequence[range], repeats: int, remaining: np.ndarray
) -> Iterator[Pattern]:
    """Yield patterns for a combination of length classes, consuming available chunks from `remaining`."""
    while repeats:
        length_counts: Counter[int] = Counter()
        for lengths in length_ranges:
            length = next(
                (
                    length
                    for length in lengths
                    if remaining[length] > length_counts[length]
                ),
                None,
            )
            if length is None:
                return
            length_counts[length] += 1
        n_sequences = min(
            repeats,
            *(
                int(remaining[length]) // count
                for length, count in length_counts.items()
            ),
        )
        for length, count in length_counts.items():
            remaining[length] -= count * n_sequences
        repeats -= n_sequences
        yield Pattern(tuple(length_counts.items()), n_sequences)


def _pack_greedily(patterns: Iterable[Pattern], remaining: np.ndarray) -> list[Pattern]:
    """Pack the remaining chunks by best-fit decreasing, filling identical sequences in bulk."""
    window = len(remaining) - 1
    by_free_space = sorted((window - pattern.size, pattern) for pattern in patterns)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_chunks = int(remaining[length])
        while n_chunks:
            idx = bisect.bisect_left(by_free_space, (length,))
            is_new = idx == len(by_free_space)
            free_space, best_fit = (
                (window, Pattern((), n_chunks)) if is_new else by_free_space.pop(idx)
            )
            per_sequence = min(free_space // length, n_chunks)
            n_filled = min(best_fit.repeats, n_chunks // per_sequence)
            extended = Pattern((*best_fit.runs, (length, per_sequence)), n_filled)
            bisect.insort(by_free_space, (free_space - per_sequence * length, extended))
            if n_filled < best_fit.repeats and not is_new:
                bisect.insort(
                    by_free_space,
                    (free_space, Pattern(best_fit.runs, best_fit.repeats - n_filled)),
                )
            n_chunks -= per_sequence * n_filled
    return [pattern for _, pattern in by_free_space]
