"""Vectorized byte-pair merging of many words, using an inverted index of pair occurrences.

The index maps the rank of each mergeable pair to all positions where the pair occurs. Ranks with
occurrences are applied in ascending order, each in one vectorized step, and the new pairs on both
sides of a merge are indexed under their own ranks. The number of steps depends on the vocabulary,
not on the amount of text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from termlens.llm.arrays import sizes_to_offsets, find_run_starts

# Marks word boundaries and symbols that have been merged into their left neighbor.
_SENTINEL = -1


class MergeTable:
    """A vocabulary's BPE merge rules. Row `rank` holds the left, right and merged token ids."""

    def __init__(self, merges: np.ndarray) -> None:
        self.merges = merges
        pair_keys = self._pair(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(pair_keys, kind="stable")
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        rank_by_token[merges[:, 2]] = np.arange(len(merges))
        if (rank_by_token[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that a later merge makes")

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        pair_keys = self._pair(left, right)
        indices = self._pairs.searchsorted(pair_keys)
        can_merge = self._pairs[indices] == pair_keys
        return can_merge, self._ranks[indices[can_merge]]


class _PairIndex:
    """Maps each merge rank to the positions of its pairs' left symbols. Entries may be stale."""

    def __init__(self, merge_table: MergeTable) -> None:
        self._table = merge_table
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def file(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        can_merge, ranks = self._table.look_up(left, right)
        entries = ranks << 32 | positions[can_merge]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = find_run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            else:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._active, rank)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest active rank and its positions until the index is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.int64)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left."""
    positions = np.unique(positions)
    indices = np.arange(len(positions))
    continues_run = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def merge_pairs(
    symbols: np.ndarray, offsets: np.ndarray, merge_table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to each word `symbols[offsets[i]:offsets[i+1]]`; return tokens and offsets."""
    symbols = np.insert(symbols.astype(np.int32), offsets, _SENTINEL)
    positions = np.arange(len(symbols), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    index = _PairIndex(merge_table)
    for batch in np.array_split(positions[:-1], len(positions) // (1 << 19) + 1):
        index.file(batch, symbols[batch], symbols[batch + 1])

    for rank, candidates in index.drain():
        left, right, merged = merge_table.merges[rank].tolist()
        left_pos = candidates[
            (symbols[candidates] == left) & (symbols[next_pos[candidates]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = _drop_overlapping_pairs(left_pos, next_pos)
        right_pos = next_pos[left_pos]
        after_pos = next_pos[right_pos]
        symbols[left_pos], symbols[right_pos] = merged, _SENTINEL
        next_pos[left_pos], prev_pos[after_pos] = after_pos, left_pos
        changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
        index.file(
            changed_pos,
            symbols[changed_pos],
            symbols[np.concatenate([left_pos, after_pos])],
        )

    is_token = symbols != _SENTINEL
    n_tokens = np.add.reduceat(
        is_token, offsets + np.arange(len(offsets)), dtype=np.int32
    )[:-1]
    return symbols[is_token], sizes_to_offsets(n_tokens)
