"""Vectorized word splitting and hashing for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_byte_buffer,
    mix64,
    sliding_uint64,
    concat_ranges,
)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word offsets into the byte buffer of a block of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words `bounds[t]:bounds[t+1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split texts on ASCII whitespace, lowercasing ASCII letters first if `lower` is set."""
        data, text_offsets = to_byte_buffer(texts)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, without truncating long words."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = concat_ranges(1, n_tail_blocks) * 8
        tail_blocks = blocks[self.starts[word_indices] + byte_offsets]
        tail_blocks &= _PREFIX_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            sizes_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, length):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
