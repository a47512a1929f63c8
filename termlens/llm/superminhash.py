"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from termlens.llm.words import Words, hash_windows

# Must be prime, so that stepping through the slots by any stride visits each slot exactly once.
SIGNATURE_SIZE = 241

_UNSET = np.iinfo(np.uint64).max
_RANK_SHIFT = 56


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    A shingle is `length` consecutive words after ASCII lowercasing. A shorter text yields a single
    shingle, and a text without words yields none.
    """
    words = Words.of(texts, lower=True)
    word_counts, padding = words.counts, length - 1
    # Zero-pad each text so that a short text still fills one shingle.
    text_starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    padded_hashes = np.zeros(len(words.starts) + padding * len(word_counts), np.uint64)
    padded_hashes[concat_ranges(text_starts, word_counts)] = words.hashes()
    sizes = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    shingles = hash_windows(padded_hashes, length)[concat_ranges(text_starts, sizes)]
    for text_shingles in np.split(shingles, np.cumsum(sizes)[:-1]):
        text_shingles.sort()
    row_indices = sizes_to_row_indices(sizes)
    distinct = find_run_starts(row_indices, shingles)
    return shingles[distinct], np.bincount(
        row_indices[distinct], minlength=len(word_counts)
    )


def compute_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a signature of `SIGNATURE_SIZE` minimum hash values for each set.

    The probability that two signatures match in a slot is the Jaccard similarity of their sets.

    Each element visits the slots in its own permutation and generates a value in `[j, j + 1)` for
    the slot of rank `j`. An element that is the minimum of one slot is thus unlikely to be the
    minimum of another, which lowers the variance. A set terminates early once all its slots are
    filled, since later ranks cannot produce a smaller value.

    The permutations are random affine maps. They are stateless, and the ranks of any two slots are
    distributed as in a full shuffle, so the mean and variance match the published algorithm.
    """
    signatures = np.full((len(sizes), SIGNATURE_SIZE), _UNSET)
    hashes = mix64(elements + GOLDEN_GAMMA)
    slots = ((hashes >> np.uint64(32)) % np.uint64(SIGNATURE_SIZE)).astype(np.uint16)
    strides = (hashes.astype(np.uint32) % np.uint32(SIGNATURE_SIZE - 1)).astype(
        np.uint16
    ) + np.uint16(1)
    active = np.flatnonzero(sizes)
    row_offsets = np.repeat(active * SIGNATURE_SIZE, sizes[active])
    for rank in range(SIGNATURE_SIZE):
        hashes = mix64(hashes)
        candidates = hashes >> np.uint64(64 - _RANK_SHIFT) | np.uint64(
            rank << _RANK_SHIFT
        )
        np.minimum.at(signatures.ravel(), row_offsets + slots, candidates)
        is_incomplete = signatures[active].max(axis=1) == _UNSET
        if not is_incomplete.any():
            break
        if not is_incomplete.all():
            keep_mask, active = (
                np.repeat(is_incomplete, sizes[active]),
                active[is_incomplete],
            )
            hashes, slots, strides, row_offsets = (
                arr[keep_mask] for arr in (hashes, slots, strides, row_offsets)
            )
        slots += strides
        # Unsigned subtraction wraps around, so this only reduces slots that are out of range.
        slots = np.minimum(slots, slots - np.uint16(SIGNATURE_SIZE))
    return signatures


@dataclass(frozen=True)
class LshBanding:
    """Splits signatures into bands of `width` slots. Sets that match in any band are candidates."""

    width: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> LshBanding:
        """Return the widest banding with a false negative rate <= `miss_rate` at `similarity`."""
        for width in range(SIGNATURE_SIZE, 0, -1):
            if cls(width).miss_rate(similarity) <= miss_rate:
                return cls(width)
        raise ValueError(
            f"no banding misses under {miss_rate} at a similarity of {similarity}"
        )

    @property
    def n_bands(self) -> int:
        """The number of complete bands in a signature."""
        return SIGNATURE_SIZE // self.width

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in no band."""
        return (1 - similarity**self.width) ** self.n_bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket."""
        # Permute the slots, since evenly spaced ones would correlate with some elements' strides.
        permuted_slots = np.argsort(mix64(np.arange(SIGNATURE_SIZE, dtype=np.uint64)))
        buckets = np.tile(
            np.arange(self.n_bands, dtype=np.uint64), (len(signatures), 1)
        )
        for slots in permuted_slots[: self.n_bands * self.width].reshape(
            self.width, -1
        ):
            buckets = mix64(buckets * GOLDEN_GAMMA + signatures[:, slots])
        return buckets.view(np.int64)
