"""Tokenization for language modelling, and the bounded vocabulary that every task keeps in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from termlens.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from termlens.llm.maxent import N_SLOTS, hash_contexts
from termlens.llm.words import Words

N_PREFIXES = 1 << 16

# Number of most frequent words used directly as context. Others use their prefix and last byte.
_CONTEXT_WORDS = 2048


@dataclass(frozen=True)
class Tokens:
    """The lowercased words of a batch of texts, with an end token after each text.

    Each token has a 64-bit hash, a two-byte prefix (`leads`) and a last byte.
    """

    hashes: np.ndarray
    leads: np.ndarray
    last_bytes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize an array of non-null texts."""
        words = Words.of(texts, lower=True)
        second_bytes = np.append(words.data, np.uint8(0))[words.starts + 1]
        second_bytes[words.ends - words.starts == 1] = 0
        prefixes = words.data[words.starts].astype(np.int32) << 8 | second_bytes
        text_ends = words.bounds[1:]
        return cls(
            np.insert(words.hashes(), text_ends, GOLDEN_GAMMA).view(np.int64),
            np.insert(prefixes, text_ends, 0),
            np.insert(words.data[words.ends - 1], text_ends, 0),
            words.bounds + np.arange(len(words.bounds)),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


@dataclass(frozen=True)
class Lexicon:
    """The frequent `words` in descending count order, and a mapping from any word to a slot.

    The most frequent words have dedicated slots (`own_slots`). All others, including unknown words,
    share a slot based on their prefix (`lead_slots`). `masses` holds each slot's smoothed count.
    """

    words: pd.Index
    counts: np.ndarray
    own_slots: np.ndarray
    lead_slots: np.ndarray
    masses: np.ndarray

    @classmethod
    def build(cls, frequent_words: pa.Table, prefix_masses: np.ndarray) -> Lexicon:
        """Build from the frequent words' `word`, `lead` and `n`, and the sum of `n + 1` per prefix."""
        frequent_words = frequent_words.sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        words, prefixes, counts = (
            frequent_words[name].to_numpy() for name in ("word", "lead", "n")
        )
        dedicated_prefixes = prefixes[: N_SLOTS // 2]
        dedicated_masses = counts[: N_SLOTS // 2] + 1
        shared_masses = prefix_masses - np.bincount(
            dedicated_prefixes, dedicated_masses, N_PREFIXES
        )
        n_shared = N_SLOTS - len(dedicated_prefixes)
        # Bucket by the square root of the mass so that common prefixes leave slots for rare ones.
        cumulative = np.sqrt(shared_masses).cumsum()
        prefix_slots = (
            (cumulative - np.sqrt(shared_masses)) * n_shared / (cumulative[-1] + 1)
        ).astype(np.int64)
        # Add one count to each shared slot for words not seen in training.
        masses = np.append(
            np.bincount(prefix_slots, shared_masses, n_shared) + 1, dedicated_masses
        )

        # Number the slots in prefix order so that adjacent slots form a class of similar prefixes.
        slot_prefixes = np.append(
            np.searchsorted(prefix_slots, np.arange(n_shared)), dedicated_prefixes
        )
        order = np.argsort(slot_prefixes, kind="stable")
        slot_ids = np.argsort(order).astype(np.int32)
        return cls(
            pd.Index(words),
            counts,
            slot_ids[n_shared:],
            slot_ids[prefix_slots],
            masses[order],
        )

    def describe(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not in `words`), hashed contexts and slot."""
        ranks = self.words.get_indexer(tokens.hashes)
        slots = self.lead_slots[tokens.leads]
        dedicated_indices = np.flatnonzero((ranks >= 0) & (ranks < len(self.own_slots)))
        slots[dedicated_indices] = self.own_slots[ranks[dedicated_indices]]

        affixes = tokens.leads << 8 | tokens.last_bytes
        symbols = np.where(
            (ranks >= 0) & (ranks < _CONTEXT_WORDS), tokens.hashes, affixes
        )
        positions = concat_ranges(0, np.diff(tokens.bounds))
        return ranks, hash_contexts(mix64(symbols.view(np.uint64)), positions), slots
