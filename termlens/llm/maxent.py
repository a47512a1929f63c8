"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

The model predicts one of `WIDTH` classes, then one of that class's `WIDTH` slots (Goodman,
"Classes for Fast Maximum Entropy Training", 2001). The logits of each softmax are the log priors
plus a few rows of a shared weight table, selected by hashing the context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from termlens.llm.arrays import GOLDEN_GAMMA, mix64

WIDTH = 16
N_SLOTS = WIDTH * WIDTH

# Lags of the context words in each feature: a bigram, a trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 4096
# A weight row's learning rate is roughly `_GAIN / (tokens seen by the row + _CAUTION)`.
_GAIN, _CAUTION = 8, 32


def hash_contexts(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token, given each token's position within its text."""
    max_lag = max(map(max, FEATURES))
    lagged = {
        lag: np.roll(symbols, lag) * (positions >= lag) for lag in range(1, max_lag + 1)
    }
    contexts = np.empty((len(FEATURES), len(symbols)), np.int32)
    for feature_idx, (first_lag, *other_lags) in enumerate(FEATURES):
        context = lagged[first_lag]
        for lag in other_lags:
            context = mix64(context * GOLDEN_GAMMA + lagged[lag])
        contexts[feature_idx] = context >> np.uint64(34)
    return contexts


@dataclass(frozen=True)
class SlotModel:
    """Slot predictor. `weights` is split evenly among features; `priors` has one row per softmax."""

    weights: np.ndarray
    priors: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> SlotModel:
        """Create a model whose slot probabilities are proportional to `masses` in every context."""
        mass_table = masses.reshape(WIDTH, WIDTH)
        mass_table = np.vstack([mass_table.sum(axis=1), mass_table])
        weights = np.zeros((len(FEATURES) << hash_bits, WIDTH), np.float32)
        return cls(
            weights,
            np.log(mass_table / mass_table.sum(axis=1, keepdims=True)).astype(
                np.float32
            ),
        )

    def log10_probabilities(
        self, contexts: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's slot given its context."""
        log_probs = np.zeros(len(slots))
        for batch, rows, softmax_ids, targets in self._decisions(contexts, slots):
            exp_logits, normalizers = self._odds(rows, softmax_ids)
            log_probs[batch] += np.log10(exp_logits.ravel()[targets] / normalizers)
        return log_probs

    def learn(
        self, contexts: np.ndarray, slots: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Apply mini-batch gradient updates in place, accumulating `token_counts` per weight row."""
        # Viewing the weights as complex numbers lets the scatter-add update two at a time.
        weight_pairs = self.weights.view(np.complex64).ravel()
        offsets = np.arange(WIDTH // 2)
        for _, rows, softmax_ids, targets in self._decisions(contexts, slots):
            gradients, normalizers = self._odds(rows, softmax_ids)
            gradients *= (-1 / normalizers)[:, None]
            gradients.ravel()[targets] += 1

            prev_counts = token_counts[rows]
            np.add.at(token_counts, rows.ravel(), 1)
            # Include the row's count in this batch so that frequent rows do not overshoot.
            step_sizes = 1 / (
                token_counts[rows] - prev_counts + (prev_counts + _CAUTION) / _GAIN
            ).astype(np.float32)
            for feature_rows, feature_step_sizes in zip(rows, step_sizes):
                pair_indices = (feature_rows * len(offsets))[:, None] + offsets
                deltas = (gradients * feature_step_sizes[:, None]).view(np.complex64)
                np.add.at(weight_pairs, pair_indices.ravel(), deltas.ravel())

    def _decisions(
        self, contexts: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (slice, weight rows, softmax ids, flat target indices) per batch and softmax level."""
        rows_per_feature = len(self.weights) // len(FEATURES)
        feature_offsets = np.arange(0, len(self.weights), rows_per_feature)[:, None]
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, class_slots = np.divmod(slots[batch], WIDTH)
            token_offsets = np.arange(len(classes)) * WIDTH
            for softmax_ids, labels in (
                (np.zeros_like(classes), classes),
                (classes + 1, class_slots),
            ):
                rows = (
                    contexts[:, batch] + softmax_ids & rows_per_feature - 1
                ) + feature_offsets
                yield batch, rows, softmax_ids, token_offsets + labels

    def _odds(
        self, rows: np.ndarray, softmax_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.priors.take(softmax_ids, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(logits, out=logits)
        return exp_logits, exp_logits @ np.ones(WIDTH, np.float32)
