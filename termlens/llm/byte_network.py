"""A NumPy convolutional classifier over fixed-length byte windows, based on Kim (2014).

The network consists of a byte embedding, convolutional filters of several widths, global max
pooling, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termlens.llm.arrays import sizes_to_row_indices, concat_ranges

FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Consecutive windows overlap just enough for each filter to be applied at every position.
WINDOW_STRIDE = 128
WINDOW_BYTES = WINDOW_STRIDE + _MAX_FILTER_WIDTH - 1

_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_INFERENCE_BATCH_SIZE = 24
_BATCH_WINDOWS = 64
_STEPS_PER_CHECK = 150

# Adam's learning rate and the decay rates of its first and second moment estimates.
_LEARNING_RATE = 0.01
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows covering all texts, with each one's text index and non-overlapping length."""
    window_counts = -(-np.diff(offsets) // WINDOW_STRIDE)
    text_indices = sizes_to_row_indices(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_STRIDE
    lengths = offsets[text_indices + 1] - starts
    return (
        extract_windows(data, starts, lengths),
        text_indices,
        np.minimum(lengths, WINDOW_STRIDE),
    )


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract one window at each start offset, padding the positions beyond its length."""
    padded = np.append(data, np.zeros(WINDOW_BYTES, np.int16))
    return _pad_windows(sliding_window_view(padded, WINDOW_BYTES)[starts], lengths)


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW_BYTES) < lengths[:, None], windows, _PADDING_ID)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask(n_filters: int) -> np.ndarray:
    """Return a mask of the filter matrix rows each filter uses. Narrow filters keep the rest at 0."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. All filters are stored in one matrix, with one column per filter."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    outputs: np.ndarray
    output_biases: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_filters: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Initialize a network with small random weights and `n_filters` filters of each width."""
        n_filters *= len(FILTER_WIDTHS)
        filter_mask = _build_filter_mask(n_filters)
        weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(n_filters),
            rng.normal(0, 0.05, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All weight arrays, in field order."""
        return tuple(vars(self).values())

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            self._convolve(windows[batch_slice])[1].max(axis=0, out=pooled[batch_slice])
        return self._classify(pooled)[1]

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple[np.ndarray, ...]]:
        """Return the mean cross-entropy loss and its gradient for each array in `weights`."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))
        max_positions = feature_maps.argmax(axis=0)
        features, errors = self._classify(feature_maps.max(axis=0))
        loss = -np.log(errors[rows, labels] + 1e-12).mean()
        errors[rows, labels] -= 1
        errors /= len(windows)

        # Max pooling propagates the gradient only to the patch where each filter is largest.
        grad_pooled = errors @ self.outputs.T * (features > 0)
        grad_filters = np.einsum(
            "wft,wf->tf", patches[max_positions, rows[:, None]], grad_pooled
        )
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        byte_ids = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        grad_embeddings = [
            np.bincount(byte_ids, column, len(self.embeddings))
            for column in grad_patches.T
        ]
        return loss, (
            np.column_stack(grad_embeddings),
            grad_filters * _build_filter_mask(len(self.filter_biases)),
            grad_pooled.sum(axis=0),
            features.T @ errors,
            errors.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, indexed by position and then window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        return features, _softmax(features @ self.outputs + self.output_biases)


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_filters: int, tolerance: float = 0.005
) -> ByteNetwork:
    """Train with Adam until the mean loss improves by less than `tolerance` between checks."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(labels.max() + 1, n_filters, rng)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.weights
    ]
    best_loss, losses = np.inf, []
    for step in count(1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        # Randomly truncate some windows so that the model also generalizes to short texts.
        lengths = rng.integers(_MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=_BATCH_WINDOWS)
        batch = _pad_windows(windows[batch_indices], lengths)
        loss, gradients = network.loss_and_gradients(batch, labels[batch_indices])
        step_size = (
            _LEARNING_RATE * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

        losses.append(loss)
        if len(losses) == _STEPS_PER_CHECK:
            if not np.mean(losses) < best_loss - tolerance:
                return network
            best_loss, losses = np.mean(losses), []
