"""A CNN classifier over fixed-length byte windows, trained in NumPy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): a byte embedding
layer, convolutions with several filter widths, max-over-time pooling, and a softmax layer that
outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from offerlens.llm.arrays import row_indices, concat_ranges

WINDOW = 96
PADDING_ID = 256
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
# Narrower filters are zero-padded to this width, so one matrix multiplication applies them all.
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

TRAINING_STEPS = 500
BATCH_SIZE = 128
LEARNING_RATE = 0.02
MIN_CROP_LENGTH = 8


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return each window's byte ids, text index and byte count.

    Each window overlaps the next by a few bytes so that every filter is applied at every position.
    """
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW)
    text_indices = row_indices(window_counts)
    starts = concat_ranges(0, window_counts) * WINDOW
    width = WINDOW + MAX_FILTER_WIDTH - 1
    remaining = lengths[text_indices] - starts
    views = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    byte_ids = views[offsets[text_indices] + starts].astype(np.int16)
    byte_ids[np.arange(width) >= remaining[:, None]] = PADDING_ID
    return byte_ids, text_indices, np.minimum(remaining, WINDOW)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN classifier and its weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> ByteCnn:
        """Create a model with randomly initialized weights."""
        mask = _filter_mask()
        weights = (
            rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS
    ) -> ByteCnn:
        """Train a model with Adam on cross-entropy loss, using class-balanced sampling.

        About half of the windows are randomly cropped to simulate short texts.
        """
        rng = np.random.default_rng(0)
        model = cls.random(labels.max() + 1, rng)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (steps, BATCH_SIZE), p=sample_weights / sample_weights.sum()
        )
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights()
        ]
        for step, batch in enumerate(batches, 1):
            crop_lengths = rng.integers(MIN_CROP_LENGTH, 2 * WINDOW, (BATCH_SIZE, 1))
            cropped = np.where(
                np.arange(windows.shape[1]) < crop_lengths, windows[batch], PADDING_ID
            )
            gradients = model.gradients(cropped, labels[batch])
            learning_rate = LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
            for weight, gradient, (exp_avg, exp_avg_sq) in zip(
                model.weights(), gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                denominator = np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
                weight -= learning_rate * exp_avg / (1 - 0.9**step) / denominator
        return model

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        embedded = self._embed(windows)
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, embedded.dtype)
        conv_out = np.empty_like(pooled)
        for offset in range(0, WINDOW * EMBEDDING_SIZE, EMBEDDING_SIZE):
            np.matmul(
                embedded[:, offset : offset + len(self.filters)],
                self.filters,
                out=conv_out,
            )
            np.maximum(pooled, conv_out, out=pooled)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        rows = np.arange(len(windows))[:, None]
        patches = np.lib.stride_tricks.sliding_window_view(
            self._embed(windows), len(self.filters), axis=1
        )[:, ::EMBEDDING_SIZE].copy()
        max_pos = (self.filters.T @ patches.transpose(0, 2, 1)).argmax(axis=2)
        # Max pooling backpropagates only through the patch with each filter's highest activation.
        max_patches = patches[rows, max_pos]
        hidden = np.maximum(
            (max_patches * self.filters.T).sum(axis=2) + self.filter_bias, 0
        )

        d_logits = _softmax(hidden @ self.output + self.output_bias)
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_hidden = (d_logits @ self.output.T) * (hidden > 0)
        d_filters = np.einsum("wfi,wf->if", max_patches, d_hidden) * _filter_mask()
        byte_ids = windows[
            rows[:, :, None], max_pos[:, :, None] + np.arange(MAX_FILTER_WIDTH)
        ].ravel()
        d_patches = (d_hidden[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, d, PADDING_ID + 1) for d in d_patches.T]
        )
        return [
            d_embedding,
            d_filters,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        return self.embedding.take(windows, axis=0).reshape(
            -1, windows.shape[1] * EMBEDDING_SIZE
        )
