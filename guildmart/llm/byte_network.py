"""A small byte-level convolutional neural network for text classification, implemented in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from guildmart.llm.batches import flatten_to_bytes, lengths_to_offsets, concat_ranges
from guildmart.llm.learning import Adam, sigmoid

CHUNK_BYTES, CHUNK_STRIDE = 256, 240

_PADDING = 256
_EMBEDDING = 8
_WIDTH = 6
_FILTERS = 32
_HIDDEN = 16
_CHUNK_BATCH_SIZE = 16
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 12, 4


class ByteNetwork(NamedTuple):
    """A 1D convolution over byte embeddings, max-pooled within each overlapping chunk of a text.

    A hidden layer maps each chunk's pooled features to a logit. The text's probability is the sigmoid of their mean.
    """

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network with random weights and a zero output layer, so that it always predicts 0.5."""
        layers = (
            rng.normal(0, 0.3, (_PADDING + 1, _EMBEDDING)),
            rng.normal(
                0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
            ),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            *map(np.zeros, (_HIDDEN, _HIDDEN, 1)),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int) -> ByteNetwork:
        """Train on boolean labels in class-balanced batches. If a class is missing, fit only the smoothed prior."""
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        class_indices = np.flatnonzero(~labels), np.flatnonzero(labels)
        if all(map(len, class_indices)):
            data, offsets = flatten_to_bytes(texts)
            optimiser = Adam(network, 0.01, steps)
            for _ in range(steps):
                batch = np.concatenate(
                    [rng.choice(rows, _TEXTS_PER_CLASS) for rows in class_indices]
                )
                rows = batch.repeat(_CHUNKS_PER_TEXT)
                chunks = _extract_chunks(
                    data, offsets, rows, rng.integers(_count_chunks(offsets)[rows])
                )
                optimiser.step(network.gradients(chunks, labels[batch]))
        network.output_bias[:] += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return network

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        data, offsets = flatten_to_bytes(texts)
        counts = _count_chunks(offsets)
        rows = np.arange(len(texts)).repeat(counts)
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        pooled = np.empty((len(rows), _FILTERS), np.float32)
        for start in range(0, len(rows), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            pooled[batch] = self._responses(
                _extract_chunks(data, offsets, rows[batch], chunk_indices[batch])
            ).max(axis=0)
        logits = (
            np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)
            @ self.output
        )
        return pa.array(
            sigmoid(
                np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
                + self.output_bias
            )
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the summed log loss. Each text must have the same number of consecutive ``chunks``."""
        chunks_per_text = len(chunks) // len(labels)
        max_positions = self._responses(chunks).argmax(axis=0)
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(_WIDTH),
        ]
        windows = self.embedding[window_bytes].reshape(len(chunks), _FILTERS, -1)
        pooled = np.einsum("cfw,wf->cf", windows, self.filters)
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (hidden @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = (sigmoid(logits) - labels).repeat(
            chunks_per_text
        ) / chunks_per_text
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(window_bytes.ravel(), column, _PADDING + 1)
                    for column in grad_windows.T
                ]
            ),
            np.einsum("cfw,cf->wf", windows, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ].swapaxes(0, 1)
        return (
            np.ascontiguousarray(windows).reshape(-1, len(self.filters)) @ self.filters
        ).reshape(-1, len(chunks), _FILTERS)


def _count_chunks(offsets: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(np.diff(offsets) - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Extract chunks by row and index. A text's last chunk is aligned to its end, so only short texts are padded."""
    starts, ends = offsets[rows], offsets[rows + 1]
    chunk_starts = np.maximum(
        np.minimum(starts + chunk_indices * CHUNK_STRIDE, ends - CHUNK_BYTES), starts
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_BYTES)
    chunks = np.full(positions.shape, _PADDING)
    in_bounds = positions < ends[:, None]
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks
